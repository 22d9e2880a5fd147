import random
import weakref
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
)

from larderline.operators import expectations, graph
from larderline.operators.batches import split_by_arrival
from larderline.operators.graph import connected_components, sum_subtrees
from larderline.operators.joins import (
    join_lookup,
    semi_join_null_safe,
    anti_join_null_safe,
)
from larderline.operators.latest import latest_per_key
from larderline.operators.ordered_groups import OrderedGroups
from larderline.operators.parsing import parse_column, repartition_for_parsing
from larderline.operators.skew import HotKeys
from larderline.settings import BROADCAST_BYTES, HOT_GROUP_ROWS
from larderline.storage.scratch import materialize, snapshot
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import session_settings


def neighbours(window):
    return {
        "back": lag("value", 5).over(window),
        "ahead": lead("value", 3).over(window),
        "around": F.sum("value").over(window.rowsBetween(-5, 3)),
    }


def assert_blocks_equal_plain_windows(spark, data):
    df = materialize(spark.createDataFrame(data, "key string, value int").coalesce(2))
    with session_settings(spark, {HOT_GROUP_ROWS.key: 3}):
        groups = OrderedGroups.of(df, ["key"], ["value"])
    windowed_groups = (
        groups.with_neighbours(neighbours, before=5, after=3)
        .with_running("row", F.sum, lit(1))
        .with_total("largest", F.max, col("value"))
    )
    window = Window.partitionBy("key").orderBy("value")
    expected_df = df.withColumns(
        {
            **neighbours(window),
            "row": row_number().over(window),
            "largest": F.max("value").over(Window.partitionBy("key")),
        }
    )
    assert collect_sorted_tuples(windowed_groups.rows()) == collect_sorted_tuples(
        expected_df
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.none() | st.integers(0, 6)),
        min_size=10,
        max_size=60,
    )
)
def test_blocks_smaller_than_frame_match_native_windows(spark, data):
    assert_blocks_equal_plain_windows(spark, data)


def test_blocks_larger_than_frame_match_native_windows(spark):
    rng = random.Random(0)
    hot_key_rows = [
        (None, rng.choice([7, None, rng.randrange(500)])) for _ in range(2000)
    ]
    assert_blocks_equal_plain_windows(
        spark, hot_key_rows + [(str(i // 3), i) for i in range(90)]
    )


def test_hot_group_of_identical_rows_is_split_into_balanced_blocks(spark):
    df = spark.range(9000).selectExpr("IF(id < 3000, -1, id) AS key", "1 AS value")
    with session_settings(spark, {HOT_GROUP_ROWS.key: 100}):
        groups = OrderedGroups.of(df, ["key"], ["value"])
    block_sizes = [row[1] for row in groups.blocks.groupBy("_block").count().collect()]
    assert sum(block_sizes) == 3000
    assert max(block_sizes) <= 2 * 3000 / spark.sparkContext.defaultParallelism


def test_hot_keys_are_detected_by_sampling(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN -1 ELSE id % 1000 END AS key"
    df = spark.range(900_000).selectExpr(key_expr)
    hot_keys = HotKeys.of(df, ["key"])
    assert list(hot_keys.sizes.values()) == pytest.approx([300_000] * 2, rel=0.2)
    assert collect_sorted_tuples(df.where(hot_keys.matches()).distinct()) == [
        (None,),
        (-1,),
    ]
    assert not HotKeys.of(df.where(~hot_keys.matches()), ["key"])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, either_limits, how):
    df = spark.range(60).selectExpr(
        "CASE WHEN id < 30 THEN 1 WHEN id > 35 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, 50).selectExpr("id AS key", "-id AS found")
    joined_df = join_lookup(df, snapshot(lookup_df), ["key"], how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_large_lookup_join_salts_hot_key_across_partitions(spark):
    df = spark.range(0, 8000, numPartitions=8).selectExpr("7L AS key")
    shuffle_join_conf = {
        BROADCAST_BYTES.key: 0,
        HOT_GROUP_ROWS.key: 100,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = join_lookup(df, snapshot(spark.range(50).toDF("key")), ["key"])
        partition_sizes = Counter(
            row[0] for row in joined_df.select(spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 8000
    assert max(partition_sizes.values()) <= 4000


def test_salting_preserves_matches_when_join_key_types_differ(spark, either_limits):
    df = spark.range(0, 80, numPartitions=8).selectExpr("7 AS key")
    assert (
        join_lookup(df, snapshot(spark.range(9).toDF("key")), ["key"], "inner").count()
        == 80
    )


def test_semi_and_anti_joins_are_null_safe(spark, either_limits):
    df = spark.createDataFrame(
        [("a", None)] * 3 + [(None, "a"), (None, None)], "x string, y string"
    )
    lookup = snapshot(
        spark.createDataFrame([("a", None), (None, None)], "x string, y string")
    )
    assert (
        collect_sorted_tuples(semi_join_null_safe(df, lookup, "xy"))
        == [(None, None)] + [("a", None)] * 3
    )
    assert collect_sorted_tuples(anti_join_null_safe(df, lookup, "xy")) == [(None, "a")]


def test_repartition_for_parsing_splits_single_row_group_and_skips_large_scan(spark):
    parallelism = spark.sparkContext.defaultParallelism
    single_row_group_df = materialize(
        spark.range(0, 8000, numPartitions=1).selectExpr("md5(string(id)) key")
    )
    with session_settings(spark, {"spark.sql.files.openCostInBytes": 0}):
        partition_ids_df = (
            repartition_for_parsing(single_row_group_df, "key")
            .select(spark_partition_id())
            .distinct()
        )
        assert partition_ids_df.count() >= parallelism
    large_df = spark.range(0, 8000, numPartitions=10 * parallelism)
    assert repartition_for_parsing(large_df, "id") is large_df


def test_parse_column_does_not_hold_all_batch_results_in_memory(spark):
    class Parsed(list):
        pass

    live_refs = []

    def parse(text):
        result = Parsed([int(text)])
        live_refs[:] = [ref for ref in live_refs if ref() is not None] + [
            weakref.ref(result)
        ]
        result.append(len(live_refs))
        return result

    text_expr = "IF(id % 7 = 0, NULL, lpad(string(id), 20000, ' ')) AS text"
    df = spark.range(0, 500, numPartitions=1).selectExpr("id", text_expr)
    parsed_df = parse_column(df, "text", parse, "array<int>")
    actual_rows = collect_sorted_tuples(
        parsed_df.selectExpr("id", "text[0]", "coalesce(text[1], 0)")
    )
    assert [row[:2] for row in actual_rows] == [
        (n, n if n % 7 else None) for n in range(500)
    ]
    assert max(row[2] for row in actual_rows) < 100


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, None), ("a", None, "undated"), (None, 1, "x")],
        "key string, time int, value string",
    )
    latest_df = latest_per_key(df, ["key"], ["time"], writes=F.count("*"))
    assert collect_sorted_tuples(latest_df) == [(None, 1, "x", 1), ("a", 2, None, 3)]


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(node, 1000) for node in range(1001, 1100)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2001, 2001)]
    labels_df = connected_components(
        spark.createDataFrame(chain + star + cycle, "a int, b int")
    )
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in components_df.collect()) == [
        list(range(201)),
        list(range(1000, 1100)),
        list(range(2000, 2003)),
    ]


def test_sum_subtrees_handles_deep_trees_and_cycles_with_bounded_snapshots(
    spark, monkeypatch
):
    rng = random.Random(4)
    parents = {node: node + 1 for node in range(2_000)} | {
        2_000: 1_990,
        5_000: None,
        5_001: 5_001,
    }
    parents |= {node: rng.randrange(3_000, 3_065) for node in range(3_000, 3_060)}
    expected, snapshot_stats = Counter(), []
    for start in parents:
        visited, node = set(), start
        while node is not None and node not in visited:
            visited.add(node)
            expected[node] += start
            node = parents.get(node)

    def snapshot_spy(df):
        result = snapshot(df)
        snapshot_stats.append(
            (result.count, Path(result.rows.inputFiles()[0].removeprefix("file:")))
        )
        return result

    monkeypatch.setattr(graph, "snapshot", snapshot_spy)
    edges_df = spark.createDataFrame(parents.items(), "node int, parent int").coalesce(
        2
    )
    totals_df = sum_subtrees(
        edges_df.selectExpr("node", "bigint(node) AS value"), edges_df, keys=[]
    )
    assert collect_sorted_tuples(totals_df) == sorted(expected.items())
    assert max(count for count, _ in snapshot_stats) <= len(expected)
    assert sum(file.exists() for _, file in snapshot_stats) < len(snapshot_stats) / 4


def test_expectations_treat_false_and_null_as_failures(spark):
    df = spark.createDataFrame([(None,), (-1,), (0,), (5,)], "x int")
    rules = {"present": "x IS NOT NULL", "positive": "x >= 0"}
    counts_df = expectations.count_failures(df, rules)
    assert collect_sorted_tuples(counts_df) == [("positive", 4, 2), ("present", 4, 1)]
    assert collect_sorted_tuples(df.where(expectations.passes(rules))) == [(0,), (5,)]
    assert collect_sorted_tuples(expectations.get_rejected_rows(df, rules, ["x"])) == [
        (None, ["present", "positive"]),
        (-1, ["positive"]),
    ]


def test_batches_cover_all_rows_in_order_and_keep_ties_together(spark):
    df = spark.range(90).selectExpr("id div 7 AS arrival")
    batches = [
        collect_sorted_tuples(batch_df)
        for batch_df in split_by_arrival(df, col("arrival"), 3)
    ]
    assert sum(batches, []) == collect_sorted_tuples(df)
    assert batches[0][-1] < batches[1][0] <= batches[1][-1] < batches[2][0]
