from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larderline.llm import queries
from larderline.llm.mixing import allocate_capped_targets, fit_token_budget, mix_sources
from tests.llm.support import index_by_doc_id
from tests.support.compare import collect_sorted_tuples

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, size long"


def sampled_totals_by_source(mixed_df):
    sampled_df = mixed_df.selectExpr(
        "source", "mix.target", "size * mix.copies AS taken"
    )
    return collect_sorted_tuples(sampled_df.groupBy("source", "target").sum("taken"))


def test_capped_source_shortfall_is_redistributed_by_weight():
    sizes = {"tiny": 10, "small": 100, "large": 890, "unwanted": 0}
    targets = allocate_capped_targets(
        sizes, {"tiny": 5, "small": 2, "large": 1}, Fraction(1_000), 3
    )
    assert targets == {"tiny": 30, "small": 300, "large": 670, "unwanted": 0}


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 4), max_size=5),
    st.fractions(0, 1),
)
def test_knapsack_finds_sum_closest_to_budget(histogram, budget_fraction):
    lengths = list(histogram)
    counts = list(histogram.values())
    budget = int(budget_fraction * int(np.dot(lengths, counts)))
    selected_counts = fit_token_budget(lengths, counts, budget, seed=1)
    subset_sums = [
        np.dot(lengths, choice) for choice in product(*(range(n + 1) for n in counts))
    ]
    assert all(
        0 <= selected <= available
        for selected, available in zip(selected_counts, counts)
    )
    assert abs(np.dot(lengths, selected_counts) - budget) == min(
        abs(total - budget) for total in subset_sums
    )


def test_trillion_token_budget_is_met_exactly_and_evenly():
    lengths = list(range(3, 3_000))
    counts = [10**6] * 2_997
    selected_counts = fit_token_budget(lengths, counts, 1_500_000_000_001, seed=0)
    assert np.dot(lengths, selected_counts) == 1_500_000_000_001
    assert max(selected_counts) < 1.05 * min(selected_counts)


def test_sampling_of_equal_size_documents_depends_on_seed_not_partitioning(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "IF(id < 600, 'a', 'b') source", "10 size"
    )
    baseline_df, repartitioned_df, reseeded_df = (
        mix_sources(df, {"a": 1, "b": 1}, seed=seed)
        for df, seed in [(docs, 0), (docs.repartition(3), 0), (docs, 1)]
    )
    assert sampled_totals_by_source(baseline_df) == [
        ("a", 15_000, 15_000),
        ("b", 15_000, 15_000),
    ]
    assert (
        collect_sorted_tuples(baseline_df)
        == collect_sorted_tuples(repartitioned_df)
        != collect_sorted_tuples(reseeded_df)
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None, 5), (1, None, 5), (None, None, 5), (2, "b", None), (3, "b", 0)]
    rows += [(4, "é", 10**6), (5, "é", 15), (6, "Z", 10)]
    conflicting_columns = ["1 AS _cell", "2 AS _plan", "3 AS mix", "4 AS count"]
    docs = spark.createDataFrame(rows, SIZED_DOCUMENTS_SCHEMA).selectExpr(
        "*", *conflicting_columns
    )
    mixed_df = mix_sources(docs, queries.source_weights)
    assert collect_sorted_tuples(mixed_df.select("_cell", "_plan", "count")) == [
        (1, 2, 4)
    ] * len(rows)
    expected = [(None, 45, 45), ("Z", 30, 30), ("b", 0, 0), ("é", 999_965, 10**6)]
    assert sampled_totals_by_source(mixed_df) == expected


def test_handles_empty_input(spark):
    assert (
        mix_sources(spark.createDataFrame([], SIZED_DOCUMENTS_SCHEMA), {}).count() == 0
    )


def test_query_minimizes_deviation_from_source_targets_on_sample_data(
    spark, sample_dir
):
    docs = index_by_doc_id(queries.read_documents(spark, sample_dir))
    rows = index_by_doc_id(queries.source_mix(spark, sample_dir))
    assert rows.keys() == docs.keys()
    for doc_id, row in rows.items():
        assert (
            row["size"]
            == len(docs[doc_id]["text"].encode().split())
            >= row["taken"] / 3
        )
    targets = {row["source"]: row["target"] for row in rows.values()}
    assert sum(targets.values()) == pytest.approx(
        sum(row["size"] for row in rows.values())
    )
    for source, target in targets.items():
        source_rows, subset_sum_bitset = [
            row for row in rows.values() if row["source"] == source
        ], 1
        for row in source_rows:
            subset_sum_bitset |= subset_sum_bitset << row["size"]
        subset_sums = np.flatnonzero(
            [bit == "1" for bit in reversed(f"{subset_sum_bitset:b}")]
        )
        min_deviation = np.abs(subset_sums - round(target) % subset_sums.max()).min()
        assert (
            abs(sum(row["taken"] for row in source_rows) - round(target))
            == min_deviation
        )
