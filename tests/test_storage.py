from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from larderline.settings import TASK_ROWS
from larderline.storage import files
from larderline.storage.keyed import KeyedTable, PartitionLayout, MergeOnReadTable
from larderline.storage.scratch import (
    materialize,
    materialize_from,
    new_scratch_folder,
    snapshot,
    temporary_results,
)
from larderline.storage.warehouse import BATCH, Table, Warehouse
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import session_settings

NUMBERS = Table("numbers", "It's a table of \\ numbers", {"small": "id < 2"})
KEYED = Table("keyed", "Rows by key")
LOG = Table("log", "Numbers by batch", {"small": "id < 2"}, partition_column=BATCH)


def test_replace_retains_and_counts_rows_failing_expectations(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(9))
    warehouse.replace(NUMBERS, spark.range(5).selectExpr("id", "'new' AS added"))
    assert (
        spark.table(f"{warehouse.namespace}.numbers").where("added = 'new'").count()
        == 5
    )
    assert warehouse.comment(NUMBERS) == NUMBERS.comment
    assert collect_sorted_tuples(warehouse.expectation_counts()) == [
        ("numbers", None, "small", 5, 3)
    ]
    assert [table.name for table in spark.catalog.listTables(warehouse.namespace)] == [
        "numbers"
    ]


def test_replace_preserves_existing_table_properties(spark, warehouse):
    table_name = f"{warehouse.namespace}.numbers"
    warehouse.replace(NUMBERS, spark.range(1))
    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES (team = 'pricing')")
    Warehouse(spark, warehouse.namespace).replace(NUMBERS, spark.range(3))
    assert spark.table(table_name).count() == 3
    assert warehouse.comment(NUMBERS) == NUMBERS.comment
    assert collect_sorted_tuples(spark.sql(f"SHOW TBLPROPERTIES {table_name}")) == [
        ("team", "pricing")
    ]


def test_replace_can_read_from_target_table(spark, warehouse):
    stored_df = warehouse.replace(NUMBERS, spark.range(2))
    assert collect_sorted_tuples(
        warehouse.replace(NUMBERS, stored_df.selectExpr("id + 5 AS id"))
    ) == [(5,), (6,)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(2))
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(
            NUMBERS,
            spark.range(50).selectExpr("IF(id < 49, id, raise_error('lost')) id"),
        )
    assert collect_sorted_tuples(warehouse.read(NUMBERS)) == [(0,), (1,)]


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    for batch_id, row_count in [(0, 1), (1, 3), (1, 3), (2, 0)]:
        assert (
            warehouse.append(LOG, spark.range(row_count), batch_id).count() == row_count
        )
    assert collect_sorted_tuples(warehouse.read(LOG)) == [
        (0, 0),
        (0, 1),
        (1, 1),
        (2, 1),
    ]
    counts_df = warehouse.expectation_counts().select("batch_id", "total", "failed")
    assert collect_sorted_tuples(counts_df) == [(0, 1, 0), (1, 3, 1), (2, 0, 0)]


def test_tables_are_recovered_after_catalog_loss(spark, tmp_path):
    location = str(tmp_path / "a folder's name")
    original_warehouse = Warehouse(spark, "spark_catalog.before_restart", location)
    original_warehouse.replace(NUMBERS, spark.range(1))
    original_warehouse.replace(NUMBERS, spark.range(2), run_id="r1")
    original_warehouse.append(LOG, spark.range(1), 4)
    recovered_warehouse = Warehouse(spark, "after_restart", location)
    assert collect_sorted_tuples(recovered_warehouse.read(NUMBERS)) == [(0,), (1,)]
    assert collect_sorted_tuples(recovered_warehouse.read(LOG)) == [(0, 4)]
    assert recovered_warehouse.notes(NUMBERS) == {"run_id": "r1"}


def test_cleanup_removes_only_old_versions_from_current_run(spark, tmp_path):
    def list_version_dirs():
        return {
            path
            for path in (tmp_path / "tables" / "numbers").iterdir()
            if path.is_dir()
        }

    Warehouse(spark, "two_runs", str(tmp_path)).replace(NUMBERS, spark.range(1))
    (previous_run_dir,) = list_version_dirs()
    warehouse = Warehouse(spark, "two_runs")
    version_dfs = [
        warehouse.replace(NUMBERS, spark.range(row_count)) for row_count in range(2, 7)
    ]
    assert len(list_version_dirs()) == 3 and previous_run_dir in list_version_dirs()
    assert [df.count() for df in version_dfs[-2:]] == [5, 6]

    superseded_dirs = {
        Path(uri.removeprefix("file:")) for uri in warehouse.superseded_folders()
    }
    (current_dir,) = list_version_dirs() - superseded_dirs
    assert all(str(current_dir) in uri for uri in version_dfs[-1].inputFiles())


def test_truncate_resets_log_table(spark, warehouse):
    warehouse.truncate(LOG)
    assert not warehouse.exists(LOG)
    warehouse.append(LOG, spark.range(3), 7)
    warehouse.truncate(LOG)
    warehouse.append(LOG, spark.range(1), 0)
    assert collect_sorted_tuples(warehouse.read(LOG)) == [(0, 0)]


def test_replace_rejects_managed_table_not_created_by_library(spark, warehouse):
    table_name = f"{warehouse.namespace}.numbers"
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not made by this library"):
        warehouse.replace(NUMBERS, spark.range(1))
    assert spark.table(table_name).count() == 3


def test_invalid_namespace_and_missing_table_raise_errors(spark, warehouse):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, "a; DROP TABLE b")
    with pytest.raises(LookupError, match="not been written"):
        warehouse.read(NUMBERS)


@pytest.mark.parametrize(
    ("layout", "changed"),
    [
        (PartitionLayout(["id"], buckets=4), range(7, 8)),
        (PartitionLayout(["id"], "id div 10", 1), range(30, 39)),
    ],
)
def test_upsert_rewrites_only_affected_buckets(spark, warehouse, layout, changed):
    table = KeyedTable(warehouse, KEYED, "id bigint, value bigint", ["id"], layout)
    table.load(spark.range(40).selectExpr("id", "0L AS value"))

    def list_partition_dirs():
        paths = (
            spark.table(f"{warehouse.namespace}.keyed")
            .select("_metadata.file_path")
            .collect()
        )
        return {Path(row[0]).parent for row in paths}

    original_dirs = list_partition_dirs()
    table.upsert(
        spark.range(changed.start, changed.stop).selectExpr("id", "1L AS value")
    )
    assert len(original_dirs & list_partition_dirs()) == 3
    assert collect_sorted_tuples(table.read()) == [
        (key, int(key in changed)) for key in range(40)
    ]


def test_reopened_table_keeps_original_partition_layout(spark, warehouse):
    def open_table(layout):
        return KeyedTable(warehouse, KEYED, "id bigint", ["id"], layout)

    open_table(PartitionLayout(["id"], buckets=3)).load(spark.range(30))
    open_table(PartitionLayout(["id"], buckets=7)).upsert(spark.range(25, 35))
    assert collect_sorted_tuples(open_table(None).read()) == collect_sorted_tuples(
        spark.range(35)
    )
    with pytest.raises(ValueError, match="partitioned another way"):
        open_table(PartitionLayout(["id"], period="id div 10"))


def test_table_without_hash_metadata_keeps_bucket_assignments(spark, warehouse):
    bucketed_table = Table(KEYED.name, KEYED.comment, partition_column="bucket")
    warehouse.create_if_missing(
        bucketed_table, "id bigint", buckets="4", layout="0, id"
    )
    df = spark.range(30).selectExpr("id", "pmod(xxhash64(id), 4) AS bucket")
    warehouse.replace_partitions(bucketed_table, df, [])
    KeyedTable(warehouse, KEYED, "id bigint", ["id"]).upsert(spark.range(5, 15))
    assert collect_sorted_tuples(
        warehouse.read(bucketed_table)
    ) == collect_sorted_tuples(df)


def test_large_rewrite_handles_null_duplicate_and_skewed_keys(
    spark, warehouse, either_limits
):
    schema = "id bigint, value bigint"
    unchanged_rows = [(1, 0), (2, 0), (2, 0)] + [(3, 0)] * 5
    replaced_rows = [(None, 0), (4, 0), (5, 0)] + [(6, 0)] * 5
    new_rows = [(None, 1), (4, None), (6, 1), (7, 1), (7, 1)]
    table = KeyedTable(warehouse, KEYED, schema, ["id"])
    with session_settings(spark, {TASK_ROWS.key: 5}):
        table.load(spark.createDataFrame(unchanged_rows + replaced_rows, schema))
        affected_keys = table.touched_by(
            spark.createDataFrame(replaced_rows + new_rows, schema)
        )
        table.rewrite(affected_keys, spark.createDataFrame(new_rows, schema))
    assert Counter(collect_sorted_tuples(table.read())) == Counter(
        unchanged_rows + new_rows
    )


def test_merge_on_read_deduplicates_across_compacted_and_new_batches(spark, warehouse):
    table = MergeOnReadTable(
        warehouse, LOG, "id bigint", lambda df: df.distinct(), compact_after=2
    )
    for batch_id in (0, 1, 2, 3, 1):
        table.append(spark.range(batch_id, batch_id + 2), batch_id)
    assert warehouse.partitions(LOG) == [-1, 1, 3]
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(spark.range(5))


def test_rewrite_deletes_keys_without_new_rows_even_if_table_becomes_empty(
    spark, warehouse
):
    table = KeyedTable(warehouse, KEYED, "id bigint", ["id"])
    table.load(spark.range(10))
    table.rewrite(table.touched_by(spark.range(1, 10)), spark.range(5, 6))
    assert collect_sorted_tuples(table.read()) == [(0,), (5,)]
    table.rewrite(table.touched_by(spark.range(10)), spark.range(0))
    assert collect_sorted_tuples(table.read()) == []


def test_write_files_preserves_bytes_and_overwrites_in_place(spark, tmp_path):
    (tmp_path / "other").write_bytes(b"kept")
    for content in (b"first", b"\x00\xff"):
        rows = [("a.gz", content), ("sub/b", b"")]
        files.write_files(
            spark.createDataFrame(rows, "path string, content binary"), str(tmp_path)
        )
    content_by_path = {
        str(p.relative_to(tmp_path)): p.read_bytes()
        for p in tmp_path.rglob("*")
        if p.is_file()
    }
    assert content_by_path == {"a.gz": b"\x00\xff", "sub/b": b"", "other": b"kept"}


@pytest.mark.parametrize("path", ["../out", "a/../../out", "/out"])
def test_write_files_rejects_path_traversal(spark, tmp_path, path):
    df = spark.createDataFrame([(path, b"x")], "path string, content binary")
    with pytest.raises(Exception, match="leaves its folder"):
        files.write_files(df, str(tmp_path / "inner"))
    assert [entry.name for entry in tmp_path.rglob("*")] == ["inner"]


def test_snapshot_reports_row_count_and_size(spark):
    result = snapshot(spark.range(10).selectExpr("array(repeat('é', 500)) AS words"))
    assert result.count == 10
    assert 10_000 < result.size_bytes < 11_000


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file_uri,) = materialize(spark.range(0, 1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file_uri


def test_temporary_results_are_removed_even_after_a_failure(spark):
    def materialize_to_file():
        (uri,) = materialize(spark.range(0, 1, numPartitions=1)).inputFiles()
        return Path(uri.removeprefix("file:"))

    unscoped_file = materialize_to_file()
    with temporary_results():
        outer_file = materialize_to_file()
        with pytest.raises(ZeroDivisionError), temporary_results():
            inner_file = materialize_to_file()
            raise ZeroDivisionError
        assert outer_file.exists() and not inner_file.exists()
    assert unscoped_file.exists() and not outer_file.exists()


def test_materialize_from_keeps_result_and_removes_intermediate_files(spark):
    intermediate_files = []

    def build():
        intermediate_df = materialize(spark.range(3))
        intermediate_files.extend(
            Path(uri.removeprefix("file:")) for uri in intermediate_df.inputFiles()
        )
        return intermediate_df.where("id > 0")

    assert collect_sorted_tuples(materialize_from(build)) == [(1,), (2,)]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_scratch_namespace_is_dropped_on_scope_exit(spark, warehouse):
    with temporary_results():
        scratch_warehouse = Warehouse.scratch(spark)
        scratch_warehouse.replace(NUMBERS, warehouse.replace(NUMBERS, spark.range(2)))
    assert not spark.catalog.databaseExists(scratch_warehouse.namespace)
    assert not Path(scratch_warehouse.location.removeprefix("file:")).exists()
    assert warehouse.read(NUMBERS).count() == 2


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(cluster_session, "rows")


@pytest.mark.parametrize("master", ["yarn", "spark://master.example:7077"])
def test_cluster_with_local_default_filesystem_requires_uri(spark, master):
    cluster_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/scratch"},
        sparkContext=SimpleNamespace(master=master, _jsc=spark.sparkContext._jsc),
    )
    with pytest.raises(ValueError, match="give a URI"):
        new_scratch_folder(cluster_session, "rows")
    assert (
        files.qualify_path(cluster_session, "file:///shared/mount")
        == "file:///shared/mount"
    )
