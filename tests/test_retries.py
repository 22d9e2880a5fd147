"""Tests that results are unaffected when tasks fail after producing output and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from larderline.operators.joins import join_lookup
from larderline.operators.ordered_groups import OrderedGroups
from larderline.storage import files
from larderline.storage.scratch import snapshot
from larderline.storage.warehouse import Table
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import low_size_thresholds


@pytest.fixture
def unreliable(spark):
    """Return IDs 0-39 in four partitions; each task's first attempt emits its rows, then fails."""
    if "," not in spark.sparkContext.master:
        pytest.skip("a session that was already running gives tasks only one attempt")

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return spark.range(0, 40, numPartitions=4).mapInArrow(fail_once, "id bigint")


def test_rows_are_written_and_counted_exactly_once(warehouse, unreliable):
    stored_df = warehouse.replace(
        Table("numbers", "Numbers", {"small": "id < 10"}), unreliable
    )
    assert stored_df.count() == snapshot(unreliable).count == 40
    assert collect_sorted_tuples(
        warehouse.expectation_counts().select("total", "failed")
    ) == [(40, 30)]


def test_file_writes_are_idempotent_on_retry(unreliable, tmp_path):
    files_df = unreliable.selectExpr("string(id) AS path", "string(id) AS content")
    assert snapshot(files.write_files_lazily(files_df, str(tmp_path))).count == 40
    written_files = {path.name: path.read_text() for path in tmp_path.glob("[!.]*")}
    assert written_files == {str(i): str(i) for i in range(40)}


def test_hot_key_rows_are_joined_and_numbered_exactly_once(spark, unreliable):
    df = unreliable.withColumn("key", lit(0))
    with low_size_thresholds(spark):
        joined_df = join_lookup(
            df, snapshot(spark.range(3).toDF("key")), ["key"], "inner"
        )
        numbered_groups = OrderedGroups.of(joined_df, ["key"], ["id"]).with_running(
            "row", F.sum, lit(1)
        )
    assert collect_sorted_tuples(numbered_groups.rows()) == [
        (0, i, i + 1) for i in range(40)
    ]
