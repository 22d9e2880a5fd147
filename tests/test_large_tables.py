"""Tests for results and shuffle counts on tables too large for a single task or a broadcast."""

import re
from collections import defaultdict

import pytest

from larderline import settings
from larderline.queries import all_queries
from larderline.storage.warehouse import Warehouse
from tests.support.compare import assert_same_rows, rows_of
from tests.support.expected import DuckDBOracle
from tests.support.tables import session_settings
from tests.test_queries import EXPECTED_SQL


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with session_settings(
        spark, {settings.TASK_ROWS.key: 50, settings.BROADCAST_BYTES.key: 0}
    ):
        yield


@pytest.fixture
def shuffles_of(spark, awkward_dir, monkeypatch, capsys):
    """Return a function that verifies a query's result and counts shuffles per write, by table."""
    shuffle_counts = defaultdict(list)
    original_replace_partitions = Warehouse.replace_partitions
    writes = []

    def replace_partitions_spy(warehouse, table, rows, values):
        writes.append((table.name, rows))
        original_replace_partitions(warehouse, table, rows, values)

    def count_shuffles(query_name):
        actual_rows = rows_of(all_queries()[query_name](spark, awkward_dir))
        assert_same_rows(
            actual_rows, DuckDBOracle(awkward_dir).rows(EXPECTED_SQL[query_name])
        )
        for table_name, df in writes:
            df.explain()
            shuffle_counts[table_name].append(
                len(re.findall(r"\bExchange ", capsys.readouterr().out))
            )
        return shuffle_counts

    monkeypatch.setattr(Warehouse, "replace_partitions", replace_partitions_spy)
    return count_shuffles


def test_streaming_revision_merge_shuffles_turnover_once_per_batch(shuffles_of):
    assert set(shuffles_of("stream_revision_merge")["live_retail_current"]) == {1}


def test_revised_summary_build_and_refresh_each_shuffle_once(shuffles_of):
    assert shuffles_of("retail_summary_incremental")["retail_current_summary"] == [1, 1]


def test_streaming_summary_initial_write_shuffles_once(shuffles_of):
    assert shuffles_of("stream_retail_summary")["live_retail_summary"][0] == 1


def test_revision_merge_shuffles_turnover_once_per_batch(shuffles_of):
    assert set(shuffles_of("retail_revision_merge")["retail_current"]) == {1}
