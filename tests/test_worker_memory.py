"""Test that Python worker memory stays bounded regardless of the number of documents per task."""

import pytest

from larderline.llm.tasks import add_large_columns
from larderline.queries import all_queries
from tests.support import awkward
from tests.support.tables import write_tables

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MEGABYTE = 1024 * 1024


@pytest.fixture
def texts(spark):
    """Return 30 MB of text in one partition, in a new session that no operator has configured."""
    return (
        spark.newSession()
        .range(0, 300, 1, 1)
        .selectExpr("rpad(id, 100000, 'x') AS text")
    )


def measure_max_batch_size(df):
    def get_batch_bytes(values):
        return [[values.get_total_buffer_size()] * len(values)]

    batch_sizes_df = add_large_columns(df, "text", get_batch_bytes, "held bigint")
    return batch_sizes_df.selectExpr("max(held)").first()[0]


def test_texts_are_sent_to_python_in_small_arrow_batches(texts):
    assert measure_max_batch_size(texts) < 4 * MEGABYTE


def test_session_arrow_batch_limit_is_respected(texts):
    texts.sparkSession.conf.set(ARROW_BATCH_BYTES_KEY, "10m")
    assert 9 * MEGABYTE < measure_max_batch_size(texts) < 11 * MEGABYTE


@pytest.fixture(scope="module")
def large_reports_dir(tmp_path_factory):
    # Synthetic zero-filled files: not valid PDFs, but large enough to fill the batches.
    padding_files = [
        {"path": f"scan_{index}.pdf", "content": bytes(500_000)} for index in range(40)
    ]
    tables = dict(awkward.tables())
    tables["report_files"] = [*tables["report_files"], *padding_files]
    return write_tables(tmp_path_factory.mktemp("large_reports"), tables)


@pytest.fixture
def batches_of(spark, large_reports_dir, monkeypatch, tmp_path):
    """Provide a function that runs a query with all reports in one task.

    It returns the distinct sizes, in bytes, of the Arrow batches sent to Python.
    """
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_spy(df, func, schema):
        def record_batch_size(batch):
            (tmp_path / str(batch.nbytes)).touch()
            return batch

        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    def collect_batch_sizes(query_name):
        all_queries()[query_name](spark.newSession(), large_reports_dir).collect()
        return [int(marker_file.name) for marker_file in tmp_path.iterdir()]

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    monkeypatch.setattr("larderline.operators.parsing.task_count", lambda _: 1)
    return collect_batch_sizes


def test_mention_extraction_processes_reports_in_small_batches(batches_of):
    assert max(batches_of("company_report_mentions")) < 4 * MEGABYTE
