"""Test that a stream crashing between batch write and commit neither loses nor duplicates rows."""

import os
from contextlib import ExitStack, suppress
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from larderline.plans.medallion import gold, silver
from larderline.settings import STREAM_BATCH_BYTES
from larderline.sources.archive import stream_table
from larderline.storage.files import COLON_PLACEHOLDER
from larderline.streaming import ingest, replay
from larderline.streaming.sink import catch_up, few_listing_tasks
from larderline.streaming.statistics import LiveRetailSummary
from tests.support import awkward
from tests.support.compare import rows_of, collect_sorted_tuples
from tests.support.tables import raw_table, session_settings


@pytest.fixture
def crash_once(monkeypatch):
    """Make a replayed stream fail once after writing batch 1. Return the written batch IDs."""
    written_batch_ids = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, write_batch):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            written_batch_ids.append(batch_id)
            if written_batch_ids == [0, 1]:
                raise RuntimeError("power cut")

        return original_foreach_batch(writer, write_then_crash)

    def restart_after_crash(spark, writer):
        try:
            catch_up(spark, writer)
        except StreamingQueryException:
            catch_up(spark, writer)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    monkeypatch.setattr(replay, "catch_up", restart_after_crash)
    monkeypatch.setattr(replay, "INSTALMENTS", 2)
    return written_batch_ids


def test_ingests_old_files_and_records_expectation_counts_per_batch(
    spark, warehouse, tmp_path
):
    writer = ingest.food_recalls_writer(warehouse, str(tmp_path))
    (tmp_path / "new.json").write_text('{"url": "a", "publication_date": "2024-01-01"}')
    catch_up(spark, writer)
    (tmp_path / "old.json").write_text('[{"url": "b"}, {"url": "c"}]')
    os.utime(tmp_path / "old.json", (1, 1))
    for index, body in enumerate(awkward.NOTICES_WITH_TRAILING_CONTENT):
        (tmp_path / f"malformed-{index}.json").write_text(body)
    catch_up(spark, writer)
    catch_up(spark, writer)
    recalls_df = warehouse.read(ingest.LIVE_FOOD_RECALLS).select(
        "source_url", "source_file"
    )
    assert collect_sorted_tuples(recalls_df) == [
        ("a", "new.json"),
        ("b", "old.json"),
        ("c", "old.json"),
    ]
    counts_df = warehouse.expectation_counts().drop("dataset")
    assert collect_sorted_tuples(counts_df) == [
        (0, "valid_date", 1, 0),
        (1, "valid_date", 2, 2),
    ]


def test_checkpoint_tracks_manifests_instead_of_individual_files(
    spark, warehouse, tmp_path
):
    valid_names = [f"{index}.json" for index in range(300)] + [
        "100% [a]*.json",
        "a:b.json",
    ]
    for name in [
        *valid_names,
        "_m.json",
        ".h.json",
        "c.JSON",
        "c.json.tmp",
        "d.json/e.json",
    ]:
        file = tmp_path / name.replace(":", COLON_PLACEHOLDER)
        file.parent.mkdir(exist_ok=True)
        file.write_text('{"url": "a"}')
    catch_up(spark, ingest.food_recalls_writer(warehouse, str(tmp_path)))
    (tmp_path / "late.json").write_text('{"url": "a"}')
    catch_up(spark, ingest.food_recalls_writer(warehouse, str(tmp_path)))
    recalls_df = warehouse.read(ingest.LIVE_FOOD_RECALLS).select("source_file")
    assert collect_sorted_tuples(recalls_df) == sorted(
        (name,) for name in [*valid_names, "late.json"]
    )
    checkpoint_paths = Path(
        warehouse.folder("checkpoints").removeprefix("file:")
    ).rglob("[!.]*")
    assert sum(
        len(file.read_bytes().splitlines())
        for file in checkpoint_paths
        if file.is_file()
    ) < len(valid_names)


def test_restart_replays_failed_batch_and_ingests_new_files(
    spark, warehouse, tmp_path, crash_once
):
    writer = ingest.food_recalls_writer(warehouse, str(tmp_path))
    for name in "abc":
        (tmp_path / f"{name}.json").write_text(f'{{"url": "{name}"}}')
        with suppress(StreamingQueryException):
            catch_up(spark, writer)
    assert crash_once == [0, 1, 1, 2]
    recalls_df = warehouse.read(ingest.LIVE_FOOD_RECALLS).select(
        "source_url", "batch_id"
    )
    assert collect_sorted_tuples(recalls_df) == [("a", 0), ("b", 1), ("c", 2)]


def test_resumes_from_native_file_source_checkpoint(spark, warehouse, tmp_path):
    (tmp_path / "a.json").write_text('{"url": "a"}')
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ingest, "_ledger", lambda *_: None)
        catch_up(spark, ingest.food_recalls_writer(warehouse, str(tmp_path)))
    (tmp_path / "b.json").write_text('{"url": "b"}')
    catch_up(spark, ingest.food_recalls_writer(warehouse, str(tmp_path)))
    recalls_df = warehouse.read(ingest.LIVE_FOOD_RECALLS).select(
        "source_url", "batch_id"
    )
    assert collect_sorted_tuples(recalls_df) == [("a", 0), ("b", 1)]


def test_reprocessing_covers_twelve_rows_before_and_after_new_rows(spark):
    row_counts_by_year = {
        None: 5,
        2010: 12,
        2011: 11,
        2015: 1,
        2016: 11,
        2020: 1,
        2021: 3,
    }
    rows = [
        (None, "20", year, count, year == 2015)
        for year, count in row_counts_by_year.items()
    ]
    schema = "state string, industry string, year int, size int, has_new boolean"
    counts_df = spark.createDataFrame(
        [*rows, ("untouched", "20", 2016, 1, False)], schema
    )
    years_df = gold.years_to_reprocess(counts_df).select("year", "changes")
    assert dict(years_df.collect()) == {
        2010: False,
        2011: False,
        2015: True,
        2016: True,
        2020: True,
    }


def test_incremental_summary_matches_full_rebuild_with_late_and_null_periods(
    spark, warehouse, tmp_path
):
    initial_periods = awkward.months(2010, 2012) + awkward.months(2013, 2017)[::5]
    initial_periods += awkward.months(2018, 2023)
    live_summary = LiveRetailSummary(warehouse)
    writer = live_summary.writer(stream_table(spark, str(tmp_path), "retail_obs"))
    for periods in (initial_periods, ["2024-01", "2012-12"], [None, "2019-03"]):
        rows = [
            awkward.retail("1", None, period, 3 + i * i)
            for i, period in enumerate(periods)
        ]
        raw_table(spark, "retail_obs", rows).write.parquet(str(tmp_path), mode="append")
        catch_up(spark, writer)
    expected_df = gold.summarise_retail(
        silver.decode_retail(spark.read.parquet(str(tmp_path)))
    )
    assert collect_sorted_tuples(live_summary.read()) == collect_sorted_tuples(
        expected_df
    )


def test_backlog_is_processed_in_size_limited_batches(spark, warehouse, tmp_path):
    for name in "abcd":
        (tmp_path / f"{name}.json").write_text(f'{{"url": "{name}"}}')
    with session_settings(spark, {STREAM_BATCH_BYTES.key: 25}):
        catch_up(spark, ingest.food_recalls_writer(warehouse, str(tmp_path)))
    batch_counts_df = (
        warehouse.read(ingest.LIVE_FOOD_RECALLS).groupBy("batch_id").count()
    )
    assert collect_sorted_tuples(batch_counts_df) == [(0, 2), (1, 2)]


def test_concurrent_streams_do_not_reset_each_others_listing_parallelism(spark):
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with ExitStack() as outer_stack:
        with few_listing_tasks(spark):
            outer_stack.enter_context(few_listing_tasks(spark))
        assert spark.conf.get(conf_key, None) is not None
    assert spark.conf.get(conf_key, None) is None
    with session_settings(spark, {conf_key: 3}):
        with few_listing_tasks(spark):
            assert spark.conf.get(conf_key) == "3"
        assert spark.conf.get(conf_key) == "3"
