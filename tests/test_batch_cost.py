"""Test that a small batch reads and rewrites only the partitions for its keys.

Files in unrelated partitions are deliberately corrupted before the batch, so reading them fails.
"""

from contextlib import contextmanager
from pathlib import Path

from larderline.plans.collection.notice_store import SlugStore
from larderline.plans.retail import revisions
from larderline.plans.retail.clean import RETAIL_CLEANING
from larderline.settings import KEY_BUCKETS
from larderline.sources.archive import stream_table
from larderline.streaming.crawls import LastGoodNotices, LinkFetches
from larderline.streaming.sink import catch_up
from larderline.streaming.statistics import LiveRetailSummary
from tests.support import awkward
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import raw_table

NOON = awkward.at("2025-01-01", 12)


def stored_files(warehouse):
    return set(
        Path(warehouse.location.removeprefix("file:"), "tables").rglob("*.parquet")
    )


def get_table_name(file):
    return file.parents[2].name


def get_partition_period(file):
    column, _, value = file.parent.name.partition("=")
    return int(value) // KEY_BUCKETS.default if column == "bucket" else None


@contextmanager
def only_readable(warehouse, periods):
    """Temporarily corrupt all data files outside the given periods.

    Yield a list that is populated on exit with the (table, period) of each new file.
    """
    files_before = stored_files(warehouse)
    backups = {
        file: file.read_bytes()
        for file in files_before
        if get_partition_period(file) not in periods
    }
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    written_partitions = []
    yield written_partitions
    files_after = stored_files(warehouse)
    written_partitions += sorted(
        (get_table_name(file), get_partition_period(file))
        for file in files_after - files_before
    )
    for file in backups.keys() & files_after:
        file.write_bytes(backups[file])


def history():
    months = awkward.months(2021, 2024)
    return [
        awkward.retail(region, "20", month, 100)
        for region in "12345678"
        for month in months
    ]


def deliver(spark, source_dir, table_name, rows):
    raw_table(spark, table_name, rows).write.parquet(
        str(source_dir / table_name), mode="append"
    )
    return stream_table(spark, str(source_dir / table_name), table_name)


def test_single_revision_rewrites_one_partition_each_of_turnover_log_and_summary(
    spark, warehouse
):
    def apply_revisions(batch_id, *periods):
        rows = [
            awkward.make_revision_row(
                batch_id, "2026-01-05", "upsert", "1", "20", period, "130"
            )
            for period in periods
        ]
        changes = turnover.apply(raw_table(spark, "retail_revisions", rows), batch_id)
        return turnover.read_beside(changes), changes

    turnover = revisions.RevisedTurnover(warehouse)
    summary = revisions.RevisedSummary(warehouse)
    turnover.start_from(
        RETAIL_CLEANING.clean(raw_table(spark, "retail_obs", history()))
    )
    apply_revisions(0, "2021-01", "2024-01")
    summary.rebuild(turnover.read())
    with only_readable(warehouse, {2024}) as written_partitions:
        series_df, changes = apply_revisions(1, "2024-11")
    assert written_partitions == [
        ("accepted_revisions", 2024),
        ("retail_current", 2024),
    ]
    assert series_df.count() < len(history())

    series_df = spark.createDataFrame(series_df.toArrow())
    with only_readable(warehouse, {2024}) as written_partitions:
        summary.refresh(series_df, changes)
    assert written_partitions == [("retail_current_summary", 2024)]
    december_df = summary.read().where("region = '1' AND month = '2024-12-01'")
    assert december_df.first().turnover_3m_avg == 110


def test_new_month_reads_only_current_and_prior_year(spark, warehouse, tmp_path):
    live_summary = LiveRetailSummary(warehouse)
    writer = live_summary.writer(deliver(spark, tmp_path, "retail_obs", history()))
    catch_up(spark, writer)
    deliver(spark, tmp_path, "retail_obs", [awkward.retail("1", "20", "2025-01", 130)])
    with only_readable(warehouse, {0, 2024}) as written_partitions:
        catch_up(spark, writer)
    assert written_partitions == [
        ("live_observed_turnover", None),
        ("live_retail_summary", 2025),
        ("live_retail_year_sizes", 0),
    ]
    added_df = (
        live_summary.read()
        .where("year = 2025")
        .select("turnover_3m_avg", "yoy_growth_pct")
    )
    assert collect_sorted_tuples(added_df) == [(110, 30)]


def test_new_crawl_does_not_read_earlier_crawl_partitions(spark, warehouse, tmp_path):
    def append_crawl(crawl_id):
        listing = awkward.make_listing_row(
            crawl_id, crawl_id, NOON, awkward.link("soup")
        )
        fetch = awkward.fetch(crawl_id, crawl_id, "soup", NOON, "<main>Soup</main>")
        return [
            deliver(spark, tmp_path, "listing_pages", [listing]),
            deliver(spark, tmp_path, "notice_pages", [fetch]),
        ]

    links = LinkFetches(warehouse, crawl_span=10)
    writer = links.writer(*append_crawl(1))
    catch_up(spark, writer)
    append_crawl(11)
    with only_readable(warehouse, set()) as written_partitions:
        catch_up(spark, writer)
    assert written_partitions == [("crawl_events", 1), ("link_fetches", 1)]
    assert collect_sorted_tuples(links.read().select("listing_id", "fetch_id")) == [
        (1, 1),
        (11, 11),
    ]


def test_new_fetches_do_not_read_stored_notices(spark, warehouse, tmp_path):
    first_batch = [awkward.fetch(1, 1, "soup", NOON, "<main>Soup</main>")]
    second_batch = [awkward.fetch(2, 2, "soup", NOON, None, status=503)]
    store = SlugStore(warehouse)
    last_good = LastGoodNotices(warehouse)
    writer = last_good.writer(deliver(spark, tmp_path, "notice_pages", first_batch))
    catch_up(spark, writer)
    store.apply(raw_table(spark, "notice_pages", first_batch), 0)
    deliver(spark, tmp_path, "notice_pages", second_batch)
    with only_readable(warehouse, set()):
        catch_up(spark, writer)
        store.apply(raw_table(spark, "notice_pages", second_batch), 1)
    assert collect_sorted_tuples(last_good.read().select("full_text", "bad_since")) == [
        ("Soup", 1)
    ]
    assert collect_sorted_tuples(store.read().select("error", "writes")) == [
        ("HTTP 503", 2)
    ]
