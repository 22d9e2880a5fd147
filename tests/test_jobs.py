"""Tests for batch job outputs and idempotency."""

import inspect
import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from larderline.plans.collection import downloads, landing, scraper
from larderline.plans.collection.notice_store import SlugStore
from larderline.plans.medallion import checks, gold, silver, tables
from larderline.plans.medallion.refresh import RefreshRun
from larderline.plans.recalls.compaction import compact_notices
from larderline.plans.retail import revisions
from larderline.plans.retail.clean import RETAIL_CLEANING, read_clean_turnover
from larderline.queries import all_queries
from larderline.sources import feeds, notices
from larderline.sources.archive import read_table
from larderline.storage.warehouse import Warehouse
from tests.support import awkward
from tests.support.compare import assert_same_rows, rows_of, collect_sorted_tuples
from tests.support.expected import DuckDBOracle
from tests.support.tables import raw_table, session_settings


@pytest.fixture(scope="module")
def expected(awkward_dir):
    return DuckDBOracle(awkward_dir)


@pytest.fixture
def raw(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


def test_gold_metrics_match_known_values(spark):
    values = [100, 101, None, 103, *[100] * 8, 110]
    rows = [
        awkward.retail("1", "20", *pair)
        for pair in zip(awkward.months(2024, 2025), values)
    ]
    turnover_df = silver.decode_retail(raw_table(spark, "retail_obs", rows))
    summary = gold.summarise_retail(turnover_df).orderBy("month").collect()
    assert [row.turnover_3m_avg for row in summary[:4]] == [100, 100.5, 100.5, 102]
    assert [row.turnover_12m_avg for row in summary[-2:]] == [100.36, 101.27]
    assert [row.yoy_growth_pct for row in summary] == [None] * 12 + [10.0]

    cpi_by_quarter = {
        "2023-Q1": 120,
        "2023-Q2": 1,
        "2023-Q3": 1,
        "2023-Q4": 1,
        "2024-Q1": 130,
    }
    rows = [
        awkward.make_cpi_row("2", "20001", *pair) for pair in cpi_by_quarter.items()
    ]
    inflation_df = gold.summarise_prices(
        silver.decode_prices(raw_table(spark, "cpi_obs", rows))
    )
    assert collect_sorted_tuples(
        inflation_df.dropna().select("state", "yoy_change_pct")
    ) == [("Victoria", 8.33)]


def test_failed_refresh_preserves_gold_table_and_resumes(
    spark, warehouse, raw, monkeypatch
):
    def read_records(condition):
        files_df = feeds.build_response_files(
            raw("feed_files").where(condition), feeds.RETAIL
        )
        return feeds.parse_responses(files_df, feeds.RETAIL)

    RefreshRun(warehouse, "first").retail(read_records("file_id = 0"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(gold, "summarise_retail", lambda _: 1 / 0)
        RefreshRun(warehouse, "second").retail(read_records("true"))
    assert warehouse.read(tables.RETAIL_SUMMARY).count() == 3

    resumed_run = RefreshRun(warehouse, "second")
    resumed_run.retail(read_records("true"))
    assert resumed_run.built == ["retail_summary"]
    assert warehouse.read(tables.RETAIL_SUMMARY).count() == read_records("true").count()


def test_resumed_run_rebuilds_downstream_tables_after_upstream_overwrite(
    spark, warehouse
):
    def make_notices(count):
        fields = [f"string(id) AS {name}" for name in notices.NOTICE_FIELDS]
        return spark.range(count).selectExpr(*fields)

    RefreshRun(warehouse, "first").recalls(make_notices(1))
    warehouse.replace(tables.RECALLS_BRONZE, make_notices(2), run_id="second")
    RefreshRun(warehouse, "first").recalls(make_notices(3))
    assert warehouse.read(tables.FOOD_RECALLS).count() == 3


STORING_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if "warehouse" in inspect.signature(query).parameters
}


def test_reruns_are_idempotent_and_tables_have_comments(spark, awkward_dir):
    def iter_run_outputs(query):
        warehouse = Warehouse.scratch(spark)
        for _ in range(2):
            row_counts = {"result": query(spark, awkward_dir, warehouse).count()}
            for table in spark.catalog.listTables(warehouse.namespace):
                assert table.description
                row_counts[table.name] = spark.table(
                    f"{warehouse.namespace}.{table.name}"
                ).count()
            json_paths = Path(warehouse.location.removeprefix("file:"), "files").rglob(
                "*.json"
            )
            yield row_counts, {
                path for path in json_paths if "hazard_models" not in path.parts
            }

    with ThreadPoolExecutor(6) as pool:
        runs = pool.map(
            lambda query: list(iter_run_outputs(query)), STORING_QUERIES.values()
        )
    for name, (first, second) in zip(STORING_QUERIES, runs):
        assert first == second, name
        assert len(first[0]) > 1 or first[1], f"{name} stored nothing"


def test_reports_failed_requests_and_incomplete_headers(raw):
    assert collect_sorted_tuples(
        feeds.get_failed_requests(raw("feed_files")).select("http_status")
    ) == [
        (None,),
        (404,),
        (503,),
    ]
    incomplete_df = checks.find_incomplete_files(
        checks.extract_file_headers(raw("feed_files"))
    )
    assert collect_sorted_tuples(incomplete_df.select("feed", "missing_columns")) == [
        ("cpi", ["INDEX"]),
        ("retail", ["REGION"]),
    ]


def test_cleaning_row_counts_reconcile(spark, warehouse):
    rows = [awkward.retail("1", "20", "2024-01", value) for value in (1, 3, 3, " -1")]
    raw_df = raw_table(
        spark, "retail_obs", [*rows, awkward.retail(None, "20", "2024-13", 1)]
    )
    assert RETAIL_CLEANING.store(warehouse, raw_df).first().turnover == 3
    expected_counts = {"taken": 5, "kept": 1, "superseded": 2, "quarantined": 2}
    assert rows_of(warehouse.read(RETAIL_CLEANING.counts_table)) == [expected_counts]
    quarantine_df = warehouse.read(RETAIL_CLEANING.quarantine_table)
    assert quarantine_df.columns == [*raw_df.columns, "broken_rules"]
    assert collect_sorted_tuples(quarantine_df.select("obs_value", "broken_rules")) == [
        (" -1", ["valid_turnover"]),
        ("1", ["valid_region", "valid_month"]),
    ]


def test_later_scrape_upserts_notices_by_slug(
    spark, warehouse, raw, tmp_path, monkeypatch
):
    def read_titles():
        return collect_sorted_tuples(
            landing.read_by_slug(spark, str(tmp_path)).select("slug", "title")
        )

    monkeypatch.setattr(landing, "FILE_BYTES", 1000)
    scraper.Scraper(raw("listing_pages"), raw("notice_pages")).land(
        warehouse, str(tmp_path)
    )
    filenames = sorted(path.name for path in tmp_path.iterdir())
    assert len(filenames) > 3 and "豆腐" in "".join(
        (tmp_path / name).read_text() for name in filenames
    )
    manifest = json.loads((tmp_path / "_manifest.json").read_text())
    assert manifest.pop("scrape_timestamp")
    source = "https://recalls.example/food-recalls/recalls"
    assert manifest == {
        "source": source,
        "total_recalls": 24,
        "errors": 17,
        "landed_notices": 8,
    }

    expected_titles = sorted(
        (dict(read_titles()) | {"soup": "Corrected", "tea": "New"}).items()
    )
    page = awkward.link("soup", "Corrected") + awkward.link("tea", "New")
    new_listings_df = raw_table(
        spark,
        "listing_pages",
        [awkward.make_listing_row(1, 7, awkward.at("2025-01-01"), page)],
    )
    for _ in range(2):
        scraper.Scraper(new_listings_df, raw("notice_pages")).land(
            warehouse, str(tmp_path)
        )
        assert read_titles() == expected_titles
        assert len(list(tmp_path.iterdir())) == len(filenames) + 1


def test_collect_reports_writes_pdfs_and_manifest(warehouse, raw, tmp_path):
    downloads.collect_reports(
        warehouse, raw("report_sources"), raw("report_files"), str(tmp_path)
    )
    source_files = {
        file["path"]: file["content"] for file in awkward.tables()["report_files"]
    }
    written_files = {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.rglob("*.pdf")
    }
    assert written_files == {
        name: source_files[name]
        for name in ("a.pdf", "empty.pdf", "old/a.pdf", "cut.pdf")
    }
    manifest = json.loads((tmp_path / "_manifest.json").read_text())
    assert list(manifest) == [
        "source",
        "total_pdfs",
        "successful",
        "download_timestamp",
        "files",
    ]
    assert (manifest["total_pdfs"], manifest["successful"]) == (8, 6)
    assert len({entry["url"] for entry in manifest["files"]}) == 8


def test_large_manifests_include_all_sources(spark, warehouse, tmp_path):
    rows = [
        {"source_id": i, "publisher": "Large" if i else "A/B", "url": str(i)}
        for i in range(20_002)
    ]
    sources_df = raw_table(spark, "report_sources", rows)
    empty_files_df = raw_table(spark, "report_files", [])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        entries_df = downloads.collect_reports(
            warehouse, sources_df, empty_files_df, str(tmp_path)
        )
        downloads.write_publisher_manifests(entries_df, str(tmp_path))
    manifests = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert {
        manifest["source"]: [int(file["url"]) for file in manifest["files"]]
        for manifest in manifests
    } == {
        downloads.MANIFEST_SOURCE: list(range(20_002)),
        "Large": list(range(1, 20_002)),
        "A/B": [0],
    }
    assert sorted(manifest["total_pdfs"] for manifest in manifests) == [
        1,
        20_001,
        20_002,
    ]


def test_download_status_is_ok_even_if_path_is_rejected(spark, warehouse, tmp_path):
    invalid_paths = [
        "../out.pdf",
        "./a.pdf",
        "folder",
        "kept.pdf/b.pdf",
        "x//b.pdf",
        "y" * 260 + ".pdf",
    ]
    (tmp_path / "in" / "folder").mkdir(parents=True)
    (tmp_path / "in" / "kept.pdf").touch()
    filenames = [*invalid_paths, "fine.pdf"]
    sources = [{"source_id": i, "filename": name} for i, name in enumerate(filenames)]
    entries_df = downloads.collect_reports(
        warehouse,
        raw_table(spark, "report_sources", sources),
        raw_table(
            spark,
            "report_files",
            [{"path": name, "content": b"12"} for name in filenames],
        ),
        str(tmp_path / "in"),
    )
    assert (
        collect_sorted_tuples(entries_df.select("status", "size_bytes", "error"))
        == [("ok", 2, None)] * 7
    )
    assert collect_sorted_tuples(
        warehouse.read(downloads.REFUSED_REPORTS).select("path")
    ) == list(zip(invalid_paths))
    files_on_disk = {path.name for path in tmp_path.rglob("*") if path.is_file()}
    assert files_on_disk == {"_manifest.json", "fine.pdf", "kept.pdf"}


def test_compaction_writes_one_file_per_year_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    files_df = notices.read_archived_notice_files(spark, awkward_dir)
    compact_notices(warehouse, files_df)
    compacted_df = compact_notices(warehouse, files_df)
    partition_dirs = sorted(
        Path(path).parent.name for path in compacted_df.inputFiles()
    )
    assert partition_dirs == ["landed_year=2023", "landed_year=2024"]
    assert compacted_df.count() == notices.parse_notices(files_df).count()


def test_slug_store_handles_out_of_order_and_duplicate_crawls(warehouse, raw, expected):
    store = SlugStore(warehouse)
    for batch_id, crawl_ids in enumerate(["9", "1, 2", "9, 2"]):
        store.apply(raw("notice_pages").where(f"crawl_id IN ({crawl_ids})"), batch_id)
    assert_same_rows(rows_of(store.read()), expected.rows("FROM {notice_slug_upsert}"))


def test_revision_merge_handles_out_of_order_and_replayed_batches(
    spark, warehouse, raw, awkward_dir, expected
):
    turnover = revisions.RevisedTurnover(warehouse)
    summary = revisions.RevisedSummary(warehouse)
    turnover.start_from(read_clean_turnover(spark, awkward_dir))
    summary.rebuild(turnover.read())
    is_recent = "released_at >= '2026-03-01'"
    for batch_id, condition in [
        (0, is_recent),
        (1, f"NOT {is_recent}"),
        (0, is_recent),
    ]:
        changes = turnover.apply(raw("retail_revisions").where(condition), batch_id)
        summary.refresh(turnover.read_beside(changes), changes)
    assert_same_rows(rows_of(turnover.read()), expected.rows("FROM {revised_turnover}"))

    incremental_rows = collect_sorted_tuples(summary.read())
    summary.rebuild(turnover.read())
    assert incremental_rows == collect_sorted_tuples(summary.read())
    rejected_df = warehouse.read(revisions.REJECTED_REVISIONS).select(
        "revision_id", "broken_rules"
    )
    assert dict(rejected_df.collect()) == {
        12: ["valid_region"],
        13: ["valid_industry", "valid_month"],
        14: ["valid_turnover"],
        15: ["valid_turnover"],
        16: ["valid_change_kind"],
    }
