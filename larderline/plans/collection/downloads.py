"""Report collection: land the listed reports that were downloaded and record the missing ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, lit, struct

from larderline.concurrency import run_concurrently
from larderline.operators.joins import join_lookup
from larderline.sources.archive import read_table
from larderline.storage import files
from larderline.storage.json_lists import write_json_lists
from larderline.storage.scratch import Snapshot, materialize, snapshot
from larderline.storage.warehouse import Table, Warehouse

DOWNLOAD_LEDGER = Table(
    "download_ledger",
    "Every listed report with its size, or the reason why it is missing",
)
REFUSED_REPORTS = Table(
    "refused_reports",
    "Delivered reports that could not be landed under their names, and why",
)
MANIFEST_SOURCE = "Public grocery industry reports"
NOT_DELIVERED = "no file was delivered under this name"


def ledger(sources: DataFrame, file_metadata: Snapshot) -> DataFrame:
    """Return each source with its ``status`` and either its file's ``size_bytes`` or an ``error``.

    ``file_metadata`` holds each file's ``path`` and ``size_bytes``. Newly downloaded sources may
    include a ``fetch_error`` column that explains why their file is missing.
    """
    sizes = file_metadata.select("path AS filename", "size_bytes")
    error_sql = "fetch_error" if "fetch_error" in sources.columns else "NULL"
    return join_lookup(sources, sizes, ["filename"]).selectExpr(
        *sources.drop("fetch_error").columns,
        "IF(size_bytes IS NULL, 'error', 'ok') AS status",
        "size_bytes",
        f"IF(size_bytes IS NULL, coalesce({error_sql}, '{NOT_DELIVERED}'), NULL) AS error",
    )


def collect_reports(
    warehouse: Warehouse,
    sources: DataFrame,
    report_files: DataFrame,
    folder: str | None = None,
) -> DataFrame:
    """Land the report files listed in ``sources``, write the manifest, and return the ledger.

    ``folder`` defaults to one in the warehouse namespace. A rerun overwrites the same files. The
    ledger records what was downloaded; files that cannot be landed under their names are recorded
    in ``REFUSED_REPORTS``.
    """
    target = folder or warehouse.folder("reports")
    results = snapshot(
        files.write_files_lazily(_filter_listed_files(report_files, sources), target)
    )
    entries = ledger(sources, results)
    source = lit(MANIFEST_SOURCE).alias("source")
    path = lit("_manifest.json")
    stored_ledger, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(DOWNLOAD_LEDGER, entries),
        lambda: warehouse.replace(
            REFUSED_REPORTS, results.rows.where("refusal IS NOT NULL")
        ),
        lambda: _write_manifests(
            entries.agg(source, *_totals()), entries, path, target
        ),
    )
    return stored_ledger


def write_publisher_manifests(entries: DataFrame, folder: str) -> None:
    """Write one manifest per publisher in a materialized ledger, listing all of its files."""
    by_source = entries.withColumnRenamed("publisher", "source")
    path = expr("'_manifest-' || md5(source) || '.json'")
    _write_manifests(
        by_source.groupBy("source").agg(*_totals()), by_source, path, folder
    )


def build_publisher_manifests(entries: DataFrame) -> DataFrame:
    """Aggregate the ledger by publisher into counts and a ``files`` array sorted by source id.

    The array is held in a single row. For publishers with millions of reports, read the ledger
    instead.
    """
    entry_sql = "struct(filename, url, status, size_bytes) AS entry"
    return entries.groupBy("publisher").agg(
        *_totals(),
        expr(
            f"sort_array(collect_list(struct(source_id, {entry_sql}))).entry AS files"
        ),
        _download_timestamp(),
    )


def report_download(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the listed reports that were downloaded; return the ledger of successes and failures."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return collect_reports(warehouse, *_read_inputs(spark, data_dir)).drop("publisher")


def download_manifest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return one manifest per publisher, named so that report ingestion skips it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sources, report_files = _read_inputs(spark, data_dir)
    file_metadata = report_files.selectExpr(
        "path", "bigint(length(content)) AS size_bytes"
    )
    entries = materialize(ledger(sources, snapshot(file_metadata)))
    write_publisher_manifests(entries, warehouse.folder("reports"))
    return build_publisher_manifests(entries)


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    sources = read_table(spark, data_dir, "report_sources")
    return sources, read_table(spark, data_dir, "report_files")


def _filter_listed_files(report_files: DataFrame, sources: DataFrame) -> DataFrame:
    """Keep the files listed in ``sources``, without shuffling their contents where possible."""
    listed = snapshot(sources.selectExpr("filename AS path").distinct())
    if listed.fits_broadcast:
        return report_files.join(listed.for_join(), "path", "left_semi")
    # Even when there are too many listed paths to broadcast, there are usually few unlisted ones.
    unlisted = snapshot(
        report_files.select("path").join(listed.for_join(), "path", "left_anti")
    )
    return report_files.join(unlisted.for_join(), "path", "left_anti")


def _totals() -> list[Column]:
    return [
        expr("count(*) AS total_pdfs"),
        expr("count_if(status = 'ok') AS successful"),
    ]


def _write_manifests(
    totals: DataFrame, entries: DataFrame, path: Column, folder: str
) -> None:
    """Write each row of ``totals`` to its ``path``, nesting matching entries under ``files``."""
    header = struct(*totals.columns, _download_timestamp()).alias("fields")
    entry = struct("filename", "url", "description", "status", "size_bytes", "error")
    manifests = totals.select(path.alias("path"), header)
    items = entries.select(path, "source_id", entry).toDF("path", "position", "item")
    write_json_lists(manifests, items, "files", folder)


def _download_timestamp() -> Column:
    return current_timestamp().alias("download_timestamp")
