"""Full refresh of all ten tables from landed files, with support for resuming interrupted runs."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from larderline.concurrency import run_concurrently
from larderline.plans.medallion import bronze, gold, silver, tables
from larderline.sources import feeds, pdf
from larderline.sources.archive import read_documents
from larderline.sources.notices import read_notices
from larderline.sources.reports import Extractor, read_reports
from larderline.storage.scratch import temporary_results
from larderline.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

LAYERS = {
    "bronze": (
        tables.RETAIL_TRADE_BRONZE,
        tables.CPI_FOOD_BRONZE,
        tables.RECALLS_BRONZE,
        tables.GROCERY_PDFS_BRONZE,
    ),
    "silver": (
        tables.RETAIL_TURNOVER,
        tables.FOOD_PRICE_INDEX,
        tables.FOOD_RECALLS,
        tables.GROCERY_DOCUMENTS,
    ),
    "gold": (tables.RETAIL_SUMMARY, tables.FOOD_INFLATION_YOY),
}


@dataclass(frozen=True)
class LandingFolders:
    """Landing paths for the raw files: both feeds' CSV responses, JSON notices and PDF reports."""

    retail: str
    cpi: str
    notices: str
    reports: str


def new_run_id() -> str:
    """Generate a unique run ID prefixed with the current UTC timestamp."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass
class RefreshRun:
    """A refresh of one namespace. Each table is built from its stored upstream table.

    Each table is tagged with the ``run_id`` on write. Rerunning with the same ID resumes the run
    and skips completed tables. ``built`` lists the tables written by the current attempt.
    """

    warehouse: Warehouse
    run_id: str = field(default_factory=new_run_id)
    with_gold: bool = True
    extractor: Extractor = pdf.page_texts
    built: list[str] = field(default_factory=list, init=False)

    def from_folders(self, folders: LandingFolders) -> None:
        """Refresh every table from the landed files."""
        spark = self.warehouse.spark
        run_concurrently(
            spark,
            lambda: self.retail(
                feeds.read_responses(spark, folders.retail, feeds.RETAIL)
            ),
            lambda: self.prices(feeds.read_responses(spark, folders.cpi, feeds.CPI)),
            lambda: self.recalls(read_notices(spark, folders.notices)),
            lambda: self.reports(read_reports(spark, folders.reports)),
        )

    def retail(self, records: DataFrame) -> None:
        """Refresh the three retail tables from the feed's records."""
        self._ingest(tables.RETAIL_TRADE_BRONZE, records)
        self._derive(
            tables.RETAIL_TURNOVER, tables.RETAIL_TRADE_BRONZE, silver.decode_retail
        )
        if self.with_gold:
            self._derive(
                tables.RETAIL_SUMMARY, tables.RETAIL_TURNOVER, gold.summarise_retail
            )

    def prices(self, records: DataFrame) -> None:
        """Refresh the three price index tables from the feed's records."""
        self._ingest(tables.CPI_FOOD_BRONZE, records)
        self._derive(
            tables.FOOD_PRICE_INDEX, tables.CPI_FOOD_BRONZE, silver.decode_prices
        )
        if self.with_gold:
            self._derive(
                tables.FOOD_INFLATION_YOY,
                tables.FOOD_PRICE_INDEX,
                gold.summarise_prices,
            )

    def recalls(self, notices: DataFrame) -> None:
        """Refresh the two recall tables."""
        self._ingest(tables.RECALLS_BRONZE, notices)
        self._derive(tables.FOOD_RECALLS, tables.RECALLS_BRONZE, silver.enrich_recalls)

    def reports(self, files: DataFrame) -> None:
        """Refresh the two report tables."""
        self._ingest(tables.GROCERY_PDFS_BRONZE, files)
        if self._is_due(tables.GROCERY_DOCUMENTS, tables.GROCERY_PDFS_BRONZE):
            pdfs = self.warehouse.read(tables.GROCERY_PDFS_BRONZE)
            silver.store_report_pages(
                self.warehouse, pdfs, self.extractor, run_id=self.run_id
            )
            self.built.append(tables.GROCERY_DOCUMENTS.name)

    def _ingest(self, table: Table, df: DataFrame) -> None:
        if self._is_due(table):
            self._store(table, df)

    def _derive(
        self, table: Table, upstream: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        if self._is_due(table, upstream):
            with temporary_results():
                self._store(table, transform(self.warehouse.read(upstream)))

    def _is_due(self, table: Table, upstream: Table | None = None) -> bool:
        """Return whether this run has yet to write the table, or has since rebuilt its upstream."""
        is_stale = upstream is not None and upstream.name in self.built
        if is_stale or self.warehouse.notes(table).get("run_id") != self.run_id:
            return True
        log.info("%s: already finished by run %s", table.name, self.run_id)
        return False

    def _store(self, table: Table, df: DataFrame) -> None:
        self.warehouse.replace(table, df, run_id=self.run_id)
        self.built.append(table.name)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per table with its ``dataset`` name, ``layer``, ``row_count`` and comment."""
    summaries = [
        warehouse.read(table).agg(
            lit(table.name).alias("dataset"),
            lit(layer).alias("layer"),
            expr("count(*) AS row_count"),
            lit(warehouse.comment(table)).alias("table_comment"),
        )
        for layer, layer_tables in LAYERS.items()
        for table in layer_tables
    ]
    return reduce(DataFrame.unionByName, summaries)


def medallion_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land all raw files, refresh the ten tables, and return a summary of each table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    folders = run_concurrently(
        spark,
        lambda: bronze.land_archived_answers(warehouse, data_dir, feeds.RETAIL),
        lambda: bronze.land_archived_answers(warehouse, data_dir, feeds.CPI),
        lambda: bronze.land_archived_notices(warehouse, data_dir),
        lambda: bronze.land_archived_reports(warehouse, data_dir),
    )
    RefreshRun(warehouse).from_folders(LandingFolders(*folders))
    return describe_tables(warehouse)


def medallion_resume(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_run_at: datetime = datetime(2026, 1, 4, tzinfo=UTC),
) -> DataFrame:
    """Simulate resuming an interrupted retail refresh, and return the resulting gold table.

    The first run processes the responses fetched before ``first_run_at``. The second processes all
    responses, stops after the silver table, and is then resumed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    folder = warehouse.folder("retail")
    requests = read_documents(spark, data_dir, "feed_files")
    in_first_run = col("fetched_at") < first_run_at

    feeds.land_responses(requests.where(in_first_run), feeds.RETAIL, folder)
    RefreshRun(warehouse, "first").retail(
        feeds.read_responses(spark, folder, feeds.RETAIL)
    )

    feeds.land_responses(requests.where(~in_first_run), feeds.RETAIL, folder)
    records = feeds.read_responses(spark, folder, feeds.RETAIL)
    RefreshRun(warehouse, "second", with_gold=False).retail(records)
    RefreshRun(warehouse, "second").retail(records)
    return warehouse.read(tables.RETAIL_SUMMARY)
