"""Bronze layer: ingest landed files into tables without transformation."""

from pyspark.sql import DataFrame, SparkSession

from larderline.plans.medallion import tables
from larderline.sources import feeds
from larderline.sources.archive import read_documents
from larderline.sources.notices import land_notice_files, read_notices
from larderline.sources.reports import land_report_files, read_reports
from larderline.storage.warehouse import Table, Warehouse


def failed_requests_table(feed: feeds.Feed) -> Table:
    """Return the table that records a feed's failed requests, which are not ingested."""
    comment = f"Requests to the {feed.name} feed that brought an error or no answer"
    return Table(f"{feed.name}_failed_requests", comment)


def land_feed(
    warehouse: Warehouse, requests: DataFrame, feed: feeds.Feed, folder: str
) -> None:
    """Write a feed's successful responses to a folder and record its failed requests."""
    feeds.land_responses(requests, feed, folder)
    failed = feeds.get_failed_requests(requests.where(f"feed = '{feed.name}'"))
    warehouse.replace(failed_requests_table(feed), failed.hint("rebalance"))


def land_archived_answers(warehouse: Warehouse, data_dir: str, feed: feeds.Feed) -> str:
    """Restore a feed's CSV responses from the raw tables to a landing folder; return its path."""
    folder = warehouse.folder(f"archived_{feed.name}")
    land_feed(
        warehouse, read_documents(warehouse.spark, data_dir, "feed_files"), feed, folder
    )
    return folder


def land_archived_notices(warehouse: Warehouse, data_dir: str) -> str:
    """Restore the notice files from the raw tables to a landing folder; return its path."""
    folder = warehouse.folder("archived_notices")
    land_notice_files(read_documents(warehouse.spark, data_dir, "notice_files"), folder)
    return folder


def land_archived_reports(warehouse: Warehouse, data_dir: str) -> str:
    """Restore the report files from the raw tables to a landing folder; return its path."""
    folder = warehouse.folder("archived_reports")
    land_report_files(read_documents(warehouse.spark, data_dir, "report_files"), folder)
    return folder


def retail_trade_bronze(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land and ingest the retail feed's CSV responses, and return the table's main columns."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return _ingest_feed(warehouse, data_dir, feeds.RETAIL, tables.RETAIL_TRADE_BRONZE)


def cpi_food_bronze(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land and ingest the CPI feed's CSV responses, and return the table's main columns."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return _ingest_feed(warehouse, data_dir, feeds.CPI, tables.CPI_FOOD_BRONZE)


def recalls_bronze(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land and ingest the notice files, recording each notice's source file name."""
    warehouse = warehouse or Warehouse.scratch(spark)
    folder = land_archived_notices(warehouse, data_dir)
    return warehouse.replace(tables.RECALLS_BRONZE, read_notices(spark, folder))


def grocery_pdfs_bronze(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land and ingest the report files, with one row of binary content per PDF."""
    warehouse = warehouse or Warehouse.scratch(spark)
    folder = land_archived_reports(warehouse, data_dir)
    return warehouse.replace(tables.GROCERY_PDFS_BRONZE, read_reports(spark, folder))


def _ingest_feed(
    warehouse: Warehouse, data_dir: str, feed: feeds.Feed, table: Table
) -> DataFrame:
    folder = land_archived_answers(warehouse, data_dir, feed)
    return warehouse.replace(
        table, feeds.read_responses(warehouse.spark, folder, feed)
    ).select(
        "file_id",
        "region",
        feed.category,
        "time_period",
        "obs_value",
        "obs_status",
        "obs_comment",
    )
