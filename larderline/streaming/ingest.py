"""Incremental, exactly-once file ingestion that appends to the silver tables.

Each table's expectation failures are counted per batch (``Warehouse.expectation_counts``).
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from larderline.plans.medallion import silver, tables
from larderline.sources import feeds, pdf
from larderline.sources.notices import land_notice_files, read_notices
from larderline.sources.reports import Extractor, land_report_files, read_reports
from larderline.storage.catalog import column_definitions
from larderline.storage.files import list_names, qualify_path
from larderline.storage.warehouse import BATCH, Table, Warehouse
from larderline.streaming.replay import Backlog, replay
from larderline.streaming.sink import batch_writer, checkpoint_folder


def to_live_table(table: Table, name: str | None = None) -> Table:
    """Return the append-only streaming counterpart of a batch-refreshed table."""
    comment = f"{table.comment}; appended as input arrives"
    return Table(name or f"live_{table.name}", comment, table.expectations, BATCH)


LIVE_RETAIL_TURNOVER = to_live_table(tables.RETAIL_TURNOVER)
LIVE_FOOD_RECALLS = to_live_table(tables.FOOD_RECALLS)
LIVE_GROCERY_DOCUMENTS = to_live_table(tables.GROCERY_DOCUMENTS)


def retail_turnover_writer(warehouse: Warehouse, folder: str) -> DataStreamWriter:
    """Build a writer that decodes the retail feed's CSV responses as they land in a folder."""
    records = feeds.read_responses(warehouse.spark, folder, feeds.RETAIL, stream=True)
    return _build_append_writer(
        warehouse, LIVE_RETAIL_TURNOVER, silver.decode_retail(records, "file_id")
    )


def food_recalls_writer(warehouse: Warehouse, folder: str) -> DataStreamWriter:
    """Build a writer that enriches JSON notices as they land in a folder."""
    ledger_path = _ledger(warehouse, LIVE_FOOD_RECALLS, folder)
    notices = read_notices(warehouse.spark, folder, stream=True, ledger=ledger_path)
    return _build_append_writer(
        warehouse, LIVE_FOOD_RECALLS, silver.enrich_recalls(notices, "source_file")
    )


def grocery_documents_writer(
    warehouse: Warehouse, folder: str, extractor: Extractor = pdf.page_texts
) -> DataStreamWriter:
    """Build a writer that extracts pages from PDF reports as they land in a folder."""
    pages = silver.extract_report_pages(
        read_reports(warehouse.spark, folder, stream=True), extractor
    )
    return _build_append_writer(
        warehouse, LIVE_GROCERY_DOCUMENTS, pages.drop("source_path")
    )


def stream_retail_turnover(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the retail feed's archived responses into the silver table and return that table."""
    warehouse = warehouse or Warehouse.scratch(spark)

    def land_retail_responses(requests: DataFrame, folder: str) -> None:
        feeds.land_responses(requests, feeds.RETAIL, folder)

    backlog = Backlog.of(warehouse, data_dir, "feed_files", land_retail_responses)
    replay(spark, retail_turnover_writer(warehouse, backlog.folder), backlog)
    return warehouse.read(LIVE_RETAIL_TURNOVER).drop(BATCH)


def stream_food_recalls(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the archived notice files into the silver table and return that table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    backlog = Backlog.of(warehouse, data_dir, "notice_files", land_notice_files)
    replay(spark, food_recalls_writer(warehouse, backlog.folder), backlog)
    return warehouse.read(LIVE_FOOD_RECALLS).drop(BATCH)


def stream_grocery_documents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the archived reports into the pages table and return that table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    backlog = Backlog.of(warehouse, data_dir, "report_files", land_report_files)
    replay(spark, grocery_documents_writer(warehouse, backlog.folder), backlog)
    return warehouse.read(LIVE_GROCERY_DOCUMENTS).drop(BATCH)


def _ledger(warehouse: Warehouse, table: Table, folder: str) -> str | None:
    """Return the path of the file arrival log, or None to use Spark's built-in file source.

    The built-in source is required if it created the checkpoint, or if the folder's URI scheme
    differs from the warehouse's, since Python may not be able to access that filesystem.
    """
    checkpoint = checkpoint_folder(warehouse, table.name)
    schemes = {
        uri.partition(":")[0]
        for uri in (checkpoint, qualify_path(warehouse.spark, folder))
    }
    if len(schemes) > 1 or list_names(f"{checkpoint}/sources/0"):
        return None
    return f"{checkpoint}/arrivals"


def _build_append_writer(
    warehouse: Warehouse, table: Table, stream: DataFrame
) -> DataStreamWriter:
    warehouse.create_if_missing(table, column_definitions(stream))
    return batch_writer(warehouse, table.name, stream, partial(warehouse.append, table))
