"""Registry of streaming jobs by name, each built from a warehouse and its input folders."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter

from larderline.sources.archive import stream_table
from larderline.storage.warehouse import Warehouse
from larderline.streaming import crawls, ingest, statistics
from larderline.streaming.sink import LiveTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming job. ``writer`` takes a warehouse, then one folder per entry in ``inputs``."""

    inputs: Sequence[str]
    writer: Callable[..., DataStreamWriter]


def _build_raw_table_job(
    table_factory: Callable[[Warehouse], LiveTable], *table_names: str
) -> StreamJob:
    """Build a job whose input folders receive Parquet files with the given raw tables' schemas."""

    def build_writer(warehouse: Warehouse, *folders: str) -> DataStreamWriter:
        streams = (
            stream_table(warehouse.spark, *source)
            for source in zip(folders, table_names)
        )
        return table_factory(warehouse).writer(*streams)

    return StreamJob(table_names, build_writer)


STREAM_JOBS = {
    "retail-turnover": StreamJob(["CSV answers"], ingest.retail_turnover_writer),
    "food-recalls": StreamJob(["JSON notices"], ingest.food_recalls_writer),
    "grocery-documents": StreamJob(["PDF reports"], ingest.grocery_documents_writer),
    "retail-summary": _build_raw_table_job(statistics.LiveRetailSummary, "retail_obs"),
    "food-inflation": _build_raw_table_job(statistics.LatestInflation, "cpi_obs"),
    "revisions": _build_raw_table_job(statistics.LiveRevisions, "retail_revisions"),
    "expectations": _build_raw_table_job(statistics.ExpectationMonitor, "retail_obs"),
    "last-good-notices": _build_raw_table_job(crawls.LastGoodNotices, "notice_pages"),
    "fetch-errors": _build_raw_table_job(crawls.HourlyFetchErrors, "notice_pages"),
    "link-fetches": _build_raw_table_job(
        crawls.LinkFetches, "listing_pages", "notice_pages"
    ),
}
