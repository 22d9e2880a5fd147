"""Raw tables of all fetched or landed data, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from larderline.operators.parsing import repartition_for_parsing
from larderline.sources.folders import file_stream_reader

_CODE_LIST_SCHEMA = "code string, dimension string, label string, parent_code string"

SCHEMAS = {
    "retail_obs": (
        "dataflow string, measure string, industry string, tsest string, region string, "
        "freq string, time_period string, obs_value string, unit_measure string, "
        "unit_mult string, obs_status string, obs_comment string"
    ),
    "cpi_obs": (
        "dataflow string, measure string, index_code string, tsest string, region string, "
        "freq string, time_period string, obs_value string, unit_measure string, "
        "obs_status string, obs_comment string"
    ),
    "retail_revisions": (
        "revision_id bigint, released_at timestamp, received_at timestamp, change_kind string, "
        "region string, industry string, time_period string, obs_value string"
    ),
    "feed_files": "file_id bigint, feed string, fetched_at timestamp, http_status int, body string",
    "standard_codes": _CODE_LIST_SCHEMA,
    "detail_codes": _CODE_LIST_SCHEMA,
    "listing_pages": (
        "listing_id bigint, crawl_id bigint, page_no int, url string, fetched_at timestamp, "
        "html string"
    ),
    "notice_pages": (
        "fetch_id bigint, crawl_id bigint, url string, fetched_at timestamp, http_status int, "
        "html string, fetch_error string"
    ),
    "notice_files": "path string, modified_at timestamp, body string",
    "notice_labels": "url string, hazard string, fold string",
    "report_files": "path string, modified_at timestamp, content binary",
    "report_sources": (
        "source_id bigint, publisher string, filename string, url string, description string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_documents(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with one file or page per row, repartitioned for parallel parsing."""
    documents = read_table(spark, data_dir, table_name)
    return repartition_for_parsing(documents, unique_key=documents.columns[0])


def stream_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using a raw table's schema."""
    return (
        file_stream_reader(spark)
        .schema(SCHEMAS[table_name])
        .parquet(folder, recursiveFileLookup=True)
    )
