"""Silver layer: decoded, typed columns. Retains duplicate and invalid rows, and needs no shuffle."""

import json
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from larderline.functions import recalls
from larderline.functions.codes import INDEX_NAMES, INDUSTRY_NAMES, STATE_NAMES, decode
from larderline.functions.numbers import parse_number
from larderline.functions.periods import parse_month
from larderline.plans.medallion import tables
from larderline.sources import pdf
from larderline.sources.feeds import CPI, RETAIL, read_headline_rows
from larderline.sources.notices import read_archived_notices
from larderline.sources.reports import (
    Extractor,
    explode_pages,
    extract_pages,
    read_archived_reports,
)
from larderline.storage.files import write_text
from larderline.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def decode_retail(observations: DataFrame, *kept: str) -> DataFrame:
    """Convert raw or bronze retail observations to the silver schema, with ``kept`` columns first."""
    decoded = observations.select(
        *kept,
        decode("region", STATE_NAMES).alias("state"),
        decode("industry", INDUSTRY_NAMES).alias("industry"),
        parse_month("time_period").alias("month"),
        _parse_obs_value(observations).alias("turnover_millions"),
    )
    return decoded.selectExpr("*", "year(month) AS year", "quarter(month) AS quarter")


def decode_prices(observations: DataFrame) -> DataFrame:
    """Convert raw or bronze price observations to the silver schema. ``quarter`` stays a string."""
    return observations.select(
        decode("region", STATE_NAMES).alias("state"),
        decode("index_code", INDEX_NAMES).alias("index_category"),
        expr("time_period AS quarter"),
        _parse_obs_value(observations).alias("cpi_index"),
    )


def enrich_recalls(notices: DataFrame, *kept: str) -> DataFrame:
    """Extract recall fields from each notice's title, text and date, with ``kept`` columns last."""
    return notices.select(
        recalls.parse_notice_date("publication_date").alias("recall_date"),
        recalls.company("title").alias("company"),
        recalls.extract_product("title").alias("product_name"),
        expr("title AS recall_title"),
        expr("full_text AS description"),
        expr("url AS source_url"),
        recalls.join_states(recalls.extract_states("full_text")).alias(
            "affected_states"
        ),
        *kept,
    )


def extract_report_pages(
    reports: DataFrame,
    extractor: Extractor = pdf.page_texts,
    observation: Observation | None = None,
) -> DataFrame:
    """Return one row per non-empty page.

    If given, ``observation`` records the ``files`` and ``unreadable`` file counts.
    """
    files = reports.selectExpr(
        "filename", "path AS source_path", "length AS file_size_bytes", "content"
    )
    extracted = extract_pages(files, extractor)
    if observation is not None:
        counts = expr("count(*) AS files"), expr(
            "count_if(pages IS NULL) AS unreadable"
        )
        extracted = extracted.observe(observation, *counts)
    return explode_pages(extracted)


def store_report_pages(
    warehouse: Warehouse,
    reports: DataFrame,
    extractor: Extractor = pdf.page_texts,
    **metadata: str,
) -> DataFrame:
    """Overwrite the pages table and record the total and unreadable file counts."""
    observation = Observation()
    pages = extract_report_pages(reports, extractor, observation)
    stored_pages = warehouse.replace(tables.GROCERY_DOCUMENTS, pages, **metadata)
    counts = observation.get
    level = logging.WARNING if counts["unreadable"] else logging.INFO
    log.log(level, "%(unreadable)d of %(files)d report files are unreadable", counts)
    write_text(
        f"{warehouse.folder('extraction')}/report_files.json", json.dumps(counts)
    )
    return stored_pages


def read_extraction_counts(warehouse: Warehouse) -> DataFrame:
    """Read the ``files`` and ``unreadable`` counts recorded when the pages table was written."""
    reader = warehouse.spark.read.schema("files bigint, unreadable bigint")
    return reader.json(warehouse.folder("extraction"))


def read_notices(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Read bronze notices from ``upstream`` if given, otherwise from the raw tables."""
    if upstream:
        return upstream.read(tables.RECALLS_BRONZE)
    return read_archived_notices(spark, data_dir)


def read_recalls(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Read silver recalls from ``upstream`` if given, otherwise derive them from the raw tables."""
    if upstream:
        return upstream.read(tables.FOOD_RECALLS)
    return enrich_recalls(read_archived_notices(spark, data_dir))


def read_pages(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Read silver pages from ``upstream`` if given, otherwise derive them from the raw tables."""
    if upstream:
        return upstream.read(tables.GROCERY_DOCUMENTS)
    return extract_report_pages(read_archived_reports(spark, data_dir))


def retail_turnover(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write monthly turnover with decoded names, parsed months and numeric values."""
    warehouse = warehouse or Warehouse.scratch(spark)
    turnover = decode_retail(read_headline_rows(spark, data_dir, RETAIL))
    return warehouse.replace(tables.RETAIL_TURNOVER, turnover)


def food_price_index(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the quarterly price indexes with decoded names and numeric values."""
    warehouse = warehouse or Warehouse.scratch(spark)
    prices = decode_prices(read_headline_rows(spark, data_dir, CPI))
    return warehouse.replace(tables.FOOD_PRICE_INDEX, prices)


def food_recalls(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write every notice with its recall date, company, product and affected states."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.replace(tables.FOOD_RECALLS, read_recalls(spark, data_dir))


def grocery_documents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the text of every non-empty page of every readable report."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return store_report_pages(warehouse, read_archived_reports(spark, data_dir))


def _parse_obs_value(observations: DataFrame) -> Column:
    is_string = dict(observations.dtypes)["obs_value"] == "string"
    return parse_number("obs_value") if is_string else col("obs_value").cast("double")
