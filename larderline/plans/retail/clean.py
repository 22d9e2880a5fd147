"""Clean retail series: one ``turnover`` per ``region``, ``industry`` and ``month``."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec

from larderline.functions.numbers import parse_number
from larderline.functions.periods import month_ordinal, parse_month
from larderline.operators.series import calendar_window
from larderline.plans.cleaning import CleaningSpec
from larderline.sources.feeds import RETAIL, read_headline_rows
from larderline.storage.warehouse import Table, Warehouse

SERIES_COLUMNS = ("region", "industry")
KEY_COLUMNS = (*SERIES_COLUMNS, "month")

KEY_RULES = {
    "valid_region": "region IS NOT NULL",
    "valid_industry": "industry IS NOT NULL",
    "valid_month": "month IS NOT NULL",
}


def parsed_columns() -> dict[str, Column]:
    """Return expressions parsing ``month`` and ``turnover`` from a raw observation or revision."""
    return {"month": parse_month("time_period"), "turnover": parse_number("obs_value")}


RETAIL_CLEANING = CleaningSpec(
    table=Table(
        "retail_clean",
        "One valid turnover, in millions, per region, industry and month",
    ),
    parsed=parsed_columns,
    rules={**KEY_RULES, "valid_turnover": "turnover >= 0"},
    keys=KEY_COLUMNS,
    value="turnover",
)


def with_month_index(clean: DataFrame) -> DataFrame:
    """Add ``period``, the month index that ``monthly_series_window`` orders by."""
    return clean.withColumn("period", month_ordinal("month"))


def monthly_series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by ``period`` from ``with_month_index``."""
    return calendar_window(SERIES_COLUMNS, "period")


def read_clean_turnover(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Read the clean rows from ``upstream`` if given; otherwise derive them from the raw tables."""
    if upstream:
        return upstream.read(RETAIL_CLEANING.table)
    return RETAIL_CLEANING.clean(read_headline_rows(spark, data_dir, RETAIL))


def retail_clean(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store one valid turnover per series and month, and quarantine the invalid rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    observations = read_headline_rows(spark, data_dir, RETAIL)
    return RETAIL_CLEANING.store(warehouse, observations)
