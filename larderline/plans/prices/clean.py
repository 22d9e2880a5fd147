"""Clean price series: one ``cpi_index`` per ``region``, ``index_code`` and ``quarter``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from larderline.functions.numbers import parse_number
from larderline.functions.periods import is_quarter, quarter_ordinal
from larderline.operators.series import calendar_window, lag_periods
from larderline.plans.cleaning import CleaningSpec
from larderline.sources.feeds import CPI, read_headline_rows
from larderline.storage.warehouse import Table, Warehouse

SERIES_KEYS = ("region", "index_code")


def parsed_columns() -> dict[str, Column]:
    """Return expressions that parse ``quarter`` and ``cpi_index`` from a raw observation."""
    quarter = when(is_quarter("time_period"), col("time_period"))
    return {"quarter": quarter, "cpi_index": parse_number("obs_value")}


PRICE_CLEANING = CleaningSpec(
    table=Table(
        "cpi_clean", "One valid price index value per region, index and quarter"
    ),
    parsed=parsed_columns,
    rules={
        "valid_region": "region IS NOT NULL",
        "valid_index_code": "index_code IS NOT NULL",
        "valid_quarter": "quarter IS NOT NULL",
        "valid_cpi": "cpi_index > 0",
    },
    keys=(*SERIES_KEYS, "quarter"),
    value="cpi_index",
)


def with_base_index(prices: DataFrame) -> DataFrame:
    """Add ``period`` (the quarter ordinal) and ``base_index`` (the index one year earlier)."""
    with_period = prices.withColumn("period", quarter_ordinal("quarter"))
    window = calendar_window(SERIES_KEYS, "period")
    return with_period.withColumn("base_index", lag_periods("cpi_index", window, 4))


def read_clean_prices(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Read clean prices from ``upstream`` if given, otherwise derive them from the raw tables."""
    if upstream:
        return upstream.read(PRICE_CLEANING.table)
    return PRICE_CLEANING.clean(read_headline_rows(spark, data_dir, CPI))


def cpi_clean(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one valid index value per series and quarter, and quarantine invalid rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return PRICE_CLEANING.store(warehouse, read_headline_rows(spark, data_dir, CPI))
