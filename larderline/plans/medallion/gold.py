"""Gold layer: rolling averages and year-over-year growth per series.

Window frames are row-based, not calendar-based, so missing or duplicate periods shift them.
Duplicates are retained, so series size is unbounded and windows are computed via ``OrderedGroups``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, lag, when

from larderline.functions.numbers import percent_change, round_half_up
from larderline.operators.ordered_groups import OrderedGroups
from larderline.plans.medallion import tables
from larderline.plans.medallion.silver import decode_prices, decode_retail
from larderline.sources.feeds import CPI, RETAIL, read_headline_rows
from larderline.storage.warehouse import Warehouse

MONTHS_PER_YEAR = 12
QUARTERS_PER_YEAR = 4
DECIMALS = 2
RETAIL_SERIES_KEYS = ("state", "industry")
TURNOVER_MEASURES = ("turnover_3m_avg", "turnover_12m_avg", "yoy_growth_pct")


def rolling_average(value: str, window: WindowSpec, width: int) -> Column:
    """Average the non-null values in the current row and up to ``width - 1`` preceding rows."""
    return avg(value).over(window.rowsBetween(1 - width, 0))


def percent_growth(value: str, window: WindowSpec, offset: int) -> Column:
    """Return the percent change from the value ``offset`` rows earlier."""
    return percent_change(col(value), lag(value, offset).over(window))


def turnover_measures(value: str, window: WindowSpec) -> dict[str, Column]:
    """Return the unrounded ``TURNOVER_MEASURES`` expressions for a monthly series."""
    return {
        "turnover_3m_avg": rolling_average(value, window, 3),
        "turnover_12m_avg": rolling_average(value, window, MONTHS_PER_YEAR),
        "yoy_growth_pct": percent_growth(value, window, MONTHS_PER_YEAR),
    }


def round_measures(rows: DataFrame, *measures: str) -> DataFrame:
    """Round the given columns to the published precision."""
    return rows.withColumns({name: round_half_up(name, DECIMALS) for name in measures})


def summarise_retail(turnover: DataFrame, tasks: int | None = None) -> DataFrame:
    """Add rolling averages and year-over-year growth to stored silver turnover rows."""
    groups = OrderedGroups.of(
        turnover, RETAIL_SERIES_KEYS, ["month", "turnover_millions"]
    )
    groups = groups.in_tasks(tasks) if tasks else groups
    with_measures = groups.with_neighbours(
        lambda window: turnover_measures("turnover_millions", window),
        before=MONTHS_PER_YEAR,
    )
    return round_measures(with_measures.rows(), *TURNOVER_MEASURES)


def years_to_reprocess(year_stats: DataFrame) -> DataFrame:
    """Return the years of each series needed to recompute its summary after rows are added.

    ``year_stats`` holds each year's row count (``size``) and a ``has_new`` flag. ``changes`` is
    true if a year has new rows or starts less than one window frame after a year that does. The
    other returned years only provide lookback rows.
    """
    asc_window = Window.partitionBy(*RETAIL_SERIES_KEYS).orderBy("year")
    desc_window = Window.partitionBy(*RETAIL_SERIES_KEYS).orderBy(desc("year"))
    end_of_last_new = F.max(expr("IF(has_new, stop, NULL)")).over(asc_window)
    start_of_next_new = F.min(expr("IF(has_new, stop - size, NULL)")).over(desc_window)
    return (
        year_stats.withColumn("stop", F.sum("size").over(asc_window))
        .withColumn("changes", expr("stop - size") - end_of_last_new < MONTHS_PER_YEAR)
        .withColumn("leads_in", start_of_next_new - col("stop") < MONTHS_PER_YEAR)
        .where("changes OR leads_in")
        .selectExpr(*RETAIL_SERIES_KEYS, "year", "changes IS TRUE AS changes")
    )


def years_with_lookback(year_stats: DataFrame, is_target: Column) -> DataFrame:
    """Return each series' target years and the lookback years their windows need, with ``size``."""
    asc_window = Window.partitionBy(*RETAIL_SERIES_KEYS).orderBy("year")
    desc_window = Window.partitionBy(*RETAIL_SERIES_KEYS).orderBy(desc("year"))
    start_of_next_target = F.min(when(is_target, expr("stop - size"))).over(desc_window)
    return (
        year_stats.withColumn("stop", F.sum("size").over(asc_window))
        .withColumn("distance", start_of_next_target - col("stop"))
        .where(col("distance") < MONTHS_PER_YEAR)
        .select(*RETAIL_SERIES_KEYS, "year", "size")
    )


def summarise_prices(prices: DataFrame) -> DataFrame:
    """Add the year-over-year change to stored silver price rows."""
    groups = OrderedGroups.of(
        prices, ["state", "index_category"], ["quarter", "cpi_index"]
    )
    with_measures = groups.with_neighbours(
        lambda window: {
            "yoy_change_pct": percent_growth("cpi_index", window, QUARTERS_PER_YEAR)
        },
        before=QUARTERS_PER_YEAR,
    )
    return round_measures(with_measures.rows(), "yoy_change_pct")


def retail_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write silver turnover, then its 3- and 12-month averages and year-over-year growth."""
    warehouse = warehouse or Warehouse.scratch(spark)
    decoded = decode_retail(read_headline_rows(spark, data_dir, RETAIL))
    turnover = warehouse.replace(tables.RETAIL_TURNOVER, decoded)
    return warehouse.replace(tables.RETAIL_SUMMARY, summarise_retail(turnover))


def food_inflation_yoy(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the silver price indexes, then their year-over-year inflation by state and category."""
    warehouse = warehouse or Warehouse.scratch(spark)
    decoded = decode_prices(read_headline_rows(spark, data_dir, CPI))
    prices = warehouse.replace(tables.FOOD_PRICE_INDEX, decoded)
    return warehouse.replace(tables.FOOD_INFLATION_YOY, summarise_prices(prices))
