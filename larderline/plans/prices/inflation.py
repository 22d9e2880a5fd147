"""Inflation metrics from the clean price series, and their relationship to turnover."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, try_divide, when

from larderline.functions.codes import ALL_GROUPS_INDEX, FOOD_INDEX, FOOD_INDUSTRY
from larderline.functions.numbers import percent_change
from larderline.operators.joins import join_lookup
from larderline.plans.prices.clean import (
    SERIES_KEYS,
    read_clean_prices,
    with_base_index,
)
from larderline.plans.retail.clean import read_clean_turnover
from larderline.plans.retail.trends import aggregate_complete_quarters
from larderline.storage.scratch import snapshot
from larderline.storage.warehouse import Warehouse


def compare_food_to_headline(prices: DataFrame) -> DataFrame:
    """Compute year-over-year food and all-groups inflation and their gap per region and quarter."""
    yoy_pct = percent_change(col("cpi_index"), col("base_index"))
    agg_exprs = [
        F.max(when(col("index_code") == code, yoy_pct)).alias(name)
        for name, code in (
            ("food_yoy_pct", FOOD_INDEX),
            ("all_groups_yoy_pct", ALL_GROUPS_INDEX),
        )
    ]
    # Each region has only these two series, so the window and the aggregation can share a shuffle.
    by_region = _filter_headline_indexes(prices).repartition("region")
    pivoted = with_base_index(by_region).groupBy("region", "quarter").agg(*agg_exprs)
    return pivoted.selectExpr("*", "food_yoy_pct - all_groups_yoy_pct AS gap_points")


def compute_inflation_breadth(prices: DataFrame, threshold_pct: float) -> DataFrame:
    """Count goods with annual inflation above a threshold or below zero, per region and quarter."""
    goods = with_base_index(
        prices.where(~col("index_code").isin(FOOD_INDEX, ALL_GROUPS_INDEX))
    )
    yoy_pct = percent_change(col("cpi_index"), col("base_index"))
    counts = (
        goods.where("base_index IS NOT NULL")
        .groupBy("region", "quarter")
        .agg(
            expr("count(*) AS goods"),
            count_if(yoy_pct > threshold_pct).alias("rising_fast"),
            count_if(yoy_pct < 0).alias("falling"),
        )
    )
    return counts.selectExpr("*", "rising_fast / goods * 100 AS rising_fast_pct")


def rebase_index(prices: DataFrame, year: int) -> DataFrame:
    """Add ``rebased_index``, which averages 100 over ``year``; null if that year is incomplete."""
    window = Window.partitionBy(*SERIES_KEYS)
    year_index = when(col("quarter").startswith(f"{year:04d}-"), col("cpi_index"))
    base_avg = when(count(year_index).over(window) == 4, avg(year_index).over(window))
    return prices.withColumn("rebased_index", try_divide("cpi_index", base_avg) * 100)


def deflate_turnover(clean: DataFrame, prices: DataFrame) -> DataFrame:
    """Deflate quarterly turnover by regional CPI: the food index for food, otherwise all groups."""
    deflator = f"IF(industry = '{FOOD_INDUSTRY}', '{FOOD_INDEX}', '{ALL_GROUPS_INDEX}')"
    quarters = aggregate_complete_quarters(clean).withColumn(
        "index_code", expr(deflator)
    )
    indexes = snapshot(
        with_base_index(_filter_headline_indexes(prices)).drop("quarter")
    )
    return join_lookup(
        quarters, indexes, [*SERIES_KEYS, "period"], rows_are_costly=True
    ).selectExpr(
        "region",
        "industry",
        "quarter",
        "turnover AS nominal_turnover",
        "cpi_index",
        "turnover * 100 / cpi_index AS real_turnover",
        "try_divide(turnover * 100 / cpi_index, base * 100 / base_index) AS real_yoy_ratio",
    )


def compute_lagged_correlations(
    clean: DataFrame, prices: DataFrame, max_lag: int = 4, min_pairs: int = 8
) -> DataFrame:
    """Correlate each series' year-over-year growth with its region's lagged food inflation."""
    food_prices = with_base_index(prices.where(col("index_code") == FOOD_INDEX))
    lagged_inflation = (
        food_prices.where("base_index IS NOT NULL")
        .withColumn("lag_quarters", expr(f"explode(sequence(0, {max_lag}))"))
        .groupBy("region", expr("period + lag_quarters AS period"))
        .agg(
            expr(
                "collect_list(struct(lag_quarters, cpi_index / base_index AS rise)) AS lags"
            )
        )
    )
    quarters = aggregate_complete_quarters(clean).where("base > 0")
    pairs = join_lookup(
        quarters,
        snapshot(lagged_inflation),
        ["region", "period"],
        "inner",
        rows_are_costly=True,
    )
    pearson = (
        "try_divide(covar_pop(growth, rise), stddev_pop(growth) * stddev_pop(rise))"
    )
    return (
        pairs.selectExpr(
            "region", "industry", "turnover / base AS growth", "inline(lags)"
        )
        .groupBy("region", "industry", "lag_quarters")
        .agg(
            expr("int(count(*)) AS pairs"),
            expr(
                f"IF(min(growth) < max(growth) AND min(rise) < max(rise), {pearson}, NULL)"
            ).alias("correlation"),
        )
        .where(col("pairs") >= min_pairs)
    )


def food_headline_gap(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Compare food inflation with all-groups inflation in every region and quarter."""
    return compare_food_to_headline(read_clean_prices(spark, data_dir, upstream))


def inflation_breadth(
    spark: SparkSession,
    data_dir: str,
    threshold_pct: float = 3.0,
    upstream: Warehouse | None = None,
) -> DataFrame:
    """Measure inflation breadth as the share of goods with annual inflation above a threshold."""
    return compute_inflation_breadth(
        read_clean_prices(spark, data_dir, upstream), threshold_pct
    )


def cpi_rebase(
    spark: SparkSession,
    data_dir: str,
    year: int = 2020,
    upstream: Warehouse | None = None,
) -> DataFrame:
    """Rebase all price series to a common year, so that regions and goods can be compared."""
    return rebase_index(read_clean_prices(spark, data_dir, upstream), year)


def real_turnover(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Return quarterly turnover deflated by regional CPI, with real year-over-year growth."""
    turnover = read_clean_turnover(spark, data_dir, upstream)
    return deflate_turnover(turnover, read_clean_prices(spark, data_dir, upstream))


def growth_inflation_correlation(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Correlate each series' growth with food inflation at lags of up to four quarters."""
    turnover = read_clean_turnover(spark, data_dir, upstream)
    return compute_lagged_correlations(
        turnover, read_clean_prices(spark, data_dir, upstream)
    )


def _filter_headline_indexes(prices: DataFrame) -> DataFrame:
    return prices.where(col("index_code").isin(FOOD_INDEX, ALL_GROUPS_INDEX))
