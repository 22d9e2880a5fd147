"""Completeness metrics for the raw retail series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    xxhash64,
)

from larderline.functions.periods import is_month, parse_month
from larderline.plans.retail.clean import (
    SERIES_COLUMNS,
    monthly_series_window,
    with_month_index,
)
from larderline.sources.archive import read_table
from larderline.sources.feeds import RETAIL, read_headline_rows
from larderline.storage.warehouse import Table, Warehouse

ACTIVE_SERIES_SKETCHES = Table(
    "active_series_sketches",
    "Per month, a HyperLogLog sketch of the series that reported",
)
# 2^15 registers give a standard error of 0.6%.
_SKETCH_PRECISION = 15


def profile_series_quality(observations: DataFrame) -> DataFrame:
    """Profile each raw series: date range, invalid periods, and duplicate and missing months."""
    monthly_counts = observations.groupBy(
        *SERIES_COLUMNS, parse_month("time_period").alias("month")
    ).agg(expr("count(*) AS rows"))
    gap = col("period") - lag("period").over(monthly_series_window()) - 1
    return (
        with_month_index(monthly_counts)
        .withColumn("gap", coalesce(gap, lit(0)))
        .groupBy(*SERIES_COLUMNS)
        .agg(
            expr("sum(rows) AS row_count"),
            expr("sum(IF(month IS NULL, rows, 0)) AS bad_periods"),
            expr("min(month) AS first_month"),
            expr("max(month) AS last_month"),
            expr("int(count_if(month IS NOT NULL AND rows > 1)) AS repeated_months"),
            expr("int(sum(gap)) AS missing_months"),
            expr("max(gap) AS longest_gap"),
        )
    )


def build_monthly_sketches(observations: DataFrame) -> DataFrame:
    """Count ``observations`` and build a HyperLogLog ``sketch`` of distinct series per ``month``."""
    valid_observations = observations.dropna(subset=SERIES_COLUMNS).where(
        is_month("time_period")
    )
    return valid_observations.groupBy(expr("time_period AS month")).agg(
        expr("count(*) AS observations"),
        hll_sketch_agg(xxhash64(*SERIES_COLUMNS), _SKETCH_PRECISION).alias("sketch"),
    )


def active_series(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into estimates for each month, each year and the period ``all``."""
    period_sketches = sketches.withColumn(
        "period", expr("explode(array(month, left(month, 4), 'all'))")
    )
    return period_sketches.groupBy("period").agg(
        expr("sum(observations) AS observations"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("series_estimate"),
    )


def series_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps and duplicate months that distort row-based averages and growth rates."""
    return profile_series_quality(read_headline_rows(spark, data_dir, RETAIL))


def approx_active_series(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate how many series reported per month, per year and overall, from stored sketches."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sketches = build_monthly_sketches(read_table(spark, data_dir, RETAIL.raw_table))
    return active_series(warehouse.replace(ACTIVE_SERIES_SKETCHES, sketches))
