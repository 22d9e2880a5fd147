"""Time-series analysis of clean turnover, by calendar month so that gaps do not misalign windows.

Each transformation shuffles the clean rows once, by series.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    last,
    lead,
    ln,
    median,
    regr_slope,
    row_number,
    try_divide,
    when,
)

from larderline.functions.numbers import percent_change
from larderline.functions.periods import quarter_of
from larderline.operators.series import calendar_window, lag_periods, trailing_window
from larderline.plans.retail.clean import (
    KEY_COLUMNS,
    SERIES_COLUMNS,
    monthly_series_window,
    with_month_index,
    read_clean_turnover,
)
from larderline.storage.warehouse import Warehouse

# Upper quartile of the standard normal distribution; converts deviations in MAD units to z-scores.
_NORMAL_QUARTILE = 0.6745


def with_yearly_change(clean: DataFrame) -> DataFrame:
    """Add ``period``, the ``base`` turnover of the same month a year earlier, and ``yoy_pct``."""
    with_base = with_month_index(clean).withColumn(
        "base", lag_periods("turnover", monthly_series_window(), 12)
    )
    return with_base.withColumn("yoy_pct", percent_change(col("turnover"), col("base")))


def compute_rolling_summary(clean: DataFrame) -> DataFrame:
    """Compute rolling averages over 3 and 12 calendar months, and year-over-year growth."""
    window_12m = trailing_window(monthly_series_window(), 12)
    return with_month_index(clean).select(
        *KEY_COLUMNS,
        "turnover",
        avg("turnover")
        .over(trailing_window(monthly_series_window(), 3))
        .alias("avg_3m"),
        avg("turnover").over(window_12m).alias("avg_12m"),
        count("turnover").over(window_12m).cast("int").alias("months_in_12m"),
        percent_change(
            col("turnover"), lag_periods("turnover", monthly_series_window(), 12)
        ).alias("yoy_pct"),
    )


def fill_gaps(clean: DataFrame) -> DataFrame:
    """Linearly interpolate the missing months within each series and flag them as ``filled``."""
    intervals = with_month_index(clean).withColumns(
        {
            "width": lead("period").over(monthly_series_window()) - col("period"),
            "rise": lead("turnover").over(monthly_series_window()) - col("turnover"),
        }
    )
    exploded = intervals.withColumn(
        "step", expr("explode(sequence(0, coalesce(width - 1, 0)))")
    )
    return exploded.selectExpr(
        *SERIES_COLUMNS,
        "add_months(month, step) AS month",
        "IF(step = 0, turnover, turnover + rise * (step / width)) AS turnover",
        "step > 0 AS filled",
    )


def compute_fiscal_year_to_date(clean: DataFrame) -> DataFrame:
    """Compute fiscal year-to-date turnover (from July) and its prior-year equivalent."""
    ytd_window = calendar_window([*SERIES_COLUMNS, "fiscal_year"], "period")
    ytd = (
        with_month_index(clean.repartition(*SERIES_COLUMNS))
        .withColumn("fiscal_year", expr("year(month) + IF(month(month) >= 7, 1, 0)"))
        .withColumns(
            {
                "ytd_turnover": F.sum("turnover").over(ytd_window),
                "ytd_months": count("turnover").over(ytd_window).cast("int"),
            }
        )
    )
    year_ago_window = monthly_series_window().rangeBetween(
        Window.unboundedPreceding, -12
    )
    in_prior_year = last("fiscal_year").over(year_ago_window) == expr("fiscal_year - 1")
    prior_ytd = when(in_prior_year, last("ytd_turnover").over(year_ago_window))
    return ytd.select(
        *KEY_COLUMNS,
        "fiscal_year",
        "ytd_turnover",
        "ytd_months",
        prior_ytd.alias("prior_ytd_turnover"),
    )


def aggregate_complete_quarters(clean: DataFrame) -> DataFrame:
    """Sum ``turnover`` for each quarter with all three months, and add the prior-year ``base``.

    ``quarter`` is the quarter's label and ``period`` is its sequential index.
    """
    window_3m = trailing_window(monthly_series_window(), 3)
    rolling_totals = with_month_index(clean).select(
        *KEY_COLUMNS,
        "period",
        F.sum("turnover").over(window_3m).alias("turnover"),
        count("turnover").over(window_3m).alias("months"),
    )
    return rolling_totals.where("months = 3 AND month(month) IN (3, 6, 9, 12)").select(
        *SERIES_COLUMNS,
        quarter_of("month").alias("quarter"),
        expr("int(period div 3) AS period"),
        "turnover",
        lag_periods("turnover", monthly_series_window(), 12).alias("base"),
    )


def detect_downturns(clean: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive months of year-over-year decline."""
    last_month = F.max("month").over(Window.partitionBy(*SERIES_COLUMNS))
    yoy_changes = with_yearly_change(clean).withColumn("last_month", last_month)
    streak_id = col("period") - row_number().over(monthly_series_window())
    return (
        yoy_changes.where("turnover < base")
        .withColumn("run", streak_id)
        .groupBy(*SERIES_COLUMNS, "run")
        .agg(
            expr("min(month) AS start_month"),
            expr("max(month) AS end_month"),
            expr("int(count(*)) AS months"),
            expr("min(yoy_pct) AS worst_yoy_pct"),
            expr("bool_or(month = last_month) AS ongoing"),
        )
        .where(col("months") >= min_months)
        .drop("run")
    )


def detect_anomalies(
    clean: DataFrame, min_ratios: int = 24, threshold: float = 3.5
) -> DataFrame:
    """Find months whose year-over-year ratio is an outlier in its series, by robust z-score."""
    series_window = Window.partitionBy(*SERIES_COLUMNS)
    yoy_changes = with_yearly_change(clean).where("base > 0")
    deviations = yoy_changes.withColumn("ratio", expr("turnover / base")).withColumns(
        {
            "deviation": col("ratio") - median("ratio").over(series_window),
            "ratios": count("ratio").over(series_window),
        }
    )
    median_abs_dev = median(F.abs("deviation")).over(series_window)
    return (
        deviations.where(col("ratios") >= min_ratios)
        .withColumn(
            "score", try_divide(_NORMAL_QUARTILE * col("deviation"), median_abs_dev)
        )
        .where(F.abs("score") > threshold)
        .select(*KEY_COLUMNS, "turnover", "ratio", "score")
    )


def fit_growth_trend(clean: DataFrame, min_observations: int = 24) -> DataFrame:
    """Fit a log-linear least-squares trend to the positive turnover values of each series."""
    series_window = Window.partitionBy(*SERIES_COLUMNS)
    log_turnover = with_month_index(clean.where("turnover > 0")).withColumn(
        "level", ln("turnover")
    )
    with_fit_params = log_turnover.withColumns(
        {
            "slope": regr_slope("level", "period").over(series_window),
            "mean_level": avg("level").over(series_window),
            "mean_period": avg("period").over(series_window),
        }
    )
    return (
        with_fit_params.withColumn(
            "fitted", expr("mean_level + slope * (period - mean_period)")
        )
        .groupBy(*SERIES_COLUMNS)
        .agg(
            expr("int(count(*)) AS observations"),
            expr("exp(12 * max(slope)) AS annual_factor"),
            expr("exp(max_by(fitted, period)) AS fitted_last"),
            expr("exp(stddev_pop(level - fitted)) AS residual_factor"),
        )
        .where(col("observations") >= min_observations)
    )


def retail_calendar_summary(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Return rolling averages and year-over-year growth for each series, by calendar month."""
    return compute_rolling_summary(read_clean_turnover(spark, data_dir, upstream))


def retail_gap_fill(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Return each series on a complete monthly calendar, with missing months interpolated."""
    return fill_gaps(read_clean_turnover(spark, data_dir, upstream))


def retail_fiscal_ytd(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Return fiscal year-to-date turnover for each series, with its prior-year equivalent."""
    return compute_fiscal_year_to_date(read_clean_turnover(spark, data_dir, upstream))


def decline_streaks(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Return sustained downturns: three or more consecutive months of year-over-year decline."""
    return detect_downturns(read_clean_turnover(spark, data_dir, upstream))


def turnover_anomalies(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Return each series' outliers in year-over-year change, such as unit errors and shocks."""
    return detect_anomalies(read_clean_turnover(spark, data_dir, upstream))


def turnover_trend_fit(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Return the long-run growth rate of series with at least 24 months of positive turnover."""
    return fit_growth_trend(read_clean_turnover(spark, data_dir, upstream))
