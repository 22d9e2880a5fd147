"""Twelve-month forecasts for series with sufficient history, evaluated on a holdout year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, median

from larderline.operators.series import lag_periods
from larderline.plans.retail.clean import (
    SERIES_COLUMNS,
    monthly_series_window,
    with_month_index,
    read_clean_turnover,
)
from larderline.storage.warehouse import Table, Warehouse

TURNOVER_FORECAST = Table(
    "turnover_forecast",
    "Monthly turnover forecasts beside the outcome and the year before",
)
FORECAST_ERRORS = Table(
    "turnover_forecast_errors",
    "Median relative error of the forecasts and of repeating last year",
)
MIN_HISTORY_MONTHS = 36
_LEVEL_MONTHS = 5


def forecast_year(clean: DataFrame, year: int) -> DataFrame:
    """Forecast each month of ``year`` from prior years, alongside ``actual`` and ``baseline``.

    Log turnover is modelled as a linear trend plus a monthly seasonal factor and a local level.
    Each component is a median, so it is robust to unit errors: the slope uses year-over-year
    changes, the factor uses detrended deviations from each year's median, and the level uses the
    last few months. A series needs three years of observations, including the full previous year.
    """
    series_window = Window.partitionBy(*SERIES_COLUMNS)
    cutoff_period = 12 * year - 1
    observations = with_month_index(clean.where(f"year(month) <= {year}")).selectExpr(
        *SERIES_COLUMNS,
        "period",
        "year(month) AS year",
        "month(month) AS month_of_year",
        "turnover",
        f"IF(period <= {cutoff_period} AND turnover > 0, ln(turnover), NULL) AS known",
    )
    yearly_change = col("known") - lag_periods("known", monthly_series_window(), 12)
    series_year_window = Window.partitionBy(*SERIES_COLUMNS, "year")
    monthly_stats = (
        observations.withColumn("yearly_change", yearly_change)
        .withColumn(
            "slope",
            coalesce(median("yearly_change").over(series_window) / 12, lit(0.0)),
        )
        .withColumn("flat", expr(f"known - slope * (period - {cutoff_period})"))
        .withColumn("swing", col("flat") - median("flat").over(series_year_window))
        .groupBy(*SERIES_COLUMNS, "month_of_year")
        .agg(
            expr("max(slope) AS slope"),
            expr("median(swing) AS factor"),
            expr(
                f"max(IF(period > {cutoff_period - _LEVEL_MONTHS}, flat, NULL)) AS recent"
            ),
            expr(f"count_if(year < {year}) AS history"),
            expr(f"max(IF(year = {year}, turnover, NULL)) AS actual"),
            expr(f"max(IF(year = {year - 1}, turnover, NULL)) AS baseline"),
        )
    )
    fitted = monthly_stats.withColumns(
        {
            "level": median(expr("recent - factor")).over(series_window),
            "history": F.sum("history").over(series_window),
            "last_year": count("baseline").over(series_window),
        }
    )
    return (
        fitted.where(f"history >= {MIN_HISTORY_MONTHS} AND last_year = 12")
        .withColumn("modelled", expr("exp(level + factor + slope * month_of_year)"))
        .selectExpr(
            *SERIES_COLUMNS,
            f"make_date({year}, month_of_year, 1) AS month",
            "IF(baseline > 0 AND modelled < double('inf'), modelled, baseline) AS forecast",
            "actual",
            "baseline",
        )
    )


def compute_holdout_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the median relative error of the forecast and the baseline, over positive actuals."""
    error_columns = [
        expr(f"percentile_approx(abs({name} - actual) / actual, 0.5) AS {name}_error")
        for name in ("forecast", "baseline")
    ]
    return forecasts.where("actual > 0").agg(expr("count(*) AS months"), *error_columns)


def store_forecast(warehouse: Warehouse, clean: DataFrame, year: int) -> DataFrame:
    """Store the forecasts for ``year`` and their holdout errors, and return the forecasts."""
    forecasts = warehouse.replace(TURNOVER_FORECAST, forecast_year(clean, year))
    warehouse.replace(FORECAST_ERRORS, compute_holdout_errors(forecasts))
    return forecasts


def turnover_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    year: int = 2025,
    upstream: Warehouse | None = None,
) -> DataFrame:
    """Forecast a year of turnover from prior years, for every series with sufficient history."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return store_forecast(
        warehouse, read_clean_turnover(spark, data_dir, upstream), year
    )
