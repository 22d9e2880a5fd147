"""Seasonal factors, seasonal adjustment and clustering of series by seasonal profile."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    try_divide,
    when,
)

from larderline.functions.numbers import percent_change
from larderline.operators.joins import join_lookup
from larderline.operators.series import lag_periods
from larderline.plans.retail.clean import (
    KEY_COLUMNS,
    SERIES_COLUMNS,
    monthly_series_window,
    with_month_index,
    read_clean_turnover,
)
from larderline.storage.scratch import Snapshot, materialize, snapshot
from larderline.storage.warehouse import Table, Warehouse

SEASONAL_CLUSTERS = Table(
    "seasonal_clusters",
    "The mean seasonal profile, January to December, and size of each segment",
)
_PROFILES_PER_TASK = 20_000
_SEED = 12


def compute_seasonal_factors(clean: DataFrame) -> DataFrame:
    """Compute the median ratio to a centred 12-month moving average per series and month of year.

    Each series' twelve factors are normalised to average 1. Series missing a month are dropped.
    """
    range_window = monthly_series_window().rangeBetween
    trend = (
        F.sum("turnover").over(range_window(-6, 5))
        + F.sum("turnover").over(range_window(-5, 6))
    ) / 24
    has_full_window = (
        lead("period", 6).over(monthly_series_window())
        - lag("period", 6).over(monthly_series_window())
        == 12
    )
    median_ratios = (
        with_month_index(clean)
        .withColumn("trend", when(has_full_window, trend))
        .where("trend > 0")
        .groupBy(*SERIES_COLUMNS, expr("month(month) AS month_of_year"))
        .agg(
            expr("int(count(*)) AS ratios"), expr("median(turnover / trend) AS typical")
        )
    )
    series_window = Window.partitionBy(*SERIES_COLUMNS)
    normalised = median_ratios.withColumns(
        {
            "seasonal_index": try_divide("typical", avg("typical").over(series_window)),
            "months": count("typical").over(series_window),
        }
    )
    return normalised.where("months = 12").select(
        *SERIES_COLUMNS, "month_of_year", "ratios", "seasonal_index"
    )


def apply_seasonal_adjustment(clean: DataFrame) -> DataFrame:
    """Add ``adjusted_turnover`` and its month-over-month change to materialized clean rows.

    Both are null for a series that is too short to have seasonal factors.
    """
    factors = compute_seasonal_factors(clean).drop("ratios")
    observations = with_month_index(clean).withColumn("month_of_year", F.month("month"))
    adjusted = observations.join(
        factors, [*SERIES_COLUMNS, "month_of_year"], "left"
    ).withColumn("adjusted_turnover", try_divide("turnover", "seasonal_index"))
    previous_turnover = lag_periods("adjusted_turnover", monthly_series_window(), 1)
    change_pct = percent_change(col("adjusted_turnover"), previous_turnover)
    return adjusted.select(
        *KEY_COLUMNS,
        "turnover",
        "seasonal_index",
        "adjusted_turnover",
        change_pct.alias("monthly_change_pct"),
    )


def build_seasonal_profiles(factors: DataFrame) -> DataFrame:
    """Collect each series' twelve factors into a ``profile`` array, ordered by month."""
    profile_expr = (
        "sort_array(collect_list(struct(month_of_year, seasonal_index))).seasonal_index"
    )
    non_null_factors = factors.where("seasonal_index IS NOT NULL")
    return non_null_factors.groupBy(*SERIES_COLUMNS).agg(
        expr(f"{profile_expr} AS profile")
    )


def cluster_seasonal_profiles(
    warehouse: Warehouse, profiles: DataFrame, num_clusters: int = 5, tasks: int = 8
) -> DataFrame:
    """Assign each series a k-means ``cluster`` and its ``distance`` to the stored centroid.

    The fit uses ``tasks`` partitions, or more for large inputs. Given the same value, results are
    reproducible on any Spark cluster.
    """
    assignments = _assign_clusters(snapshot(profiles), num_clusters, tasks)
    mean_profile = array([expr(f"avg(profile[{month}])") for month in range(12)])
    summary = assignments.groupBy("cluster").agg(
        mean_profile.alias("mean_profile"), expr("count(*) AS size")
    )
    centroids = snapshot(warehouse.replace(SEASONAL_CLUSTERS, summary))
    squared_distance_expr = " + ".join(
        f"pow(profile[{month}] - mean_profile[{month}], 2)" for month in range(12)
    )
    return join_lookup(assignments, centroids, ["cluster"]).selectExpr(
        *SERIES_COLUMNS, "cluster", f"sqrt({squared_distance_expr}) AS distance"
    )


def seasonal_indices(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Return the monthly seasonal factors for every series."""
    return compute_seasonal_factors(read_clean_turnover(spark, data_dir, upstream))


def retail_seasonally_adjusted(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Return seasonally adjusted turnover, so that consecutive months can be compared."""
    return apply_seasonal_adjustment(
        materialize(read_clean_turnover(spark, data_dir, upstream))
    )


def seasonal_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    tasks: int = 8,
    upstream: Warehouse | None = None,
) -> DataFrame:
    """Group the series into five clusters by seasonal profile."""
    warehouse = warehouse or Warehouse.scratch(spark)
    profiles = build_seasonal_profiles(
        compute_seasonal_factors(read_clean_turnover(spark, data_dir, upstream))
    )
    return cluster_seasonal_profiles(warehouse, profiles, tasks=tasks)


def _assign_clusters(profiles: Snapshot, num_clusters: int, tasks: int) -> DataFrame:
    k = profiles.rows.select("profile").distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.rows.withColumn("cluster", lit(0))
    features = profiles.rows.withColumn("features", array_to_vector(col("profile")))
    # Seeded initialisation samples by row position, so partitioning and order must be deterministic.
    tasks = max(tasks, math.ceil(profiles.count / _PROFILES_PER_TASK))
    sorted_features = features.repartition(tasks, *SERIES_COLUMNS).sortWithinPartitions(
        *SERIES_COLUMNS
    )
    kmeans = KMeans(k=k, seed=_SEED, maxIter=100, tol=1e-6, predictionCol="cluster")
    return kmeans.fit(sorted_features).transform(features).drop("features")
