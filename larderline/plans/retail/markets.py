"""Cross-series analysis of clean turnover: market shares, rankings, totals and benchmarks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    lag,
    lit,
    percentile_approx,
    row_number,
    when,
)

from larderline.concurrency import task_count_for_rows
from larderline.operators.graph import sum_subtrees
from larderline.operators.joins import join_lookup
from larderline.operators.latest import latest_per_key
from larderline.operators.ordered_groups import OrderedGroups
from larderline.operators.skew import reduce_in_bounded_tasks
from larderline.plans.requests import read_code_lists
from larderline.plans.retail.clean import (
    KEY_COLUMNS,
    SERIES_COLUMNS,
    read_clean_turnover,
)
from larderline.plans.retail.trends import with_yearly_change
from larderline.storage.scratch import materialize, snapshot
from larderline.storage.warehouse import Warehouse

# Maps each headline industry code to its column name in the pivoted table.
INDUSTRY_COLUMNS = {
    "20": "food",
    "41": "clothing",
    "42": "department_stores",
    "43": "household_goods",
    "44": "other_retailing",
    "45": "cafes",
}
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The quantile sketch's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1_000


def compute_market_shares(clean: DataFrame) -> DataFrame:
    """Compute each materialized clean row's turnover share and rank within its region and month.

    Uses ``OrderedGroups`` because the number of product lines per region is unbounded.
    """
    with_sort_key = clean.withColumn("standing", expr("-turnover"))
    market_groups = OrderedGroups.of(with_sort_key, ["region", "month"], ["standing"])
    if num_tasks := task_count_for_rows(clean.sparkSession, clean.count()):
        market_groups = market_groups.in_tasks(num_tasks)
    ranked = (
        market_groups.with_neighbours(
            lambda window: {"above": lag("turnover").over(window)}, before=1
        )
        .with_total("region_total", F.sum, col("turnover"))
        .with_running("row", F.sum, lit(1))
        .with_running("share_rank", F.max, expr("IF(above = turnover, NULL, int(row))"))
    )
    share_expr = "try_divide(turnover, region_total) * 100 AS share_pct"
    return ranked.rows().selectExpr(
        *KEY_COLUMNS, "turnover", "region_total", share_expr, "share_rank"
    )


def rank_industries_by_growth(clean: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` industries by year-over-year growth per region and month.

    Spark applies the top-N limit in each task before the shuffle, so large regions cause no skew.
    """
    rank_window = Window.partitionBy("region", "month").orderBy(
        desc("yoy_pct"), "industry"
    )
    return (
        with_yearly_change(clean)
        .where("base > 0")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select("region", "month", "place", "industry", "turnover", "yoy_pct")
    )


def compute_growth_contributions(clean: DataFrame) -> DataFrame:
    """Compute the percentage points each industry adds to its region's year-over-year growth.

    Only industries that reported in both years are included, so entries and exits have no effect.
    """
    yoy_changes = materialize(
        with_yearly_change(clean)
        .where("base IS NOT NULL")
        .selectExpr(*KEY_COLUMNS, "base", "turnover - base AS change")
    )
    group_keys = ["region", "month"]

    def sum_by_region_month(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            expr("sum(region_base) AS region_base"),
            expr("sum(region_change) AS region_change"),
        )

    partial_totals = yoy_changes.selectExpr(
        *group_keys, "base AS region_base", "change AS region_change"
    )
    region_totals = snapshot(
        reduce_in_bounded_tasks(partial_totals, group_keys, sum_by_region_month)
    )
    return join_lookup(
        yoy_changes, region_totals, group_keys, rows_are_stored=True
    ).selectExpr(
        *KEY_COLUMNS,
        "change",
        "try_divide(change, region_base) * 100 AS contribution_points",
        "try_divide(region_change, region_base) * 100 AS region_yoy_pct",
    )


def compute_yearly_totals(clean: DataFrame) -> DataFrame:
    """Sum ``turnover`` and count ``observations`` per series and calendar ``year``."""
    return clean.groupBy(*SERIES_COLUMNS, expr("year(month) AS year")).agg(
        expr("sum(turnover) AS turnover"), expr("count(*) AS observations")
    )


def build_turnover_cube(clean: DataFrame) -> DataFrame:
    """Build a cube of totals by region, industry and year; a null dimension means all values."""
    cube = compute_yearly_totals(clean).cube(*SERIES_COLUMNS, "year")
    return cube.agg(
        expr("sum(turnover) AS turnover"),
        expr("sum(observations) AS observations"),
        count_distinct(*SERIES_COLUMNS).alias("series_count"),
    ).where("observations > 0")


def pivot_industries(clean: DataFrame) -> DataFrame:
    """Pivot turnover by region and month: a column per headline industry and one for the rest."""
    industry_totals = [
        expr(f"sum(IF(industry = '{code}', turnover, NULL)) AS {column}")
        for code, column in INDUSTRY_COLUMNS.items()
    ]
    remaining_turnover = when(
        ~col("industry").isin(list(INDUSTRY_COLUMNS)), col("turnover")
    )
    return clean.groupBy("region", "month").agg(
        *industry_totals, F.sum(remaining_turnover).alias("remaining")
    )


def roll_up_regions(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Sum yearly turnover per industry over each region and all of its descendants."""
    regions = latest_per_key(
        codes.where("dimension = 'REGION'"), ["code"], ["is_standard"]
    )
    parent_edges = regions.selectExpr("code AS node", "parent_code AS parent")
    node_totals = compute_yearly_totals(clean).selectExpr(
        "region AS node", "industry", "year", "turnover", "1L AS regions"
    )
    return sum_subtrees(
        node_totals, parent_edges, ["industry", "year"]
    ).withColumnRenamed("node", "region")


def compute_turnover_quantiles(clean: DataFrame) -> DataFrame:
    """Compute approximate quantiles of monthly turnover across regions, per industry and year."""
    quantile_array = percentile_approx(
        "turnover", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    aggregated = clean.groupBy("industry", expr("year(month) AS year")).agg(
        expr("count(*) AS observations"), quantile_array.alias("found")
    )
    quantile_exprs = [
        f"found[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return aggregated.selectExpr("industry", "year", "observations", *quantile_exprs)


def industry_share(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Return each industry's turnover share and rank within its region and month."""
    return compute_market_shares(
        materialize(read_clean_turnover(spark, data_dir, upstream))
    )


def growth_leaders(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Return the five fastest-growing industries per region and month."""
    return rank_industries_by_growth(read_clean_turnover(spark, data_dir, upstream))


def growth_contributions(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Break down each region's year-over-year growth by industry, in percentage points."""
    return compute_growth_contributions(read_clean_turnover(spark, data_dir, upstream))


def turnover_cube(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Return dashboard turnover totals for every combination of region, industry and year."""
    return build_turnover_cube(read_clean_turnover(spark, data_dir, upstream))


def industry_pivot(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Pivot turnover to a row per region and month and a column per headline industry."""
    return pivot_industries(read_clean_turnover(spark, data_dir, upstream))


def region_hierarchy_rollup(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Roll up yearly turnover from areas to states and the country."""
    clean = read_clean_turnover(spark, data_dir, upstream)
    return roll_up_regions(clean, read_code_lists(spark, data_dir))


def approx_turnover_quantiles(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Return quantile benchmarks of monthly turnover across regions, by industry and year."""
    return compute_turnover_quantiles(read_clean_turnover(spark, data_dir, upstream))
