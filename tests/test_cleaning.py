"""Test cleaning and downstream partitioning when the input exceeds the per-task row limit."""

from collections import Counter

import pytest
from pyspark.sql.functions import add_months, lit, spark_partition_id

from larderline import settings
from larderline.operators.joins import join_lookup
from larderline.plans.retail import markets, trends
from larderline.plans.retail.clean import RETAIL_CLEANING, retail_clean
from larderline.storage.scratch import materialize, snapshot
from tests.support import awkward
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import raw_table, session_settings

TASK_ROWS = 200


@pytest.fixture(scope="module")
def clean(spark):
    months = awkward.months(2024, 2024)
    rows = [
        awkward.retail(str(code), "20", month, 1)
        for code in range(400)
        for month in months
    ]
    with session_settings(spark, {settings.TASK_ROWS.key: TASK_ROWS}):
        return RETAIL_CLEANING.clean(materialize(raw_table(spark, "retail_obs", rows)))


@pytest.fixture
def stages_of(capsys):
    """Return a function that splits a physical plan at shuffle boundaries, scan stage first."""

    def get_plan_stages(df):
        df.explain()
        return capsys.readouterr().out.split(" Exchange ")[::-1]

    return get_plan_stages


def test_cleaning_avoids_map_side_aggregation_and_bounds_partition_size(
    clean, stages_of
):
    assert "Aggregate" not in stages_of(clean)[0]
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            clean.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 4800
    assert max(partition_sizes) <= 2 * TASK_ROWS


def test_rows_and_counts_are_independent_of_partitioning(
    spark, warehouse, awkward_dir, either_limits
):
    def clean_and_collect():
        rows = collect_sorted_tuples(retail_clean(spark, awkward_dir, warehouse))
        return rows, collect_sorted_tuples(warehouse.read(RETAIL_CLEANING.counts_table))

    expected = clean_and_collect()
    with session_settings(spark, {settings.TASK_ROWS.key: 50}):
        assert clean_and_collect() == expected


def test_quantiles_are_partially_aggregated_in_cleaning_stage(clean, stages_of):
    scan_stage, cleaning_stage, _ = stages_of(markets.compute_turnover_quantiles(clean))
    assert "Aggregate" not in scan_stage
    assert "partial_percentile_approx" in cleaning_stage


def test_materialized_files_have_bounded_row_counts(clean):
    file_counts_df = materialize(clean).groupBy("_metadata.file_path").count()
    assert (
        max(size for _, size in collect_sorted_tuples(file_counts_df)) <= 2 * TASK_ROWS
    )


def test_quarterly_aggregation_adds_no_shuffle(clean, stages_of):
    assert len(stages_of(trends.aggregate_complete_quarters(clean))) == 2


def test_rolling_summary_adds_no_shuffle(clean, stages_of):
    assert len(stages_of(trends.compute_rolling_summary(clean))) == 2


def test_gap_filling_adds_no_shuffle(clean, stages_of):
    assert len(stages_of(trends.fill_gaps(clean))) == 2


def test_anomaly_detection_adds_no_shuffle(clean, stages_of):
    assert len(stages_of(trends.detect_anomalies(clean))) == 2


def test_yearly_change_adds_no_shuffle(clean, stages_of):
    assert len(stages_of(trends.with_yearly_change(clean))) == 2


def assert_same_rows_from_bounded_tasks(spark, build_df):
    expected = Counter(map(tuple, build_df().collect()))
    limits = {settings.TASK_ROWS.key: TASK_ROWS, settings.BROADCAST_BYTES.key: 0}
    with session_settings(spark, limits):
        rows = build_df().withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:-1] for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) <= 2 * TASK_ROWS


def test_market_share_ranking_bounds_partition_size(spark, clean):
    materialized_df = materialize(clean)
    assert_same_rows_from_bounded_tasks(
        spark, lambda: markets.compute_market_shares(materialized_df)
    )


def test_large_lookup_join_bounds_partition_size(spark, clean):
    quarters_df = trends.aggregate_complete_quarters(clean)
    join_keys = ["region", "period"]
    cpi_df = snapshot(quarters_df.selectExpr(*join_keys, "period / 2 AS cpi_index"))
    assert_same_rows_from_bounded_tasks(
        spark, lambda: join_lookup(quarters_df, cpi_df, join_keys, rows_are_costly=True)
    )


def test_contributions_join_to_region_totals_bounds_partition_size(spark, clean):
    next_year_df = clean.withColumns(
        {"month": add_months("month", 12), "turnover": lit(3.0)}
    )
    two_years_df = materialize(clean.union(next_year_df))
    assert_same_rows_from_bounded_tasks(
        spark, lambda: markets.compute_growth_contributions(two_years_df)
    )
