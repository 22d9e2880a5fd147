"""End-to-end tests for every query on sample, edge-case and empty datasets.

Exact results are compared with reference SQL. Approximate and model-based results are checked
against their invariants and error bounds.
"""

import math
import statistics
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import numpy as np
import pytest

from larderline.queries import all_queries, list_sql_names
from tests.support.compare import assert_same_rows
from tests.support.expected import DuckDBOracle
from tests.support.tables import session_settings, low_size_thresholds

EXPECTED_SQL = {
    name: f"FROM {{{name}}}" for name in all_queries() if name in list_sql_names()
} | {
    "grocery_documents": "FROM grocery_documents",
    "medallion_resume": "FROM {summarised_retail_answers}",
    "notice_detail": "FROM notice_detail",
    "notice_links": "SELECT * EXCLUDE (listed_at) FROM notice_links",
    "report_extraction_audit": "FROM report_extraction_audit",
    "stream_expectation_counts": "FROM {region_failures}",
    "stream_fetch_error_windows": "FROM {hourly_fetch_errors}",
    "stream_food_inflation": "FROM {latest_inflation}",
    "stream_food_recalls": "FROM {enriched_notices}",
    "stream_grocery_documents": "FROM grocery_documents",
    "stream_link_fetch_join": "FROM {link_fetches}",
    "stream_notice_last_good": "FROM {last_good_notices}",
    "stream_retail_summary": "FROM {retail_summary}",
    "stream_retail_turnover": "FROM {decoded_retail_answers}",
    "stream_revision_merge": "FROM {revised_turnover}",
}

# Columns that depend on when and where a job ran, or are free text. They must not be null or empty.
NONDETERMINISTIC_COLUMNS = {
    "download_manifest": ["download_timestamp"],
    "grocery_documents": ["source_path"],
    "grocery_pdfs_bronze": ["path", "modified_at"],
    "medallion_refresh": ["table_comment"],
    "scrape_manifest": ["scrape_timestamp"],
}

ALTERNATE_SESSION_CONF = {
    "spark.sql.session.timeZone": "Australia/Adelaide",
    "spark.sql.ansi.enabled": "false",
}


class Run:
    """Results of all queries on one dataset, run concurrently as small jobs leave cores idle."""

    def __init__(self, spark, data_dir):
        self.expected = DuckDBOracle(data_dir)
        with ThreadPoolExecutor(6) as pool:
            self._results = {
                name: pool.submit(lambda query=query: query(spark, data_dir).toArrow())
                for name, query in reversed(all_queries().items())
            }

    def table(self, query_name):
        return self._results[query_name].result()

    def rows(self, query_name):
        return self.table(query_name).to_pylist()


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward at tiny limits", "empty"]
)
def run(spark, request):
    with ExitStack() as stack:
        if "tiny limits" in request.param:
            stack.enter_context(low_size_thresholds(spark))
            stack.enter_context(session_settings(spark, ALTERNATE_SESSION_CONF))
        return Run(spark, request.getfixturevalue(f"{request.param.split()[0]}_dir"))


@pytest.mark.parametrize(
    ("name", "column"),
    [("grocery_pdfs_bronze", "path"), ("grocery_documents", "source_path")],
)
def test_report_paths_end_with_filename(run, name, column):
    assert all(row[column].endswith(row["filename"]) for row in run.rows(name))


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(run):
    turnover_by_group = defaultdict(list)
    for row in run.expected.rows("FROM {retail_clean}"):
        turnover_by_group[row["industry"], row["month"].year].append(row["turnover"])
    rows = run.rows("approx_turnover_quantiles")
    assert sorted((row["industry"], row["year"]) for row in rows) == sorted(
        turnover_by_group
    )
    for row in rows:
        values = turnover_by_group[row["industry"], row["year"]]
        assert row["observations"] == len(values)
        assert row["p10"] <= row["p50"] <= row["p90"] <= row["p99"]
        for percentile in (10, 50, 90, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in values
            assert 100 * sum(value < estimate for value in values) <= (
                percentile + 1
            ) * len(values)
            assert 100 * sum(value <= estimate for value in values) >= (
                percentile - 1
            ) * len(values)


def test_active_series_estimates_are_within_five_percent(run):
    def is_within_tolerance(actual, expected):
        return abs(actual - expected) <= max(2, 0.05 * expected)

    exact_counts = run.expected.rows(
        "SELECT * RENAME (series AS series_estimate) FROM {active_series}"
    )
    assert_same_rows(
        run.rows("approx_active_series"),
        exact_counts,
        {"series_estimate": is_within_tolerance},
    )


def test_forecasts_cover_eligible_series_and_beat_prior_year_baseline(run):
    table = run.table("turnover_forecast")
    expected_rows = run.expected.rows("FROM {forecast_months}")
    assert_same_rows(table.drop_columns("forecast").to_pylist(), expected_rows)
    assert all(0 <= forecast < math.inf for forecast in table["forecast"].to_pylist())
    eval_rows = [row for row in table.to_pylist() if row["actual"]]
    if len(eval_rows) >= 1000:
        forecast_error, baseline_error = (
            statistics.median(abs(row[column] / row["actual"] - 1) for row in eval_rows)
            for column in ("forecast", "baseline")
        )
        assert forecast_error < 0.8 * baseline_error


def test_seasonal_clusters_use_nearest_centroid_and_have_low_inertia(run):
    profiles = {
        (row["region"], row["industry"]): row["profile"]
        for row in run.expected.rows(
            """SELECT region, industry, list(seasonal_index ORDER BY month_of_year) AS profile
               FROM {seasonal_indices} WHERE seasonal_index IS NOT NULL GROUP BY ALL"""
        )
    }
    rows = run.rows("seasonal_profile_clusters")
    assert sorted((row["region"], row["industry"]) for row in rows) == sorted(profiles)
    if not rows:
        return
    points = np.array([profiles[row["region"], row["industry"]] for row in rows])
    cluster_ids, labels = np.unique(
        [row["cluster"] for row in rows], return_inverse=True
    )
    centroids = np.array(
        [points[labels == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row["distance"] for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    if len(rows) >= 100:
        assert list(cluster_ids) == [0, 1, 2, 3, 4]
        december_quintiles = np.array_split(points[points[:, 11].argsort()], 5)
        baseline_inertia = sum(
            ((group - group.mean(axis=0)) ** 2).sum() for group in december_quintiles
        )
        assert (assigned_distances**2).sum() <= baseline_inertia


def test_hazard_predictions_use_training_labels_and_beat_majority_baseline(run):
    table = run.table("recall_hazard_classifier")
    notices = run.expected.rows(
        """SELECT DISTINCT url, fold, hazard AS label
           FROM {recalls_bronze} LEFT JOIN notice_labels USING (url) WHERE full_text != ''"""
    )
    assert_same_rows(table.drop_columns("predicted_hazard").to_pylist(), notices)
    train_label_counts = Counter(
        row["label"] for row in notices if row["fold"] == "train"
    )
    assert set(table["predicted_hazard"].to_pylist()) <= set(train_label_counts)
    test_rows = [row for row in table.to_pylist() if row["fold"] == "test"]
    if train_label_counts.total() >= 250:
        majority_class = train_label_counts.most_common(1)[0][0]
        accuracy = statistics.mean(
            row["predicted_hazard"] == row["label"] for row in test_rows
        )
        assert (
            accuracy
            >= statistics.mean(row["label"] == majority_class for row in test_rows)
            + 0.25
        )
