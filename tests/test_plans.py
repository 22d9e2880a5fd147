"""Tests for physical plans: scans, shuffle counts and partitioning."""

import re

import pytest

from larderline.queries import all_queries

# Expected shuffle count per query, excluding the repartitioning of inputs with few splits.
SHUFFLES = {
    "retail_slice": 0,
    "decode_code_lists": 0,
    "notice_links": 0,
    "notice_detail": 0,
    "recall_states_whole_word": 0,
    "report_extraction_audit": 0,
    "cpi_rebase": 2,
    "decline_streaks": 2,
    "food_headline_gap": 2,
    "industry_pivot": 2,
    "retail_calendar_summary": 2,
    "retail_fiscal_ytd": 2,
    "retail_gap_fill": 2,
    "seasonal_indices": 2,
    "series_health": 2,
    "turnover_anomalies": 2,
    "turnover_trend_fit": 2,
    "growth_leaders": 3,
    "recalls_by_state_month": 3,
}
REPARTITION_EXCHANGE_PATTERN = (
    r"Exchange hashpartitioning\((?:path|listing_id|fetch_id)#\w+, \d+\), REPARTITION"
)


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_query(query_name, mode="simple"):
        all_queries()[query_name](spark, small_dir).explain(mode)
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(("name", "shuffles"), SHUFFLES.items())
def test_plan_has_expected_shuffle_count_and_no_unscalable_operators(
    plan_of, name, shuffles
):
    plan = re.sub(REPARTITION_EXCHANGE_PATTERN, "", plan_of(name))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan)


def test_retail_slice_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("retail_slice", "formatted")
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    for predicate in (
        "In(industry",
        "In(region",
        "EqualTo(freq,M)",
        "(time_period,2010-01)",
    ):
        assert predicate in pushed_filters
    assert "obs_comment" not in plan


def test_growth_leaders_applies_partial_window_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan_of("growth_leaders"))


@pytest.mark.parametrize("name", ["feed_coverage_gates", "notice_file_audit"])
def test_csv_and_json_are_parsed_without_python_udfs(plan_of, name):
    assert not re.search("Arrow|Python", plan_of(name))


@pytest.mark.parametrize("name", ["feed_coverage_gates", "feed_value_conflicts"])
def test_responses_are_scanned_once_per_feed(plan_of, name):
    assert plan_of(name).count("FileScan") == 2
