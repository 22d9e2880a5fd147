"""Test the analyses on small inputs against hand-calculated results."""

import math
from datetime import date

import pytest

from larderline.plans.collection.scraper import count_new_notices
from larderline.plans.medallion.checks import find_conflicting_values
from larderline.plans.prices import inflation
from larderline.plans.recalls.cases import assign_recall_cases
from larderline.plans.recalls.companies import aggregate_company_recalls
from larderline.plans.reports.mentions import find_company_mentions
from larderline.plans.retail import markets, revisions, seasons, trends
from larderline.sources.feeds import RETAIL
from tests.support import awkward
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import raw_table

PAGES_SCHEMA = "filename string, page_number int, page_text string"


def month_start(month):
    return date.fromisoformat(f"{month}-01")


def assert_column_values(df, columns, *expected):
    """Assert that the comma-separated column expressions yield the expected rows, in any order."""
    selected_df = df.selectExpr(*columns.split(", "))
    assert_same_rows(
        rows_of(selected_df), [dict(zip(selected_df.columns, row)) for row in expected]
    )


@pytest.fixture
def table(spark):
    return lambda schema, *rows: spark.createDataFrame(list(rows), schema).coalesce(1)


@pytest.fixture
def turnover(table):
    """Return a factory for cleaned region 1 turnover, taking ``{month: value}`` per industry."""

    def make_turnover_df(**industries):
        rows = [
            ("1", industry, month_start(month), float(value))
            for industry, values in industries.items()
            for month, value in dict(values).items()
        ]
        return table(
            "region string, industry string, month date, turnover double", *rows
        )

    return make_turnover_df


@pytest.fixture
def prices(table):
    """Return a factory for cleaned region 1 prices, taking ``{quarter: value}`` per index code."""

    def make_prices_df(indexes):
        rows = [
            ("1", code, quarter, float(value))
            for code, values in indexes.items()
            for quarter, value in dict(values).items()
        ]
        return table(
            "region string, index_code string, quarter string, cpi_index double", *rows
        )

    return make_prices_df


@pytest.fixture
def revised(spark, turnover):
    """Return baseline turnover and its revisions.

    January is revised up and then deleted, February is updated twice in one release, and March
    is inserted.
    """
    changes = [
        (1, "2026-01-10", "upsert", "2025-01", "110"),
        (1, "2026-01-10", "upsert", "2025-01", "110"),
        (2, "2026-01-10", "upsert", "2025-02", "40"),
        (3, "2026-01-10", "upsert", "2025-02", "20"),
        (4, "2026-03-10", "delete", "2025-01", None),
        (5, "2026-03-10", "upsert", "2025-03", "7"),
        (6, "2026-03-10", "upsert", "2025-04", "-1"),
    ]
    rows = [
        awkward.make_revision_row(*change[:3], "1", "a", *change[3:])
        for change in changes
    ]
    clean_df = turnover(a={"2025-01": 100, "2025-02": 0, "2025-04": 5})
    return clean_df, raw_table(spark, "retail_revisions", rows)


@pytest.fixture
def christmas_trade(turnover):
    """Return a three-year seasonal series and a series too short to adjust.

    The seasonal series is 21 in December and 9 in other months, for a mean of 10.
    """
    months = awkward.months(2022, 2024)
    return turnover(
        a={m: 21 if m.endswith("12") else 9 for m in months}, b={"2024-12": 5}
    )


def test_new_notices_are_attributed_to_first_crawl_with_ties_broken_by_lowest_id(table):
    day1 = awkward.at("2025-01-01")
    day2 = awkward.at("2025-01-02")
    links = [
        (1, "a", day1),
        (1, "a", day2),
        (2, "a", day2),
        (2, "b", day2),
        (3, "b", day2),
    ]
    result_df = count_new_notices(
        table("crawl_id long, url string, listed_at timestamp", *links)
    )
    columns = "crawl_id, notices, new_notices, known_share"
    assert_column_values(
        result_df, columns, (1, 1, 1, 0.0), (2, 2, 1, 0.5), (3, 1, 0, 1.0)
    )


def test_detects_conflicting_values_within_and_across_files(table):
    records_df = table(
        "region string, time_period string, file_id long, obs_value double",
        *[("1", "across", 1, 5.0), ("1", "across", 2, 0.0), ("1", "across", 3, None)],
        *[("1", "within", 1, 1.0), ("1", "within", 1, 2.0)],
        *[
            ("1", "equal", 1, 3.0),
            ("1", "equal", 2, 3.0),
            (None, "x", 1, 1.0),
            (None, "x", 2, 2.0),
        ],
    )
    result_df = find_conflicting_values(
        records_df.selectExpr("*", "'20' AS industry"), RETAIL
    )
    columns = "time_period, files, lowest, highest"
    assert_column_values(
        result_df, columns, ("across", 2, 0.0, 5.0), ("within", 1, 1.0, 2.0)
    )


def test_seasonal_factors_are_monthly_ratios_to_mean(christmas_trade):
    expected = [("a", month, 2, 2.1 if month == 12 else 0.9) for month in range(1, 13)]
    columns = "industry, month_of_year, ratios, seasonal_index"
    assert_column_values(
        seasons.compute_seasonal_factors(christmas_trade), columns, *expected
    )


def test_seasonal_adjustment_removes_december_peak(christmas_trade):
    result_df = seasons.apply_seasonal_adjustment(christmas_trade).where(
        "month = '2024-12-01'"
    )
    columns = "industry, adjusted_turnover, monthly_change_pct"
    assert_column_values(result_df, columns, ("a", 10.0, 0.0), ("b", None, None))


def test_contributions_sum_to_like_for_like_growth(turnover):
    clean_df = turnover(
        a={"2023-01": 150, "2024-01": 180, "2023-02": 0, "2024-02": 4},
        b={"2023-01": 50, "2024-01": 40},
        opened={"2024-01": 999},
    )
    assert_column_values(
        markets.compute_growth_contributions(clean_df),
        "industry, change, contribution_points, region_yoy_pct",
        *[("a", 30.0, 15.0, 10.0), ("b", -10.0, -5.0, 10.0), ("a", 4.0, None, None)],
    )


def test_release_effects_compare_each_revision_with_previous_version(revised):
    assert_column_values(
        revisions.compute_release_effects(*revised),
        "revisions, added, withdrawn, raised, lowered, mean_change_pct, mean_absolute_change_pct",
        *[(3, 0, 0, 2, 1, -20.0, 30.0), (2, 1, 1, 0, 0, None, None)],
    )


def test_inflation_breadth_counts_individual_goods_with_prior_year_index(prices):
    current_values = {
        "30001": 150,
        "30002": 125,
        "30003": 90,
        "30004": 100,
        "20001": 200,
    }
    indexes = {
        code: {"2023-Q1": 100, "2024-Q1": value}
        for code, value in current_values.items()
    }
    result_df = inflation.compute_inflation_breadth(
        prices(indexes | {"30005": {"2023-Q2": 1, "2024-Q1": 9}}), 25
    )
    columns = "quarter, goods, rising_fast, falling, rising_fast_pct"
    assert_column_values(result_df, columns, ("2024-Q1", 4, 1, 1, 25.0))


def test_rolling_windows_handle_missing_months_and_zero_baselines(turnover):
    clean_df = turnover(a={"2023-01": 0, "2023-02": 10, "2024-01": 20, "2024-02": 15})
    assert_column_values(
        trends.compute_rolling_summary(clean_df),
        "turnover, avg_3m, avg_12m, months_in_12m, yoy_pct",
        *[(0.0, 0.0, 0.0, 1, None), (10.0, 5.0, 5.0, 2, None)],
        *[(20.0, 20.0, 15.0, 2, None), (15.0, 17.5, 17.5, 2, 50.0)],
    )


def test_gaps_are_filled_by_linear_interpolation(turnover):
    assert_column_values(
        trends.fill_gaps(turnover(a={"2023-11": 0, "2024-02": 30}, b={"2024-05": 1})),
        "month(month), turnover, filled",
        *[
            (11, 0.0, False),
            (12, 10.0, True),
            (1, 20.0, True),
            (2, 30.0, False),
            (5, 1.0, False),
        ],
    )


def test_fiscal_year_starts_in_july(turnover):
    clean_df = turnover(
        a={"2023-06": 1, "2023-07": 2, "2023-09": 4, "2024-08": 8, "2024-09": 16}
    )
    assert_column_values(
        trends.compute_fiscal_year_to_date(clean_df),
        "fiscal_year, ytd_turnover, ytd_months, prior_ytd_turnover",
        *[(2023, 1.0, 1, None), (2024, 2.0, 1, None), (2024, 6.0, 2, None)],
        *[(2025, 8.0, 1, 2.0), (2025, 24.0, 2, 6.0)],
    )


def test_flat_or_missing_month_ends_downturn(turnover):
    values = [100] * 12 + [90, 80, 90, 100, 90, 90, None, 90, 100, 95, 50, 99]
    observations = [pair for pair in zip(awkward.months(2023, 2024), values) if pair[1]]
    assert_column_values(
        trends.detect_downturns(turnover(a=observations)),
        "month(start_month), month(end_month), months, worst_yoy_pct, ongoing",
        *[(1, 3, 3, -20.0, False), (10, 12, 3, -50.0, True)],
    )


def test_anomaly_detection_flags_outlier_ratios_unless_mad_is_zero(turnover):
    months = awkward.months(2023, 2024)
    clean_df = turnover(
        a=zip(months, [100] * 12 + [90, 100, 110, 120, 1110]),
        flat=zip(months, [100] * 12 + [100, 100, 100, 100, 900]),
    )
    # The median ratio is 1.1, and the median absolute deviation (MAD) is 0.1.
    assert_column_values(
        trends.detect_anomalies(clean_df, min_ratios=5),
        "industry, ratio, score",
        ("a", 11.1, 67.45),
    )


def test_growth_trend_spans_gaps_and_excludes_zeros(turnover):
    doubling_series = {"2020-01": 10, "2021-01": 20, "2022-01": 0, "2023-01": 80}
    clean_df = turnover(a=doubling_series, b={"2020-01": 1})
    columns = "observations, annual_factor, fitted_last, residual_factor"
    assert_column_values(
        trends.fit_growth_trend(clean_df, min_observations=3),
        columns,
        (3, 2.0, 80.0, 1.0),
    )


def test_market_shares_rank_ties_equally_and_are_null_for_zero_total(turnover):
    clean_df = turnover(
        a={"2024-01": 40, "2024-02": 0}, b={"2024-01": 40}, c={"2024-01": 20}
    )
    assert_column_values(
        markets.compute_market_shares(clean_df),
        "industry, region_total, share_pct, share_rank",
        *[
            ("a", 100.0, 40.0, 1),
            ("b", 100.0, 40.0, 1),
            ("c", 100.0, 20.0, 3),
            ("a", 0.0, None, 1),
        ],
    )


def test_subtotals_count_distinct_series(turnover):
    cube_df = markets.build_turnover_cube(
        turnover(a={"2023-01": 1, "2024-01": 2}, b={"2024-01": 4})
    )
    region_rows = [
        *[("a", 2023, 1.0, 1, 1), ("a", 2024, 2.0, 1, 1), ("a", None, 3.0, 2, 1)],
        *[("b", 2024, 4.0, 1, 1), ("b", None, 4.0, 1, 1)],
        *[(None, 2023, 1.0, 1, 1), (None, 2024, 6.0, 2, 2), (None, None, 7.0, 3, 2)],
    ]
    expected = [(region, *row) for region in ("1", None) for row in region_rows]
    assert_column_values(
        cube_df,
        "region, industry, year, turnover, observations, series_count",
        *expected,
    )


def test_region_rollup_handles_unlisted_parents_and_cycles(table):
    codes_df = table(
        "code string, parent_code string, is_standard boolean",
        *[
            ("state", "country", True),
            ("state", "wrong", False),
            ("town", "state", False),
        ],
        *[("x", "y", False), ("y", "x", False)],
    )
    turnover_rows = [
        ("town", 1.0),
        ("state", 2.0),
        ("x", 4.0),
        ("y", 8.0),
        ("unlisted", 16.0),
    ]
    clean_df = table("region string, turnover double", *turnover_rows)
    result_df = markets.roll_up_regions(
        clean_df.selectExpr("*", "'a' AS industry", "date '2024-01-01' AS month"),
        codes_df.selectExpr("*", "'REGION' AS dimension"),
    )
    assert_column_values(
        result_df,
        "region, turnover, regions",
        *[("town", 1.0, 1), ("state", 3.0, 2), ("country", 3.0, 2)],
        *[("x", 12.0, 2), ("y", 12.0, 2), ("unlisted", 16.0, 1)],
    )


def test_food_turnover_is_deflated_by_food_cpi_for_complete_quarters_only(
    turnover, prices
):
    q1_2023, q1_2024 = (awkward.months(year, year)[:3] for year in (2023, 2024))
    food_turnover = dict.fromkeys(q1_2023, 10) | dict.fromkeys(
        [*q1_2024, "2024-04", "2024-06"], 20
    )
    clean_df = turnover(
        **{
            "20": food_turnover,
            "41": dict.fromkeys(q1_2023, 0) | dict.fromkeys(q1_2024, 10),
        }
    )
    indexes = {"20001": {"2023-Q1": 100, "2024-Q1": 125}, "10001": {"2024-Q1": 150}}
    assert_column_values(
        inflation.deflate_turnover(clean_df, prices(indexes)),
        "industry, nominal_turnover, real_turnover, real_yoy_ratio",
        *[("20", 30.0, 30.0, None), ("20", 60.0, 48.0, 1.6)],
        *[("41", 0.0, None, None), ("41", 30.0, 20.0, None)],
    )


def test_growth_lagging_inflation_by_one_quarter_correlates_at_lag_one(
    turnover, prices
):
    quarters = [
        f"{year}-Q{quarter}" for year in (2023, 2024) for quarter in range(1, 5)
    ]
    food_cpi_df = prices({"20001": zip(quarters, [100] * 4 + [100, 200, 100, 200])})
    months = awkward.months(2023, 2024)
    lagged_turnover = [10] * 12 + [20] * 3 + [10] * 3 + [20] * 3 + [10] * 3
    clean_df = turnover(a=zip(months, lagged_turnover), flat=dict.fromkeys(months, 1))
    assert_column_values(
        inflation.compute_lagged_correlations(
            clean_df, food_cpi_df, max_lag=2, min_pairs=3
        ),
        "industry, lag_quarters, pairs, correlation",
        *[
            ("a", 0, 4, -1.0),
            ("a", 1, 3, 1.0),
            ("flat", 0, 4, None),
            ("flat", 1, 3, None),
        ],
    )


def test_rebasing_requires_complete_base_year(prices):
    complete_series = {
        "2020-Q1": 40,
        "2020-Q2": 50,
        "2020-Q3": 50,
        "2020-Q4": 60,
        "2021-Q1": 75,
    }
    result_df = inflation.rebase_index(
        prices({"a": complete_series, "b": {"2020-Q1": 1, "2021-Q1": 2}}), 2020
    )
    q1_2021_df = result_df.where("quarter = '2021-Q1'")
    assert_column_values(
        q1_2021_df, "index_code, rebased_index", ("a", 150.0), ("b", None)
    )


def test_release_diff_includes_start_date_and_excludes_end_date(revised):
    columns = "month(month), change, old_turnover, new_turnover"
    jan_10, mar_10, mar_11 = map(awkward.at, ["2026-01-10", "2026-03-10", "2026-03-11"])
    result_df = revisions.diff_releases(*revised, jan_10, mar_10)
    assert_column_values(
        result_df, columns, (1, "changed", 100.0, 110.0), (2, "changed", 0.0, 20.0)
    )
    result_df = revisions.diff_releases(*revised, mar_10, mar_11)
    assert_column_values(
        result_df, columns, (1, "removed", 110.0, None), (3, "added", None, 7.0)
    )


def test_versions_are_numbered_by_release_and_then_by_id(revised):
    assert_column_values(
        revisions.build_version_history(*revised),
        "month(month), version, turnover, month(valid_from), month(valid_to)",
        *[(1, 1, 100.0, None, 1), (1, 2, 110.0, 1, 3), (1, 3, None, 3, None)],
        *[(2, 1, 0.0, None, 1), (2, 2, 40.0, 1, 1), (2, 3, 20.0, 1, None)],
        *[(3, 1, 7.0, 3, None), (4, 1, 5.0, None, None)],
    )


def test_company_mentions_require_full_phrase_match(table):
    notices = [
        ("Acme Foods", "u1"),
        ("ACME  foods", "u2"),
        ("Acme Foods", "u1"),
        ("", "u3"),
    ]
    texts = [
        "foods by Acme",
        "acme-foods and Acme Foods",
        "Acme Foodstuffs",
        "about ACME FOODS.",
    ]
    pages_df = table(
        PAGES_SCHEMA,
        *(("a.pdf", page_number, text) for page_number, text in enumerate(texts, 1)),
    )
    result_df = find_company_mentions(
        table("company string, source_url string", *notices), pages_df
    )
    assert_column_values(
        result_df,
        "company, filename, pages, first_page, recalls",
        ("acme foods", "a.pdf", 2, 2, 2),
    )


def test_company_recalls_deduplicate_urls_and_dates(table):
    recalls_df = table(
        "company string, source_url string, recall_date date, affected_states string",
        ("acme", "u1", date(2024, 1, 1), "NSW, VIC"),
        ("acme", "u1", date(2024, 1, 1), "VIC"),
        ("acme", "u2", date(2024, 1, 31), ""),
        ("acme", "u3", date(2024, 2, 5), "ACT"),
        ("once", "u4", None, ""),
        ("", "u5", None, "WA"),
    )
    assert_column_values(
        aggregate_company_recalls(recalls_df),
        "company, recalls, last_recall, shortest_gap_days, states",
        *[
            ("acme", 3, date(2024, 2, 5), 5, ["ACT", "NSW", "VIC"]),
            ("once", 1, None, None, []),
        ],
    )


def test_recall_cases_handle_branches_and_cycles_and_ignore_unknown_notices(table):
    replaces = {
        "a": "missing",
        "b": "a",
        "c": "a",
        "x": "y",
        "y": "x",
        "z": "missing",
        "s": "s",
    }
    notices = [
        (url, f"Text\nReplaces notice {replaced_url}")
        for url, replaced_url in replaces.items()
    ]
    assert_column_values(
        assign_recall_cases(table("url string, full_text string", *notices)),
        "url, case_url, case_size, is_current",
        *[("a", "a", 3, False), ("b", "a", 3, True), ("c", "a", 3, True)],
        *[
            ("x", "x", 2, False),
            ("y", "x", 2, False),
            ("z", "z", 1, True),
            ("s", "s", 1, True),
        ],
    )
