"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from tickerloom.cli import JOBS

# Lazy jobs: they build a DataFrame without triggering any Spark action.
NATIVE_JOBS = """
    adjusted_period_bars alpha_beta approx_return_quantiles average_true_range common_symbols
    coverage_audit days_in_week earnings_growth growth_screen industry_group_leaders load_progress
    market_breadth momentum_screen ownership_report ownership_shifts parse_price_csv pivot_ownership
    price_anomalies price_gaps screen_history screen_threshold_sweep screen_with_fundamentals
    sma_streaks stock_profiles summary_report trailing_pe trend_template_screen typed_summary
    up_down_volume_ratio valid_symbols weekly_bars weekly_indicators weekly_screen
""".split()


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(name: str, condition=None) -> str:
        df = JOBS[name](spark, tiny_dir)
        (df if condition is None else df.where(condition)).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\s*$", plan, re.MULTILINE))


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_no_python_udfs_or_nested_loop_joins(plan_of, name):
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "weekly_indicators",
        "screen_history",
        "up_down_volume_ratio",
        "average_true_range",
    ],
)
def test_time_series_jobs_shuffle_twice_and_sort_once(plan_of, name):
    plan = plan_of(name)
    assert (operators(plan, "Exchange"), operators(plan, "Sort")) == (2, 1)


def test_moving_average_is_computed_once(plan_of):
    assert plan_of("weekly_indicators").count("avg(") == 1


def test_dedup_uses_partial_aggregation_before_first_shuffle(plan_of):
    plan = plan_of("weekly_bars")
    assert plan.index("partial_max_by") < plan.index("hashpartitioning")
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("name", ["weekly_screen", "momentum_screen"])
def test_screens_push_down_date_filters_and_prune_columns(plan_of, name):
    plan = plan_of(name)
    assert all(
        "LessThanOrEqual(trade_date" in line
        for line in re.findall("PushedFilters.*", plan)
    )
    assert not re.search("ReadSchema.*(volume|adj_close|fetched_at)", plan)


def test_weekly_screen_reads_only_close_prices_from_history(plan_of):
    scans = re.findall(r"PushedFilters.*\nReadSchema.*", plan_of("weekly_screen"))
    (history_scan,) = [
        scan for scan in scans if "GreaterThanOrEqual(trade_date" not in scan
    ]
    assert not re.search("open_price|high_price|low_price", history_scan)


def test_group_leaders_are_limited_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 3, Partial", plan_of("industry_group_leaders"))


@pytest.mark.parametrize(
    "name", ["extract_pages", "summary_label_drift", "plan_page_requests"]
)
def test_pages_are_parsed_once(plan_of, name):
    assert operators(plan_of(name), "MapInArrow") == 1
