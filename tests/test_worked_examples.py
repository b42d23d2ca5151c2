"""Edge-case tests that run jobs on small synthetic inputs and check hand-calculated results."""

import math
from datetime import date, timedelta

import pytest
from pytest import approx

from tests.compare import rows_of
from tests.odd_market import day, make_weekly_prices, page, write_tables
from tickerloom.cli import JOBS
from tickerloom.market import PLACEHOLDER_TITLE
from tickerloom.schemas import INPUT_SCHEMAS, OWNER_COLUMNS

GROUP_RANK_COLUMN = "group_rank_out_of_197"

# Every close after the first is just above its moving average, so week 7 passes the weekly screen.
SLOWLY_RISING_CLOSES = [100.0, 100.2, 100.4, 100.6, 100.8, 101.0, 101.2]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job with the given tables and options. Other tables are empty."""

    def run_job(job_name: str, *columns: str, **kwargs: object) -> list[tuple]:
        data_dir = write_tables(
            tmp_path, **{table: kwargs.pop(table, []) for table in INPUT_SCHEMAS}
        )
        return rows_of(JOBS[job_name](spark, data_dir, **kwargs), *columns)

    return run_job


def jan_date(day_of_year: int) -> date:
    return date(2023, 12, 31) + timedelta(day_of_year)


def days(stock: str, closes: list[float], last: date | None = None) -> list[dict]:
    start_date = last - timedelta(len(closes) - 1) if last else jan_date(1)
    return [
        day(stock, start_date + timedelta(i), close) for i, close in enumerate(closes)
    ]


def make_symbol_rows(*symbols: str | None) -> list[dict]:
    return [{"symbol": symbol} for symbol in symbols]


def make_stock_name_rows(*names: str | None) -> list[dict]:
    return [{"stock_name": name} for name in names]


def quarter(stock: str, label: str | None, **values: str | None) -> dict:
    return {"stock_name": stock, "quarter_label": label, **values}


def make_ownership_row(stock: str, label: str, *holding_pcts: str | None) -> dict:
    return quarter(stock, label, **dict(zip(OWNER_COLUMNS, holding_pcts)))


def test_valid_symbols_uses_exact_match_and_keeps_duplicates_and_nulls(run):
    symbols = make_symbol_rows("A", "B", "A", None, "b", "B ", "B")
    invalid = make_stock_name_rows("B", "B", None)
    valid = run(
        "valid_symbols",
        "list_position",
        "symbol",
        symbols=symbols,
        invalid_symbols=invalid,
    )
    assert valid == [(0, "A"), (4, "A"), (6, None), (8, "b"), (10, "B ")]


def test_slice_symbols_skips_first_entry_and_limits_to_fifty(run):
    entries = run("slice_symbols", symbols=make_symbol_rows("^NSEI", None, *["A"] * 55))
    assert (len(entries), entries[0], entries[-1]) == (
        50,
        (1, 2, None, None),
        (50, 100, "A", None),
    )


def test_pending_symbols_are_queued_per_table_and_index_only_for_prices(run):
    assert run(
        "pending_symbols",
        symbols=make_symbol_rows("^NSEI", "B", None, "A", "B"),
        daily_prices=[day("NIFTY_50", jan_date(1), 1), day("A", None, 1)],
        stock_summary=make_stock_name_rows("a"),
        quarterly_earnings=make_stock_name_rows("A", "B", "B"),
        quarterly_ownership=make_stock_name_rows("B"),
    ) == [
        ("daily_prices", "B", 2, 1),
        ("quarterly_ownership", "A", 6, 1),
        ("stock_summary", "A", 6, 2),
        ("stock_summary", "B", 2, 1),
    ]


def test_load_progress_counts_distinct_non_null_names(run):
    assert run(
        "load_progress",
        symbols=make_symbol_rows("A", "A", "a", None),
        url_registry=[
            *make_stock_name_rows("A"),
            *[{"stock_name": "B", "stock_url": "u"}] * 2,
        ],
        invalid_symbols=make_stock_name_rows("X", "X", None),
        daily_prices=[*days("A", [1, 2]), day("B", None, 1)],
        stock_summary=make_stock_name_rows("Z", "a", "Z"),
    ) == [(4, 2, 3, 1, 1, 2, 2, "a")]


def test_summary_pairs_and_label_drift_skip_unparseable_pages(run):
    pages = [
        page("X", PLACEHOLDER_TITLE),
        page("A", summary=[("Beta", "1"), ("Yield", "N/A"), ("Beta", "")]),
        page("A", summary=[(" Yield ", "2%")]),
        page("B", extra='<div class="details">Lonely</div>'),
    ]
    assert run("summary_pairs", stock_pages=pages) == [
        (2, "A", 1, "Beta", "1", False),
        (2, "A", 2, "Yield", "N/A", False),
        (2, "A", 3, "Beta", "", True),
        (4, "A", 1, "Yield", "2%", False),
    ]
    drift = run("summary_label_drift", stock_pages=pages)
    assert drift == [("Beta", 1, 2, 1, 1, 3, 2), ("Yield", 2, 2, 1, 1, 2, 2)]


def test_distinct_daily_keeps_price_conflicts_and_ignores_volume(run):
    prices = [
        day("A", jan_date(1), 5),
        day("A", jan_date(1), 5, volume=7),
        day("A", jan_date(1), 6),
    ]
    distinct = run("distinct_daily", daily_prices=[*prices, day("A", None, 1)])
    assert distinct == [("A", jan_date(1), 5, 6, 4, 5), ("A", jan_date(1), 6, 7, 5, 6)]


def test_period_bars_are_adjusted_and_skip_days_with_missing_prices(run):
    prices = [
        day("A", jan_date(31), 10, adj_close=5.0),
        day("A", jan_date(32), 6, volume=None),
    ]
    assert run(
        "adjusted_period_bars", daily_prices=[*prices, day("A", jan_date(33), 1)]
    ) == [
        ("A", "month", jan_date(1), 5, 5.5, 4.5, 5, 1, 100),
        ("A", "month", jan_date(32), 6, 7, 5, 6, 1, 0),
        ("A", "quarter", jan_date(1), 5, 7, 4.5, 6, 2, 100),
        ("A", "year", jan_date(1), 5, 7, 4.5, 6, 2, 100),
    ]


def test_up_down_volume_ratio_uses_fifty_day_rolling_window(run):
    prices = [*days("A", [5, 6, *[4] * 51]), day("A", jan_date(3), 4, volume=400)]
    rows = [row[2:] for row in run("up_down_volume_ratio", daily_prices=prices)]
    assert rows[:3] == [(0, 0, None), (100, 0, None), (100, 400, 0.25)]
    assert rows[50:] == [(100, 400, 0.25), (0, 400, 0), (0, 0, None)]


def test_alpha_beta_requires_sixty_returns(run):
    # Returns alternate between 100% and -50% for the index, and 300% and -75% for the stock.
    prices = [*days("NIFTY_50", [1, 2] * 30 + [1]), *days("A", [1, 4] * 30 + [1])]
    prices += [*days("SHORT", [1, 4] * 30), *days("FLAT", [3] * 70)]
    assert run("alpha_beta", daily_prices=prices) == [
        ("A", 60, approx(0.5), approx(2.5), approx(1)),
        ("FLAT", 60, 0, 0, None),
    ]


def test_true_range_uses_previous_valid_close(run):
    assert run(
        "average_true_range", daily_prices=make_weekly_prices("A", [10, 1, 20])
    ) == [
        ("A", 2024, 1, 2, 2, 20),
        ("A", 2024, 3, 11, 6.5, 32.5),
    ]


def test_streak_ends_on_close_equal_to_sma_but_not_on_missing_week(run):
    prices = [
        *make_weekly_prices("A", [10, 20, 30, 20, 40]),
        day("A", jan_date(54), 50),
    ]
    assert run("sma_streaks", daily_prices=prices) == [
        ("A", 2024, 2, 2024, 3, 2, 50, False),
        ("A", 2024, 5, 2024, 8, 2, 25, True),
    ]


def test_screen_history_tracks_entered_stayed_and_left_transitions(run):
    prices = make_weekly_prices("A", [*SLOWLY_RISING_CLOSES, 101.4, 120, 120])
    history = run(
        "screen_history", "bar_week", "transition", "weeks_above", daily_prices=prices
    )
    assert history == [(7, "entered", 6), (8, "stayed", 7), (9, "left", 8)]


def test_forward_returns_require_start_and_end_closes(run):
    prices = make_weekly_prices(
        "A", [*SLOWLY_RISING_CLOSES, 0, 0, 50.5, 202.4]
    ) + make_weekly_prices("NIFTY_50", [1] * 9)
    non_hit_returns = [0.8, 80 / 100.2, 80 / 100.4, -50]
    assert run("screen_forward_returns", daily_prices=prices) == [
        (
            2024,
            4,
            False,
            4,
            3,
            approx(sum(non_hit_returns) / 4),
            approx((non_hit_returns[1] + non_hit_returns[2]) / 2),
        ),
        (2024, 4, True, 1, 1, approx(100), approx(100)),
    ]


def test_threshold_sweep_covers_all_combinations_and_counts_hits_by_band(run):
    # The last close is 3.8% above its moving average of 101.15, and is the seventh in the streak.
    sweep = run(
        "screen_threshold_sweep",
        daily_prices=make_weekly_prices("A", [*SLOWLY_RISING_CLOSES, 105]),
    )
    assert len(sweep) == 36
    assert [row[1:] for row in sweep if row[0] == 30 and row[1] in (350, 500)] == [
        *[(350, 3, 4, 1), (350, 6, 1, 1), (350, 9, 0, 0)],
        *[(500, 3, 5, 1), (500, 6, 2, 1), (500, 9, 0, 0)],
    ]


def test_market_breadth_compares_with_last_non_null_close(run):
    prices = [
        *make_weekly_prices("A", [10, 20, 5]),
        *make_weekly_prices("B", [10, 0, 11]),
        *make_weekly_prices("NIFTY_50", [1, 2]),
    ]
    prices.append(day("B", jan_date(12), 0, close_price=None))
    assert run("market_breadth", daily_prices=prices) == [
        (2024, 1, 2, 0, 0, 0, 0, 0, 0),
        (2024, 2, 1, 1, 1, 0, 1, 0, 1),
        (2024, 3, 2, 1, 1, 1, 1, 1, 1),
    ]


def test_relative_strength_ranks_ties_equally_and_forward_fills_index(run):
    last_closes = {"A": 40, "B": 40, "C": 5, "D": 0}
    prices = [
        row
        for stock, close in last_closes.items()
        for row in make_weekly_prices(stock, [10] * 26 + [close])
    ]
    assert run(
        "relative_strength_ranks",
        daily_prices=prices + make_weekly_prices("NIFTY_50", [1, 2, 0]),
    ) == [
        ("A", 2024, 27, 4, 2, 1, 99),
        ("B", 2024, 27, 4, 2, 1, 99),
        ("C", 2024, 27, 0.5, 0.25, 3, 33),
    ]


def test_industry_group_rotation_reports_rank_changes(run):
    recent_closes = {
        "A": [20] * 5,
        "B": [10, 30, 10, 10, 30],
        "C": [10, 10, 10, 10, 20],
        "D": [99] * 5,
    }
    prices = [
        row
        for stock, closes in recent_closes.items()
        for row in make_weekly_prices(stock, [10] * 26 + closes)
    ]
    groups = [
        {"stock_name": stock, GROUP_RANK_COLUMN: group}
        for stock, group in zip("ABCDA", [1, 2, 2, 0, 2])
    ]
    rotation = run("industry_group_rotation", daily_prices=prices, stock_summary=groups)
    assert [row for row in rotation if row[2] in (28, 31)] == [
        (1, 2024, 28, 1, 2, 1, None),
        (1, 2024, 31, 1, 2, 2, -1),
        (2, 2024, 28, 2, 2, 1, None),
        (2, 2024, 31, 2, 2.5, 1, 1),
    ]


def test_backtest_holds_position_until_exit_signal(spark, run, output_dir):
    prices = make_weekly_prices(
        "A", [*SLOWLY_RISING_CLOSES, 202.4, 0, 50.6, 10]
    ) + make_weekly_prices("B", [*SLOWLY_RISING_CLOSES, 101.2])
    assert run("screen_backtest", daily_prices=prices, output_dir=output_dir)[6:] == [
        (2024, 7, 2, 0, 0, 0, 1, 0),
        (2024, 8, 0, 0, 2, 0.5, 1.5, 0),
        (2024, 10, 0, 1, 1, -0.75, 0.375, 0.75),
        (2024, 11, 0, 0, 0, 0, 0.375, 0.75),
    ]
    assert rows_of(spark.read.parquet(f"{output_dir}/screen_trades/*")) == [
        ("A", 2024, 7, 101.2, 2024, 10, 50.6, -0.5),
        ("B", 2024, 7, 101.2, None, None, None, 0),
    ]


def test_backtest_alternates_entry_and_exit_when_exit_threshold_is_inside_band(run):
    prices = make_weekly_prices("A", [*SLOWLY_RISING_CLOSES, 101.4, 101.6])
    weeks = run("screen_backtest", daily_prices=prices, exit_pct=3.0)
    assert [row[2:4] for row in weeks[5:]] == [(0, 0), (1, 0), (0, 1), (1, 0)]


def test_trend_template_accepts_close_at_exactly_130_percent_of_low(run):
    as_of = date(2024, 6, 7)
    closes = [10] * 251 + [13]
    prices = [*days("A", closes, as_of), *days("LOW", [*closes[:-1], 12.99], as_of)]
    prices += [
        *days("YOUNG", closes[1:], as_of),
        *days("STALE", closes, date(2024, 6, 6)),
    ]
    assert run("trend_template_screen", daily_prices=prices) == [
        ("A", 13, approx(10.06), approx(10.02), approx(10.015), 10, 13)
    ]


def test_growth_screen_compares_exact_decimals(run):
    # In double precision, growth from 0.28 to 0.35 evaluates to just under 25%.
    latest_eps = {"A": "0.35", "SLOW": "0.349", "HUGE": "1" + "0" * 20}
    hits = run(
        "growth_screen",
        "stock",
        "institutional_change",
        "price",
        "year_high",
        quarterly_earnings=[
            quarter(stock, label, eps=eps, sales_in_cr=sales)
            for stock in latest_eps
            for label, eps, sales in (
                ("Dec-22", "0.28", "-4"),
                ("Dec-23", latest_eps[stock], "-3"),
            )
        ],
        quarterly_ownership=[
            make_ownership_row(stock, label, "0.1", "0.2", None, "0", funds_pct)
            for stock in latest_eps
            for label, funds_pct in (("Sep-23", "1"), ("Dec-23", "1.01"))
        ],
        stock_summary=[
            {"stock_name": s, "eps_rating": 80, "price_strength": 80}
            for s in latest_eps
        ],
        daily_prices=[row for stock in latest_eps for row in days(stock, [20, 17])],
    )
    assert hits == [("A", 0.01, 17, 20), ("HUGE", 0.01, 17, 20)]


def test_earnings_growth_does_not_fill_missing_quarters(run):
    quarterly_eps = {
        "Dec-22": "-0.2",
        "Mar-23": "0.1",
        "Jun-23": "0.1",
        "Sep-23": "0.3",
        "Dec-23": "0.1",
    }
    rows = [
        quarter("A", label, eps=eps, sales_in_cr="0")
        for label, eps in quarterly_eps.items()
    ]
    rows += [quarter("A", "Jun-24", eps="1,0.1"), quarter("A", "MAR-24", eps="1")]
    assert run("earnings_growth", quarterly_earnings=rows)[3:] == [
        ("A", date(2023, 9, 30), 0.3, 0, None, None, 0.3),
        ("A", date(2023, 12, 31), 0.1, 0, approx(150), None, 0.6),
        ("A", date(2024, 6, 30), 10.1, None, approx(10_000), None, None),
    ]


@pytest.mark.parametrize(
    ("earlier", "later", "growth", "total"),
    [
        ("1" + "0" * 18, "2" + "0" * 18, 100, 5e18),
        ("0.0000000000004", "1", 2.5e14, 1 + 12e-13),
    ],
)
def test_earnings_growth_handles_very_large_and_small_values(
    run, earlier, later, growth, total
):
    rows = [
        quarter("A", label, eps=earlier)
        for label in ("Dec-22", "Mar-23", "Jun-23", "Sep-23")
    ]
    last_row = run(
        "earnings_growth", quarterly_earnings=[*rows, quarter("A", "Dec-23", eps=later)]
    )[-1]
    assert (last_row[4], last_row[6]) == (
        approx(growth),
        approx(total, rel=1e-14, abs=0),
    )


def test_ownership_sums_are_exact_and_bounds_are_inclusive(run):
    rows = [
        make_ownership_row(
            "A", "Mar-23", "0.1%", "0.2", None, "0", "0", "N/A", "99.2%"
        ),
        make_ownership_row("A", "Jun-23", "0.3", "0.1", "0", "0", "0", "0", "100.11"),
        make_ownership_row(
            "A", "Dec-23", "-1", "0.0000000000001", "0", "0", "0", "0", "100"
        ),
    ]
    assert run("ownership_shifts", quarterly_ownership=rows) == [
        ("A", date(2023, 3, 31), 0.3, 99.2, None, None, True),
        ("A", date(2023, 6, 30), 0.4, 100.11, 0.1, 0.91, False),
        ("A", date(2023, 12, 31), None, 100, None, None, True),
    ]


def test_trailing_pe_applies_45_day_reporting_lag(run):
    rows = [
        quarter("A", f"{month}-23", eps="0.5") for month in ("Mar", "Jun", "Sep", "Dec")
    ]
    prices = days("A", [30, 30, 0], last=jan_date(46))
    assert run("trailing_pe", daily_prices=prices, quarterly_earnings=rows) == [
        ("A", jan_date(44), 30, date(2023, 9, 30), None, None),
        ("A", jan_date(45), 30, date(2023, 12, 31), 2, 15),
        ("A", jan_date(46), 0, date(2023, 12, 31), 2, None),
    ]


def test_group_leaders_break_ties_by_rating_and_name(run):
    ratings = [
        ("a", 1, 90, 5),
        ("B", 1, 90, 5),
        ("C", 1, 90, None),
        ("D", 1, 10, 99),
        ("E", 1, 0, 9),
    ]
    ratings += [("D", 1, 99, 99), ("F", 0, 99, 99)]
    rows = [
        dict(zip(["stock_name", GROUP_RANK_COLUMN, "master_score", "eps_rating"], row))
        for row in ratings
    ]
    assert run("industry_group_leaders", stock_summary=rows) == [
        (1, 1, "B", 90, 5, 4, 70),
        (1, 2, "a", 90, 5, 4, 70),
        (1, 3, "C", 90, None, 4, 70),
    ]


def test_ownership_unpivot_keeps_nulls_and_pivot_drops_them(run):
    rows = [
        {"stock_name": "A", "owner_name": "Mutual Funds", "sep_22": ""},
        {
            "stock_name": "A",
            "owner_name": "MutualFunds",
            "sep_22": "1%",
            "sep_21": "2%",
        },
        {"stock_name": "A", "owner_name": "promoters", "jun_22": "3%"},
    ]
    unpivoted = run(
        "unpivot_ownership", "seq", "quarter_label", "percentage", ownership_wide=rows
    )
    assert len(unpivoted) == 15
    assert unpivoted[2:5] == [
        (0, "Mar-22", None),
        (0, "Sep-21", None),
        (0, "Sep-22", ""),
    ]
    assert run("pivot_ownership", ownership_wide=rows) == [
        ("A", "Sep-21", None, None, None, None, "2%", None, None),
        ("A", "Sep-22", None, None, None, None, "", None, None),
    ]


def test_screen_with_fundamentals_joins_latest_valid_quarters(run):
    prices = [
        row
        for stock in "AB"
        for row in make_weekly_prices(stock, SLOWLY_RISING_CLOSES, date(2024, 4, 23))
    ]
    quarterly_eps = {"Sep-22": "1", "Mar-23": "2", "DEC-23": "3"}
    assert run(
        "screen_with_fundamentals",
        daily_prices=prices,
        stock_summary=[{"stock_name": "A", "master_score": score} for score in (7, 8)],
        quarterly_earnings=[
            quarter("A", label, eps=eps) for label, eps in quarterly_eps.items()
        ],
        quarterly_ownership=[make_ownership_row("A", "Jun-23", *"1234567")],
    ) == [
        ("A", 101.2, 7, None, "Mar-23", "2", None, "Jun-23", "5", "7"),
        ("B", 101.2, *[None] * 8),
    ]


def test_bars_without_trend_are_flagged_and_default_to_basing_stage(run):
    prices = (
        make_weekly_prices("A", range(40, 20, -1))
        + make_weekly_prices("B", range(20, 40))
        + make_weekly_prices("Z", [0] * 6)
    )
    stages = run(
        "trend_stages", "stock", "bar_week", "has_trend", "stage", daily_prices=prices
    )
    no_trend_rows = [
        (stock, week, stage)
        for stock, week, has_trend, stage in stages
        if not has_trend
    ]
    week_counts = {"A": 4, "B": 4, "Z": 6}
    assert no_trend_rows == [
        (stock, i + 1, "basing")
        for stock in week_counts
        for i in range(week_counts[stock])
    ]
