from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tickerloom.functions import calendar, numbers, parsing, urls


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each dict key to its expected value."""

    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        assert (
            dict(input_df.select("value", column_fn(col("value"))).collect()) == cases
        )

    return assert_cases


def test_week_of_year_matches_day_by_day_count(check):
    weeks, week = {}, 0
    for offset in range(36 * 366):
        day = date(1995, 1, 1) + timedelta(offset)
        week = 1 if (day.month, day.day) == (1, 1) else week + (day.weekday() == 6)
        weeks[day] = week
    assert (weeks[date(2022, 1, 1)], weeks[date(2022, 1, 2)]) == (1, 2)
    assert weeks[date(2000, 12, 31)] == 54
    check(calendar.week_of_year, weeks, "date")


def test_quarter_end_parses_only_well_formed_labels(check):
    valid = {
        "Mar-00": date(2000, 3, 31),
        "Jun-23": date(2023, 6, 30),
        "Dec-99": date(2099, 12, 31),
    }
    malformed = dict.fromkeys(
        ["DEC-23", "Dec-23*", "Dec-23\n", "Jan-23", "Dec-2", "", None]
    )
    check(
        lambda label: calendar.quarter_end(calendar.quarter_number(label)),
        valid | malformed,
    )


def test_epoch_seconds_uses_midnight_in_given_timezone():
    assert calendar.epoch_seconds(date(2022, 1, 1), "Asia/Kolkata") == 1640975400


@pytest.mark.parametrize(
    "text", ["2024-05-31", "31/02/2024", "1/5/2024", "05/31/2024", ""]
)
def test_parse_screen_date_rejects_malformed_dates(text):
    with pytest.raises(ValueError):
        calendar.parse_screen_date(text)


def test_round_price_matches_pandas(check):
    prices = pd.Series(range(20_000)) / 1000
    check(numbers.round_price, dict(zip(prices, prices.round(2))), "double")


def test_half_cents_round_away_from_zero(check):
    cases = {10000.5: 100.01, -10000.5: -100.01, 10000.49: 100.0, -0.3: 0.0, None: None}
    check(numbers.price_of_cents, cases, "double")


def test_mean_cents_rounding_matches_integer_arithmetic(check):
    totals = [10**digits + offset for digits in range(14) for offset in range(90)]
    cases = {
        sign * total / n: sign * ((2 * total + n) // (2 * n)) / 100
        for total in totals
        for n in (2, 29, 30, 40)
        for sign in (1, -1)
    }
    check(numbers.price_of_cents, cases, "double")


def test_pct_diff_returns_null_for_zero_base(check):
    cases = {0.0: None, None: None, 100.0: 3.5000000000000004}
    check(lambda base: numbers.pct_diff(lit(103.5), base), cases, "double")


def test_price_and_volume_parsers_accept_only_plain_decimals(check):
    invalid = dict.fromkeys(
        ["null", "NaN", "", "-", "1e3", " 1", "+1", "1.", "1\r", "9" * 400]
    )
    check(parsing.parse_price, {"1.015": 1.01, "2.675": 2.68, "-7": -7.0} | invalid)
    volumes = {"1200.9": 1200, "-0.5": 0, str(2**63 - 1): 2**63 - 1, str(2**63): None}
    check(parsing.parse_volume, volumes | invalid)


def test_parse_trade_date_accepts_only_valid_iso_dates(check):
    invalid = dict.fromkeys(
        ["2023-02-29", "2024-6-1", "2024-06-01 ", "0000-01-01", "2024"]
    )
    check(parsing.parse_trade_date, {"2024-02-29": date(2024, 2, 29)} | invalid)


def test_parses_formatted_numbers(check):
    check(
        parsing.rating_to_int,
        {"N/A": 0, "87": 87, "12.5": None, "1,234": None, "": None},
    )
    check(
        parsing.crores,
        {"1,23,456.7 Cr": 123456.7, "40 L": 0.4, "40": None, "40L": None},
    )
    check(
        parsing.percentage, {"+18%": 18.0, "-1,200": -1200.0, "18%%": None, "%": None}
    )
    check(
        lambda text: parsing.parse_range_bounds(text)[1],
        {"12-45.5": 45.5, "-1-2": None, "12": None},
    )


def test_rewrite_period_replaces_only_matching_query_params(check):
    check(
        lambda url: urls.rewrite_period(url, 200, 300),
        {
            "x?period1=100&period2=200": "x?period1=200&period2=300",
            "x?period2=1&xperiod1=1&period10=1": "x?period2=300&xperiod1=1&period10=1",
            "A&period1=1.NS?period1=": "A&period1=1.NS?period1=200",
            "plain": "plain",
        },
    )


def test_tickers_split_into_symbol_and_listing(check):
    check(
        urls.symbol_of,
        {"M&M.NS": "M&M", "%5ENSEI": "^NSEI", "A.NS.BO": "A.NS", "a.ns": "a.ns"},
    )
    check(urls.listing_of, {"M&M.NS": "NS", "%5ENSEI": None, "A.NS.BO": "BO"})
