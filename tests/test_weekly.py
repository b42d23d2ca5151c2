"""Tests for weekly bars and screens, using cases small enough to verify by hand."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.compare import assert_tables_equal, rows_of
from tests.odd_market import day, make_weekly_prices, write_tables
from tickerloom.functions.calendar import is_in_week
from tickerloom.operators import momentum
from tickerloom.operators.momentum_statement import prepare_momentum_screen
from tickerloom.plans import weekly
from tickerloom.schemas import BAR_KEY, BAR_PRICE_COLUMNS
from tickerloom.sources.warehouse import read_current_prices

MOMENTUM_SCREEN_SQL = (
    "EXECUTE IMMEDIATE momentum_screen USING {} AS screen_date, {} AS range_weeks"
)


def test_screen_counts_non_consecutive_weeks_above_sma(spark, tmp_path):
    prices = [
        *make_weekly_prices("ZIGZAG", [102 - i % 2 * 2 for i in range(40)]),
        *make_weekly_prices("FAST", [100 + 2 * i for i in range(40)]),
        *make_weekly_prices("FLAT", [100] * 40),
        *make_weekly_prices("SLOW", [100 + i / 10 for i in range(40)]),
    ]
    input_dir = write_tables(tmp_path, daily_prices=prices)
    as_of = date(2024, 10, 4)
    assert list(
        map(tuple, weekly.weekly_screen(spark, input_dir, as_of).collect())
    ) == [
        ("SLOW", 2024, 40, 13, 103.9, 104.9, 102.9, 103.9, 102.45, 1.42, 1.94),
        ("ZIGZAG", 2024, 40, 6, 100.0, 101.0, 99.0, 100.0, 101.0, -0.99, 2.02),
    ]
    wide_band_hits = weekly.weekly_screen(
        spark, input_dir, as_of, band_pct=20, min_weeks=7
    )
    assert rows_of(wide_band_hits, "stockname") == [("FAST",), ("SLOW",)]


def test_screen_ignores_prices_after_as_of_date(spark, tmp_path):
    prices = [day("A", date(2024, 6, 5), 10), day("A", date(2024, 6, 7), 99)]
    input_dir = write_tables(tmp_path, daily_prices=prices)
    hits = weekly.weekly_screen(spark, input_dir, date(2024, 6, 5), min_weeks=0)
    assert rows_of(hits, "week_high", "week_close") == [(11.0, 10.0)]


def test_bars_handle_year_boundary_corrections_and_null_open_close(spark, tmp_path):
    prices = [
        day("A", date(2024, 12, 30), 5, open_price=None),
        day("A", date(2024, 12, 31), 50),
        day("A", date(2024, 12, 31), 6, close_price=None),
        day("A", date(2025, 1, 1), 7),
        day("A", None, 1000),
    ]
    assert rows_of(
        weekly.weekly_bars(spark, write_tables(tmp_path, daily_prices=prices))
    ) == [
        ("A", 2024, 53, None, 7.0, 4.0, None),
        ("A", 2025, 1, 7.0, 8.0, 6.0, 7.0),
    ]


def test_sma_uses_row_based_window_and_rounds_half_cents_exactly(spark, tmp_path):
    prices = [day("A", date(2024, 1, 5), 100), day("A", date(2024, 12, 6), 100.01)]
    indicators = weekly.weekly_indicators(
        spark, write_tables(tmp_path, daily_prices=prices)
    )
    assert rows_of(indicators, "sma_30", "weeks_above") == [(100.0, 0), (100.01, 0)]


def test_bars_match_distinct_window_aggregates(spark, odd_dir):
    windowed_df = (
        weekly.days_in_week(spark, odd_dir)
        .select(*BAR_KEY, *BAR_PRICE_COLUMNS)
        .distinct()
    )
    assert_tables_equal(windowed_df, weekly.weekly_bars(spark, odd_dir))


def test_ema_is_exact_over_long_history(spark, tmp_path):
    closes = [100.0 + i % 17 for i in range(12_000)]
    input_dir = write_tables(
        tmp_path, daily_prices=make_weekly_prices("A", closes, date(1901, 1, 4))
    )
    expected = closes[:1]
    for close in closes[1:]:
        expected.append(expected[-1] + 2 / 31 * (close - expected[-1]))
    assert [row[-1] for row in rows_of(weekly.weekly_ema(spark, input_dir))] == expected


@pytest.mark.parametrize("index", ["NIFTY_50", "AN INDEX' --"])
def test_momentum_requires_tight_base_crossover_and_rising_relative_strength(
    spark, tmp_path, index
):
    prices = [
        *make_weekly_prices(index, [100, 100, 102]),
        *make_weekly_prices("PASSES", [100, 100, 100, 105]),
        *make_weekly_prices("LOOSE", [100, 120, 100, 110]),
        *make_weekly_prices("ABOVE", [100, 100, 101, 105]),
        *make_weekly_prices("LAGS", [100, 100, 100, 101]),
        *make_weekly_prices("YOUNG", [100, 100, 105], date(2024, 1, 12)),
    ]
    hits = weekly.momentum_screen(
        spark, write_tables(tmp_path, daily_prices=prices), "26/01/2024", 3, index
    )
    assert rows_of(hits) == [
        ("PASSES", 2024, 4, 105.0, 101.25, 2 / 99 * 100, 105 / 102, 1.0)
    ]


@pytest.mark.parametrize(
    ("saturday", "weeks"), [(date(2024, 6, 1), 10), (date(2023, 1, 7), 2)]
)
def test_momentum_sql_statement_matches_operator_and_sweep(
    spark, data_dir, saturday, weeks
):
    prices_df = read_current_prices(spark, data_dir)
    prepare_momentum_screen(prices_df)
    sql_result = spark.sql(
        MOMENTUM_SCREEN_SQL.format(f"'{saturday:%d/%m/%Y}'", weeks)
    ).toArrow()
    assert len(sql_result) > 0
    hits = momentum.momentum_hits(
        weekly.weekly_bars(spark, data_dir), range(weeks, weeks + 1)
    )
    assert_tables_equal(
        hits.filter(is_in_week(saturday)).drop("range_weeks"), sql_result
    )
    sweep_df = weekly.momentum_range_sweep(spark, data_dir)
    sweep_hits = sweep_df.filter(is_in_week(saturday) & (col("range_weeks") == weeks))
    assert_tables_equal(
        sweep_hits.drop("range_weeks"), sql_result.drop_columns("sma_30")
    )


# The SQL injection payload is synthetic test data.
INVALID_ARGUMENTS = [
    ("31/02/2024", 10),
    ("31/05/2024' OR '1' = '1", 10),
    ("31/05/2024", 0),
    ("31/05/2024", 101),
    ("31/05/2024", 2.5),
]


@pytest.mark.parametrize(("screen_date", "weeks"), INVALID_ARGUMENTS)
def test_invalid_momentum_arguments_are_rejected_in_python_and_sql(
    spark, tiny_dir, screen_date, weeks
):
    with pytest.raises(ValueError):
        weekly.momentum_screen(spark, tiny_dir, screen_date, weeks)
    prepare_momentum_screen(read_current_prices(spark, tiny_dir))
    # When two stages raise the error concurrently, Spark wraps both in a generic JVM exception.
    with pytest.raises((PySparkException, Py4JJavaError), match="must be a"):
        spark.sql(MOMENTUM_SCREEN_SQL.format(f'"{screen_date}"', weeks)).collect()
