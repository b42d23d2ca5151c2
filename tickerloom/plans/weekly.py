"""Jobs on weekly bars: indicators, screens, and screen analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.market import BENCHMARK
from tickerloom.operators import (
    backtest,
    bars,
    indicators,
    momentum,
    screen_studies,
    screens,
)
from tickerloom.operators.momentum_statement import (
    prepare_momentum_screen,
    run_sql_screen,
)
from tickerloom.operators.prices import exclude_benchmark
from tickerloom.schemas import BAR_KEY, WEEK_KEY
from tickerloom.sources.scratch import materialize, new_scratch_path
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import (
    FUNDAMENTALS,
    read_deduplicated,
    read_current_prices,
)

SCREEN_DATE = date(2024, 6, 5)


def _load_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.with_indicators(weekly_bars(spark, data_dir))


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily prices into one OHLC bar per stock and week."""
    return bars.weekly_bars(read_current_prices(spark, data_dir))


def days_in_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading day's prices with the corresponding weekly bar."""
    return bars.days_in_week(read_current_prices(spark, data_dir))


def weekly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's 30-week SMA, distance from it, range and recent closes above the SMA."""
    return _load_indicators(spark, data_dir).select(
        *BAR_KEY, "week_close", "sma_30", "pct_diff", "range_pct", "weeks_above"
    )


def weekly_ema(
    spark: SparkSession, data_dir: str, weeks: int = indicators.SMA_WEEKS
) -> DataFrame:
    """Compute the exponential moving average of weekly closes, which lags less than the SMA."""
    return indicators.compute_weekly_ema(weekly_bars(spark, data_dir), weeks)


def average_true_range(
    spark: SparkSession, data_dir: str, weeks: int = 14
) -> DataFrame:
    """Compute the weekly ATR, a volatility measure that includes price gaps between weeks."""
    return indicators.average_true_range(weekly_bars(spark, data_dir), weeks)


def sma_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive weekly closes above the 30-week SMA."""
    return indicators.sma_streaks(_load_indicators(spark, data_dir))


def weekly_screen(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SCREEN_DATE,
    band_pct: float = screens.BAND_PCT,
    min_weeks: int = screens.MIN_WEEKS,
) -> DataFrame:
    """Find stocks near their 30-week SMA with at least ``min_weeks`` of the last 13 closes above it."""
    return screens.weekly_screen(
        read_current_prices(spark, data_dir), as_of, band_pct, min_weeks
    )


def screen_with_fundamentals(
    spark: SparkSession, data_dir: str, as_of: date = SCREEN_DATE
) -> DataFrame:
    """Enrich the weekly screen's hits with ratings, latest earnings and latest ownership."""
    hits = screens.get_screen_hits(read_current_prices(spark, data_dir), as_of)
    return screens.with_fundamentals(
        hits, *(read_deduplicated(spark, data_dir, name) for name in FUNDAMENTALS)
    )


def momentum_screen(
    spark: SparkSession,
    data_dir: str,
    screen_date: str = "31/05/2024",
    range_weeks: int = 10,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Find outperforming stocks that cross above their 30-week SMA after a consolidation.

    ``screen_date`` uses day-first format. Also registers the screen for use in the session's SQL.
    """
    daily_prices = read_current_prices(spark, data_dir)
    prepare_momentum_screen(daily_prices, benchmark)
    return run_sql_screen(daily_prices, screen_date, range_weeks, benchmark)


def momentum_range_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute and store momentum screen hits for every week and range, for dashboard lookups.

    ``momentum_hits`` is partitioned by year and its files are sorted by week and range, so a
    lookup can skip nearly all of them.
    """
    output_dir = output_dir or new_scratch_path(spark, "momentum_range_sweep")
    lookup_key = [*WEEK_KEY, "range_weeks"]
    hits = momentum.momentum_hits(weekly_bars(spark, data_dir)).drop("sma_30")
    table = Table(spark, f"{output_dir}/momentum_hits", partition_by=["bar_year"])
    stored_hits = table.replace(
        hits.hint("rebalance", *lookup_key).sortWithinPartitions(*lookup_key, "stock")
    )
    return stored_hits.select(hits.columns)


def screen_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when each stock entered the weekly screen, stayed on it and left it."""
    return screen_studies.get_screen_transitions(_load_indicators(spark, data_dir))


def screen_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forward returns of stocks that passed and failed the weekly screen."""
    return screen_studies.compare_forward_returns(
        exclude_benchmark(_load_indicators(spark, data_dir))
    )


def screen_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly screen hits over a grid of the screen's three parameters."""
    return screen_studies.sweep_thresholds(weekly_bars(spark, data_dir))


def screen_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    band_pct: float = screens.BAND_PCT,
    min_weeks: int = screens.MIN_WEEKS,
    exit_pct: float = -screens.BAND_PCT,
) -> DataFrame:
    """Backtest the weekly screen over the full history and return the equity curve and drawdown.

    Buys each hit and sells it once it closes more than ``-exit_pct`` percent below its SMA.
    All trades, including open ones, are written to ``screen_trades``.
    """
    output_dir = output_dir or new_scratch_path(spark, "screen_backtest")
    daily_prices = exclude_benchmark(read_current_prices(spark, data_dir))
    positions = materialize(
        backtest.positions(daily_prices, band_pct, min_weeks, exit_pct), "positions"
    )
    Table(spark, f"{output_dir}/screen_trades").replace(
        backtest.extract_trades(positions)
    )
    return backtest.compute_equity_curve(positions)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly market breadth, a measure of how many stocks are in an uptrend."""
    return screen_studies.market_breadth(
        exclude_benchmark(_load_indicators(spark, data_dir))
    )


def relative_strength_ranks(
    spark: SparkSession, data_dir: str, weeks: int = 26
) -> DataFrame:
    """Rank all stocks each week by trailing growth, and compare that growth with the benchmark's."""
    return screen_studies.rank_relative_strength(weekly_bars(spark, data_dir), weeks)


def industry_group_rotation(
    spark: SparkSession, data_dir: str, weeks: int = 26
) -> DataFrame:
    """Rank industry groups each week by median trailing growth, and report changes in rank."""
    summary = read_deduplicated(spark, data_dir, "stock_summary")
    stock_bars = exclude_benchmark(weekly_bars(spark, data_dir))
    return screen_studies.compute_group_rotation(stock_bars, summary, weeks)
