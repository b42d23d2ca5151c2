"""Backtest the weekly screen: enter on matches, exit on breakdowns, and weight holdings equally."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lag,
    last,
    lit,
    max_by,
    product,
    struct,
    when,
)

from tickerloom.operators.bars import bar_window, weekly_bars
from tickerloom.operators.indicators import with_indicators
from tickerloom.operators.screens import is_near_sma
from tickerloom.schemas import BAR_KEY, WEEK_KEY


def positions(
    daily_prices: DataFrame, band_pct: float, min_weeks: int, exit_pct: float
) -> DataFrame:
    """Return bars with a positive adjusted ``price``, flagged with ``was_held`` and ``is_held``.

    The latest bar with exactly one signal, buy or sell, sets the position. A bar with both signals,
    which is only possible when the exit level is inside the band, toggles the position.
    """
    running_window = bar_window().rowsBetween(Window.unboundedPreceding, 0)
    buy = is_near_sma(band_pct, min_weeks)
    sell = coalesce(col("pct_diff") < exit_pct, lit(False))
    base_state = last(when(buy != sell, buy != col("turned")), ignorenulls=True).over(
        running_window
    )
    price = col("price")
    return (
        with_indicators(
            weekly_bars(daily_prices, max_by("adj_close", "trade_date").alias("price"))
        )
        .filter(price > 0)
        .withColumn("turned", count_if(buy & sell).over(running_window) % 2 == 1)
        .withColumn("is_held", coalesce(base_state, lit(False)) != col("turned"))
        .select(
            *BAR_KEY,
            "price",
            "is_held",
            lag("is_held", 1, False).over(bar_window()).alias("was_held"),
            (price / lag(price).over(bar_window()) - 1).alias("bar_return"),
        )
    )


def extract_trades(positions_df: DataFrame) -> DataFrame:
    """Return one row per trade. Open trades have a null exit and report their unrealised return."""
    is_held = col("is_held")
    was_held = col("was_held")
    bar = struct(*WEEK_KEY, "price", "is_held")
    exit_bar = when(~col("last.is_held"), col("last"))
    return (
        positions_df.filter(is_held | was_held)
        .withColumn("trade_no", count_if(~was_held).over(bar_window()))
        .groupBy("stock", "trade_no")
        .agg(F.min(bar).alias("first"), F.max(bar).alias("last"))
        .select(
            "stock",
            *[
                side_bar[field].alias(f"{side}_{field.removeprefix('bar_')}")
                for side, side_bar in (("entry", col("first")), ("exit", exit_bar))
                for field in (*WEEK_KEY, "price")
            ],
            (col("last.price") / col("first.price") - 1).alias("trade_return"),
        )
    )


def compute_equity_curve(positions_df: DataFrame) -> DataFrame:
    """Compute weekly buy and sell counts, equal-weighted return, equity and drawdown."""
    is_held = col("is_held")
    was_held = col("was_held")
    weekly_df = positions_df.groupBy(*WEEK_KEY).agg(
        count_if(is_held & ~was_held).alias("n_bought"),
        count_if(was_held & ~is_held).alias("n_sold"),
        count_if(was_held).alias("n_returns"),
        coalesce(avg(when(was_held, col("bar_return"))), lit(0.0)).alias("week_return"),
    )
    # Only one row per calendar week remains, so an unpartitioned window is safe.
    running_window = Window.orderBy(*WEEK_KEY)
    equity_df = weekly_df.withColumn(
        "equity", product(1 + col("week_return")).over(running_window)
    )
    return equity_df.withColumn(
        "drawdown", 1 - col("equity") / F.max("equity").over(running_window)
    )
