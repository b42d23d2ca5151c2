"""Per-stock technical indicators: moving averages, ranges and volume measures."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from tickerloom.functions.numbers import (
    cents,
    gain_pct,
    pct_diff,
    price_of_cents,
    range_pct,
)
from tickerloom.operators.bars import bar_window
from tickerloom.operators.prices import daily_window
from tickerloom.schemas import BAR_KEY, DAY_KEY, WEEK_KEY

SMA_WEEKS = 30
RECENT_WEEKS = 13


def weekly_sma(weeks: int = SMA_WEEKS) -> Column:
    """Return the simple moving average of non-null closes, rounded exactly to two decimals."""
    window = bar_window().rowsBetween(1 - weeks, 0)
    return price_of_cents(avg(cents(col("week_close"))).over(window))


def closes_above(sma_col: str = "sma_30") -> Column:
    """Return whether a bar closed strictly above its moving average; false if either is null."""
    return coalesce(col("week_close") > col(sma_col), lit(False))


def count_weeks_above_sma(sma_col: str = "sma_30", weeks: int = RECENT_WEEKS) -> Column:
    """Count how many of the last ``weeks`` bars closed above their SMA, consecutively or not."""
    return (
        count_if(closes_above(sma_col))
        .over(bar_window().rowsBetween(1 - weeks, 0))
        .cast("int")
    )


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add ``sma_30``, the close's ``pct_diff`` from it, ``range_pct`` and ``weeks_above``."""
    return bars.withColumn("sma_30", weekly_sma()).withColumns(
        {
            "pct_diff": pct_diff(col("week_close"), col("sma_30")),
            "range_pct": range_pct(col("week_high"), col("week_low")),
            "weeks_above": count_weeks_above_sma(),
        }
    )


def compute_weekly_ema(bars: DataFrame, weeks: int = SMA_WEEKS) -> DataFrame:
    """Compute each stock's exponential moving average of non-null closes, seeded with the first.

    The recurrence cannot be expressed as a window function. Each stock's bars are collected into
    an array, and a vectorised UDF updates all arrays in an Arrow batch together, one bar at a time.
    """
    alpha = 2 / (weeks + 1)

    @arrow_udf("array<double>")
    def ema_udf(closes: pa.Array) -> pa.Array:
        lengths = closes.value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        values = closes.flatten().to_numpy().copy()
        for step in range(1, lengths.max(initial=0)):
            idx = offsets[:-1][lengths > step] + step
            values[idx] = values[idx - 1] + alpha * (values[idx] - values[idx - 1])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    histories = (
        bars.filter(col("week_close").isNotNull())
        .groupBy("stock")
        .agg(sort_array(collect_list(struct(*WEEK_KEY, "week_close"))).alias("bar"))
        .withColumn("ema", ema_udf("bar.week_close"))
    )
    return histories.select("stock", inline(arrays_zip("bar", "ema"))).select(
        "stock", "bar.*", col("ema").alias(f"ema_{weeks}")
    )


def average_true_range(bars: DataFrame, weeks: int = 14) -> DataFrame:
    """Compute the true range, including any gap from the previous close, and its SMA (the ATR).

    Bars with a null or non-positive high, low or close, or a high below the low, are dropped first.
    """
    high = col("week_high")
    low = col("week_low")
    close = col("week_close")
    atr = avg("true_range").over(bar_window().rowsBetween(1 - weeks, 0))
    atr_col = f"atr_{weeks}"
    return (
        bars.filter((low > 0) & (high >= low) & (close > 0))
        .withColumn("previous", lag(close).over(bar_window()))
        .withColumn("true_range", greatest(high, "previous") - least(low, "previous"))
        .withColumn(atr_col, atr)
        .select(
            *BAR_KEY,
            "true_range",
            atr_col,
            (col(atr_col) / close * 100).alias("atr_pct"),
        )
    )


def sma_streaks(indicators: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive bars that closed above their SMA."""
    running_window = bar_window().rowsBetween(Window.unboundedPreceding, 0)
    bar = struct(*WEEK_KEY, "week_close")
    streaks = (
        indicators.withColumns(
            {
                "breaks_before": count_if(~closes_above()).over(running_window),
                "is_latest": lead("bar_year").over(bar_window()).isNull(),
            }
        )
        .filter(closes_above())
        .groupBy("stock", "breaks_before")
        .agg(
            F.min(bar).alias("first"),
            F.max(bar).alias("last"),
            count("*").cast("int").alias("n_bars"),
            bool_or("is_latest").alias("is_open"),
        )
    )
    return streaks.select(
        "stock",
        col("first.bar_year").alias("start_year"),
        col("first.bar_week").alias("start_week"),
        col("last.bar_year").alias("end_year"),
        col("last.bar_week").alias("end_week"),
        "n_bars",
        gain_pct(col("last.week_close"), col("first.week_close")).alias("gain_pct"),
        "is_open",
    )


def compute_up_down_volume(
    daily_prices: DataFrame, lookback_days: int = 50
) -> DataFrame:
    """Compute each stock's rolling up-day volume, down-day volume and their ratio.

    Spark re-aggregates a sliding frame for every row, so the rolling sums are computed as
    differences of running totals instead.
    """
    close = col("adj_close")
    prev_close = col("previous")
    volume = coalesce("volume", lit(0))
    running_window = daily_window().rowsBetween(Window.unboundedPreceding, 0)
    conditions = {"up_volume": close > prev_close, "down_volume": close < prev_close}
    return (
        daily_prices.filter(close > 0)
        .withColumn("previous", lag(close).over(daily_window()))
        .withColumns(
            {name: when(cond, volume).otherwise(0) for name, cond in conditions.items()}
        )
        .withColumns({name: F.sum(name).over(running_window) for name in conditions})
        .withColumns(
            {
                name: col(name) - lag(name, lookback_days, 0).over(daily_window())
                for name in conditions
            }
        )
        .select(
            *DAY_KEY,
            *conditions,
            try_divide("up_volume", "down_volume").alias("up_down_ratio"),
        )
    )
