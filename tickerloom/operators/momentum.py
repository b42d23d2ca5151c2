"""Momentum screen: outperforming stocks that break out of a consolidation above their SMA.

A bar passes for a range of ``n`` weeks if

* the ``n`` preceding bars span at most ``max_range_pct`` from lowest low to highest high,
* it closes above its 30-week SMA while the previous bar closed at or below its own SMA, and
* its relative strength (close / benchmark close) is higher than it was ``n`` bars earlier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    element_at,
    explode,
    greatest,
    inline,
    lag,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from tickerloom.functions.numbers import range_pct
from tickerloom.market import BENCHMARK
from tickerloom.operators.bars import bar_window, with_benchmark_close
from tickerloom.operators.indicators import weekly_sma
from tickerloom.operators.prices import exclude_benchmark
from tickerloom.schemas import WEEK_KEY

RANGE_WEEKS = range(1, 101)
MAX_RANGE_PCT = 10.0


def validate_range_weeks(range_weeks: int) -> None:
    """Raise ``ValueError`` unless ``range_weeks`` is an integer from 1 to 100."""
    if type(range_weeks) is not int or range_weeks not in RANGE_WEEKS:
        raise ValueError(
            f"range_weeks must be a whole number from 1 to 100, got {range_weeks!r}"
        )


def _find_sma_crossovers(bars: DataFrame, benchmark: str) -> DataFrame:
    """Return the bars that cross above their SMA, each with its stock's history as arrays."""
    close, sma = col("week_close"), col("sma_30")
    benchmark_bars = bars.filter(col("stock") == benchmark)
    bar_struct = struct("bar_no", "week_high", "week_low", "rs_now")
    crossover = when(
        col("crossed"), struct("bar_no", *WEEK_KEY, "week_close", "sma_30", "rs_now")
    )
    history_cols = {
        "highs": "bars.week_high",
        "lows": "bars.week_low",
        "strengths": "bars.rs_now",
    }
    return (
        with_benchmark_close(exclude_benchmark(bars, benchmark), benchmark_bars)
        .withColumns(
            {
                "sma_30": weekly_sma(),
                "bar_no": row_number().over(bar_window()),
                "rs_now": try_divide(close, "benchmark_close"),
            }
        )
        .withColumn("crossed", (close > sma) & lag(close <= sma).over(bar_window()))
        .groupBy("stock")
        .agg(
            sort_array(collect_list(bar_struct)).alias("bars"),
            collect_list(crossover).alias("crossings"),
        )
        .withColumns({name: col(field) for name, field in history_cols.items()})
        .select("stock", *history_cols, inline("crossings"))
    )


def _base_start_index(weeks: Column | int) -> Column:
    return greatest(col("bar_no") - weeks, lit(1))


def _base_range_pct(weeks: Column | int) -> Column:
    highs, lows = (
        F.slice(name, _base_start_index(weeks), weeks) for name in ("highs", "lows")
    )
    return range_pct(array_max(highs), array_min(lows))


def momentum_hits(
    bars: DataFrame,
    ranges: range = RANGE_WEEKS,
    benchmark: str = BENCHMARK,
    max_range_pct: float = MAX_RANGE_PCT,
) -> DataFrame:
    """Return one row for each bar and range length that passes the screen.

    SMA crossovers are rare and independent of the range, so only those bars are evaluated for every
    range. Evaluating them against arrays of the stock's history avoids another shuffle.
    """
    weeks = col("range_weeks")
    all_ranges = sequence(lit(ranges[0]), lit(ranges[-1]), lit(ranges.step))
    return (
        _find_sma_crossovers(bars, benchmark)
        .withColumn("range_weeks", explode(all_ranges))
        .filter(weeks < col("bar_no"))
        .select(
            "stock",
            *WEEK_KEY,
            "range_weeks",
            "week_close",
            "sma_30",
            _base_range_pct(weeks).alias("base_range_pct"),
            "rs_now",
            element_at("strengths", _base_start_index(weeks)).alias("rs_before"),
        )
        .filter(
            (col("rs_now") > col("rs_before"))
            & (col("base_range_pct") <= max_range_pct)
        )
    )
