"""Data quality checks for invalid rows, gaps and orphaned records in the stored tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    log,
    median,
    struct,
    try_divide,
    when,
)

from tickerloom.functions.urls import to_stored_name
from tickerloom.market import BENCHMARK
from tickerloom.operators.dedup import last_per_key
from tickerloom.operators.frames import union_batches
from tickerloom.operators.prices import drop_null_dates, daily_window, exclude_benchmark
from tickerloom.schemas import DAY_KEY, DAY_VALUE_COLUMNS, PRICE_COLUMNS

# Scales the median absolute deviation of normally distributed values to their standard deviation.
MAD_TO_SIGMA = 1.4826


def _price_quality_checks() -> dict[str, Column]:
    high = col("high_price")
    low = col("low_price")
    open_close = ("open_price", "close_price")
    return {
        "incomplete": greatest(*[isnull(name) for name in DAY_VALUE_COLUMNS]),
        "zero_volume": col("volume") == 0,
        "nonpositive": least(*PRICE_COLUMNS) <= 0,
        "inverted": high < low,
        "outside": (greatest(*open_close) > high) | (least(*open_close) < low),
    }


def audit_prices(prices: DataFrame) -> DataFrame:
    """Aggregate the appended prices into the input of ``get_invalid_days``/``count_violations``.

    Only the latest record per stock and day is checked. Each invalid day keeps its own row. A
    stock's valid days are aggregated into one row, and its null-date records into another.
    """
    checks = _price_quality_checks()
    is_dated = isnotnull("trade_date")
    reasons = array_compact(
        array(*[when(failed, name) for name, failed in checks.items()])
    )
    violation = when(
        is_dated & greatest(*checks.values()),
        struct("trade_date", "seq", *DAY_VALUE_COLUMNS, reasons.alias("reasons")),
    )
    return (
        last_per_key(prices, DAY_KEY, "seq", n_rows=count("*"))
        .groupBy("stock", is_dated.alias("is_dated"), violation.alias("fault"))
        .agg(F.sum("n_rows").alias("n_rows"), count("trade_date").alias("n_days"))
    )


def get_invalid_days(audit_df: DataFrame) -> DataFrame:
    """Return the invalid days that would distort bars and screens, with all failure ``reasons``."""
    return audit_df.filter(isnotnull("fault")).select("stock", "fault.*")


def count_violations(audit_df: DataFrame) -> DataFrame:
    """Count each stock's rows, null-date rows, days, and invalid days by reason."""
    return audit_df.groupBy("stock").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(when(col("is_dated"), 0).otherwise(col("n_rows"))).alias("n_undated"),
        F.sum("n_days").alias("n_days"),
        *[
            count_if(array_contains("fault.reasons", reason)).alias(f"n_{reason}")
            for reason in _price_quality_checks()
        ],
    )


def build_trading_calendar(prices: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Build a calendar of all dates in ``prices``, treating the benchmark's dates as trading days.

    ``n_through`` counts the trading days up to and including the date. There is one row per date,
    so the result is small enough for an unpartitioned window and a broadcast join.
    """
    asc_window = Window.orderBy("trade_date")
    desc_window = Window.orderBy(desc("trade_date"))
    preceding_rows = (Window.unboundedPreceding, -1)
    trading_date = when(col("is_trading"), col("trade_date"))
    return (
        drop_null_dates(prices)
        .groupBy("trade_date")
        .agg(bool_or(col("stock") == benchmark).alias("is_trading"))
        .withColumns(
            {
                "n_through": count(trading_date).over(asc_window),
                "day_before": F.max(trading_date).over(
                    asc_window.rowsBetween(*preceding_rows)
                ),
                "day_after": F.min(trading_date).over(
                    desc_window.rowsBetween(*preceding_rows)
                ),
            }
        )
    )


def price_gaps(
    daily_prices: DataFrame, calendar: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Find runs of trading days with no close between each stock's first and last close.

    Gaps are derived from the distance between consecutive closes, so missing days are never
    materialised. A close on a non-trading day is ignored unless it is the stock's first or last.
    """
    is_first = lag("trade_date").over(daily_window()).isNull()
    is_last = lead("trade_date").over(daily_window()).isNull()
    n_before = col("n_through") - col("is_trading").cast("int")
    return (
        exclude_benchmark(daily_prices, benchmark)
        .filter(col("close_price").isNotNull())
        .select(*DAY_KEY, (is_first | is_last).alias("is_end"))
        .join(broadcast(calendar), "trade_date")
        .filter(col("is_trading") | col("is_end"))
        .select(
            "stock",
            lag("day_after").over(daily_window()).alias("gap_start"),
            col("day_before").alias("gap_end"),
            (n_before - lag("n_through").over(daily_window()))
            .cast("int")
            .alias("n_days"),
        )
        .filter(col("n_days") > 0)
    )


def price_anomalies(
    daily_prices: DataFrame,
    min_score: float = 8.0,
    min_returns: int = 30,
    min_spread: float = 1e-6,
) -> DataFrame:
    """Return the closes whose log return is an outlier for the stock.

    Returns are scored with a robust z-score based on the stock's median and median absolute
    deviation, so the bad ticks being detected do not distort the baseline.
    """
    stock_window = Window.partitionBy("stock")
    close = col("close_price")
    deviation = col("deviation")
    return (
        daily_prices.filter(close > 0)
        .withColumn("log_return", log(close / lag(close).over(daily_window())))
        .withColumns(
            {
                "deviation": col("log_return")
                - median("log_return").over(stock_window),
                "n_returns": count("log_return").over(stock_window),
            }
        )
        .withColumn("spread", median(F.abs(deviation)).over(stock_window))
        .withColumn("score", try_divide(deviation, col("spread") * MAD_TO_SIGMA))
        .filter((col("n_returns") >= min_returns) & (col("spread") >= min_spread))
        .filter(F.abs("score") > min_score)
        .select(*DAY_KEY, "close_price", "log_return", "score")
    )


def compute_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per stock across tables, each of which has the stock name as its first column.

    The result has one count column per key of ``tables``, plus the latest ``trade_date`` in any.
    """
    tagged_df = union_batches(
        df.withColumns({"stock": to_stored_name(df[0]), count_col: lit(True)})
        for count_col, df in tables.items()
    )
    return (
        tagged_df.dropna(subset="stock")
        .groupBy("stock")
        .agg(
            *[count(count_col).alias(count_col) for count_col in tables],
            F.max("trade_date").alias("last_trade_date"),
        )
    )
