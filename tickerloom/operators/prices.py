"""Deduplicate appended price rows to one per stock and date, and compute daily returns.

The index is reloaded so often that it can account for a large share of all rows. To avoid this
skew, all per-stock processing starts from ``deduplicate_prices``, which limits each stock to one
row per date. Other modules take that result as their daily prices input.
"""

from datetime import date

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lag, lit, pmod, xxhash64

from tickerloom.functions.calendar import month_code
from tickerloom.market import BENCHMARK
from tickerloom.operators.dedup import last_per_key
from tickerloom.schemas import DAY_KEY, DAY_VALUE_COLUMNS, OHLC
from tickerloom.session import get_task_count

# Hash slices per month for counting rows, so the number of counts grows with months, not stocks.
NUM_SLICES = 128


def daily_window() -> WindowSpec:
    """Return a window partitioned by stock and ordered by ascending trade date."""
    return Window.partitionBy("stock").orderBy("trade_date")


def drop_null_dates(prices: DataFrame) -> DataFrame:
    """Drop rows with a null trade date, which come from error response bodies."""
    return prices.filter(col("trade_date").isNotNull())


def filter_as_of(daily_prices: DataFrame, as_of: date) -> DataFrame:
    """Drop rows after ``as_of`` to prevent look-ahead bias."""
    return daily_prices.filter(col("trade_date") <= as_of)


def exclude_benchmark(df: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Drop the benchmark index rows."""
    return df.filter(col("stock") != benchmark)


def deduplicate_prices(
    prices: DataFrame, rows_per_range: int | None = None
) -> DataFrame:
    """Keep the most recently loaded row for each stock and date.

    By default, each task pre-aggregates all the rows it reads. If ``rows_per_range`` is set, rows
    are instead range-partitioned by month into partitions of that size. Each task then holds only
    one range, and the result can be written to monthly partitions without another shuffle.
    """
    df = drop_null_dates(prices).select("seq", *DAY_KEY, *DAY_VALUE_COLUMNS)
    keys = DAY_KEY
    if rows_per_range:
        keys = ["range_no", *DAY_KEY]
        df = _repartition_by_range(df, rows_per_range)
    return last_per_key(df, keys, "seq").drop("seq", "range_no")


def _repartition_by_range(df: DataFrame, rows_per_range: int) -> DataFrame:
    """Repartition dated rows by a ``range_no`` that increases by month and never splits a key.

    A single count over the key columns gives both the number of ranges and their boundaries, while
    ``repartitionByRange`` needs a count plus a sampling pass over all columns. A skewed slice that
    spans several ranges, e.g. for a heavily duplicated stock, is spread by hashing stock and date.
    """
    spark = df.sparkSession
    month = month_code(col("trade_date")).cast("long")
    sliced_df = df.withColumn(
        "slice_no", month * NUM_SLICES + pmod(F.hash("stock"), lit(NUM_SLICES))
    )
    slice_counts = sliced_df.groupBy("slice_no").count().toArrow().sort_by("slice_no")
    slice_bounds = spark.createDataFrame(
        slice_counts.append_column("end", pc.cumulative_sum(slice_counts["count"]))
    )
    n_rows = pc.sum(slice_counts["count"], min_count=0).as_py()
    n_ranges = get_task_count(spark, n_rows, rows_per_range)
    position = col("end") - col("count") + pmod(xxhash64(*DAY_KEY), col("count"))
    return (
        sliced_df.join(broadcast(slice_bounds), "slice_no", "left")
        .select(
            *df.columns,
            (position * n_ranges / max(n_rows, 1)).cast("int").alias("range_no")
        )
        .repartitionById(n_ranges, "range_no")
    )


def count_price_versions(prices: DataFrame) -> DataFrame:
    """Return the latest price per stock and date, with counts of rows and distinct OHLC quotes."""
    df = drop_null_dates(prices).select(
        *DAY_KEY, *DAY_VALUE_COLUMNS, col("seq").alias("kept_seq")
    )
    versions = last_per_key(df, [*DAY_KEY, *OHLC], "kept_seq", copies=count("*"))
    daily_prices = last_per_key(
        versions, DAY_KEY, "kept_seq", n_rows=F.sum("copies"), n_versions=count("*")
    )
    return daily_prices.drop("copies")


def distinct_daily(prices: DataFrame) -> DataFrame:
    """Deduplicate on stock, date and OHLC prices. Rows with conflicting prices are all kept."""
    return drop_null_dates(prices).select(*DAY_KEY, *OHLC).distinct()


def drop_zero_volume(daily_prices: DataFrame) -> DataFrame:
    """Drop days with zero volume. Rows with a null volume are kept."""
    return daily_prices.filter(~col("volume").eqNullSafe(0))


def with_returns(daily_prices: DataFrame) -> DataFrame:
    """Keep days with a positive adjusted close, and add the return since the previous such day."""
    close = col("adj_close")
    prev_close = lag(close).over(daily_window())
    return daily_prices.filter(close > 0).withColumn(
        "day_return", close / prev_close - 1
    )


def compute_daily_returns(daily_prices: DataFrame) -> DataFrame:
    """Compute the daily return per stock and date, dropping rows where it is null."""
    return (
        with_returns(daily_prices)
        .select(*DAY_KEY, "day_return")
        .filter(col("day_return").isNotNull())
    )
