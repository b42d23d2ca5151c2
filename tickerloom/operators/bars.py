"""Aggregate daily prices into weekly, monthly, quarterly and yearly bars."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    first,
    last,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    trunc,
)

from tickerloom.functions.calendar import calendar_parts, explode_periods, week_code
from tickerloom.operators.frames import asof_join
from tickerloom.schemas import BAR_KEY, DAY_KEY, OHLC, PRICE_COLUMNS, WEEK_KEY


def bar_window() -> WindowSpec:
    """Return a per-stock window ordered by week. Frames count bars; gaps are not filled."""
    return Window.partitionBy("stock").orderBy(*WEEK_KEY)


def weekly_bars(daily_prices: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate daily prices into one OHLC bar per stock and week.

    The open and close come from the week's first and last day and may be null. Rows are
    repartitioned by stock only, so downstream windows over the bars need no further shuffle.
    ``extra_aggs`` are additional aggregates over each week's rows.
    """
    return (
        daily_prices.repartition("stock")
        .groupBy("stock", *calendar_parts(col("trade_date")))
        .agg(
            min_by("open_price", "trade_date").alias("week_open"),
            F.max("high_price").alias("week_high"),
            F.min("low_price").alias("week_low"),
            max_by("close_price", "trade_date").alias("week_close"),
            *extra_aggs,
        )
    )


def days_in_week(daily_prices: DataFrame) -> DataFrame:
    """Return each day's prices alongside the OHLC values of its full week."""
    week_window = (
        Window.partitionBy(*BAR_KEY)
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return daily_prices.select(
        *DAY_KEY, *OHLC, *calendar_parts(col("trade_date"))
    ).withColumns(
        {
            "week_open": first("open_price").over(week_window),
            "week_high": F.max("high_price").over(week_window),
            "week_low": F.min("low_price").over(week_window),
            "week_close": last("close_price").over(week_window),
        }
    )


def with_benchmark_close(bars: DataFrame, benchmark_bars: DataFrame) -> DataFrame:
    """Add ``benchmark_close``, the benchmark's latest non-null close as of the bar's week.

    Closes are forward-filled over every week of the benchmark's years and broadcast, which takes
    54 rows per year regardless of the number of stocks. Bars in later years use the last close.
    """
    closes = benchmark_bars.filter(col("week_close").isNotNull()).select(
        "stock",
        "bar_year",
        week_code().alias("_week"),
        col("week_close").alias("_close"),
    )
    week_spine = (
        closes.groupBy("stock")
        .agg(explode(sequence(F.min("bar_year"), F.max("bar_year"))).alias("bar_year"))
        .withColumn("bar_week", explode(sequence(lit(1), lit(54))))
        .select("stock", week_code().alias("_week"))
    )
    filled_closes = asof_join(
        week_spine, closes.drop("bar_year"), ["stock"], "_week"
    ).drop("stock")
    last_week = closes.agg(F.max("_week")).scalar()
    return (
        bars.withColumn("_week", least(week_code(), last_week))
        .join(broadcast(filled_closes), "_week", "left")
        .select(*bars.columns, col("_close").alias("benchmark_close"))
    )


def adjusted_period_bars(daily_prices: DataFrame) -> DataFrame:
    """Build monthly, quarterly and yearly bars, adjusted for splits and dividends.

    Only days on which all five prices are positive are included. They are aggregated by month
    once, and all three grains are derived from the monthly bars.
    """
    adj_factor = col("adj_close") / col("close_price")
    valid_prices = daily_prices.dropna(subset=PRICE_COLUMNS).filter(
        least(*PRICE_COLUMNS) > 0
    )
    monthly_bars = (
        valid_prices.repartition("stock")
        .groupBy("stock", trunc("trade_date", "month").alias("month"))
        .agg(
            min_by(col("open_price") * adj_factor, "trade_date").alias("bar_open"),
            F.max(col("high_price") * adj_factor).alias("bar_high"),
            F.min(col("low_price") * adj_factor).alias("bar_low"),
            max_by("adj_close", "trade_date").alias("bar_close"),
            count("*").alias("n_days"),
            F.sum(coalesce("volume", lit(0))).alias("total_volume"),
        )
    )
    return (
        monthly_bars.select(
            "*", explode_periods(col("month"), "month", "quarter", "year")
        )
        .groupBy("stock", "grain", "period_start")
        .agg(
            min_by("bar_open", "month").alias("bar_open"),
            F.max("bar_high").alias("bar_high"),
            F.min("bar_low").alias("bar_low"),
            max_by("bar_close", "month").alias("bar_close"),
            F.sum("n_days").cast("int").alias("n_days"),
            F.sum("total_volume").alias("total_volume"),
        )
    )
