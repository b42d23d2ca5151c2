"""Streaming jobs that maintain prices, weekly bars, the watch list and latest quotes.

Results do not depend on arrival order or micro-batch boundaries. No watermarks are used, because
corrections and backfilled days can arrive months late and must still be processed.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    date_from_unix_date,
    dayofweek,
    element_at,
    from_json,
    isnull,
    lag,
    lead,
    max_by,
    struct,
    to_json,
    unix_date,
    when,
    year,
)

from tickerloom import schemas
from tickerloom.functions.calendar import calendar_parts, week_of_year
from tickerloom.functions.numbers import gain_pct
from tickerloom.operators import price_csv
from tickerloom.operators.frames import align_to_schema
from tickerloom.operators.indicators import RECENT_WEEKS, SMA_WEEKS
from tickerloom.operators.prices import drop_null_dates, daily_window
from tickerloom.operators.screens import watch_list
from tickerloom.schemas import (
    BAR_KEY,
    DATE,
    DAY_KEY,
    DOUBLE,
    INT,
    LONG,
    OHLC,
    TEXT,
    schema,
)
from tickerloom.session import run_in_parallel
from tickerloom.sources.scratch import materialize
from tickerloom.sources.table import KeyedTable, Table
from tickerloom.streaming.runner import StreamingJob
from tickerloom.streaming.state import stateful_reduce_by_key

_QUOTE_VALUES_SCHEMA = schema(close_price=DOUBLE, volume=LONG)
_LIVE_QUOTES_SCHEMA = schema(
    stock=TEXT,
    trade_date=DATE,
    close_price=DOUBLE,
    volume=LONG,
    previous_close=DOUBLE,
    change_pct=DOUBLE,
)
_WATCH_LIST_SCHEMA = schema(
    stock=TEXT,
    bar_year=INT,
    bar_week=INT,
    week_close=DOUBLE,
    sma_30=DOUBLE,
    pct_diff=DOUBLE,
    weeks_above=INT,
)


class PriceIngest(StreamingJob):
    """Ingests a stream of download responses into a price table and a quarantine table.

    Each micro-batch is deduplicated against stored rows for the affected months, keeping the row
    with the highest ``response_id`` per key.
    """

    def __init__(self, spark: SparkSession, output_dir: str, registry: DataFrame):
        path = f"{output_dir}/live_prices"
        super().__init__(
            KeyedTable(spark, path, schemas.SOURCED_PRICE_SCHEMA, DAY_KEY, "trade_date")
        )
        self._registry = registry
        self.rejects = Table(spark, f"{output_dir}/live_price_rejects")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return price_csv.price_lines(stream_df)

    def save(self, batch_df: DataFrame, label: str) -> None:
        """Write the prices and rejects from a micro-batch of CSV lines. Replays are idempotent."""
        run_in_parallel(
            self.spark,
            lambda: self.table.append(self._newer_than_stored(batch_df), label),
            lambda: self.rejects.append(
                price_csv.rejects(batch_df, self._registry), label
            ),
        )

    def _newer_than_stored(self, lines_df: DataFrame) -> DataFrame:
        prices_df = materialize(
            price_csv.get_registered_prices(lines_df, self._registry), "load"
        )
        stored_df = self.table.read_matching(prices_df).select(*DAY_KEY, "response_id")
        joined_df = prices_df.join(
            stored_df.toDF(*DAY_KEY, "stored_id"), DAY_KEY, "left"
        )
        return joined_df.where(
            isnull("stored_id") | (col("response_id") > col("stored_id"))
        )


def aggregate_weekly_bars(prices_df: DataFrame) -> DataFrame:
    """Compute weekly bars from append-only price rows in a single streaming aggregation.

    Each bar's state holds the latest row for each day of the week. This keeps the state size fixed
    and lets a correction lower the weekly high as well as raise it.
    """
    weekday = dayofweek("trade_date")
    latest_by_weekday = [
        max_by(struct(*OHLC), when(weekday == n, col("seq"))) for n in range(1, 8)
    ]
    return (
        drop_null_dates(prices_df)
        .groupBy("stock", *calendar_parts(col("trade_date")))
        .agg(array_compact(array(*latest_by_weekday)).alias("days"))
        .select(
            *BAR_KEY,
            element_at("days.open_price", 1).alias("week_open"),
            array_max("days.high_price").alias("week_high"),
            array_min("days.low_price").alias("week_low"),
            element_at("days.close_price", -1).alias("week_close"),
        )
    )


class LiveBars(StreamingJob):
    """Maintains weekly bars from a stream of daily prices."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(
            KeyedTable(spark, f"{output_dir}/live_bars", schemas.BAR_SCHEMA, BAR_KEY)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_weekly_bars(stream_df)


def _select_period_ends(n_periods: int, days: pd.DataFrame) -> pd.DataFrame:
    stock_ids = pd.factorize(days["stock"])[0]
    periods = days["period"].to_numpy()
    sort_idx = np.lexsort((days["seq"], days["day"], periods, stock_ids))
    end_idx = sort_idx[
        np.append(
            (np.diff(stock_ids[sort_idx]) != 0) | (np.diff(periods[sort_idx]) != 0),
            True,
        )
    ]
    n_later_periods = (
        np.searchsorted(stock_ids[end_idx], stock_ids[end_idx], "right")
        - np.arange(len(end_idx))
        - 1
    )
    return days.take(end_idx[n_later_periods < n_periods])


def _track_latest_period_ends(
    prices_df: DataFrame, period: Column, n_periods: int
) -> DataFrame:
    """Emit the last trading day of each of the latest ``n_periods``, per stock in the micro-batch.

    Rows are never retracted, so older periods cannot affect the result and are evicted from state.
    """
    # Serialize quotes as JSON so the pandas round trip preserves nulls and large integers.
    daily_df = drop_null_dates(prices_df).select(
        "stock",
        period.alias("period"),
        unix_date("trade_date").alias("day"),
        "seq",
        to_json(struct(*_QUOTE_VALUES_SCHEMA.names)).alias("quote"),
    )
    period_ends_df = stateful_reduce_by_key(
        daily_df, partial(_select_period_ends, n_periods)
    )
    return period_ends_df.withColumn(
        "quote", from_json("quote", _QUOTE_VALUES_SCHEMA)
    ).select("stock", date_from_unix_date("day").alias("trade_date"), "quote.*")


class WatchList(StreamingJob):
    """Maintains the list of stocks whose latest weekly bar passes the weekly screen.

    Per-stock state holds the 42 weekly closes that the screen depends on.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(
            KeyedTable(spark, f"{output_dir}/watch_list", _WATCH_LIST_SCHEMA, ["stock"])
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        trade_date = col("trade_date")
        year_week = year(trade_date) * 100 + week_of_year(trade_date)
        closes_df = _track_latest_period_ends(
            stream_df, year_week, SMA_WEEKS + RECENT_WEEKS - 1
        )
        bars_df = closes_df.select(
            "stock",
            *calendar_parts(trade_date),
            closes_df.close_price.alias("week_close"),
        )
        return align_to_schema(bars_df, schemas.BAR_SCHEMA)

    def save(self, batch_df: DataFrame, label: str) -> None:
        """Re-screen the stocks in the micro-batch: upsert those that pass and delete the rest."""
        self.table.append(
            watch_list(batch_df), label, removed=batch_df.select("stock").distinct()
        )


class LiveQuotes(StreamingJob):
    """Maintains each stock's latest close and change, with its last two trading days as state."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(
            KeyedTable(
                spark, f"{output_dir}/live_quotes", _LIVE_QUOTES_SCHEMA, ["stock"]
            )
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _track_latest_period_ends(stream_df, unix_date("trade_date"), 2)

    def save(self, batch_df: DataFrame, label: str) -> None:
        """Recompute and upsert the latest quote for each stock in the micro-batch."""
        previous_close = lag("close_price").over(daily_window())
        quotes_df = batch_df.withColumns(
            {
                "previous_close": previous_close,
                "change_pct": gain_pct(col("close_price"), previous_close),
                "is_latest": lead("trade_date").over(daily_window()).isNull(),
            }
        )
        self.table.append(quotes_df.where("is_latest"), label)
