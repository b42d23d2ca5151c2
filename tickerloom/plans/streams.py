"""Jobs that replay a stored table through a streaming query and return its output table.

Rows arrive in several batches, and the query is stopped and resumed from its checkpoint
between them. To consume a live landing directory, use the classes in ``tickerloom.streaming``
directly.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.fundamentals import (
    EARNINGS,
    OWNERSHIP,
    SUMMARY,
    with_row_counts,
)
from tickerloom.operators.page_scan import Selectors
from tickerloom.sources.inputs import read_input
from tickerloom.sources.scratch import new_scratch_path
from tickerloom.streaming.backfill import Pace, backfill
from tickerloom.streaming.downloads import FetchHealth, RetrySessions
from tickerloom.streaming.fundamentals import EarningsDedup, FundamentalsIngest
from tickerloom.streaming.prices import LiveBars, LiveQuotes, PriceIngest, WatchList
from tickerloom.streaming.runner import StreamingJob


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: str,
    open_stream: Callable[[SparkSession, str], StreamingJob],
    pace: Pace,
) -> StreamingJob:
    output_dir = output_dir or new_scratch_path(spark, f"stream-{table}")
    stream = open_stream(spark, output_dir)
    backfill(spark, data_dir, table, f"{output_dir}/landing/{table}", stream, pace)
    return stream


def stream_ingest_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest price downloads as they arrive, committing after each micro-batch."""
    stream_factory = partial(
        PriceIngest, registry=read_input(spark, data_dir, "url_registry")
    )
    return _run_backfill(
        spark, data_dir, output_dir, "price_responses", stream_factory, pace
    ).table.read()


def stream_ingest_fundamentals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    selectors: Selectors = Selectors(),
) -> DataFrame:
    """Stream company pages into the three fundamentals tables and return a per-stock report."""
    symbols = read_input(spark, data_dir, "symbols")
    stream_factory = partial(FundamentalsIngest, symbols=symbols, selectors=selectors)
    tables = _run_backfill(
        spark, data_dir, output_dir, "stock_pages", stream_factory, pace
    ).tables
    stocks = tables[SUMMARY].read().select("stock_name", "page_seq", "master_score")
    section_dfs = {section: tables[section].read() for section in (EARNINGS, OWNERSHIP)}
    return with_row_counts(stocks, "stock_name", section_dfs)


def stream_dedup_earnings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Deduplicate the earnings stream, dropping rows redelivered by retries."""
    stream = _run_backfill(
        spark, data_dir, output_dir, "quarterly_earnings", EarningsDedup, pace
    )
    return stream.table.read()


def stream_weekly_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update weekly bars from streaming daily prices, including late data and corrections."""
    return _run_backfill(
        spark, data_dir, output_dir, "daily_prices", LiveBars, pace
    ).table.read()


def stream_weekly_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a watch list of stocks whose latest weekly bar passes the weekly screen."""
    return _run_backfill(
        spark, data_dir, output_dir, "daily_prices", WatchList, pace
    ).table.read()


def stream_latest_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track each stock's latest close and daily change."""
    return _run_backfill(
        spark, data_dir, output_dir, "daily_prices", LiveQuotes, pace
    ).table.read()


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Monitor downloads for throttling and failures in ten-minute tumbling windows."""
    stream = _run_backfill(
        spark, data_dir, output_dir, "price_responses", FetchHealth, pace
    )
    return stream.table.read()


def stream_retry_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Sessionize download attempts by URL to track retry outcomes."""
    stream = _run_backfill(
        spark, data_dir, output_dir, "price_responses", RetrySessions, pace
    )
    return stream.table.read()
