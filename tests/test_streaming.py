"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_tables_equal, rows_of, run_sql
from tests.odd_market import (
    FETCHED_AT,
    day,
    page,
    price_url,
    make_response,
    write_tables,
)
from tickerloom.plans import price_loads_sql, streams, streams_sql
from tickerloom.sources.inputs import read_input
from tickerloom.sources.table import KeyedTable
from tickerloom.streaming.backfill import Pace
from tickerloom.streaming.downloads import FetchHealth, RetrySessions
from tickerloom.streaming.fundamentals import (
    EarningsDedup,
    FundamentalsIngest,
    deduplicate_within_watermark,
)
from tickerloom.streaming.prices import LiveBars, LiveQuotes, PriceIngest, WatchList
from tickerloom.streaming.runner import read_landing_stream


@pytest.fixture
def out_of_order(spark, odd_dir, tmp_path):
    """Return a function that streams an edge-case table in two batches of alternating rows."""

    def make_stream(name: str):
        table = pq.read_table(Path(odd_dir, f"{name}.parquet"))
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for offset in 0, 1:
            pq.write_table(table[offset::2], landing_dir / f"{offset}.parquet")
        return read_landing_stream(spark, str(landing_dir), name, files_per_batch=1)

    return make_stream


def run_with_batch_replay(stream_factory, source_df):
    """Fail the stream after its first micro-batch is written but before commit, then restart it."""
    failing_stream = stream_factory()
    original_save = failing_stream.save

    def save_then_fail(batch_df, label):
        original_save(batch_df, label)
        raise OSError("stopped by the test")

    failing_stream.save = save_then_fail
    with pytest.raises(Exception, match="stopped by the test"):
        failing_stream.start(source_df).awaitTermination()
    restarted_stream = stream_factory()
    query = restarted_stream.start(source_df)
    query.awaitTermination()
    assert [progress["batchId"] for progress in query.recentProgress] == [0, 1]
    return restarted_stream


@pytest.mark.parametrize(
    ("stream_class", "table", "sql"),
    [
        pytest.param(
            LiveBars, "daily_prices", streams_sql.STREAM_WEEKLY_BARS, id="bars"
        ),
        pytest.param(
            WatchList, "daily_prices", streams_sql.STREAM_WEEKLY_SCREEN, id="watch_list"
        ),
        pytest.param(
            LiveQuotes, "daily_prices", streams_sql.STREAM_LATEST_QUOTES, id="quotes"
        ),
        pytest.param(
            EarningsDedup,
            "quarterly_earnings",
            streams_sql.STREAM_DEDUP_EARNINGS,
            id="dedup",
        ),
        pytest.param(
            FetchHealth, "price_responses", streams_sql.STREAM_FETCH_HEALTH, id="health"
        ),
        pytest.param(
            RetrySessions,
            "price_responses",
            streams_sql.STREAM_RETRY_SESSIONS,
            id="retries",
        ),
    ],
)
def test_out_of_order_and_replayed_batches_match_batch_result(
    spark, odd_dir, output_dir, out_of_order, stream_class, table, sql
):
    stream = run_with_batch_replay(
        partial(stream_class, spark, output_dir), out_of_order(table)
    )
    assert_tables_equal(stream.table.read(), run_sql(odd_dir, sql))


def test_replayed_downloads_are_loaded_and_quarantined_exactly_once(
    spark, odd_dir, output_dir, out_of_order
):
    stream_factory = partial(
        PriceIngest, spark, output_dir, read_input(spark, odd_dir, "url_registry")
    )
    stream = run_with_batch_replay(stream_factory, out_of_order("price_responses"))
    assert_tables_equal(
        stream.table.read(), run_sql(odd_dir, streams_sql.STREAM_INGEST_PRICES)
    )
    malformed_df = stream.rejects.read().filter("reason <> 'unregistered_url'")
    assert_tables_equal(malformed_df, run_sql(odd_dir, price_loads_sql.PRICE_REJECTS))


def test_backfill_is_incremental_and_merges_sessions(spark, tmp_path, output_dir):
    def backfill_sessions(*minute_offsets: int) -> list[tuple]:
        rows = [
            make_response("A.NS", fetched_at=FETCHED_AT + timedelta(minutes=m))
            for m in minute_offsets
        ]
        input_dir = write_tables(tmp_path, price_responses=rows)
        return rows_of(
            streams.stream_retry_sessions(spark, input_dir, output_dir), "n_attempts"
        )

    assert backfill_sessions(0, 10) == backfill_sessions(0, 10) == [(1,), (1,)]
    assert backfill_sessions(0, 10, 5) == [(3,)]


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (streams.stream_ingest_prices, 10),
        (streams.stream_ingest_fundamentals, 1),
        (streams.stream_weekly_screen, 1),
        (streams.stream_latest_quotes, 1),
        (streams.stream_retry_sessions, 10),
    ],
)
def test_micro_batches_do_not_rescan_earlier_output(
    spark, tmp_path, monkeypatch, job, n_rows
):
    dates = [date(2024, month, 1) for month in range(1, 11)]
    base_dir = write_tables(
        tmp_path,
        daily_prices=[
            day("A", trade_date, 100 + trade_date.month / 10) for trade_date in dates
        ],
        price_responses=[
            make_response(
                "A.NS",
                f"{trade_date},,,,1,,",
                fetched_at=FETCHED_AT + timedelta(trade_date.month),
            )
            for trade_date in dates
        ],
        url_registry=[{"stock_name": "A", "stock_url": price_url("A.NS")}],
        stock_pages=[page("A")] * 10,
        symbols=[{"symbol": "A"}],
    )
    original_latest = KeyedTable._latest
    row_counts = []

    def spy_latest(*args):
        row_counts.append(original_latest(*args).count())
        return original_latest(*args)

    monkeypatch.setattr(KeyedTable, "_latest", spy_latest)
    config = Pace(deliveries=1, rows_per_file=1, files_per_batch=1, state_partitions=1)
    assert job(spark, base_dir, base_dir, config).count() == n_rows
    (checkpoint,) = tmp_path.glob("*/_checkpoint")
    assert (checkpoint / "commits/9").exists() and not (
        checkpoint / "state/0/1"
    ).exists()
    n_final_reads = 3 if job is streams.stream_ingest_fundamentals else 1
    assert not any(row_counts[:-n_final_reads])


def test_uncommitted_landing_files_are_ignored(spark, tmp_path, output_dir):
    rows = [make_response("A.NS")]
    uncommitted_dir = Path(
        output_dir, "landing/price_responses/00000001-append-through_0"
    )
    uncommitted_dir.mkdir(parents=True)
    write_tables(uncommitted_dir, price_responses=rows)
    input_dir = write_tables(tmp_path, price_responses=rows)
    assert rows_of(
        streams.stream_fetch_health(spark, input_dir, output_dir), "n_requests"
    ) == [(1,)]


def test_stream_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, output_dir, out_of_order
):
    original_conf = spark.conf.getAll
    query = FetchHealth(spark, output_dir).start(
        out_of_order("price_responses"), every="1 second"
    )
    query.processAllAvailable()
    query.stop()
    assert "rocksdbGetCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.getAll == original_conf


def test_duplicates_within_watermark_are_dropped(
    spark, odd_dir, output_dir, out_of_order
):
    keys = ["stock_name", "quarter_label"]
    deduped_df = deduplicate_within_watermark(
        out_of_order("quarterly_earnings"), keys, "2 days"
    )
    writer = deduped_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{output_dir}/rows", checkpointLocation=f"{output_dir}/state"
    ).awaitTermination()
    expected = read_input(spark, odd_dir, "quarterly_earnings").select(keys).distinct()
    assert_tables_equal(spark.read.parquet(f"{output_dir}/rows").select(keys), expected)


def test_fundamentals_stream_does_not_broadcast_symbols(
    spark, odd_dir, output_dir, out_of_order, capsys
):
    stream = FundamentalsIngest(
        spark, output_dir, read_input(spark, odd_dir, "symbols")
    )
    query = stream.start(out_of_order("stock_pages"))
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
