"""Tests for file, HTTP and database sources."""

import io
import json
from datetime import date
from urllib.error import HTTPError

import pytest

from tests.compare import assert_tables_equal, rows_of
from tests.odd_market import day, make_response, write_tables
from tickerloom.operators.universe import flag_invalid_entries
from tickerloom.plans.price_loads import ingest_traded_prices
from tickerloom.sources import fetch
from tickerloom.sources.csv_files import SYMBOL_HEADERS, export_csv, read_symbols
from tickerloom.sources.fetch import FetchPolicy, AbortRetries, FetchResponse
from tickerloom.sources.folder import Folder, to_arrow_uri, read_partition_in_task
from tickerloom.sources.inputs import SchemaError, compute_load_id, read_input
from tickerloom.sources.payload_files import write_payloads, read_price_payloads
from tickerloom.sources.replay import build_replay_provider

# Synthetic strings that exercise quoting, escaping, null handling and encoding.
EDGE_CASE_STRINGS = [" a ", "NA", "null", '"', '""', 'a","b']
EDGE_CASE_STRINGS += ["a\nb", "a\r\nb\r", "\r", "\\", '\\"', "#", "\t", "é₹"]


def test_symbols_round_trip_through_csv(spark, tmp_path, output_dir):
    entries = [
        {"symbol": text, "security_code": "007", "company_name": text}
        for text in EDGE_CASE_STRINGS
    ]
    entries += [{}, {"symbol": ""}]
    symbols = read_input(spark, write_tables(tmp_path, symbols=entries), "symbols")
    assert_tables_equal(
        read_symbols(spark, export_csv(symbols, output_dir, SYMBOL_HEADERS)), symbols
    )


def test_read_symbols_matches_columns_by_name_and_numbers_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"Series,Security_Code,SYMBOL\r\nEQ,007,B\r\nEQ,1,\r\n"
    )
    (tmp_path / "b.csv").write_bytes(
        b'Series,Security_Code,SYMBOL\nEQ,"",A\nEQ,,B\nEQ,2,b\n'
    )
    entries = flag_invalid_entries(read_symbols(spark, str(tmp_path)))
    assert rows_of(entries.drop("company_name")) == [
        (0, "B", "007", None),
        (1, None, "1", "no_symbol"),
        (2, "A", None, "no_code"),
        (3, "B", None, "repeated"),
        (4, "b", "2", None),
    ]


def test_read_symbols_rejects_any_file_missing_symbol_column(spark, tmp_path):
    (tmp_path / "b.csv").write_text("Position,Ticker\n1,A\n")
    with pytest.raises(SchemaError):
        read_symbols(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("Position,SYMBOL\n2,B\n3,C\n")
    with pytest.raises(Exception, match="no SYMBOL column|FAILED_READ_FILE"):
        read_symbols(spark, str(tmp_path)).collect()


def test_ingest_traded_prices_accepts_symbols_csv(spark, tmp_path, odd_dir):
    (tmp_path / "list.csv").write_text("SYMBOL\nS00\n")
    prices_df = ingest_traded_prices(
        spark, odd_dir, symbols_csv=str(tmp_path / "list.csv")
    )
    assert rows_of(prices_df.drop("trade_date")) == [
        ("S00", 1.01, 2.68, 0.12, 0.55, 1.0, 1200)
    ]


def test_payload_writes_round_trip_and_are_idempotent(spark, tmp_path):
    stock_by_ticker = {
        "M&M.NS": "M&M",
        "%5ENSEI": "^NSEI",
        "_a b+*[1]:%.BO": "_a b+*[1]:%",
        "..": "..",
    }
    body = "﻿" + "".join(EDGE_CASE_STRINGS)
    rows = [make_response(ticker, body=body) for ticker in stock_by_ticker]
    rows += [make_response("A.NS", body=""), make_response("A.NS", http_status=404)]
    responses = read_input(
        spark, write_tables(tmp_path, price_responses=rows), "price_responses"
    )
    landing_dir = str(tmp_path / "landing zone")
    assert (
        write_payloads(responses, landing_dir)
        == write_payloads(responses, landing_dir)
        == len(stock_by_ticker)
    )
    assert rows_of(read_price_payloads(spark, landing_dir).drop("listing")) == [
        (2 * i, stock, len(body.encode()), body)
        for i, stock in enumerate(stock_by_ticker.values())
    ]


def test_load_id_depends_on_input_files_and_arguments(spark, tmp_path):
    input_dir = write_tables(tmp_path, symbols=[{"symbol": "A"}])
    original_id = compute_load_id(spark, input_dir, "symbols")
    assert compute_load_id(spark, input_dir, "symbols") == original_id
    assert compute_load_id(spark, input_dir, "symbols", arguments=(1,)) != original_id
    write_tables(tmp_path, symbols=[{"symbol": "B"}])
    assert compute_load_id(spark, input_dir, "symbols") != original_id


def test_fetch_retries_and_records_failures_as_rows(spark, output_dir):
    def transport(request, attempt):
        url = request["url"]
        if url == "down" or (url == "flaky" and attempt == 1):
            raise TimeoutError("timed out")
        if url == "quota" and attempt == 2:
            raise AbortRetries
        return FetchResponse(
            {"flaky": 200, "gone": 404}.get(url, 503), f"{url} {attempt}"
        )

    urls = [(url,) for url in ("flaky", "flaky", "gone", "busy", "down", "quota")]
    policy = FetchPolicy(
        3, concurrency=3, batch_pause_seconds=0, retry_pause_seconds=0.01
    )
    fetched_df = fetch.fetch_payloads(
        spark.createDataFrame(urls, ["url"]), transport, output_dir, policy
    )
    assert rows_of(fetched_df.drop("reply_id", "fetched_at")) == [
        ("busy", 3, 503, "busy 3", None),
        ("down", 3, None, None, "timed out"),
        ("flaky", 2, 200, "flaky 2", None),
        ("gone", 1, 404, "gone 1", None),
        ("quota", 1, 503, "quota 1", None),
    ]


def test_interrupted_fetch_loses_only_in_flight_batch(spark, tmp_path):
    def transport(request, attempt):
        with open(tmp_path / "asked", "a") as request_log:
            print(request["url"], file=request_log)
        if request["url"] == "10" and not (tmp_path / "stopped").exists():
            (tmp_path / "stopped").touch()
            raise KeyboardInterrupt("stopped by the test")
        return FetchResponse(200)

    urls = [f"{i:02d}" for i in range(20)]
    policy = FetchPolicy(batch_size=4, concurrency=1, batch_pause_seconds=0)
    fetch_args = (
        spark.createDataFrame(zip(urls), ["url"]),
        transport,
        f"{tmp_path}/saved",
        policy,
    )
    with pytest.raises(Exception, match="stopped by the test"):
        fetch.fetch_payloads(*fetch_args)
    assert rows_of(spark.read.parquet(f"{tmp_path}/saved"), "url") == list(
        zip(urls[:8])
    )
    (tmp_path / "asked").write_text("")
    assert rows_of(fetch.fetch_payloads(*fetch_args), "http_status") == [(200,)] * 20
    assert (tmp_path / "asked").read_text().split() == urls[8:]


def test_fetch_pauses_between_batches_and_retries(spark, output_dir):
    def fail_first_attempt(request, attempt):
        return FetchResponse(200 if attempt > 1 else 503)

    policy = FetchPolicy(batch_size=1, batch_pause_seconds=0.2, retry_pause_seconds=0.3)
    requests = spark.createDataFrame(zip("ab"), ["url"])
    fetched_df = fetch.fetch_payloads(requests, fail_first_attempt, output_dir, policy)
    (first,), (second,) = rows_of(fetched_df, "fetched_at")
    assert (second - first).total_seconds() >= 0.5


@pytest.mark.parametrize(
    ("limit", "last"), [(5, (5, 503, "4")), (None, (301, 200, "300"))]
)
def test_long_response_history_is_replayed_in_order(
    spark, tmp_path, output_dir, limit, last
):
    rows = [
        make_response("A", body=str(i), http_status=503 if i < 300 else 200)
        for i in range(303)
    ]
    responses = read_input(
        spark, write_tables(tmp_path, price_responses=rows), "price_responses"
    )
    provider = build_replay_provider(
        responses.withColumnRenamed("response_id", "reply_id")
    )
    requests = spark.createDataFrame([(rows[0]["url"],), ("unrecorded",)], ["url"])
    policy = FetchPolicy(limit, batch_pause_seconds=0, retry_pause_seconds=0)
    fetched_df = fetch.fetch_payloads(requests, provider, output_dir, policy)
    assert rows_of(fetched_df, "attempts", "http_status", "body") == [
        (0, None, None),
        last,
    ]


def test_to_arrow_uri_converts_hadoop_schemes():
    assert to_arrow_uri("s3a://example/landing") == "s3://example/landing"
    assert to_arrow_uri("hdfs://example:8020/landing") == "hdfs://example:8020/landing"


def test_missing_partition_returns_none_but_missing_directory_raises(spark, tmp_path):
    path = str(tmp_path / "shared blocks")
    spark.sql("SELECT 7 AS value, 1 AS block").write.partitionBy("block").parquet(path)
    uri = Folder(spark, path).uri()
    assert read_partition_in_task(uri, "block=1").to_pylist() == [{"value": 7}]
    assert read_partition_in_task(uri, "block=2") is None
    with pytest.raises(FileNotFoundError):
        read_partition_in_task(f"{uri}-elsewhere", "block=1")


def test_http_error_status_is_returned_as_response(monkeypatch):
    def raise_rate_limit_error(request, timeout):
        raise HTTPError(
            request.full_url,
            429,
            "",
            {},
            io.BytesIO(request.get_header("Accept").encode()),
        )

    monkeypatch.setattr(fetch, "urlopen", raise_rate_limit_error)
    transport = fetch.http_transport({"Accept": "text/csv"})
    assert transport({"url": "https://quotes.example/"}, 1) == FetchResponse(
        429, "text/csv"
    )
    with pytest.raises(AbortRetries):
        transport({"url": "file:///prices.csv"}, 1)
