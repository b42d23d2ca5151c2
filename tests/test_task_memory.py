"""Tests that Python task memory does not grow with batch size. All pages are synthetic."""

import tracemalloc
from collections.abc import Callable

import pyarrow as pa
import pytest

from tests.odd_market import build_edge_case_tables, page, write_tables
from tickerloom.cli import JOBS
from tickerloom.sources.fetch import FetchPolicy, fetch_payloads
from tickerloom.sources.replay import build_replay_provider

PAGE_JOBS = [
    "ingest_earnings",
    "upsert_ownership",
    "summary_label_drift",
    "upsert_summary",
    "ingest_ownership",
    "extract_pages",
    "ingest_fundamentals",
]


class TaskCaptured(Exception):
    """Raised to abort a job and capture the function it passed to mapInArrow."""


@pytest.fixture
def task_of(spark, monkeypatch):
    def fake_map_in_arrow(df, task, schema):
        raise TaskCaptured(task)

    def capture_first_task(job: Callable, *args: object) -> Callable:
        monkeypatch.setattr(type(spark.range(0)), "mapInArrow", fake_map_in_arrow)
        with pytest.raises(TaskCaptured) as exc_info:
            job(*args)
        return exc_info.value.args[0]

    return capture_first_task


def measure_peak_bytes(task: Callable, batch: pa.RecordBatch) -> int:
    tracemalloc.start()
    try:
        for _ in task(iter([batch])):
            pass
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("name", PAGE_JOBS)
def test_all_pages_are_parsed_with_bounded_memory(spark, odd_dir, task_of, name):
    parse_task = task_of(JOBS[name], spark, odd_dir)
    batch = pa.RecordBatch.from_pylist(
        [{"seq": i, **page("A", str(i))} for i in range(1201)]
    )
    titles = pa.Table.from_batches(parse_task(iter([batch])))["title"].to_pylist()
    assert titles == [str(i) for i in range(1201)]
    assert measure_peak_bytes(parse_task, batch) < 1.5 * measure_peak_bytes(
        parse_task, batch[:300]
    )


@pytest.fixture(scope="module")
def long_pages_dir(tmp_path_factory) -> str:
    pages = [page("A", f"{i} {'long ' * 2000}") for i in range(600)]
    return write_tables(
        tmp_path_factory.mktemp("long"),
        **build_edge_case_tables() | {"stock_pages": pages},
    )


@pytest.mark.parametrize(
    "name",
    [
        "upsert_ownership",
        "summary_label_drift",
        "upsert_summary",
        "ingest_ownership",
        "extract_pages",
        "ingest_fundamentals",
    ],
)
def test_pages_are_sent_to_python_in_small_arrow_batches(
    spark, long_pages_dir, first_python_step, name
):
    n_rows, batch_bytes, releases = first_python_step(JOBS[name], spark, long_pages_dir)
    assert n_rows == 600 and batch_bytes < 1_100_000 and releases


def test_all_responses_are_written_with_bounded_memory(spark, tmp_path, task_of):
    fields = "reply_id long, http_status int, body string, fetch_error string, fetched_at timestamp"
    provider = build_replay_provider(spark.createDataFrame([], f"url string, {fields}"))
    requests = spark.sql("SELECT 'a' AS url")
    policy = FetchPolicy(batch_pause_seconds=0)
    response = {"http_status": 200, "body": "x" * 8000}

    def measure_write_peak(n_responses: int) -> int:
        landing_dir = str(tmp_path / str(n_responses))
        write_task = task_of(fetch_payloads, requests, provider, landing_dir, policy)
        request_rows = [
            {"batch_no": i // 70, "url": str(i)} for i in range(n_responses)
        ]
        batch = pa.RecordBatch.from_pylist(
            [{"request": row, "reply": response} for row in request_rows]
        )
        peak_bytes = measure_peak_bytes(write_task, batch)
        assert spark.read.parquet(landing_dir).count() == n_responses
        return peak_bytes

    assert 1.5 * measure_write_peak(500) > measure_write_peak(2001)
