"""Tests for how many input rows the price loads scan. All prices are synthetic."""

from collections.abc import Callable
from datetime import date, timedelta
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, rows_of
from tests.odd_market import (
    day,
    make_weekly_prices,
    price_url,
    make_response,
    write_tables,
)
from tickerloom.operators.merge import TableMerge
from tickerloom.operators.page_scan import Selectors
from tickerloom.operators.prices import deduplicate_prices
from tickerloom.operators.sieve import sieve
from tickerloom.plans.merges import upsert_prices
from tickerloom.plans.nightly import NightlyRun, nightly_refresh
from tickerloom.sources.inputs import read_input
from tickerloom.sources.run_log import read_runs
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import open_seeded, open_table

N_STOCKS, N_WEEKS = 10, 200
N_ROWS = N_STOCKS * N_WEEKS
FRIDAY = date(2024, 1, 5)


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    prices = [
        row
        for i in range(N_STOCKS)
        for row in make_weekly_prices(f"S{i}", [10] * N_WEEKS)
    ]
    return write_tables(tmp_path_factory.mktemp("history"), daily_prices=prices)


@pytest.fixture
def rows_read(spark) -> Callable[[Callable], int]:
    """Return a function that counts the input records read by all Spark jobs of an action."""
    sc = spark.sparkContext

    def count_input_records(action: Callable) -> int:
        job_group = uuid4().hex
        tracker = sc.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        store = sc._jsc.sc().statusStore()
        # In a long-running session, the status store evicts skipped stages first.
        retained_ids = filter(tracker.getStageInfo, stage_ids)
        return sum(
            store.lastStageAttempt(stage_id).inputRecords() for stage_id in retained_ids
        )

    return count_input_records


def test_seeding_scans_input_twice(spark, history_dir, output_dir, rows_read):
    n_read = rows_read(
        lambda: open_seeded(spark, history_dir, output_dir, "daily_prices")
    )
    assert n_read == 2 * N_ROWS


@pytest.mark.parametrize("n_copies", [0, 1, 2])
def test_range_dedup_matches_default_on_null_keys_and_duplicates(
    spark, tmp_path, n_copies
):
    dates = [None, date(1600, 1, 1), FRIDAY, FRIDAY, date.max]
    keys = [(stock, trade_date) for stock in (None, "", "A") for trade_date in dates]
    rows = [day(*key, i, seq=i, volume=None) for i, key in enumerate(keys)]
    rows.append(day("UNNUMBERED", FRIDAY, 1, seq=None))
    prices = read_input(
        spark, write_tables(tmp_path, daily_prices=rows * n_copies), "daily_prices"
    )
    assert_tables_equal(
        deduplicate_prices(prices, rows_per_range=2), deduplicate_prices(prices)
    )


def test_skewed_stock_is_spread_across_range_partitions(spark, tmp_path):
    january = [day("INDEX", date(2024, 1, i), 10) for i in range(1, 32)]
    input_dir = write_tables(
        tmp_path, daily_prices=january * 100 + make_weekly_prices("A", [10] * 50)
    )
    deduped_df = deduplicate_prices(
        read_input(spark, input_dir, "daily_prices"), rows_per_range=100
    )
    skewed_df = deduped_df.selectExpr("stock", "spark_partition_id() AS task").filter(
        "stock = 'INDEX'"
    )
    assert max(rows_of(skewed_df.groupBy("task").count(), "count")) <= (5,)


def test_merge_scans_staged_load_twice(spark, history_dir, output_dir, rows_read):
    table = open_seeded(spark, history_dir, output_dir, "daily_prices")
    n_source = N_ROWS
    n_staged = 2 * N_ROWS
    n_target = N_ROWS
    assert (
        rows_read(lambda: TableMerge(table, "load").apply(table.read()))
        == n_source + n_staged + n_target
    )


def test_nightly_run_does_not_rescan_its_output(spark, tmp_path, output_dir, rows_read):
    lines = [f"{FRIDAY - timedelta(i)},,,,1,," for i in range(N_ROWS)]
    input_dir = write_tables(
        tmp_path,
        daily_prices=[day("A", FRIDAY, 2)],
        url_registry=[{"stock_name": "A", "stock_url": price_url("A.NS")}],
        price_responses=[
            make_response("A.NS", *lines, "cut off"),
            make_response("STRAY.NS", lines[0]),
        ],
        symbols=[],
        stock_pages=[],
    )
    nightly_run = NightlyRun(spark, input_dir, output_dir, FRIDAY, Selectors())
    counts = {}
    # Expect two scans of the CSV lines and two of the staged load.
    assert rows_read(lambda: counts.update(nightly_run.merge_prices())) < 5 * N_ROWS
    assert counts == {"merged_rows": N_ROWS, "rejects": 2}


def test_resumed_nightly_run_logs_written_row_counts(
    spark, odd_dir, output_dir, stopped_while_writing
):
    def count_written(name: str) -> int:
        return spark.read.parquet(
            Table(spark, f"{output_dir}/{name}").paths()[-1]
        ).count()

    with stopped_while_writing("price_rejects"):
        nightly_refresh(spark, odd_dir, output_dir)
    nightly_refresh(spark, odd_dir, output_dir)
    records = read_runs(spark, output_dir).filter("status = 'succeeded'").collect()
    assert {record.stage: record.counts for record in records} == {
        "merge_prices": dict(
            merged_rows=count_written("daily_prices"),
            rejects=count_written("price_rejects"),
        ),
        "merge_summary": dict(
            merged_rows=count_written("stock_summary"),
            rejects=count_written("page_errors"),
        ),
        "build_bars": dict(bars=count_written("weekly_indicators")),
        "publish_screen": dict(hits=count_written("weekly_screen")),
    }


def test_nightly_run_logs_zero_counts_for_empty_writes(spark, tmp_path, output_dir):
    input_dir = write_tables(
        tmp_path,
        daily_prices=[day(None, FRIDAY, 1), day("A", None, 1)],
        url_registry=[{"stock_name": "A", "stock_url": price_url("A.NS")}] * 2,
        price_responses=[make_response("A.NS")] * 2,
        symbols=[],
        stock_pages=[{"lookup_key": "A", "html": None}],
        stock_summary=[],
    )
    for as_of in FRIDAY, FRIDAY + timedelta(7):
        assert nightly_refresh(spark, input_dir, output_dir, as_of).count() == 0
    counts = read_runs(spark, output_dir).selectExpr("stage", "explode(counts)")
    assert counts.count() == 12
    assert rows_of(counts.filter("value != 0")) == [("merge_summary", "rejects", 1)]


def test_upsert_scans_unaffected_months_once(
    spark, history_dir, tmp_path, output_dir, rows_read
):
    open_seeded(spark, history_dir, output_dir, "daily_prices")
    input_dir = write_tables(
        tmp_path,
        url_registry=[{"stock_name": "S0", "stock_url": price_url("S0.NS")}],
        price_responses=[make_response("S0.NS", f"{FRIDAY},,,,1,,")],
    )
    assert (
        rows_read(lambda: upsert_prices(spark, input_dir, output_dir).collect())
        < 1.1 * N_ROWS
    )


@pytest.mark.parametrize("n_loaded", [0, 4])
def test_merge_audit_preserves_false_positives_null_keys_and_duplicates(
    spark, output_dir, monkeypatch, n_loaded
):
    def sieve_with_collisions(df, other_df, by, **options):
        return sieve(df, other_df, [F.hash(*by) % 1], **options)

    monkeypatch.setattr("tickerloom.sources.table.sieve", sieve_with_collisions)
    keys = [
        (stock, trade_date)
        for trade_date in (None, FRIDAY, date(2020, 1, 3))
        for stock in (None, "A")
    ]
    table = open_table(spark, output_dir, "daily_prices")

    def make_prices(price_keys: list[tuple], volume: int):
        rows = [(*key, *[None] * 5, volume) for key in price_keys]
        return spark.createDataFrame(rows, table.schema)

    table.replace(make_prices(keys + [("", FRIDAY)] * 2, 1))
    merge = TableMerge(table, "load")
    merge.apply(make_prices(keys[:n_loaded], 2), for_account=True)
    assert merge.account().filter("merge_action != 'inserted'").count() == 8
    assert_tables_equal(
        merge.account().drop("old"), TableMerge(table, "load").account().drop("old")
    )
