"""Check the tables that load jobs write, including after interruptions, reruns and later loads."""

import csv
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_tables_equal, rows_of, run_sql
from tests.odd_market import day, page, price_url, make_response, write_tables
from tickerloom.operators.page_scan import Selectors
from tickerloom.plans import (
    merges,
    merges_sql,
    nightly_sql,
    page_loads,
    page_loads_sql,
    price_loads,
    price_loads_sql,
    universe,
    weekly_sql,
)
from tickerloom.plans.nightly import nightly_refresh
from tickerloom.sources.inputs import SchemaError, read_input
from tickerloom.sources.run_log import read_runs
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import open_table, read_current_prices


@pytest.fixture
def stored(spark, output_dir):
    return lambda name: Table(spark, f"{output_dir}/{name}").read()


def test_listings_are_appended_exactly_once(
    spark, odd_dir, output_dir, stored, stopped_while_writing
):
    with stopped_while_writing("invalid_symbols", after=1):
        universe.resolve_listings(spark, odd_dir, output_dir)
    listings_df = universe.resolve_listings(spark, odd_dir, output_dir)
    for name, outcome in ("url_registry", "valid"), ("invalid_symbols", "invalid"):
        original_df = read_input(spark, odd_dir, name)
        assert original_df.exceptAll(stored(name)).isEmpty()
        added_rows = rows_of(stored(name).exceptAll(original_df), "stock_name")
        assert added_rows == rows_of(
            listings_df.filter(col("outcome") == outcome), "symbol"
        )
    entry_numbers = rows_of(stored("url_registry"), "entry_no")
    assert len(set(entry_numbers)) == len(entry_numbers)


def test_failed_price_load_preserves_existing_table(
    spark, odd_dir, output_dir, stored, stopped_while_writing
):
    n_loaded = price_loads.ingest_prices(spark, odd_dir, output_dir).count()
    with stopped_while_writing("daily_prices"):
        price_loads.ingest_prices(spark, odd_dir, output_dir)
    assert_tables_equal(
        read_current_prices(spark, output_dir),
        run_sql(odd_dir, price_loads_sql.INGEST_PRICES),
    )
    unregistered_df = stored("price_rejects").filter("reason = 'unregistered_url'")
    assert rows_of(unregistered_df, "url") == [(price_url("STRAY.NS"),)]
    assert (
        stored("raw_price_lines").filter(col("line_text").contains("1.015")).count() > 0
    )
    runs_df = read_runs(spark, output_dir)
    assert rows_of(runs_df, "status", "counts.loaded_rows", "counts.rejects") == [
        ("failed", None, None),
        ("succeeded", n_loaded, stored("price_rejects").count()),
    ]


def test_fundamentals_load_populates_output_tables(spark, odd_dir, output_dir, stored):
    page_loads.ingest_fundamentals(spark, odd_dir, output_dir)
    for name, sql in (
        ("stock_summary", page_loads_sql.INGEST_SUMMARY),
        ("quarterly_earnings", page_loads_sql.INGEST_EARNINGS),
        ("snapshots/quarterly_earnings", page_loads_sql.INGEST_EARNINGS),
        ("quarterly_ownership", page_loads_sql.INGEST_OWNERSHIP),
        (
            "page_errors",
            f"SELECT * EXCLUDE (recovered) FROM ({page_loads_sql.PAGE_ERRORS})",
        ),
    ):
        assert_tables_equal(stored(name), run_sql(odd_dir, sql))


def test_custom_placeholder_title_falls_back_to_security_code(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        symbols=[{"symbol": "A", "security_code": "001"}],
        stock_pages=[page("A", "Not found"), page("001")],
    )
    selectors = Selectors(placeholder_title="Not found")
    report_df = page_loads.ingest_fundamentals(spark, folder, selectors=selectors)
    assert rows_of(report_df) == [("A", "code", 2, "complete", 1, 1, 1)]


def test_reload_drops_old_rows_and_resumes(
    spark, tiny_dir, odd_dir, output_dir, stopped_while_writing
):
    page_loads.ingest_earnings(spark, tiny_dir, output_dir)
    with stopped_while_writing("quarterly_earnings", after=1):
        page_loads.reload_fundamentals_in_batches(
            spark, odd_dir, output_dir, batch_size=10
        )
    report_df = page_loads.reload_fundamentals_in_batches(
        spark, odd_dir, output_dir, batch_size=4
    )
    assert_tables_equal(
        report_df, run_sql(odd_dir, page_loads_sql.RELOAD_FUNDAMENTALS_IN_BATCHES)
    )
    earnings_df = open_table(spark, output_dir, "quarterly_earnings").read()
    assert earnings_df.count() == report_df.agg(F.sum("earnings_rows")).first()[0]
    assert rows_of(read_runs(spark, output_dir), "stage", "status") == [
        ("batch-1", "succeeded"),
        ("batch-2", "failed"),
        ("batch-2", "succeeded"),
        ("batch-3", "succeeded"),
        ("reload", "succeeded"),
    ]


def test_reload_with_invalid_batch_size_preserves_existing_rows(
    spark, odd_dir, output_dir
):
    n_rows = page_loads.ingest_earnings(spark, odd_dir, output_dir).count()
    with pytest.raises(ValueError, match="batch_size"):
        page_loads.reload_fundamentals_in_batches(
            spark, odd_dir, output_dir, batch_size=0
        )
    assert (
        open_table(spark, output_dir, "quarterly_earnings").read().count() == n_rows > 0
    )


def test_interrupted_price_upsert_completes_on_rerun(
    spark, odd_dir, output_dir, stored, stopped_while_writing
):
    with stopped_while_writing("daily_prices", after=1):
        merges.upsert_prices(spark, odd_dir, output_dir)
    assert_tables_equal(
        read_current_prices(spark, output_dir),
        run_sql(odd_dir, weekly_sql.DEDUPED_PRICES),
    )
    with stopped_while_writing("price_revisions"):
        merges.upsert_prices(spark, odd_dir, output_dir)
    merged_df = merges.upsert_prices(spark, odd_dir, output_dir)
    assert_tables_equal(merged_df, run_sql(odd_dir, merges_sql.UPSERT_PRICES))
    revisions_df = stored("price_revisions")
    assert revisions_df.count() == merged_df.filter("merge_action = 'updated'").count()
    assert rows_of(revisions_df.filter("stock = 'FLAT'"), "old.volume", "volume") == [
        (100, 101)
    ]


def test_second_download_upserts_into_existing_prices(spark, tmp_path, output_dir):
    def run_upsert(*lines: str) -> list[tuple]:
        folder = write_tables(
            tmp_path,
            daily_prices=[day("A", date(2024, 6, 1), 1)],
            url_registry=[{"stock_name": "A", "stock_url": price_url("A.NS")}],
            price_responses=[make_response("A.NS", *lines)],
        )
        merged_df = merges.upsert_prices(spark, folder, output_dir)
        return rows_of(merged_df, "close_price", "merge_action", "old_close")

    first_batch = ["2024-06-02,,,,2,,", "2024-06-03,,,,3,,", "2024-06-04,,,,4,,"]
    assert run_upsert(*first_batch)[:2] == [(1, "kept", 1), (2, "inserted", None)]
    assert run_upsert(first_batch[1], "2024-06-04,,,,5,,") == [
        (1, "kept", 1),
        (2, "kept", 2),
        (3, "unchanged", 3),
        (5, "updated", 4),
    ]


def test_second_crawl_does_not_increase_ownership_source_count(
    spark, tmp_path, output_dir
):
    stored_quarter = {
        "stock_name": "A",
        "quarter_label": "Mar-24",
        "mutual_funds": "1%",
    }
    for share in "51%", "52%":
        folder = write_tables(
            tmp_path,
            symbols=[{"symbol": "A"}],
            ownership_wide=[],
            quarterly_ownership=[stored_quarter],
            stock_pages=[
                page("A", ownership=[["Owner Name", "Mar-24"], ["Promoters", share]])
            ],
        )
        merged_df = merges.upsert_ownership(spark, folder, output_dir)
        assert rows_of(merged_df, "mutual_funds", "promoters", "n_sources") == [
            (None, share, 2)
        ]


def test_weekly_bars_refresh_incrementally(
    spark, tmp_path, output_dir, stopped_while_writing
):
    fridays = [date(2024, 1, 5) + timedelta(weeks=i) for i in range(4)]
    prices = [day(stock, friday, 10) for stock in "AB" for friday in fridays]
    merges.refresh_weekly_bars(
        spark, write_tables(tmp_path, daily_prices=prices), output_dir
    )
    folder = write_tables(tmp_path, daily_prices=[*prices, day("A", fridays[2], 20)])
    with stopped_while_writing("weekly_bars_last_load"):
        merges.refresh_weekly_bars(spark, folder, output_dir)
    refreshed_df = merges.refresh_weekly_bars(spark, folder, output_dir)
    rebuild_sql = (
        f"SELECT * EXCLUDE (pct_diff, range_pct) FROM ({weekly_sql.INDICATORS})"
    )
    assert_tables_equal(
        refreshed_df.drop("refresh_action"), run_sql(folder, rebuild_sql)
    )
    last_write_df = spark.read.parquet(
        open_table(spark, output_dir, "weekly_bars").paths()[-1]
    )
    updated_df = refreshed_df.filter("refresh_action = 'updated'")
    assert rows_of(last_write_df, "stock", "bar_week") == [("A", 3), ("A", 4)]
    assert rows_of(updated_df, "stock", "bar_week") == [("A", 3), ("A", 4)]


def test_refresh_inserts_into_empty_weekly_bars_table(
    spark, tmp_path, empty_dir, output_dir
):
    merges.refresh_weekly_bars(spark, empty_dir, output_dir)
    folder = write_tables(tmp_path, daily_prices=[day("A", date(2024, 1, 5), 10)])
    refreshed_df = merges.refresh_weekly_bars(spark, folder, output_dir)
    assert rows_of(refreshed_df, "sma_30", "refresh_action") == [(10.0, "inserted")]


def test_nightly_refresh_resumes_and_publishes_last(
    spark, tiny_dir, output_dir, stopped_while_writing
):
    with stopped_while_writing("stock_summary", after=1):
        nightly_refresh(spark, tiny_dir, output_dir)
    screen_table = Table(spark, f"{output_dir}/weekly_screen")
    assert not screen_table.exists()
    for _ in range(2):
        screen_df = nightly_refresh(spark, tiny_dir, output_dir)
        assert_tables_equal(screen_df, run_sql(tiny_dir, nightly_sql.NIGHTLY_REFRESH))
    assert len(screen_table.paths()) == 1
    assert rows_of(read_runs(spark, output_dir), "stage", "status") == [
        ("build_bars", "succeeded"),
        ("merge_prices", "succeeded"),
        ("merge_summary", "failed"),
        ("merge_summary", "succeeded"),
        ("publish_screen", "succeeded"),
    ]


def test_nightly_refresh_writes_nothing_if_input_column_is_missing(
    spark, tmp_path, odd_dir, output_dir
):
    for path in Path(odd_dir).iterdir():
        table = pq.read_table(path)
        table_without_html = (
            table.drop_columns("html") if "html" in table.column_names else table
        )
        pq.write_table(table_without_html, tmp_path / path.name)
    with pytest.raises(SchemaError, match="stock_pages.html"):
        nightly_refresh(spark, str(tmp_path), output_dir)
    assert not Path(output_dir).exists()
