"""Incremental loads into one warehouse lose no rows, add no duplicates and process only changes.

All downloads and pages here are synthetic test data.
"""

import re
from datetime import date, datetime, timedelta, timezone

import pytest

from tests.compare import assert_tables_equal, rows_of
from tests.odd_market import (
    day,
    make_weekly_prices,
    page,
    price_url,
    make_response,
    write_tables,
)
from tickerloom.market import PAGE_URL
from tickerloom.operators.merge import TableMerge
from tickerloom.operators.page_scan import Selectors
from tickerloom.plans import collection, daily, merges, price_loads, streams, weekly
from tickerloom.plans.nightly import nightly_refresh
from tickerloom.plans.universe import plan_page_refresh
from tickerloom.schemas import INT, TEXT, schema
from tickerloom.sources.fetch import FetchPolicy, FetchResponse
from tickerloom.sources.run_log import read_runs
from tickerloom.sources.table import KeyedTable, Table
from tickerloom.sources.warehouse import open_seeded, open_table, read_current_prices

REGISTRY = [
    {"stock_name": stock, "stock_url": price_url(f"{stock}.NS")} for stock in "ABC"
]
NO_DELAY_OPTIONS = {"batch_pause_seconds": 0, "retry_pause_seconds": 0}
OTHER_SITE_SELECTORS = Selectors(placeholder_title="Not found")


def make_scored_page(key: str, score: str, **page_kwargs: object) -> dict:
    return page(key, summary=[("Master Score", score)], **page_kwargs)


def test_merge_reports_are_stable_across_reruns_and_compaction(spark, output_dir):
    table = KeyedTable(spark, output_dir, schema(key=TEXT, value=INT), ["key"])
    table.replace(spark.sql("VALUES ('revised', 0), ('still', -1) AS t(key, value)"))

    def run_merge(load_id: int) -> list[tuple]:
        merge = TableMerge(table, f"load-{load_id}")
        merge.apply(spark.sql(f"SELECT 'revised' AS key, {load_id} AS value"))
        return rows_of(merge.account(), "value", "merge_action", "old.value")

    for load_id in [*range(1, 13)] * 2:
        assert run_merge(load_id) == [
            (-1, "kept", -1),
            (load_id, "updated", load_id - 1),
        ]
        table.compact(min_writes=4)
    assert rows_of(table.read(), "value") == [(-1,), (12,)]


def test_merge_reads_only_matching_month_partitions(
    spark, tiny_dir, output_dir, capsys
):
    table = open_seeded(spark, tiny_dir, output_dir, "daily_prices")
    batch_df = spark.sql("SELECT 'NIFTY_50' AS stock, DATE '2023-03-01' AS trade_date")
    table.append(batch_df)
    table.read_matching(batch_df).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        len(re.findall("PartitionFilters.*202303", plan))
        == plan.count("ReadSchema")
        > 0
    )


def test_bars_and_sketches_reflect_upserts_and_reloads(spark, tmp_path):
    prices = make_weekly_prices("A", [10] * 6) + make_weekly_prices("GONE", [5])
    lines = ["2024-01-31,,,,30,,7", "2024-02-09,,,,20,,0"]
    folder = write_tables(tmp_path, daily_prices=prices, url_registry=REGISTRY)
    for load_job, line, expected_counts in (
        (merges.upsert_prices, lines[0], [(6,), (2,)]),
        (merges.upsert_prices, lines[1], [(6,), (1,)]),
        (price_loads.ingest_prices, lines[0], [(1,)]),
    ):
        load_job(
            spark,
            write_tables(tmp_path, price_responses=[make_response("A.NS", line)]),
            folder,
        )
        rebuilt_df = weekly.weekly_indicators(spark, folder).drop(
            "pct_diff", "range_pct"
        )
        refreshed_df = merges.refresh_weekly_bars(spark, folder, folder)
        assert_tables_equal(refreshed_df.select(rebuilt_df.columns), rebuilt_df)
        monthly_df = daily.approx_traded_stocks(spark, folder, folder).filter(
            "grain = 'month'"
        )
        assert rows_of(monthly_df, "n_rows")[::-1] == expected_counts


def test_second_nightly_run_is_incremental_and_matches_full_rebuild(
    spark, tmp_path, output_dir
):
    def run_nightly(as_of: date, **input_tables: list[dict]) -> dict[str, dict]:
        nightly_refresh(
            spark,
            write_tables(tmp_path, **input_tables),
            output_dir,
            as_of,
            OTHER_SITE_SELECTORS,
        )
        records = read_runs(spark, output_dir).orderBy("recorded_at").collect()
        return {record.stage: record.counts for record in records}

    downloads = [
        make_response("A.NS", "2024-01-26,,,,11,,", "cut off"),
        make_response("B.NS", body=""),
    ]
    first_run = run_nightly(
        date(2024, 2, 3),
        daily_prices=make_weekly_prices("A", [10] * 5)
        + make_weekly_prices("B", [10] * 6),
        url_registry=REGISTRY,
        price_responses=downloads,
        symbols=[{"symbol": "A", "security_code": "001"}],
        stock_pages=[page("A", "Not found")],
        stock_summary=[],
    )
    assert first_run["merge_prices"]["rejects"] == 2 and first_run["build_bars"] == {
        "bars": 10
    }

    second_run = run_nightly(
        date(2024, 2, 10),
        price_responses=[*downloads, make_response("A.NS", "2024-01-19,,,,16,,")],
        stock_pages=[page("A", "Not found"), page("001")],
    )
    assert (
        second_run["merge_prices"]
        == second_run["merge_summary"]
        == {"merged_rows": 1, "rejects": 0}
    )
    # The late-arriving price changes three moving averages for A, and B's sixth week now falls
    # within the as-of date.
    assert second_run["build_bars"] == {"bars": 4}
    assert Table(spark, f"{output_dir}/price_rejects").read().count() == 2
    rebuilt_df = weekly.weekly_indicators(spark, output_dir)
    stored_df = open_table(spark, output_dir, "weekly_indicators").read()
    assert_tables_equal(stored_df.select(rebuilt_df.columns), rebuilt_df)
    with pytest.raises(ValueError, match="price_responses is numbered below 4"):
        run_nightly(
            date(2024, 2, 11),
            price_responses=[make_response("A.NS", "2024-02-09,,,,17,,")],
        )


def test_interrupted_summary_upsert_completes_on_rerun(
    spark, tmp_path, output_dir, stopped_while_writing
):
    existing_scores = {"KEPT": 1, "SAME": 2, "UNRATED": 0, "UP": 10}
    folder = write_tables(
        tmp_path,
        stock_summary=[
            {"stock_name": name, "master_score": existing_scores[name]}
            for name in existing_scores
        ],
        symbols=[
            {"symbol": name, "security_code": name.lower()}
            for name in [*existing_scores, "NEW"]
        ],
        stock_pages=[
            *[
                make_scored_page(*pair)
                for pair in [("SAME", "2"), ("UNRATED", "5"), ("up", "90")]
            ],
            *[make_scored_page("NEW", "N/A"), page("UP", "Not found")],
        ],
    )
    with stopped_while_writing("stock_summary", after=1):
        merges.upsert_summary(spark, folder, output_dir, OTHER_SITE_SELECTORS)
    assert open_table(spark, output_dir, "stock_summary").read().count() == 4
    for _ in range(2):
        merged_df = merges.upsert_summary(
            spark, folder, output_dir, OTHER_SITE_SELECTORS
        )
        assert rows_of(
            merged_df, "stock_name", "master_score", "merge_action", "score_change"
        ) == [
            ("KEPT", 1, "kept", None),
            ("NEW", 0, "inserted", None),
            ("SAME", 2, "unchanged", 0),
            ("UNRATED", 5, "updated", None),
            ("UP", 90, "updated", 80),
        ]


def test_interrupted_earnings_upsert_completes_on_rerun(
    spark, tmp_path, output_dir, stopped_while_writing
):
    existing_earnings = [
        ("Dec-23", "1"),
        ("Dec-23", "later"),
        ("DEC-23", "2"),
        ("", "3"),
        (None, "4"),
    ]
    folder = write_tables(
        tmp_path,
        quarterly_earnings=[
            {"stock_name": "A", "quarter_label": q, "eps": e}
            for q, e in existing_earnings
        ],
        symbols=[{"symbol": "A", "security_code": "001"}],
        stock_pages=[
            page("A", "Not found"),
            page(
                "001",
                earnings=[["Dec-23", "1.0", ""], ["", "3", ""], ["Mar-24", "5", ""]],
            ),
        ],
    )
    with stopped_while_writing("quarterly_earnings", after=1):
        merges.upsert_earnings(spark, folder, folder, OTHER_SITE_SELECTORS)
    for _ in range(2):
        merged_df = merges.upsert_earnings(spark, folder, folder, OTHER_SITE_SELECTORS)
        assert rows_of(
            merged_df, "quarter_label", "eps", "merge_action", "old_eps"
        ) == [
            ("", "3", "unchanged", "3"),
            ("DEC-23", "2", "kept", "2"),
            ("Dec-23", "1.0", "updated", "1"),
            ("Mar-24", "5", "inserted", None),
        ]
    assert rows_of(Table(spark, f"{folder}/unlabelled_earnings").read(), "eps") == [
        ("4",)
    ]


def test_custom_placeholder_title_applies_to_ownership_upsert_and_streaming(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        symbols=[{"symbol": "A", "security_code": "001"}],
        stock_pages=[page("001"), page("A", "Not found")],
        quarterly_ownership=[],
    )
    merged_df = merges.upsert_ownership(spark, folder, selectors=OTHER_SITE_SELECTORS)
    assert rows_of(merged_df, "promoters", "taken_from") == [("51%", "pages")]
    streamed_df = streams.stream_ingest_fundamentals(
        spark, folder, selectors=OTHER_SITE_SELECTORS
    )
    assert rows_of(streamed_df) == [("A", 0, 80, 1, 1)]


def test_second_crawl_stores_new_ratings(spark, tmp_path, stopped_while_writing):
    def crawl(month: int, *pages: dict) -> list[tuple]:
        cutoff = datetime(2024, month, 1, tzinfo=timezone.utc)
        html_by_url = {
            PAGE_URL.format(key=row["lookup_key"]): row["html"] for row in pages
        }

        def transport(request, attempt):
            (tmp_path / f"asked-{month}-{request['lookup_key']}").touch(exist_ok=False)
            html = html_by_url.get(request["url"])
            return FetchResponse(
                200 if html else 404, html, fetched_at=cutoff + timedelta(days=1)
            )

        policy = FetchPolicy(**NO_DELAY_OPTIONS)
        args = (
            folder,
            folder,
            cutoff,
            PAGE_URL,
            transport,
            policy,
            OTHER_SITE_SELECTORS,
        )
        return rows_of(collection.refresh_fundamentals(spark, *args))

    april = datetime(2024, 4, 1, tzinfo=timezone.utc)
    folder = write_tables(
        tmp_path,
        symbols=[
            {"symbol": name, "security_code": name.lower()}
            for name in ["^NSEI", *"ABCD"]
        ],
        stock_summary=[
            {"stock_name": "A", "master_score": 5},
            {"stock_name": "B", "master_score": 6, "fetched_at": april},
        ],
        quarterly_earnings=[
            {"stock_name": "A", "quarter_label": q} for q in ("Dec-20", None)
        ],
        quarterly_ownership=[],
    )
    site_pages = [
        make_scored_page("A", "10", earnings=None),
        page("C", "Not found"),
        make_scored_page("c", "7"),
    ]
    with stopped_while_writing("stock_summary", after=1):
        crawl(4, *site_pages)
    assert crawl(4, *site_pages) == [
        ("A", "replaced", 1_712_016_000_000_000, 5, 10, 2, 1),
        ("B", "fresh", None, 6, 6, 0, 0),
        ("C", "inserted", 1_712_016_000_000_000, None, 7, 1, 1),
        ("D", "failed", None, None, None, 0, 0),
    ]
    assert sorted(path.name[-1] for path in tmp_path.glob("asked-*")) == [*"ACDc"]
    assert rows_of(plan_page_refresh(spark, folder, april), "symbol") == [("D",)]
    assert crawl(5, make_scored_page("A", "90", earnings=[]))[0][3:] == (10, 90, 0, 1)


def test_interrupted_download_preserves_existing_prices_and_resumes(
    spark, tmp_path, output_dir
):
    def download(transport) -> list[tuple]:
        policy = FetchPolicy(max_attempts=2, batch_size=2, **NO_DELAY_OPTIONS)
        job = collection.download_prices_in_batches
        return rows_of(
            job(spark, folder, output_dir, transport=transport, policy=policy)
        )

    def interrupting_transport(request, attempt):
        if "/C.NS" in request["url"]:
            raise KeyboardInterrupt("stopped by the test")
        return (
            FetchResponse(503)
            if "/B.NS" in request["url"]
            else FetchResponse(200, first_body)
        )

    first_body = make_response("", "2024-06-10,,,,1,,", "2024-06-11,,,,2,,", "cut off")[
        "body"
    ]
    second_body = make_response("", "2024-06-12,,,,3,,")["body"]
    folder = write_tables(
        tmp_path, url_registry=REGISTRY, daily_prices=[day("Z", date.max, 9)]
    )
    open_seeded(spark, folder, output_dir, "daily_prices")
    with pytest.raises(Exception, match="stopped by the test"):
        download(interrupting_transport)
    assert rows_of(read_current_prices(spark, output_dir), "stock") == [("Z",)]

    assert download(lambda request, attempt: FetchResponse(200, second_body)) == [
        (0, "A", 1, 1, 200, 2, date(2024, 6, 11), 2),
        (2, "B", 1, 2, 503, 0, None, 2),
        (4, "C", 2, 1, 200, 1, date(2024, 6, 12), 3),
    ]
    prices = rows_of(read_current_prices(spark, output_dir), "stock", "close_price")
    assert prices == [("A", 1), ("A", 2), ("C", 3)]
    rejects_df = Table(spark, f"{output_dir}/download_rejects").read()
    assert rows_of(rejects_df, "entry_no", "reason") == [
        (0, "short_line"),
        (2, "bad_status"),
    ]
