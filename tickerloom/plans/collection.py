"""Resumable ingestion jobs that download and load all prices and refresh stale fundamentals.

Downloads use a pluggable ``transport`` (plain HTTP by default) and are checkpointed per batch. When
rerun with the same dates, a job requests only the data it has not already saved.
"""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tickerloom.functions.urls import request_url
from tickerloom.market import (
    HISTORY_END,
    HISTORY_START,
    PAGE_URL,
    RATINGS_CUTOFF,
    TIME_ZONE,
)
from tickerloom.operators import pages, price_csv, universe
from tickerloom.operators.fundamentals import (
    EARNINGS,
    OWNERSHIP,
    PAGE_PARTS,
    SUMMARY,
    Section,
    with_row_counts,
)
from tickerloom.operators.numbering import with_running_total
from tickerloom.operators.page_scan import Selectors
from tickerloom.session import run_in_parallel
from tickerloom.sources.fetch import (
    FetchPolicy,
    Provider,
    Transport,
    fetch_batches,
    fetch_payloads,
)
from tickerloom.sources.inputs import read_input
from tickerloom.sources.scratch import materialize, new_scratch_path
from tickerloom.sources.table import KeyedTable, Table
from tickerloom.sources.warehouse import FETCH_TIME, open_seeded, open_table


def download_prices_in_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    time_zone: str = TIME_ZONE,
    transport: Transport | Provider | None = None,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Download prices for every registry entry, overwrite ``daily_prices`` and report per request.

    The price table is overwritten only after all batches have landed in ``downloads``. Failed
    requests, invalid responses and malformed lines go to ``download_rejects``. ``saved_rows`` is
    the running total of price rows up to and including the request's batch.
    """
    output_dir = output_dir or new_scratch_path(spark, "download_prices")
    registry = read_input(spark, data_dir, "url_registry")
    price_requests = universe.build_price_requests(registry, start, end, time_zone)
    batched_requests = universe.with_batch_number(
        price_requests, "entry_no", policy.batch_size
    )
    urls = batched_requests.select(
        "entry_no", col("request_url").alias("url"), "batch_no"
    )
    downloads = fetch_batches(
        urls, transport, f"{output_dir}/downloads/{start}_{end}", policy
    )

    responses = downloads.withColumn("response_id", coalesce("reply_id", "entry_no"))
    lines = materialize(price_csv.price_lines(responses, "entry_no"), "price-lines")
    Table(spark, f"{output_dir}/download_rejects").replace(
        price_csv.rejects(lines, registry)
    )
    prices = price_csv.get_registered_prices(lines, registry)
    open_table(spark, output_dir, "daily_prices").replace(prices)

    request_stats = (
        price_csv.parse_lines(lines, "entry_no")
        .groupBy("entry_no")
        .agg(
            count("*").alias("price_rows"), F.max("trade_date").alias("last_trade_date")
        )
    )
    report = (
        batched_requests.drop("request_url")
        .join(downloads.select("entry_no", "attempts", "http_status"), "entry_no")
        .join(request_stats, "entry_no", "left")
        .fillna(0, "price_rows")
    )
    return with_running_total(report, "batch_no", "price_rows", "saved_rows")


def _crawl(
    companies: DataFrame,
    url_template: str,
    selectors: Selectors,
    fetch: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Fetch pages by symbol, falling back to security code. Return the pages and fetch times."""

    def fetch_pages(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        url = request_url(url_template, key=col("lookup_key"))
        responses = fetch(keys.toDF("lookup_key").withColumn("url", url)).withColumns(
            {
                "seq": coalesce("reply_id", unix_micros("fetched_at")),
                "html": when(col("http_status") == 200, col("body")),
            }
        )
        extracted = materialize(pages.extract_pages(responses, selectors), "pages")
        return extracted, responses.select("lookup_key", "fetched_at")

    symbol_pages, symbol_fetch_times = fetch_pages(companies.select("symbol"))
    unresolved = (
        symbol_pages.filter(col("problem") == "placeholder")
        .select("lookup_key")
        .toDF("symbol")
    )
    fallback_codes = (
        companies.join(unresolved, "symbol", "left_semi")
        .select("security_code")
        .dropna()
    )
    code_pages, code_fetch_times = fetch_pages(
        fallback_codes.subtract(companies.select("symbol"))
    )
    return symbol_pages.union(code_pages), symbol_fetch_times.union(code_fetch_times)


def _overwrite_stock_rows(
    table: KeyedTable, section: Section, chosen: DataFrame, label: str
) -> None:
    """Overwrite all rows of each stock whose page provides this section, even if it is empty."""
    pages_with_section = chosen.filter(col("outcome").isin(*section.outcomes))
    stocks = pages_with_section.select(col("symbol").alias("stock_name"), "fetched_at")
    stale_rows = table.read().join(stocks, "stock_name", "left_semi")
    table.append(
        section.rows_of(chosen).join(stocks, "stock_name"), label, removed=stale_rows
    )


def refresh_fundamentals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = RATINGS_CUTOFF,
    url_template: str = PAGE_URL,
    transport: Transport | Provider | None = None,
    policy: FetchPolicy = FetchPolicy(),
    selectors: Selectors = Selectors(),
) -> DataFrame:
    """Fetch pages for stocks with no ratings since ``cutoff`` and overwrite their stored rows.

    Stale symbols are written to ``due_symbols`` and page errors to ``refresh_errors``. A symbol's
    ``refresh_action`` is "fresh" if it was not stale, "failed" if no summary could be parsed, and
    otherwise "inserted" or "replaced". The run ID is derived from the cutoff, symbol list and
    selectors, so rerunning with the same inputs resumes the same run.
    """
    output_dir = output_dir or new_scratch_path(spark, "refresh_fundamentals")
    sections = (EARNINGS, OWNERSHIP, SUMMARY)
    seed_table = partial(open_seeded, spark, data_dir, output_dir, keep_null_keys=True)
    seeded_tables = run_in_parallel(
        spark, *[partial(seed_table, section.table) for section in sections]
    )
    tables = {
        section: table.with_fields(*FETCH_TIME)
        for section, table in zip(sections, seeded_tables)
    }
    companies = universe.get_listed_companies(read_input(spark, data_dir, "symbols"))
    input_hash = bit_xor(xxhash64("symbol", "security_code", lit(repr(selectors))))
    run_id = f"{cutoff.timestamp():.0f}_{companies.agg(F.hex(input_hash)).first()[0]}"

    stale_table = Table(spark, f"{output_dir}/due_symbols")
    if not stale_table.has(run_id):
        stale_table.replace(
            universe.get_stale_companies(companies, tables[SUMMARY].read(), cutoff),
            run_id,
        )
    stale_companies = stale_table.read()
    landing_path = f"{output_dir}/page_downloads/{run_id}"
    fetch = partial(
        fetch_payloads, transport=transport, landing_path=landing_path, policy=policy
    )
    crawled_pages, fetch_times = _crawl(stale_companies, url_template, selectors, fetch)
    Table(spark, f"{output_dir}/refresh_errors").append(
        pages.get_page_errors(crawled_pages), run_id
    )

    timestamped_pages = crawled_pages.join(fetch_times, "lookup_key")
    resolved_pages = materialize(
        pages.resolve_pages(
            stale_companies, timestamped_pages, *PAGE_PARTS, "fetched_at"
        ),
        "chosen-pages",
    )
    writers = {
        section: partial(
            _overwrite_stock_rows, tables[section], section, resolved_pages, run_id
        )
        for section in sections
    }
    run_in_parallel(spark, writers[EARNINGS], writers[OWNERSHIP])
    # Write the summary last, because its fetch time determines which stocks are stale.
    writers[SUMMARY]()

    def select_ratings(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select("stock_name", struct("master_score")).toDF(
            "symbol", struct_name
        )

    has_summary = col("outcome").isin(*SUMMARY.outcomes)
    action = (
        when(isnull("outcome"), "fresh")
        .when(~has_summary, "failed")
        .when(isnull("before"), "inserted")
        .otherwise("replaced")
    )
    report = (
        companies.join(resolved_pages, "symbol", "left")
        .join(
            select_ratings(tables[SUMMARY].read(before=run_id), "before"),
            "symbol",
            "left",
        )
        .join(select_ratings(tables[SUMMARY].read(), "after"), "symbol", "left")
        .select(
            "symbol",
            action.alias("refresh_action"),
            when(has_summary, col("page_seq")).alias("page_seq"),
            col("before.master_score").alias("old_score"),
            "after.master_score",
        )
    )
    return with_row_counts(
        report, "symbol", {section: tables[section].read() for section in sections[:2]}
    )
