"""Jobs that manage the stock universe and the registry of download URLs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.market import (
    HISTORY_END,
    HISTORY_START,
    PAGE_URL,
    PRICE_URL,
    RATINGS_CUTOFF,
    TIME_ZONE,
)
from tickerloom.operators import universe
from tickerloom.operators.identity import group_symbols_by_company
from tickerloom.operators.page_scan import Selectors
from tickerloom.operators.pages import extract_pages, build_page_requests
from tickerloom.session import run_in_parallel
from tickerloom.sources.inputs import (
    compute_load_id,
    open_collected_table,
    read_input,
    read_inputs,
)
from tickerloom.sources.scratch import new_scratch_path
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import FUNDAMENTALS, read_deduplicated, read_stored


def resolve_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url_template: str = PRICE_URL,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Resolve each symbol's download URL from the probes, falling back to the secondary exchange.

    Valid and invalid symbols are appended to copies of ``url_registry`` and ``invalid_symbols``.
    The appends are idempotent for the same inputs and arguments.
    """
    output_dir = output_dir or new_scratch_path(spark, "resolve_listings")
    input_names = ("symbols", "listing_probes")
    request_args = (url_template, start, end, time_zone)
    symbols, probes = read_inputs(spark, data_dir, *input_names)
    load_id = compute_load_id(spark, data_dir, *input_names, arguments=request_args)
    listings = Table(spark, f"{output_dir}/listings").replace(
        universe.resolve_listings(
            universe.build_listing_candidates(symbols, *request_args), probes
        )
    )

    def append_valid() -> None:
        registry = open_collected_table(spark, data_dir, output_dir, "url_registry")
        registry.append(
            universe.build_registry_entries(listings, registry.read()), load_id
        )

    def append_invalid() -> None:
        invalid = (
            listings.filter(col("outcome") == "invalid")
            .select("symbol")
            .toDF("stock_name")
        )
        open_collected_table(spark, data_dir, output_dir, "invalid_symbols").append(
            invalid, load_id
        )

    run_in_parallel(spark, append_valid, append_invalid)
    return listings.drop("list_position")


def valid_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter known invalid symbols out of the stock list."""
    return universe.valid_symbols(
        *read_inputs(spark, data_dir, "symbols", "invalid_symbols")
    )


def common_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols that are marked invalid but are still on the stock list."""
    return universe.common_symbols(
        *read_inputs(spark, data_dir, "symbols", "invalid_symbols")
    )


def slice_symbols(
    spark: SparkSession, data_dir: str, offset: int = 1, limit: int = 50
) -> DataFrame:
    """Return a slice of the stock list for a partial run, skipping the market index by default."""
    return universe.slice_symbols(read_input(spark, data_dir, "symbols"), offset, limit)


def pending_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed symbols missing from each stored table, to resume an interrupted load."""
    return universe.pending_symbols(
        read_input(spark, data_dir, "symbols"),
        read_stored(spark, data_dir, "daily_prices"),
        {name: read_stored(spark, data_dir, name) for name in FUNDAMENTALS},
    )


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many symbols are listed, resolved and loaded."""
    table_names = (
        "symbols",
        "url_registry",
        "invalid_symbols",
        "daily_prices",
        "stock_summary",
    )
    return universe.load_progress(
        *(read_stored(spark, data_dir, name) for name in table_names)
    )


def plan_price_requests(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    time_zone: str = TIME_ZONE,
    batch_size: int = 70,
) -> DataFrame:
    """Rewrite each registered URL for a new date range and split the requests into batches."""
    registry = read_input(spark, data_dir, "url_registry")
    requests = universe.build_price_requests(registry, start, end, time_zone)
    return universe.with_batch_number(requests, "entry_no", batch_size)


def plan_page_requests(
    spark: SparkSession,
    data_dir: str,
    url_template: str = PAGE_URL,
    selectors: Selectors = Selectors(),
) -> DataFrame:
    """List the company pages that a crawl still has to fetch, by symbol or by security code."""
    symbols, pages = read_inputs(spark, data_dir, "symbols", "stock_pages")
    listed = universe.listed_symbols(symbols)
    return build_page_requests(listed, extract_pages(pages, selectors), url_template)


def plan_page_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = RATINGS_CUTOFF
) -> DataFrame:
    """List the companies whose ratings are missing or older than ``cutoff``, without fetching."""
    companies = universe.get_listed_companies(read_input(spark, data_dir, "symbols"))
    summary = read_deduplicated(spark, data_dir, "stock_summary", timed=True)
    return universe.get_stale_companies(companies, summary, cutoff)


def symbol_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols by company, linking them transitively through shared security codes."""
    return group_symbols_by_company(read_input(spark, data_dir, "symbols"))
