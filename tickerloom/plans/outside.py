"""Jobs that use external systems: ingest provider data, or export tables to a database.

Downloads use a ``transport``, which defaults to plain HTTP. Callers can supply another, such as one
that renders pages in a browser. An interrupted download resumes with only the outstanding requests.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from tickerloom.market import (
    EXCHANGES,
    HISTORY_END,
    HISTORY_START,
    PAGE_URL,
    PRICE_URL,
    TIME_ZONE,
)
from tickerloom.operators import universe
from tickerloom.operators.page_scan import Selectors
from tickerloom.operators.pages import extract_pages, build_page_requests
from tickerloom.sources.csv_files import read_symbols
from tickerloom.sources.database import INSERT_BATCH_SIZE, Database
from tickerloom.sources.fetch import FetchPolicy, Transport, fetch_payloads
from tickerloom.sources.inputs import open_collected_table, read_input
from tickerloom.sources.scratch import materialize
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import read_deduplicated


def _fetch_and_append(
    table: Table,
    requests_df: DataFrame,
    transport: Transport | None,
    policy: FetchPolicy,
) -> None:
    """Fetch the requests and append the responses to an input table, continuing its sequence."""
    requests_df = materialize(requests_df.distinct(), "requests")
    # The path is stable until the append succeeds, so a restart reuses the same landing table.
    landing_path = f"{table.folder.path}_landing/{len(table.paths()) + 1}"
    responses_df = fetch_payloads(requests_df, transport, landing_path, policy)
    seq_column = table.schema.names[0]
    next_seq = table.read().agg(coalesce(F.max(seq_column) + 1, lit(0))).scalar()
    derived_columns = {
        seq_column: next_seq + monotonically_increasing_id(),
        "html": when(col("http_status") == 200, col("body")),
    }
    table.append(materialize(responses_df, "payloads").withColumns(derived_columns))


def import_symbols(spark: SparkSession, data_dir: str, symbols_csv: str) -> DataFrame:
    """Overwrite the ``symbols`` table from a CSV stock list, and flag invalid entries."""
    symbols_df = universe.flag_invalid_entries(read_symbols(spark, symbols_csv))
    return Table(spark, f"{data_dir}/symbols").replace(symbols_df)


def probe_listings(
    spark: SparkSession,
    data_dir: str,
    url_template: str = PRICE_URL,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    time_zone: str = TIME_ZONE,
    transport: Transport | None = None,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Probe each exchange in turn for unresolved symbols, and append to ``listing_probes``."""
    symbols_df = read_input(spark, data_dir, "symbols")
    candidates_df = universe.build_listing_candidates(
        symbols_df, url_template, start, end, time_zone
    )
    probes_table = open_collected_table(spark, data_dir, data_dir, "listing_probes")
    for preference in range(len(EXCHANGES)):
        listings_df = universe.resolve_listings(candidates_df, probes_table.read())
        pending_df = candidates_df.filter(col("preference") == preference).join(
            listings_df.filter(isnull("stock_url")), "symbol", "left_semi"
        )
        _fetch_and_append(probes_table, pending_df.select("url"), transport, policy)
    return probes_table.read()


def download_prices(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    time_zone: str = TIME_ZONE,
    transport: Transport | None = None,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Download a date range of prices for each registered URL, and append to ``price_responses``."""
    registry_df = read_input(spark, data_dir, "url_registry")
    urls_df = universe.build_price_requests(registry_df, start, end, time_zone).select(
        "request_url"
    )
    responses_table = open_collected_table(spark, data_dir, data_dir, "price_responses")
    _fetch_and_append(responses_table, urls_df.toDF("url"), transport, policy)
    return responses_table.read()


def crawl_pages(
    spark: SparkSession,
    data_dir: str,
    url_template: str = PAGE_URL,
    transport: Transport | None = None,
    policy: FetchPolicy = FetchPolicy(),
    selectors: Selectors = Selectors(),
) -> DataFrame:
    """Fetch missing company pages by symbol, then security code, and append to ``stock_pages``."""
    symbols_df = universe.listed_symbols(read_input(spark, data_dir, "symbols"))
    pages_table = open_collected_table(spark, data_dir, data_dir, "stock_pages")
    for _ in ("by symbol", "by security code"):
        pending_df = build_page_requests(
            symbols_df, extract_pages(pages_table.read(), selectors), url_template
        )
        _fetch_and_append(pages_table, pending_df.drop("symbol"), transport, policy)
    return pages_table.read()


def publish_to_database(
    spark: SparkSession,
    data_dir: str,
    database: Database,
    table: str = "daily_prices",
    batch_size: int = INSERT_BATCH_SIZE,
) -> DataFrame:
    """Overwrite a database table with the current prices or one of the fundamentals tables.

    Adds a ``seq`` column, which this job and ``database_dashboard`` use to partition parallel reads.
    """
    export_df = read_deduplicated(spark, data_dir, table).withColumn(
        "seq", monotonically_increasing_id()
    )
    database.load_table([materialize(export_df, table)], table, batch_size)
    return database.read_table(spark, table, split_by="seq")
