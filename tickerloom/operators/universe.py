"""Stock universe operators: resolve download URLs, build requests and track load progress."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    min_by,
    posexplode,
    row_number,
    when,
)

from tickerloom.functions.calendar import epoch_seconds
from tickerloom.functions.urls import request_url, rewrite_period, to_stored_name
from tickerloom.market import EXCHANGES, INDEX_SYMBOL, INDEX_TICKER
from tickerloom.operators.dedup import first_per_key
from tickerloom.operators.frames import union_batches
from tickerloom.operators.numbering import with_row_number
from tickerloom.operators.skew import salted_join

SYMBOL_ENTRY_COLUMNS = ["list_position", "symbol", "security_code"]


def listed_symbols(symbols: DataFrame) -> DataFrame:
    """Deduplicate the symbol list, keeping the first entry for each non-null symbol."""
    return first_per_key(
        symbols.select(SYMBOL_ENTRY_COLUMNS).dropna(subset="symbol"),
        ["symbol"],
        "list_position",
    )


def get_listed_companies(symbols: DataFrame) -> DataFrame:
    """Return the listed symbols except the index, which has no company page."""
    return listed_symbols(symbols).filter(col("symbol") != INDEX_SYMBOL)


def get_stale_companies(
    companies: DataFrame, summary: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return companies whose last summary fetch time is null or before ``cutoff``, with that time."""
    fetch_times = summary.select("stock_name", "fetched_at").toDF(
        "symbol", "last_fetched_at"
    )
    is_fresh = (col("last_fetched_at") >= cutoff).eqNullSafe(True)
    return companies.join(fetch_times, "symbol", "left").filter(~is_fresh)


def flag_invalid_entries(symbols: DataFrame) -> DataFrame:
    """Convert empty strings to null and flag missing symbols, duplicates and missing codes."""
    symbols = symbols.replace("", None)
    first_entries = listed_symbols(symbols).select(
        "list_position", lit(True).alias("is_first")
    )
    problem = (
        when(col("symbol").isNull(), "no_symbol")
        .when(col("is_first").isNull(), "repeated")
        .when(col("security_code").isNull(), "no_code")
    )
    flagged = symbols.join(first_entries, "list_position", "left")
    return flagged.select(*symbols.columns, problem.alias("problem"))


def _get_distinct_symbols(invalid: DataFrame) -> DataFrame:
    return invalid.select(col("stock_name").alias("symbol")).distinct()


def valid_symbols(symbols: DataFrame, invalid: DataFrame) -> DataFrame:
    """Return the list entries whose symbol is not marked invalid, including duplicates."""
    valid = salted_join(
        symbols,
        _get_distinct_symbols(invalid),
        ["symbol"],
        ["list_position"],
        "left_anti",
    )
    return valid.select(SYMBOL_ENTRY_COLUMNS)


def common_symbols(symbols: DataFrame, invalid: DataFrame) -> DataFrame:
    """Return the distinct symbols that are both listed and marked invalid."""
    return (
        symbols.select("symbol")
        .distinct()
        .join(_get_distinct_symbols(invalid), "symbol", "left_semi")
    )


def slice_symbols(symbols: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return one page of the symbol list in list order, with rows numbered from 1."""
    page = (
        symbols.select(SYMBOL_ENTRY_COLUMNS)
        .orderBy("list_position")
        .offset(offset)
        .limit(limit)
    )
    return page.select(
        row_number().over(Window.orderBy("list_position")).alias("slice_no"), "*"
    )


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Keep only responses with HTTP status 200, excluding other 2xx codes."""
    return responses.filter(col("http_status") == 200)


def build_listing_candidates(
    symbols: DataFrame, url_template: str, start: date, end: date, time_zone: str
) -> DataFrame:
    """Build the candidate URLs to probe for each symbol, ranked by ``preference`` (0 is first)."""
    exchange_tickers = array(
        *[concat("symbol", lit(f".{suffix}")) for suffix in EXCHANGES]
    )
    tickers = when(col("symbol") == INDEX_SYMBOL, lit([INDEX_TICKER])).otherwise(
        exchange_tickers
    )
    url = request_url(
        url_template,
        ticker=col("ticker"),
        start=epoch_seconds(start, time_zone),
        end=epoch_seconds(end, time_zone),
    )
    return (
        listed_symbols(symbols)
        .select(
            "symbol", "list_position", posexplode(tickers).alias("preference", "ticker")
        )
        .select("symbol", "list_position", "preference", url.alias("url"))
    )


def resolve_listings(candidates: DataFrame, probes: DataFrame) -> DataFrame:
    """Resolve each symbol to its most preferred candidate URL with any successful probe.

    Unresolved symbols are marked "invalid", except for the index, which is marked "skipped".
    """
    successful_urls = (
        filter_successful_responses(probes)
        .select(col("url").alias("stock_url"))
        .distinct()
    )
    is_resolved = col("stock_url").isNotNull()
    outcome = (
        when(is_resolved, "valid")
        .when(col("symbol") == INDEX_SYMBOL, "skipped")
        .otherwise("invalid")
    )
    return (
        candidates.join(successful_urls, col("url") == col("stock_url"), "left")
        .groupBy("symbol", "list_position")
        .agg(
            min_by("stock_url", when(is_resolved, col("preference"))).alias("stock_url")
        )
        .select("symbol", outcome.alias("outcome"), "stock_url", "list_position")
    )


def build_registry_entries(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Convert valid listings to registry rows, numbered in list order after existing entries."""
    max_entry_no = registry.agg(coalesce(F.max("entry_no"), lit(-1))).scalar()
    valid = listings.filter(col("outcome") == "valid")
    first_position = valid.agg(F.min("list_position")).scalar()
    return valid.select(
        (col("list_position") - first_position + max_entry_no + 1).alias("entry_no"),
        col("symbol").alias("stock_name"),
        "stock_url",
    )


def with_batch_number(df: DataFrame, order_col: str, batch_size: int) -> DataFrame:
    """Add a 1-based ``batch_no`` for each run of ``batch_size`` rows, ordered by ``order_col``."""
    if batch_size < 1:
        raise ValueError(f"batch_size must be positive, got {batch_size}")
    numbered = with_row_number(df, [order_col], "batch_no")
    return numbered.withColumn("batch_no", ceil(col("batch_no") / batch_size))


def build_price_requests(
    registry: DataFrame, start: date, end: date, time_zone: str
) -> DataFrame:
    """Rewrite each registry URL to request the given date range."""
    url = rewrite_period(
        col("stock_url"), epoch_seconds(start, time_zone), epoch_seconds(end, time_zone)
    )
    with_url = registry.dropna(subset="stock_url")
    return with_url.select("entry_no", "stock_name", url.alias("request_url"))


def pending_symbols(
    symbols: DataFrame, prices: DataFrame, fundamentals: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the symbols missing from each target table, numbered per table in list order."""
    listed = listed_symbols(symbols).withColumnRenamed(
        "list_position", "first_position"
    )
    companies = listed.filter(col("symbol") != INDEX_SYMBOL)

    def find_missing(
        table_name: str, expected: DataFrame, join_key: Column, loaded: DataFrame
    ) -> DataFrame:
        missing = expected.join(
            loaded.toDF("name").distinct(), join_key == col("name"), "left_anti"
        )
        return missing.select(
            lit(table_name).alias("target_table"), "symbol", "first_position"
        )

    queues = [
        find_missing(
            "daily_prices",
            listed,
            to_stored_name(col("symbol")),
            prices.select("stock"),
        )
    ]
    for table_name, df in fundamentals.items():
        queues.append(
            find_missing(table_name, companies, col("symbol"), df.select("stock_name"))
        )
    return with_row_number(
        union_batches(queues), ["first_position"], "queue_no", ["target_table"]
    )


def load_progress(
    symbols: DataFrame,
    registry: DataFrame,
    invalid: DataFrame,
    prices: DataFrame,
    summary: DataFrame,
) -> DataFrame:
    """Return one row with counts per load stage and the last stock (by name) with a summary."""
    stock_with_url = when(col("stock_url").isNotNull(), col("stock_name"))
    metrics = union_batches(
        [
            symbols.agg(
                count("*").alias("listed_rows"),
                count_distinct("symbol").alias("listed_symbols"),
            ),
            registry.agg(
                count("*").alias("registry_rows"),
                count_distinct(stock_with_url).alias("registry_stocks"),
            ),
            invalid.agg(count_distinct("stock_name").alias("invalid_stocks")),
            prices.agg(count_distinct("stock").alias("priced_stocks")),
            summary.agg(
                count_distinct("stock_name").alias("summary_stocks"),
                F.max("stock_name").alias("last_loaded_stock"),
            ),
        ]
    )
    return metrics.agg(*[F.max(name).alias(name) for name in metrics.columns])
