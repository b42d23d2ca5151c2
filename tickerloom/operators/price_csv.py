"""Parse downloaded CSV responses into daily prices and rejected records.

``price_lines`` splits the responses into lines once. Every non-empty line after a valid header is
then returned by either ``parse_lines`` or ``rejects``, never both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    split,
    substr,
    substring_index,
    when,
)

from tickerloom.functions.parsing import parse_price, parse_trade_date, parse_volume
from tickerloom.functions.urls import address, alias_index
from tickerloom.market import EXCHANGES, PRICE_URL
from tickerloom.operators.dedup import last_per_key
from tickerloom.operators.prices import drop_zero_volume
from tickerloom.operators.skew import salted_join
from tickerloom.schemas import DAY_KEY, DAY_VALUE_COLUMNS, PRICE_COLUMNS

PRICE_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
LINE_KEY = ["response_id", "line_no"]


def _response_reject_reason() -> Column:
    status = col("http_status")
    has_header = coalesce(col("body").startswith(PRICE_HEADER), lit(False))
    return (
        when(status.isNull(), "no_response")
        .when(status != 200, "bad_status")
        .when(~has_header, "bad_header")
    )


def _line_reject_reason() -> Column:
    text = col("line_text")
    has_missing_fields = substring_index(text, ",", len(DAY_VALUE_COLUMNS)) == text
    has_invalid_date = parse_trade_date(substring_index(text, ",", 1)).isNull()
    return when(has_missing_fields, "short_line").when(has_invalid_date, "bad_date")


def price_lines(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Split responses into raw non-empty lines, with a reject ``reason`` for invalid ones.

    The header is line 1. A rejected response produces a single line 0 with null text.
    ``passthrough_cols`` are copied to every line.
    """
    lines = when(isnull("reason"), split("body", r"\r?\n"))
    return (
        responses.withColumn("reason", _response_reject_reason())
        .select("*", posexplode_outer(lines).alias("at", "line_text"))
        .filter(~col("line_text").eqNullSafe(""))
        .select(
            "response_id",
            coalesce(col("at") + 1, lit(0)).alias("line_no"),
            "url",
            when(col("at") > 0, _line_reject_reason())
            .otherwise(col("reason"))
            .alias("reason"),
            "line_text",
            *passthrough_cols,
        )
    )


def parse_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Cast and round valid lines. Unparseable numbers become null and extra fields are dropped."""
    trade_date, *prices, volume = (
        get("fields", i) for i in range(1 + len(DAY_VALUE_COLUMNS))
    )
    return (
        lines.filter(isnull("reason") & (col("line_no") > 1))
        .withColumn("fields", split("line_text", ","))
        .select(
            *LINE_KEY,
            "url",
            trade_date.try_cast("date").alias("trade_date"),
            *[
                parse_price(text).alias(name)
                for text, name in zip(prices, PRICE_COLUMNS)
            ],
            parse_volume(volume).alias("volume"),
            *passthrough_cols,
        )
    )


def possible_rejects(lines: DataFrame) -> DataFrame:
    """Filter to invalid lines and headers, the only rows that ``rejects`` needs."""
    return lines.filter(isnotnull("reason") | (col("line_no") == 1))


def rejects(lines: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Return failed responses and malformed lines.

    If ``registry`` is given, also return the header line of each response with an unregistered URL.
    """
    rejected_df = lines.filter(isnotnull("reason"))
    if registry is None:
        return rejected_df
    headers = lines.filter(col("line_no") == 1).withColumn(
        "address", address(col("url"))
    )
    registered_urls = _get_registered_urls(registry).select("address").distinct()
    unmatched_df = salted_join(
        headers, registered_urls, ["address"], ["response_id"], "left_anti"
    ).drop("address")
    return rejected_df.unionByName(
        unmatched_df.withColumn("reason", lit("unregistered_url"))
    )


def _get_registered_urls(registry: DataFrame) -> DataFrame:
    return registry.dropna(subset=["stock_name", "stock_url"]).select(
        address(col("stock_url")).alias("address"),
        alias_index(col("stock_name")).alias("stock"),
    )


def get_registered_prices(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Join lines to registered stocks on ``address`` and keep the latest per stock and date.

    Lines are deduplicated per address and date before the join. This avoids a many-to-many fan-out
    when an address is downloaded repeatedly and registered under many names.
    """
    parsed_df = (
        parse_lines(lines).withColumn("address", address(col("url"))).drop("url")
    )
    deduped_df = last_per_key(parsed_df, ["address", "trade_date"], *LINE_KEY)
    registered_urls = _get_registered_urls(registry).distinct()
    joined_df = salted_join(registered_urls, deduped_df, ["address"], ["stock"]).drop(
        "address"
    )
    return last_per_key(joined_df, DAY_KEY, *LINE_KEY).select(
        *DAY_KEY, *DAY_VALUE_COLUMNS, "response_id"
    )


def filter_listed_responses(
    responses: DataFrame, symbols: DataFrame, url_template: str = PRICE_URL
) -> DataFrame:
    """Keep responses for listed symbols on the primary exchange and add a ``stock`` column."""
    prefix, suffix = url_template.partition("?")[0].split("{ticker}")
    url = col("url")
    exchange_suffix = f".{EXCHANGES[0]}{suffix}?"
    stock = substring_index(substr(url, lit(len(prefix) + 1)), exchange_suffix, 1)
    exchange_responses = responses.filter(
        url.startswith(prefix) & url.contains(exchange_suffix)
    )
    listed_stocks = symbols.select(col("symbol").alias("stock")).distinct()
    stock_responses = exchange_responses.withColumn("stock", stock)
    return salted_join(
        stock_responses, listed_stocks, ["stock"], ["response_id"], "left_semi"
    )


def get_traded_prices(lines: DataFrame) -> DataFrame:
    """Keep the latest line per ``stock`` and date, then drop zero-volume days."""
    latest_df = last_per_key(
        parse_lines(lines, "stock").drop("url"), DAY_KEY, *LINE_KEY
    )
    return drop_zero_volume(latest_df).select(*DAY_KEY, *DAY_VALUE_COLUMNS)
