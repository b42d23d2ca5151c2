"""Build, rewrite and parse download URLs."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    when,
)

from tickerloom.market import BENCHMARK, EXCHANGES, INDEX_SYMBOL

_EXCHANGE_SUFFIX_PATTERN = rf"\.({'|'.join(EXCHANGES)})\z"


def request_url(template: str, **params: Column | str | int) -> Column:
    """Fill the ``{name}`` placeholders of a URL template. Values are not percent-encoded."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if field is not None:
            parts.append(lit(params[field]).cast("string"))
    return concat(*parts)


def address(url: Column) -> Column:
    """Strip the query string, leaving a URL that identifies the resource regardless of period."""
    return substring_index(url, "?", 1)


def rewrite_period(url: Column, start: int, end: int) -> Column:
    """Replace the values of the ``period1`` and ``period2`` query parameters, if present.

    Parameters are matched by name and only after the "?", since tickers may also contain "&".
    """
    query = substr(url, length(address(url)) + 1)
    for name, seconds in (("period1", start), ("period2", end)):
        query = regexp_replace(query, rf"(^\?|&){name}=[^&#]*", f"$1{name}={seconds}")
    return concat(address(url), query)


def extract_ticker(url: Column) -> Column:
    """Extract the ticker from the last path segment of a download URL."""
    return substring_index(address(url), "/", -1)


def listing_of(ticker: Column) -> Column:
    """Extract a ticker's exchange suffix, or null if it has no recognized suffix."""
    return nullif(regexp_extract(ticker, _EXCHANGE_SUFFIX_PATTERN, 1), lit(""))


def symbol_of(ticker: Column) -> Column:
    """Normalize a ticker to its symbol list form: strip the exchange suffix and decode "%5E"."""
    return replace(
        regexp_replace(ticker, _EXCHANGE_SUFFIX_PATTERN, ""), lit("%5E"), lit("^")
    )


def alias_index(symbol: Column) -> Column:
    """Replace every substring matching the index symbol with its name in the price tables."""
    return replace(symbol, lit(INDEX_SYMBOL), lit(BENCHMARK))


def to_stored_name(symbol: Column) -> Column:
    """Map a symbol to its lookup key in the price tables. Only the exact index symbol changes."""
    return when(symbol == INDEX_SYMBOL, BENCHMARK).otherwise(symbol)
