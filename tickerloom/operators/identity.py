"""Resolve symbols to companies across renames and relistings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by

from tickerloom.operators.components import with_component
from tickerloom.operators.skew import with_group_aggregates
from tickerloom.operators.universe import listed_symbols


def group_symbols_by_company(symbols: DataFrame) -> DataFrame:
    """Group symbols that are transitively connected by shared security codes.

    A company is identified by its first listed symbol. Each symbol is linked only to the minimum
    symbol (``anchor``) of each of its codes, so a widely shared code adds one edge per symbol.
    """
    symbol_codes = (
        symbols.filter(col("security_code") != "")
        .select("symbol", "security_code")
        .dropna()
    )
    edges = with_group_aggregates(
        symbol_codes.distinct(), ["security_code"], ["symbol"], anchor=F.min("symbol")
    )
    # Attribute each code to its anchor symbol so that it is counted only once.
    anchors = symbol_codes.groupBy("security_code").agg(F.min("symbol").alias("symbol"))
    nodes = listed_symbols(symbols).join(
        anchors.groupBy("symbol").count(), "symbol", "left"
    )
    return with_group_aggregates(
        with_component(nodes, "symbol", edges.select("symbol", "anchor")),
        ["component"],
        ["symbol"],
        company_symbol=min_by("symbol", "list_position"),
        n_symbols=count("*"),
        n_codes=F.sum(coalesce("count", lit(0))),
    ).select("symbol", "company_symbol", "n_symbols", "n_codes")
