"""Jobs that find stocks with correlated returns."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import correlation
from tickerloom.operators.prices import compute_daily_returns, exclude_benchmark
from tickerloom.operators.similarity import find_similar_pairs
from tickerloom.sources.warehouse import read_deduplicated, read_current_prices


def correlated_peers(spark: SparkSession, data_dir: str, n_peers: int = 5) -> DataFrame:
    """Find each stock's most correlated peers within its industry group."""
    summary = read_deduplicated(spark, data_dir, "stock_summary")
    return correlation.correlated_peers(
        read_current_prices(spark, data_dir), summary, n_peers
    )


def comovement_groups(
    spark: SparkSession, data_dir: str, min_correlation: float = 0.7
) -> DataFrame:
    """Cluster correlated stocks so that a watch list can avoid duplicate exposure."""
    summary = read_deduplicated(spark, data_dir, "stock_summary")
    return correlation.comovement_groups(
        read_current_prices(spark, data_dir), summary, min_correlation
    )


def approx_similar_stocks(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.8
) -> DataFrame:
    """Run an approximate market-wide search for stock pairs with similar daily returns."""
    returns = compute_daily_returns(
        exclude_benchmark(read_current_prices(spark, data_dir, in_ranges=True))
    )
    return find_similar_pairs(returns, min_similarity)
