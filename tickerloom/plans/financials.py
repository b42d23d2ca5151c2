"""Jobs that analyse the stored ratings, earnings and ownership tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import financials, ownership
from tickerloom.sources.inputs import read_input
from tickerloom.sources.warehouse import read_deduplicated, read_current_prices


def typed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the summary's display strings into numeric columns for filtering and sorting."""
    return financials.typed_summary(read_deduplicated(spark, data_dir, "stock_summary"))


def earnings_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly earnings with year-over-year growth and trailing twelve-month EPS."""
    return financials.compute_earnings_metrics(
        read_deduplicated(spark, data_dir, "quarterly_earnings")
    ).select(
        "stock_name",
        "quarter_end",
        "eps",
        "sales_in_cr",
        "eps_growth_pct",
        "sales_growth_pct",
        "ttm_eps",
    )


def ownership_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly changes in institutional and promoter holdings.

    Also flag quarters whose ownership percentages do not sum to about 100%.
    """
    return financials.ownership_shifts(
        read_deduplicated(spark, data_dir, "quarterly_ownership")
    )


def trailing_pe(
    spark: SparkSession, data_dir: str, publication_days: int = 45
) -> DataFrame:
    """Compute the point-in-time trailing P/E ratio for each trading day."""
    earnings_df = read_deduplicated(spark, data_dir, "quarterly_earnings")
    return financials.trailing_pe(
        read_current_prices(spark, data_dir), earnings_df, publication_days
    )


def industry_group_leaders(
    spark: SparkSession, data_dir: str, leaders: int = 3
) -> DataFrame:
    """Return the top-rated stocks in each industry group."""
    return financials.get_industry_group_leaders(
        read_deduplicated(spark, data_dir, "stock_summary"), leaders
    )


def unpivot_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the quarter columns of the wide ownership table into rows."""
    return ownership.unpivot_quarters(read_input(spark, data_dir, "ownership_wide"))


def pivot_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ownership to one row per stock and quarter, with one column per owner class."""
    return ownership.pivot_owners(unpivot_ownership(spark, data_dir))
