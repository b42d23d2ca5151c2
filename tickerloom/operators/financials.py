"""Parse fundamentals from display text and derive growth and valuation metrics.

Inputs have one row per stock, or per stock and quarter. There are only 400 valid quarter labels,
which bounds the size of every quarterly window.

Sums and differences use exact decimal arithmetic. They fall back to double precision only when a
value has more than 18 digits before the decimal point or more than 12 after it.
"""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    desc,
    desc_nulls_last,
    lit,
    nvl2,
    row_number,
    when,
)

from tickerloom.functions import parsing
from tickerloom.functions.calendar import quarter_end, quarter_number
from tickerloom.functions.numbers import growth_pct
from tickerloom.operators.dedup import last_per_key
from tickerloom.operators.frames import asof_join
from tickerloom.schemas import DAY_KEY, OWNER_COLUMNS, STOCK_KEY

GROUP_RANK_COLUMN = "group_rank_out_of_197"
INSTITUTION_COLUMNS = [
    "financial_institutions_banks",
    "foreign_portfolio_investors",
    "insurance_companies",
    "mutual_funds",
]


def _with_quarter_number(df: DataFrame) -> DataFrame:
    numbered_df = df.withColumn("quarter_no", quarter_number(col("quarter_label")))
    return numbered_df.filter(col("quarter_no").isNotNull()).withColumn(
        "quarter_end", quarter_end(col("quarter_no"))
    )


def _trailing_quarters_window(start_lag: int, end_lag: int) -> WindowSpec:
    """Return a range window over calendar quarters, so missing quarters do not shift the frame."""
    return (
        Window.partitionBy("stock_name")
        .orderBy("quarter_no")
        .rangeBetween(-start_lag, -end_lag)
    )


def get_latest_quarter(df: DataFrame, label_alias: str, *value_cols: str) -> DataFrame:
    """Return the label and ``value_cols`` of each stock's latest valid calendar quarter."""
    quarters = _with_quarter_number(df).select(
        "stock_name", "quarter_no", col("quarter_label").alias(label_alias), *value_cols
    )
    return last_per_key(quarters, STOCK_KEY, "quarter_no").drop("quarter_no")


def parse_summary_metrics() -> dict[str, Column]:
    """Map output names to expressions parsing summary amounts (crores), percentages and ranges."""
    pe_low, pe_high = parsing.parse_range_bounds(col("pe_range_5y"))
    return {
        "market_cap_cr": parsing.crores(col("market_capitalization")),
        "annual_sales_cr": parsing.crores(col("annual_sales")),
        "float_shares_cr": parsing.crores(col("shares_in_float")),
        "fund_shares_cr": parsing.crores(col("shares_held_by_funds")),
        "dividend_yield_pct": parsing.percentage(col("dividend_yield")),
        "ltdebt_equity_pct": parsing.percentage(col("ltdebt_equity")),
        "eps_growth_pct": parsing.percentage(col("eps_growth_rate")),
        "return_on_equity_pct": parsing.percentage(col("return_on_equity")),
        "n_funds": parsing.parse_display_number(col("no_of_funds")),
        "book_value": parsing.parse_display_number(col("book_value")),
        "cash_flow": parsing.parse_display_number(col("cash_flow")),
        "pe_low": pe_low,
        "pe_high": pe_high,
    }


def typed_summary(summary: DataFrame) -> DataFrame:
    """Return one row per stock with the numeric columns from ``parse_summary_metrics``."""
    metrics = [metric.alias(name) for name, metric in parse_summary_metrics().items()]
    return summary.select("stock_name", *metrics)


def compute_earnings_metrics(earnings: DataFrame) -> DataFrame:
    """Parse earnings and add year-over-year growth and trailing twelve-month (TTM) EPS.

    ``exact_*`` and ``earlier_*`` hold each metric's current and prior-year values as decimals.
    """
    growth_names = {"eps": "eps_growth_pct", "sales_in_cr": "sales_growth_pct"}
    parsed_cols = {}
    prior_year_cols = {}
    growth_cols = {}
    for metric, growth_name in growth_names.items():
        exact_name = f"exact_{metric}"
        prior_year_name = f"earlier_{metric}"
        parsed_cols[exact_name] = parsing.parse_display_number(
            col(metric), kind=parsing.EXACT_DECIMAL
        )
        parsed_cols[metric] = parsing.parse_display_number(col(metric))
        prior_year_cols[prior_year_name] = F.max(exact_name).over(
            _trailing_quarters_window(4, 4)
        )
        growth_cols[growth_name] = growth_pct(
            col(metric), F.max(metric).over(_trailing_quarters_window(4, 4))
        )

    def sum_ttm(metric: str) -> Column:
        window = _trailing_quarters_window(3, 0)
        return when(count(metric).over(window) == 4, F.sum(metric).over(window)).cast(
            "double"
        )

    return (
        _with_quarter_number(
            earnings.select("stock_name", "quarter_label", *growth_names)
        )
        .withColumns(parsed_cols)
        .withColumns({**prior_year_cols, **growth_cols})
        .withColumn("ttm_eps", coalesce(sum_ttm("exact_eps"), sum_ttm("eps")))
    )


def ownership_shifts(ownership: DataFrame, tolerance_pct: float = 0.5) -> DataFrame:
    """Compute institutional and promoter holdings and their quarter-over-quarter changes.

    ``adds_up`` indicates whether all holdings sum to 100% within ``tolerance_pct``.
    """
    types_by_prefix = {"exact": parsing.EXACT_DECIMAL, "rough": "double"}
    holding_cols = {
        f"{prefix}_{name}": parsing.parse_holding_pct(col(name), data_type)
        for prefix, data_type in types_by_prefix.items()
        for name in OWNER_COLUMNS
    }

    def institutional_pct(prefix: str) -> Column:
        return reduce(add, [col(f"{prefix}_{name}") for name in INSTITUTION_COLUMNS])

    def promoter_pct(prefix: str) -> Column:
        return col(f"{prefix}_promoters")

    def total_pct(prefix: str) -> Column:
        holdings = [
            nvl2(f"rough_{name}", f"{prefix}_{name}", lit(0)) for name in OWNER_COLUMNS
        ]
        return reduce(add, holdings)

    def prefer_exact(metric: Callable[[str], Column]) -> Column:
        return coalesce(*[metric(prefix).cast("double") for prefix in types_by_prefix])

    def qoq_change(metric: Callable[[str], Column]) -> Column:
        return prefer_exact(
            lambda prefix: metric(prefix)
            - F.max(metric(prefix)).over(_trailing_quarters_window(1, 1))
        )

    return (
        _with_quarter_number(ownership)
        .withColumns(holding_cols)
        .select(
            "stock_name",
            "quarter_end",
            prefer_exact(institutional_pct).alias("institutional_pct"),
            prefer_exact(promoter_pct).alias("promoter_pct"),
            qoq_change(institutional_pct).alias("institutional_change"),
            qoq_change(promoter_pct).alias("promoter_change"),
            prefer_exact(total_pct)
            .between(100 - tolerance_pct, 100 + tolerance_pct)
            .alias("adds_up"),
        )
    )


def trailing_pe(
    daily_prices: DataFrame, earnings: DataFrame, publication_lag_days: int = 45
) -> DataFrame:
    """Compute the daily trailing P/E ratio from the latest quarter published as of each date."""
    published_eps = compute_earnings_metrics(earnings).select(
        col("stock_name").alias("stock"),
        date_add("quarter_end", publication_lag_days).alias("trade_date"),
        "quarter_end",
        "ttm_eps",
    )
    joined_df = asof_join(
        daily_prices.select(*DAY_KEY, "close_price"),
        published_eps,
        ["stock"],
        "trade_date",
    )
    close = col("close_price")
    eps = col("ttm_eps")
    return joined_df.withColumn(
        "trailing_pe", when((close > 0) & (eps > 0), close / eps)
    )


def get_industry_group_members(summary: DataFrame) -> DataFrame:
    """Return each ``stock`` that has an industry group, with the rank that identifies the group."""
    members = summary.filter(col(GROUP_RANK_COLUMN) != 0)
    return members.select(col("stock_name").alias("stock"), GROUP_RANK_COLUMN)


def get_industry_group_leaders(summary: DataFrame, n_leaders: int = 3) -> DataFrame:
    """Return the top-rated stocks in each industry group, with the group's size and mean score.

    Spark applies the row number limit in each task before the shuffle, so even a very large group
    shuffles only a few rows per task.
    """
    rated_stocks = summary.filter(
        (col(GROUP_RANK_COLUMN) > 0) & (col("master_score") > 0)
    )
    rank_window = Window.partitionBy(GROUP_RANK_COLUMN).orderBy(
        desc("master_score"), desc_nulls_last("eps_rating"), "stock_name"
    )
    top_stocks = rated_stocks.select(
        GROUP_RANK_COLUMN,
        row_number().over(rank_window).alias("leader_no"),
        "stock_name",
        "master_score",
        "eps_rating",
    ).filter(col("leader_no") <= n_leaders)
    group_stats = rated_stocks.groupBy(GROUP_RANK_COLUMN).agg(
        count("*").alias("group_size"), avg("master_score").alias("group_mean_score")
    )
    return top_stocks.join(group_stats, GROUP_RANK_COLUMN)
