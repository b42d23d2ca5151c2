"""DuckDB reference queries for the jobs in ``financials``."""

from tickerloom.plans.weekly_sql import (
    DEDUPED_PRICES,
    QUARTER_END,
    VALID_QUARTER,
    deduplicate_sql,
)
from tickerloom.schemas import OWNER_CLASSES, OWNER_COLUMNS

SUMMARY = deduplicate_sql("stock_summary", "stock_name")
EARNINGS = deduplicate_sql("quarterly_earnings", "stock_name, quarter_label")
OWNERSHIP = deduplicate_sql("quarterly_ownership", "stock_name, quarter_label")

_UNSIGNED_NUMBER_PATTERN = r"[0-9]+(\.[0-9]+)?"


def _number(expr: str, sql_type: str = "DOUBLE") -> str:
    cleaned_expr = f"replace({expr}, ',', '')"
    return f"if(regexp_full_match({cleaned_expr}, '[+-]?{_UNSIGNED_NUMBER_PATTERN}'), try_cast({cleaned_expr} AS {sql_type}), NULL)"


def _parse_crores_sql(expr: str) -> str:
    return f"""CASE WHEN {expr} LIKE '% Cr' THEN {_number(f"left({expr}, -3)")}
                    WHEN {expr} LIKE '% L' THEN {_number(f"left({expr}, -2)")} / 100 END"""


def _parse_percentage_sql(expr: str) -> str:
    return _number(f"if(ends_with({expr}, '%'), left({expr}, -1), {expr})")


def _parse_range_bound_sql(part_index: int) -> str:
    is_range = f"regexp_full_match(replace(pe_range_5y, ',', ''), '{_UNSIGNED_NUMBER_PATTERN}-{_UNSIGNED_NUMBER_PATTERN}')"
    bound = _number(f"split_part(pe_range_5y, '-', {part_index})")
    return f"if({is_range}, {bound}, NULL)"


def pivot_owners_sql(long_query: str) -> str:
    """Build SQL that pivots long-format ownership rows to one column per owner class.

    ``long_query`` must return the stock, quarter, owner, percentage and ``seq``.
    """
    pivot_columns = ", ".join(
        f"arg_min(percentage, seq) FILTER (replace(owner_name, ' ', '') = '{owner}') AS {column}"
        for owner, column in OWNER_CLASSES.items()
    )
    return f"""
    FROM (SELECT stock_name, quarter_label, {pivot_columns} FROM ({long_query}) GROUP BY ALL)
    WHERE coalesce({", ".join(OWNER_COLUMNS)}) IS NOT NULL
    """


TYPED_SUMMARY = f"""
SELECT stock_name,
       {_parse_crores_sql("market_capitalization")} AS market_cap_cr,
       {_parse_crores_sql("annual_sales")} AS annual_sales_cr,
       {_parse_crores_sql("shares_in_float")} AS float_shares_cr,
       {_parse_crores_sql("shares_held_by_funds")} AS fund_shares_cr,
       {_parse_percentage_sql("dividend_yield")} AS dividend_yield_pct,
       {_parse_percentage_sql("ltdebt_equity")} AS ltdebt_equity_pct,
       {_parse_percentage_sql("eps_growth_rate")} AS eps_growth_pct,
       {_parse_percentage_sql("return_on_equity")} AS return_on_equity_pct,
       {_number("no_of_funds")} AS n_funds,
       {_number("book_value")} AS book_value,
       {_number("cash_flow")} AS cash_flow,
       {_parse_range_bound_sql(1)} AS pe_low,
       {_parse_range_bound_sql(2)} AS pe_high
FROM ({SUMMARY})
"""

EXACT_EARNINGS = f"""
WITH quarters AS (
    SELECT stock_name, {QUARTER_END} AS quarter_end, {_number("eps", "DECIMAL(24, 8)")} AS eps,
           {_number("sales_in_cr", "DECIMAL(24, 8)")} AS sales
    FROM ({EARNINGS}) WHERE {VALID_QUARTER}
)
SELECT q.*, earlier.eps AS earlier_eps, earlier.sales AS earlier_sales,
       (SELECT if(count(y.eps) = 4, sum(y.eps), NULL) FROM quarters y
        WHERE y.stock_name = q.stock_name
          AND date_diff('month', y.quarter_end, q.quarter_end) BETWEEN 0 AND 9) AS ttm_eps
FROM quarters q LEFT JOIN quarters earlier
    ON earlier.stock_name = q.stock_name AND earlier.quarter_end + INTERVAL 1 YEAR = q.quarter_end
"""

EARNINGS_GROWTH = f"""
SELECT stock_name, quarter_end, eps::DOUBLE AS eps, sales::DOUBLE AS sales_in_cr,
       (eps - earlier_eps)::DOUBLE / nullif(abs(earlier_eps), 0) * 100 AS eps_growth_pct,
       (sales - earlier_sales)::DOUBLE / nullif(abs(earlier_sales), 0) * 100 AS sales_growth_pct,
       ttm_eps::DOUBLE AS ttm_eps
FROM ({EXACT_EARNINGS})
"""

_OWNER_SHARE_COLUMNS = ", ".join(
    f"if(regexp_full_match({column}, '{_UNSIGNED_NUMBER_PATTERN}%?'), "
    f"try_cast(rtrim({column}, '%') AS DECIMAL(24, 8)), NULL) AS {column}"
    for column in OWNER_COLUMNS
)

OWNERSHIP_SHIFTS = f"""
WITH quarters AS (
    SELECT *, financial_institutions_banks + foreign_portfolio_investors + insurance_companies
                  + mutual_funds AS institutions,
           list_sum([{", ".join(OWNER_COLUMNS)}]) AS total
    FROM (SELECT stock_name, {QUARTER_END} AS quarter_end, {_OWNER_SHARE_COLUMNS}
          FROM ({OWNERSHIP}) WHERE {VALID_QUARTER})
)
SELECT q.stock_name, q.quarter_end, q.institutions::DOUBLE AS institutional_pct,
       q.promoters::DOUBLE AS promoter_pct,
       (q.institutions - p.institutions)::DOUBLE AS institutional_change,
       (q.promoters - p.promoters)::DOUBLE AS promoter_change,
       coalesce(q.total BETWEEN 99.5 AND 100.5, false) AS adds_up
FROM quarters q LEFT JOIN quarters p
    ON p.stock_name = q.stock_name AND date_diff('month', p.quarter_end, q.quarter_end) = 3
"""

TRAILING_PE = f"""
SELECT stock, trade_date, close_price, quarter_end, ttm_eps,
       if(close_price > 0 AND ttm_eps > 0, close_price / ttm_eps, NULL) AS trailing_pe
FROM ({DEDUPED_PRICES}) d ASOF LEFT JOIN (SELECT *, quarter_end + 45 AS published FROM ({EARNINGS_GROWTH})) q
    ON d.stock = q.stock_name AND d.trade_date >= q.published
"""

INDUSTRY_GROUP_LEADERS = f"""
SELECT group_rank_out_of_197,
       (row_number() OVER (PARTITION BY group_rank_out_of_197
            ORDER BY master_score DESC, eps_rating DESC NULLS LAST, stock_name))::INT AS leader_no,
       stock_name, master_score, eps_rating, count(*) OVER industry AS group_size,
       avg(master_score) OVER industry AS group_mean_score
FROM ({SUMMARY}) WHERE group_rank_out_of_197 > 0 AND master_score > 0
WINDOW industry AS (PARTITION BY group_rank_out_of_197) QUALIFY leader_no <= 3
"""

UNPIVOT_OWNERSHIP = """
SELECT seq, stock_name, owner_name,
       unnest(['Sep-22', 'Jun-22', 'Mar-22', 'Dec-21', 'Sep-21']) AS quarter_label,
       unnest([sep_22, jun_22, mar_22, dec_21, sep_21]) AS percentage
FROM ownership_wide
"""

PIVOT_OWNERSHIP = pivot_owners_sql(UNPIVOT_OWNERSHIP)
