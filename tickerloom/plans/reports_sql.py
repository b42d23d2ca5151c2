"""DuckDB reference queries for the jobs in ``reports``."""

from tickerloom.plans.financials_sql import EARNINGS, OWNERSHIP, SUMMARY
from tickerloom.plans.weekly_sql import (
    DEDUPED_PRICES,
    QUARTER_END,
    VALID_QUARTER,
    WEEKLY_SCREEN,
)
from tickerloom.schemas import EARNINGS_VALUE_COLUMNS, OWNER_COLUMNS

_CHART_COLUMNS = "trade_date, open_price, high_price, low_price, close_price, volume"

EARNINGS_REPORT = f"""
SELECT stock_name AS stock, quarter_label, eps, eps_pct_chg, sales_in_cr AS sales_in_crore,
       sales_pct_chg
FROM ({EARNINGS}) WHERE COLUMNS(*) IS NOT NULL
"""

OWNERSHIP_REPORT = f"""
SELECT stock_name AS stock, * EXCLUDE (seq, stock_name, fetched_at)
FROM ({OWNERSHIP}) WHERE COLUMNS(*) IS NOT NULL
"""

SUMMARY_REPORT = f"""
SELECT stock_name AS stock, market_capitalization, annual_sales, shares_in_float, no_of_funds,
       shares_held_by_funds, master_score, eps_rating, price_strength, buyers_demand,
       group_rank_out_of_197, pe_ratio, return_on_equity, cash_flow, book_value
FROM ({SUMMARY})
"""

STOCK_NAMES = "SELECT DISTINCT stock FROM daily_prices ORDER BY stock"

CHART_RANGES = f"""
SELECT stock, row_number() OVER (ORDER BY stock) AS list_no, min(close_price) AS min_close,
       max(close_price) AS max_close, max(volume) AS max_volume,
       max(volume)::DOUBLE * 1.3 AS volume_axis_top
FROM ({STOCK_NAMES}) LEFT JOIN ({DEDUPED_PRICES}) USING (stock) GROUP BY stock
"""

STOCK_PRICE_LOOKUP = f"""
SELECT stock, {_CHART_COLUMNS} FROM ({DEDUPED_PRICES}) WHERE stock = 'NIFTY_50' ORDER BY trade_date
"""


def _collect_quarters_sql(query: str, value_columns: list[str]) -> str:
    return f"""
    SELECT stock_name AS stock,
           list(struct_pack(quarter_label, {", ".join(value_columns)})
                ORDER BY if({VALID_QUARTER}, {QUARTER_END}, NULL), quarter_label) AS quarters
    FROM ({query}) WHERE COLUMNS(*) IS NOT NULL GROUP BY stock_name
    """


STOCK_PROFILES = f"""
SELECT stock, s.* EXCLUDE (stock), prices, coalesce(e.quarters, []) AS earnings,
       coalesce(o.quarters, []) AS ownership
FROM (SELECT stock, list(struct_pack({_CHART_COLUMNS}) ORDER BY trade_date) AS prices
      FROM ({DEDUPED_PRICES}) GROUP BY stock)
LEFT JOIN ({SUMMARY_REPORT}) s USING (stock)
LEFT JOIN ({_collect_quarters_sql(EARNINGS, EARNINGS_VALUE_COLUMNS)}) e USING (stock)
LEFT JOIN ({_collect_quarters_sql(OWNERSHIP, OWNER_COLUMNS)}) o USING (stock)
"""

PUBLISH_PRICE_HISTORY = f"""
SELECT row_number() OVER (ORDER BY stock, trade_date NULLS FIRST, seq) AS row_no, stock, {_CHART_COLUMNS}
FROM daily_prices
"""

DATABASE_DASHBOARD = f"""
SELECT p.*, stockname IS NOT NULL AS on_screen, week_30_sma, master_score,
       (SELECT count(*) FROM ({EARNINGS_REPORT}) e WHERE e.stock = p.stock) AS earnings_rows,
       (SELECT count(*) FROM ({OWNERSHIP_REPORT}) o WHERE o.stock = p.stock) AS ownership_rows
FROM (SELECT stock, count(trade_date) AS n_days, max(trade_date) AS last_trade_date,
             last(close_price ORDER BY trade_date) AS last_close
      FROM ({STOCK_NAMES}) LEFT JOIN ({DEDUPED_PRICES}) USING (stock) GROUP BY stock) p
LEFT JOIN ({WEEKLY_SCREEN}) ON stockname = p.stock LEFT JOIN ({SUMMARY_REPORT}) USING (stock)
"""
