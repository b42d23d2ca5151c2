"""DuckDB reference query for the job in ``nightly``."""

from tickerloom.plans.merges_sql import UPSERT_PRICES, UPSERT_SUMMARY
from tickerloom.plans.weekly_sql import PASSES, in_week_sql, indicators_sql

NIGHTLY_REFRESH = f"""
SELECT stock, bar_year, bar_week, week_close, sma_30, pct_diff, weeks_above, master_score,
       eps_rating, price_strength
FROM ({indicators_sql(f"FROM ({UPSERT_PRICES}) WHERE trade_date <= DATE '2024-06-15'")})
LEFT JOIN ({UPSERT_SUMMARY}) ON stock_name = stock
WHERE {in_week_sql("DATE '2024-06-15'")} AND {PASSES}
"""
