"""DuckDB SQL reference queries for the jobs in ``upkeep``."""

from tickerloom.plans.daily_sql import DAILY_WINDOW
from tickerloom.plans.weekly_sql import DEDUPED_PRICES

PRICE_QUALITY_AUDIT = f"""
SELECT stock, n_rows, n_undated, count(trade_date) AS n_days,
       count(trade_date) FILTER (
           open_price + high_price + low_price + close_price + adj_close + volume IS NULL
       ) AS n_incomplete,
       count(*) FILTER (volume = 0) AS n_zero_volume,
       count(*) FILTER (
           open_price <= 0 OR high_price <= 0 OR low_price <= 0
           OR close_price <= 0 OR adj_close <= 0
       ) AS n_nonpositive,
       count(*) FILTER (high_price < low_price) AS n_inverted,
       count(*) FILTER (
           open_price > high_price OR close_price > high_price
           OR open_price < low_price OR close_price < low_price
       ) AS n_outside
FROM (SELECT stock, count(*) AS n_rows, count(*) - count(trade_date) AS n_undated
      FROM daily_prices GROUP BY stock)
LEFT JOIN ({DEDUPED_PRICES}) USING (stock) GROUP BY ALL
"""

PRICE_GAPS = f"""
WITH sessions AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no
    FROM ({DEDUPED_PRICES}) WHERE stock = 'NIFTY_50'
), covered AS (
    FROM ({DEDUPED_PRICES}) WHERE stock <> 'NIFTY_50' AND close_price IS NOT NULL
), missing AS (
    SELECT stock, trade_date, day_no - row_number() OVER ({DAILY_WINDOW}) AS run
    FROM (SELECT stock, min(trade_date) AS since, max(trade_date) AS until FROM covered GROUP BY 1)
    JOIN sessions ON trade_date BETWEEN since AND until
    ANTI JOIN covered USING (stock, trade_date)
)
SELECT stock, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*)::INT AS n_days
FROM missing GROUP BY stock, run
"""

PRICE_ANOMALIES = f"""
WITH moves AS (
    SELECT stock, trade_date, close_price,
           ln(close_price / lag(close_price) OVER ({DAILY_WINDOW})) AS log_return
    FROM ({DEDUPED_PRICES}) WHERE close_price > 0
), usual AS (
    SELECT stock, median(log_return) AS centre, mad(log_return) AS spread
    FROM moves GROUP BY stock HAVING count(log_return) >= 30 AND spread >= 0.000001
)
SELECT moves.*, (log_return - centre) / (1.4826 * spread) AS score
FROM moves JOIN usual USING (stock) WHERE abs(score) > 8
"""

COVERAGE_AUDIT = """
SELECT if(name = '^NSEI', 'NIFTY_50', name) AS stock, count(listed) AS listed_rows,
       count(registry) AS registry_rows, count(invalid) AS invalid_rows, count(price) AS price_rows,
       count(summary) AS summary_rows, count(earnings) AS earnings_rows,
       count(ownership) AS ownership_rows, max(trade_date) AS last_trade_date
FROM (SELECT symbol AS name, 1 AS listed FROM symbols
      UNION ALL BY NAME SELECT stock_name AS name, 1 AS registry FROM url_registry
      UNION ALL BY NAME SELECT stock_name AS name, 1 AS invalid FROM invalid_symbols
      UNION ALL BY NAME SELECT stock AS name, 1 AS price, trade_date FROM daily_prices
      UNION ALL BY NAME SELECT stock_name AS name, 1 AS summary FROM stock_summary
      UNION ALL BY NAME SELECT stock_name AS name, 1 AS earnings FROM quarterly_earnings
      UNION ALL BY NAME SELECT stock_name AS name, 1 AS ownership FROM quarterly_ownership)
WHERE name IS NOT NULL GROUP BY ALL
"""

COMPACT_PRICES = f"""
FROM ({DEDUPED_PRICES})
JOIN (SELECT stock, trade_date, max(seq) AS kept_seq, count(*) AS n_rows,
             count(DISTINCT [open_price, high_price, low_price, close_price]) AS n_versions
      FROM daily_prices GROUP BY ALL) USING (stock, trade_date)
"""

DEDUP_FUNDAMENTALS = """
SELECT table_name, stock_name, quarter_label, min(seq) AS kept_seq, count(*) - 1 AS removed_rows
FROM (SELECT 'stock_summary' AS table_name, * FROM stock_summary
      UNION ALL BY NAME SELECT 'quarterly_earnings' AS table_name, * FROM quarterly_earnings
      UNION ALL BY NAME SELECT 'quarterly_ownership' AS table_name, * FROM quarterly_ownership)
GROUP BY ALL
"""

DATABASE_LOAD = "SELECT * EXCLUDE (fetched_at) FROM quarterly_earnings"
