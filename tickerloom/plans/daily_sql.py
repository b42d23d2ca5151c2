"""DuckDB reference queries for the jobs in ``daily``."""

from tickerloom.plans.financials_sql import EXACT_EARNINGS, OWNERSHIP_SHIFTS, SUMMARY
from tickerloom.plans.weekly_sql import DEDUPED_PRICES

DAILY_WINDOW = "PARTITION BY stock ORDER BY trade_date"
PRICED_DAYS = f"FROM ({DEDUPED_PRICES}) WHERE adj_close > 0"

RETURNS = f"""
SELECT stock, trade_date, adj_close / lag(adj_close) OVER ({DAILY_WINDOW}) - 1 AS day_return
FROM ({PRICED_DAYS}) QUALIFY day_return IS NOT NULL
"""

_LATEST_QUARTER = (
    "QUALIFY quarter_end = max(quarter_end) OVER (PARTITION BY stock_name)"
)

DISTINCT_DAILY = """
SELECT DISTINCT stock, trade_date, open_price, high_price, low_price, close_price
FROM daily_prices WHERE trade_date IS NOT NULL
"""

ADJUSTED_PERIOD_BARS = f"""
SELECT stock, grain, date_trunc(grain, trade_date)::DATE AS period_start,
       arg_min(open_price * factor, trade_date) AS bar_open, max(high_price * factor) AS bar_high,
       min(low_price * factor) AS bar_low, arg_max(adj_close, trade_date) AS bar_close,
       count(*)::INT AS n_days, coalesce(sum(volume), 0)::BIGINT AS total_volume
FROM (SELECT *, adj_close / close_price AS factor, unnest(['month', 'quarter', 'year']) AS grain
      FROM ({PRICED_DAYS})
      WHERE open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0)
GROUP BY ALL
"""

UP_DOWN_VOLUME_RATIO = f"""
SELECT stock, trade_date,
       coalesce(sum(volume) FILTER (adj_close > previous) OVER recent, 0)::BIGINT AS up_volume,
       coalesce(sum(volume) FILTER (adj_close < previous) OVER recent, 0)::BIGINT AS down_volume,
       up_volume / nullif(down_volume, 0) AS up_down_ratio
FROM (SELECT *, lag(adj_close) OVER ({DAILY_WINDOW}) AS previous FROM ({PRICED_DAYS}))
WINDOW recent AS ({DAILY_WINDOW} ROWS 49 PRECEDING)
"""

ALPHA_BETA = f"""
WITH paired AS (
    SELECT s.stock, trade_date, s.adj_close AS own, i.adj_close AS market
    FROM ({PRICED_DAYS}) s JOIN ({PRICED_DAYS}) i USING (trade_date)
    WHERE s.stock <> 'NIFTY_50' AND i.stock = 'NIFTY_50'
), moves AS (
    SELECT stock, own / lag(own) OVER ({DAILY_WINDOW}) - 1 AS y,
           market / lag(market) OVER ({DAILY_WINDOW}) - 1 AS x
    FROM paired QUALIFY y IS NOT NULL
)
SELECT stock, count(*) AS n_returns,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS fitted_alpha,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS fitted_beta,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM moves GROUP BY stock HAVING count(*) >= 60
"""

TREND_TEMPLATE_SCREEN = f"""
WITH totals AS (
    SELECT stock, trade_date, cents, count(*) OVER ({DAILY_WINDOW}) AS n_days,
           sum(cents) OVER ({DAILY_WINDOW} ROWS 49 PRECEDING) AS s50,
           sum(cents) OVER ({DAILY_WINDOW} ROWS 149 PRECEDING) AS s150,
           sum(cents) OVER ({DAILY_WINDOW} ROWS 199 PRECEDING) AS s200,
           sum(cents) OVER ({DAILY_WINDOW} ROWS BETWEEN 220 PRECEDING AND 21 PRECEDING) AS s200_before,
           min(cents) OVER ({DAILY_WINDOW} ROWS 251 PRECEDING) AS low,
           max(cents) OVER ({DAILY_WINDOW} ROWS 251 PRECEDING) AS high
    FROM (SELECT *, round(adj_close * 100)::BIGINT AS cents FROM ({PRICED_DAYS}))
)
SELECT stock, cents / 100 AS price, s50 / 5000 AS ma_50, s150 / 15000 AS ma_150,
       s200 / 20000 AS ma_200, low / 100 AS low_252, high / 100 AS high_252
FROM totals
WHERE stock <> 'NIFTY_50' AND trade_date = DATE '2024-06-07' AND n_days >= 252
  AND 50 * cents > s50 AND 3 * s50 > s150 AND 4 * s150 > 3 * s200 AND s200 > s200_before
  AND 10 * cents >= 13 * low AND 4 * cents >= 3 * high
"""

GROWTH_SCREEN = f"""
SELECT stock_name AS stock, (eps - earlier_eps)::DOUBLE / abs(earlier_eps) * 100 AS eps_growth_pct,
       (sales - earlier_sales)::DOUBLE / abs(earlier_sales) * 100 AS sales_growth_pct,
       institutional_change, eps_rating, price_strength, price, year_high
FROM (FROM ({EXACT_EARNINGS}) {_LATEST_QUARTER})
JOIN (FROM ({OWNERSHIP_SHIFTS}) {_LATEST_QUARTER}) USING (stock_name)
JOIN ({SUMMARY}) USING (stock_name)
JOIN (SELECT stock AS stock_name, arg_max(adj_close, trade_date) AS price,
             max(adj_close) AS year_high
      FROM ({PRICED_DAYS}) WHERE trade_date BETWEEN DATE '2023-06-08' AND DATE '2024-06-07'
      GROUP BY stock) USING (stock_name)
WHERE earlier_eps <> 0 AND 4 * (eps - earlier_eps) >= abs(earlier_eps)
  AND earlier_sales <> 0 AND 4 * (sales - earlier_sales) >= abs(earlier_sales)
  AND institutional_change > 0 AND eps_rating >= 80 AND price_strength >= 80
  AND price::DECIMAL(18, 2) >= 0.85 * year_high::DECIMAL(18, 2)
"""
