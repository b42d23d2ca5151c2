"""DuckDB reference queries for the jobs in ``streams``, run in batch over the full tables."""

from tickerloom.plans.financials_sql import EARNINGS
from tickerloom.plans.page_loads_sql import INGEST_FUNDAMENTALS, INGEST_SUMMARY
from tickerloom.plans.price_loads_sql import REGISTERED_PRICES
from tickerloom.plans.weekly_sql import DEDUPED_PRICES, INDICATORS, PASSES, WEEKLY_BARS

STREAM_INGEST_PRICES = REGISTERED_PRICES

STREAM_INGEST_FUNDAMENTALS = f"""
SELECT stock_name, page_seq, master_score, earnings_rows, ownership_rows
FROM ({INGEST_SUMMARY}) JOIN ({INGEST_FUNDAMENTALS}) ON symbol = stock_name
"""

STREAM_DEDUP_EARNINGS = EARNINGS

STREAM_WEEKLY_BARS = WEEKLY_BARS

STREAM_WEEKLY_SCREEN = f"""
SELECT stock, bar_year, bar_week, week_close, sma_30, pct_diff, weeks_above FROM ({INDICATORS})
QUALIFY row_number() OVER (PARTITION BY stock ORDER BY bar_year DESC, bar_week DESC) = 1
    AND {PASSES}
"""

STREAM_LATEST_QUOTES = f"""
SELECT stock, trade_date, close_price, volume,
       lag(close_price) OVER (PARTITION BY stock ORDER BY trade_date) AS previous_close,
       (close_price / nullif(previous_close, 0) - 1) * 100 AS change_pct
FROM ({DEDUPED_PRICES}) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY stock)
"""

STREAM_FETCH_HEALTH = """
SELECT to_timestamp(epoch_us(fetched_at) // 600000000 * 600) AS window_start,
       count(*) AS n_requests,
       count(*) FILTER (http_status = 200) AS n_ok,
       count(*) FILTER (http_status = 404) AS n_not_found,
       count(*) FILTER (http_status = 429) AS n_throttled,
       count(*) - count(http_status) AS n_no_response,
       count(*) FILTER (http_status NOT IN (200, 404, 429)) AS n_other,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM price_responses GROUP BY 1
"""

STREAM_RETRY_SESSIONS = """
WITH paused AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER in_time) AS pause
    FROM price_responses WINDOW in_time AS (PARTITION BY url ORDER BY fetched_at)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000) OVER (PARTITION BY url ORDER BY fetched_at)
                  AS burst
    FROM paused
)
SELECT url, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS n_attempts,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_failed,
       n_failed < n_attempts AS succeeded
FROM numbered GROUP BY url, burst
"""
