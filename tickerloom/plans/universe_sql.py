"""DuckDB reference queries for the jobs in ``universe``."""

from tickerloom.plans.page_loads_sql import FIRST_TITLED_PAGES, LISTED_SYMBOLS

_PERIOD_PARAMS = "period1=1640975400&period2=1718389800"

RESOLVE_LISTINGS = f"""
WITH candidates AS (
    SELECT symbol, ticker,
           'https://quotes.example/download/' || ticker || '?{_PERIOD_PARAMS}&interval=1d' AS url
    FROM (SELECT symbol, unnest(if(symbol = '^NSEI', ['%5ENSEI'],
                                   [symbol || '.NS', symbol || '.BO'])) AS ticker
          FROM ({LISTED_SYMBOLS}))
), answered AS (
    SELECT symbol, arg_max(url, ends_with(ticker, '.NS')::INT) AS stock_url
    FROM candidates WHERE url IN (SELECT url FROM listing_probes WHERE http_status = 200) GROUP BY 1
)
SELECT symbol,
       CASE WHEN stock_url IS NOT NULL THEN 'valid' WHEN symbol = '^NSEI' THEN 'skipped'
            ELSE 'invalid' END AS outcome,
       stock_url
FROM ({LISTED_SYMBOLS}) LEFT JOIN answered USING (symbol)
"""

VALID_SYMBOLS = """
SELECT list_position, symbol, security_code FROM symbols
WHERE NOT EXISTS (FROM invalid_symbols WHERE stock_name = symbol)
"""

COMMON_SYMBOLS = (
    "SELECT DISTINCT symbol FROM symbols JOIN invalid_symbols ON stock_name = symbol"
)

SLICE_SYMBOLS = """
SELECT (row_number() OVER (ORDER BY list_position) - 1)::INT AS slice_no, * EXCLUDE (company_name)
FROM symbols QUALIFY slice_no BETWEEN 1 AND 50
"""

_MISSING_FUNDAMENTALS = " UNION ALL ".join(
    f"""SELECT '{table}', symbol, list_position
        FROM ({LISTED_SYMBOLS}) ANTI JOIN {table} ON stock_name = symbol WHERE symbol <> '^NSEI'"""
    for table in ("stock_summary", "quarterly_earnings", "quarterly_ownership")
)

PENDING_SYMBOLS = f"""
SELECT *, row_number() OVER (PARTITION BY target_table ORDER BY first_position) AS queue_no
FROM (SELECT 'daily_prices' AS target_table, symbol, list_position AS first_position
      FROM ({LISTED_SYMBOLS}) ANTI JOIN daily_prices ON stock = if(symbol = '^NSEI', 'NIFTY_50', symbol)
      UNION ALL {_MISSING_FUNDAMENTALS})
"""

LOAD_PROGRESS = """
SELECT (SELECT count(*) FROM symbols) AS listed_rows,
       (SELECT count(DISTINCT symbol) FROM symbols) AS listed_symbols,
       (SELECT count(*) FROM url_registry) AS registry_rows,
       (SELECT count(DISTINCT stock_name) FROM url_registry WHERE stock_url IS NOT NULL)
           AS registry_stocks,
       (SELECT count(DISTINCT stock_name) FROM invalid_symbols) AS invalid_stocks,
       (SELECT count(DISTINCT stock) FROM daily_prices) AS priced_stocks,
       (SELECT count(DISTINCT stock_name) FROM stock_summary) AS summary_stocks,
       (SELECT max(stock_name) FROM stock_summary) AS last_loaded_stock
"""

PLAN_PRICE_REQUESTS = r"""
SELECT entry_no, stock_name,
       stock_url.regexp_replace('^([^?]*\?(.*&)?period1=)[^&#]*', '\11640975400')
                .regexp_replace('^([^?]*\?(.*&)?period2=)[^&#]*', '\11718389800') AS request_url,
       (row_number() OVER (ORDER BY entry_no) + 69) // 70 AS batch_no
FROM url_registry WHERE stock_url IS NOT NULL
"""

PLAN_PAGE_REQUESTS = f"""
WITH answers AS ({FIRST_TITLED_PAGES})
SELECT symbol, lookup_key, 'https://markets.example/company/' || lookup_key AS url
FROM (SELECT symbol, if(problem = 'placeholder', security_code, symbol) AS lookup_key
      FROM ({LISTED_SYMBOLS}) LEFT JOIN answers ON answers.lookup_key = symbol WHERE symbol <> '^NSEI')
ANTI JOIN answers USING (lookup_key) WHERE lookup_key IS NOT NULL
"""

SYMBOL_IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.symbol, b.symbol AS other
    FROM symbols a JOIN symbols b USING (security_code) WHERE security_code <> ''
), reachable AS (
    SELECT symbol, symbol AS other FROM symbols
    UNION SELECT r.symbol, l.other FROM reachable r JOIN links l ON l.symbol = r.other
)
SELECT r.symbol, arg_min(other, list_position) AS company_symbol,
       count(DISTINCT other) AS n_symbols, count(DISTINCT nullif(security_code, '')) AS n_codes
FROM reachable r JOIN symbols s ON s.symbol = other GROUP BY r.symbol
"""

PLAN_PAGE_REFRESH = f"""
SELECT symbol, list_position, security_code,
       (SELECT arg_min(fetched_at, seq) FROM stock_summary WHERE stock_name = symbol)
           AS last_fetched_at
FROM ({LISTED_SYMBOLS}) WHERE symbol <> '^NSEI'
  AND coalesce(last_fetched_at < TIMESTAMPTZ '2024-03-03 00:00:00+00', true)
"""
