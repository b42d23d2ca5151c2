"""DuckDB reference queries for the jobs in ``price_loads``."""

from tickerloom.schemas import PRICE_COLUMNS

_HAS_HEADER = (
    "coalesce(starts_with(body, 'Date,Open,High,Low,Close,Adj Close,Volume'), false)"
)
_NUMBER_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"
_LATEST_LINE = """
QUALIFY row_number() OVER (
    PARTITION BY stock, trade_date ORDER BY response_id DESC, line_no DESC) = 1
"""

_LINES = rf"""
SELECT *, string_split(line_text, ',') AS fields,
       if(regexp_full_match(fields[1], '\d\d\d\d-\d\d-\d\d') AND fields[1] >= '0001',
          try_cast(fields[1] AS DATE), NULL) AS trade_date
FROM (SELECT response_id, url, generate_subscripts(lines, 1)::INT AS line_no,
             unnest(lines) AS line_text
      FROM (SELECT *, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines
            FROM price_responses WHERE http_status = 200 AND {_HAS_HEADER}))
WHERE line_no > 1 AND line_text <> ''
"""

_PRICE_EXPRESSIONS = ", ".join(
    f"""if(regexp_full_match(fields[{index}], {_NUMBER_PATTERN})
               AND isfinite(try_cast(fields[{index}] AS DOUBLE) * 100),
           round_even(try_cast(fields[{index}] AS DOUBLE) * 100, 0) / 100, NULL) AS {column}"""
    for index, column in enumerate(PRICE_COLUMNS, start=2)
)

_PARSED_LINES = f"""
SELECT response_id, line_no, url, trade_date, {_PRICE_EXPRESSIONS},
       if(regexp_full_match(fields[7], {_NUMBER_PATTERN}),
          try_cast(split_part(fields[7], '.', 1) AS BIGINT), NULL) AS volume
FROM ({_LINES}) WHERE len(fields) >= 7 AND trade_date IS NOT NULL
"""

PARSE_PRICE_CSV = f"SELECT * EXCLUDE (url) FROM ({_PARSED_LINES})"

PRICE_REJECTS = f"""
SELECT response_id, 0 AS line_no, url,
       CASE WHEN http_status = 200 THEN 'bad_header' WHEN http_status <> 200 THEN 'bad_status'
            ELSE 'no_response' END AS reason,
       NULL AS line_text
FROM price_responses WHERE http_status IS DISTINCT FROM 200 OR NOT {_HAS_HEADER}
UNION ALL
SELECT response_id, line_no, url, if(len(fields) < 7, 'short_line', 'bad_date'), line_text
FROM ({_LINES}) WHERE len(fields) < 7 OR trade_date IS NULL
"""

REGISTERED_PRICES = f"""
SELECT replace(stock_name, '^NSEI', 'NIFTY_50') AS stock,
       p.* EXCLUDE (response_id, line_no, url), response_id
FROM ({_PARSED_LINES}) p JOIN url_registry ON split_part(url, '?', 1) = split_part(stock_url, '?', 1)
WHERE stock_name IS NOT NULL AND stock_url IS NOT NULL {_LATEST_LINE}
"""

INGEST_PRICES = f"SELECT * EXCLUDE (response_id) FROM ({REGISTERED_PRICES})"

INGEST_TRADED_PRICES = f"""
SELECT symbol AS stock, p.* EXCLUDE (response_id, line_no, url)
FROM ({_PARSED_LINES}) p
JOIN (SELECT DISTINCT symbol, url FROM symbols JOIN price_responses
      ON starts_with(url, 'https://quotes.example/download/' || symbol || '.NS?')) USING (url)
{_LATEST_LINE} AND volume IS DISTINCT FROM 0
"""
