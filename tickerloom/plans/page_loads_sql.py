"""DuckDB reference queries for the jobs in ``page_loads``.

The regular expressions assume that the target HTML elements are closed and not nested in one
another.
"""

from tickerloom.plans.financials_sql import pivot_owners_sql
from tickerloom.schemas import RATING_COLUMNS, SUMMARY_LABELS

_ATTRIBUTES_PATTERN = r"""(?:\s(?:"[^"]*"|''[^'']*''|[^>"''])*)?"""
_HTML_ENTITIES = {"nbsp": 160, "#47": 47, "quot": 34, "lt": 60, "gt": 62, "amp": 38}


def _element_pattern(tag: str, attribute_pattern: str = "") -> str:
    return (
        rf"'(?s)<(?i:{tag}){attribute_pattern}{_ATTRIBUTES_PATTERN}>(.*?)</(?i:{tag})>'"
    )


def _attribute_pattern(attribute: str, token: str) -> str:
    quoted = [
        rf"{quote}(?:[^{quote}]*\s)?{token}(?:\s[^{quote}]*)?{quote}"
        for quote in ('"', "''")
    ]
    return rf"{_ATTRIBUTES_PATTERN}\s(?i:{attribute})=(?:{'|'.join(quoted)}|{token})"


def _extract_texts_sql(html_column: str, pattern: str) -> str:
    text = "regexp_replace(inner_html, '<[^>]*>', '', 'g')"
    for entity, code_point in _HTML_ENTITIES.items():
        text = f"replace({text}, '&{entity};', chr({code_point}))"
    stripped = rf"regexp_replace({text}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"
    return f"[{stripped} FOR inner_html IN regexp_extract_all({html_column}, {pattern}, 1)]"


def _table(column: str) -> str:
    rows = f"regexp_extract_all({column}, {_element_pattern('tr')}, 1)[2:]"
    return f"""{_extract_texts_sql(column, _element_pattern("th"))} AS {column}_headers,
               [{_extract_texts_sql("table_row", _element_pattern("td"))} FOR table_row IN {rows}] AS {column}_cells"""


def _first_table_sql(table_id: str) -> str:
    return f"regexp_extract_all(markup, {_element_pattern('table', _attribute_pattern('id', table_id))}, 1)[1]"


EXTRACT_PAGES = rf"""
SELECT seq, lookup_key, {_extract_texts_sql("markup", _element_pattern("title"))}[1] AS title,
       {_extract_texts_sql("markup", _element_pattern("div", _attribute_pattern("class", "details")))} AS labels,
       {_extract_texts_sql("markup", _element_pattern("div", _attribute_pattern("class", "value")))} AS label_values,
       {_table("ownership")}, {_table("earnings")}
FROM (SELECT *, {_first_table_sql("chartTable")} AS ownership,
             {_first_table_sql("formattedSalesAndEarningTable")} AS earnings
      FROM (SELECT *, regexp_replace(coalesce(html, ''),
                          '(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'g')
                          AS markup
            FROM stock_pages))
"""

PAGES = f"""
SELECT p.*, CASE WHEN coalesce(html, '') = '' THEN 'no_html'
                 WHEN title IS NULL THEN 'no_title'
                 WHEN title = 'Stock Share Price - Example Markets' THEN 'placeholder'
                 WHEN len(labels) = 0 OR len(labels) <> len(label_values) THEN 'bad_summary'
                 WHEN coalesce(len(ownership_headers), 0) < 2 THEN 'no_ownership'
                 WHEN ownership_headers[2] = 'No Data' THEN 'no_data'
                 WHEN earnings_headers IS NULL THEN 'no_earnings' END AS problem
FROM ({EXTRACT_PAGES}) p JOIN stock_pages USING (seq)
"""

_VALID_PAGES = f"""
FROM ({EXTRACT_PAGES}) WHERE title <> 'Stock Share Price - Example Markets'
  AND len(labels) = len(label_values) AND len(labels) > 0
"""

LISTED_SYMBOLS = """
FROM symbols WHERE symbol IS NOT NULL
QUALIFY list_position = min(list_position) OVER (PARTITION BY symbol)
"""

FIRST_TITLED_PAGES = f"""
FROM ({PAGES}) WHERE title IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY lookup_key)
"""


def resolve_pages_sql(pages_query: str) -> str:
    """Build SQL that joins each listed symbol to its page, given one page per lookup key."""
    return f"""
    WITH answers AS MATERIALIZED ({pages_query})
    SELECT symbol,
           CASE WHEN page.seq = own.seq THEN 'symbol' WHEN page.seq <> own.seq THEN 'code' END
               AS found_by,
           page.seq AS page_seq,
           if(page.seq IS NULL, 'no_page', coalesce(page.problem, 'complete')) AS outcome, page.*
    FROM ({LISTED_SYMBOLS}) LEFT JOIN answers own ON own.lookup_key = symbol
    LEFT JOIN (FROM answers WHERE problem IS DISTINCT FROM 'placeholder') page
        ON page.lookup_key = if(own.problem = 'placeholder', security_code, symbol)
    """


_RESOLVED_PAGES = resolve_pages_sql(FIRST_TITLED_PAGES)


def _metric_sql(label: str, column: str) -> str:
    value = f"label_values[list_position(labels, '{label}')]"
    if label in ("Market Capitalization", "Sales"):
        value = f"replace({value}, 'INR ', '')"
    if label == "Group Rank":
        value = f"replace({value}, ' of 197', '')"
    if column in RATING_COLUMNS:
        value = f"""CASE WHEN {value} = 'N/A' THEN 0 WHEN regexp_full_match({value}, '[+-]?[0-9]+')
                         THEN try_cast({value} AS INT) END"""
    return f"{value} AS {column}"


def earnings_sql(pages_query: str) -> str:
    """Build SQL that extracts earnings rows from a query with one page per symbol."""
    return f"""
    SELECT symbol AS stock_name, cells[1] AS quarter_label, cells[2] AS eps,
           cells[3] AS eps_pct_chg, cells[4] AS sales_in_cr, cells[5] AS sales_pct_chg
    FROM (SELECT symbol, array_pop_back(unnest(earnings_cells)) AS cells,
                 generate_subscripts(earnings_cells, 1) AS row_no FROM ({pages_query}))
    WHERE len(cells) > 0 QUALIFY row_no = min(row_no) OVER (PARTITION BY symbol, cells[1])
    """


def ownership_sql(pages_query: str) -> str:
    """Build SQL that extracts ownership rows from a query with one page per symbol."""
    return pivot_owners_sql(f"""
    SELECT symbol AS stock_name, ownership_headers[column_no] AS quarter_label,
           cells[1] AS owner_name, cells[column_no] AS percentage, row_no * 1000 + column_no AS seq
    FROM (SELECT *, generate_subscripts(ownership_headers, 1) AS column_no
          FROM (SELECT symbol, ownership_headers, unnest(ownership_cells) AS cells,
                       generate_subscripts(ownership_cells, 1) AS row_no FROM ({pages_query})))
    WHERE column_no > 1
    """)


def count_stock_rows_sql(query: str, stock_column: str) -> str:
    """Build a correlated subquery counting the ``query`` rows for the stock in ``stock_column``."""
    return f"(SELECT count(*) FROM ({query}) counted WHERE counted.stock_name = {stock_column})"


PAGE_ERRORS = f"""
SELECT seq, lookup_key, problem, len(labels)::INT AS n_labels, len(label_values)::INT AS n_values,
       bool_or(problem IS NULL) OVER (PARTITION BY lookup_key ORDER BY seq DESC) AS recovered
FROM ({PAGES}) QUALIFY problem IS NOT NULL
"""

SUMMARY_PAIRS = f"""
SELECT *, position > min(position) OVER (PARTITION BY seq, label) AS is_repeat
FROM (SELECT seq, lookup_key, generate_subscripts(labels, 1)::INT AS position,
             unnest(labels) AS label, unnest(label_values) AS label_value FROM ({_VALID_PAGES}))
"""

SUMMARY_LABEL_DRIFT = f"""
SELECT label, count(DISTINCT seq) AS n_pages, count(*) AS n_pairs,
       count(*) FILTER (label_value IN ('', 'N/A')) AS n_blank, min(position) AS min_position,
       max(position) AS max_position, min(seq) AS first_seq
FROM ({SUMMARY_PAIRS}) GROUP BY label
"""

INGEST_SUMMARY = f"""
SELECT symbol AS stock_name, {", ".join(_metric_sql(*pair) for pair in SUMMARY_LABELS.items())}
FROM ({_RESOLVED_PAGES}) WHERE outcome NOT IN ('no_page', 'bad_summary')
"""

INGEST_EARNINGS = earnings_sql(f"FROM ({_RESOLVED_PAGES}) WHERE outcome = 'complete'")

INGEST_OWNERSHIP = ownership_sql(
    f"FROM ({_RESOLVED_PAGES}) WHERE outcome IN ('complete', 'no_earnings')"
)

INGEST_FUNDAMENTALS = f"""
SELECT symbol, found_by, page_seq, outcome,
       {count_stock_rows_sql(INGEST_SUMMARY, "r.symbol")} AS summary_rows,
       {count_stock_rows_sql(INGEST_OWNERSHIP, "r.symbol")} AS ownership_rows,
       {count_stock_rows_sql(INGEST_EARNINGS, "r.symbol")} AS earnings_rows
FROM ({_RESOLVED_PAGES}) r
"""

RELOAD_FUNDAMENTALS_IN_BATCHES = f"""
WITH loadable AS MATERIALIZED (
    SELECT lookup_key AS symbol, * FROM ({_VALID_PAGES})
    WHERE ownership_headers IS NOT NULL AND earnings_headers IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY lookup_key)
)
SELECT symbol, seq AS page_seq, (seq IS NOT NULL)::BIGINT AS summary_rows,
       {count_stock_rows_sql(earnings_sql("FROM loadable"), "l.symbol")} AS earnings_rows,
       {count_stock_rows_sql(ownership_sql("FROM loadable"), "l.symbol")} AS ownership_rows
FROM ({LISTED_SYMBOLS}) l LEFT JOIN loadable USING (symbol)
"""
