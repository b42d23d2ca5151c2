"""DuckDB reference queries for the jobs in ``merges``."""

from tickerloom.plans.financials_sql import (
    EARNINGS,
    OWNERSHIP,
    PIVOT_OWNERSHIP,
    SUMMARY,
)
from tickerloom.plans.page_loads_sql import (
    INGEST_EARNINGS,
    INGEST_OWNERSHIP,
    INGEST_SUMMARY,
)
from tickerloom.plans.price_loads_sql import INGEST_PRICES
from tickerloom.plans.weekly_sql import DEDUPED_PRICES, INDICATORS, indicators_sql
from tickerloom.schemas import (
    BAR_PRICE_COLUMNS,
    DAY_VALUE_COLUMNS,
    EARNINGS_VALUE_COLUMNS,
    SUMMARY_LABELS,
)


def _merge_sql(
    target: str,
    source: str,
    join_keys: str,
    value_columns: list[str],
    *extra_exprs: str,
) -> str:
    value_exprs = [
        f"if(in_source, s.{column}, t.{column}) AS {column}" for column in value_columns
    ]
    is_unchanged = " AND ".join(
        f"s.{column} IS NOT DISTINCT FROM t.{column}" for column in value_columns
    )
    action_expr = f"""CASE WHEN in_target IS NULL THEN 'inserted' WHEN in_source IS NULL THEN 'kept'
                      WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS merge_action"""
    return f"""
    WITH t AS (SELECT *, true AS in_target FROM ({target})),
         s AS (SELECT *, true AS in_source FROM ({source}))
    SELECT {", ".join([join_keys, *value_exprs, action_expr, *extra_exprs])} FROM t FULL JOIN s USING ({join_keys})
    """


UPSERT_PRICES = _merge_sql(
    DEDUPED_PRICES,
    INGEST_PRICES,
    "stock, trade_date",
    DAY_VALUE_COLUMNS,
    "t.close_price AS old_close",
)

UPSERT_SUMMARY = _merge_sql(
    SUMMARY,
    INGEST_SUMMARY,
    "stock_name",
    list(SUMMARY_LABELS.values()),
    "nullif(s.master_score, 0) - nullif(t.master_score, 0) AS score_change",
)

UPSERT_EARNINGS = _merge_sql(
    f"FROM ({EARNINGS}) WHERE quarter_label IS NOT NULL",
    INGEST_EARNINGS,
    "stock_name, quarter_label",
    EARNINGS_VALUE_COLUMNS,
    "t.eps AS old_eps",
)

UPSERT_OWNERSHIP = f"""
SELECT * EXCLUDE (age), (count(*) OVER same_key)::INT AS n_sources
FROM (SELECT *, 'wide' AS taken_from, 3 AS age FROM ({PIVOT_OWNERSHIP})
      UNION ALL SELECT * EXCLUDE (seq, fetched_at), 'stored', 2 FROM ({OWNERSHIP})
      UNION ALL SELECT *, 'pages', 1 FROM ({INGEST_OWNERSHIP}))
WINDOW same_key AS (PARTITION BY stock_name, quarter_label) QUALIFY age = min(age) OVER same_key
"""

_EARLY_DAYS = """
FROM daily_prices WHERE trade_date IS NOT NULL AND fetched_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'
QUALIFY seq = max(seq) OVER (PARTITION BY stock, trade_date)
"""

_REFRESHED_BARS = _merge_sql(
    indicators_sql(_EARLY_DAYS),
    INDICATORS,
    "stock, bar_year, bar_week",
    [*BAR_PRICE_COLUMNS, "sma_30", "weeks_above"],
)

REFRESH_WEEKLY_BARS = (
    f"SELECT * RENAME (merge_action AS refresh_action) FROM ({_REFRESHED_BARS})"
)
