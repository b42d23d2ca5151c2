"""DuckDB reference queries for the jobs in ``peers``, using exhaustive pairwise comparison."""

from tickerloom.plans.daily_sql import RETURNS
from tickerloom.plans.financials_sql import SUMMARY

_PEERS = f"""
WITH grouped AS (
    SELECT r.*, group_rank_out_of_197 AS industry
    FROM ({RETURNS}) r JOIN ({SUMMARY}) ON stock_name = stock WHERE industry <> 0
)
SELECT a.stock, b.stock AS peer, count(*)::INT AS n_common,
       corr(a.day_return, b.day_return) AS correlation
FROM grouped a JOIN grouped b USING (industry, trade_date) WHERE a.stock <> b.stock
GROUP BY a.stock, b.stock
HAVING n_common >= 120 AND min(a.day_return) < max(a.day_return)
   AND min(b.day_return) < max(b.day_return)
"""

CORRELATED_PEERS = f"""
SELECT stock, peer,
       (row_number() OVER (PARTITION BY stock ORDER BY round(correlation, 12) DESC, peer))::INT
           AS peer_rank,
       n_common, correlation
FROM ({_PEERS}) QUALIFY peer_rank <= 5
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT stock, peer FROM ({_PEERS}) WHERE correlation >= 0.7
), reachable AS (
    FROM links UNION SELECT r.stock, l.peer FROM reachable r JOIN links l ON l.stock = r.peer
)
SELECT stock, min(peer) AS cluster_stock, count(*) AS cluster_size, any_value(n_links) AS n_links
FROM reachable JOIN (SELECT stock, count(*) AS n_links FROM links GROUP BY stock) USING (stock)
GROUP BY stock
"""

# Exact result; the approximate search may miss a few of these pairs.
ALL_SIMILAR_PAIRS = f"""
WITH unit AS (
    SELECT stock, trade_date,
           day_return / sqrt(sum(day_return ** 2) OVER (PARTITION BY stock)) AS part
    FROM ({RETURNS}) WHERE stock <> 'NIFTY_50'
    QUALIFY count(*) OVER (PARTITION BY stock) >= 120 AND day_return <> 0
)
SELECT a.stock AS stock_a, b.stock AS stock_b, sum(a.part * b.part) AS similarity
FROM unit a JOIN unit b USING (trade_date) WHERE a.stock < b.stock
GROUP BY ALL HAVING similarity >= 0.8
"""
