"""DuckDB SQL reference queries for the jobs in ``weekly``."""

DEDUPED_PRICES = """
SELECT * EXCLUDE (seq, fetched_at) FROM daily_prices WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock, trade_date ORDER BY seq DESC) = 1
"""

BAR_WINDOW = "PARTITION BY stock ORDER BY bar_year, bar_week"
PASSES = "coalesce(pct_diff BETWEEN -3.5 AND 3.5 AND weeks_above >= 6, false)"
VALID_QUARTER = "regexp_full_match(quarter_label, '(Mar|Jun|Sep|Dec)-[0-9]{2}')"
QUARTER_END = "last_day(try_strptime(replace(quarter_label, '-', '-20'), '%b-%Y'))"


def deduplicate_sql(table: str, keys: str) -> str:
    """Build a query that keeps the earliest row per key in an append-only fundamentals table."""
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY seq) = 1"


def week_number_sql(date_expr: str) -> str:
    """Build a week number expression: 1 plus the Sundays from 2 January through the date."""
    starts_on_sunday = f"(dayofweek(date_trunc('year', {date_expr})) = 0)::INT"
    return f"(strftime({date_expr}, '%U')::INT + 1 - {starts_on_sunday})"


def in_week_sql(date_expr: str) -> str:
    """Build a predicate that matches bars in the week containing the date."""
    return f"(bar_year = year({date_expr}) AND bar_week = {week_number_sql(date_expr)})"


def weekly_bars_sql(prices_sql: str) -> str:
    """Build a weekly bar query from a price query with one row per stock and day."""
    return f"""
    SELECT stock, year(trade_date)::INT AS bar_year, {week_number_sql("trade_date")} AS bar_week,
           first(open_price ORDER BY trade_date) AS week_open, max(high_price) AS week_high,
           min(low_price) AS week_low, last(close_price ORDER BY trade_date) AS week_close
    FROM ({prices_sql}) GROUP BY ALL
    """


def indicators_sql(prices_sql: str, sma_weeks: int = 30) -> str:
    """Build a query for weekly bars with indicators, using integer arithmetic for the SMA."""
    return f"""
    SELECT *, (week_close - sma_30) / nullif(sma_30, 0) * 100 AS pct_diff,
           (week_high - week_low) / nullif(week_low, 0) * 100 AS range_pct,
           (count(*) FILTER (week_close > sma_30) OVER ({BAR_WINDOW} ROWS 12 PRECEDING))::INT
               AS weeks_above
    FROM (SELECT * EXCLUDE (total, n),
                 (sign(total) * ((2 * abs(total) + n) // nullif(2 * n, 0)))::DOUBLE / 100 AS sma_30
          FROM (SELECT *, sum(round(week_close * 100)::BIGINT) OVER recent AS total,
                       count(week_close) OVER recent AS n
                FROM ({weekly_bars_sql(prices_sql)})
                WINDOW recent AS ({BAR_WINDOW} ROWS {sma_weeks - 1} PRECEDING)))
    """


def _momentum_hits_sql(prices_sql: str, range_condition: str) -> str:
    return f"""
    WITH bars AS (
        SELECT *, bar_year * 100 + bar_week AS week, row_number() OVER ({BAR_WINDOW}) AS bar_no
        FROM ({indicators_sql(prices_sql)})
    ), stocks AS (
        SELECT b.*, b.week_close / nullif(i.week_close, 0) AS strength
        FROM (FROM bars WHERE stock <> 'NIFTY_50') b
        ASOF LEFT JOIN (FROM bars WHERE stock = 'NIFTY_50' AND week_close IS NOT NULL) i
            ON b.week >= i.week
    ), crossings AS (
        FROM stocks QUALIFY week_close > sma_30 AND lag(week_close <= sma_30) OVER ({BAR_WINDOW})
    ), tried AS (
        SELECT c.stock, c.bar_year, c.bar_week, (c.bar_no - b.bar_no)::INT AS range_weeks,
               c.week_close, c.sma_30,
               (max(b.week_high) OVER base - min(b.week_low) OVER base)
                   / nullif(min(b.week_low) OVER base, 0) * 100 AS base_range_pct,
               c.strength AS rs_now, b.strength AS rs_before
        FROM crossings c JOIN stocks b ON b.stock = c.stock AND b.bar_no < c.bar_no
        WINDOW base AS (PARTITION BY c.stock, c.bar_no ORDER BY b.bar_no DESC)
    )
    FROM tried WHERE range_weeks {range_condition} AND base_range_pct <= 10 AND rs_now > rs_before
    """


def _latest_quarter_sql(table: str) -> str:
    return f"""
    FROM ({deduplicate_sql(table, "stock_name, quarter_label")}) WHERE {VALID_QUARTER}
    QUALIFY row_number() OVER (PARTITION BY stock_name ORDER BY {QUARTER_END} DESC) = 1
    """


WEEKLY_BARS = weekly_bars_sql(DEDUPED_PRICES)
INDICATORS = indicators_sql(DEDUPED_PRICES)

DAYS_IN_WEEK = f"""
SELECT d.stock, trade_date, open_price, high_price, low_price, close_price, b.* EXCLUDE (stock)
FROM ({DEDUPED_PRICES}) d JOIN ({WEEKLY_BARS}) b ON b.stock = d.stock AND {in_week_sql("trade_date")}
"""

WEEKLY_INDICATORS = (
    f"SELECT * EXCLUDE (week_open, week_high, week_low) FROM ({INDICATORS})"
)

WEEKLY_EMA = f"""
SELECT stock, bar_year, bar_week, week_close,
       list_reduce(list(week_close) OVER ({BAR_WINDOW}),
                   lambda ema, value: ema + 2 / 31 * (value - ema)) AS ema_30
FROM ({WEEKLY_BARS}) WHERE week_close IS NOT NULL
"""

AVERAGE_TRUE_RANGE = f"""
SELECT stock, bar_year, bar_week, true_range,
       avg(true_range) OVER ({BAR_WINDOW} ROWS 13 PRECEDING) AS atr_14,
       atr_14 / week_close * 100 AS atr_pct
FROM (SELECT *, lag(week_close) OVER ({BAR_WINDOW}) AS previous,
             greatest(week_high - week_low, abs(week_high - previous), abs(week_low - previous))
                 AS true_range
      FROM ({WEEKLY_BARS})
      WHERE week_high > 0 AND week_low > 0 AND week_close > 0 AND week_high >= week_low)
"""

SMA_STREAKS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER ({BAR_WINDOW}) AS bar_no, count(*) OVER (PARTITION BY stock) AS n
    FROM ({INDICATORS})
), above AS (
    SELECT *, bar_no - row_number() OVER ({BAR_WINDOW}) AS run
    FROM numbered WHERE week_close > sma_30
)
SELECT stock, min(bar_year) AS start_year, arg_min(bar_week, bar_no) AS start_week,
       max(bar_year) AS end_year, arg_max(bar_week, bar_no) AS end_week, count(*)::INT AS n_bars,
       (arg_max(week_close, bar_no) / nullif(arg_min(week_close, bar_no), 0) - 1) * 100 AS gain_pct,
       max(bar_no) = max(n) AS is_open
FROM above GROUP BY stock, run
"""

WEEKLY_SCREEN = f"""
SELECT stock AS stockname, bar_year AS currentyear, bar_week AS currentweek_of_year,
       weeks_above AS consecutive_weeks_above_sma, week_open, week_high, week_low, week_close,
       sma_30 AS week_30_sma, round(pct_diff, 2) AS week_30_pct_diff,
       round(range_pct, 2) AS weekly_atr_pct_range
FROM ({indicators_sql(f"FROM ({DEDUPED_PRICES}) WHERE trade_date <= DATE '2024-06-05'")})
WHERE {in_week_sql("DATE '2024-06-05'")} AND {PASSES} ORDER BY stock
"""

SCREEN_WITH_FUNDAMENTALS = f"""
SELECT stockname AS stock, week_close, master_score, eps_rating,
       e.quarter_label AS earnings_quarter, eps, eps_pct_chg,
       o.quarter_label AS ownership_quarter, mutual_funds, promoters
FROM ({WEEKLY_SCREEN})
LEFT JOIN ({deduplicate_sql("stock_summary", "stock_name")}) s ON s.stock_name = stockname
LEFT JOIN ({_latest_quarter_sql("quarterly_earnings")}) e ON e.stock_name = stockname
LEFT JOIN ({_latest_quarter_sql("quarterly_ownership")}) o ON o.stock_name = stockname
"""

MOMENTUM_SCREEN = f"""
SELECT * EXCLUDE (range_weeks)
FROM ({_momentum_hits_sql(f"FROM ({DEDUPED_PRICES}) WHERE trade_date <= DATE '2024-05-31'", "= 10")})
WHERE {in_week_sql("DATE '2024-05-31'")}
"""

MOMENTUM_RANGE_SWEEP = (
    f"SELECT * EXCLUDE (sma_30) FROM ({_momentum_hits_sql(DEDUPED_PRICES, '<= 100')})"
)

SCREEN_HISTORY = f"""
SELECT stock, bar_year, bar_week,
       CASE WHEN NOT passes THEN 'left' WHEN passed THEN 'stayed' ELSE 'entered' END AS transition,
       week_close, pct_diff, weeks_above
FROM (SELECT *, {PASSES} AS passes, lag({PASSES}) OVER ({BAR_WINDOW}) AS passed FROM ({INDICATORS}))
WHERE passes OR passed
"""

SCREEN_FORWARD_RETURNS = f"""
WITH bars AS (
    SELECT *, {PASSES} AS passed, row_number() OVER ({BAR_WINDOW}) AS bar_no
    FROM ({INDICATORS}) WHERE stock <> 'NIFTY_50'
), gains AS (
    SELECT b.bar_year, horizon, b.passed, (later.week_close / b.week_close - 1) * 100 AS gain
    FROM (SELECT *, unnest([4, 13, 26]) AS horizon FROM bars) b
    JOIN bars later ON later.stock = b.stock AND later.bar_no = b.bar_no + horizon
    WHERE b.week_close > 0 AND later.week_close > 0
)
SELECT bar_year, horizon, passed, count(*) AS n_bars, count(*) FILTER (gain > 0) AS n_gains,
       avg(gain) AS mean_return, median(gain) AS median_return
FROM gains GROUP BY ALL
"""

_SWEPT_BARS = " UNION ALL ".join(
    f"SELECT {weeks} AS weeks, * FROM ({indicators_sql(DEDUPED_PRICES, weeks)})"
    for weeks in (10, 30, 40)
)

SCREEN_THRESHOLD_SWEEP = f"""
WITH settings AS (
    SELECT *, unnest([3, 6, 9]) AS min_weeks
    FROM (SELECT *, unnest([200, 350, 500, 1000]) AS band_bp
          FROM (SELECT unnest([10, 30, 40]) AS sma_weeks))
)
SELECT sma_weeks, band_bp, min_weeks, count(stock) AS n_hits, count(DISTINCT stock) AS n_stocks
FROM settings LEFT JOIN ({_SWEPT_BARS})
    ON weeks = sma_weeks AND abs(pct_diff) <= band_bp / 100 AND weeks_above >= min_weeks
GROUP BY ALL
"""

MARKET_BREADTH = f"""
WITH bars AS (
    SELECT *, week_close > sma_30 AS above, lag(week_close > sma_30) OVER ({BAR_WINDOW}) AS was,
           lag(week_close) OVER ({BAR_WINDOW}) AS previous
    FROM ({INDICATORS}) WHERE stock <> 'NIFTY_50' AND week_close IS NOT NULL
), weeks AS (
    SELECT bar_year, bar_week, count(*) AS n_stocks, count(*) FILTER (above) AS n_above,
           count(*) FILTER (above AND NOT was) AS n_cross_up,
           count(*) FILTER (was AND NOT above) AS n_cross_down,
           count(*) FILTER (week_close > previous) AS n_advances,
           count(*) FILTER (week_close < previous) AS n_declines
    FROM bars GROUP BY ALL
)
SELECT *, (sum(n_advances - n_declines) OVER (ORDER BY bar_year, bar_week))::BIGINT
              AS advance_decline_line
FROM weeks
"""

RELATIVE_STRENGTH_RANKS = f"""
WITH bars AS (
    SELECT *, bar_year * 100 + bar_week AS week FROM ({WEEKLY_BARS})
), paired AS (
    SELECT b.*, i.week_close AS index_close
    FROM (FROM bars WHERE stock <> 'NIFTY_50') b
    ASOF LEFT JOIN (FROM bars WHERE stock = 'NIFTY_50' AND week_close > 0) i ON b.week >= i.week
), grown AS (
    SELECT stock, bar_year, bar_week, week_close / lag(week_close, 26) OVER history AS growth,
           growth / (index_close / lag(index_close, 26) OVER history) AS growth_vs_index
    FROM paired WINDOW history AS ({BAR_WINDOW})
    QUALIFY week_close > 0 AND lag(week_close, 26) OVER history > 0
)
SELECT *, rank() OVER (PARTITION BY bar_year, bar_week ORDER BY growth DESC) AS strength_rank,
       (99 - 99 * (strength_rank - 1) // count(*) OVER (PARTITION BY bar_year, bar_week))::INT
           AS strength_rating
FROM grown
"""

SCREEN_BACKTEST = f"""
WITH RECURSIVE priced AS MATERIALIZED (
    SELECT *, row_number() OVER ({BAR_WINDOW}) AS bar_no, {PASSES} AS passes,
           price / lag(price) OVER ({BAR_WINDOW}) - 1 AS gain
    FROM ({INDICATORS}) JOIN (
        SELECT stock, year(trade_date) AS bar_year, {week_number_sql("trade_date")} AS bar_week,
               last(adj_close ORDER BY trade_date) AS price
        FROM ({DEDUPED_PRICES}) GROUP BY ALL) USING (stock, bar_year, bar_week)
    WHERE stock <> 'NIFTY_50' AND price > 0
), walk(stock, bar_no, was_held, held) AS (
    SELECT stock, bar_no, false, passes FROM priced WHERE bar_no = 1
    UNION ALL
    SELECT p.stock, p.bar_no, held, if(held, coalesce(pct_diff >= -3.5, true), passes)
    FROM walk w JOIN priced p ON p.stock = w.stock AND p.bar_no = w.bar_no + 1
), weeks AS (
    SELECT bar_year::INT AS bar_year, bar_week, count(*) FILTER (held AND NOT was_held) AS n_bought,
           count(*) FILTER (was_held AND NOT held) AS n_sold,
           count(*) FILTER (was_held) AS n_returns,
           coalesce(avg(gain) FILTER (was_held), 0) AS week_return
    FROM priced JOIN walk USING (stock, bar_no) GROUP BY ALL
)
SELECT *, 1 - equity / max(equity) OVER (ORDER BY bar_year, bar_week) AS drawdown
FROM (SELECT *, product(1 + week_return) OVER (ORDER BY bar_year, bar_week) AS equity FROM weeks)
"""

INDUSTRY_GROUP_ROTATION = f"""
SELECT *, lag(week_rank, 4) OVER (PARTITION BY group_no ORDER BY bar_year, bar_week) - week_rank
              AS rank_gain
FROM (SELECT *, (rank() OVER (PARTITION BY bar_year, bar_week ORDER BY median_growth DESC))::INT
                    AS week_rank
      FROM (SELECT group_rank_out_of_197 AS group_no, bar_year, bar_week, count(*) AS n_stocks,
                   (quantile_disc(growth, 0.5) - quantile_disc(-growth, 0.5)) / 2 AS median_growth
            FROM ({RELATIVE_STRENGTH_RANKS})
            JOIN ({deduplicate_sql("stock_summary", "stock_name")}) ON stock_name = stock
            WHERE group_no <> 0 GROUP BY ALL))
"""
