"""Momentum screen as a prepared statement for SQL clients.

After calling ``prepare_momentum_screen``, any SQL client in the session can run::

    EXECUTE IMMEDIATE momentum_screen USING '31/05/2024' AS screen_date, 10 AS range_weeks

Arguments are bound as parameters and never interpolated into the SQL text. The optimizer treats
them as constants, so filters on them are pushed down to the scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.functions.calendar import parse_screen_date
from tickerloom.market import BENCHMARK
from tickerloom.operators.indicators import SMA_WEEKS
from tickerloom.operators.momentum import MAX_RANGE_PCT, validate_range_weeks

_DAYS_VIEW = "momentum_screen_days"

_AS_OF_SQL = """coalesce(
    try_to_date(regexp_substr(:screen_date, '^../../....$'), 'dd/MM/yyyy'),
    raise_error('screen_date must be a date written dd/mm/yyyy'))"""

_RANGE_WEEKS_SQL = """if(
    :range_weeks BETWEEN 1 AND 100 AND :range_weeks = int(:range_weeks), int(:range_weeks),
    raise_error('range_weeks must be a whole number from 1 to 100'))"""


def _week(date_sql: str) -> str:
    return f"year({date_sql}) * 100 + int((dayofyear({date_sql}) - dayofweek({date_sql}) + 13) / 7)"


def _sma_sql(offset: int) -> str:
    frame = f"age BETWEEN {offset} AND {offset + SMA_WEEKS - 1}"
    return f"round(avg(rint(week_close * 100)) FILTER (WHERE {frame})) / 100"


# Only one week is screened, so bars are numbered backwards from it and aggregated. The benchmark
# side of the join has at most 100 rows per year, so it is small enough to broadcast.
_SCREEN_SQL = f"""
WITH days AS (
    SELECT /*+ REPARTITION(stock) */ *, {_week("trade_date")} AS week
    FROM {{prices}} WHERE trade_date <= {_AS_OF_SQL}
), bars AS (
    SELECT stock, is_benchmark, week, max(high_price) AS week_high, min(low_price) AS week_low,
           max_by(close_price, trade_date) AS week_close
    FROM days GROUP BY stock, is_benchmark, week
), benchmark_spans AS (
    SELECT week, week_close,
           coalesce(lead(week) OVER (PARTITION BY stock ORDER BY week) - 1, {_week(_AS_OF_SQL)})
               AS until
    FROM bars WHERE is_benchmark AND week_close IS NOT NULL
), benchmark AS (
    SELECT explode(sequence(week, until)) AS week, week_close AS index_close FROM benchmark_spans
), aged AS (
    SELECT /*+ BROADCAST(benchmark) */ *, try_divide(week_close, index_close) AS strength,
           row_number() OVER (PARTITION BY stock ORDER BY week DESC) - 1 AS age
    FROM bars LEFT JOIN benchmark USING (week) WHERE NOT is_benchmark
), stocks AS (
    SELECT stock, max(week) AS week,
           max(week_close) FILTER (WHERE age = 0) AS week_close, {_sma_sql(0)} AS sma_30,
           max(week_close) FILTER (WHERE age = 1) <= {_sma_sql(1)} AS was_below,
           max(week_high) FILTER (WHERE age BETWEEN 1 AND {_RANGE_WEEKS_SQL}) AS base_high,
           min(week_low) FILTER (WHERE age BETWEEN 1 AND {_RANGE_WEEKS_SQL}) AS base_low,
           max(strength) FILTER (WHERE age = 0) AS rs_now,
           max(strength) FILTER (WHERE age = {_RANGE_WEEKS_SQL}) AS rs_before
    FROM aged GROUP BY stock
), crossings AS (
    SELECT stock, int(week div 100) AS bar_year, week % 100 AS bar_week, week_close, sma_30,
           try_divide(base_high - base_low, base_low) * 100 AS base_range_pct, rs_now, rs_before
    FROM stocks WHERE week = {_week(_AS_OF_SQL)} AND was_below AND week_close > sma_30
)
SELECT * FROM crossings WHERE base_range_pct <= {MAX_RANGE_PCT} AND rs_now > rs_before
"""


def _with_benchmark_flag(daily_prices: DataFrame, benchmark: str) -> DataFrame:
    return daily_prices.withColumn("is_benchmark", col("stock") == benchmark)


def prepare_momentum_screen(
    daily_prices: DataFrame, benchmark: str = BENCHMARK
) -> None:
    """Register the prices as a temp view and declare the ``momentum_screen`` statement over it."""
    _with_benchmark_flag(daily_prices, benchmark).createOrReplaceTempView(_DAYS_VIEW)
    daily_prices.sparkSession.sql(
        "DECLARE OR REPLACE VARIABLE momentum_screen STRING DEFAULT :text",
        {"text": _SCREEN_SQL.format(prices=_DAYS_VIEW)},
    )


def run_sql_screen(
    daily_prices: DataFrame,
    screen_date: str,
    range_weeks: int,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Run the momentum screen SQL on the given prices. ``screen_date`` must be dd/mm/yyyy."""
    parse_screen_date(screen_date)
    validate_range_weeks(range_weeks)
    params = {"screen_date": screen_date, "range_weeks": range_weeks}
    return daily_prices.sparkSession.sql(
        _SCREEN_SQL, params, prices=_with_benchmark_flag(daily_prices, benchmark)
    )
