"""Jobs on daily prices: period bars, volume, risk, and market-wide statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from tickerloom.functions.calendar import month_code
from tickerloom.operators import (
    bars,
    correlation,
    indicators,
    prices,
    screens,
    sketches,
)
from tickerloom.sources.inputs import WATERMARK_LABEL_PREFIX, last_arrival
from tickerloom.sources.scratch import new_scratch_path
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import (
    FUNDAMENTALS,
    open_table,
    read_price_keys_since,
    read_deduplicated,
    read_current_prices,
    read_stored,
)

SCREEN_DATE = date(2024, 6, 7)


def distinct_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical quotes, keeping all conflicting versions for the same day."""
    return prices.distinct_daily(read_stored(spark, data_dir, "daily_prices"))


def adjusted_period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll prices up to months, quarters and years, adjusted for splits and dividends."""
    return bars.adjusted_period_bars(read_current_prices(spark, data_dir))


def up_down_volume_ratio(
    spark: SparkSession, data_dir: str, span: int = 50
) -> DataFrame:
    """Compute the ratio of up-day to down-day volume for every stock and day."""
    return indicators.compute_up_down_volume(read_current_prices(spark, data_dir), span)


def alpha_beta(spark: SparkSession, data_dir: str, min_returns: int = 60) -> DataFrame:
    """Estimate each stock's alpha and beta against the index."""
    return correlation.alpha_beta(
        read_current_prices(spark, data_dir), min_returns=min_returns
    )


def trend_template_screen(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SCREEN_DATE,
    min_pct_of_low: int = 130,
    min_pct_of_high: int = 75,
) -> DataFrame:
    """Screen for established uptrends using daily moving averages and the 52-week range."""
    daily_prices = read_current_prices(spark, data_dir)
    return screens.apply_trend_template(
        daily_prices, as_of, min_pct_of_low, min_pct_of_high
    )


def growth_screen(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SCREEN_DATE,
    min_growth_pct: int = 25,
    min_rating: int = 80,
    min_pct_of_high: int = 85,
) -> DataFrame:
    """Screen for stocks with strong earnings, sales, ratings, institutional buying and price."""
    return screens.growth_screen(
        read_current_prices(spark, data_dir),
        *(
            read_deduplicated(spark, data_dir, table_name)
            for table_name in FUNDAMENTALS
        ),
        as_of,
        min_growth_pct,
        min_rating,
        min_pct_of_high,
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide quantiles of daily returns for each month."""
    daily_prices = prices.exclude_benchmark(read_current_prices(spark, data_dir))
    return sketches.return_quantiles(prices.compute_daily_returns(daily_prices))


def approx_traded_stocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct stocks traded in each month and year from stored monthly sketches.

    Later runs are incremental: they read only the price rows past the watermark and merge them into
    ``traded_sketches``. When prices come from a warehouse table, a load can also update existing
    rows, so the sketches for the affected months are rebuilt.
    """
    output_dir = output_dir or new_scratch_path(spark, "approx_traded_stocks")
    table = Table(spark, f"{output_dir}/traded_sketches", sketches.TRADED_SKETCH_SCHEMA)
    watermark = last_arrival(table)
    changed_keys, latest_seq = read_price_keys_since(spark, data_dir, watermark)
    if latest_seq not in (None, watermark):
        existing_sketches = table.read()
        daily_prices = read_stored(spark, data_dir, "daily_prices")
        if changed_keys is None:
            existing_sketches = existing_sketches.limit(0)
        elif open_table(spark, data_dir, "daily_prices").exists():
            changed_months = changed_keys.agg(
                collect_set(month_code(col("trade_date")))
            ).first()[0]
            existing_sketches = existing_sketches.filter(
                ~month_code(col("month")).isin(changed_months)
            )
            daily_prices = read_stored(spark, data_dir, "daily_prices", changed_months)
        else:
            daily_prices = daily_prices.filter(col("seq") > watermark)
        new_sketches = sketches.traded_sketches(prices.exclude_benchmark(daily_prices))
        merged = sketches.merge_sketches(existing_sketches.unionByName(new_sketches))
        table.replace(merged, f"{WATERMARK_LABEL_PREFIX}{latest_seq}")
    return sketches.estimate_traded_stocks(table.read())
