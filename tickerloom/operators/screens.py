"""Stock screens based on price trend, alone or combined with fundamentals."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lead,
    lit,
    max_by,
    row_number,
    when,
)

from tickerloom.functions.calendar import is_in_week
from tickerloom.functions.numbers import cents, range_pct, round_report
from tickerloom.operators import financials
from tickerloom.operators.bars import bar_window, weekly_bars
from tickerloom.operators.dedup import last_per_key
from tickerloom.operators.indicators import with_indicators
from tickerloom.operators.prices import filter_as_of, exclude_benchmark
from tickerloom.schemas import BAR_KEY, BAR_PRICE_COLUMNS, STOCK_KEY, WEEK_KEY

BAND_PCT = 3.5
MIN_WEEKS = 6
HIT_COLUMNS = [*BAR_KEY, "week_close", "sma_30", "pct_diff", "weeks_above"]


def is_near_sma(
    band_pct: float | Column = BAND_PCT, min_weeks: int | Column = MIN_WEEKS
) -> Column:
    """Check that a bar closed within ``band_pct`` of its SMA, with enough weeks above the SMA."""
    condition = (F.abs("pct_diff") <= band_pct) & (col("weeks_above") >= min_weeks)
    return coalesce(condition, lit(False))


def get_screen_hits(
    daily_prices: DataFrame,
    as_of: date,
    band_pct: float = BAND_PCT,
    min_weeks: int = MIN_WEEKS,
) -> DataFrame:
    """Return the bars in the week of ``as_of`` that pass ``is_near_sma``, as of that date.

    There is no lower bound on the date: the result depends on 42 bars, which can span any length
    of time because of trading halts.
    """
    indicators = with_indicators(weekly_bars(filter_as_of(daily_prices, as_of)))
    return indicators.filter(
        is_in_week(as_of) & is_near_sma(band_pct, min_weeks)
    ).select(HIT_COLUMNS)


def weekly_screen(
    daily_prices: DataFrame,
    as_of: date,
    band_pct: float = BAND_PCT,
    min_weeks: int = MIN_WEEKS,
) -> DataFrame:
    """Report ``get_screen_hits`` results with full bars and rounded percentages, sorted by stock.

    Opens, highs and lows are read only for the screened week, which halves the historical data
    that is shuffled.
    """
    recent_prices = daily_prices.filter(
        col("trade_date").between(as_of - timedelta(days=6), as_of)
    )
    bars = (
        weekly_bars(recent_prices)
        .filter(is_in_week(as_of))
        .drop(*WEEK_KEY, "week_close")
    )
    bar_range = range_pct(col("week_high"), col("week_low"))
    report = (
        get_screen_hits(daily_prices, as_of, band_pct, min_weeks)
        .join(bars, "stock")
        .select(
            col("stock").alias("stockname"),
            col("bar_year").alias("currentyear"),
            col("bar_week").alias("currentweek_of_year"),
            col("weeks_above").alias("consecutive_weeks_above_sma"),
            *BAR_PRICE_COLUMNS,
            col("sma_30").alias("week_30_sma"),
            round_report(col("pct_diff")).alias("week_30_pct_diff"),
            round_report(bar_range).alias("weekly_atr_pct_range"),
        )
    )
    # A global sort samples its input first. Shuffle the few hits to avoid running the screen twice.
    return report.hint("rebalance").orderBy("stockname")


def watch_list(bars: DataFrame) -> DataFrame:
    """Return the stocks whose latest bar passes ``is_near_sma``, regardless of the bar's age."""
    is_latest = lead("bar_year").over(bar_window()).isNull()
    latest_bars = (
        with_indicators(bars).withColumn("is_latest", is_latest).filter("is_latest")
    )
    return latest_bars.filter(is_near_sma()).select(HIT_COLUMNS)


def with_fundamentals(
    hits: DataFrame, summary: DataFrame, earnings: DataFrame, ownership: DataFrame
) -> DataFrame:
    """Left-join screen hits to their ratings, latest earnings and latest ownership."""
    lookups = [
        summary.select("stock_name", "master_score", "eps_rating"),
        financials.get_latest_quarter(
            earnings, "earnings_quarter", "eps", "eps_pct_chg"
        ),
        financials.get_latest_quarter(
            ownership, "ownership_quarter", "mutual_funds", "promoters"
        ),
    ]
    report = hits.select("stock", "week_close")
    for lookup in lookups:
        report = report.join(
            lookup.withColumnRenamed("stock_name", "stock"), "stock", "left"
        )
    return report


def apply_trend_template(
    daily_prices: DataFrame,
    as_of: date,
    min_pct_of_low: int = 130,
    min_pct_of_high: int = 75,
) -> DataFrame:
    """Return the stocks in an established uptrend on ``as_of``, based on adjusted closes.

    Requires price > 50-day > 150-day > 200-day moving average, a 200-day average that has risen
    over 21 days, and a price well above its 252-day low and near its high. Only one date is
    screened, so the averages are plain aggregates rather than sliding windows.
    """
    age = col("age")

    def moving_average(length: int, offset: int = 0) -> Column:
        return avg(when(age.between(offset, offset + length - 1), col("cents")))

    recency_window = Window.partitionBy("stock").orderBy(desc("trade_date"))
    levels = {
        "price": moving_average(1),
        "ma_50": moving_average(50),
        "ma_150": moving_average(150),
        "ma_200": moving_average(200),
        "low_252": F.min("cents"),
        "high_252": F.max("cents"),
    }
    price, ma_50, ma_150, ma_200, low, high = levels.values()
    is_uptrend = (
        (count("*") == 252)
        & (F.max("trade_date") == as_of)
        & (price > ma_50)
        & (ma_50 > ma_150)
        & (ma_150 > ma_200)
        & (ma_200 > moving_average(200, offset=21))
        & (price * 100 >= low * min_pct_of_low)
        & (price * 100 >= high * min_pct_of_high)
    )
    return (
        exclude_benchmark(filter_as_of(daily_prices, as_of))
        .filter(col("adj_close") > 0)
        .withColumn("cents", cents(col("adj_close")))
        .withColumn("age", row_number().over(recency_window) - 1)
        .filter(age < 252)
        .groupBy("stock")
        .agg(
            *[(level / 100).alias(name) for name, level in levels.items()],
            is_uptrend.alias("passes"),
        )
        .filter("passes")
        .drop("passes")
    )


def growth_screen(
    daily_prices: DataFrame,
    summary: DataFrame,
    earnings: DataFrame,
    ownership: DataFrame,
    as_of: date,
    min_growth_pct: int = 25,
    min_rating: int = 80,
    min_pct_of_high: int = 85,
) -> DataFrame:
    """Return highly rated growth stocks near their yearly high with rising institutional ownership.

    Growth and ownership changes come from each stock's latest quarter. Thresholds are compared
    against exact decimals.
    """

    def meets_min_growth(metric: str, growth_col: str) -> Column:
        current = col(f"exact_{metric}")
        previous = col(f"earlier_{metric}")
        exact_check = (previous != 0) & (
            (current - previous) * 100 >= F.abs(previous) * min_growth_pct
        )
        return coalesce(exact_check, col(growth_col) >= min_growth_pct)

    high_growth = (
        last_per_key(
            financials.compute_earnings_metrics(earnings), STOCK_KEY, "quarter_no"
        )
        .filter(
            meets_min_growth("eps", "eps_growth_pct")
            & meets_min_growth("sales_in_cr", "sales_growth_pct")
        )
        .select("stock_name", "eps_growth_pct", "sales_growth_pct")
    )
    institutional_buying = (
        last_per_key(financials.ownership_shifts(ownership), STOCK_KEY, "quarter_end")
        .filter(col("institutional_change") > 0)
        .select("stock_name", "institutional_change")
    )
    highly_rated = summary.select("stock_name", "eps_rating", "price_strength").filter(
        (col("eps_rating") >= min_rating) & (col("price_strength") >= min_rating)
    )
    near_high = (
        daily_prices.filter(
            col("trade_date").between(as_of - timedelta(days=365), as_of)
        )
        .filter(col("adj_close") > 0)
        .groupBy(col("stock").alias("stock_name"))
        .agg(
            max_by("adj_close", "trade_date").alias("price"),
            F.max("adj_close").alias("high"),
        )
        .filter(cents(col("price")) * 100 >= cents(col("high")) * min_pct_of_high)
    )
    return (
        high_growth.join(institutional_buying, STOCK_KEY)
        .join(highly_rated, STOCK_KEY)
        .join(near_high, STOCK_KEY)
        .withColumnsRenamed({"stock_name": "stock", "high": "year_high"})
    )
