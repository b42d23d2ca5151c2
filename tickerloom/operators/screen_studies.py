"""Backtests of the weekly screen, and weekly market-wide metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from tickerloom.functions.numbers import gain_pct, pct_diff
from tickerloom.market import BENCHMARK
from tickerloom.operators.bars import bar_window, with_benchmark_close
from tickerloom.operators.financials import get_industry_group_members
from tickerloom.operators.indicators import (
    closes_above,
    weekly_sma,
    count_weeks_above_sma,
)
from tickerloom.operators.numbering import exact_median, with_descending_rank
from tickerloom.operators.prices import exclude_benchmark
from tickerloom.operators.screens import is_near_sma
from tickerloom.schemas import BAR_KEY, WEEK_KEY


def get_screen_transitions(indicators: DataFrame) -> DataFrame:
    """Return the bars where a stock entered, stayed on or left the weekly screen."""
    passes = is_near_sma()
    prev_passed = col("passed")
    transition = (
        when(passes & prev_passed, "stayed")
        .when(passes, "entered")
        .when(prev_passed, "left")
    )
    return (
        indicators.withColumn("passed", lag(passes, 1, False).over(bar_window()))
        .filter(passes | prev_passed)
        .select(
            *BAR_KEY,
            transition.alias("transition"),
            "week_close",
            "pct_diff",
            "weeks_above",
        )
    )


def compare_forward_returns(
    indicators: DataFrame, horizons: Sequence[int] = (4, 13, 26)
) -> DataFrame:
    """Compare the forward returns of bars that passed the weekly screen with those that did not."""
    forward_closes = [
        struct(
            lit(horizon).alias("horizon"),
            lead("week_close", horizon).over(bar_window()).alias("later"),
        )
        for horizon in horizons
    ]
    close = col("week_close")
    forward_close = col("later")
    returns = (
        indicators.withColumn("later_closes", array(*forward_closes))
        .select("*", inline("later_closes"))
        .filter((close > 0) & (forward_close > 0))
        .select(
            "stock",
            "bar_year",
            "horizon",
            is_near_sma().alias("passed"),
            gain_pct(forward_close, close).alias("gain"),
        )
    )
    return exact_median(
        returns,
        ["bar_year", "horizon", "passed"],
        "gain",
        "stock",
        "median_return",
        count("*").alias("n_bars"),
        count_if(col("gain") > 0).alias("n_gains"),
        avg("gain").alias("mean_return"),
    )


def sweep_thresholds(
    bars: DataFrame,
    sma_weeks: Sequence[int] = (10, 30, 40),
    bands_bp: Sequence[int] = (200, 350, 500, 1000),
    min_weeks: Sequence[int] = (3, 6, 9),
) -> DataFrame:
    """Count screen hits and distinct matching stocks for every parameter combination.

    Hits are pre-aggregated per stock within its partition, so only the counts are shuffled.
    """
    param_cols = ["sma_weeks", "band_bp", "min_weeks"]

    def with_thresholds(df: DataFrame) -> DataFrame:
        bands_df = df.withColumn("band_bp", explode(lit(list(bands_bp))))
        return bands_df.withColumn("min_weeks", explode(lit(list(min_weeks))))

    metrics = [
        struct(
            lit(weeks).alias("sma_weeks"),
            pct_diff(col("week_close"), col(f"sma_{weeks}")).alias("pct_diff"),
            count_weeks_above_sma(f"sma_{weeks}").alias("weeks_above"),
        )
        for weeks in sma_weeks
    ]
    hit_counts = (
        bars.withColumns({f"sma_{weeks}": weekly_sma(weeks) for weeks in sma_weeks})
        .withColumn("measures", array(*metrics))
        .select("stock", inline("measures"))
        .transform(with_thresholds)
        .filter(is_near_sma(col("band_bp") / 100, col("min_weeks")))
        .groupBy("stock", *param_cols)
        .count()
        .groupBy(*param_cols)
        .agg(F.sum("count").alias("n_hits"), count("*").alias("n_stocks"))
    )
    sma_periods = bars.sparkSession.tvf.explode(lit(list(sma_weeks))).toDF("sma_weeks")
    return with_thresholds(sma_periods).join(hit_counts, param_cols, "left").fillna(0)


def market_breadth(indicators: DataFrame) -> DataFrame:
    """Compute weekly counts of stocks above their SMA, crossovers, advances and declines."""
    close = col("week_close")
    is_above = closes_above()
    prev_close = col("previous")
    was_above = col("was_above")
    weekly_counts = (
        indicators.filter(close.isNotNull())
        .withColumns(
            {
                "previous": lag(close).over(bar_window()),
                "was_above": lag(is_above).over(bar_window()),
            }
        )
        .groupBy(*WEEK_KEY)
        .agg(
            count("*").alias("n_stocks"),
            count_if(is_above).alias("n_above"),
            count_if(is_above & ~was_above).alias("n_cross_up"),
            count_if(~is_above & was_above).alias("n_cross_down"),
            count_if(close > prev_close).alias("n_advances"),
            count_if(close < prev_close).alias("n_declines"),
        )
    )
    # Only one row per calendar week remains, so an unpartitioned window is safe here.
    ad_line = F.sum(col("n_advances") - col("n_declines")).over(
        Window.orderBy(*WEEK_KEY)
    )
    return weekly_counts.withColumn("advance_decline_line", ad_line)


def _with_growth(bars: DataFrame, weeks: int) -> DataFrame:
    """Add ``growth``, the close divided by that ``weeks`` bars ago. Both must be positive."""
    close = col("week_close")
    lagged_close = col("earlier")
    lagged_df = bars.withColumn("earlier", lag(close, weeks).over(bar_window()))
    growth = try_divide(close, lagged_close)
    return lagged_df.filter((close > 0) & (lagged_close > 0)).withColumn(
        "growth", growth
    )


def rank_relative_strength(
    bars: DataFrame, weeks: int = 26, benchmark: str = BENCHMARK
) -> DataFrame:
    """Rank and rate (1 to 99) all stocks each week by their growth over the last ``weeks`` bars."""
    close = col("week_close")
    benchmark_close = col("benchmark_close")
    benchmark_bars = bars.filter((col("stock") == benchmark) & (close > 0))
    growth_df = (
        with_benchmark_close(exclude_benchmark(bars, benchmark), benchmark_bars)
        .withColumn(
            "index_growth",
            benchmark_close / lag(benchmark_close, weeks).over(bar_window()),
        )
        .transform(_with_growth, weeks)
        .withColumn("growth_vs_index", col("growth") / col("index_growth"))
        .select(*BAR_KEY, "growth", "growth_vs_index")
    )
    ranked_df = with_descending_rank(
        growth_df, "growth", "stock", "strength_rank", WEEK_KEY, "n_ranked"
    )
    rating = expr("cast(99 - 99 * (strength_rank - 1) div n_ranked AS int)")
    return ranked_df.withColumn("strength_rating", rating).drop("n_ranked")


def compute_group_rotation(
    bars: DataFrame, summary: DataFrame, weeks: int = 26, gain_weeks: int = 4
) -> DataFrame:
    """Rank industry groups each week by median growth, with the rank gain over ``gain_weeks``."""
    members = get_industry_group_members(summary).toDF("stock", "group_no")
    growth_df = (
        _with_growth(bars, weeks).select(*BAR_KEY, "growth").join(members, "stock")
    )
    stock_count = count("*").alias("n_stocks")
    medians = exact_median(
        growth_df,
        ["group_no", *WEEK_KEY],
        "growth",
        "stock",
        "median_growth",
        stock_count,
    )
    rank = F.rank().over(Window.partitionBy(*WEEK_KEY).orderBy(desc("median_growth")))
    lagged_rank = lag("week_rank", gain_weeks).over(
        Window.partitionBy("group_no").orderBy(*WEEK_KEY)
    )
    ranked_df = medians.withColumn("week_rank", rank)
    return ranked_df.withColumn("rank_gain", lagged_rank - col("week_rank"))
