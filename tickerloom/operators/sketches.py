"""Approximate market-wide statistics from mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)
from pyspark.sql.types import BinaryType

from tickerloom.functions.calendar import explode_periods
from tickerloom.operators.prices import drop_null_dates
from tickerloom.schemas import DATE, LONG, schema

PERCENTILES = (1, 25, 50, 75, 99)
TRADED_SKETCH_SCHEMA = schema(month=DATE, n_rows=LONG, stocks=BinaryType())

# 2 ** 14 registers take 16 KB and give a standard error of 0.8%.
_LOG2_REGISTERS = 14


def return_quantiles(returns: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate return percentiles per month, with a relative rank error up to ``rank_error``."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    estimates = percentile_approx("day_return", fractions, round(1 / rank_error))
    return returns.groupBy(trunc("trade_date", "month").alias("month_start")).agg(
        count("*").alias("n_returns"),
        *[
            estimates[i].alias(f"p{percentile:02d}")
            for i, percentile in enumerate(PERCENTILES)
        ],
    )


def traded_sketches(prices: DataFrame) -> DataFrame:
    """Build a monthly row count and HyperLogLog sketch of stocks from rows with positive volume."""
    return (
        drop_null_dates(prices)
        .filter(col("volume") > 0)
        .groupBy(trunc("trade_date", "month").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("stock", _LOG2_REGISTERS).alias("stocks"),
        )
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches from multiple loads into one per month."""
    return sketches.groupBy("month").agg(
        F.sum("n_rows").alias("n_rows"), hll_union_agg("stocks").alias("stocks")
    )


def estimate_traded_stocks(sketches: DataFrame) -> DataFrame:
    """Roll monthly sketches up to row counts and estimated distinct stocks per month and year."""
    return (
        sketches.select("*", explode_periods(col("month"), "month", "year"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("stocks")).alias("n_stocks"),
        )
    )
