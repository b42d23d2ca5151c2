"""Classify bars into the four stages of a price cycle using market-wide regime clustering.

Each bar has two features: the long trend (the slope of the 30-week moving average) and the short
trend (the last month's mean close relative to the last quarter's). k-means finds four regimes, and
each is labelled with the stage whose trend directions best match its centre. Bars missing either
trend, such as a stock's first four, are excluded from training. They have ``has_trend`` set to
false and default to the first stage of the cycle.
"""

from itertools import permutations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, first, get, lead, lit, when

from tickerloom.functions.numbers import log_ratio
from tickerloom.models.trend import scaled_gap, with_mean_abs_return
from tickerloom.operators.bars import bar_window
from tickerloom.schemas import BAR_KEY

FEATURES = ["long_trend", "short_trend"]

# Signs of the (long, short) trends for each stage, in cycle order.
STAGES = {
    "basing": (-1, 1),
    "advancing": (1, 1),
    "topping": (1, -1),
    "declining": (-1, -1),
}
DEFAULT_STAGE = "basing"


def stage_features(indicators: DataFrame) -> DataFrame:
    """Compute each bar's long and short trend, scaled to [-1, 1], without look-ahead."""
    sma = col("sma_30")

    def rolling_mean_close(n_bars: int) -> Column:
        return avg("week_close").over(bar_window().rowsBetween(1 - n_bars, 0))

    lagged_sma = first(sma, ignorenulls=True).over(bar_window().rowsBetween(-8, 0))
    n_older_closes = count("week_close").over(bar_window().rowsBetween(-12, -4))
    slope_sum = log_ratio(sma, col("earlier")) + log_ratio(col("month"), col("quarter"))
    return (
        with_mean_abs_return(indicators)
        .withColumns(
            {
                "earlier": lagged_sma,
                "month": rolling_mean_close(4),
                "quarter": rolling_mean_close(13),
            }
        )
        .select(
            *BAR_KEY,
            "week_close",
            "sma_30",
            scaled_gap(sma, col("earlier"), 2).alias("long_trend"),
            scaled_gap(col("month"), col("quarter"), 2).alias("short_trend"),
            ((n_older_closes > 0) & slope_sum.isNotNull()).alias("has_trend"),
        )
    )


def label_regimes(centres: list[np.ndarray]) -> tuple[str, ...]:
    """Assign a distinct stage to each centre, maximising total alignment with the trend signs."""

    def score_assignment(names: tuple[str, ...]) -> float:
        return sum(np.dot(centre, STAGES[name]) for centre, name in zip(centres, names))

    return max(permutations(STAGES, len(centres)), key=score_assignment)


def with_stage(features: DataFrame, seed: int = 7) -> DataFrame:
    """Fit k-means on bars with trends and label every bar. Scans ``features`` multiple times."""
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        features
    )
    train_df = assembled_df.filter("has_trend")
    if train_df.isEmpty():
        return features.withColumn("stage", lit(DEFAULT_STAGE))
    model = KMeans(k=len(STAGES), seed=seed, maxIter=40, tol=5e-3).fit(train_df)
    regime = get(lit(list(label_regimes(model.clusterCenters()))), "prediction")
    stage = when(col("has_trend"), regime).otherwise(DEFAULT_STAGE)
    return model.transform(assembled_df).select(*features.columns, stage.alias("stage"))


def stage_profiles(stages_df: DataFrame) -> DataFrame:
    """Return each stage's centre, bar count and probability of persisting to the next bar."""
    is_same_stage = (lead("stage").over(bar_window()) == col("stage")).cast("int")
    return (
        stages_df.withColumn("stays", is_same_stage)
        .filter("has_trend")
        .groupBy("stage")
        .agg(
            count("*").alias("n_bars"),
            *[avg(name).alias(name) for name in FEATURES],
            avg("stays").alias("persistence"),
        )
    )
