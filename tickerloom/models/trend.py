"""Predict the probability that a stock closes above its 30-week moving average a few bars ahead."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    tanh,
    when,
)

from tickerloom.functions.numbers import log_ratio
from tickerloom.operators.bars import bar_window
from tickerloom.operators.indicators import RECENT_WEEKS, SMA_WEEKS
from tickerloom.schemas import BAR_KEY

FEATURES = [
    "distance",
    "projected_distance",
    "average_slope",
    "month_return",
    "share_above",
]

_MIN_MEAN_ABS_RETURN = 0.002


def with_mean_abs_return(indicators: DataFrame) -> DataFrame:
    """Add ``usual_move``, the rolling mean absolute log return over 26 bars (half a year)."""
    close = col("week_close")
    abs_return = F.abs(log_ratio(close, lag(close).over(bar_window())))
    mean_abs_return = avg("usual_move").over(bar_window().rowsBetween(-25, 0))
    return indicators.withColumn("usual_move", abs_return).withColumn(
        "usual_move", greatest(mean_abs_return, lit(_MIN_MEAN_ABS_RETURN))
    )


def scaled_gap(value: Column, base: Column, scale: float) -> Column:
    """Normalise log(value / base) by ``scale`` times ``usual_move`` and map it to [-1, 1].

    This makes low- and high-volatility stocks comparable and limits the influence of bad ticks.
    Returns 0 if the ratio is undefined.
    """
    return coalesce(
        tanh(log_ratio(value, base) / (col("usual_move") * scale)), lit(0.0)
    )


def trend_cases(indicators: DataFrame, horizon: int = 4) -> DataFrame:
    """Build features, ``label`` and ``label_year`` for bars with a full moving average window.

    Features have no look-ahead. The label indicates whether the close ``horizon`` bars later is
    above that bar's moving average, and is null until the outcome is known.
    """
    close = col("week_close")
    sma = col("sma_30")
    window = bar_window()
    # Mean of the closes that will still be in the moving average window at the horizon.
    overlap_mean = avg(close).over(window.rowsBetween(1 - SMA_WEEKS + horizon, 0))
    return (
        with_mean_abs_return(indicators)
        .withColumns(
            {
                "bar_no": row_number().over(window),
                "staying": overlap_mean,
                "earlier_close": lag(close, 4).over(window),
                "earlier_average": lag(sma, 4).over(window),
                "label": lead(close > sma, horizon).over(window).cast("int"),
                "label_year": lead("bar_year", horizon).over(window),
            }
        )
        .filter(col("pct_diff").isNotNull() & (col("bar_no") >= SMA_WEEKS))
        .select(
            *BAR_KEY,
            "label",
            "label_year",
            scaled_gap(close, sma, 6).alias("distance"),
            scaled_gap(close, col("staying"), 6).alias("projected_distance"),
            scaled_gap(sma, col("earlier_average"), 2).alias("average_slope"),
            scaled_gap(close, col("earlier_close"), 4).alias("month_return"),
            (col("weeks_above") / RECENT_WEEKS).alias("share_above"),
        )
    )


def fit_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression to labelled samples."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.005, tol=1e-4, family="binomial"),
    ]
    return Pipeline(stages=stages).fit(train_df)


def with_probability(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predict each sample's probability, or 0.5 if there is no model due to a lack of history."""
    if model is None:
        return df.select(*BAR_KEY, "label", lit(0.5).alias("probability"))
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(df).select(*BAR_KEY, "label", probability)


def evaluate_classifier(predictions_df: DataFrame) -> DataFrame:
    """Return a single row of evaluation metrics computed over the labelled samples."""
    labelled_df = predictions_df.dropna(subset="label")
    label = col("label")
    probability = col("probability")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled_df
    )
    return labelled_df.agg(
        count("*").alias("n_cases"),
        avg(label).alias("share_above"),
        when(F.min(label) < F.max(label), auc).alias("area_under_roc"),
        avg(((probability > 0.5) == (label == 1)).cast("int")).alias("accuracy"),
        avg((probability - label) ** 2).alias("brier_score"),
    )
