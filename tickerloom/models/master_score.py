"""Predict the ratings site's overall score from a stock's other ratings."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
    when,
)

from tickerloom.operators.numbering import with_row_number

# Buyer demand grades, from worst to best.
DEMAND_GRADES = [
    "E",
    "D-",
    "D",
    "D+",
    "C-",
    "C",
    "C+",
    "B-",
    "B",
    "B+",
    "A-",
    "A",
    "A+",
]

# Maximum value of each rating used by the model. All scales start at 1.
RATING_SCALES = {
    "eps_rating": 99,
    "price_strength": 99,
    "earnings_stability": 99,
    "group_rank_out_of_197": 197,
    "buyers_demand": len(DEMAND_GRADES),
}
FEATURES = [
    f"{rating}_{suffix}" for rating in RATING_SCALES for suffix in ("level", "missing")
]


def score_cases(summary: DataFrame, test_every: int = 5) -> DataFrame:
    """Return each stock's features, its score (if any) and its ``data_split``.

    Every ``test_every``-th scored stock by name is held out. Missing ratings get an indicator
    feature instead of being imputed, so their effect is learned from the training rows only.
    """
    features = {}
    for rating, max_value in RATING_SCALES.items():
        level = when(col(rating).between(1, max_value), col(rating) / max_value)
        features[f"{rating}_level"] = coalesce(level - 0.5, lit(0.0))
        features[f"{rating}_missing"] = level.isNull().cast("double")
    score = when(col("master_score") > 0, col("master_score"))
    samples_df = (
        summary.withColumn(
            "buyers_demand", array_position(lit(DEMAND_GRADES), col("buyers_demand"))
        )
        .withColumns(
            {**features, "master_score": score, "is_scored": score.isNotNull()}
        )
        .select("stock_name", "master_score", "is_scored", *FEATURES)
    )
    split = (
        when(~col("is_scored"), "unscored")
        .when(col("number") % test_every == 0, "test")
        .otherwise("train")
    )
    numbered_df = with_row_number(samples_df, ["stock_name"], "number", ["is_scored"])
    return numbered_df.select(
        "stock_name", split.alias("data_split"), "master_score", *FEATURES
    )


def fit_score_model(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression on ``master_score`` in a single pass over the labelled samples."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(labelCol="master_score", regParam=0.1, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(train_df)


def with_predicted_score(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predict scores clipped to [1, 99], or 50 if there is no model due to a lack of labels."""
    predictions_df = (
        model.transform(df) if model else df.withColumn("prediction", lit(50.0))
    )
    clipped_score = least(greatest("prediction", lit(1.0)), lit(99.0))
    return predictions_df.select(
        "stock_name",
        "data_split",
        "master_score",
        clipped_score.alias("predicted_score"),
    )


def score_errors(predictions_df: DataFrame) -> DataFrame:
    """Compute error metrics for the train and test splits."""
    error = col("predicted_score") - col("master_score")
    return (
        predictions_df.dropna(subset="master_score")
        .groupBy("data_split")
        .agg(
            count("*").alias("n_stocks"),
            avg(F.abs(error)).alias("mean_absolute_error"),
            sqrt(avg(error**2)).alias("root_mean_squared_error"),
            stddev_pop("master_score").alias("score_deviation"),
        )
    )
