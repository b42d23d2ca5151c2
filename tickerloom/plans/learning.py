"""Jobs that train forecasting and other ML models and persist the results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.functions.calendar import week_code
from tickerloom.models import forecasting, master_score, stages, styles, trend
from tickerloom.models.store import save_and_reload
from tickerloom.operators.bars import weekly_bars
from tickerloom.operators.indicators import with_indicators
from tickerloom.operators.prices import exclude_benchmark
from tickerloom.sources.scratch import materialize, new_scratch_path
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import read_deduplicated, read_current_prices


def _read_weekly_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_bars(read_current_prices(spark, data_dir)).select(
        "stock", week_code().alias("time"), col("week_close").alias("close")
    )


def arima_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: date = date(2024, 5, 17),
    steps: int = 10,
    min_days: int = 120,
) -> DataFrame:
    """Forecast daily closes with one ARIMA model per stock, saved to ``arima_models``."""
    output_dir = output_dir or new_scratch_path(spark, "arima_forecast")
    closes_df = read_current_prices(spark, data_dir).select(
        "stock", col("trade_date").alias("time"), col("close_price").alias("close")
    )
    models_df = forecasting.fit_models(closes_df, until, min_days, steps)
    return forecasting.explode_forecast_steps(
        Table(spark, f"{output_dir}/arima_models").replace(models_df)
    )


def sarima_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until_week: int = 2024_18,
    steps: int = 4,
    min_bars: int = 78,
) -> DataFrame:
    """Forecast each stock's weekly closes using SARIMA with quarterly seasonality.

    The models are saved to ``sarima_models``.
    """
    output_dir = output_dir or new_scratch_path(spark, "sarima_forecast")
    models_df = forecasting.fit_models(
        _read_weekly_closes(spark, data_dir),
        until_week,
        min_bars,
        steps,
        forecasting.WEEKS_PER_QUARTER,
    )
    return forecasting.explode_forecast_steps(
        Table(spark, f"{output_dir}/sarima_models").replace(models_df)
    )


def forecast_model_choice(
    spark: SparkSession,
    data_dir: str,
    steps: int = 4,
    min_bars: int = 52,
    refit_every: int = 6,
) -> DataFrame:
    """Select a naive baseline, ARIMA or SARIMA for each stock by backtesting on weekly closes."""
    return forecasting.choose_models(
        _read_weekly_closes(spark, data_dir), steps, min_bars, refit_every
    )


def trend_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_year: int = 2024,
) -> DataFrame:
    """Predict the probability that a stock closes above its 30-week SMA four bars later.

    The model is trained only on labels known before ``test_year`` and scores bars from that year
    onward. It is saved to ``trend_model``, and its test metrics to ``trend_quality``.
    """
    output_dir = output_dir or new_scratch_path(spark, "trend_classifier")
    indicators_df = with_indicators(
        weekly_bars(exclude_benchmark(read_current_prices(spark, data_dir)))
    )
    samples_df = materialize(trend.trend_cases(indicators_df), "trend-cases")
    train_df = samples_df.filter(
        col("label").isNotNull() & (col("label_year") < test_year)
    )
    model = None
    if not train_df.isEmpty():
        model = save_and_reload(
            trend.fit_classifier(train_df), f"{output_dir}/trend_model"
        )
    predictions_df = trend.with_probability(
        samples_df.filter(col("bar_year") >= test_year), model
    )
    Table(spark, f"{output_dir}/trend_quality").replace(
        trend.evaluate_classifier(predictions_df)
    )
    return predictions_df


def master_score_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the site's master score from the other ratings, including where it is missing.

    The model is saved to ``score_model``, and its error metrics to ``score_errors``.
    """
    output_dir = output_dir or new_scratch_path(spark, "master_score_model")
    summary_df = read_deduplicated(spark, data_dir, "stock_summary")
    samples_df = materialize(master_score.score_cases(summary_df), "score-cases")
    train_df = samples_df.filter(col("data_split") == "train")
    model = None
    if not train_df.isEmpty():
        model = save_and_reload(
            master_score.fit_score_model(train_df), f"{output_dir}/score_model"
        )
    predictions_df = master_score.with_predicted_score(samples_df, model)
    Table(spark, f"{output_dir}/score_errors").replace(
        master_score.score_errors(predictions_df)
    )
    return predictions_df


def stock_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = 5,
) -> DataFrame:
    """Cluster stocks by style, and save the centroids and cluster sizes to ``cluster_centres``."""
    output_dir = output_dir or new_scratch_path(spark, "stock_clusters")
    features_df = styles.style_features(
        exclude_benchmark(read_current_prices(spark, data_dir))
    )
    clustered_df = styles.with_cluster(
        materialize(features_df, "style-features"), n_clusters
    )
    Table(spark, f"{output_dir}/cluster_centres").replace(
        styles.cluster_centres(clustered_df)
    )
    return clustered_df


def trend_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label every weekly bar as basing, advancing, topping or declining.

    Summary statistics for each learned stage are saved to ``stage_profiles``.
    """
    output_dir = output_dir or new_scratch_path(spark, "trend_stages")
    features_df = stages.stage_features(
        with_indicators(weekly_bars(read_current_prices(spark, data_dir)))
    )
    labelled_df = stages.with_stage(materialize(features_df, "stage-features"))
    Table(spark, f"{output_dir}/stage_profiles").replace(
        stages.stage_profiles(labelled_df)
    )
    return labelled_df
