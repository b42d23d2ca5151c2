"""Per-stock forecasting models and backtest-based model selection.

The input has the columns ``stock``, ``time`` and ``close``, one row per stock and time. Each
stock's history is bounded by the calendar, so it can safely be collected into one array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode_outer,
    least,
    lit,
    log,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tickerloom.models.arima import FORECAST_FIELDS, fit_arima

WEEKS_PER_QUARTER = 13


def _collect_closes_where(condition: Column) -> Column:
    entry = when(condition & (col("close") > 0), struct("time", "close"))
    return sort_array(collect_list(entry))["close"]


def fit_models(
    closes: DataFrame,
    until: object,
    min_train: int,
    steps: int,
    period: int | None = None,
) -> DataFrame:
    """Fit one model per stock that has enough positive closes up to and including ``until``.

    Later closes are excluded from training. The first ``steps`` of them become ``actual_closes``.
    """
    is_train = col("time") <= until
    histories_df = (
        closes.groupBy("stock")
        .agg(
            _collect_closes_where(is_train).alias("train"),
            F.slice(_collect_closes_where(~is_train), 1, steps).alias("actual_closes"),
        )
        .filter(size("train") >= max(min_train, 2))
    )
    return histories_df.withColumn(
        "fit", fit_arima(col("train"), steps, period)
    ).select(
        "stock",
        size("train").alias("n_train"),
        element_at("train", -1).alias("last_close"),
        lit(1).alias("d"),
        lit(period).cast("int").alias("seasonal_period"),
        "fit.*",
        "actual_closes",
    )


def explode_forecast_steps(models: DataFrame) -> DataFrame:
    """Return one row per model and forecast step, with the actual close where available."""
    steps = posexplode(arrays_zip("actual_closes", *FORECAST_FIELDS)).alias(
        "index", "at"
    )
    return models.select("stock", "n_train", "last_close", steps).select(
        "stock",
        (col("index") + 1).alias("step"),
        "n_train",
        "last_close",
        col("at.actual_closes").alias("actual_close"),
        *[f"at.{field}" for field in FORECAST_FIELDS],
    )


def choose_models(
    closes: DataFrame,
    steps: int = 4,
    min_train: int = 52,
    refit_every: int = 6,
    period: int = WEEKS_PER_QUARTER,
) -> DataFrame:
    """Select the naive baseline, ARIMA or seasonal ARIMA for each stock by backtest error.

    Uses a rolling-origin backtest: both ARIMA models are refitted at regular intervals across the
    full history, using only the closes up to each origin. The metric is the mean absolute log ratio
    of forecast to actual. Ties go to the simpler model, and stocks with too little history for any
    origin get the baseline (``no_forecast``).
    """

    def mean_abs_log_error(forecast: Column) -> Column:
        errors = zip_with(
            forecast, "actual", lambda pred, actual: F.abs(log(pred / actual))
        )
        return aggregate(errors, lit(0.0), lambda acc, x: acc + x) / steps

    train, origin = col("train"), col("origin")
    earliest = max(min_train, 2)
    latest = size("closes") - steps
    origins = when(
        latest >= earliest, sequence(latest, lit(earliest), lit(-refit_every))
    )
    forecasts = {
        "no_forecast": array_repeat(element_at(train, -1), steps),
        "arima": fit_arima(train, steps)["forecast"],
        "sarima": fit_arima(train, steps, period)["forecast"],
    }
    min_error = least(*[f"{model}_error" for model in forecasts])
    best_models = [
        when(col(f"{model}_error") == min_error, model) for model in forecasts
    ]
    return (
        closes.groupBy("stock")
        .agg(_collect_closes_where(lit(True)).alias("closes"))
        .withColumn("origin", explode_outer(origins))
        .select(
            "stock",
            F.slice("closes", 1, origin).alias("train"),
            F.slice("closes", origin + 1, steps).alias("actual"),
        )
        .withColumns(forecasts)
        .groupBy("stock")
        .agg(
            count("actual").alias("n_origins"),
            *[
                avg(mean_abs_log_error(col(model))).alias(f"{model}_error")
                for model in forecasts
            ],
        )
        .withColumn("chosen_model", coalesce(*best_models, lit("no_forecast")))
    )
