"""Check that models recover known parameters from synthetic series and generalize to unseen data."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from tests.compare import assert_tables_equal, rows_of, run_sql
from tests.odd_market import day, write_tables
from tickerloom.models import forecasting, trend
from tickerloom.operators.bars import weekly_bars
from tickerloom.operators.indicators import with_indicators
from tickerloom.operators.prices import filter_as_of
from tickerloom.plans import daily_sql, learning, weekly_sql
from tickerloom.schemas import WEEK_KEY
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import read_current_prices


def simulate_closes(
    length: int, seed: int, ar: dict[int, float], ma: float = 0.0
) -> np.ndarray:
    """Simulate closes whose log returns have the given per-lag AR coefficients and MA(1) term."""
    shocks = np.random.default_rng(seed).normal(0, 0.01, length)
    returns = np.zeros(length)
    for time in range(length):
        ar_term = sum(
            weight * returns[time - lag] for lag, weight in ar.items() if lag <= time
        )
        returns[time] = ar_term + shocks[time] + ma * shocks[time - 1]
    return 100 * np.exp(returns.cumsum())


@pytest.fixture
def closes_of(spark):
    def make_closes_df(**series):
        rows = [
            (stock, time, float(close))
            for stock, closes in series.items()
            for time, close in enumerate(closes)
        ]
        return spark.createDataFrame(rows, "stock string, time int, close double")

    return make_closes_df


def test_fit_recovers_known_coefficients_despite_outlier(closes_of):
    closes_with_outlier = simulate_closes(3000, 1, {1: 0.5, 2: -0.3})
    closes_with_outlier[1000] *= 10
    closes_df = closes_of(
        AR=closes_with_outlier,
        MA=simulate_closes(2500, 2, {}, ma=0.6),
        SEASONAL=simulate_closes(2000, 3, {1: 0.4, 13: 0.5, 14: -0.2}),
        FLAT=[7.0] * 50,
    )
    fitted_df = forecasting.fit_models(
        closes_df, until=3000, min_train=50, steps=2, period=13
    )
    models = {model.stock: model for model in fitted_df.collect()}
    assert (models["AR"].ar_1, models["AR"].ar_2) == pytest.approx(
        (0.5, -0.3), abs=0.06
    )
    assert models["AR"].sigma == pytest.approx(0.01, rel=0.1)
    assert models["MA"].ma_1 == pytest.approx(0.6, abs=0.08)
    seasonal = models["SEASONAL"]
    assert seasonal.ar_1 + seasonal.ma_1 == pytest.approx(0.4, abs=0.06)
    assert seasonal.seasonal_ar == pytest.approx(0.5, abs=0.06)
    flat = models["FLAT"]
    assert (
        flat.fit_status == "failed"
        and flat.lower_95 == flat.forecast == flat.upper_95 == [7, 7]
    )


def test_prediction_intervals_cover_95_percent_of_known_process(closes_of):
    closes_df = closes_of(
        **{
            f"S{seed}": simulate_closes(205, seed, {1: 0.5}, ma=0.3)
            for seed in range(200)
        }
    )
    steps = forecasting.explode_forecast_steps(
        forecasting.fit_models(closes_df, 199, 200, 5)
    ).toPandas()
    assert (
        0.9 < steps.actual_close.between(steps.lower_95, steps.upper_95).mean() < 0.99
    )


def test_forecast_ignores_closes_after_training_cutoff(closes_of):
    history = simulate_closes(200, 4, {1: 0.3})
    closes_df = closes_of(A=history, B=[*history, -1.0, 5.0, 6.0])
    steps_df = forecasting.explode_forecast_steps(
        forecasting.fit_models(closes_df, 199, 100, 3)
    )
    a_df, b_df = (steps_df.where(col("stock") == stock).drop("stock") for stock in "AB")
    assert_tables_equal(a_df.drop("actual_close"), b_df.drop("actual_close"))
    assert rows_of(b_df, "step", "actual_close") == [(1, 5.0), (2, 6.0), (3, None)]


def test_backtest_selects_data_generating_model(closes_of):
    closes_df = closes_of(
        FLAT=[7.0] * 80,
        SEASONAL=simulate_closes(400, 5, {13: 0.8}),
        TRENDING=simulate_closes(400, 6, {1: 0.9}),
        YOUNG=[7.0] * 10,
    )
    flat, seasonal, trending, short = (
        forecasting.choose_models(closes_df).orderBy("stock").collect()
    )
    assert (flat.chosen_model, flat.n_origins) == ("no_forecast", 5)
    assert seasonal.chosen_model == "sarima"
    assert trending.arima_error < 0.8 * trending.no_forecast_error
    assert (short.chosen_model, short.n_origins, short.arima_error) == (
        "no_forecast",
        0,
        None,
    )


DAILY_CLOSES_SQL = f"""
SELECT stock, close_price AS close, trade_date AS time FROM ({weekly_sql.DEDUPED_PRICES})
WHERE trade_date <= DATE '2024-05-17'
"""
WEEKLY_CLOSES_SQL = f"""
SELECT stock, week_close AS close, bar_year * 100 + bar_week AS time FROM ({weekly_sql.WEEKLY_BARS})
WHERE time <= 202418
"""


@pytest.mark.parametrize(
    ("job", "training", "min_train", "tolerance"),
    [
        pytest.param(learning.arima_forecast, DAILY_CLOSES_SQL, 120, 1.15, id="daily"),
        pytest.param(learning.sarima_forecast, WEEKLY_CLOSES_SQL, 78, 1.3, id="weekly"),
    ],
)
def test_forecasts_generalize_to_holdout_closes(
    spark, data_dir, job, training, min_train, tolerance
):
    forecasts_df = job(spark, data_dir)
    training_stats_sql = f"""
    SELECT stock, count(*)::INT AS n_train, arg_max(close, time) AS last_close
    FROM ({training}) WHERE close > 0 GROUP BY stock HAVING n_train >= {min_train}
    """
    first_steps_df = forecasts_df.where("step = 1").select(
        "stock", "n_train", "last_close"
    )
    assert_tables_equal(first_steps_df, run_sql(data_dir, training_stats_sql))
    steps = forecasts_df.toPandas().dropna(subset="actual_close")
    assert steps.forecast.between(steps.lower_95, steps.upper_95).all()
    assert steps.actual_close.between(steps.lower_95, steps.upper_95).mean() > 0.85
    assert (steps.upper_95 - steps.lower_95 < steps.last_close).mean() > 0.9
    assert (steps.forecast != steps.last_close).mean() > 0.9
    median_errors = (
        steps[["forecast", "last_close"]]
        .div(steps.actual_close, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert median_errors.forecast <= tolerance * median_errors.last_close


def test_trend_classifier_ranks_holdout_bars(spark, data_dir, output_dir):
    scored_df = learning.trend_classifier(spark, data_dir, output_dir)
    labels_sql = f"""
    SELECT stock, bar_year, bar_week, (lead(week_close > sma_30, 4) OVER history)::INT AS label
    FROM ({weekly_sql.INDICATORS}) WHERE stock <> 'NIFTY_50'
    WINDOW history AS ({weekly_sql.BAR_WINDOW})
    QUALIFY row_number() OVER history >= 30 AND pct_diff IS NOT NULL AND bar_year >= 2024
    """
    assert_tables_equal(scored_df.drop("probability"), run_sql(data_dir, labels_sql))
    probs = scored_df.toPandas().groupby("label").probability
    auc = np.greater.outer(
        probs.get_group(1).to_numpy(), probs.get_group(0).to_numpy()
    ).mean()
    metrics = Table(spark, f"{output_dir}/trend_quality").read().first()
    assert auc > 0.8 and metrics.area_under_roc == pytest.approx(auc, abs=0.01)
    (model_path,) = Path(output_dir, "trend_model").iterdir()
    assert PipelineModel.load(str(model_path)).stages[-1].numFeatures == len(
        trend.FEATURES
    )


def test_trend_features_have_no_lookahead_bias(spark, odd_dir):
    def build_features(df):
        examples_df = trend.trend_cases(with_indicators(weekly_bars(df)))
        return examples_df.where("bar_year = 2023").drop("label", "label_year")

    prices_df = read_current_prices(spark, odd_dir)
    assert_tables_equal(
        build_features(filter_as_of(prices_df, date(2023, 12, 31))),
        build_features(prices_df),
    )


def test_score_model_halves_mae_of_mean_baseline(spark, data_dir, output_dir):
    stocks = learning.master_score_model(spark, data_dir, output_dir).toPandas()
    assert stocks.predicted_score.between(1, 99).all()
    assert (stocks.master_score.isna() == (stocks.data_split == "unscored")).all()
    test, train = (stocks[stocks.data_split == split] for split in ("test", "train"))
    assert sorted(test.stock_name) == sorted(stocks.dropna().stock_name)[4::5]
    mae = (test.predicted_score - test.master_score).abs().mean()
    assert mae <= (train.master_score.mean() - test.master_score).abs().mean() / 2
    errors_df = Table(spark, f"{output_dir}/score_errors").read()
    test_metrics = errors_df.where("data_split = 'test'").first()
    assert test_metrics.mean_absolute_error == pytest.approx(mae)


def test_stock_clusters_are_compact(spark, data_dir, output_dir):
    clustered_df = learning.stock_clusters(spark, data_dir, output_dir)
    features_sql = f"""
    FROM (SELECT stock, avg(day_return) AS mean_return, stddev_pop(day_return) AS volatility
          FROM ({daily_sql.RETURNS}) WHERE stock <> 'NIFTY_50' GROUP BY stock HAVING count(*) >= 60)
    JOIN (SELECT stock, avg(ln(1 + if(volume > 0, volume, 0))) AS liquidity
          FROM ({daily_sql.PRICED_DAYS}) GROUP BY stock) USING (stock)
    """
    assert_tables_equal(
        clustered_df.drop("cluster_no"), run_sql(data_dir, features_sql)
    )
    points = clustered_df.drop("stock").toPandas().set_index("cluster_no")
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby("cluster_no").mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        len(centroids) == 5
        and (distances.argmin(axis=1) == points.index).mean() >= 0.95
    )
    assert distances[np.arange(len(points)), points.index].sum() <= 0.55 * points.size
    sizes = rows_of(
        Table(spark, f"{output_dir}/cluster_centres").read(), "cluster_no", "n_stocks"
    )
    assert dict(sizes) == points.index.value_counts().to_dict()


def test_trend_stages_follow_price_cycle(spark, tmp_path):
    prices = [
        day(
            f"S{phase}",
            date(2015, 1, 2) + timedelta(weeks=week),
            100 + 30 * np.sin((week + phase) / 13),
        )
        for phase in range(0, 80, 16)
        for week in range(330)
    ]
    stages_df = learning.trend_stages(
        spark, write_tables(tmp_path, daily_prices=prices)
    )
    bars = (
        stages_df.where("stock = 'S0' AND bar_year > 2015").orderBy(WEEK_KEY).toPandas()
    )
    cycle = ["basing", "advancing", "topping", "declining", "basing"]
    transitions = {
        pair for pair in zip(bars.stage, bars.stage[1:]) if pair[0] != pair[1]
    }
    assert transitions == set(zip(cycle, cycle[1:]))
    mean_closes = bars.groupby("stage").week_close.mean()
    assert mean_closes.basing < 90 and mean_closes.topping > 110
