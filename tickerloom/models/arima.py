"""Seasonal ARIMA(p, 1, q)(P, 0, 0) models with drift, fitted to log prices.

Each Spark task receives Arrow batches of price histories and fits them with vectorised operations
on matrices with one row per history. Coefficients are estimated by Hannan-Rissanen regression, and
the orders with the lowest AIC are selected for each history.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Candidate (p, q) orders.
CANDIDATE_ORDERS = ((1, 0), (2, 0), (0, 1), (1, 1))

FORECAST_FIELDS = ("forecast", "lower_95", "upper_95")

_ESTIMATE_FIELDS = ("drift", "ar_1", "ar_2", "ma_1", "seasonal_ar", "sigma", "aic")
_FIT_RESULT_TYPE = pa.struct(
    {
        "p": pa.int32(),
        "q": pa.int32(),
        **dict.fromkeys(_ESTIMATE_FIELDS, pa.float64()),
        "fit_status": pa.string(),
        **dict.fromkeys(FORECAST_FIELDS, pa.list_(pa.float64())),
    }
)
_LONG_AR_LAGS = 6
_HISTORIES_PER_BATCH = 512
_Z_95 = 1.959964

# Absolute returns above this multiple of their 90th percentile are treated as bad ticks or splits.
_OUTLIER_FACTOR = 6

# Mean returns are noisy, so shrink the drift with a prior equivalent to this many zero returns.
_DRIFT_PRIOR_WEIGHT = 250


def fit_arima(closes: Column, steps: int, period: int | None = None) -> Column:
    """Fit a model to each array of positive closes and forecast with 95% prediction intervals.

    Returns a struct of orders, coefficients, ``fit_status`` and arrays with one value per step.
    If a fit fails, the status is "failed" and the forecast falls back to the last close. Histories
    with fewer than two closes return null.
    """

    @arrow_udf(from_arrow_type(_FIT_RESULT_TYPE))
    def arima(histories: pa.Array) -> pa.Array:
        has_min_length = histories.value_lengths().fill_null(0).to_numpy() >= 2
        eligible = histories.filter(has_min_length)
        offsets = range(0, len(eligible), _HISTORIES_PER_BATCH)
        with np.errstate(all="ignore"):
            fits = [
                _fit_batch(eligible.slice(offset, _HISTORIES_PER_BATCH), steps, period)
                for offset in offsets
            ]
        fit_indices = pa.array(has_min_length.cumsum() - 1, mask=~has_min_length)
        return (
            pa.chunked_array(fits, _FIT_RESULT_TYPE).take(fit_indices).combine_chunks()
        )

    return arima(closes)


def _lag(series: np.ndarray, offset: int) -> np.ndarray:
    return np.pad(series, ((0, 0), (offset, 0)))[:, : series.shape[1]]


def _fit_least_squares(
    target: np.ndarray, regressors: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a least squares regression per row and return the coefficients and residuals."""
    x = np.stack(regressors, axis=1)
    inverse = np.linalg.pinv(x @ x.transpose(0, 2, 1), hermitian=True)
    coefficients = inverse @ (x @ target[..., None])
    return coefficients[..., 0], target - (coefficients * x).sum(axis=1)


def _log_returns(histories: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return right-aligned log returns, a mask of those valid for fitting, and the last closes."""
    lengths = histories.value_lengths().to_numpy()
    has_value = np.arange(lengths.max()) >= (lengths.max() - lengths)[:, None]
    closes = np.full(has_value.shape, np.nan)
    closes[has_value] = histories.flatten()
    returns = np.diff(np.log(closes), axis=1)
    p90_index = (0.9 * (lengths - 1)).astype(int)[:, None]
    p90_abs_return = np.take_along_axis(
        np.sort(np.abs(returns), axis=1), p90_index, axis=1
    )
    is_outlier = (p90_abs_return > 0) & (
        np.abs(returns) > _OUTLIER_FACTOR * p90_abs_return
    )
    return returns, np.isfinite(returns) & ~is_outlier, closes[:, -1]


def _select_best_arma(
    series: np.ndarray, valid_mask: np.ndarray
) -> dict[str, np.ndarray]:
    """Select the stationary, invertible candidate with the lowest AIC for each row."""
    n = valid_mask.sum(axis=1)
    _, innovations = _fit_least_squares(
        series, [_lag(series, lag + 1) for lag in range(_LONG_AR_LAGS)]
    )
    terms = [_lag(series, 1), _lag(series, 2), _lag(innovations * valid_mask, 1)]
    candidates = []
    for p, q in CANDIDATE_ORDERS:
        term_idx = [*range(p), *range(2, 2 + q)]
        coefficients = np.zeros((len(series), len(terms)))
        coefficients[:, term_idx], _ = _fit_least_squares(
            series, [terms[i] for i in term_idx]
        )
        ar_1, ar_2, ma_1 = coefficients.T
        errors = (series - ar_1[:, None] * terms[0] - ar_2[:, None] * terms[1]).T.copy()
        for t in range(1, len(errors) if q else 0):
            errors[t] -= ma_1 * errors[t - 1]
        variance = (errors.T**2 * valid_mask).sum(axis=1) / n
        aic = n * np.log(variance) + 2 * (p + q)
        is_valid = (
            np.isfinite(aic)
            & (abs(ar_1) < 1 - ar_2)
            & (abs(ar_2) < 1)
            & (abs(ma_1) < 1)
        )
        fit = (
            p,
            q,
            ar_1,
            ar_2,
            ma_1,
            np.sqrt(variance),
            errors[-1],
            np.where(is_valid, aic, np.inf),
        )
        candidates.append(np.broadcast_arrays(*fit))
    stacked = np.array(candidates)
    best = stacked[stacked[:, -1].argmin(axis=0), :, np.arange(len(series))]
    return dict(
        zip(("p", "q", "ar_1", "ar_2", "ma_1", "sigma", "last_error", "aic"), best.T)
    )


def _extend_autoregression(
    history: np.ndarray, ar_coefs: np.ndarray, impulses: np.ndarray
) -> np.ndarray:
    """Extend each series autoregressively, adding one column of ``impulses`` per step."""
    path = np.pad(history, ((0, 0), (ar_coefs.shape[1], 0)))[:, -ar_coefs.shape[1] :]
    for impulse in impulses.T:
        lagged_values = path[:, ::-1][:, : ar_coefs.shape[1]]
        path = np.column_stack([path, (ar_coefs * lagged_values).sum(axis=1) + impulse])
    return path[:, ar_coefs.shape[1] :]


def _fit_batch(histories: pa.Array, steps: int, period: int | None) -> pa.StructArray:
    returns, valid_mask, last_close = _log_returns(histories)
    n = valid_mask.sum(axis=1, keepdims=True)
    drift = np.where(valid_mask, returns, 0).sum(axis=1, keepdims=True) / (
        n + _DRIFT_PRIOR_WEIGHT
    )
    centred = np.where(valid_mask, returns - drift, 0)
    seasonal_ar = np.zeros_like(drift)
    adjusted = centred
    if period:
        seasonal_ar, adjusted = _fit_least_squares(centred, [_lag(centred, period)])
    model = _select_best_arma(adjusted * valid_mask, valid_mask)

    # Expand the product of the non-seasonal and seasonal polynomials into one coefficient per lag.
    ar_coefs = np.zeros((len(centred), 2 + (period or 0)))
    ar_coefs[:, :2] = np.column_stack([model["ar_1"], model["ar_2"]])
    if period:
        ar_coefs[:, period - 1 :] += seasonal_ar * np.column_stack(
            [np.ones(len(ar_coefs)), -ar_coefs[:, :2]]
        )
    impulse_1, impulse_2 = np.eye(2, steps)
    horizons = np.arange(1, steps + 1)
    ma_1 = model["ma_1"][:, None]
    ma_term = ma_1 * model.pop("last_error")[:, None] * impulse_1
    mean = (
        _extend_autoregression(centred, ar_coefs, ma_term).cumsum(axis=1)
        + drift * horizons
    )
    psi_weights = _extend_autoregression(
        np.zeros_like(ar_coefs), ar_coefs, impulse_1 + ma_1 * impulse_2
    ).cumsum(axis=1)
    variance_factor = (psi_weights**2).cumsum(axis=1) + horizons**2 / (
        n + _DRIFT_PRIOR_WEIGHT
    )
    margin = _Z_95 * model["sigma"][:, None] * np.sqrt(variance_factor)

    bands = last_close[:, None] * np.exp([mean, mean - margin, mean + margin])
    is_fitted = np.isfinite(model["aic"]) & np.isfinite(bands).all(axis=(0, 2))
    is_fitted &= abs(seasonal_ar[:, 0]) < 1
    model.update(drift=drift[:, 0], seasonal_ar=seasonal_ar[:, 0])
    fields = {
        name: pa.array(model[name].astype(np.int32), mask=~is_fitted)
        for name in ("p", "q")
    }
    for name in _ESTIMATE_FIELDS:
        fields[name] = pa.array(model[name], mask=~is_fitted)
    fields["fit_status"] = pa.array(np.where(is_fitted, "fitted", "failed"))
    for name, band in zip(FORECAST_FIELDS, bands):
        fields[name] = pa.array(
            list(np.where(is_fitted[:, None], band, last_close[:, None]))
        )
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
