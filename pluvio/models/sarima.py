"""Seasonal ARIMA of any order with optional regressors, one model for every series of a table.

A series ``y`` with regressors ``X`` is modelled as ``y = X b + n``. The errors ``n`` are
differenced ``d`` times and ``D`` times over the season to ``u``, which follows
``ar(B) AR(B^s) u = ma(B) MA(B^s) e``. All parameters, ``b`` included, minimise the sum of squared
innovations ``e`` given the first values (conditional sum of squares), by Gauss-Newton steps that
are damped whenever a full step would not help. Stationarity and invertibility are not enforced.

Series are fitted side by side, each in its own group. A group holds one row per hour, so its size
follows from the years covered and not from the number of readings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SEASON = 24
ORDER, SEASONAL_ORDER = (1, 1, 1), (1, 1, 0, SEASON)
Z95 = 1.959963984540054

#: Weight of an earlier value below which it no longer shows in a sum of doubles.
NEGLIGIBLE = 1e-24

MODEL_FIELDS = (
    "order array<int>, seasonal_order array<int>, regressors array<string>, coefficients array<double>, "
    "ar array<double>, seasonal_ar array<double>, ma array<double>, seasonal_ma array<double>, sigma2 double, nobs bigint, "
    "training_end timestamp_ntz, last_value double, last_errors array<double>, last_innovations array<double>"
)


def lagged(x: np.ndarray, steps: int) -> np.ndarray:
    """``x`` moved down by ``steps`` rows, with zeros before."""
    return np.concatenate((np.zeros_like(x[:steps]), x[: max(len(x) - steps, 0)]))


def filtered(x: np.ndarray, terms: np.ndarray, step: int = 1) -> np.ndarray:
    """``x[t] + terms[0] x[t - step] + terms[1] x[t - 2 step] + ...``, with zeros before the first row."""
    out = np.array(x, dtype=float)
    for k, c in enumerate(terms, 1):
        out[k * step :] += c * x[: max(len(x) - k * step, 0)]
    return out


def unfiltered(x: np.ndarray, terms: np.ndarray, step: int = 1) -> np.ndarray:
    """Inverse of :func:`filtered`, without a loop over rows.

    Multiplying a lag polynomial by itself with alternating signs leaves even powers only, so each
    pass doubles the lags; once they exceed the series, or what they carry is lost in rounding,
    nothing is left to invert.
    """
    terms = np.asarray(terms, dtype=float)
    while step < len(x) and np.isfinite(terms).all() and (np.abs(terms) > NEGLIGIBLE).any():
        alternating = terms * (-1.0) ** np.arange(1, len(terms) + 1)
        x = filtered(x, alternating, step)
        terms = np.convolve([1, *terms], [1, *alternating])[2::2]
        step *= 2
    return x


def differenced(y: np.ndarray, order: Sequence[int], seasonal: Sequence[int]) -> np.ndarray:
    """Regular and seasonal differences along the first axis, without the rows that lack earlier ones."""
    for step, times in ((1, order[1]), (seasonal[3], seasonal[1])):
        for _ in range(times):
            y = y[step:] - y[: max(len(y) - step, 0)]
    return y


class SeasonalArma:
    """Innovations and their derivatives for differenced series ``w`` with regressors ``x``."""

    def __init__(self, w: np.ndarray, x: np.ndarray, order: Sequence[int], seasonal: Sequence[int]):
        self.w, self.x, self.season = w, x, seasonal[3]
        self.cuts = np.cumsum([x.shape[1], order[0], seasonal[0], order[2]])
        self.size = int(self.cuts[-1]) + seasonal[2]
        self.first = order[0] + seasonal[0] * seasonal[3]

    def innovations(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Innovations of all rows, and the series before its autoregressive filters."""
        b, ar, seasonal_ar, ma, seasonal_ma = np.split(parameters, self.cuts)
        smooth = unfiltered(unfiltered(self.w - self.x @ b, ma), seasonal_ma, self.season)
        return filtered(filtered(smooth, -ar), -seasonal_ar, self.season), smooth

    def slopes(self, parameters: np.ndarray, e: np.ndarray, smooth: np.ndarray) -> np.ndarray:
        """Derivative of the innovations by every parameter."""
        _, ar, seasonal_ar, ma, seasonal_ma = np.split(parameters, self.cuts)
        columns = [-filtered(filtered(unfiltered(unfiltered(c, ma), seasonal_ma, self.season), -ar), -seasonal_ar, self.season) for c in self.x.T]
        bases = (
            (filtered(smooth, -seasonal_ar, self.season), len(ar), 1), (filtered(smooth, -ar), len(seasonal_ar), self.season),
            (unfiltered(e, ma), len(ma), 1), (unfiltered(e, seasonal_ma, self.season), len(seasonal_ma), self.season),
        )
        columns += [-lagged(base, k * step) for base, count, step in bases for k in range(1, count + 1)]
        return np.stack(columns, axis=1)

    def loss(self, e: np.ndarray) -> float:
        total = float(e[self.first :] @ e[self.first :])
        return total if math.isfinite(total) else math.inf

    def fit(self, steps: int = 60) -> np.ndarray:
        """Parameters of the least sum of squares; small starting values keep equal filters from cancelling."""
        best = np.zeros(self.size)
        best[self.cuts[0] :] = 0.1
        if self.x.shape[1]:
            best[: self.cuts[0]] = np.linalg.lstsq(self.x, self.w, rcond=None)[0]
        e, smooth = self.innovations(best)
        loss, damping = self.loss(e), 1e-4
        for _ in range(steps):
            slopes = self.slopes(best, e, smooth)[self.first :]
            gram, pull = slopes.T @ slopes, slopes.T @ e[self.first :]
            better = False
            while not better and damping < 1e8:
                step = np.linalg.lstsq(gram + damping * np.diag(np.diag(gram)), -pull, rcond=None)[0]
                tried = self.innovations(best + step)
                better = self.loss(tried[0]) < loss
                damping = damping / 10 if better else damping * 10
            if not better:
                break
            gain, loss = loss - self.loss(tried[0]), self.loss(tried[0])
            best, (e, smooth) = best + step, tried
            if gain <= 1e-10 * loss:
                break
        return best


def fit_one(y: np.ndarray, x: np.ndarray, order: Sequence[int] = ORDER, seasonal: Sequence[int] = SEASONAL_ORDER) -> dict:
    """Fit one gap-free series ``y`` with its regressors ``x`` (one column each).

    A series too short for its parameters gets zero ones, which forecast what the differences carry on.
    """
    w, dx = differenced(y, order, seasonal), differenced(x, order, seasonal)
    arma = SeasonalArma(w, dx, order, seasonal)
    parameters = np.zeros(arma.size)
    with np.errstate(all="ignore"):
        if arma.size and len(w) >= arma.first + 3 * seasonal[3] + 10 * arma.size and w.any():
            parameters = arma.fit()
        e, _ = arma.innovations(parameters)
    used = e[arma.first :] if len(e) > arma.first else e
    names = ("coefficients", "ar", "seasonal_ar", "ma", "seasonal_ma")
    found = dict(zip(names, (part.tolist() for part in np.split(parameters, arma.cuts)), strict=True))
    carried = sum(order[:2]) + sum(seasonal[:2]) * seasonal[3]
    errors = (y - x @ found["coefficients"])[max(len(y) - carried, 0) :]
    shocks = order[2] + seasonal[2] * seasonal[3]
    recent = e[max(len(e) - shocks, 0) :]
    return found | {
        "order": list(order),
        "seasonal_order": list(seasonal),
        "sigma2": float(used @ used) / max(len(used) - arma.size, 1) if len(used) else 0.0,
        "nobs": len(y),
        "last_value": float(y[-1]),
        "last_errors": np.pad(errors, (carried - len(errors), 0), "edge").tolist(),
        "last_innovations": np.pad(recent, (shocks - len(recent), 0)).tolist(),
    }


def one_step_errors(model: dict, y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """What the ``model`` misses of every value of ``y`` when it knows all values before; 0 for the first ones, which it needs."""
    order, seasonal = model["order"], model["seasonal_order"]
    arma = SeasonalArma(differenced(y, order, seasonal), differenced(x, order, seasonal), order, seasonal)
    parameters = np.concatenate([model[part] for part in ("coefficients", "ar", "seasonal_ar", "ma", "seasonal_ma")])
    e, _ = arma.innovations(parameters)
    return np.concatenate((np.zeros(len(y) - len(e)), e))


def forecast_errors(model: dict, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of the errors ``n`` for 1 to ``steps`` hours after training."""
    (_, d, _), (_, seasonal_d, _, season) = model["order"], model["seasonal_order"]

    def polynomial(terms: Sequence[float], step: int) -> np.ndarray:
        out = np.zeros(len(terms) * step + 1)
        out[0], out[step::step] = 1.0, terms
        return out

    ar = np.convolve(polynomial(-np.asarray(model["ar"], float), 1), polynomial(-np.asarray(model["seasonal_ar"], float), season))
    for step in [1] * d + [season] * seasonal_d:
        ar = np.convolve(ar, polynomial([-1.0], step))
    ma = np.convolve(polynomial(model["ma"], 1), polynomial(model["seasonal_ma"], season))
    recent, k, q = -ar[:0:-1], len(ar) - 1, len(ma) - 1
    shocks = np.concatenate((np.asarray(model["last_innovations"], float)[::-1][:q][::-1], np.zeros(steps)))
    mean = np.concatenate((np.asarray(model["last_errors"], float)[len(model["last_errors"]) - k :], np.zeros(steps)))
    psi = np.zeros(k + steps)
    for h in range(steps):
        mean[k + h] = recent @ mean[h : k + h] + ma[:0:-1] @ shocks[h : q + h]
        psi[k + h] = recent @ psi[h : k + h] + (ma[h] if h <= q else 0.0)
    return mean[k:], np.sqrt(model["sigma2"] * np.cumsum(psi[k:] ** 2))


def fit_sarima(series: DataFrame, keys: Sequence[str], value: str = "value", regressors: Sequence[str] = (), order: Sequence[int] = ORDER, seasonal_order: Sequence[int] = SEASONAL_ORDER) -> DataFrame:
    """One fitted model per key, as a row that :func:`forecast_sarima` can use after storage.

    ``series`` has one row per key and hour ``ts`` without missing hours or values. ``order`` is
    ``(p, d, q)`` and ``seasonal_order`` ``(P, D, Q, season)``.
    """
    keys, regressors = list(keys), list(regressors)
    fields = T.StructType([series.schema[k] for k in keys] + T.StructType.fromDDL(MODEL_FIELDS).fields)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ts")
        model = fit_one(rows[value].to_numpy(dtype=float), rows[regressors].to_numpy(dtype=float), order, seasonal_order)
        model |= {k: rows[k].iloc[0] for k in keys} | {"regressors": regressors, "training_end": rows["ts"].iloc[-1]}
        return pd.DataFrame([model])[fields.names]

    return series.select(*keys, "ts", value, *regressors).groupBy(*keys).applyInPandas(fit, fields)


def forecast_sarima(models: DataFrame, future: DataFrame, keys: Sequence[str], value: str = "value", regressors: Sequence[str] = ()) -> DataFrame:
    """Forecast every row of ``future`` from its key's stored model, without refitting: ``keys, ts, step, actual, prediction, lower, upper``.

    ``step`` numbers a key's rows from 1. A row is forecast as many hours ahead as it lies after the
    end of training; a row at that end has its known value and an interval of no width. ``future``
    holds the regressors that the models were fitted with. Keys without a model are left out.
    """
    keys, regressors = list(keys), list(regressors)
    fields = T.StructType(
        [future.schema[k] for k in keys]
        + T.StructType.fromDDL("ts timestamp_ntz, step int, actual double, prediction double, lower double, upper double").fields
    )

    def forecast(stored: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or rows.empty:
            return pd.DataFrame(columns=fields.names)
        model = stored.iloc[0].to_dict()
        if list(model["regressors"]) != regressors:
            raise ValueError(f"the model was fitted with regressors {list(model['regressors'])}, not {regressors}")
        rows = rows.sort_values("ts")
        ahead = ((rows["ts"] - model["training_end"]) // pd.Timedelta(hours=1)).to_numpy()
        mean, deviation = forecast_errors(model, max(int(ahead.max()), 1))
        at = np.maximum(ahead, 1) - 1
        known = ahead <= 0
        level = mean[at] + rows[regressors].to_numpy(dtype=float) @ np.asarray(model["coefficients"], dtype=float)
        prediction = np.where(known, model["last_value"], level)
        margin = np.where(known, 0.0, Z95 * deviation[at])
        out = rows[[*keys, "ts"]].assign(step=np.arange(1, len(rows) + 1), actual=rows[value].astype(float), prediction=prediction)
        return out.assign(lower=prediction - margin, upper=prediction + margin)

    needed = future.select(*keys, "ts", value, *regressors)
    return models.groupBy(*keys).cogroup(needed.groupBy(*keys)).applyInPandas(forecast, fields)
