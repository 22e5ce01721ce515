"""Model jobs: fixed columns match their inputs, predictions are finite and beat naive baselines."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pluvio.models.forest import fit_forest
from pluvio.models.sarima import MODEL_FIELDS, fit_one, fit_sarima, forecast_errors, forecast_sarima, one_step_errors
from pluvio.plans import common, features, models, series


def test_train_forest_rows_and_range(spark, tables_dir):
    out = models.train_forest(spark, tables_dir).toPandas()
    tab = features.tabular_prep(spark, tables_dir)
    test = tab.where("split = 'test'").select("ts", "target").toPandas()
    train_targets = tab.where("split = 'train'").select("target").toPandas()["target"]
    assert len(out) == len(test)
    assert sorted(out["ts"]) == sorted(test["ts"])
    assert np.isfinite(out["prediction"]).all()
    assert out["prediction"].min() >= train_targets.min() - 1e-9 and out["prediction"].max() <= train_targets.max() + 1e-9


def test_multi_station_forest_rows(spark, tables_dir):
    out = models.multi_station_forest(spark, tables_dir)
    test = series.station_tabular_features(spark, tables_dir).where("split = 'test'")
    assert out.count() == test.count()
    bad = out.where(F.isnan("prediction") | (F.col("prediction") < 0)).count()
    assert bad == 0


def test_more_stations_with_equal_hours_add_no_training_rows(spark, monkeypatch):
    """The forest learns from every hour, but dry hours of many stations reach it merged. The hours are made up for the test."""
    start, seen = dt.datetime(2023, 12, 1), []

    def hours(stations):
        rows = [(f"s{s}", start + dt.timedelta(hours=h), h % 24, float(h % 24 == 15), float(h % 24 == 14)) for s in range(stations) for h in range(960)]
        table = spark.createDataFrame(rows, "station_id string, ts timestamp_ntz, hour int, rainfall double, target double")
        split = F.when(F.col("ts") < "2024-01-01", "train").otherwise("test")
        return table.withColumns({"split": split, "rainfall_delta": F.lit(0.0), "elapsed_time": F.lit(1.0), "month": F.month("ts")})

    def fit(train, *args, **kwargs):
        seen.append(train.agg(F.count("*"), F.sum("weight"), F.sum(F.col("weight") * F.col("target"))).first())
        return fit_forest(train, *args, **kwargs)

    monkeypatch.setattr(models, "fit_forest", fit)
    for stations in (5, 20):
        monkeypatch.setattr(models, "station_tabular_features", lambda *_, n=stations: hours(n))
        out = models.multi_station_forest(spark, "").toPandas()
        assert len(out) == stations * 216 and (out["prediction"] - out["target"]).abs().max() < 0.05
    assert seen[0][1:] == (5 * 744, 5 * 31) and seen[1][1:] == (20 * 744, 20 * 31)
    assert seen[0][0] <= seen[1][0] <= 240


def seasonal_walk(seed: int, n: int, phi: float, seasonal_phi: float, theta: float) -> np.ndarray:
    """A simulated (1,1,1)(1,1,0,24) series with unit innovations."""
    e = np.random.default_rng(seed).normal(size=n)
    w, y = np.zeros(n), np.zeros(n)
    for t in range(25, n):
        w[t] = phi * w[t - 1] + seasonal_phi * w[t - 24] - phi * seasonal_phi * w[t - 25] + e[t] + theta * e[t - 1]
        y[t] = w[t] + y[t - 1] + y[t - 24] - y[t - 25]
    return y


def test_seasonal_models_recover_the_parameters_of_each_series(spark):
    n, start = 6000, dt.datetime(2020, 1, 1)
    x = np.random.default_rng(1).normal(size=n).cumsum()
    series = {"a": seasonal_walk(7, n, 0.5, 0.3, 0.4) + 2.5 * x, "b": seasonal_walk(8, n, -0.4, -0.5, 0.2)}
    rows = [(k, start + dt.timedelta(hours=i), float(y[i]), float(x[i])) for k, y in series.items() for i in range(n)]
    df = spark.createDataFrame(rows, "series string, ts timestamp_ntz, value double, x double")
    fitted = {r.series: r for r in fit_sarima(df, ["series"], regressors=["x"]).collect()}
    expected = {"a": (0.5, 0.3, 0.4, 2.5), "b": (-0.4, -0.5, 0.2, 0.0)}
    for key, values in expected.items():
        m = fitted[key]
        assert (m.ar[0], m.seasonal_ar[0], m.ma[0], m.coefficients[0]) == pytest.approx(values, abs=0.08)
        assert m.sigma2 == pytest.approx(1.0, abs=0.1)
        assert m.training_end == start + dt.timedelta(hours=n - 1)


ORDERS = {
    "two lags": ((2, 0, 0), (0, 1, 1, 12), [0.5, -0.3, -0.6]),
    "averages": ((0, 1, 2), (1, 0, 0, 24), [0.6, 0.5, 0.25]),
    "mixed": ((1, 0, 1), (0, 0, 1, 7), [0.7, 0.4, 0.3]),
}


@pytest.mark.parametrize("name", ORDERS)
def test_any_order_is_recovered_and_forecast(name):
    """The series is simulated step by step from the model equation; forecasts continue that equation without innovations."""
    (p, d, q), seasonal, values = ORDERS[name]
    s, n = seasonal[3], 8000
    ar, seasonal_ar, ma, seasonal_ma = np.split(np.array(values), np.cumsum([p, seasonal[0], q]))

    def polynomial(terms, step):
        out = np.zeros(len(terms) * step + 1)
        out[0], out[step::step] = 1, terms
        return out

    left = np.convolve(polynomial(-ar, 1), polynomial(-seasonal_ar, s))
    for step in [1] * d + [s] * seasonal[1]:
        left = np.convolve(left, polynomial([-1.0], step))
    right = np.convolve(polynomial(ma, 1), polynomial(seasonal_ma, s))
    e = np.concatenate((np.zeros(100), np.random.default_rng(5).normal(size=n), np.zeros(30)))
    y = np.zeros(len(e))
    for t in range(100, len(e)):
        y[t] = -left[1:] @ y[t - 1 : t - len(left) : -1] + right @ e[t : t - len(right) : -1]
    known, future = y[100:-30], y[-30:]
    model = fit_one(known, np.zeros((n, 0)), (p, d, q), seasonal)
    assert [*model["ar"], *model["seasonal_ar"], *model["ma"], *model["seasonal_ma"]] == pytest.approx([*ar, *seasonal_ar, *ma, *seasonal_ma], abs=0.05)
    assert model["sigma2"] == pytest.approx(1.0, abs=0.05)
    assert forecast_errors(model, 30)[0] == pytest.approx(future, abs=0.15 * (1 + np.abs(known).max() / 20))
    exact = model | {"ar": ar, "seasonal_ar": seasonal_ar, "ma": ma, "seasonal_ma": seasonal_ma}
    assert one_step_errors(exact, known, np.zeros((n, 0)))[2000:] == pytest.approx(e[2100:-30], abs=1e-6)


def test_seasonal_forecast_follows_the_model_equation(spark):
    """Two steps ahead by hand, from coefficients, last errors and the regressor's future values."""
    y, end = seasonal_walk(3, 60, 0.0, 0.0, 0.0), dt.datetime(2020, 1, 1)
    phi, seasonal_phi, theta, b, last = 0.5, 0.3, 0.4, 2.0, 0.7
    model = (["1"], [1, 1, 1], [1, 1, 0, 24], ["x"], [b], [phi], [seasonal_phi], [theta], [], 4.0, 60, end, 9.0, [float(v) for v in y[-50:]], [last])
    stored = spark.createDataFrame([(model[0][0], *model[1:])], "k string, " + MODEL_FIELDS)
    future = [("1", end + dt.timedelta(hours=h), 1.0, float(h)) for h in (0, 1, 2)]
    out = forecast_sarima(stored, spark.createDataFrame(future, "k string, ts timestamp_ntz, value double, x double"), ["k"], regressors=["x"])
    rows = out.orderBy("step").collect()
    w = [*[y[t] - y[t - 1] - y[t - 24] + y[t - 25] for t in range(35, 60)]]
    n = list(y)
    for shock in (theta * last, 0.0):
        w.append(phi * w[-1] + seasonal_phi * w[-24] - phi * seasonal_phi * w[-25] + shock)
        n.append(w[-1] + n[-1] + n[-24] - n[-25])
    assert [r.prediction for r in rows] == pytest.approx([9.0, n[60] + b, n[61] + 2 * b])
    psi = 1 + phi + theta
    assert [r.upper - r.prediction for r in rows] == pytest.approx([0.0, 1.96 * 2, 1.96 * 2 * math.sqrt(1 + psi**2)], rel=1e-4)


def test_short_and_constant_series_repeat_the_last_day(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [("short", start + dt.timedelta(hours=i), 5.0) for i in range(3)]
    rows += [("constant", start + dt.timedelta(hours=i), 2.0) for i in range(400)]
    df = spark.createDataFrame(rows, "series string, ts timestamp_ntz, value double")
    future = df.groupBy("series").agg((F.max("ts") + F.expr("INTERVAL 5 HOURS")).alias("ts"), F.lit(0.0).alias("value"))
    out = {r.series: r for r in forecast_sarima(fit_sarima(df, ["series"]), future, ["series"]).collect()}
    assert out["short"].prediction == pytest.approx(5.0) and out["constant"].prediction == pytest.approx(2.0)


def test_station_models_and_forecasts(spark, small_dir):
    fitted = models.sarimax_fit(spark, small_dir).toPandas()
    out = models.sarimax_forecast(spark, small_dir).toPandas()
    assert fitted["station_id"].is_unique and len(fitted) > 1
    assert set(out["station_id"]) <= set(fitted["station_id"])
    assert np.isfinite(out[["prediction", "lower", "upper"]].to_numpy()).all()
    assert not out.duplicated(["station_id", "ts"]).any()


def test_train_sarima_covers_test_rows(spark, tables_dir):
    out = models.train_sarima(spark, tables_dir).toPandas()
    test = series.univariate_prep(spark, tables_dir).where("split = 'test'").count()
    assert len(out) == test
    assert list(out["step"]) == sorted(out["step"]) or sorted(out["step"]) == list(range(1, test + 1))
    assert np.isfinite(out[["prediction", "lower", "upper"]].to_numpy()).all()
    assert (out["lower"] <= out["prediction"]).all() and (out["prediction"] <= out["upper"]).all()


def test_train_exogenous_is_finite_and_on_test_period(spark, tables_dir):
    out = models.train_exogenous(spark, tables_dir).toPandas()
    assert len(out) > 0 and np.isfinite(out["prediction"]).all()
    assert (out["ts"] >= dt.datetime(2024, 1, 1)).all()
    assert out["ts"].is_unique


def test_day_ahead_rows_and_actuals(spark, small_dir):
    """Every test row has one forecast for each step whose origin lies 23 hours or more after the first test row."""
    panel = common.city_panel(spark, small_dir).dropna().where("ts > '2024-01-01 00:00:00'").toPandas().set_index("ts")["rainfall"]
    found = models.exogenous_day_ahead(spark, small_dir).toPandas()
    first, hour = panel.index.min() + pd.Timedelta(hours=23), pd.Timedelta(hours=1)
    expected = {(ts - k * hour, k, ts) for ts in panel.index for k in range(1, 25) if ts - k * hour >= first}
    assert set(found[["origin", "step", "ts"]].itertuples(index=False, name=None)) == expected and len(found) == len(expected) > 0
    assert (found["actual"] == panel[found["ts"]].to_numpy()).all() and np.isfinite(found["prediction"]).all()


def made_panel(spark, changed_from=None):
    """A simulated panel: rain follows the humidity of its own hour and the rain of the hour before."""
    rng, n, start = np.random.default_rng(3), 3000, dt.datetime(2023, 10, 1)
    humidity, rain = rng.uniform(0, 100, n), np.zeros(n)
    for t in range(1, n):
        rain[t] = 2 + 0.05 * humidity[t] + 0.5 * rain[t - 1] + 0.1 * rng.random()
    if changed_from:
        rain[changed_from:] += 50
    rows = [(start + dt.timedelta(hours=t), float(rain[t]), 20.0, float(humidity[t]), float(t % 7), 10.0) for t in range(n) if t % 50]
    return spark.createDataFrame(rows, "ts timestamp_ntz, rainfall double, air_temperature double, relative_humidity double, wind_speed double, wind_direction double")


def test_day_ahead_learns_known_covariates_and_never_looks_ahead(spark, monkeypatch):
    monkeypatch.setattr(models, "city_panel", lambda *_: made_panel(spark))
    found = models.exogenous_day_ahead(spark, "").toPandas()
    pattern = found.groupby(found["ts"].dt.hour)["actual"].transform("mean")
    for step, limit in ((1, 0.2), (24, 0.8)):
        part = found["step"] == step
        error = (found["prediction"] - found["actual"])[part].abs().mean()
        assert error < limit * (pattern - found["actual"])[part].abs().mean()
    monkeypatch.setattr(models, "city_panel", lambda *_: made_panel(spark, changed_from=2700))
    again = models.exogenous_day_ahead(spark, "").toPandas()
    both = found.merge(again, on=["origin", "step"])
    before = both["origin"] < dt.datetime(2023, 10, 1) + dt.timedelta(hours=2700)
    assert before.any() and np.allclose(both["prediction_x"][before], both["prediction_y"][before], rtol=0, atol=1e-9)
    assert not np.allclose(both["prediction_x"][~before], both["prediction_y"][~before])


def test_models_are_compared_on_the_same_hours(spark, small_dir, monkeypatch):
    """Each model's errors by hand, with the trained models replaced by fixed forecasts."""
    start = dt.datetime(2024, 1, 2)

    def forecasts(error, actual):
        rows = [(start + dt.timedelta(hours=h), float(h), float(h) + error) for h in range(10)]
        return lambda *_: spark.createDataFrame(rows, f"ts timestamp_ntz, {actual} double, prediction double")

    for name, error, actual in (("train_sarima", 1.0, "actual"), ("train_tlstm_hurdle", 2.0, "target"), ("train_exogenous", -3.0, "actual"), ("train_forest", 0.0, "target")):
        monkeypatch.setattr(models, name, forecasts(error, actual))
    found = {r.model: (r.mae, r.rmse) for r in models.holdout_comparison(spark, small_dir).collect()}
    assert found == {"SARIMA": (1.0, 1.0), "TLSTM": (2.0, 2.0), "TimeXer": (3.0, 3.0), "RandomForest": (0.0, 0.0)}
