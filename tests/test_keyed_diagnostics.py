"""Diagnostics of many series at once against single-series brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.operators.keyed_diagnostics import kpss_pvalue, series_diagnostics
from pluvio.operators.series_stats import adf_pvalue, durbin_levinson
from pluvio.plans import diagnostics
from pluvio.plans.common import station_hourly
from tests.compare import assert_same_keyed
from tests.test_diagnostics import _adf_brute


def plain_diagnostics(y):
    """Statistics by their definitions, with nested loops over lags."""
    n, e = len(y), y - y.mean()
    r = np.array([e[k:] @ e[: n - k] for k in range(41)]) / (e @ e)
    stat, lags, _ = _adf_brute(y, math.ceil(12 * (n / 100) ** 0.25))
    g = [e[k:] @ e[: n - k] / n for k in range(n)]
    m = int(n ** (2 / 9))
    s = 2 * sum(j * g[j] for j in range(1, m + 1)) / (g[0] + 2 * sum(g[1 : m + 1]))
    width = min(n - 1, int(1.1447 * (s * s * n) ** (1 / 3)))
    v = g[0] + 2 * sum((1 - j / (width + 1)) * g[j] for j in range(1, width + 1))
    return r, durbin_levinson(r), stat, lags, float(np.sum(np.cumsum(e) ** 2)) / (n * n * v), width


@pytest.fixture(scope="module")
def made_series():
    rng = np.random.default_rng(11)
    noise = rng.normal(size=3000)
    rain = np.where(rng.random(900) < 0.1, rng.exponential(size=900), 0.0)
    smooth = np.zeros(700)
    for t in range(1, 700):
        smooth[t] = 0.95 * smooth[t - 1] + noise[t]
    return {"noise": noise, "walk": np.cumsum(noise[:1500]) + 1e4, "rain": rain, "smooth": smooth, "short": noise[:82], None: noise[100:400]}


@pytest.mark.parametrize("block", [128, 8192])
def test_every_series_equals_its_plain_version(spark, made_series, block):
    rows = [(name, 3 * t, float(v)) for name, y in made_series.items() for t, v in enumerate(y)]
    rows += [("flat", t, 2.0) for t in range(200)] + [("few", t, float(t)) for t in range(81)] + [("noise", 7, None), ("empty", 1, None)]
    values = spark.createDataFrame(rows, "station string, t long, value double").withColumn("series", F.lit("clash")).repartition(4)
    found = {r.station: r for r in series_diagnostics(values, ["station"], "t", "value", F.floor(F.col("t") / 500), block=block).collect()}
    assert set(found) == {*made_series, "flat", "few"}
    for name, y in made_series.items():
        r, (acf, pacf, stat, lags, kpss, width) = found[name], plain_diagnostics(y)
        assert r.n == len(y) and (r.adf_lags, r.kpss_lags) == (lags, width)
        assert np.allclose(r.acf, acf, atol=1e-9) and np.allclose(r.pacf, pacf, atol=1e-9)
        assert (r.adf_stat, r.kpss_stat) == (pytest.approx(stat, rel=1e-6), pytest.approx(kpss, rel=1e-6))
        assert r.adf_p == pytest.approx(adf_pvalue(stat), abs=1e-6) and 0.01 <= r.kpss_p <= 0.1
    for name, n in (("flat", 200), ("few", 81)):
        assert tuple(found[name])[1:] == (n, *[None] * 8)


def test_columns_stay_null_without_a_unique_regression(spark):
    """A series that alternates between two values: its differences repeat its level."""
    values = spark.createDataFrame([(1, t, float(t % 2)) for t in range(300)], "k int, t int, value double")
    row = series_diagnostics(values, ["k"], "t", "value", F.lit(0)).first()
    assert row.adf_stat is None and row.adf_lags is None and row.kpss_stat is not None


def test_level_test_p_values(spark):
    stats = [0.1, 0.347, 0.405, 0.463, 0.574, 0.6565, 0.739, 5.0, None]
    found = [r.p for r in spark.createDataFrame([(s,) for s in stats], "s double").select(kpss_pvalue(F.col("s")).alias("p")).collect()]
    assert found[:-1] == pytest.approx([0.1, 0.1, 0.075, 0.05, 0.025, 0.0175, 0.01, 0.01]) and found[-1] is None


def test_station_series_equal_their_plain_versions(spark, small_dir):
    series = station_hourly(spark, small_dir).where("value is not null").orderBy("ts").toPandas()
    series = {key: rows["value"].to_numpy() for key, rows in series.groupby(["station_id", "variable"])}
    found = {(r.station_id, r.variable): r for r in diagnostics.station_diagnostics(spark, small_dir).collect()}
    assert set(found) == set(series)
    for key, r in found.items():
        y = series[key]
        assert r.n == len(y) and (r.acf is None) == (len(y) < 82 or y.min() == y.max())
        if r.acf is not None:
            acf, pacf, stat, lags, kpss, width = plain_diagnostics(y)
            assert np.allclose(r.acf, acf, atol=1e-8) and np.allclose(r.pacf, pacf, atol=1e-7)
            assert (r.kpss_lags, r.kpss_stat) == (width, pytest.approx(kpss, rel=1e-6))
            assert r.adf_stat is None or (r.adf_lags, r.adf_stat) == (lags, pytest.approx(stat, rel=1e-5))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rain_signals_match_reference_sql(spark, tables_dir, odd_dir, duck, duck_odd, folder):
    tables, views = (odd_dir, duck_odd) if folder == "odd" else (tables_dir, duck)
    found = diagnostics.station_rain_signals(spark, tables)
    assert_same_keyed(found, views, diagnostics.STATION_RAIN_SIGNALS_SQL, ["station_id", "variable", "lag"], rel=1e-6, abs_=1e-9)
