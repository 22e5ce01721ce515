"""Series diagnostics against reference SQL and brute-force NumPy versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.operators.blocks import consecutive_index
from pluvio.operators.series_stats import adf_critical_values, adf_pvalue, adf_test, kpss_test, lag_product_sums
from pluvio.plans import diagnostics
from tests.compare import assert_same_keyed


@pytest.fixture(scope="module")
def rain(spark, tables_dir):
    idx = diagnostics.rainfall_values(spark, tables_dir)
    y = np.array([r.value for r in idx.orderBy("idx").collect()])
    return idx, y


def test_acf_matches_reference_sql(spark, tables_dir, duck):
    assert_same_keyed(diagnostics.acf(spark, tables_dir), duck, diagnostics.ACF_SQL, ["lag"], rel=1e-7, abs_=1e-9)


def test_index_is_consecutive_in_time_order(rain):
    idx, y = rain
    rows = idx.orderBy("ts").collect()
    assert [r.idx for r in rows] == list(range(len(rows)))


def test_block_sums_equal_direct_sums(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(size=3000)
    df = spark.createDataFrame([(int(i), float(v)) for i, v in enumerate(vals)], "t long, value double")
    idx = consecutive_index(df, "t", F.floor(F.col("t") / 97))
    s = lag_product_sums(idx, "value", 0.25, 12, block_size=100)
    c = vals - 0.25
    direct = [float(np.dot(c[k:], c[: len(c) - k])) for k in range(13)]
    assert np.allclose(s, direct)


def test_pacf_solves_yule_walker(spark, tables_dir):
    got = {r.lag: r.pacf for r in diagnostics.pacf(spark, tables_dir).collect()}
    acf = {r.lag: r.acf for r in diagnostics.acf(spark, tables_dir).collect()}
    r = np.array([acf[k] for k in range(41)])
    for k in (1, 2, 5, 17, 40):
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(toeplitz, r[1 : k + 1])
        assert got[k] == pytest.approx(phi[-1], abs=1e-8)
    assert got[0] == 1.0


def _adf_brute(y, maxlag):
    dy = np.diff(y)
    best = None
    nobs = len(dy) - maxlag
    for p in range(maxlag + 1):
        X = np.column_stack([np.ones(nobs), y[maxlag : len(y) - 1]] + [dy[maxlag - j : len(dy) - j] for j in range(1, p + 1)])
        target = dy[maxlag:]
        beta, *_ = np.linalg.lstsq(X, target, rcond=None)
        ssr = float(np.sum((target - X @ beta) ** 2))
        aic = nobs * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1) + 2 * X.shape[1]
        if best is None or aic < best[0]:
            best = (aic, p)
    p = best[1]
    nobs = len(dy) - p
    X = np.column_stack([np.ones(nobs), y[p : len(y) - 1]] + [dy[p - j : len(dy) - j] for j in range(1, p + 1)])
    target = dy[p:]
    beta, *_ = np.linalg.lstsq(X, target, rcond=None)
    resid = target - X @ beta
    s2 = float(resid @ resid) / (nobs - X.shape[1])
    se = math.sqrt(s2 * np.linalg.inv(X.T @ X)[1, 1])
    return beta[1] / se, p, nobs


def test_adf_matches_brute_force(rain):
    idx, y = rain
    got = adf_test(idx, "value", max_lag=8)
    stat, lag, nobs = _adf_brute(y, 8)
    assert got["used_lag"] == lag and got["nobs"] == nobs
    assert got["statistic"] == pytest.approx(stat, rel=1e-6)
    assert got["p_value"] == pytest.approx(adf_pvalue(stat))


def test_adf_tables():
    crit = adf_critical_values(10_000)
    assert crit["5%"] == pytest.approx(-2.8618, abs=1e-3)
    assert adf_pvalue(-2.86) == pytest.approx(0.05, abs=0.005)
    assert adf_pvalue(5.0) == 1.0 and adf_pvalue(-30.0) == 0.0


def test_kpss_matches_brute_force(rain):
    idx, y = rain
    got = kpss_test(idx, "value")
    n = len(y)
    e = y - y.mean()
    lags = got["lags"]
    s = float(e @ e) + sum(2 * (1 - i / (lags + 1)) * float(e[i:] @ e[:-i]) for i in range(1, lags + 1))
    stat = float(np.sum(np.cumsum(e) ** 2)) / n**2 / (s / n)
    assert got["statistic"] == pytest.approx(stat, rel=1e-6)
    assert 0.01 <= got["p_value"] <= 0.1


def test_adf_and_kpss_jobs_return_one_row(spark, small_dir):
    for job in (diagnostics.adf_test, diagnostics.kpss_test):
        rows = job(spark, small_dir).collect()
        assert len(rows) == 1 and math.isfinite(rows[0].statistic)


def test_bands_use_1_96():
    """Half-widths of a short series, worked out by hand: 1.96 / 2 at lag 1, then grown by 2 * 0.5 ** 2."""
    from pluvio.operators.series_stats import bartlett_bands

    assert list(bartlett_bands(np.array([1.0, 0.5, 0.2]), 4)) == pytest.approx([0.0, 0.98, 1.96 * (1.5 / 4) ** 0.5], abs=1e-12)
