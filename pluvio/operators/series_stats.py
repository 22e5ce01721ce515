"""Autocorrelation and unit-root diagnostics of one long series, computed block by block.

Every pass over the values is a Spark job over bounded blocks (see
:mod:`pluvio.operators.blocks`); the driver only sees sums of fixed size (one
per lag, or one small Gram matrix) and finishes with a tiny solve.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.functions.special import normal_cdf
from pluvio.operators.blocks import apply_blocks
from pluvio.operators.joins import join_small

_LAG_SUMS = T.StructType([T.StructField("lag", T.IntegerType()), T.StructField("s", T.DoubleType())])


def lag_product_sums(indexed: DataFrame, value: str, center: float, max_lag: int, block_size: int = 8192) -> np.ndarray:
    """``S_k = sum_t (y_t - c)(y_{t-k} - c)`` for ``k = 0..max_lag`` over consecutive indices."""

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf[value].to_numpy(dtype=float) - center
        own = pdf["own"].to_numpy()
        first = int(np.argmax(own)) if own.any() else len(y)
        out = []
        for k in range(max_lag + 1):
            lo = max(first, k)
            s = float(np.dot(y[lo:], y[lo - k : len(y) - k])) if lo < len(y) else 0.0
            out.append((k, s))
        return pd.DataFrame(out, columns=["lag", "s"])

    sums = apply_blocks(indexed, [value], max_lag, partial, _LAG_SUMS, block_size).groupBy("lag").agg(F.sum("s").alias("s")).collect()
    arr = np.zeros(max_lag + 1)
    for r in sums:
        arr[r["lag"]] = r["s"]
    return arr


def series_moments(indexed: DataFrame, value: str) -> tuple[int, float]:
    row = indexed.agg(F.count(value).alias("n"), F.avg(value).alias("m")).first()
    return int(row["n"]), float(row["m"]) if row["m"] is not None else float("nan")


def acf_values(indexed: DataFrame, value: str, nlags: int) -> tuple[int, np.ndarray]:
    """Autocorrelation ``r_0..r_nlags`` with the whole-series mean, and the series length."""
    n, mean = series_moments(indexed, value)
    s = lag_product_sums(indexed, value, mean, nlags)
    return n, s / s[0] if s[0] > 0 else np.full(nlags + 1, np.nan)


def bartlett_bands(r: np.ndarray, n: int, z: float = 1.96) -> np.ndarray:
    """Half-widths ``z * sqrt((1 + 2 sum_{j<k} r_j^2) / n)``; 0 at lag 0."""
    half = np.zeros(len(r))
    for k in range(1, len(r)):
        half[k] = z * math.sqrt((1 + 2 * float(np.sum(r[1:k] ** 2))) / n)
    return half


def durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations from autocorrelations (Yule-Walker by the Durbin-Levinson recursion)."""
    nlags = len(r) - 1
    pacf = np.zeros(nlags + 1)
    pacf[0] = 1.0
    phi = np.zeros(nlags + 1)
    sigma = 1.0
    for k in range(1, nlags + 1):
        num = r[k] - float(np.dot(phi[1:k], r[k - 1 : 0 : -1])) if k > 1 else r[1]
        a = num / sigma
        new = phi.copy()
        new[k] = a
        for j in range(1, k):
            new[j] = phi[j] - a * phi[k - j]
        phi = new
        sigma *= 1 - a * a
        pacf[k] = a
    return pacf


# MacKinnon (1994) response-surface coefficients for the p-value of the ADF t-statistic,
# one integrated variable, regression with a constant ("c").
ADF_TAU_MAX_C = 2.74
ADF_TAU_MIN_C = -18.83
ADF_TAU_STAR_C = -1.61
ADF_TAU_SMALLP_C = (2.1659, 1.4412, 0.038269)
ADF_TAU_LARGEP_C = (1.7339, 0.93202, -0.12745, -0.010368)

# MacKinnon (2010) critical-value coefficients (b0, b1, b2, b3) for the same case, at 1%, 5% and 10%:
# critical value = b0 + b1/T + b2/T^2 + b3/T^3.
ADF_CRITICAL_C = {
    "1%": (-3.43035, -6.5393, -16.786, -79.433),
    "5%": (-2.86154, -2.8903, -4.234, -40.04),
    "10%": (-2.56677, -1.5384, -2.809, 0.0),
}


def adf_pvalue(stat: float) -> float:
    """MacKinnon (1994) approximate p-value of the ADF statistic (constant, one variable)."""
    if stat > ADF_TAU_MAX_C:
        return 1.0
    if stat < ADF_TAU_MIN_C:
        return 0.0
    coef = ADF_TAU_SMALLP_C if stat <= ADF_TAU_STAR_C else ADF_TAU_LARGEP_C
    return normal_cdf(sum(c * stat**i for i, c in enumerate(coef)))


def adf_critical_values(nobs: int) -> dict[str, float]:
    """MacKinnon (2010) critical values for a sample of ``nobs`` regression rows."""
    return {k: b0 + b1 / nobs + b2 / nobs**2 + b3 / nobs**3 for k, (b0, b1, b2, b3) in ADF_CRITICAL_C.items()}


def _gram(indexed: DataFrame, value: str, max_lag: int, start: int) -> np.ndarray:
    """Gram matrix of ``[1, y_{t-1}, dy_{t-1..t-max_lag}, dy_t]`` over rows with ``t >= start``."""
    width = max_lag + 3
    schema = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("s", T.DoubleType())])

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf[value].to_numpy(dtype=float)
        idx = pdf["idx"].to_numpy()
        own = pdf["own"].to_numpy()
        rows = []
        for pos in np.nonzero(own)[0]:
            t = idx[pos]
            if t < start or pos < max_lag + 1:
                continue
            dy = y[pos - max_lag : pos + 1][::-1] - y[pos - max_lag - 1 : pos][::-1]
            rows.append(np.concatenate(([1.0, y[pos - 1]], dy[1:], dy[:1])))
        if not rows:
            return pd.DataFrame({"pos": np.arange(width * width, dtype=np.int32), "s": np.zeros(width * width)})
        z = np.asarray(rows)
        g = z.T @ z
        return pd.DataFrame({"pos": np.arange(width * width, dtype=np.int32), "s": g.ravel()})

    sums = apply_blocks(indexed, [value], max_lag + 1, partial, schema).groupBy("pos").agg(F.sum("s").alias("s")).collect()
    g = np.zeros(width * width)
    for r in sums:
        g[r["pos"]] = r["s"]
    return g.reshape(width, width)


def _ols_from_gram(g: np.ndarray, cols: list[int], target: int, nobs: int) -> tuple[np.ndarray, float, np.ndarray]:
    xtx = g[np.ix_(cols, cols)]
    xty = g[cols, target]
    beta = np.linalg.solve(xtx, xty)
    ssr = float(g[target, target] - beta @ xty)
    return beta, max(ssr, 0.0), np.linalg.inv(xtx)


def adf_test(indexed: DataFrame, value: str, alpha: float = 0.05, max_lag: int | None = None) -> dict:
    """Augmented Dickey-Fuller test with a constant; lag order by AIC on a common sample.

    Regresses ``dy_t`` on ``1, y_{t-1}, dy_{t-1..t-p}``; the largest ``p`` is
    ``ceil(12 (n/100)^0.25)``. Candidate orders share the sample that the largest one
    allows; the chosen order is refitted on its own full sample.
    """
    n, _ = series_moments(indexed, value)
    if max_lag is None:
        max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    max_lag = max(0, min(n // 2 - 2, max_lag))
    width = max_lag + 3
    target = width - 1
    g = _gram(indexed, value, max_lag, start=max_lag + 1)
    nobs = int(round(g[0, 0]))
    best = None
    for p in range(max_lag + 1):
        cols = list(range(2 + p))
        _, ssr, _ = _ols_from_gram(g, cols, target, nobs)
        k = len(cols)
        llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1)
        aic = -2 * llf + 2 * k
        if best is None or aic < best[0]:
            best = (aic, p)
    icbest, lag = best
    g2 = _gram(indexed, value, lag, start=lag + 1)
    nobs2 = int(round(g2[0, 0]))
    cols = list(range(2 + lag))
    beta, ssr, inv = _ols_from_gram(g2, cols, lag + 2, nobs2)
    sigma2 = ssr / (nobs2 - len(cols))
    stat = float(beta[1] / math.sqrt(sigma2 * inv[1, 1]))
    pval = adf_pvalue(stat)
    crit = adf_critical_values(nobs2)
    return {
        "statistic": stat,
        "p_value": pval,
        "used_lag": lag,
        "nobs": nobs2,
        "crit_1pct": crit["1%"],
        "crit_5pct": crit["5%"],
        "crit_10pct": crit["10%"],
        "ic_best": icbest,
        "stationary": bool(pval < alpha),
    }


#: KPSS level-stationarity critical values (10%, 5%, 2.5%, 1%), Kwiatkowski et al. (1992).
KPSS_CRITICAL_LEVEL = ((0.10, 0.347), (0.05, 0.463), (0.025, 0.574), (0.01, 0.739))


def _running_sum_squares(indexed: DataFrame, value: str, mean: float) -> float:
    """``sum_t S_t^2`` with ``S_t`` the running sum of demeaned values, by blocks with carried offsets."""
    size = 8192
    blocks = indexed.groupBy(F.floor(F.col("idx") / size).alias("_b")).agg(F.sum(F.col(value) - F.lit(mean)).alias("_s"))
    offsets = blocks.select("_b", F.sum("_s").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_off")).fillna(
        {"_off": 0.0}
    )
    rows = join_small(indexed.withColumn("_b", F.floor(F.col("idx") / size)), offsets, ["_b"])
    schema = T.StructType([T.StructField("s", T.DoubleType())])

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        e = pdf[value].to_numpy(dtype=float) - mean
        run = pdf["_off"].to_numpy(dtype=float)[0] + np.cumsum(e)
        return pd.DataFrame({"s": [float(np.dot(run, run))]})

    return float(rows.groupBy("_b").applyInPandas(partial, schema).agg(F.sum("s")).first()[0])


def kpss_test(indexed: DataFrame, value: str, alpha: float = 0.05) -> dict:
    """KPSS test of level stationarity with the Hobijn et al. (1998) automatic Bartlett bandwidth."""
    n, mean = series_moments(indexed, value)
    cov_lags = int(n ** (2.0 / 9.0))
    s = lag_product_sums(indexed, value, mean, cov_lags)
    s0 = s[0] / n
    s1 = 0.0
    for i in range(1, cov_lags + 1):
        prod = s[i] / (n / 2.0)
        s0 += prod
        s1 += i * prod
    s_hat = s1 / s0
    gamma = 1.1447 * (s_hat * s_hat) ** (1.0 / 3.0)
    lags = min(int(gamma * n ** (1.0 / 3.0)), n - 1)
    sl = lag_product_sums(indexed, value, mean, lags) if lags > cov_lags else s
    lrv = sl[0] + sum(2 * (1 - i / (lags + 1.0)) * sl[i] for i in range(1, lags + 1))
    lrv /= n
    eta = _running_sum_squares(indexed, value, mean) / (n * n)
    stat = eta / lrv
    pvals = [p for p, _ in KPSS_CRITICAL_LEVEL]
    crits = [c for _, c in KPSS_CRITICAL_LEVEL]
    pval = float(np.interp(stat, crits, pvals))
    return {
        "statistic": float(stat),
        "p_value": pval,
        "lags": lags,
        "crit_10pct": 0.347,
        "crit_5pct": 0.463,
        "crit_2_5pct": 0.574,
        "crit_1pct": 0.739,
        "stationary": bool(pval >= alpha),
    }


def result_frame(spark: SparkSession, result: dict) -> DataFrame:
    """One-row DataFrame of a test result dictionary."""
    fields = []
    for k, v in result.items():
        t = T.BooleanType() if isinstance(v, bool) else T.LongType() if isinstance(v, int) else T.DoubleType()
        fields.append(T.StructField(k, t))
    return spark.createDataFrame([tuple(result.values())], T.StructType(fields))
