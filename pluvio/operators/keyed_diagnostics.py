"""Stationarity tests and autocorrelations of many long series at once.

Every series is numbered in time order and cut into blocks that carry a halo of earlier values, so
one long series is spread over many tasks and thousands of short ones share a few jobs. A block
returns one sum per lag. All regressions of the Dickey-Fuller test follow from these sums and the
first and last few values of a series; the long-run variance of the KPSS test follows from running
sums that lie a bandwidth apart, whatever the bandwidth.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.series_stats import KPSS_CRITICAL_LEVEL, adf_pvalue, durbin_levinson

#: Values of a series that one task works on, without the halo.
BLOCK = 8192
#: Shorter series are not tested.
MIN_VALUES = 82

def longest_difference_lag(n: float) -> int:
    """Most lagged differences that the Dickey-Fuller regression of ``n`` values may have."""
    return math.ceil(12 * (n / 100) ** 0.25)


def numbered_series(values: DataFrame, keys: Sequence[str], order: str, value: str, bucket: Column) -> DataFrame:
    """Number every series from 0 and demean it: ``series`` (its keys), ``n``, ``varies``, ``idx``, ``e`` and the running sum ``run``.

    ``bucket`` must not fall as ``order`` rises. Rows are ranked inside buckets and moved by the
    sizes of the buckets before, so no series has to pass through one task.
    """
    rows = values.where(F.col(value).isNotNull()).select(F.struct(*keys).alias("series"), bucket.alias("bucket"), F.col(order).alias("at"), F.col(value).cast("double").alias("y"))
    whole = Window.partitionBy("series")
    before = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("series", "bucket").agg(F.count("*").alias("size"), F.sum("y").alias("sum"), F.min("y").alias("low"), F.max("y").alias("high"))
    offsets = sizes.select(
        "series", "bucket", F.sum("size").over(whole).alias("n"), (F.min("low").over(whole) < F.max("high").over(whole)).alias("varies"),
        (F.sum("sum").over(whole) / F.sum("size").over(whole)).alias("mean"),
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"), F.coalesce(F.sum("sum").over(before), F.lit(0.0)).alias("earlier"),
    )
    inside = Window.partitionBy("series", "bucket").orderBy("at")
    rows = rows.withColumn("nth", F.row_number().over(inside)).join(offsets, ["series", "bucket"]).withColumn("e", F.col("y") - F.col("mean"))
    run = F.col("earlier") - F.col("mean") * F.col("first") + F.sum("e").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select("series", "n", "varies", (F.col("first") + F.col("nth") - 1).alias("idx"), "e", run.alias("run"))


def lag_sums(numbered: DataFrame, lags: Column, block: int = BLOCK) -> DataFrame:
    """``series``, ``lag`` and ``s``, the sum of ``e[t] * e[t - lag]``, for lags from 0 to ``lags`` (a function of ``n``, below ``block``)."""
    rows = numbered.select("series", "idx", "e", lags.cast("int").alias("lags"), F.floor(F.col("idx") / block).alias("block"))
    halo = rows.where(F.col("idx") % block >= block - F.col("lags")).withColumn("block", F.col("block") + 1)

    def products(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("idx")
        e, lags = part["e"].to_numpy(), int(part["lags"].iloc[0])
        own = int(np.searchsorted(part["idx"].to_numpy(), key[1] * block))
        sums = [float(e[max(own, k) :] @ e[max(own, k) - k : max(len(e) - k, 0)]) if own < len(e) else 0.0 for k in range(lags + 1)]
        return pd.DataFrame({"series": [key[0]] * len(sums), "lag": range(len(sums)), "s": sums})

    fields = f"series {numbered.schema['series'].dataType.simpleString()}, lag int, s double"
    return rows.union(halo).groupBy("series", "block").applyInPandas(products, fields).groupBy("series", "lag").agg(F.sum("s").alias("s"))


def past_products(sums: np.ndarray, first: np.ndarray, last: np.ndarray, n: int, lags: int) -> np.ndarray:
    """Cross products of ``1, e[t], e[t-1], ..., e[t-lags]`` over all ``t`` from ``lags`` on.

    A sum over pairs of values at a distance differs from the series' lag sum only by the pairs at
    its two ends, which the ``first`` and ``last`` values give.
    """
    out = np.zeros((lags + 2, lags + 2))
    out[0, 0] = n - lags
    for distance in range(lags + 1):
        head = np.concatenate(([0.0], np.cumsum(first[distance:lags] * first[: lags - distance])))
        tail = np.concatenate(([0.0], np.cumsum((last[distance:] * last[: len(last) - distance])[::-1])))
        for i in range(lags + 1 - distance):
            out[1 + i, 1 + i + distance] = out[1 + i + distance, 1 + i] = sums[distance] - head[max(lags - i - distance, 0)] - tail[i]
    for i in range(lags + 1):
        out[0, 1 + i] = out[1 + i, 0] = -first[: lags - i].sum() - last[len(last) - i :].sum()
    return out


def regress(table: np.ndarray) -> tuple[list[float], bool]:
    """Regress the last variable of a cross-product ``table`` on the others, taken in one by one (sweep operator).

    The table ends with their inverse, coefficients and the residual sum of squares. Returns that
    sum after each variable, and whether all were independent; dependent ones are passed over.
    """
    scale, left, independent = np.diag(table).copy(), [], True
    for k in range(len(table) - 1):
        pivot = table[k, k]
        if pivot > 1e-9 * scale[k]:
            column, row = table[:, k].copy(), table[k] / pivot
            column[k] = 0
            table -= np.outer(column, row)
            table[k], table[:, k] = row, -column / pivot
            table[k, k] = 1 / pivot
        else:
            independent = False
        left.append(float(table[-1, -1]))
    return left, independent


def dickey_fuller(sums: np.ndarray, first: np.ndarray, last: np.ndarray, n: int) -> tuple:
    """Statistic, lagged differences and p-value of the augmented Dickey-Fuller test with a constant; all None without a unique solution.

    The number of lagged differences has the lowest AIC over the rows that the longest regression can use.
    """

    def products(lags: int) -> np.ndarray:
        """Cross products of the constant, the last value, ``lags`` earlier differences and the present one."""
        terms = np.zeros((lags + 3, lags + 3))
        terms[0, 0] = terms[1, 2] = 1
        for row, at in enumerate([*range(2, lags + 2), 1], start=2):
            terms[row, at : at + 2] = 1, -1
        return terms @ past_products(sums, first, last, n, lags + 1) @ terms.T

    most = longest_difference_lag(n)
    table = products(most)
    rows, spread = table[0, 0], table[-1, -1]
    left, _ = regress(table)
    aic = [rows * math.log(max(rest, 1e-14 * spread) / rows) + 2 * k for k, rest in enumerate(left[1:])] if spread > 0 else [0.0]
    lags = int(np.argmin(aic))
    table = products(lags)
    rows, spread = table[0, 0], table[-1, -1]
    left, independent = regress(table)
    free = rows - lags - 2
    if not independent or free <= 0 or left[-1] <= 1e-14 * spread:
        return None, None, None
    stat = float(table[1, -1] / math.sqrt(left[-1] / free * table[1, 1]))
    return stat, lags, adf_pvalue(stat)


def summarise(nlags: int):
    """A ``mapInPandas`` function from lag sums and end values to autocorrelations and the Dickey-Fuller test."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for series, n, sums, first, last in zip(frame["series"], frame["n"], frame["sums"], frame["first"], frame["last"], strict=True):
                r = sums[: nlags + 1] / sums[0]
                rows.append((series, r, durbin_levinson(r), *dickey_fuller(sums, first, last, int(n))))
            out = pd.DataFrame(rows, columns=["series", "acf", "pacf", "adf_stat", "adf_lags", "adf_p"])
            yield out.astype({"adf_stat": float, "adf_lags": "Int32", "adf_p": float}) if rows else out

    return run


def kpss_statistics(numbered: DataFrame, sums: DataFrame) -> DataFrame:
    """``series``, ``kpss_stat`` and ``kpss_lags`` of the test of level stationarity with automatic bandwidth.

    With Bartlett weights, the long-run variance is the mean square of all sums of ``kpss_lags + 1``
    values in a row. These are differences of running sums, so the bandwidth bounds no task.
    """
    near = F.col("lag").between(1, F.floor(F.pow("n", F.lit(2 / 9))))
    spread = F.sum(F.when(F.col("lag") == 0, F.col("s")).when(near, 2 * F.col("s")))
    slope = 2 * F.sum(F.when(near, F.col("lag") * F.col("s")).otherwise(0.0)) / F.nullif(spread, F.lit(0.0))
    width = F.least(F.floor(1.1447 * F.pow(slope * slope * F.first("n"), F.lit(1 / 3))), F.first("n") - 1).cast("int")
    widths = sums.groupBy("series").agg(width.alias("kpss_lags"))

    rows = numbered.join(widths, "series").select("series", "n", "idx", "run", "kpss_lags")
    ahead = rows.select("series", (F.col("idx") - F.col("kpss_lags") - 1).alias("idx"), F.col("run").alias("later"))
    pairs = rows.join(ahead, ["series", "idx"], "left")
    window = F.pow(F.coalesce("later", F.lit(0.0)) - F.col("run"), F.lit(2)) + F.when(F.col("idx") <= F.col("kpss_lags"), F.pow("run", F.lit(2))).otherwise(0.0)
    totals = pairs.groupBy("series", "n", "kpss_lags").agg(F.sum(window).alias("windows"), F.sum(F.pow("run", F.lit(2))).alias("runs"))
    stat = F.col("runs") * (F.col("kpss_lags") + 1) / (F.col("n") * F.nullif("windows", F.lit(0.0)))
    return totals.select("series", stat.alias("kpss_stat"), "kpss_lags")


def kpss_pvalue(stat: Column) -> Column:
    """P-value between the published levels, from 0.1 down to 0.01."""
    p = F.lit(KPSS_CRITICAL_LEVEL[0][0])
    for (high, near), (low, far) in zip(KPSS_CRITICAL_LEVEL, KPSS_CRITICAL_LEVEL[1:], strict=False):
        p = F.when(stat > near, F.greatest(F.lit(low), high - (stat - near) / (far - near) * (high - low))).otherwise(p)
    return F.when(stat.isNotNull(), p)


def series_diagnostics(values: DataFrame, keys: Sequence[str], order: str, value: str, bucket: Column, nlags: int = 40, block: int = BLOCK) -> DataFrame:
    """One row per series of ``values``: ``keys``, ``n``, ``acf``, ``pacf``, and the Dickey-Fuller and KPSS tests.

    Null values are left out and gaps closed, so lags count values. ``acf`` and ``pacf`` list lags
    0 to ``nlags``. Series of fewer than 82 values or of one value alone get nulls; so do the
    columns ``adf_*`` where the regression has no unique solution. Null keys form a series too.
    ``order`` should name each value of a series once; ``bucket`` must not fall as it rises.
    """
    numbered = numbered_series(values, keys, order, value, bucket).checkpoint()
    everyone = numbered.where("idx = 0").select("series", "n")
    tested = numbered.where(F.col("varies") & (F.col("n") >= MIN_VALUES))
    longest = F.ceil(12 * F.pow(F.col("n") / 100, F.lit(0.25))) + 2
    sums = lag_sums(tested, F.greatest(F.lit(nlags), longest, F.floor(F.pow("n", F.lit(2 / 9)))), block).join(everyone, "series").checkpoint()

    def end_values(rows: DataFrame, name: str) -> DataFrame:
        listed = F.array_sort(F.collect_list(F.struct("idx", "e")))
        return rows.groupBy("series").agg(F.transform(listed, lambda x: x["e"]).alias(name))

    listed = F.array_sort(F.collect_list(F.struct("lag", "s")))
    summed = sums.groupBy("series", "n").agg(F.transform(listed, lambda x: x["s"]).alias("sums"))
    ready = summed.join(end_values(tested.where(F.col("idx") < longest), "first"), "series").join(end_values(tested.where(F.col("idx") >= F.col("n") - longest), "last"), "series")
    series = numbered.schema["series"].dataType.simpleString()
    lagged = ready.mapInPandas(summarise(nlags), f"series {series}, acf array<double>, pacf array<double>, adf_stat double, adf_lags int, adf_p double")

    out = everyone.join(lagged, "series", "left").join(kpss_statistics(tested, sums), "series", "left").withColumn("kpss_p", kpss_pvalue(F.col("kpss_stat")))
    return out.select("series.*", "n", "acf", "pacf", "adf_stat", "adf_lags", "adf_p", "kpss_stat", "kpss_lags", "kpss_p")
