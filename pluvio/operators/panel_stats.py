"""Statistics over a wide hourly panel: correlations, histograms and Little's MCAR test.

Spark computes every pass over the rows; the final small solves work on fixed-size summaries
(a few means, covariances and per-pattern counts).
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.special import chi2_sf


def pairwise_correlation(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation and complete-pair count for every key and ordered pair of columns, long form.

    One aggregation computes the upper triangle; the lower triangle mirrors it so
    the matrix is exactly symmetric. Null when fewer than two pairs or a side is constant.
    """
    exprs = []
    pairs = list(itertools.combinations_with_replacement(columns, 2))
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        exprs += [
            F.count_if(both).alias(f"n{i}"),
            F.covar_samp(F.when(both, F.col(a)), F.when(both, F.col(b))).alias(f"c{i}"),
            F.var_samp(F.when(both, F.col(a))).alias(f"va{i}"),
            F.var_samp(F.when(both, F.col(b))).alias(f"vb{i}"),
        ]
    wide = df.groupBy(*keys).agg(*exprs)
    entries = []
    for i, (a, b) in enumerate(pairs):
        defined = (F.col(f"n{i}") >= 2) & (F.col(f"va{i}") > 0) & (F.col(f"vb{i}") > 0)
        value = F.lit(1.0) if a == b else F.try_divide(F.col(f"c{i}"), F.sqrt(f"va{i}") * F.sqrt(f"vb{i}"))
        corr = F.when(defined, value)
        entries.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), corr.alias("corr"), F.col(f"n{i}").cast("long").alias("n")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), corr.alias("corr"), F.col(f"n{i}").cast("long").alias("n")))
    return wide.select(*keys, F.explode(F.array(*entries)).alias("e")).select(*keys, "e.*")


def pair_histograms(complete: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Joint bin counts of every unordered pair (a <= b by name; a = b gives the marginal).

    Bins are equal-width between each column's minimum and maximum; the bounds
    are one small aggregate read back as literals.
    """
    bounds = complete.agg(*[F.min(c).alias(f"lo_{c}") for c in columns], *[F.max(c).alias(f"hi_{c}") for c in columns]).first()
    if bounds is None or bounds[f"lo_{columns[0]}"] is None:
        schema = "a string, b string, bin_a int, bin_b int, count bigint"
        return complete.sparkSession.createDataFrame([], schema)

    def bin_of(c: str) -> F.Column:
        lo, hi = float(bounds[f"lo_{c}"]), float(bounds[f"hi_{c}"])
        if hi == lo:
            return F.lit(0)
        return F.least(F.lit(bins - 1), F.floor(F.lit(float(bins)) * (F.col(c) - F.lit(lo)) / F.lit(hi - lo))).cast("int")

    binned = complete.select(*[bin_of(c).alias(c) for c in columns])
    ordered = sorted(columns)
    cells = [
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
        for a, b in itertools.combinations_with_replacement(ordered, 2)
    ]
    return binned.select(F.explode(F.array(*cells)).alias("c")).groupBy("c.a", "c.b", "c.bin_a", "c.bin_b").agg(
        F.count(F.lit(1)).alias("count")
    )


def missing_pattern_test(columns: int, alpha: float) -> Callable[[pd.DataFrame], tuple]:
    """Statistic, degrees of freedom, p-value and verdict from the patterns of missing values, one row each."""

    def test(patterns: pd.DataFrame) -> tuple:
        mean = patterns["mu"].iloc[0].astype(float)
        spread = np.zeros((columns, columns))
        spread[np.triu_indices(columns)] = np.nan_to_num(patterns["covariances"].iloc[0].astype(float))
        spread = np.triu(spread) + np.triu(spread, 1).T
        scale = np.sqrt(np.diag(spread))
        scale[scale == 0] = 1
        spread /= np.outer(scale, scale)
        d2, dof = 0.0, -int(np.linalg.matrix_rank(spread, tol=1e-10, hermitian=True))
        for pattern, n, means in zip(patterns["pattern"], patterns["n"], patterns["means"], strict=True):
            seen = [i for i in range(columns) if pattern >> i & 1]
            distance = (means.astype(float)[seen] - mean[seen]) / scale[seen]
            weight, axes = np.linalg.eigh(spread[np.ix_(seen, seen)])
            used = np.abs(weight) > 1e-10
            d2 += n * float(((distance @ axes)[used] ** 2 / weight[used]).sum())
            dof += int(used.sum())
        p = chi2_sf(d2, dof) if dof > 0 else 1.0
        return d2, dof, p, p > alpha

    return test


def little_mcar(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """Little's (1988) MCAR test with available-case means and pairwise-complete covariances, for every key.

    Rows with every column null are ignored. Returns ``keys``, ``d2``, ``df``, ``p_value`` and
    ``mcar``, one row per key. Constant, never observed and linearly dependent columns add nothing
    to the statistic or its degrees of freedom; where none are left, nothing speaks against chance
    and the p-value is 1. Without keys an empty table gives one such row too.
    """
    seen = F.when(F.greatest(*[F.col(c).isNotNull() for c in columns]), True)
    group = F.struct(*keys) if keys else F.struct(F.lit(0).alias("all"))
    rows = df.where(seen).select(group.alias("key"), *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)])
    names = [f"x{i}" for i in range(len(columns))]
    pairs = [F.covar_samp(F.when(F.col(b).isNotNull(), F.col(a)), F.when(F.col(a).isNotNull(), F.col(b))) for a, b in itertools.combinations_with_replacement(names, 2)]
    whole = rows.groupBy("key").agg(F.array(*[F.avg(c) for c in names]).alias("mu"), F.array(*pairs).alias("covariances"))
    mask = sum(F.col(c).isNotNull().cast("int") * (1 << i) for i, c in enumerate(names))
    patterns = rows.groupBy("key", mask.alias("pattern")).agg(F.count("*").alias("n"), F.array(*[F.avg(c) for c in names]).alias("means"))
    test = missing_pattern_test(len(columns), alpha)

    def run(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(key[0], *test(found))], columns=["key", "d2", "df", "p_value", "mcar"])

    fields = f"key {rows.schema['key'].dataType.simpleString()}, d2 double, df long, p_value double, mcar boolean"
    tested = patterns.join(whole, "key").groupBy("key").applyInPandas(run, fields)
    if keys:
        return tested.select("key.*", "d2", "df", "p_value", "mcar")
    first = [F.coalesce(F.first(c), F.lit(other)).alias(c) for c, other in (("d2", 0.0), ("df", 0), ("p_value", 1.0), ("mcar", True))]
    return tested.agg(*first)
