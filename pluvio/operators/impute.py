"""Causal imputation: forward fill and trailing time-window means, never looking ahead."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.timeparse import hour_index


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    suffix: str = "",
    bucket: F.Column | None = None,
) -> DataFrame:
    """Replace each null by the last earlier non-null value of its column within the key; no limit.

    Leading nulls stay null. With ``suffix`` the filled values go to new columns
    ``<c><suffix>`` and the originals are kept.

    ``bucket`` (an expression of ``order`` that grows with it, such as the month)
    splits one long series into independent window partitions: each bucket fills
    itself, and a small per-bucket table of last values carries across bucket edges.
    Use it when a key holds a very long series, or when ``keys`` is empty.
    """
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return df.select(
            *df.columns, *[F.last(c, ignorenulls=True).over(w).alias(c + suffix if suffix else f"_ff_{c}") for c in columns]
        ).transform(lambda d: _settle(d, columns, suffix))
    part = [*keys, "_bucket"]
    with_bucket = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    inner = with_bucket.select(*with_bucket.columns, *[F.last(c, ignorenulls=True).over(w).alias(f"_in_{c}") for c in columns])
    last_in_bucket = with_bucket.groupBy(*part).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_end_{c}") for c in columns]
    )
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select(*part, *[F.last(f"_end_{c}", ignorenulls=True).over(wb).alias(f"_carry_{c}") for c in columns])
    joined = inner.join(carry, on=part, how="left")
    out = joined.select(
        *df.columns, *[F.coalesce(f"_in_{c}", f"_carry_{c}").alias(c + suffix if suffix else f"_ff_{c}") for c in columns]
    )
    return _settle(out, columns, suffix)


def _settle(df: DataFrame, columns: Sequence[str], suffix: str) -> DataFrame:
    if suffix:
        return df
    return df.select(*[F.col(f"_ff_{c}").alias(c) if c in columns else F.col(c) for c in df.columns if not c.startswith("_ff_")])


def rolling_mean_fill(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    column: str,
    window_hours: int = 24,
    out: str = "filled",
    dense: bool = False,
) -> DataFrame:
    """Fill nulls with the mean of observed values in the trailing window ``(ts - window, ts]``.

    Filled values never feed later fills, so gaps longer than the window stay partly
    null. The frame is a range over whole hours, so it counts time, not rows; with
    ``dense=True`` (one row per hour, no missing rows) the same frame is taken as the
    last ``window_hours`` rows, which is cheaper to evaluate.
    """
    if dense:
        w = Window.partitionBy(*keys).orderBy(ts).rowsBetween(-(window_hours - 1), 0)
    else:
        w = Window.partitionBy(*keys).orderBy(hour_index(ts)).rangeBetween(-(window_hours - 1), 0)
    return df.withColumn(out, F.coalesce(F.col(column), F.avg(column).over(w)))


IMPUTE_METHODS = ("ffill", "rolling_mean")


def causal_impute(df: DataFrame, keys: Sequence[str], ts: str, column: str, method: str = "ffill", window_hours: int = 24) -> DataFrame:
    """Impute ``column`` in place by ``method`` ('ffill' or 'rolling_mean'); other methods raise."""
    if method == "ffill":
        return forward_fill(df, keys, ts, [column])
    if method == "rolling_mean":
        return rolling_mean_fill(df, keys, ts, column, window_hours, out="_filled").drop(column).withColumnRenamed("_filled", column).select(*df.columns)
    raise ValueError(f"unknown imputation method {method!r}; expected one of {IMPUTE_METHODS}")
