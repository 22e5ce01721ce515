"""Train/test splits: at a time cutoff, or by the last fraction of each series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cutoff(cutoff: str | dt.datetime, zone: str) -> F.Column:
    if isinstance(cutoff, dt.datetime) and cutoff.tzinfo:
        cutoff = cutoff.astimezone(ZoneInfo(zone)).replace(tzinfo=None)
    return F.lit(str(cutoff)).cast("timestamp_ntz")


def split_at_time(df: DataFrame, ts: str, cutoff: str | dt.datetime, boundary: str = "both", zone: str = "Asia/Singapore") -> DataFrame:
    """Label rows 'train' (ts <= cutoff) and 'test' (ts >= cutoff) in a ``split`` column.

    ``boundary='both'`` puts a row exactly at the cutoff on both sides (it appears
    twice); ``boundary='disjoint'`` makes train ``ts < cutoff``. A cutoff with an offset of its own
    is moved to the wall clock of ``zone``, in which ``ts`` is given.
    """
    c = _cutoff(cutoff, zone)
    if boundary == "disjoint":
        return df.withColumn("split", F.when(F.col(ts) < c, "train").otherwise("test"))
    if boundary != "both":
        raise ValueError("boundary must be 'both' or 'disjoint'")
    sides = F.when(F.col(ts) < c, F.array(F.lit("train"))).when(F.col(ts) > c, F.array(F.lit("test"))).otherwise(
        F.array(F.lit("train"), F.lit("test"))
    )
    return df.withColumn("split", F.explode(sides))


def split_by_fraction(df: DataFrame, keys: Sequence[str], ts: str, test_size: float = 0.2) -> DataFrame:
    """The last ``floor(n * test_size)`` rows of each key by time are 'test', the rest 'train'.

    When that count is 0 every row is train and the test side is empty.
    """
    w = Window.partitionBy(*keys)
    ranked = df.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn(
        "_pos", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(ts).desc()))
    )
    n_test = F.floor(F.col("_n") * F.lit(test_size))
    return ranked.withColumn("split", F.when(F.col("_pos") <= n_test, "test").otherwise("train")).drop("_n", "_pos")
