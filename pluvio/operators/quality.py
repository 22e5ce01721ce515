"""Data-quality reports over hourly series and panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.timeparse import from_hour_index


def gap_runs(observed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Runs of consecutive empty hours between observed hours of each key.

    ``observed`` holds one row per (keys, ``h``) that has a value. A series's range
    is its first to last observed hour, so every empty hour lies between two
    observed ones and each run is read off the step to the next observed hour; no
    dense grid is materialised.
    """
    w = Window.partitionBy(*keys).orderBy("h")
    steps = observed.select(*keys, "h", F.lead("h").over(w).alias("_next"))
    return steps.where(F.col("_next") > F.col("h") + 1).select(
        *keys,
        from_hour_index(F.col("h") + 1).alias("gap_start"),
        from_hour_index(F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("h") - 1).alias("hours"),
    )


def missingness_report(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null count and percent (half-up, 2 decimals) per column, highest first, ties by name."""
    counts = panel.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot("_rows", list(columns), "column", "missing")
    return long.select(
        "column",
        F.col("missing").cast("long").alias("missing"),
        F.round(F.col("missing").cast("decimal(20,0)") * 100 / F.col("_rows"), 2).cast("double").alias("percent"),
    ).orderBy(F.col("missing").desc(), F.col("column"))


def missing_points(panel: DataFrame, ts: str, columns: Sequence[str]) -> DataFrame:
    """Every (column, ts) where the column is null, marked at the column's minimum (0 if all null)."""
    long = panel.unpivot(ts, list(columns), "column", "value")
    floor = long.groupBy("column").agg(F.coalesce(F.min("value"), F.lit(0.0)).alias("marker"))
    holes = long.where(F.col("value").isNull()).select("column", ts)
    return holes.join(F.broadcast(floor), "column").select("column", ts, "marker")
