"""Incremental upkeep of the dense station hourly table as new readings are published.

The store keeps three tables under one folder:

* ``per_time``: sum and count of usable values per (station, variable, exact time),
  so a late or republished reading changes its time's mean exactly;
* ``hourly``: the dense hourly series (mean of per-time means, usable row count),
  partitioned by variable and month;
* ``bounds`` and ``state``: each series's first and last hour, and the latest
  publication time already merged.

A merge looks up which times have rows published at or after the stored high-water
mark, sums all readings of those times afresh, and rewrites only the (variable, month)
partitions whose counts changed or whose series grew. Since sums are replaced and never
added to, a merge that stopped halfway can run again, and a row that arrives later with
the mark's own second is not lost. Running the same merge twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.timeparse import from_hour_index, hour_index, parse_local_time
from pluvio.operators.joins import join_small
from pluvio.operators.rollup import densify_hours
from pluvio.sources.readings import nan_to_null

KEYS = ["station_id", "variable"]


def _usable_with_publication(raw: DataFrame) -> DataFrame:
    rows = raw.select(
        *KEYS,
        parse_local_time("timestamp").alias("ts"),
        parse_local_time("update_timestamp").alias("updated_at"),
        nan_to_null("reading_value").alias("value"),
    )
    return rows.where(F.col("ts").isNotNull())


def _per_time(rows: DataFrame) -> DataFrame:
    usable = rows.where(F.col("value").isNotNull())
    return usable.groupBy(*KEYS, "ts").agg(F.sum("value").alias("s"), F.count("value").alias("c"))


def _hours_from_per_time(per_time: DataFrame) -> DataFrame:
    return per_time.groupBy(*KEYS, hour_index("ts").alias("h")).agg(
        F.avg(F.col("s") / F.col("c")).alias("value"), F.sum("c").alias("n")
    )


def _month(h: str = "h") -> F.Column:
    return F.date_format(from_hour_index(h), "yyyy-MM")


def _write_partitions(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("variable", "month")
        .parquet(path)
    )


def build_store(raw: DataFrame, folder: str, published_before: str | None = None) -> None:
    """First run: build the store from rows published before ``published_before`` (all rows if None)."""
    spark = raw.sparkSession
    rows = _usable_with_publication(raw)
    if published_before is not None:
        rows = rows.where(F.col("updated_at") < F.lit(published_before).cast("timestamp_ntz"))
    per_time = _per_time(rows)
    per_time.withColumn("month", F.date_format("ts", "yyyy-MM")).write.mode("overwrite").partitionBy("variable", "month").parquet(
        f"{folder}/per_time"
    )
    per_time = spark.read.parquet(f"{folder}/per_time").drop("month")
    dense = densify_hours(_hours_from_per_time(per_time), KEYS, fill={"n": 0})
    dense.withColumn("month", _month()).write.mode("overwrite").partitionBy("variable", "month").parquet(f"{folder}/hourly")
    dense.groupBy(*KEYS).agg(F.min("h").alias("first_h"), F.max("h").alias("last_h")).write.mode("overwrite").parquet(f"{folder}/bounds")
    hwm = rows.agg(F.max("updated_at").alias("merged_through"))
    hwm.write.mode("overwrite").parquet(f"{folder}/state")


def merge_new_rows(raw: DataFrame, folder: str, scratch: str) -> int:
    """Merge rows published since the store's high-water mark; returns the number of hours rewritten.

    ``scratch`` is a fresh folder for staging the rewritten partitions. The per-time sums tell
    what is merged, so they are written after the hours that follow from them.
    """
    spark = raw.sparkSession
    merged_through = spark.read.parquet(f"{folder}/state").first()["merged_through"]
    rows = _usable_with_publication(raw)
    fresh = rows if merged_through is None else rows.where(F.col("updated_at") >= F.lit(merged_through))
    sums = _per_time(rows.join(fresh.select(*KEYS, "ts").distinct(), [*KEYS, "ts"], "left_semi"))
    sums = sums.withColumn("month", F.date_format("ts", "yyyy-MM"))
    old_pt = spark.read.parquet(f"{folder}/per_time")
    delta = sums.join(old_pt, ["variable", "month", "station_id", "ts", "c"], "left_anti").checkpoint()
    if delta.isEmpty():
        return 0
    new_mark = fresh.agg(F.max("updated_at")).first()[0]
    in_parts = join_small(old_pt, delta.select("variable", "month").distinct(), ["variable", "month"], "left_semi")
    unchanged = in_parts.join(delta.select(*KEYS, "ts"), [*KEYS, "ts"], "left_anti")
    unchanged.unionByName(delta).write.mode("overwrite").partitionBy("variable", "month").parquet(f"{scratch}/per_time")
    staged_pt = spark.read.parquet(f"{scratch}/per_time")

    touched = delta.select(*KEYS, hour_index("ts").alias("h")).distinct()
    in_touched_hours = staged_pt.withColumn("h", hour_index("ts")).join(touched, [*KEYS, "h"], "left_semi").drop("h")
    recomputed = _hours_from_per_time(in_touched_hours)
    bounds = spark.read.parquet(f"{folder}/bounds")
    span = touched.groupBy(*KEYS).agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    joined = span.join(bounds, KEYS, "full")
    new_bounds = joined.select(
        *KEYS,
        F.least(F.col("lo"), F.col("first_h")).alias("first_h"),
        F.greatest(F.col("hi"), F.col("last_h")).alias("last_h"),
        F.col("first_h").alias("old_first"),
        F.col("last_h").alias("old_last"),
    ).checkpoint()
    before = new_bounds.where(F.col("old_first").isNull() | (F.col("first_h") < F.col("old_first"))).select(
        *KEYS, F.explode(F.sequence("first_h", F.coalesce(F.col("old_first") - 1, F.col("last_h")))).alias("h")
    )
    after = new_bounds.where(F.col("old_last").isNotNull() & (F.col("last_h") > F.col("old_last"))).select(
        *KEYS, F.explode(F.sequence(F.col("old_last") + 1, F.col("last_h"))).alias("h")
    )
    extension = before.unionByName(after).distinct()
    changed_keys = extension.unionByName(touched).distinct()
    changed = changed_keys.join(recomputed, [*KEYS, "h"], "left").select(
        *KEYS, "h", "value", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )
    changed = changed.withColumn("month", _month()).checkpoint()
    parts = changed.select("variable", "month").distinct()
    old_hourly = join_small(spark.read.parquet(f"{folder}/hourly"), parts, ["variable", "month"], "left_semi")
    kept = old_hourly.join(changed.select(*KEYS, "h"), [*KEYS, "h"], "left_anti")
    kept.unionByName(changed).write.mode("overwrite").partitionBy("variable", "month").parquet(f"{scratch}/hourly")
    _write_partitions(spark.read.parquet(f"{scratch}/hourly"), f"{folder}/hourly")
    new_bounds.select(*KEYS, "first_h", "last_h").write.mode("overwrite").parquet(f"{scratch}/bounds")
    spark.read.parquet(f"{scratch}/bounds").write.mode("overwrite").parquet(f"{folder}/bounds")
    _write_partitions(staged_pt, f"{folder}/per_time")
    spark.createDataFrame([(new_mark,)], "merged_through timestamp_ntz").write.mode("overwrite").parquet(f"{folder}/state")
    return changed.count()


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """The dense hourly table of a store: ``station_id, variable, ts, value, n``."""
    hourly = spark.read.parquet(f"{folder}/hourly")
    return hourly.select(*KEYS, from_hour_index("h").alias("ts"), "value", F.col("n").cast("long").alias("n"))
