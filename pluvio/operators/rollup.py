"""Hourly rollups: per-time means, hourly means of means, dense hourly grids and wide panels.

The hourly value is a mean of per-time means, not a pooled mean: first the
usable values at each exact reading time are averaged (across stations when
the key omits the station), then those per-time means are averaged within each
clock hour. Both levels aggregate partially before their shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.timeparse import from_hour_index, hour_index, ntz_from_micros, ntz_micros


def mean_by_timestamp(usable: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean and count of usable values per key and exact ``ts``."""
    return usable.groupBy(*keys, "ts").agg(
        F.avg("value").alias("value_mean"), F.count("value").alias("n")
    )


#: Readings that a task is to hold on average; more of them lead to more tasks, not to larger ones.
READINGS_PER_TASK = 1_000_000


def spread_by(df: DataFrame, *keys: str, readings: int = 0) -> DataFrame:
    """Rows of equal ``keys`` together, dealt out over all ``spark.sql.shuffle.partitions``, or over more if there are many ``readings``.

    A stated number of partitions is kept, while adaptive execution would pack small ones into a few
    tasks, each of which then has to hold a share of the data that grows with the input.
    """
    stated = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(stated, math.ceil(readings / READINGS_PER_TASK)), *keys)


def hourly_means(usable: DataFrame, keys: Sequence[str], readings: int = 0) -> DataFrame:
    """Observed hours only: per key and clock hour, the mean of per-time means and the row count.

    Output columns: ``keys..., h`` (hours since epoch), ``value``, ``n``. Readings of one station rarely
    share a time, so they are dealt out by hour and both means are taken where they arrive. Their number,
    ``readings``, keeps the tasks of large inputs small.
    """
    if "station_id" in keys:
        hours = spread_by(usable.withColumn("h", hour_index("ts")), *keys, "h", readings=readings)
        per_time = mean_by_timestamp(hours, [*keys, "h"])
    else:
        per_time = mean_by_timestamp(usable, keys).withColumn("h", hour_index("ts"))
    return per_time.groupBy(*keys, "h").agg(
        F.avg("value_mean").alias("value"), F.sum("n").alias("n")
    )


def densify_hours(observed: DataFrame, keys: Sequence[str], fill: dict[str, object] | None = None, readings: int = 0) -> DataFrame:
    """Add every missing hour between each key's first and last observed hour.

    ``observed`` has one row per (keys, ``h``). Missing hours get null in every other
    column, except those named in ``fill``. Each observed hour expands, in one pass,
    into itself and the empty hours up to the next observed hour of its key (a
    ``lead`` over the key's hours), so no global grid is built and nothing is joined.
    ``readings`` is the number of readings behind the hours, see :func:`spread_by`.
    """
    fill = fill or {}
    w = Window.partitionBy(*keys).orderBy("h")
    others = [c for c in observed.columns if c not in (*keys, "h")]
    nxt = spread_by(observed, *keys, readings=readings).withColumn("_until", F.coalesce(F.lead("h").over(w) - 1, F.col("h")))
    spread = nxt.select(
        *keys, *others, "h", F.posexplode(F.sequence(F.lit(0).cast("long"), F.col("_until") - F.col("h"))).alias("_k", "_step")
    )

    def cell(c: str) -> F.Column:
        empty = F.lit(fill.get(c)).cast(observed.schema[c].dataType)
        return F.when(F.col("_k") == 0, F.col(c)).otherwise(empty).alias(c)

    return spread.select(*keys, (F.col("h") + F.col("_step")).alias("h"), *[cell(c) for c in others])


def dense_hourly_series(usable: DataFrame, keys: Sequence[str], readings: int = 0) -> DataFrame:
    """Dense hourly mean-of-means series per key: ``keys..., ts, value, n`` (n = 0 in empty hours)."""
    dense = densify_hours(hourly_means(usable, keys, readings), keys, fill={"n": 0}, readings=readings)
    return dense.select(*keys, from_hour_index("h").alias("ts"), "value", "n")


def wide_panel(long: DataFrame, variables: Sequence[str], keys: Sequence[str] = (), name_col: str = "variable", value_col: str = "value") -> DataFrame:
    """Pivot a long hourly table into one column per variable, aligned on ``ts``.

    Equivalent to a full outer join of the per-variable series on time, in one shuffle.
    The variable names are declared, so no extra pass discovers them.
    """
    return (
        long.groupBy(*keys, "ts")
        .pivot(name_col, list(variables))
        .agg(F.max(value_col))
    )


def regular_grid(values: DataFrame, keys: Sequence[str], lone_step: int = 3600) -> DataFrame:
    """Put every series on a grid of its own step: ``keys``, ``ts``, ``step_s`` and ``value`` (null where the series has none).

    ``values`` has ``keys``, ``ts`` and ``value``; values at one time are averaged. The step, in
    seconds, is the most frequent distance between neighbouring times (the shortest of equally
    frequent ones), or ``lone_step`` for a single time. The grid starts at the first time; times
    off the grid give no row. Each value on the grid expands to itself and the empty times up to
    the next one, so no grid is built beside the data.
    """
    order = Window.partitionBy("series").orderBy("s")
    rows = values.where(F.col("ts").isNotNull() & F.col("value").isNotNull()).select(F.struct(*keys).alias("series"), F.floor(ntz_micros("ts") / 1_000_000).alias("s"), "value")
    means = rows.groupBy("series", "s").agg(F.avg("value").alias("value"))
    spaced = means.withColumn("gap", F.col("s") - F.lag("s").over(order))
    gaps = spaced.groupBy("series", "gap").agg(F.count("gap").alias("times"), F.min("s").alias("first"), F.max("s").alias("last"))
    step = F.coalesce(F.max_by("gap", F.struct("times", -F.col("gap"))), F.lit(lone_step)).cast("long").alias("step_s")
    grids = gaps.groupBy("series").agg(step, F.min("first").alias("first"), F.max("last").alias("last"))
    distance = F.col("s") - F.col("first")
    placed = means.join(grids, "series").where(distance % F.col("step_s") == 0).withColumn("nth", F.call_function("div", distance, F.col("step_s")))
    final = F.call_function("div", F.col("last") - F.col("first"), F.col("step_s"))
    until = F.coalesce(F.lead("nth").over(order) - 1, final)
    spread = placed.withColumn("until", until).select("*", F.explode(F.sequence("nth", "until")).alias("at"))
    ts = ntz_from_micros((F.col("first") + F.col("at") * F.col("step_s")) * 1_000_000)
    return spread.select("series.*", ts.alias("ts"), "step_s", F.when(F.col("at") == F.col("nth"), F.col("value")).alias("value"))
