"""Model inputs built from the wide hourly panel: tabular rows, lookback windows and encoder samples.

The panel is bounded by the number of hours in the observed span (about 8,800 a
year), not by the volume of readings, so its time-ordered windows stay small
however many readings feed it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.timeparse import from_hour_index, hour_index
from pluvio.operators.impute import forward_fill
from pluvio.operators.rollup import densify_hours
from pluvio.operators.features import calendar_dummies, delta, elapsed_hours, lead_target, occurrence_label
from pluvio.operators.split import split_at_time
from pluvio.plans.common import PANEL_CTE, city_panel
from pluvio.sources.readings import VARIABLES

HOLDOUT_START = "2024-01-01 00:00:00"
DELTAS = [f"{v}_delta" for v in VARIABLES]
CALENDAR = [f"m_{m}" for m in range(1, 13)] + [f"h_{h}" for h in range(24)]
#: Feature order of one sequence step (46 values).
SEQUENCE_FEATURES = [*VARIABLES, *DELTAS, *CALENDAR]
LOOKBACK = 24
BATCH_SIZE = 1024


def tabular_features(
    panel: DataFrame,
    keys: list[str] | None = None,
    columns: Sequence[str] = VARIABLES,
    target: str = "rainfall",
    horizon: int = 1,
    deltas: bool = True,
) -> DataFrame:
    """Panel rows of ``columns`` with deltas, elapsed time, the ``target`` column ``horizon`` rows ahead and all 36 calendar dummies.

    Offsets are taken over complete rows, so they span gaps; rows without a delta
    or a target (the first and the last of each key) are dropped.
    """
    keys = keys or []
    changes = [delta(keys, "ts", c).alias(f"{c}_delta") for c in columns] if deltas else []
    feats = panel.dropna(subset=list(columns)).select(
        *keys,
        "ts",
        *columns,
        *changes,
        elapsed_hours(keys, "ts").alias("elapsed_time"),
        lead_target(keys, "ts", target, horizon).alias("target"),
        *calendar_dummies("ts"),
    )
    return feats.dropna(subset=[*(f"{c}_delta" for c in columns if deltas), "target"])


def tabular_sides(panel: DataFrame, cutoff: str = HOLDOUT_START, **features) -> DataFrame:
    """:func:`tabular_features` split at ``cutoff``, with the cutoff row on both sides."""
    return split_at_time(tabular_features(panel, **features), "ts", cutoff, boundary="both")


def sequence_windows(
    panel: DataFrame, cutoff: str = HOLDOUT_START, lookback: int = LOOKBACK, batch_size: int = BATCH_SIZE, **features
) -> DataFrame:
    """Lookback windows over every column of :func:`tabular_sides` but the elapsed time, which stands apart."""
    rows = tabular_sides(panel, cutoff, **features).withColumn("occurrence", occurrence_label("target"))
    steps = [c for c in rows.columns if c not in ("split", "ts", "elapsed_time", "target", "occurrence")]
    return lookback_windows(rows, ["split"], steps, lookback, batch_size)


def tabular_prep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table for the tree model, split at 2024-01-01 with the cutoff row on both sides."""
    return tabular_sides(city_panel(spark, tables_dir)).select("split", "ts", *VARIABLES, *DELTAS, "elapsed_time", "target", *CALENDAR)


TABULAR_PREP_SQL = "WITH" + PANEL_CTE + """,
complete AS (SELECT * FROM panel WHERE rainfall IS NOT NULL AND air_temperature IS NOT NULL
  AND relative_humidity IS NOT NULL AND wind_speed IS NOT NULL AND wind_direction IS NOT NULL),
f AS (
  SELECT ts, rainfall, air_temperature, relative_humidity, wind_speed, wind_direction,
    rainfall - lag(rainfall) OVER w AS rainfall_delta,
    air_temperature - lag(air_temperature) OVER w AS air_temperature_delta,
    relative_humidity - lag(relative_humidity) OVER w AS relative_humidity_delta,
    wind_speed - lag(wind_speed) OVER w AS wind_speed_delta,
    wind_direction - lag(wind_direction) OVER w AS wind_direction_delta,
    coalesce(epoch(ts - lag(ts) OVER w) / 3600.0, 0.0) AS elapsed_time,
    lead(rainfall) OVER w AS target,
    """ + ",\n    ".join(f"CAST(month(ts) = {m} AS INTEGER) AS m_{m}" for m in range(1, 13)) + """,
    """ + ",\n    ".join(f"CAST(hour(ts) = {h} AS INTEGER) AS h_{h}" for h in range(24)) + """
  FROM complete WINDOW w AS (ORDER BY ts)
),
kept AS (SELECT * FROM f WHERE rainfall_delta IS NOT NULL AND target IS NOT NULL)
SELECT 'train' AS split, * FROM kept WHERE ts <= TIMESTAMP '2024-01-01 00:00:00'
UNION ALL
SELECT 'test' AS split, * FROM kept WHERE ts >= TIMESTAMP '2024-01-01 00:00:00'
"""


def lookback_windows(
    rows: DataFrame,
    keys: list[str],
    features: list[str],
    lookback: int = LOOKBACK,
    batch_size: int = BATCH_SIZE,
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Stride-one windows of ``lookback`` consecutive rows per key, labelled by their last row.

    ``x`` holds the rows' feature vectors oldest first, ``t`` their elapsed times;
    a key with n rows gives n - lookback + 1 windows, numbered into batches of
    ``batch_size`` in time order, or in a seeded hash order when ``shuffle_seed``
    is given (the same seed always gives the same batches).
    """
    w = Window.partitionBy(*keys).orderBy("ts")
    frame = w.rowsBetween(-(lookback - 1), 0)
    step = F.array(*[F.col(c).cast("float") for c in features])
    windows = rows.select(
        *keys,
        "ts",
        F.collect_list(step).over(frame).alias("x"),
        F.collect_list(F.col("elapsed_time").cast("float")).over(frame).alias("t"),
        F.col("target").cast("float").alias("target"),
        "occurrence",
    ).where(F.size("t") == lookback)
    order = w if shuffle_seed is None else Window.partitionBy(*keys).orderBy(F.xxhash64(F.lit(shuffle_seed), "ts"), "ts")
    numbered = windows.withColumn("_k", F.row_number().over(order))
    return numbered.withColumn("batch", F.floor((F.col("_k") - 1) / batch_size).cast("int")).drop("_k")


def sequence_prep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-hour lookback windows of 46 features with elapsed times, next-hour rainfall and occurrence labels."""
    return sequence_windows(city_panel(spark, tables_dir))


SEQUENCE_PREP_SQL = "WITH tab AS (" + TABULAR_PREP_SQL + """),
w AS (
  SELECT split, ts,
    list([""" + ", ".join(f"CAST({c} AS FLOAT)" for c in SEQUENCE_FEATURES) + """]) OVER win AS x,
    list(CAST(elapsed_time AS FLOAT)) OVER win AS t,
    CAST(target AS FLOAT) AS target, CAST(CASE WHEN target > 0 THEN 1 ELSE 0 END AS INTEGER) AS occurrence,
    row_number() OVER (PARTITION BY split ORDER BY ts) AS rn
  FROM tab WINDOW win AS (PARTITION BY split ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT split, ts, x, t, target, occurrence, CAST(floor((row_number() OVER (PARTITION BY split ORDER BY ts) - 1) / 1024) AS INTEGER) AS batch
FROM w WHERE len(t) = 24
"""

#: Covariates of the encoder model and the scaled target.
ENCODER_COVARIATES = ["wind_speed", "air_temperature", "wind_direction", "relative_humidity"]
ENCODER_WINDOW = 24
ENCODER_HORIZON = 1


def encoder_samples(panel: DataFrame, cutoff: str = HOLDOUT_START, window: int = ENCODER_WINDOW, horizon: int = ENCODER_HORIZON) -> DataFrame:
    """Encoder/decoder samples on a disjoint date split, scaled with training statistics only.

    Complete panel rows get an hourly ``time_idx`` from the series start. Each side
    (train before the cutoff, test from it) is laid on its own hourly grid and a
    missing step is filled from the last complete row of that side, never across
    the cutoff. A sample ends at an observed hour: its encoder holds the ``window``
    grid hours before the decoder's ``horizon`` hours, all inside the side.
    Rainfall and covariates are centred and scaled by the training mean and
    deviation; ``center`` and ``scale`` of the target travel with each sample for
    inversion. The decoder carries all but the target: ``time_idx``, month, hour and the
    covariates of its own hours, for models that are given a weather forecast.
    """
    cols = ["rainfall", *ENCODER_COVARIATES]
    complete = panel.dropna(subset=cols).withColumn("h", hour_index("ts")).checkpoint()
    start = complete.agg(F.min("h")).first()[0]
    sides = complete.withColumn("split", F.when(F.col("ts") < F.lit(cutoff).cast("timestamp_ntz"), "train").otherwise("test"))
    stats = sides.where(F.col("split") == "train").agg(
        *[F.avg(c).alias(f"mu_{c}") for c in cols], *[F.stddev_samp(c).alias(f"sd_{c}") for c in cols]
    ).first()
    observed = sides.select("split", "h", *cols, F.lit(True).alias("observed"))
    grid = forward_fill(densify_hours(observed, ["split"], fill={"observed": False}), ["split"], "h", cols)

    def scaled(c: str) -> F.Column:
        mu, sd = stats[f"mu_{c}"] or 0.0, stats[f"sd_{c}"] or 1.0
        return ((F.col(c) - F.lit(mu)) / F.lit(sd)).cast("float").alias(c)

    known = ["time_idx", "month", "hour", *ENCODER_COVARIATES]
    steps = grid.select(
        "split",
        from_hour_index("h").alias("ts"),
        (F.col("h") - F.lit(start)).alias("time_idx"),
        F.when(F.col("observed"), F.col("rainfall")).alias("actual"),
        F.struct(
            (F.col("h") - F.lit(start)).cast("float").alias("time_idx"),
            F.month(from_hour_index("h")).cast("float").alias("month"),
            F.hour(from_hour_index("h")).cast("float").alias("hour"),
            *[scaled(c) for c in cols],
        ).alias("step"),
    )
    total = window + horizon
    frame = Window.partitionBy("split").orderBy("time_idx").rowsBetween(-(total - 1), 0)
    samples = steps.select("split", "ts", "time_idx", "actual", F.collect_list("step").over(frame).alias("_steps")).where(
        (F.size("_steps") == total) & F.col("actual").isNotNull()
    )
    return samples.select(
        "split",
        "ts",
        "time_idx",
        F.slice("_steps", 1, window).alias("encoder"),
        F.transform(F.slice("_steps", window + 1, horizon), lambda s: F.struct(*[s[k].alias(k) for k in known])).alias("decoder"),
        F.lit(window).alias("encoder_length"),
        "actual",
        F.lit(float(stats["mu_rainfall"] or 0.0)).alias("center"),
        F.lit(float(stats["sd_rainfall"] or 1.0)).alias("scale"),
    )


def encoder_prep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoder/decoder samples (24 past, 1 future step) on a disjoint split at 2024-01-01."""
    return encoder_samples(city_panel(spark, tables_dir))
