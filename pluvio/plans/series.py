"""Jobs over the dense hourly series: imputation, splits, scaling, baselines and simple models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.timeparse import from_hour_index, hour_index
from pluvio.operators.features import calendar_dummies, delta, difference as differenced, elapsed_hours, lead_target, occurrence_label
from pluvio.operators.impute import causal_impute, forward_fill, rolling_mean_fill
from pluvio.operators.quality import gap_runs as runs_between
from pluvio.operators.rollup import hourly_means, spread_by
from pluvio.operators.split import split_at_time, split_by_fraction as fraction_split
from pluvio.plans.common import (
    STATION_HOURLY_CTE,
    VARIABLE_HOURLY_CTE,
    rainfall_hourly,
    station_hourly,
    variable_hourly,
)
from pluvio.sources.readings import load_readings, usable_readings

#: Start of the holdout period used by the evaluation jobs (local time).
HOLDOUT_START = "2024-01-01 00:00:00"

SERIES_KEYS = ["station_id", "variable"]


def _holdout() -> F.Column:
    return F.lit(HOLDOUT_START).cast("timestamp_ntz")


def persistence_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of a 'same as this hour' forecast of the next hour, per variable."""
    filled = forward_fill(variable_hourly(spark, tables_dir), ["variable"], "ts", ["value"])
    labelled = filled.withColumn("target", lead_target(["variable"], "ts", "value"))
    err = F.col("target") - F.col("value")
    return (
        labelled.where((F.col("ts") > _holdout()) & F.col("value").isNotNull() & F.col("target").isNotNull())
        .groupBy("variable")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))
    )


PERSISTENCE_BASELINE_SQL = "WITH" + VARIABLE_HOURLY_CTE + """,
filled AS (
  SELECT variable, ts, last_value(v IGNORE NULLS) OVER (PARTITION BY variable ORDER BY ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v FROM var_dense
),
labelled AS (SELECT *, lead(v) OVER (PARTITION BY variable ORDER BY ts) AS target FROM filled)
SELECT variable, count(*) AS n, avg(abs(target - v)) AS mae, sqrt(avg((target - v) * (target - v))) AS rmse
FROM labelled WHERE ts > TIMESTAMP '2024-01-01 00:00:00' AND v IS NOT NULL AND target IS NOT NULL
GROUP BY variable
"""


def impute_ffill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station series with gaps filled by the last observed value, never looking ahead."""
    series = station_hourly(spark, tables_dir).select(*SERIES_KEYS, "ts", "value")
    return forward_fill(series, SERIES_KEYS, "ts", ["value"], suffix="_f").withColumnRenamed("value_f", "filled")


IMPUTE_FFILL_SQL = "WITH" + STATION_HOURLY_CTE + """
SELECT station_id, variable, ts, value,
  last_value(value IGNORE NULLS) OVER (PARTITION BY station_id, variable ORDER BY ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
FROM station_hourly
"""


def impute_rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station series with gaps filled by the trailing 24-hour mean of observed values."""
    series = station_hourly(spark, tables_dir).select(*SERIES_KEYS, "ts", "value")
    return rolling_mean_fill(series, SERIES_KEYS, "ts", "value", 24, out="filled", dense=True)


IMPUTE_ROLLING_MEAN_SQL = "WITH" + STATION_HOURLY_CTE + """
SELECT station_id, variable, ts, value,
  coalesce(value, avg(value) OVER (PARTITION BY station_id, variable ORDER BY ts
    RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)) AS filled
FROM station_hourly
"""


def _observed_station_hours(spark: SparkSession, tables_dir: str, variable: str | None = None) -> DataFrame:
    raw = load_readings(spark, tables_dir)
    readings = raw.count()
    if variable is not None:
        raw = raw.where(F.col("variable") == variable)
    keys = ["station_id"] if variable is not None else SERIES_KEYS
    return hourly_means(usable_readings(raw), keys, readings)


def gap_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive missing hours in every station series, with start, end and length."""
    return runs_between(_observed_station_hours(spark, tables_dir), SERIES_KEYS)


GAP_RUNS_SQL = "WITH" + STATION_HOURLY_CTE + """,
holes AS (
  SELECT station_id, variable, ts,
    ts - to_hours(CAST(row_number() OVER (PARTITION BY station_id, variable ORDER BY ts) AS BIGINT)) AS grp
  FROM station_hourly WHERE value IS NULL
)
SELECT station_id, variable, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS hours
FROM holes GROUP BY station_id, variable, grp
"""


def rain_occurrence_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of observed hours with rain per station and month."""
    hours = _observed_station_hours(spark, tables_dir, "rainfall")
    month = F.date_format(from_hour_index("h"), "yyyy-MM")
    return hours.groupBy("station_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(F.col("value") > 0).alias("wet_hours")
    ).withColumn("rate", F.col("wet_hours") / F.col("hours"))


RAIN_OCCURRENCE_RATE_SQL = "WITH" + STATION_HOURLY_CTE + """
SELECT station_id, strftime(ts, '%Y-%m') AS month, count(*) AS hours,
  count(*) FILTER (WHERE value > 0) AS wet_hours, wet_hours / hours AS rate
FROM station_hourly WHERE variable = 'rainfall' AND value IS NOT NULL GROUP BY ALL
"""


def split_by_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station series split so the last fifth of its observed hours is the test set."""
    hours = station_hourly(spark, tables_dir).where(F.col("value").isNotNull()).select(*SERIES_KEYS, "ts", "value")
    return fraction_split(hours, SERIES_KEYS, "ts", 0.2)


SPLIT_BY_FRACTION_SQL = "WITH" + STATION_HOURLY_CTE + """,
ranked AS (
  SELECT station_id, variable, ts, value,
    row_number() OVER (PARTITION BY station_id, variable ORDER BY ts DESC) AS pos,
    count(*) OVER (PARTITION BY station_id, variable) AS n
  FROM station_hourly WHERE value IS NOT NULL
)
SELECT station_id, variable, ts, value, CASE WHEN pos <= floor(n * 0.2) THEN 'test' ELSE 'train' END AS split
FROM ranked
"""


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station series centred and scaled by its training-period mean and sample deviation."""
    series = station_hourly(spark, tables_dir).select(*SERIES_KEYS, "ts", "value")
    w = Window.partitionBy(*SERIES_KEYS)
    train_value = F.when(F.col("ts") < _holdout(), F.col("value"))
    scaled = series.select(
        *SERIES_KEYS, "ts", "value", F.avg(train_value).over(w).alias("center"), F.stddev_samp(train_value).over(w).alias("scale")
    )
    return scaled.withColumn("z", F.when(F.col("scale") != 0, (F.col("value") - F.col("center")) / F.col("scale")))


STANDARDIZE_SQL = "WITH" + STATION_HOURLY_CTE + """,
stats AS (
  SELECT station_id, variable,
    avg(value) FILTER (WHERE ts < TIMESTAMP '2024-01-01 00:00:00') AS center,
    stddev_samp(value) FILTER (WHERE ts < TIMESTAMP '2024-01-01 00:00:00') AS scale
  FROM station_hourly GROUP BY ALL
)
SELECT station_id, variable, ts, value, center, scale,
  CASE WHEN scale <> 0 THEN (value - center) / scale END AS z
FROM station_hourly JOIN stats USING (station_id, variable)
"""


def with_value_before(hours: DataFrame, distance: int, out: str) -> DataFrame:
    """Add each series' value exactly ``distance`` hours earlier as ``out``; null where that hour was not observed."""
    earlier = Window.partitionBy(*SERIES_KEYS).orderBy("h").rangeBetween(-distance, -distance)
    return spread_by(hours, *SERIES_KEYS).withColumn(out, F.first("value").over(earlier))


def seasonal_naive_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of a 'same hour yesterday' forecast for every station and variable.

    Only readings from the day before the holdout on are rolled up, once, and observed hours
    look back by time, so no dense grid is built.
    """
    recent = usable_readings(load_readings(spark, tables_dir)).where(F.col("ts") >= _holdout() - F.make_dt_interval(F.lit(1)))
    err = F.col("value") - F.col("forecast")
    return (
        with_value_before(hourly_means(recent, SERIES_KEYS), 24, "forecast")
        .where((F.col("h") >= hour_index(_holdout())) & F.col("forecast").isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))
    )


SEASONAL_NAIVE_BASELINE_SQL = "WITH" + STATION_HOURLY_CTE + """
SELECT a.station_id, a.variable, count(*) AS n, avg(abs(a.value - b.value)) AS mae,
  sqrt(avg((a.value - b.value) * (a.value - b.value))) AS rmse
FROM station_hourly a JOIN station_hourly b
  ON a.station_id = b.station_id AND a.variable = b.variable AND b.ts = a.ts - INTERVAL 24 HOUR
WHERE a.ts >= TIMESTAMP '2024-01-01 00:00:00' AND a.value IS NOT NULL AND b.value IS NOT NULL
GROUP BY ALL
"""


def ar1_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares AR(1) with intercept for every station series, on hours before the holdout.

    Pairs are adjacent hours with both values present; observed hours look back by
    time (no dense grid), and the fit is one aggregation per series.
    """
    hours = _observed_station_hours(spark, tables_dir).where(F.col("h") < hour_index(_holdout()))
    pairs = with_value_before(hours, 1, "x").where(F.col("x").isNotNull()).withColumnRenamed("value", "y")
    fit = pairs.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
    ).where((F.col("n") >= 3) & (F.col("vx") > 0))
    phi = F.col("cxy") / F.col("vx")
    sse = F.greatest(F.col("n") * (F.col("vy") - F.col("cxy") * F.col("cxy") / F.col("vx")), F.lit(0.0))
    return fit.select(
        *SERIES_KEYS,
        (F.col("my") - phi * F.col("mx")).alias("c"),
        phi.alias("phi"),
        (sse / (F.col("n") - 2)).alias("sigma2"),
        "n",
    )


AR1_BY_STATION_SQL = "WITH" + STATION_HOURLY_CTE + """,
pairs AS (
  SELECT a.station_id, a.variable, b.value AS x, a.value AS y
  FROM station_hourly a JOIN station_hourly b
    ON a.station_id = b.station_id AND a.variable = b.variable AND b.ts = a.ts - INTERVAL 1 HOUR
  WHERE a.ts < TIMESTAMP '2024-01-01 00:00:00' AND a.value IS NOT NULL AND b.value IS NOT NULL
),
fit AS (
  SELECT station_id, variable, count(*) AS n, regr_slope(y, x) AS phi, regr_intercept(y, x) AS c,
    var_pop(x) AS vx FROM pairs GROUP BY ALL
),
resid AS (
  SELECT p.station_id, p.variable, sum((y - c - phi * x) * (y - c - phi * x)) AS sse
  FROM pairs p JOIN fit f USING (station_id, variable) GROUP BY ALL
)
SELECT station_id, variable, c, phi, sse / (n - 2) AS sigma2, n
FROM fit JOIN resid USING (station_id, variable) WHERE n >= 3 AND vx > 0
"""


def latest_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's last 24 observed rainfall hours for scoring, with a history status."""
    hours = _observed_station_hours(spark, tables_dir, "rainfall")
    ranked = hours.select(
        "station_id",
        from_hour_index("h").alias("ts"),
        "value",
        F.row_number().over(Window.partitionBy("station_id").orderBy(F.col("h").desc())).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy("station_id")).alias("_n"),
    ).where(F.col("_rn") <= 24)
    return ranked.select(
        "station_id",
        "ts",
        "value",
        (F.least(F.col("_n"), F.lit(24)) - F.col("_rn") + 1).cast("int").alias("pos"),
        F.when(F.col("_n") >= 24, "ok").otherwise("insufficient_history").alias("status"),
    )


LATEST_WINDOW_SQL = "WITH" + STATION_HOURLY_CTE + """,
ranked AS (
  SELECT station_id, ts, value, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC) AS rn,
    count(*) OVER (PARTITION BY station_id) AS n
  FROM station_hourly WHERE variable = 'rainfall' AND value IS NOT NULL
)
SELECT station_id, ts, value, CAST(least(n, 24) - rn + 1 AS INTEGER) AS pos,
  CASE WHEN n >= 24 THEN 'ok' ELSE 'insufficient_history' END AS status
FROM ranked WHERE rn <= 24
"""


def station_tabular_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rainfall feature table of every station at once, for one model across many series."""
    hours = _observed_station_hours(spark, tables_dir, "rainfall")
    rows = hours.select("station_id", from_hour_index("h").alias("ts"), F.col("value").alias("rainfall"))
    keys = ["station_id"]
    feats = rows.select(
        "station_id",
        "ts",
        "rainfall",
        delta(keys, "ts", "rainfall").alias("rainfall_delta"),
        elapsed_hours(keys, "ts").alias("elapsed_time"),
        lead_target(keys, "ts", "rainfall").alias("target"),
    ).where(F.col("rainfall_delta").isNotNull() & F.col("target").isNotNull())
    feats = feats.select(
        *feats.columns, occurrence_label("target").alias("occurrence"), F.month("ts").alias("month"), F.hour("ts").alias("hour")
    )
    out = split_at_time(feats, "ts", HOLDOUT_START, boundary="both")
    return out.select(
        "station_id", "split", "ts", "rainfall", "rainfall_delta", "elapsed_time", "target", "occurrence", "month", "hour"
    )


STATION_TABULAR_FEATURES_SQL = "WITH" + STATION_HOURLY_CTE + """,
rows AS (
  SELECT station_id, ts, value AS rainfall FROM station_hourly WHERE variable = 'rainfall' AND value IS NOT NULL
),
feats AS (
  SELECT station_id, ts, rainfall,
    rainfall - lag(rainfall) OVER w AS rainfall_delta,
    coalesce(epoch(ts - lag(ts) OVER w) / 3600.0, 0.0) AS elapsed_time,
    lead(rainfall) OVER w AS target
  FROM rows WINDOW w AS (PARTITION BY station_id ORDER BY ts)
),
kept AS (
  SELECT *, CAST(CASE WHEN target > 0 THEN 1 ELSE 0 END AS INTEGER) AS occurrence,
    CAST(month(ts) AS INTEGER) AS month, CAST(hour(ts) AS INTEGER) AS hour
  FROM feats WHERE rainfall_delta IS NOT NULL AND target IS NOT NULL
)
SELECT station_id, 'train' AS split, ts, rainfall, rainfall_delta, elapsed_time, target, occurrence, month, hour
FROM kept WHERE ts <= TIMESTAMP '2024-01-01 00:00:00'
UNION ALL
SELECT station_id, 'test' AS split, ts, rainfall, rainfall_delta, elapsed_time, target, occurrence, month, hour
FROM kept WHERE ts >= TIMESTAMP '2024-01-01 00:00:00'
"""


def univariate_sides(hourly: DataFrame, keys: list[str], cutoff: str = HOLDOUT_START, method: str = "ffill") -> DataFrame:
    """Each key's hourly ``ts, value`` series split at ``cutoff`` (that hour is on both sides), every side imputed on its own.

    ``method`` is 'ffill' or 'rolling_mean'. Hours that stay without a value are dropped.
    """
    sides = split_at_time(hourly.select(*keys, "ts", "value"), "ts", cutoff, boundary="both")
    filled = causal_impute(sides, [*keys, "split"], "ts", "value", method)
    return filled.where(F.col("value").isNotNull()).select(*keys, "split", "ts", "value")


def univariate_prep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly rainfall series split at the holdout start, each side forward-filled on its own."""
    return univariate_sides(rainfall_hourly(spark, tables_dir), [])


UNIVARIATE_PREP_SQL = "WITH" + VARIABLE_HOURLY_CTE + """,
rain AS (SELECT ts, v FROM var_dense WHERE variable = 'rainfall'),
sides AS (
  SELECT 'train' AS split, ts, v FROM rain WHERE ts <= TIMESTAMP '2024-01-01 00:00:00'
  UNION ALL
  SELECT 'test' AS split, ts, v FROM rain WHERE ts >= TIMESTAMP '2024-01-01 00:00:00'
),
filled AS (
  SELECT split, ts, last_value(v IGNORE NULLS) OVER (PARTITION BY split ORDER BY ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value FROM sides
)
SELECT split, ts, value FROM filled WHERE value IS NOT NULL
"""


def difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly rainfall series after one regular and one 24-hour seasonal difference."""
    series = rainfall_hourly(spark, tables_dir)
    return differenced(series, [], "ts", "value", d=1, seasonal_d=1, period=24).select("ts", "diff")


DIFFERENCE_SQL = "WITH" + VARIABLE_HOURLY_CTE + """,
rain AS (SELECT ts, v FROM var_dense WHERE variable = 'rainfall'),
d AS (
  SELECT ts, v - lag(v, 1) OVER w - lag(v, 24) OVER w + lag(v, 25) OVER w AS diff
  FROM rain WINDOW w AS (ORDER BY ts)
)
SELECT ts, diff FROM d WHERE diff IS NOT NULL
"""
