"""Shared inputs of the named jobs and shared fragments of their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.rollup import dense_hourly_series, wide_panel
from pluvio.sources.readings import VARIABLES, load_readings, usable_readings

#: Reference SQL fragment: readings with the reading and publication times parsed to
#: local wall clock (UTC+8) and NaN values turned into null. Unparseable times are null.
PARSED_READINGS_CTE = r"""
parsed AS (
  SELECT station_id, variable, reading_value, reading_unit, "timestamp" AS raw_ts, update_timestamp,
    CASE
      WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\+08:00')
        THEN try_strptime(left("timestamp", 19), '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
        THEN try_strptime(left("timestamp", 19), '%Y-%m-%dT%H:%M:%S') + INTERVAL 8 HOUR
    END AS ts,
    CASE
      WHEN regexp_full_match(update_timestamp, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_strptime(update_timestamp, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(update_timestamp, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\+08:00')
        THEN try_strptime(left(update_timestamp, 19), '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(update_timestamp, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
        THEN try_strptime(left(update_timestamp, 19), '%Y-%m-%dT%H:%M:%S') + INTERVAL 8 HOUR
    END AS updated_at,
    CASE WHEN isnan(reading_value) THEN NULL ELSE reading_value END AS value
  FROM readings
)"""

#: Reference SQL fragment: per-variable hourly means of per-time means, observed hours only.
VARIABLE_HOURLY_CTE = PARSED_READINGS_CTE + """,
per_time AS (
  SELECT variable, ts, avg(value) AS v FROM parsed
  WHERE ts IS NOT NULL AND value IS NOT NULL GROUP BY variable, ts
),
hourly AS (
  SELECT variable, date_trunc('hour', ts) AS ts, avg(v) AS v FROM per_time GROUP BY 1, 2
),
var_grid AS (
  SELECT variable, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
  FROM hourly GROUP BY variable
),
var_dense AS (
  SELECT g.variable, g.ts, h.v FROM var_grid g LEFT JOIN hourly h USING (variable, ts)
)"""

#: Reference SQL fragment: the wide hourly panel, one column per variable.
PANEL_CTE = VARIABLE_HOURLY_CTE + """,
panel AS (
  SELECT ts,
    max(v) FILTER (WHERE variable = 'rainfall') AS rainfall,
    max(v) FILTER (WHERE variable = 'air_temperature') AS air_temperature,
    max(v) FILTER (WHERE variable = 'relative_humidity') AS relative_humidity,
    max(v) FILTER (WHERE variable = 'wind_speed') AS wind_speed,
    max(v) FILTER (WHERE variable = 'wind_direction') AS wind_direction
  FROM var_dense GROUP BY ts
)"""

#: Reference SQL fragment: the dense hourly series of every station and variable.
STATION_HOURLY_CTE = PARSED_READINGS_CTE + """,
st_per_time AS (
  SELECT station_id, variable, ts, avg(value) AS v, count(*) AS n FROM parsed
  WHERE ts IS NOT NULL AND value IS NOT NULL GROUP BY ALL
),
st_hourly AS (
  SELECT station_id, variable, date_trunc('hour', ts) AS ts, avg(v) AS v, sum(n) AS n
  FROM st_per_time GROUP BY 1, 2, 3
),
st_grid AS (
  SELECT station_id, variable, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
  FROM st_hourly GROUP BY station_id, variable
),
station_hourly AS (
  SELECT g.station_id, g.variable, g.ts, h.v AS value, coalesce(h.n, 0) AS n
  FROM st_grid g LEFT JOIN st_hourly h USING (station_id, variable, ts)
)"""


def variable_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense hourly mean-of-means series per variable: ``variable, ts, value, n``."""
    return dense_hourly_series(usable_readings(load_readings(spark, tables_dir)), ["variable"])


def station_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense hourly mean-of-means series per station and variable: ``station_id, variable, ts, value, n``."""
    raw = load_readings(spark, tables_dir)
    return dense_hourly_series(usable_readings(raw), ["station_id", "variable"], raw.count())


def rainfall_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city rainfall series of the hourly files: ``ts, value`` (null in empty hours)."""
    raw = load_readings(spark, tables_dir).where(F.col("variable") == "rainfall")
    return dense_hourly_series(usable_readings(raw), ["variable"]).select("ts", "value")


def station_rainfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense hourly rainfall series of every station: ``station_id, ts, value, n``."""
    raw = load_readings(spark, tables_dir)
    return dense_hourly_series(usable_readings(raw.where(F.col("variable") == "rainfall")), ["station_id"], raw.count())


def city_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide hourly panel: ``ts`` and one column per weather variable."""
    return wide_panel(variable_hourly(spark, tables_dir), VARIABLES).select("ts", *VARIABLES)
