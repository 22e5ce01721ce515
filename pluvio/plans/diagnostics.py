"""Stationarity, autocorrelation and lead-time diagnostics of the city's and every station's hourly series.

Empty hours are dropped before tests and autocorrelations, so their lags count values, not hours.
Series are numbered and split into blocks by Spark, never collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.timeparse import hour_index
from pluvio.operators.blocks import consecutive_index
from pluvio.operators.keyed_diagnostics import series_diagnostics
from pluvio.operators.rollup import hourly_means
from pluvio.operators.series_stats import acf_values, adf_test as adf, bartlett_bands, durbin_levinson, kpss_test as kpss, result_frame
from pluvio.plans.common import STATION_HOURLY_CTE, VARIABLE_HOURLY_CTE, rainfall_hourly
from pluvio.sources.readings import load_readings, usable_readings

MAX_LAGS = 40


def rainfall_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed hourly rainfall numbered 0.. in time order: ``idx, ts, value``."""
    rain = rainfall_hourly(spark, tables_dir).where(F.col("value").isNotNull())
    return consecutive_index(rain, "ts", F.floor(hour_index("ts") / 720)).checkpoint()


def acf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autocorrelation of hourly rainfall up to 40 lags with Bartlett 95% bands."""
    n, r = acf_values(rainfall_values(spark, tables_dir), "value", MAX_LAGS)
    half = bartlett_bands(r, n)
    rows = [(k, float(r[k]), float(r[k] - half[k]), float(r[k] + half[k])) for k in range(MAX_LAGS + 1)]
    return spark.createDataFrame(rows, "lag int, acf double, lower double, upper double")


ACF_SQL = "WITH" + VARIABLE_HOURLY_CTE + """,
y AS (SELECT row_number() OVER (ORDER BY ts) AS i, v FROM var_dense WHERE variable = 'rainfall' AND v IS NOT NULL),
m AS (SELECT avg(v) AS ybar, count(*) AS n, sum((v - avg_v) * (v - avg_v)) AS ss FROM y, (SELECT avg(v) AS avg_v FROM y) GROUP BY ALL),
lags AS (SELECT unnest(range(0, 41)) AS k),
r AS (
  SELECT k, sum((a.v - m.ybar) * (b.v - m.ybar)) / any_value(m.ss) AS r
  FROM lags JOIN y a ON true JOIN y b ON b.i = a.i - k, m GROUP BY k
),
bands AS (
  SELECT a.k, a.r, CASE WHEN a.k = 0 THEN 0.0 ELSE
    1.96 * sqrt((1 + 2 * coalesce(sum(b.r * b.r) FILTER (WHERE b.k >= 1 AND b.k < a.k), 0)) / any_value(m.n)) END AS half
  FROM r a JOIN r b ON true, m GROUP BY a.k, a.r
)
SELECT CAST(k AS INTEGER) AS lag, r AS acf, r - half AS lower, r + half AS upper FROM bands
"""


def pacf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial autocorrelation of hourly rainfall up to 40 lags (Yule-Walker) with 95% bands."""
    n, r = acf_values(rainfall_values(spark, tables_dir), "value", MAX_LAGS)
    p = durbin_levinson(r)
    band = 1.96 / n**0.5
    rows = [(k, float(p[k]), 0.0 if k == 0 else float(band)) for k in range(MAX_LAGS + 1)]
    return spark.createDataFrame(rows, "lag int, pacf double, band double")


def adf_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test (constant, AIC lag choice) on hourly rainfall, at alpha 0.05."""
    return result_frame(spark, adf(rainfall_values(spark, tables_dir), "value", alpha=0.05))


def kpss_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPSS level-stationarity test with automatic bandwidth on hourly rainfall, at alpha 0.05."""
    return result_frame(spark, kpss(rainfall_values(spark, tables_dir), "value", alpha=0.05))



def station_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autocorrelations, Dickey-Fuller and KPSS tests of every station's hourly series, to choose differencing and model orders."""
    keys = ["station_id", "variable"]
    hours = hourly_means(usable_readings(load_readings(spark, tables_dir)), keys)
    return series_diagnostics(hours, keys, "h", "value", F.floor(F.col("h") / 720))


def station_rain_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each variable of a station goes with the station's rainfall 1 to 25 hours later.

    ``lag`` 0 stands for the next hour. Hours are matched by the clock, so gaps shift nothing.
    Every value meets the station's rainfall of the 25 hours after it in one pass over the station.
    """
    hours = hourly_means(usable_readings(load_readings(spark, tables_dir)), ["station_id", "variable"])
    rain = F.when(F.col("variable") == "rainfall", F.struct("h", F.col("value").alias("rain")))
    later = F.collect_list(rain).over(Window.partitionBy("station_id").orderBy("h").rangeBetween(1, 25))
    pairs = hours.withColumn("later", later).select("station_id", "variable", "value", F.col("h").alias("at"), F.inline("later"))
    varied = (F.min("value") < F.max("value")) & (F.min("rain") < F.max("rain"))
    corr = F.try_divide(F.covar_pop("value", "rain"), F.stddev_pop("value") * F.stddev_pop("rain"))
    lag = (F.col("h") - F.col("at") - 1).cast("int").alias("lag")
    return pairs.groupBy("station_id", "variable", lag).agg(F.count("*").alias("n"), F.when(varied, corr).alias("corr"))


STATION_RAIN_SIGNALS_SQL = "WITH" + STATION_HOURLY_CTE + """,
y AS (SELECT station_id, variable, ts, value FROM station_hourly WHERE value IS NOT NULL)
SELECT x.station_id, x.variable, CAST(k.lag AS INTEGER) AS lag, count(*) AS n,
  CASE WHEN min(x.value) < max(x.value) AND min(r.value) < max(r.value) THEN corr(x.value, r.value) END AS corr
FROM y x CROSS JOIN (SELECT unnest(range(0, 25)) AS lag) k
JOIN y r ON r.station_id = x.station_id AND r.variable = 'rainfall' AND r.ts = x.ts + to_hours(k.lag + 1)
GROUP BY ALL
"""
