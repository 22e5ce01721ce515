"""Seasonal models of every station's rainfall: a catalogue that refits only what changed, and the search for each station's order."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.functions.timeparse import from_hour_index, hour_index
from pluvio.models.catalogue import fingerprint, refresh_models
from pluvio.models.sarima import MODEL_FIELDS, SEASON, fit_one, fit_sarima, forecast_sarima, one_step_errors
from pluvio.operators.impute import forward_fill
from pluvio.operators.rollup import dense_hourly_series, hourly_means, spread_by
from pluvio.plans.common import PARSED_READINGS_CTE, station_rainfall
from pluvio.plans.series import HOLDOUT_START
from pluvio.sources.readings import load_readings, parse_readings
from pluvio.storage import run_folder

#: Fewest observed hours a station's model is fitted on.
LEAST_HOURS = 50


def refresh_station_models(spark: SparkSession, folder: str, readings: DataFrame, cutoff: str = HOLDOUT_START) -> DataFrame | None:
    """Bring the catalogue in ``folder`` up to date with rainfall ``readings`` (``station_id``, ``ts``, ``value``) before ``cutoff``.

    A station's model is fitted again only if its readings of the training time differ from those behind its
    newest model. Stations with fewer than 50 observed training hours get none.
    """
    training = readings.where(F.col("ts") < F.lit(cutoff).cast("timestamp_ntz")).select("station_id", "ts", "value").checkpoint()
    hours = hourly_means(training, ["station_id"]).groupBy("station_id").agg(
        F.count("*").alias("train_hours"), from_hour_index(F.min("h")).alias("first_ts"), from_hour_index(F.max("h")).alias("last_ts")
    )
    prints = training.groupBy("station_id").agg(fingerprint("ts", "value").alias("fingerprint"))
    seen = hours.where(F.col("train_hours") >= LEAST_HOURS).join(prints, "station_id")

    def fit(due: DataFrame) -> DataFrame:
        series = dense_hourly_series(training.join(due.select("station_id"), "station_id"), ["station_id"])
        return fit_sarima(forward_fill(series, ["station_id"], "ts", ["value"]), ["station_id"])

    return refresh_models(spark, folder, ["station_id"], seen, fit)


def model_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station model that two runs over growing readings fitted: at the start of 2024, and once late readings had come in.

    The newest models then forecast the first day of 2024 without another fit; the forecasts are stored beside them.
    """
    parsed = parse_readings(load_readings(spark, tables_dir)).where("variable = 'rainfall' and ts is not null and value is not null")
    folder = run_folder(spark, "model_catalogue")
    refresh_station_models(spark, folder, parsed.where(F.col("updated_at") < F.lit(HOLDOUT_START).cast("timestamp_ntz")))
    models = refresh_station_models(spark, folder, parsed)
    columns = "station_id string, run int, train_hours bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, current boolean"
    if models is None:
        return spark.createDataFrame([], columns)
    first = hour_index(F.lit(HOLDOUT_START).cast("timestamp_ntz"))
    day = models.where("current").select("station_id", F.explode(F.sequence(first, first + SEASON - 1)).alias("h"))
    future = day.select("station_id", from_hour_index("h").alias("ts"), F.lit(None).cast("double").alias("value"))
    forecast_sarima(models.where("current"), future, ["station_id"]).drop("actual").write.parquet(f"{folder}/forecasts")
    return models.select("station_id", "run", "train_hours", "first_ts", "last_ts", "current")


MODEL_CATALOGUE_SQL = "WITH" + PARSED_READINGS_CTE + """,
training AS (
  SELECT station_id, date_trunc('hour', ts) AS h, coalesce(updated_at < TIMESTAMP '2024-01-01 00:00:00', false) AS early
  FROM parsed WHERE variable = 'rainfall' AND value IS NOT NULL AND ts < TIMESTAMP '2024-01-01 00:00:00'
),
seen AS (
  SELECT station_id, count(DISTINCT h) FILTER (WHERE early) AS n1, min(h) FILTER (WHERE early) AS first1, max(h) FILTER (WHERE early) AS last1,
    count(DISTINCT h) AS n2, min(h) AS first2, max(h) AS last2, bool_and(early) AS unchanged
  FROM training GROUP BY station_id
)
SELECT station_id, 1 AS run, n1 AS train_hours, first1 AS first_ts, last1 AS last_ts, unchanged AS current FROM seen WHERE n1 >= 50
UNION ALL
SELECT station_id, 2, n2, first2, last2, true FROM seen WHERE n2 >= 50 AND NOT (n1 >= 50 AND unchanged)
"""


SEARCH_FIELDS = "station_id string, p int, q int, seasonal_p int, seasonal_q int, n bigint, rmse double, chosen boolean"


def compare_orders(start: pd.Timestamp) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Fit all 16 orders to one station's hours before ``start`` and measure their one-step errors on the observed hours after it."""
    names = [field.name for field in T.StructType.fromDDL(f"{SEARCH_FIELDS}, {MODEL_FIELDS}")]

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ts")
        y, none = rows["value"].to_numpy(float), np.zeros((len(rows), 0))
        train = (rows["ts"] < start).to_numpy()
        tested = ~train & rows["observed"].to_numpy()
        if (train & rows["observed"].to_numpy()).sum() < LEAST_HOURS or not tested.any():
            return pd.DataFrame(columns=names)
        found = []
        for p, q, seasonal_p, seasonal_q in itertools.product((0, 1), repeat=4):
            model = fit_one(y[train], none[train], (p, 1, q), (seasonal_p, 1, seasonal_q, SEASON))
            with np.errstate(all="ignore"):
                rmse = float(np.sqrt(np.mean(one_step_errors(model, y, none)[tested] ** 2)))
            found.append(model | {"p": p, "q": q, "seasonal_p": seasonal_p, "seasonal_q": seasonal_q, "rmse": min(rmse, 1e300) if rmse == rmse else 1e300})
        best = min(found, key=lambda m: (m["rmse"], m["p"] + m["q"] + m["seasonal_p"] + m["seasonal_q"], m["p"], m["q"], m["seasonal_p"]))
        table = pd.DataFrame(found).assign(
            station_id=rows["station_id"].iloc[0], n=int(tested.sum()), training_end=rows["ts"][train].iloc[-1], chosen=[m is best for m in found]
        )
        return table.assign(regressors=[[]] * len(table))[names]

    return search


def order_errors(filled: DataFrame, start: str) -> DataFrame:
    """Every order's error from ``start`` on, with its model, for each station of gap-free hours ``station_id, ts, value, observed``.

    A station has few rows but keeps a core busy for seconds, so stations are dealt out over all shuffle
    partitions instead of being packed by size.
    """
    return spread_by(filled, "station_id").groupBy("station_id").applyInPandas(compare_orders(pd.Timestamp(start)), f"{SEARCH_FIELDS}, {MODEL_FIELDS}")


def sarima_order_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of every order of the seasonal ARIMA on December 2023 at each station, and which one to use.

    The chosen models are stored with their parameters and forecast December from its first hour.
    """
    start, end = "2023-12-01 00:00:00", HOLDOUT_START
    hours = station_rainfall(spark, tables_dir).where(F.col("ts") < F.lit(end).cast("timestamp_ntz")).withColumn("observed", F.col("value").isNotNull())
    filled = forward_fill(hours.select("station_id", "ts", "value", "observed"), ["station_id"], "ts", ["value"]).checkpoint()
    folder = run_folder(spark, "sarima_order_search")
    order_errors(filled, start).write.parquet(f"{folder}/orders")
    orders = spark.read.parquet(f"{folder}/orders")
    december = filled.where(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    forecast_sarima(orders.where("chosen"), december, ["station_id"]).write.parquet(f"{folder}/forecasts")
    return orders.select("station_id", "p", "q", "seasonal_p", "seasonal_q", "n", "rmse", "chosen")
