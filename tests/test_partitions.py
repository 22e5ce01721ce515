"""Reading times are parsed once per row, and rows are dealt out over all shuffle partitions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pluvio.operators import rollup
from pluvio.operators.rollup import hourly_means
from pluvio.plans import common, evaluation, series, station_models
from pluvio.sources.readings import READINGS_SCHEMA, load_readings, usable_readings


def times_parsed(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE")


def partitions(df) -> int:
    return df.rdd.getNumPartitions()


def test_usable_readings_in_a_range_parse_their_time_once(spark):
    rows = usable_readings(spark.createDataFrame([], READINGS_SCHEMA))
    assert times_parsed(rows.where((F.col("ts") >= F.lit("2024-01-01").cast("timestamp_ntz")) & (F.hour("ts") < 12))) == 1


def test_station_hours_are_dealt_out(spark, small_dir):
    hours = hourly_means(usable_readings(load_readings(spark, small_dir)), series.SERIES_KEYS)
    assert partitions(hours) == 8
    assert partitions(series.with_value_before(hours, 1, "x")) == 8


def test_day_ahead_series_are_dealt_out(spark, small_dir):
    hours = hourly_means(usable_readings(load_readings(spark, small_dir)), series.SERIES_KEYS).select(*series.SERIES_KEYS, "h", "value")
    assert partitions(evaluation.day_ahead_forecasts(hours)) == 8


def test_stations_whose_orders_are_compared_are_dealt_out(spark):
    hours = spark.createDataFrame([], "station_id string, ts timestamp_ntz, value double, observed boolean")
    assert partitions(station_models.order_errors(hours, "2023-12-01")) == 8


@pytest.mark.parametrize("plan", [series.impute_ffill, series.impute_rolling_mean])
def test_filled_series_are_dealt_out(spark, small_dir, plan):
    assert partitions(plan(spark, small_dir)) == 8


@pytest.mark.parametrize("plan", [series.impute_ffill, series.impute_rolling_mean, common.station_rainfall])
def test_more_readings_are_dealt_out_over_more_tasks(spark, small_dir, monkeypatch, plan):
    monkeypatch.setattr(rollup, "READINGS_PER_TASK", 500)
    expected = math.ceil(load_readings(spark, small_dir).count() / 500)
    assert expected > 8
    assert partitions(plan(spark, small_dir)) == expected
