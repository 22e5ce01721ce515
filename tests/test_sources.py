"""File sources: headed CSV readings, per-variable hourly files, and failure on empty folders."""

from __future__ import annotations

import tempfile

import pytest

from pluvio.plans.common import variable_hourly
from pluvio.sources.readings import READINGS_SCHEMA, read_readings
from pluvio.sources.series_files import read_named_series, write_named_series


def test_csv_readings_folder_and_empty_folder(spark, small_dir):
    root = tempfile.mkdtemp(prefix="pluvio-csv-")
    raw = spark.read.parquet(f"{small_dir}/readings.parquet")
    raw.repartition(3).write.option("header", True).csv(f"{root}/csv")
    back = read_readings(spark, f"{root}/csv", fmt="csv")
    assert back.schema == READINGS_SCHEMA
    assert back.count() == raw.count()
    with pytest.raises(FileNotFoundError):
        read_readings(spark, tempfile.mkdtemp(prefix="pluvio-empty-"), fmt="csv")


def test_named_series_round_trip(spark, small_dir):
    root = tempfile.mkdtemp(prefix="pluvio-named-")
    hourly = variable_hourly(spark, small_dir).select("variable", "ts", "value")
    write_named_series(hourly, root)
    back = read_named_series(spark, root)
    assert back.select("variable").distinct().count() == hourly.select("variable").distinct().count()
    assert hourly.exceptAll(back).count() == 0 and back.exceptAll(hourly).count() == 0
