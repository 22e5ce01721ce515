"""Hourly rollups against their reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from pluvio.operators.rollup import dense_hourly_series


def test_mean_of_means_and_empty_hour(spark):
    t = dt.datetime
    rows = [
        ("a", "x", t(2023, 1, 1, 0, 0), 0.0),
        ("b", "x", t(2023, 1, 1, 0, 0), 2.0),
        ("a", "x", t(2023, 1, 1, 0, 5), 10.0),
        ("a", "x", t(2023, 1, 1, 2, 10), 4.0),
    ]
    usable = spark.createDataFrame(rows, "station_id string, variable string, ts timestamp_ntz, value double")
    out = dense_hourly_series(usable, ["variable"]).orderBy("ts").collect()
    assert [r.ts for r in out] == [t(2023, 1, 1, 0), t(2023, 1, 1, 1), t(2023, 1, 1, 2)]
    assert out[0].value == pytest.approx(5.5)
    assert out[1].value is None and out[1].n == 0
    assert out[0].n == 3
