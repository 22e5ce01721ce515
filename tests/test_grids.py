"""Series on grids of their own step, and panels filled from neighbouring stations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from pluvio.functions.timeparse import hour_index
from pluvio.operators.neighbours import fill_from_neighbours
from pluvio.operators.rollup import regular_grid
from pluvio.plans.common import station_hourly

DAY = dt.datetime(2024, 2, 1)


def test_every_series_keeps_its_own_step(spark):
    minutes = {"five": [0, 5, 10, 12, 20, 25], "hour": [0, 60, 120, 300], "day": [0, 1440, 4320, 5760], "tie": [0, 10, 30, 40, 60], "lone": [7], None: [0, 1]}
    rows = [(k, DAY + dt.timedelta(minutes=m), float(m)) for k, times in minutes.items() for m in times] + [("five", DAY, 2.0), ("hour", None, 1.0), ("gone", DAY, None)]
    found = regular_grid(spark.createDataFrame(rows, "k string, ts timestamp_ntz, value double"), ["k"]).collect()
    steps = {"five": 5, "hour": 60, "day": 1440, "tie": 10, "lone": 60, None: 1}
    expected = set()
    for k, times in minutes.items():
        for m in range(times[0], times[-1] + 1, steps[k]):
            expected.add((k, DAY + dt.timedelta(minutes=m), steps[k] * 60, (1.0 if (k, m) == ("five", 0) else float(m)) if m in times else None))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_nearest_station_with_an_own_value_lends(spark):
    """Stations on the equator: b and d are equally far from c, e has no position, x is not registered."""
    stations = [("a", 0.0, 0.0), ("b", 0.0, 1.0), ("c", 0.0, 2.0), ("d", 0.0, 3.0), ("e", None, 2.0), ("far", 0.0, 179.0), ("west", 0.0, -177.0)]
    own = [("a", "t", 1, 1.0), ("d", "t", 1, 4.0), ("b", "t", 2, 2.0), ("d", "t", 2, 4.0), ("e", "t", 2, 9.0), ("e", "t", 3, 9.0), ("x", "t", 4, 7.0), ("far", "u", 2, 5.0), ("a", "u", 2, 6.0)]
    table = fill_from_neighbours(spark.createDataFrame(own, "station_id string, variable string, h long, value double"), spark.createDataFrame(stations, "station_id string, latitude double, longitude double"), ["t", "u"])
    found = {(r.station_id, r.h): (r.t, r.u, r.n_own) for r in table.withColumn("h", hour_index("ts")).collect()}
    assert len(found) == 7 * 3
    assert [found[s, 1][0] for s in "abcde"] == [1.0, 1.0, 4.0, 4.0, None]
    assert [found[s, 2][0] for s in "abcde"] == [2.0, 2.0, 2.0, 4.0, 9.0]
    assert [found[s, 3][0] for s in "abcde"] == [None, None, None, None, 9.0]
    assert found["west", 2] == (2.0, 5.0, 0) and found["a", 2] == (2.0, 6.0, 1) and found["e", 1] == (None, None, 0)
