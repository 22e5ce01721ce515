"""Wall clocks across both clock changes of a year, whatever the session's own zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pluvio.functions.timeparse import parse_zoned_time, utc_to_zone, zone_to_utc
from pluvio.operators.split import split_at_time

BERLIN = "Europe/Berlin"
#: Clocks went from 02:00 to 03:00 on 31 March and from 03:00 back to 02:00 on 27 October.
CASES = {
    "2024-03-31T00:59:00Z": (3, 31, 1, 59),
    "2024-03-31T01:00:00Z": (3, 31, 3, 0),
    "2024-10-27T00:30:00Z": (10, 27, 2, 30),
    "2024-10-27T01:30:00Z": (10, 27, 2, 30),
    "2024-10-27T10:00:00+08:00": (10, 27, 3, 0),
    "2024-03-30T21:30:00-03:30": (3, 31, 3, 0),
    "2024-07-01 12:00:00": (7, 1, 12, 0),
}


@pytest.mark.parametrize("session", ["UTC", "America/New_York"])
def test_times_across_clock_changes(spark, session):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session)
    try:
        texts = [*CASES, "2024-07-01T12:00:00", "2024-02-30T12:00:00Z", "2024-07-01T12:00:00+99:00", "NaT", "", None]
        parsed = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("ts", parse_zoned_time("t", BERLIN)).collect()
        assert {r.t: r.ts for r in parsed} == {t: dt.datetime(2024, *CASES[t]) if t in CASES else None for t in texts}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_repeated_and_skipped_times(spark):
    clocks = [(10, 27, 2, 30), (3, 31, 2, 30), (10, 27, 3, 0), (1, 1, 0, 0)]
    rows = spark.createDataFrame([(dt.datetime(2024, *c),) for c in clocks], "ts timestamp_ntz").withColumn("utc", zone_to_utc("ts", BERLIN))
    found = rows.withColumn("back", utc_to_zone("utc", BERLIN)).collect()
    assert [r.utc for r in found] == [dt.datetime(2024, 10, 27, 0, 30), dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 10, 27, 2, 0), dt.datetime(2023, 12, 31, 23, 0)]
    assert [r.back for r in found] == [dt.datetime(2024, *c) for c in ((10, 27, 2, 30), (3, 31, 3, 30), (10, 27, 3, 0), (1, 1, 0, 0))]


def test_cutoff_with_an_offset(spark):
    rows = spark.range(6).select((F.lit("2024-03-31 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("ts"))
    cutoff = dt.datetime(2024, 3, 31, 1, 0, tzinfo=dt.timezone.utc)
    found = {r.ts.hour for r in split_at_time(rows, "ts", cutoff, "disjoint", zone=BERLIN).where("split = 'test'").collect()}
    assert found == {3, 4, 5}
