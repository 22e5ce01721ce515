"""Feature pipelines against reference SQL and hand-built fixtures."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.operators.features import calendar_dummies, elapsed_hours, lead_target
from pluvio.plans import features
from tests.compare import assert_same_keyed


def test_tabular_prep_matches_reference_sql(spark, tables_dir, duck):
    assert_same_keyed(features.tabular_prep(spark, tables_dir), duck, features.TABULAR_PREP_SQL, ["split", "ts"], rel=1e-9, abs_=1e-9)


def test_sequence_prep_matches_reference_sql(spark, tables_dir, duck):
    got = features.sequence_prep(spark, tables_dir).orderBy("split", "ts").toPandas()
    exp = duck.sql(features.SEQUENCE_PREP_SQL + " ORDER BY split, ts").df()
    assert len(got) == len(exp) > 0
    assert list(got.columns) == list(exp.columns)
    assert (got["split"].values == exp["split"].values).all()
    assert (got["batch"].values == exp["batch"].values).all()
    assert (got["occurrence"].values == exp["occurrence"].values).all()
    assert np.allclose(got["target"].astype(float), exp["target"].astype(float), rtol=1e-6)
    gx = np.stack([np.stack(v) for v in got["x"]])
    ex = np.stack([np.stack(v) for v in exp["x"]])
    assert gx.shape[1:] == (24, 46)
    assert np.allclose(gx, ex, rtol=1e-5, atol=1e-5)
    assert np.allclose(np.stack(got["t"]), np.stack(exp["t"]))


def hourly_ramp(spark, hours: int, *sensors: str):
    rows = [(dt.datetime(2023, 1, 1) + dt.timedelta(hours=i), *[float(i)] * len(sensors)) for i in range(hours)]
    return spark.createDataFrame(rows, "ts timestamp_ntz, " + ", ".join(f"{s} double" for s in sensors))


def test_two_sensor_windows(spark):
    panel = hourly_ramp(spark, 50, "sensor1", "sensor2")
    options = {"columns": ["sensor1", "sensor2"], "target": "sensor1", "deltas": False}
    windows = features.sequence_windows(panel, "2023-01-02", lookback=5, batch_size=8, **options).orderBy("ts").collect()
    train = [w for w in windows if w.split == "train"]
    assert len(train) == len(windows) - len(train) == 21
    assert {(len(w.x), len(w.x[0]), len(w.t)) for w in windows} == {(5, 38, 5)}
    assert [step[0] for step in train[0].x] == [0.0, 1.0, 2.0, 3.0, 4.0]
    assert train[0].t == [0.0, 1.0, 1.0, 1.0, 1.0] and train[0].target == 5.0
    assert [w.batch for w in train] == [0] * 8 + [1] * 8 + [2] * 5


def test_one_sensor_table_and_horizon(spark):
    panel = hourly_ramp(spark, 40, "sensor")
    options = {"columns": ["sensor"], "target": "sensor", "deltas": False}
    rows = features.tabular_sides(panel, "2023-01-01 20:00:00", **options).collect()
    assert sorted(r.split for r in rows) == ["test"] * 19 + ["train"] * 21
    assert all(r.target == r.sensor + 1 and r.m_1 == 1 and r.m_2 == 0 for r in rows)
    ahead = features.tabular_features(panel, horizon=3, **options).collect()
    assert len(ahead) == 37 and all(r.target == r.sensor + 3 for r in ahead)


def test_univariate_sides_fill_from_their_own_side(spark):
    from pluvio.plans.series import univariate_sides

    hours = [(dt.datetime(2023, 1, 1) + dt.timedelta(hours=i), None if i % 5 == 0 else float(i)) for i in range(48)]
    df = spark.createDataFrame(hours, "ts timestamp_ntz, value double")
    sides = univariate_sides(df, [], "2023-01-01 23:00:00").collect()
    train = {r.ts: r.value for r in sides if r.split == "train"}
    test = {r.ts: r.value for r in sides if r.split == "test"}
    assert (len(train), len(test)) == (23, 25)
    filled = {ts: v if v is not None else float(i - 1) for i, (ts, v) in enumerate(hours)}
    assert all(filled[ts] == v for ts, v in [*train.items(), *test.items()])
    means = univariate_sides(df, [], "2023-01-01 23:00:00", method="rolling_mean").where("split = 'train'").orderBy("ts").collect()
    assert means[4].value == pytest.approx((1 + 2 + 3 + 4) / 4)


def test_label_and_elapsed_span_gaps(spark):
    start = dt.datetime(2023, 1, 1)
    rows = [(start + dt.timedelta(hours=h), float(h)) for h in (0, 1, 5)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, v double")
    out = df.select("ts", elapsed_hours([], "ts").alias("e"), lead_target([], "ts", "v").alias("y")).orderBy("ts").collect()
    assert [r.e for r in out] == [0.0, 1.0, 4.0]
    assert out[1].y == 5.0


def test_calendar_dummies_use_local_time(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0),)], "ts timestamp_ntz")
    row = df.select(*calendar_dummies("ts")).first().asDict()
    assert row["m_1"] == 1 and row["h_0"] == 1 and sum(row.values()) == 2


def test_encoder_samples_are_disjoint_and_full(spark, tables_dir):
    out = features.encoder_prep(spark, tables_dir)
    rows = out.select("split", "ts", F.size("encoder").alias("ne"), F.size("decoder").alias("nd"), "encoder_length").collect()
    assert rows and all(r.ne == 24 and r.nd == 1 and r.encoder_length == 24 for r in rows)
    cutoff = dt.datetime(2024, 1, 1)
    assert all((r.ts < cutoff) == (r.split == "train") for r in rows)


def test_shuffled_batches_cover_every_window_once(spark):
    start = dt.datetime(2023, 1, 1)
    rows = [(start + dt.timedelta(hours=i), float(i), 1.0, float(i + 1), 0, "train") for i in range(60)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, s double, elapsed_time double, target double, occurrence int, split string")
    plain = features.lookback_windows(df, ["split"], ["s"], lookback=5, batch_size=8).orderBy("ts").collect()
    mixed = features.lookback_windows(df, ["split"], ["s"], lookback=5, batch_size=8, shuffle_seed=3).orderBy("ts").collect()
    again = features.lookback_windows(df, ["split"], ["s"], lookback=5, batch_size=8, shuffle_seed=3).orderBy("ts").collect()
    assert [r.ts for r in plain] == [r.ts for r in mixed]
    assert [r.batch for r in mixed] == [r.batch for r in again]
    assert [r.batch for r in mixed] != [r.batch for r in plain]
    sizes = {}
    for r in mixed:
        sizes[r.batch] = sizes.get(r.batch, 0) + 1
    assert max(sizes.values()) <= 8 and sum(sizes.values()) == 56
