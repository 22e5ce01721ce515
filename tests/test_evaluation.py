"""Hidden-hour, backtest and combined-forecast jobs, scoring windows and the partitioned store."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.plans import evaluation, forecasts
from pluvio.sources.readings import write_partitioned_series


def test_partitioned_store_keeps_names_and_is_replaced(spark, tmp_path):
    names = ["Wind Speed ", "a/b=c%", "007", "", "x"]
    rows = [(n, dt.datetime(2023, 12, 31, 23), 0.1 + i) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "variable string, ts timestamp_ntz, value double")
    for _ in range(2):
        back = write_partitioned_series(df, str(tmp_path / "store"))
        assert sorted((r.variable, r.ts, r.value, r.year) for r in back.collect()) == sorted((*r, 2023) for r in rows)


def test_backtest_never_looks_past_midnight(spark):
    start = 473_352  # 2024-01-01 00:00 in hours since 1970
    values = np.random.default_rng(5).gamma(2.0, size=24 * 40)

    def run(v):
        rows = [("s", "rainfall", start + i, float(x)) for i, x in enumerate(v)]
        hours = spark.createDataFrame(rows, "station_id string, variable string, h long, value double")
        return {r.ts: r for r in evaluation.day_ahead_forecasts(hours).collect()}

    origin = dt.datetime(2024, 1, 31)
    plain, changed = run(values), run(np.where(np.arange(len(values)) >= 24 * 30, 99.0, values))
    assert len(plain) == len(values) - 24 and min(plain) == dt.datetime(2024, 1, 2)
    assert all(r.lower <= r.prediction <= r.upper for r in plain.values())
    for ts, r in plain.items():
        if ts < origin + dt.timedelta(days=1):
            assert (r.prediction, r.lower, r.upper) == (changed[ts].prediction, changed[ts].lower, changed[ts].upper)
    covered = np.mean([r.lower <= r.actual <= r.upper for r in plain.values() if r.ts >= dt.datetime(2024, 1, 15)])
    assert 0.85 < covered <= 1.0


def test_stacked_forecasts_lie_between_their_members(spark, tables_dir):
    out = evaluation.stacked_forecast(spark, tables_dir).toPandas()
    served = forecasts.counted_forecasts(evaluation.load_forecast_log(spark, tables_dir)).where("target_local >= '2024-01-01'")
    expected = served.groupBy("station_id", "target_local").agg(F.count_distinct("model").alias("n")).toPandas()
    merged = out.merge(expected, on=["station_id", "target_local"])
    assert len(out) == len(expected) == len(merged) and (merged["n"] == merged["n_models"]).all()
    assert ((out["lowest"] <= out["prediction"]) & (out["prediction"] <= out["highest"])).all()
    assert (out["n_models"] > 1).any() and out["actual"].notna().any()
