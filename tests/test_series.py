"""Series jobs against their reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pluvio.operators.features import difference_weights
from pluvio.operators.impute import causal_impute, forward_fill, rolling_mean_fill
from pluvio.operators.split import split_at_time, split_by_fraction
from pluvio.plans import series
from tests.compare import assert_same_keyed, assert_same_rows

CASES = [
    ("persistence_baseline", ["variable"]),
    ("impute_ffill", ["station_id", "variable", "ts"]),
    ("impute_rolling_mean", ["station_id", "variable", "ts"]),
    ("gap_runs", ["station_id", "variable", "gap_start"]),
    ("rain_occurrence_rate", ["station_id", "month"]),
    ("split_by_fraction", ["station_id", "variable", "ts"]),
    ("standardize", ["station_id", "variable", "ts"]),
    ("seasonal_naive_baseline", ["station_id", "variable"]),
    ("ar1_by_station", ["station_id", "variable"]),
    ("latest_window", ["station_id", "ts"]),
    ("station_tabular_features", ["station_id", "split", "ts"]),
    ("univariate_prep", ["split", "ts"]),
    ("difference", ["ts"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_matches_reference_sql(spark, tables_dir, duck, name, key):
    df = getattr(series, name)(spark, tables_dir)
    assert_same_keyed(df, duck, getattr(series, name.upper() + "_SQL"), key, rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("name,key", [c for c in CASES if c[0] in ("ar1_by_station", "gap_runs", "latest_window")])
def test_odd_rows_match_reference_sql(spark, odd_dir, duck_odd, name, key):
    df = getattr(series, name)(spark, odd_dir)
    assert_same_keyed(df, duck_odd, getattr(series, name.upper() + "_SQL"), key, rel=1e-7, abs_=1e-9)


def _hours(spark, values, start=dt.datetime(2023, 1, 1)):
    rows = [(start + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ts timestamp_ntz, value double")


def test_forward_fill_keeps_leading_nulls_and_has_no_limit(spark):
    df = _hours(spark, [None, 7.0] + [None] * 30 + [3.0])
    out = [r.value for r in forward_fill(df, [], "ts", ["value"]).orderBy("ts").collect()]
    assert out[0] is None and out[1:32] == [7.0] * 31 and out[32] == 3.0


def test_bucketed_forward_fill_equals_plain(spark):
    vals = [None, 1.0, None, None] + [None] * 100 + [2.0, None] + [None] * 50
    df = _hours(spark, vals)
    plain = forward_fill(df, [], "ts", ["value"]).orderBy("ts").collect()
    bucketed = forward_fill(df, [], "ts", ["value"], bucket=F.dayofyear("ts")).orderBy("ts").collect()
    assert plain == bucketed


def test_rolling_mean_window_is_trailing_24_hours(spark):
    # 7 at hour 0, then nulls to hour 25: hours 1-23 see it, 24 and 25 do not.
    df = _hours(spark, [7.0] + [None] * 25)
    out = [r.filled for r in rolling_mean_fill(df, [], "ts", "value").orderBy("ts").collect()]
    assert out[1:24] == [7.0] * 23 and out[24] is None and out[25] is None


def test_unknown_method_raises(spark):
    with pytest.raises(ValueError):
        causal_impute(_hours(spark, [1.0]), [], "ts", "value", method="spline")


def test_cutoff_row_on_both_sides(spark):
    df = _hours(spark, [float(i) for i in range(48)])
    out = split_at_time(df, "ts", "2023-01-01 23:00:00")
    assert out.where("split = 'train'").count() == 24 and out.where("split = 'test'").count() == 25
    disjoint = split_at_time(df, "ts", "2023-01-01 23:00:00", boundary="disjoint")
    assert disjoint.count() == 48


def test_tiny_split_keeps_everything_in_train(spark):
    df = _hours(spark, [1.0, 2.0, 3.0, 4.0]).withColumn("k", F.lit("a"))
    out = split_by_fraction(df, ["k"], "ts", 0.2)
    assert out.where("split = 'test'").count() == 0 and out.count() == 4


def test_difference_weights():
    assert difference_weights(1, 1, 24) == {0: 1, 1: -1, 24: -1, 25: 1}
    assert difference_weights(2) == {0: 1, 1: -2, 2: 1}
    assert difference_weights(0, 1, None) == {0: 1}


def test_split_then_impute_never_borrows_across_cutoff(spark):
    # F1-style series: value i, every fifth value null, cutoff at hour 23.
    vals = [None if i % 5 == 0 else float(i) for i in range(48)]
    df = split_at_time(_hours(spark, vals), "ts", "2023-01-01 23:00:00")
    filled = forward_fill(df, ["split"], "ts", ["value"]).where("value IS NOT NULL")
    train = filled.where("split = 'train'").count()
    test = filled.where("split = 'test'").count()
    assert (train, test) == (23, 25)
