"""The incrementally merged hourly table equals the table built from all rows at once."""

from __future__ import annotations

import tempfile

import pytest

from pluvio.operators import incremental
from pluvio.operators.incremental import build_store, merge_new_rows, read_store
from pluvio.sources.readings import READINGS_SCHEMA, load_readings


def _reading(minute: int, published: str, value: float) -> dict:
    # Made-up readings of one station.
    return {
        "station_id": "WX000001",
        "variable": "rainfall",
        "timestamp": f"2024-02-01T10:{minute:02}:00+08:00",
        "update_timestamp": f"2024-02-01T{published}+08:00",
        "reading_value": value,
    }


def test_stopped_merge_and_late_row_at_the_mark(spark, tmp_path, monkeypatch):
    def table(rows):
        return spark.createDataFrame(rows, READINGS_SCHEMA)

    def stored():
        return [(r.value, r.n) for r in read_store(spark, store).collect()]

    store = f"{tmp_path}/store"
    rows = [_reading(0, "10:01:00", 1.0)]
    build_store(table(rows), store)
    rows.append(_reading(0, "10:01:00", 4.0))
    assert merge_new_rows(table(rows), store, f"{tmp_path}/late") == 1
    assert stored() == [(2.5, 2)]

    rows.append(_reading(30, "10:31:00", 0.5))
    write, written = incremental._write_partitions, []

    def stop_after_hours(df, path, mode="overwrite"):
        if written:
            raise RuntimeError("stopped")
        written.append(path)
        write(df, path, mode)

    monkeypatch.setattr(incremental, "_write_partitions", stop_after_hours)
    with pytest.raises(RuntimeError):
        merge_new_rows(table(rows), store, f"{tmp_path}/stopped")
    monkeypatch.setattr(incremental, "_write_partitions", write)
    merge_new_rows(table(rows), store, f"{tmp_path}/again")
    assert stored() == [(1.5, 3)]
    assert merge_new_rows(table(rows), store, f"{tmp_path}/twice") == 0


def test_merge_finds_touched_months_without_moving_the_store(spark, odd_dir, monkeypatch):
    """The store is not shuffled by month, which would bring a busy month into one task."""
    joined, plain = [], incremental.join_small

    def recorded(*args):
        out = plain(*args)
        joined.append(out._jdf.queryExecution().optimizedPlan().toString())
        return out

    monkeypatch.setattr(incremental, "join_small", recorded)
    raw, root = load_readings(spark, odd_dir), tempfile.mkdtemp(prefix="pluvio-merge-")
    build_store(raw, f"{root}/store", "2024-01-20 00:00:00")
    merge_new_rows(raw, f"{root}/store", f"{root}/m1")
    assert len(joined) == 2 and all("strategy=broadcast" in plan for plan in joined)
