"""Comparing a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp,)):
        return None if pd.isna(v) else v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, rel, abs_) for x, y in zip(a, b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    if isinstance(a, (bool, np.bool_)) or isinstance(b, (bool, np.bool_)):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(spark_df, duck_rel, key=None, rel=1e-9, abs_=1e-9, columns=None):
    """Spark and DuckDB results hold the same rows (as a multiset), floats within tolerance."""
    left = spark_df.toPandas()
    right = duck_rel.df() if hasattr(duck_rel, "df") else duck_rel
    columns = list(columns or left.columns)
    assert list(right.columns)[: len(columns)] == columns or set(columns) <= set(right.columns), (
        f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    )
    a = sorted(rows_of(left, columns), key=lambda r: _sort_key(r if key is None else [r[columns.index(k)] for k in key]))
    b = sorted(rows_of(right, columns), key=lambda r: _sort_key(r if key is None else [r[columns.index(k)] for k in key]))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert all(_close(u, v, rel, abs_) for u, v in zip(x, y)), f"row {i} differs:\n spark  {x}\n duckdb {y}"


_FLOAT_TYPES = ("DOUBLE", "FLOAT", "REAL", "DECIMAL")


def q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def assert_same_keyed(spark_df, con, sql, key, rel=1e-9, abs_=1e-9):
    """Like :func:`assert_same_rows` for large keyed results: the comparison runs inside DuckDB.

    Both sides are joined on ``key``; every other column must agree (floats within
    tolerance, nulls matching nulls) and no key may be missing on either side.
    """
    left = spark_df.toArrow()
    con.register("spark_side", left)
    con.execute(f"CREATE OR REPLACE TEMP TABLE duck_side AS {sql}")
    cols = [f.name for f in left.schema]
    duck_cols = [r[0] for r in con.execute("DESCRIBE duck_side").fetchall()]
    assert cols == duck_cols, f"columns differ: {cols} vs {duck_cols}"
    types = {r[0]: r[1] for r in con.execute("DESCRIBE duck_side").fetchall()}
    n_left = con.execute("SELECT count(*) FROM spark_side").fetchall()[0][0]
    n_right = con.execute("SELECT count(*) FROM duck_side").fetchall()[0][0]
    assert n_left == n_right, f"row counts differ: spark {n_left} vs duckdb {n_right}"
    dup = con.execute(
        f"SELECT count(*) FROM (SELECT {', '.join(q(k) for k in key)} FROM spark_side GROUP BY ALL HAVING count(*) > 1)"
    ).fetchall()[0][0]
    assert dup == 0, "key repeats in the Spark result"
    on = " AND ".join(f"s.{q(k)} IS NOT DISTINCT FROM d.{q(k)}" for k in key)
    checks = []
    for c in cols:
        if c in key:
            continue
        qc = q(c)
        if any(types[c].startswith(t) for t in _FLOAT_TYPES):
            checks.append(
                f"NOT ((s.{qc} IS NULL AND d.{qc} IS NULL) OR (isnan(s.{qc}) AND isnan(d.{qc})) OR "
                f"abs(s.{qc} - d.{qc}) <= {abs_} + {rel} * abs(d.{qc}))"
            )
        else:
            checks.append(f"s.{qc} IS DISTINCT FROM d.{qc}")
    k0 = q(key[0])
    bad_cond = " OR ".join([f"s.{k0} IS NULL AND d.{k0} IS NOT NULL"] + [f"({c})" for c in checks])
    bad = con.execute(
        f"SELECT * FROM spark_side s FULL OUTER JOIN duck_side d ON {on} WHERE "
        f"(d.{k0} IS NULL AND s.{k0} IS NOT NULL) OR {bad_cond} LIMIT 5"
    ).fetchall()
    assert not bad, f"rows differ, for example: {bad}"


def assert_same_multiset(spark_df, con, sql, digits=9):
    """Unkeyed results hold the same rows with the same multiplicity (floats rounded), checked in DuckDB."""
    left = spark_df.toArrow()
    con.register("spark_side", left)
    con.execute(f"CREATE OR REPLACE TEMP TABLE duck_side AS {sql}")
    desc = con.execute("DESCRIBE duck_side").fetchall()
    cols = [f.name for f in left.schema]
    assert cols == [r[0] for r in desc], f"columns differ: {cols} vs {[r[0] for r in desc]}"
    sel = ", ".join(
        f"round({q(name)}, {digits}) AS {q(name)}" if any(t.startswith(x) for x in _FLOAT_TYPES) else q(name) for name, t, *_ in desc
    )
    for a, b in (("spark_side", "duck_side"), ("duck_side", "spark_side")):
        extra = con.execute(f"SELECT * FROM (SELECT {sel} FROM {a} EXCEPT ALL SELECT {sel} FROM {b}) LIMIT 5").fetchall()
        assert not extra, f"rows only in {a}: {extra}"
