"""Row features of ordered series: elapsed time, labels, deltas, differences and calendar dummies.

All offsets are row offsets within a key in time order, so after dropping
incomplete rows they span gaps; ``elapsed_time`` records how long each step was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.timeparse import ntz_micros


def _w(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def elapsed_hours(keys: Sequence[str], ts: str) -> Column:
    """Hours since the previous row of the key; 0 on the first row."""
    micros = ntz_micros(ts)
    return F.coalesce((micros - F.lag(micros).over(_w(keys, ts))) / F.lit(3.6e9), F.lit(0.0))


def lead_target(keys: Sequence[str], ts: str, column: str, horizon: int = 1) -> Column:
    """The value of ``column`` ``horizon`` rows ahead within the key."""
    return F.lead(column, horizon).over(_w(keys, ts))


def delta(keys: Sequence[str], ts: str, column: str) -> Column:
    """``column`` minus its value on the previous row of the key."""
    return F.col(column) - F.lag(column).over(_w(keys, ts))


def occurrence_label(target: str = "target") -> Column:
    """1 when the target is above 0, else 0 (also for a null target)."""
    return F.when(F.col(target) > 0, 1).otherwise(0).cast("int")


def calendar_dummies(ts: str, months: Sequence[int] = range(1, 13), hours: Sequence[int] = range(24)) -> list[Column]:
    """``m_1..m_12`` and ``h_0..h_23`` integer dummies of the local month and hour."""
    return [(F.month(ts) == m).cast("int").alias(f"m_{m}") for m in months] + [
        (F.hour(ts) == h).cast("int").alias(f"h_{h}") for h in hours
    ]


def difference_weights(d: int = 0, seasonal_d: int = 0, period: int | None = None) -> dict[int, int]:
    """Lag weights of ``(1 - B)^d (1 - B^s)^D``: ``{lag: coefficient}``.

    The seasonal part is ignored without a period.
    """
    poly = {0: 1}

    def times(p: dict[int, int], step: int) -> dict[int, int]:
        out: dict[int, int] = {}
        for lag, c in p.items():
            out[lag] = out.get(lag, 0) + c
            out[lag + step] = out.get(lag + step, 0) - c
        return {k: v for k, v in out.items() if v != 0}

    for _ in range(d):
        poly = times(poly, 1)
    if period:
        for _ in range(seasonal_d):
            poly = times(poly, period)
    return dict(sorted(poly.items()))


def difference(df: DataFrame, keys: Sequence[str], ts: str, column: str, d: int = 0, seasonal_d: int = 0, period: int | None = None, out: str = "diff") -> DataFrame:
    """Regular and seasonal differences as one weighted sum of row lags; rows with a null result are dropped."""
    w = _w(keys, ts)
    terms = [F.lit(c) * (F.col(column) if lag == 0 else F.lag(column, lag).over(w)) for lag, c in difference_weights(d, seasonal_d, period).items()]
    expr = terms[0]
    for t in terms[1:]:
        expr = expr + t
    return df.withColumn(out, expr).where(F.col(out).isNotNull())
