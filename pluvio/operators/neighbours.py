"""Filling gaps of a station from the nearest station that has a value in the same hour."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.timeparse import from_hour_index

#: Values (hours by stations by variables), about, that are filled at a time.
CELLS = 500_000


def by_distance(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """For every station all stations from nearest to farthest by great-circle distance; equally far ones keep their order.

    Stations without a position come last.
    """
    phi, lam = np.radians(latitude), np.radians(longitude)
    order = np.empty((len(phi), len(phi)), np.int32)
    for k, row in enumerate(order):
        half = np.sin((phi[k] - phi) / 2) ** 2 + np.cos(phi[k]) * np.cos(phi) * np.sin((lam[k] - lam) / 2) ** 2
        row[:] = np.argsort(half, kind="stable")
    return order


def fill_hours(ids: list[str], latitude: np.ndarray, longitude: np.ndarray, variables: Sequence[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """An ``applyInPandas`` function from the own values of some whole hours to one row per station and hour."""
    placed = np.isfinite(latitude) & np.isfinite(longitude)
    nearest = None

    def run(cells: pd.DataFrame) -> pd.DataFrame:
        nonlocal nearest
        if nearest is None:  # once in a task
            nearest = by_distance(latitude, longitude)
        hours, at = np.unique(cells["h"].to_numpy(), return_inverse=True)
        own = np.full((len(hours), len(ids), len(variables)), np.nan)
        own[at, cells["station"], cells["variable"]] = cells["value"]
        lent, filled = np.where(placed[:, None], own, np.nan), own.copy()
        lenders = ~np.isnan(lent).all(axis=1, keepdims=True)
        hour, station, variable = np.nonzero(np.isnan(own) & placed[:, None] & lenders)
        for rank in range(int(placed.sum())):
            if not len(hour):
                break
            value = lent[hour, nearest[station, rank], variable]
            filled[hour, station, variable] = value
            left = np.isnan(value)
            hour, station, variable = hour[left], station[left], variable[left]
        flat = pd.DataFrame(filled.reshape(-1, len(variables)), columns=list(variables))
        flat.insert(0, "h", np.repeat(hours, len(ids)))
        flat.insert(0, "station_id", np.tile(np.array(ids, dtype=object), len(hours)))
        return flat.assign(n_own=(~np.isnan(own)).sum(axis=2).ravel())

    return run


def fill_from_neighbours(hours: DataFrame, stations: DataFrame, variables: Sequence[str]) -> DataFrame:
    """A row per station and hour with any value: ``station_id``, ``ts``, one column per variable and ``n_own``.

    ``hours`` has the own values (``station_id``, ``variable``, ``h``, ``value``), ``stations`` the
    positions (``station_id``, ``latitude``, ``longitude``). A station without a value takes that
    of the nearest one with an own value in the hour (ties: the lowest id); ``n_own`` counts the
    others. Stations without a position neither lend nor borrow. Hours of unknown stations do not
    count. Hours are filled in groups of bounded size. The list of stations goes to every task, where
    their order by distance takes four bytes a pair.
    """
    listed = stations.select("station_id", "latitude", "longitude").orderBy("station_id").toPandas()
    if listed.empty:
        return hours.sparkSession.createDataFrame([], f"station_id string, ts timestamp_ntz, {', '.join(f'{v} double' for v in variables)}, n_own int")
    ids = listed["station_id"].tolist()
    numbers = hours.sparkSession.createDataFrame(list(enumerate(ids)), "station int, station_id string")
    variable = (F.array_position(F.array(*map(F.lit, variables)), F.col("variable")) - 1).cast("int").alias("variable")
    cells = hours.where(F.col("variable").isin(*variables)).join(numbers, "station_id").select("h", "station", variable, "value")
    together = max(1, CELLS // (len(ids) * len(variables)))
    fill = fill_hours(ids, listed["latitude"].to_numpy(float), listed["longitude"].to_numpy(float), variables)
    filled = cells.groupBy(F.floor(F.col("h") / together)).applyInPandas(fill, f"station_id string, h long, {', '.join(f'{v} double' for v in variables)}, n_own int")
    return filled.select("station_id", from_hour_index("h").alias("ts"), *[F.when(~F.isnan(v), F.col(v)).alias(v) for v in variables], "n_own")
