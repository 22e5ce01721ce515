"""Direct forecasts of the next hours: one linear model per step ahead, all fitted in one pass.

A target hour is explained by the history that ends some steps before it, by its own known
covariates and by its hour of day. Blocks of hours return the cross products of all steps; their
sums, of fixed size however long the series, give the regularised coefficients of every step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pluvio.operators.blocks import apply_blocks

MODEL_FIELDS = "step int, coefficients array<double>, n long"


def samples(block: pd.DataFrame, target: str, covariates: Sequence[str], window: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the block's own observed hours that have a whole history ``step`` hours before them, and their features."""
    values = block[[target, *covariates]].to_numpy(float)
    at = np.flatnonzero((block["own"] & block["observed"]).to_numpy())
    at = at[at >= step + window - 1]
    if not len(at):
        return at, np.zeros((0, window * values.shape[1] + len(covariates) + 3))
    history = np.lib.stride_tricks.sliding_window_view(values, window, axis=0)[at - step - window + 1].reshape(len(at), -1)
    angle = block["idx"].to_numpy()[at] % 24 * (np.pi / 12)
    return at, np.column_stack([history, values[at, 1:], np.sin(angle), np.cos(angle), np.ones(len(at))])


def fit_steps(hours: DataFrame, target: str, covariates: Sequence[str], window: int = 24, steps: int = 24, penalty: float = 1e-3) -> DataFrame:
    """One model for each of ``steps`` hours ahead, as rows of :data:`MODEL_FIELDS`.

    ``hours`` has one row per hour with ``idx`` (hours since any midnight), the scaled values,
    holes filled, and ``observed``, which marks hours that may serve as targets.
    """

    def products(block: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for step in range(1, steps + 1):
            at, x = samples(block, target, covariates, window, step)
            terms = np.column_stack([x, block[target].to_numpy(float)[at]])
            rows.append((step, len(at), (terms.T @ terms).ravel().tolist()))
        return pd.DataFrame(rows, columns=["step", "n", "products"])

    def solve(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        total = np.sum(np.stack(parts["products"].to_list()), axis=0)
        total = total.reshape(int(len(total) ** 0.5), -1)
        n, gram = int(parts["n"].sum()), total[:-1, :-1]
        ridge = penalty * np.diag(np.append(np.diag(gram)[:-1] + 1e-9 * (n + 1), 0.0))
        weights = np.linalg.lstsq(gram + ridge, total[:-1, -1], rcond=None)[0] if n else np.zeros(len(gram))
        return pd.DataFrame([(key[0], weights.tolist(), n)], columns=["step", "coefficients", "n"])

    columns = [target, *covariates, "observed"]
    parts = apply_blocks(hours, columns, steps + window - 1, products, "step int, n long, products array<double>")
    return parts.groupBy("step").applyInPandas(solve, MODEL_FIELDS)


def forecast_steps(models: DataFrame, hours: DataFrame, target: str, covariates: Sequence[str], window: int = 24) -> DataFrame:
    """Forecast every observed hour of ``hours`` from every step before it that has a whole history: ``idx``, ``step``, ``prediction``."""
    weights = {r.step: np.array(r.coefficients) for r in models.collect()}

    def predict(block: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for step, w in weights.items():
            at, x = samples(block, target, covariates, window, step)
            parts.append(pd.DataFrame({"idx": block["idx"].to_numpy()[at], "step": step, "prediction": x @ w}))
        return pd.concat(parts)

    return apply_blocks(hours, [target, *covariates, "observed"], max(weights, default=1) + window - 1, predict, "idx long, step int, prediction double")
