"""Forecast error metrics as aggregations, one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, keys: Sequence[str], prediction: str, actual: str) -> DataFrame:
    """``n, mae, mse, rmse, r2`` of ``prediction`` against ``actual`` per key.

    R² is ``1 - SSE/SST`` with SST about the actual mean (null when SST is 0); it is
    computed from running sums, so a single pass over the pairs suffices.
    """
    err = F.col(prediction) - F.col(actual)
    agg = df.where(F.col(prediction).isNotNull() & F.col(actual).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(F.col(actual)).alias("_var"),
    )
    sst = F.col("_var") * F.col("n")
    return agg.select(
        *keys,
        "n",
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"),
    )


def occurrence_metrics(df: DataFrame, keys: Sequence[str], logit: str, label: str) -> DataFrame:
    """``n, accuracy, bce`` of rain/no-rain logits against 0/1 labels per key.

    Accuracy thresholds ``sigmoid(z) > 0.5``; cross-entropy uses the stable form
    ``max(z, 0) - z*y + log1p(exp(-|z|))``.
    """
    z, y = F.col(logit), F.col(label)
    predicted = (1 / (1 + F.exp(-z)) > 0.5).cast("int")
    bce = F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((predicted == y).cast("double")).alias("accuracy"),
        F.avg(bce).alias("bce"),
    )
