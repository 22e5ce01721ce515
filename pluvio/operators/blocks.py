"""Splitting one long ordered series into bounded blocks, so lag statistics never need one task.

A series is numbered consecutively in time order without a global sort: rows are
counted per time bucket, a small table of bucket offsets is accumulated, and each
row's index is its bucket offset plus its rank inside the bucket. Blocks of
consecutive indices then travel with a halo of the preceding values, so each
block computes its own lagged products; only the partial sums are combined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.operators.joins import join_small


def consecutive_index(df: DataFrame, order: str, bucket: Column, out: str = "idx") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order``; ``bucket`` must be a non-decreasing function of ``order``."""
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_bucket", (F.sum("_c").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna({"_off": 0})
    ranked = with_bucket.withColumn("_r", F.row_number().over(Window.partitionBy("_bucket").orderBy(order)))
    return join_small(ranked, offsets, ["_bucket"]).withColumn(out, (F.col("_off") + F.col("_r") - 1).cast("long")).drop(
        "_bucket", "_c", "_off", "_r"
    )


def apply_blocks(
    indexed: DataFrame,
    columns: Sequence[str],
    halo: int,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
    block_size: int = 8192,
    idx: str = "idx",
) -> DataFrame:
    """Run ``fn`` on each block of consecutive indices together with the ``halo`` rows before it.

    ``fn`` receives a pandas frame sorted by ``idx`` with columns ``idx``, ``columns``
    and ``own`` (False on halo rows) and returns partial results. Each group holds at
    most ``block_size + halo`` rows, whatever the length of the series.
    """
    size = max(block_size, halo, 1)
    cols = [idx, *columns]
    blk = F.floor(F.col(idx) / size).cast("long")
    own = indexed.select(*cols, blk.alias("_block"), F.lit(True).alias("own"))
    shifted = indexed.where(F.col(idx) % size >= size - halo).select(*cols, (blk + 1).alias("_block"), F.lit(False).alias("own"))
    grouped = own.unionByName(shifted) if halo > 0 else own

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(idx).reset_index(drop=True))

    return grouped.groupBy("_block").applyInPandas(run, schema)
