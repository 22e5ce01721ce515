"""Reading corpus tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.sources.tables import table_path
from pluvio.storage import run_folder


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    The result has no lineage to recompute when executors are lost, and joins on it
    start from plain scans, so that adaptive execution can split skewed keys.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Rows of ``df`` as one struct column ``row``, beside the named expressions.

    Operators work on such frames, so that no column of the input can clash with theirs.
    """
    taken = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()]
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *taken)


def unpacked(df: DataFrame, columns: Sequence[str], *added: str) -> DataFrame:
    """Undo :func:`packed`: the original ``columns``, then ``added`` ones, which replace columns of the same name."""
    kept = [F.col("row").getField(c).alias(c) for c in columns if c not in added]
    return df.select(*kept, *added)
