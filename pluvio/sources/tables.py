"""Reading tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared schema; raise when it holds no data files."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        df = reader.option("header", True).option("pathGlobFilter", "*.csv").csv(path)
    else:
        df = reader.format(fmt).load(path)
    if not df.inputFiles():
        raise FileNotFoundError(f"no input files under {path}")
    return df


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
