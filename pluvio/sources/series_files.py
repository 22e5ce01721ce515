"""Per-variable hourly series files: writing them and reading them back as one long table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOURLY_FILE_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.TimestampNTZType()), T.StructField("reading_value_hourly_mean", T.DoubleType())]
)


def write_named_series(hourly: DataFrame, folder: str) -> None:
    """Write one headed CSV dataset per variable, ``<folder>/<variable>/``, from ``variable, ts, value``."""
    variables = [r["variable"] for r in hourly.select("variable").distinct().collect()]
    for name in variables:
        (
            hourly.where(F.col("variable") == name)
            .select(F.col("ts").alias("timestamp"), F.col("value").alias("reading_value_hourly_mean"))
            .coalesce(1)
            .write.mode("overwrite")
            .option("header", True)
            .csv(f"{folder}/{name}")
        )


def read_named_series(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read headed hourly CSV files and name each row's variable after its file's folder or file stem.

    ``paths`` are files or folders; raises when they hold no CSV file.
    """
    df = (
        spark.read.schema(HOURLY_FILE_SCHEMA)
        .option("header", True)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", True)
        .csv(paths)
    )
    if not df.inputFiles():
        raise FileNotFoundError(f"no CSV files under {paths}")
    path = F.col("_metadata.file_path")
    stem = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.csv$", 1)
    parent = F.regexp_extract(path, r"/([^/]+)/[^/]+\.csv$", 1)
    name = F.when(stem.startswith("part-"), parent).otherwise(stem)
    return df.select(name.alias("variable"), F.col("timestamp").alias("ts"), F.col("reading_value_hourly_mean").alias("value"))
