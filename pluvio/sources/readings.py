"""Raw station readings: declared schema, time parsing, quarantine and the partitioned store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.functions.timeparse import rejection_reason, with_local_times
from pluvio.sources.tables import read_table, table_path

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("update_timestamp", T.StringType()),
        T.StructField("reading_value", T.DoubleType()),
        T.StructField("reading_unit", T.StringType()),
        T.StructField("reading_type", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("location_latitude", T.DoubleType()),
        T.StructField("location_longitude", T.DoubleType()),
    ]
)

#: The five weather variables, in panel column order.
VARIABLES = ("rainfall", "air_temperature", "relative_humidity", "wind_speed", "wind_direction")


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw readings from a file or folder (Parquet or headed CSV); raises when there are no files."""
    return read_table(spark, path, READINGS_SCHEMA, fmt)


def load_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``readings`` table of a folder of Parquet tables."""
    return read_readings(spark, table_path(tables_dir, "readings"))


def nan_to_null(c: str) -> F.Column:
    """A double column with NaN turned into null."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def parse_readings(raw: DataFrame) -> DataFrame:
    """Typed readings: local ``ts`` and ``updated_at``, ``value`` with NaN as null.

    Rows whose reading time does not parse keep a null ``ts``; callers either drop
    them (:func:`accepted_readings`) or quarantine them (:func:`reading_rejects`).
    """
    return with_local_times(raw, ts="timestamp", updated_at="update_timestamp").select(
        "station_id",
        "variable",
        "ts",
        "updated_at",
        nan_to_null("reading_value").alias("value"),
        F.col("reading_unit").alias("unit"),
    )


def accepted_readings(raw: DataFrame) -> DataFrame:
    """Parsed readings whose reading time parses, with the calendar ``year`` of ``ts``."""
    return parse_readings(raw).where(F.col("ts").isNotNull()).withColumn("year", F.year("ts"))


def usable_readings(raw: DataFrame) -> DataFrame:
    """Readings with a parsed time and a usable value (not null, not NaN)."""
    known = raw.where(F.col("reading_value").isNotNull() & ~F.isnan("reading_value"))
    timed = with_local_times(known, ts="timestamp").where(F.col("ts").isNotNull())
    return timed.select("station_id", "variable", "ts", F.col("reading_value").alias("value"))


def reading_rejects(raw: DataFrame) -> DataFrame:
    """Rows whose reading time is missing or unparseable, with the reason; repeats stay."""
    reason = rejection_reason("timestamp")
    return raw.select(
        "station_id",
        "variable",
        F.col("timestamp").alias("raw_timestamp"),
        "update_timestamp",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def ingest_readings(
    raw: DataFrame, out_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Store accepted readings partitioned by variable and year; rerunning replaces the output.

    Rows whose time cannot be read go to ``quarantine_path`` when given. Rows
    are rebalanced by (variable, year): adaptive execution gives busy years as many writer
    tasks as their size asks for. Returns the stored table read back from ``out_path``.
    """
    accepted = accepted_readings(raw)
    (
        accepted.hint("rebalance", "variable", "year")
        .write.mode("overwrite")
        .partitionBy("variable", "year")
        .parquet(out_path)
    )
    if quarantine_path is not None:
        reading_rejects(raw).write.mode("overwrite").parquet(quarantine_path)
    spark = raw.sparkSession
    stored = spark.read.parquet(out_path)
    return stored.select("station_id", "variable", "ts", "updated_at", "value", "unit", F.col("year").cast("int"))


def write_partitioned_series(rows: DataFrame, path: str) -> DataFrame:
    """Store rows with ``variable`` and ``ts`` by variable and year, replacing what ``path`` holds; returns the store.

    Folders are named by the variable. The name also stays in the rows, since folder names cannot
    tell an empty name from none.
    """
    laid_out = rows.withColumns({"name": F.col("variable"), "year": F.year("ts")})
    laid_out.hint("rebalance", "name", "year").write.mode("overwrite").partitionBy("name", "year").parquet(path)
    return rows.sparkSession.read.schema(laid_out.schema).parquet(path).drop("name")
