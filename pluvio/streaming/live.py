"""Streaming ingestion of live API pages into a lasting store of readings.

Every page is flattened as it arrives and appended to a Parquet table; failed and unreadable
pages go to a table of their own. Both sinks commit whole batches, and their checkpoints remember the
files already read, so a restart neither loses nor repeats pages. Which value of a reading is current
follows from the pages that hold it and not from their order of arrival, so it is decided on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.sources.api_pages import API_PAGES_SCHEMA, flatten_pages, is_good_page


def ingest_pages(spark: SparkSession, source: str, store: str, max_files_per_trigger: int | None = None) -> None:
    """Take up every page in ``source`` (a folder or pattern) that ``store`` has not read yet, then stop."""
    reader = spark.readStream.schema(API_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(source)
    readings = flatten_pages(pages, keep=("page_id", "fetched_at")).where(F.col("station_id").isNotNull() & F.col("ts").isNotNull())
    failed = pages.where(~is_good_page()).select("endpoint", "request_date", "page_token", "page_id", "fetched_at", "http_status")
    running = [
        rows.writeStream.format("parquet")
        .option("path", f"{store}/{name}")
        .option("checkpointLocation", f"{store}/progress/{name}")
        .trigger(availableNow=True)
        .start()
        for name, rows in (("readings", readings), ("failed_pages", failed))
    ]
    for query in running:
        query.awaitTermination()


def current_readings(spark: SparkSession, store: str) -> DataFrame:
    """One row per variable, station and time: the value of the page fetched last among those with a value.

    A page that gives several values counts with their mean. Without any value the row is null and
    names the page fetched last.
    """
    reading = ["variable", "station_id", "ts"]
    per_page = spark.read.parquet(f"{store}/readings").groupBy(*reading, "page_id", "fetched_at").agg(F.avg("value").alias("value"))
    order = F.struct(F.col("value").isNotNull(), "fetched_at", "page_id")
    latest = per_page.groupBy(*reading).agg(F.max_by(F.struct("value", "page_id", "fetched_at"), order).alias("latest"))
    return latest.select(*reading, "latest.*")
