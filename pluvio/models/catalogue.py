"""A catalogue of fitted models that later runs find, so that only changed training data costs a fit.

Models lie in one folder per run. A run is entered in the list of entries only after its folder is
complete, and readers look at entered folders alone, so a run that stops halfway leaves nothing
behind that anyone would read. Nothing is ever overwritten: replaced models stay as history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.storage import checkpoint_root


def catalogue_folder(spark: SparkSession, name: str, *settings: str) -> str:
    """The lasting folder of catalogue ``name`` for the given ``settings``, such as the input folder and the training end."""
    return f"{checkpoint_root(spark)}/pluvio/catalogues/{name}/{uuid.uuid5(uuid.NAMESPACE_URL, '|'.join(settings)).hex}"


def entered_runs(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Number and folder of every finished run, in order."""
    try:
        entries = spark.read.schema("run int, models string").parquet(f"{folder}/entries")
        return sorted((r.run, r.models) for r in entries.collect())
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def catalogued_models(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame | None:
    """All models of finished runs with their ``run`` and whether they are the ``current`` ones of their key; None without any."""
    runs = entered_runs(spark, folder)
    if not runs:
        return None
    models = spark.read.parquet(*[models for _, models in runs])
    newest = F.max("run").over(Window.partitionBy(*keys))
    return models.withColumn("current", F.col("run") == newest)


def refresh_models(spark: SparkSession, folder: str, keys: Sequence[str], seen: DataFrame, fit: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """Fit a model for every key that has none or whose training data has changed, and return the catalogue as it then is.

    ``seen`` has a row per key with a ``fingerprint`` of its training data. ``fit`` takes the rows
    of ``seen`` that are due and gives one model for each; their fingerprint and the other columns
    of ``seen`` are stored beside it. A run without anything to fit leaves no entry.
    """
    known, due = catalogued_models(spark, folder, keys), seen
    if known is not None:
        held = known.where("current").select(*keys, F.col("fingerprint").alias("held"))
        due = seen.join(held, list(keys), "left").where(~F.col("fingerprint").eqNullSafe(F.col("held"))).drop("held")
    due = due.checkpoint()
    if due.isEmpty():
        return known
    run = max((number for number, _ in entered_runs(spark, folder)), default=0) + 1
    models = f"{folder}/models/{uuid.uuid4().hex}"
    fit(due).join(due, list(keys)).withColumn("run", F.lit(run)).write.parquet(models)
    spark.createDataFrame([(run, models)], "run int, models string").coalesce(1).write.mode("append").parquet(f"{folder}/entries")
    return catalogued_models(spark, folder, keys)


def fingerprint(*columns: Column | str) -> Column:
    """Aggregate that differs when rows are added, dropped or changed, in whatever order they come."""
    return F.concat_ws("-", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")))
