"""Random-forest regression with MLlib, stored with its ordered feature names."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.operators.metrics import regression_metrics

#: Tree settings: 100 trees, seed 42, every feature considered at each split.
#: MLlib caps depth at 30 and bins features; the depth used is recorded with the model.
FOREST_TREES = 100
FOREST_SEED = 42
FOREST_MAX_DEPTH = 10
FOREST_MAX_BINS = 64
#: Split-statistics buffer per task; every concurrent task holds one, so it stays small.
FOREST_TASK_MEMORY_MB = 64
#: Merged rows of equal features; more of them follow a sample of single rows more closely, and take longer.
FOREST_MERGED_ROWS = 10


def merge_equal_rows(train: DataFrame, features: Sequence[str], label: str = "target") -> DataFrame:
    """All rows of ``train``, those with equal ``features`` merged into up to ten with their mean ``label`` and their number as ``weight``.

    No split separates rows with equal features, and splits and leaves depend on nothing but the number
    and the mean of the rows they hold. Every tree draws its sample from the merged rows, which is why a large
    group stays in several parts. There is one partition per core, as each returns statistics of every node.
    """
    part = F.pmod(F.xxhash64(*train.columns), F.lit(FOREST_MERGED_ROWS))
    merged = train.groupBy(*features, part.alias("part")).agg(F.avg(label).alias(label), F.count(label).cast("double").alias("weight"))
    return merged.drop("part").repartition(train.sparkSession.sparkContext.defaultParallelism)


def fit_forest(
    train: DataFrame, features: Sequence[str], label: str = "target", max_depth: int = FOREST_MAX_DEPTH, weight: str | None = None
) -> PipelineModel:
    """Fit assembler + forest on ``train``; trees are built in parallel over the rows' partitions.

    A row counts as often as its ``weight`` says, or once. Each row's place in every tree is kept between
    the levels, so that no level walks the trees from their roots.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip")
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol=label,
        numTrees=FOREST_TREES,
        seed=FOREST_SEED,
        maxDepth=max_depth,
        maxBins=FOREST_MAX_BINS,
        featureSubsetStrategy="all",
        subsamplingRate=1.0,
        bootstrap=True,
        maxMemoryInMB=FOREST_TASK_MEMORY_MB,
        cacheNodeIds=True,
    )
    if weight is not None:
        forest.setWeightCol(weight)
    return Pipeline(stages=[assembler, forest]).fit(train)


def save_forest(model: PipelineModel, path: str, features: Sequence[str], metrics: DataFrame | None = None) -> None:
    """Store the fitted pipeline, its ordered feature names and depth, and optional metrics."""
    model.write().overwrite().save(f"{path}/model")
    spark = metrics.sparkSession if metrics is not None else None
    meta = {"features": list(features), "max_depth": model.stages[-1].getOrDefault("maxDepth"), "trees": FOREST_TREES, "seed": FOREST_SEED}
    if spark is not None:
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").json(f"{path}/meta")
        metrics.write.mode("overwrite").parquet(f"{path}/metrics")


def load_forest(path: str) -> PipelineModel:
    """Reload a stored forest pipeline."""
    return PipelineModel.load(f"{path}/model")


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Predict ``rows``, keeping the columns in ``keep`` (such as the time index)."""
    return model.transform(rows).select(*keep, F.col("prediction").cast("double").alias("prediction"))


def forest_metrics(scored: DataFrame, label: str = "target") -> DataFrame:
    """MAE, MSE, RMSE and R² of a scored test split."""
    return regression_metrics(scored, [], "prediction", label)
