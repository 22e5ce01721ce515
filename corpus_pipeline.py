"""From raw documents to training shards, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept;
its result is written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.decontaminate import benchmark_overlap
from pluvio.llm.language_id import identify, train
from pluvio.llm.minhash_dedup import drop_near_duplicates
from pluvio.llm.sharding import shard_stream
from pluvio.llm.source_mix import mix_sources
from pluvio.llm.tables import materialize, read

SHARDS = 16


def beside(docs: DataFrame, *columns: str) -> DataFrame:
    """Whole rows as the struct ``document`` beside the ``columns`` a stage works on, so that none of them is replaced."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), *columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in a language; those without text or letters go, and a missing ``lang`` becomes the predicted one."""
    judged = identify(beside(docs, "text"), train(docs.select("text", "lang")))
    named = F.col("document").withField("lang", F.coalesce("document.lang", "lang_pred"))
    return judged.where("lang_pred <> 'und'").select(named.alias("document")).select("document.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = benchmark_overlap(beside(docs, "text"), read(spark, tables_dir, "benchmark"))
    return found.where("not contaminated").select("document.*")


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training stream: small sources repeat until the mix has its target shares, and rows stand in stream order."""
    return mix_sources(beside(docs, "doc_id", "source")).orderBy("position").select("document.*")


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All rows of the stream with their shard and their place in it, which follows the order of the stream."""
    return shard_stream(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_texts),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
