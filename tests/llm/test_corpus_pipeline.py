"""The stages from raw documents to shards."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from pluvio.llm.tables import read


def test_every_stage_takes_effect(spark, tables_dir):
    docs = read(spark, tables_dir, "documents")
    extra = spark.createDataFrame([(10**6, None, "en", "src0", 0), (10**6 + 1, "123", None, None, None)], docs.schema)
    docs = start = docs.union(extra).withColumn("position", F.lit("mine"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, tables_dir), "stage")
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns[: len(start.columns)] == start.columns
        assert docs.where("position <> 'mine'").count() == 0
    sizes = [len(ids) for ids in kept.values()]
    assert len(kept["language"]) == start.count() - 2 - docs.sparkSession.read.parquet(f"{tables_dir}/documents.parquet").where(r"text is null or not text rlike '\\p{L}'").count()
    assert sizes[0] > sizes[1] > sizes[2] > 0.5 * sizes[0]
    assert set(kept["mix"]) == set(kept["benchmarks"]) and len(kept["shards"]) == len(kept["mix"])


def test_empty_documents(spark, tables_dir):
    docs = read(spark, tables_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables_dir)
        assert docs.count() == 0


def test_shards_keep_the_order_of_the_stream(spark, tables_dir):
    numbers = spark.range(4000).selectExpr("(id * 7919) % 4000 as n").repartition(5)
    stream = numbers.orderBy("n").selectExpr("concat('text ', n % 50) as text", "n % 50 as doc_id", "n")
    for docs in (stream, corpus_pipeline.materialize(stream, "stream")):
        shards = {}
        for r in corpus_pipeline.sharded(spark, docs, tables_dir).orderBy("shard", "slot").collect():
            shards.setdefault(r.shard, []).append((r.slot, r.n))
        assert sorted(n for rows in shards.values() for _, n in rows) == list(range(4000))
        for rows in shards.values():
            assert [slot for slot, _ in rows] == list(range(250))
            assert [n for _, n in rows] == sorted(n for _, n in rows)
