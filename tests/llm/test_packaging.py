"""Mixing, sharding, archives and URL verdicts."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pluvio.llm import source_mix, warc
from pluvio.llm.sharding import document_shards, ring_owners, shard_documents
from pluvio.llm.source_mix import fair_schedule, mix_sources, whole_parts
from pluvio.llm.url_filter import judge_urls
from pluvio.llm.warc import archived_pages, read_archives, write_archives


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 5, "b": 3, "c": 2}, {"a": 90, "b": 1, None: 9}, {k: 1 + k % 7 for k in range(60)}])
def test_schedule_stays_within_one_block(weights):
    parts = whole_parts(weights, 600)
    slots = defaultdict(list)
    for source, run, taken in fair_schedule(parts):
        assert len(slots[source]) == run * 64
        slots[source] += taken
    assert sum(parts.values()) == 600 and sorted(s for taken in slots.values() for s in taken) == list(range(600))
    for source, taken in slots.items():
        for slot in range(600):
            done = sum(s <= slot for s in taken)
            assert abs(done - (slot + 1) * parts[source] / 600) < 1


def test_mix_follows_weights_and_keeps_all_rows(spark):
    rows = [(k, "big" if k % 3 else "small") for k in range(600)] + [(1000 + k, None) for k in range(20)] + [(7, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("slots", F.lit("clash"))
    stream = sorted((r.position, r.source, r.doc_id, r.epoch) for r in mix_sources(docs, {"big": 0.5, "small": 0.4, None: 0.1}, block_rows=1).collect())
    assert [p for p, *_ in stream] == list(range(len(stream)))
    first = Counter(d for _, _, d, epoch in stream if epoch == 0)
    assert first == Counter(d for d, _ in rows)
    for end in range(1, len(stream), 37):
        share = Counter(s for _, s, *_ in stream[:end])
        assert all(abs(share[s] - w * end) < 1.01 for s, w in {"big": 0.5, "small": 0.4, None: 0.1}.items())
    assert mix_sources(docs.limit(0)).count() == 0


def test_long_streams_keep_exact_shares(spark):
    """Shares that no thousandth expresses hold to the end of the stream, and a tiny source is not raised above its own."""
    weights = {"large": 2 / 3, "small": 1 / 3 - 1 / 7000, "tiny": 1 / 7000}
    docs = spark.range(30_000).selectExpr("id as doc_id", "if(id < 2, 'tiny', if(id % 3 = 0, 'small', 'large')) as source")
    stream = [r.source for r in mix_sources(docs, weights, block_rows=1).orderBy("position").collect()]
    held = Counter()
    for end, source in enumerate(stream, 1):
        held[source] += 1
        assert all(abs(held[s] - w * end) < 1.001 for s, w in weights.items())


def test_mix_of_many_sources_in_pieces(spark, monkeypatch):
    """Twenty thousand sources, with a schedule that is written in several pieces."""
    monkeypatch.setattr(source_mix, "PIECE_RUNS", 9_000)
    docs = spark.range(60_000).selectExpr("id as doc_id", "id % 20000 as source")
    rounds = mix_sources(docs, block_rows=1).groupBy(F.floor(F.col("position") / 20_000)).agg(F.countDistinct("source"), F.countDistinct("position"), F.count("*"))
    assert sorted(tuple(r) for r in rounds.collect()) == [(k, 20_000, 20_000, 20_000) for k in range(3)]


def test_shards_are_even_and_gapless(spark, tables_dir):
    rows = document_shards(spark, tables_dir).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(16) for k in range(sizes[s])]


def test_equal_texts_overflow_clockwise(spark):
    texts = ["same"] * 300 + [None] * 50 + [f"text {k}" for k in range(251)]
    docs = spark.createDataFrame([(k // 2, t) for k, t in enumerate(texts)], "doc_id long, text string").withColumn("cell", F.lit("clash"))
    rows = shard_documents(docs, 4).collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [150, 150, 150, 151]
    assert len({r.shard for r in rows if r.text == "same"}) <= 3
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((k // 2, t) for k, t in enumerate(texts))
    assert shard_documents(docs.limit(0), 4).count() == 0


def test_new_shard_takes_few_cells():
    before, after = ring_owners(16), ring_owners(17)
    moved = [(a, b) for a, b in zip(before, after, strict=True) if a != b]
    assert all(b == 16 for _, b in moved) and 0 < len(moved) < len(before) / 8


def test_archives_give_back_every_payload(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SAMPLE_BYTES", 4000)
    pages = [(k, f"http://h/{k}", f"<p>é {k % 40}</p>\r\n\r\n" * (k % 40)) for k in range(300)] + [(900, None, None), (901, "http://a\r\nb", ""), (902, "u", "x" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("payload", F.lit("clash"))
    archives = write_archives(table, f"file://{tmp_path}/w", archive_bytes=2000)
    assert archives.count() > 1
    found = {r.page_id: r for r in read_archives(archives).collect()}
    first = {}
    for key, _, html in pages:
        data = (html or "").encode()
        origin, row = first.setdefault(data, key), found[key]
        assert row.payload_bytes == len(data) and row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if origin == key else ("revisit", origin))
        assert row.payload is None if row.refers_to is not None else bytes(row.payload) == data
    assert len(found) == len(pages)
    assert read_archives(write_archives(table.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    pages = [(1, "a", "one"), (2, "b", "two"), (5, "c", "one"), (5, "d", "two"), (5, "e", "own")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = read_archives(write_archives(table, f"file://{tmp_path}/ids")).collect()
    assert {(r.url, r.record_type, r.refers_to) for r in found} == {
        ("a", "response", None), ("b", "response", None), ("c", "revisit", 1), ("d", "revisit", 2), ("e", "response", None)
    }
    assert len(found) == len(pages)


def test_archive_starts_with_its_dictionary(spark, tables_dir):
    assert archived_pages(spark, tables_dir).count() == spark.read.parquet(f"{tables_dir}/pages.parquet").count()


def test_url_rules_and_model(spark):
    urls = {
        "http://A.example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr/1": ("example.net", "/fr/1", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "x://m.example.com/de/a#b": ("m.example.com", "/de/a", "example.com/de/", "block"),
        "http://b.org/fr/": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://example.net": ("example.net", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
        "http://": ("", "", None, None),
    }
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)] * 2, "page_id long, url string").withColumn("score", F.lit("clash"))
    found = judge_urls(pages).collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        host, path, rule, verdict = urls[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ({verdict} if verdict else {"allow", "block"})
    assert judge_urls(pages.limit(0)).count() == 0


def test_url_model_prefers_urls_like_allowed_ones(spark):
    rules = (("allow", "good", "/"), ("block", "bad", "/"))
    known = [f"http://news{k}.good/article/{k}" for k in range(60)] + [f"http://xxx{k}.bad/zzz?{k}" for k in range(60)]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate([*known, "http://news.info/article/7", "http://xxx.info/zzz"])], "page_id long, url string")
    verdicts = {r.url: r.verdict for r in judge_urls(pages, rules).collect()}
    assert verdicts["http://news.info/article/7"] == "allow" and verdicts["http://xxx.info/zzz"] == "block"
