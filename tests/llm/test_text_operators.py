"""Decontamination, language identification, quality scoring and line deduplication on small built texts and held-out documents."""

from __future__ import annotations

import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from pluvio.llm.decontaminate import benchmark_overlap
from pluvio.llm.language_id import document_languages, held_out, identify, train
from pluvio.llm.line_dedup import drop_repeated_lines
from pluvio.llm.quality import document_quality, fit_rules, score_quality, text_statistics
from pluvio.llm.tables import read

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_overlap(text, items, window):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        parts = plain_words(passage)
        size = min(window, len(parts))
        for piece in {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if size else ():
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) == piece:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_overlap_equals_plain_search(spark, block_bytes):
    rng = random.Random(1)
    make = lambda n: " ".join(rng.choice(["a", "B", "c", "é9", "Ü"]) for _ in range(n))
    items = [(k, make(n)) for k, n in enumerate([0, 1, 2, 3, 4, 6, 9, 9, 14])] + [(20, None), (21, "!!"), (6, "a a a a a a a a")]
    texts = [None, "", "--", *(make(n) for n in [1, 2, 3, 5, 8, 40, 200]), "x " * 300 + items[8][1] + " y" * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_hit", F.lit("clash")).withColumn("row", F.lit(1))
    found = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string"), window=4, block_bytes=block_bytes).collect()
    assert len(found) == len(texts)
    for r in found:
        n_words, n_hit, names = plain_overlap(texts[r.doc_id], items, 4)
        assert (r.n_words, r.n_hit, list(r["items"])) == (n_words, n_hit, names)
        assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
        assert r.row == 1


def test_exactly_a_twentieth_is_contaminated(spark):
    """Whole numbers decide, so that no rounding tips a document at the limit."""
    texts = [(n, " ".join(["hit"] * k + ["x"] * (n - k))) for k in range(1, 30) for n in (20 * k, 20 * k + 1)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = benchmark_overlap(docs, spark.createDataFrame([(1, "hit")], "item_id long, text string")).collect()
    assert all(r.contaminated == (r.n_words % 20 == 0) for r in found)


def test_overlap_of_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [(r.n_words, r.n_hit, r.contaminated) for r in benchmark_overlap(docs, none).collect()] == [(2, 0, False)]
    assert benchmark_overlap(docs.limit(0), none).count() == 0


def test_languages_of_held_out_documents(spark, tables_dir):
    found = document_languages(spark, tables_dir).where("held_out").join(read(spark, tables_dir, "documents"), "doc_id").where("lang_pred <> 'und'")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right > 0.97


def test_language_of_odd_texts(spark):
    samples = [("the cat and the dog went to the house", "en"), ("le chat et le chien vont à la maison", "fr")] * 8
    net = train(spark.createDataFrame([*samples, (None, "en"), ("x", None), ("12", "en")], "text string, lang string"))
    texts = [None, "", "12 ?!", "the dog and the cat " * 5000, "é", "\0the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("clash"))
    found = {r.doc_id: r for r in identify(docs, net).collect()}
    assert [found[k].lang_pred for k in range(3)] == ["und"] * 3
    assert found[3].lang_pred == "en" and {found[4].lang_pred, found[5].lang_pred} <= {"en", "fr"}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify(docs, train(docs.selectExpr("text", "null as lang"))).collect()} == {"und"}


def test_copies_do_not_hide_a_language(spark):
    crowd = spark.range(600).selectExpr("if(id % 2 = 0, 'the cat and the dog', 'le chat et le chien') as text", "if(id % 2 = 0, 'en', 'fr') as lang")
    assert train(crowd, per_language=4).languages == ["en", "fr"]


def test_quality_of_held_out_documents(spark, tables_dir):
    found = document_quality(spark, tables_dir).where("held_out").join(read(spark, tables_dir, "labels"), "doc_id").where("quality is not null")
    rows = [(r.score, r.quality) for r in found.collect()]
    good, bad = [s for s, q in rows if q == 1], [s for s, q in rows if q == 0]
    ranked = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    assert len(bad) > 5 and ranked > 0.95


def test_quality_without_labels_or_texts(spark):
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "One two. " * 9000)], "doc_id long, text string")
    stats = texts.select("doc_id", *[c.alias(n) for n, c in text_statistics(F.col("text")).items()])
    none = fit_rules(stats.withColumn("label", F.lit(None).cast("int")))
    assert {r.score for r in score_quality(stats, none).collect()} == {0.5}
    ones = fit_rules(stats.withColumn("label", F.lit(1)))
    assert all(r.predicted == 1 for r in score_quality(stats, ones).collect())


def test_quality_where_no_statistic_tells_texts_apart(spark):
    """Texts that are all null, or all the same, get the smoothed share of label 1."""
    for text in (None, "One two three."):
        docs = spark.createDataFrame([(k, text, int(k % 4 > 0)) for k in range(40)], "doc_id long, text string, label int")
        stats = docs.select("label", *[c.alias(n) for n, c in text_statistics(F.col("text")).items()])
        assert {round(r.score, 9) for r in score_quality(stats, fit_rules(stats)).collect()} == {round(31 / 42, 9)}


def test_quality_with_a_crowd_of_copies(spark):
    """Far more copies of one text than the sample may hold neither crowd out the other texts nor leave none."""
    crowd = [("spam " * 30, 0)] * 6000
    others = [(f"Word {k} and some more words, as number {k * 7} says." * (1 + k % 3), 1) for k in range(2000)]
    stats = spark.createDataFrame(crowd + others, "text string, label int").select("label", *[c.alias(n) for n, c in text_statistics(F.col("text")).items()])
    scored = score_quality(stats, fit_rules(stats, rows=400)).groupBy("label").agg(F.min("score").alias("least"), F.max("score").alias("most")).collect()
    found = {r.label: r for r in scored}
    assert found[0].most < 0.5 < found[1].least


def test_held_out_third(spark):
    rows = spark.range(300).withColumnRenamed("id", "doc_id").withColumn("held_out", held_out()).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)


def plain_line_dedup(texts, size=3):
    seen, cleaned = set(), {}
    for doc, text in texts:
        lines = text.split("\n")
        filled = [(i, line.strip(" ")) for i, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for k in range(len(filled) - size + 1):
            window = tuple(line for _, line in filled[k : k + size])
            if window in seen:
                gone.update(range(filled[k][0], filled[k + size - 1][0] + 1))
            seen.add(window)
        cleaned[doc] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return cleaned


def test_repeated_lines_equal_plain_removal(spark):
    rng = random.Random(4)
    texts = [(k, "\n".join(rng.choice(["a", "b", " b ", "c", ""]) for _ in range(rng.randrange(14)))) for k in range(40)]
    texts += [(50, "x\ny"), (51, "x\ny"), (52, "\n".join(["same"] * 2000))]
    docs = spark.createDataFrame([*texts, (60, None)], "doc_id long, text string").withColumn("lines", F.lit("clash"))
    found = drop_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in found} == {**plain_line_dedup(texts), 60: None}
    assert all(r["lines"] == "clash" and 0 <= r.n_dropped <= r.n_lines for r in found)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_two_repeated_lines_of_two_sentences_stay(spark):
    text = "The harbour opens at six. Boats leave when the fog has gone.\nNo boats leave on Sundays. Tickets are sold at the old gate."
    docs = spark.createDataFrame([(1, text), (2, text), (3, f"{text}\nAnd a third line.")], "doc_id long, text string")
    assert [r.text for r in drop_repeated_lines(docs).orderBy("doc_id").collect()] == [text, text, f"{text}\nAnd a third line."]


def test_repeated_passage_on_a_single_line_goes(spark):
    words = lambda start, n: " ".join(f"w{k}" + "." * (k % 11 == 0) for k in range(start, start + n))
    passage, unbroken = words(0, 60), " ".join(f"u{k}" for k in range(51))
    texts = [(1, f"{passage}\n{unbroken}"), (2, passage), (3, f"own start\n  {unbroken}\n\nown end"), (4, f"{words(100, 20)}. {passage} {words(200, 9)}")]
    texts += [(5, words(300, 90)), (6, "字" * 2000), (7, "字" * 2000 + "\nend"), (8, " \t \n" + " " * 40 + "\n")]
    found = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [found[k].text for k in (1, 5, 8)] == [dict(texts)[k] for k in (1, 5, 8)]
    assert (found[2].text, found[2].n_lines, found[2].n_dropped) == ("", 1, 1)
    assert (found[3].text, found[3].n_lines, found[3].n_dropped) == ("own start\n\nown end", 3, 1)
    assert found[4].text.startswith(words(100, 20)) and found[4].text.endswith(words(200, 9)) and found[4].n_dropped == 0
    assert len(found[4].text.split()) < 29 + 20
    assert found[7].text == "end"
