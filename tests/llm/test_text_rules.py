"""Compression bands and text counts against a plain version, on made-up texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from pluvio.llm.text_rules import judge_texts


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    duplicates = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), duplicates, len(repeated)


def test_counts_equal_a_plain_version(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t\n", "one", "   x", "a\x1cb \x0b c\x00d", "a " * 8, "a " * 9, "line\nline\n line\n\nline\r\n#$ %é€𝄞"]
    texts += ["".join(rng.choice(["a", "b", "ü", "€<", "|"]) + rng.choice([" ", " ", "\n"]) for _ in range(n)) for n in (7, 8, 9, 20, 60, 200, 400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"row": F.lit(1), "ratio": F.lit("clash"), "found": F.lit(2)})
    rows = judge_texts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r.kept and r.base_failed) and (r.row, r.found, r.text) == (1, 2, texts[r.doc_id])
    assert judge_texts(docs.limit(0)).count() == 0


def test_bands_reject_repetition_and_noise_but_keep_prose(spark):
    """The texts are made up: prose of drawn words, one phrase over and over, and drawn characters as in keys."""
    rng = random.Random(5)
    syllables = ["ka", "lo", "mi", "ren", "sta", "tor", "vel", "dun", "pri", "sho"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(3000)]
    prose = " ".join(rng.choices(words, k=4000))
    noise = " ".join("".join(chr(rng.randint(0x21, 0x7E)) for _ in range(12)) for _ in range(400))
    few = " ".join(rng.choice(["yes", "no"]) for _ in range(3000))
    half = prose[:12000] + " " + few
    texts = {"prose": prose, "short prose": prose[:600], "noise": noise, "two words": few, "repetitive half": half}
    kept = {r.name: r.kept for r in judge_texts(spark.createDataFrame(list(texts.items()), "name string, text string")).collect()}
    assert kept == {"prose": True, "short prose": True, "noise": False, "two words": False, "repetitive half": False}


def test_documents_labelled_good_stay(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").join(spark.read.parquet(f"{tables_dir}/labels.parquet"), "doc_id")
    lost = judge_texts(docs).where("quality = 1 and not base_failed and not kept")
    assert lost.count() == 0
