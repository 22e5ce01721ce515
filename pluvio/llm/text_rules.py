"""Text quality rules: compression bands beside plain counts of words, symbols and repetition.

How well a text compresses tells how regular it is: pages that repeat themselves compress far
better than prose, keys and encoded data hardly at all. Longer texts always compress better, so
the limits depend on length. They are set for the whole text and for chunks of a fixed size,
because a repetitive stretch can hide in a long document.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import packed, read, unpacked

#: From how many bytes a band holds, and the lowest and highest ratio of plain to compressed bytes it allows.
#: Prose lies between 1.3 and 2.9; in shorter texts the frame of the compressed form weighs too much to judge.
BANDS = ((64, 0.0, 4.0), (256, 1.2, 4.0), (1024, 1.35, 4.0), (16384, 1.35, 5.0))
CHUNK_BYTES = 4096

BLANKS = b" \t\n\r\x0b\x0c"
#: Bytes that do not begin a character of a word: blanks and the later bytes of long characters.
NO_CHARACTER = BLANKS + bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"

RESULTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, n_chunks long, n_odd_chunks long, fits boolean"
NAMES = [part.split()[0] for part in RESULTS.split(", ")]


def words_in_repeats(words: Sequence[bytes]) -> int:
    """How many ``words`` lie in windows of eight consecutive ones that occur more than once."""
    if len(words) <= 8:
        return 0
    codes = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    for reach in (1, 2, 4):
        codes = pd.factorize(codes[:-reach] * len(words) + codes[reach:])[0].astype(np.int64)
    repeated = np.bincount(codes)[codes] > 1
    depth = np.cumsum(np.concatenate([repeated, np.zeros(8, bool)]).astype(np.int64))
    depth[8:] -= depth[:-8].copy()
    return int(np.count_nonzero(depth[: len(words)]))


def outside(size: int, compressed: int, bands: Sequence[tuple[int, float, float]]) -> bool:
    """Whether ``size`` bytes that shrank to ``compressed`` break the limits for their length."""
    limits = [(low, high) for least, low, high in bands if size >= least]
    return bool(limits) and not limits[-1][0] <= size / compressed <= limits[-1][1]


def measure(text: bytes, packer: zstandard.ZstdCompressor, chunk_bytes: int, bands: Sequence[tuple[int, float, float]], odd_share: float) -> tuple:
    """The values of :data:`RESULTS` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    chunks = [text[at : at + chunk_bytes] for at in range(0, len(text), chunk_bytes)]
    odd = sum(outside(len(chunk), len(packer.compress(chunk)), bands) for chunk in chunks)
    packed_size = len(packer.compress(text))
    return (
        len(words),
        len(text.translate(None, NO_CHARACTER)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        words_in_repeats(words),
        len(text) / packed_size,
        len(chunks),
        odd,
        not outside(len(text), packed_size, bands) and odd <= odd_share * len(chunks),
    )


def judge_texts(docs: DataFrame, bands: Sequence[tuple[int, float, float]] = BANDS, chunk_bytes: int = CHUNK_BYTES, odd_share: float = 0.2) -> DataFrame:
    """Add counts, compression ratios and a verdict to every document.

    ``n_words`` (runs without ASCII blanks), ``word_chars`` (characters in them), ``n_symbols``
    (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in runs of eight that occur again in the text); ``ratio`` (bytes by
    compressed bytes), ``n_chunks`` and ``n_odd_chunks`` (those outside their band).
    ``base_failed`` marks texts of fewer than 20 words or with over 30% of them repeated;
    ``kept`` those that pass it, lie inside their band and have at most ``odd_share`` odd chunks.
    Added columns replace those of the same name. Null and empty texts have no words and fail.
    Rows are judged on their own, each over its whole text, and nothing is shuffled.
    """

    @F.pandas_udf(RESULTS)
    def measured(texts: pd.Series) -> pd.DataFrame:
        packer = zstandard.ZstdCompressor(level=3)
        return pd.DataFrame([measure(text or b"", packer, chunk_bytes, bands, odd_share) for text in texts], columns=NAMES)

    rows = packed(docs, text="text").withColumn("found", measured(F.col("text").cast("binary")))
    judged = rows.select("row", "found.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed).withColumn("kept", F.col("fits") & ~F.col("base_failed"))
    return unpacked(judged, docs.columns, *NAMES[:-1], "base_failed", "kept")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind it."""
    return judge_texts(read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
