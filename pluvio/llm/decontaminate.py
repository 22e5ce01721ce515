"""Finding passages of benchmark items in documents by Wu-Manber search over words.

Every item gives windows of 13 consecutive words; an item of fewer words is one window. The
search steps through a document by blocks of two words: a table says how far it may jump
after each block without missing a window, so most words are never looked at. Where a block
ends some window, the windows with that ending are compared with the text directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import materialize, packed, read, unpacked

#: Bytes of benchmark text whose search tables one task holds at a time; more text is searched in several passes.
BLOCK_BYTES = 4 << 20

#: ASCII letters in lower case and digits stay; other ASCII bytes part words, and bytes of longer characters belong to them.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text: runs of digits, letters (A-Z in lower case) and non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


class WindowSearch:
    """Search tables for windows that all have ``length`` words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], list[int]]):
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list[int]]] = {}
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                piece = window[end - self.block : end]
                self.shift[piece] = min(self.shift.get(piece, self.jump), length - end)
            self.endings.setdefault(window[-self.block :], {})[window] = items

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """First word and items of each place where a window occurs."""
        shift, jump, block, length = self.shift, self.jump, self.block, self.length
        end, n = length, len(words)
        while end <= n:
            piece = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            step = shift.get(piece, jump)
            if step:
                end += step
                continue
            items = self.endings[piece].get(tuple(words[end - length : end]))
            if items:
                yield end - length, items
            end += 1


def search_tables(texts: list[bytes | None], window: int) -> list[WindowSearch]:
    """One search per window length that the item ``texts`` give."""
    by_length: dict[int, dict[tuple[bytes, ...], list[int]]] = {}
    for item, text in enumerate(texts):
        words = words_of(text)
        length = min(window, len(words))
        if length:
            for piece in {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}:
                by_length.setdefault(length, {}).setdefault(piece, []).append(item)
    return [WindowSearch(length, windows) for length, windows in sorted(by_length.items())]


def scan(text: Column, items: list, window: int, spark: SparkSession) -> Column:
    """Struct of ``n_words``, ``starts`` and ``ends`` of the hit stretches, and ``items`` found, for ``(id, text)`` items."""
    searches = spark.sparkContext.broadcast(search_tables([bytes(t) if t else None for _, t in items], window))
    names = [i for i, _ in items]

    @F.pandas_udf("n_words long, starts array<int>, ends array<int>, items array<string>")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words, found, places = words_of(text), set(), []
            for search in searches.value:
                for start, hit in search.occurrences(words):
                    places.append((start, start + search.length))
                    found.update(hit)
            starts, ends = [], []
            for start, end in sorted(places):
                if ends and start <= ends[-1]:
                    ends[-1] = max(ends[-1], end)
                else:
                    starts.append(start)
                    ends.append(end)
            rows.append((len(words), starts, ends, sorted({names[i] for i in found if names[i] is not None})))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return find(text.cast("binary"))


def item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list]:
    """The benchmark's ``(id, text)`` items in lists of at most ``block_bytes`` of text, or one longer item."""
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("binary").alias("text")).toLocalIterator():
        size = len(row.text or b"")
        if block and held + size > block_bytes:
            yield block
            block, held = [], 0
        block.append((row.id, row.text))
        held += size
    yield block


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to every document what it shares with the benchmark.

    ``n_words``; ``n_hit`` (words inside any occurrence of a window); ``items`` (sorted ids, as
    strings, of the items with occurring windows; an item without an id adds hits only);
    ``contaminated`` (some word is hit, and at least ``percent`` of all). They replace columns
    of the same names. Null or empty text has no words. Nothing is shuffled. A benchmark
    of more than ``block_bytes`` of text is searched for in blocks, each in all documents, so
    that tasks hold the tables of one block at a time.
    """
    rows, names = packed(docs, text="text"), []
    for block in item_blocks(benchmark, block_bytes):
        if names:
            rows = materialize(rows, "benchmark-pass")
        names.append(f"part{len(names)}")
        rows = rows.withColumn(names[-1], scan(F.col("text"), block, window, docs.sparkSession))

    stretches = F.array_sort(F.concat(*[F.arrays_zip(F.col(name)["starts"].alias("s"), F.col(name)["ends"].alias("e")) for name in names]))
    empty = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto"))
    merged = F.aggregate(
        stretches,
        empty,
        lambda so_far, x: F.struct(
            (so_far["hit"] + F.greatest(F.lit(0), x["e"] - F.greatest(x["s"], so_far["upto"]))).alias("hit"),
            F.greatest(so_far["upto"], x["e"]).alias("upto"),
        ),
    )
    found = rows.withColumns({
        "n_words": F.col("part0")["n_words"],
        "n_hit": merged["hit"].cast("long"),
        "items": F.array_sort(F.array_distinct(F.concat(*[F.col(name)["items"] for name in names]))),
    })
    flagged = found.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
    return unpacked(flagged, docs.columns, "n_words", "n_hit", "items", "contaminated")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items it holds."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap(docs, read(spark, tables_dir, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "items"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")
