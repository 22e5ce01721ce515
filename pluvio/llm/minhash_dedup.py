"""Near-duplicate documents: MinHash bands propose, odd sketches estimate, full shingle sets decide.

1. Every text becomes its set of five-word shingles, 256 MinHash values and an odd sketch: a
   bitmap into which each value flips one bit. Texts with the same set are one from here on.
2. Texts that agree on a band of four values meet. The number of bits in which two odd
   sketches differ tells how similar they are; pairs that may reach the threshold chain
   their texts into families.
3. Within a family the full sets are compared, and the links that hold give the components.

A pair at the threshold shares no band with probability below 1e-5, and is misjudged by the
sketches as rarely. Large groups are compared in pairs of bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.llm.components import connected_components, link_blocks
from pluvio.llm.tables import materialize, packed, read, unpacked

SHINGLE_WORDS = 5
SAMPLES, BANDS, BAND_ROWS, SKETCH_BITS = 256, 32, 4, 1024
#: Most members per block when sketches, or whole texts, of a group are compared.
SKETCH_BLOCK, TEXT_BLOCK = 2048, 512

LOWER = bytes(range(256)).lower()
_RNG = np.random.default_rng(11)
MULTIPLIERS = _RNG.integers(0, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)
ORDER_FACTORS = _RNG.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles.

    Words are runs without ASCII white space, A-Z in lower case. A text of fewer than five
    words is one shingle; one without words has none.
    """
    words = [(t or b"").translate(LOWER).split() for t in texts]
    flat = [w for ws in words for w in ws]
    hashes = pd.util.hash_array(np.array(flat, dtype=object), categorize=False) if flat else np.zeros(0, np.uint64)
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    rolled = np.zeros(len(flat) + 1, np.uint64)
    for j, factor in enumerate(ORDER_FACTORS):
        rolled += mix(padded[j : j + len(rolled)] + np.uint64(j)) * factor
    rolled, at, sets = mix(rolled), 0, []
    for ws in words:
        n = len(ws)
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[at : at + n - SHINGLE_WORDS + 1]))
        elif n:
            own = mix(hashes[at : at + n] + np.arange(n, dtype=np.uint64)) * ORDER_FACTORS[:n]
            sets.append(mix(own.sum(keepdims=True) + np.uint64(n)))
        else:
            sets.append(np.zeros(0, np.uint64))
        at += n
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of one set: the least of its hashes under each multiplier."""
    low = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(low, (MULTIPLIERS[:, None] * short[None, at : at + 512]).min(axis=1), out=low)
    return low


def sketches(low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches (packed bits) for rows of MinHash values."""
    places = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
    keys = mix(low.astype(np.uint64) | places)
    bands = mix(keys[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).sum(axis=2)).view(np.int64)
    bits = (keys % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(len(low))[:, None] * SKETCH_BITS
    odd = np.bincount(bits.ravel(), minlength=len(low) * SKETCH_BITS).reshape(len(low), SKETCH_BITS) & 1
    return bands, np.packbits(odd.astype(np.uint8), axis=1)


def most_different_bits(similarity: float) -> int:
    """Bits in which the odd sketches of two sets of this ``similarity`` differ at most, but for one pair in 100,000.

    ``k`` samples that disagree flip up to ``2 k`` bits; both the number of samples that
    disagree and the flips that fall together vary, each by less than 4.5 deviations.
    """
    apart = SAMPLES * (1 - similarity) + 4.5 * (SAMPLES * similarity * (1 - similarity)) ** 0.5
    expected = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * apart))
    return int(expected + 2.5 * (SKETCH_BITS / 4 * (1 - (1 - 2 / SKETCH_BITS) ** (4 * apart))) ** 0.5)


def sketch_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each (id, text): set size, a 128-bit digest of the set, band keys and odd sketch."""
    for frame in frames:
        for part in chunks(frame, 2 << 20):
            sets = shingle_sets(list(part["text"]))
            bands, odd = sketches(np.array([minima(s) for s in sets]))
            yield pd.DataFrame({
                "doc": part["doc"].to_numpy(),
                "n_shingles": [len(s) for s in sets],
                "digest": [b"%016x%016x" % (int(s.sum()), int(mix(s ^ np.uint64(0x9E3779B97F4A7C15)).sum())) if len(s) else None for s in sets],
                "bands": list(bands),
                "odd": [x.tobytes() for x in odd],
            })


def chunks(frame: pd.DataFrame, size: int) -> Iterator[pd.DataFrame]:
    """Parts of ``frame`` with about ``size`` bytes of text each."""
    part = frame["text"].str.len().fillna(0).cumsum().to_numpy() // size
    for at in np.unique(part):
        yield frame[part == at]


def similar_sketches(limit: int):
    """Prepare rows with odd sketches for linking where at most ``limit`` bits differ."""

    def prepare(frame: pd.DataFrame):
        odd = np.frombuffer(b"".join(frame["odd"]), np.uint64).reshape(len(frame), -1)

        def group(start: int, end: int):
            own = odd[start:end]
            return lambda i, others: np.bitwise_count(own[others] ^ own[i]).sum(axis=1, dtype=np.int64) <= limit

        return group

    return prepare


def similar_texts(percent: int):
    """Prepare rows with texts for linking where the shingle sets have a Jaccard similarity of ``percent`` or more."""

    def prepare(frame: pd.DataFrame):
        texts = frame["text"]

        def group(start: int, end: int):
            sets = shingle_sets(list(texts.iloc[start:end]))
            sizes = np.array([len(s) for s in sets])
            distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
            firsts = np.cumsum(sizes) - sizes
            marked = np.zeros(len(distinct), np.int32)

            def near(i: int, others: np.ndarray) -> np.ndarray:
                own = codes[firsts[i] : firsts[i] + sizes[i]]
                marked[own] = 1
                shared = np.add.reduceat(marked[codes], firsts)[others]
                marked[own] = 0
                return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

            return near

        return group

    return prepare


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents whose shingle sets have a Jaccard similarity of ``percent`` or more are linked;
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the document
    that bears it. Null texts and texts without words have no shingles and no links. Rows with
    the same id are one document. Rows without an id have a null ``component_id`` and are kept.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("binary").alias("text"))
    schema = "doc long, n_shingles long, digest binary, bands array<long>, odd binary"
    sketched = materialize(texts.mapInPandas(sketch_texts, schema), "text-sketches")
    firsts = materialize(sketched.where("digest is not null").groupBy("digest").agg(F.min("doc").alias("doc")), "distinct-sets")

    distinct = sketched.join(firsts, ["digest", "doc"])
    members = distinct.select("doc", F.explode("bands").alias("band"))
    meeting = members.groupBy("band").agg(F.count("*").alias("n"), F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    met = members.join(meeting.select("band", "n"), "band").join(distinct.select("doc", "odd"), "doc")
    families = connected_components(link_blocks(met, "band", "n", SKETCH_BLOCK, similar_sketches(most_different_bits(percent / 100))))

    sizes = families.groupBy("component").agg(F.count("*").alias("n"))
    related = texts.join(families.join(sizes, "component").withColumnRenamed("node", "doc").hint("merge"), "doc")
    links = connected_components(link_blocks(related, "component", "n", TEXT_BLOCK, similar_texts(percent)))

    groups = firsts.join(links, F.col("doc") == F.col("node"), "left").select("digest", F.coalesce("component", "doc").alias("component"))
    found = sketched.select("doc", "n_shingles", "digest").join(groups, "digest", "left")
    component = F.coalesce("component", "doc")
    known = found.select(F.col("doc").alias("doc_id"), "n_shingles", component.alias("component_id"), (F.col("doc") == component).alias("kept"))
    nameless = docs.where("doc_id is null").select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    return known.union(nameless)


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, and of rows with one id, a single row stays."""
    gone = materialize(near_duplicate_groups(docs, percent).where("not kept").select(F.col("doc_id").alias("doc")).distinct(), "near-duplicates")
    rows = packed(docs, doc="doc_id", text="text").join(gone.hint("merge"), "doc", "left_anti")
    same = Window.partitionBy("doc", F.when(F.col("doc").isNull(), F.xxhash64("text"))).orderBy("text")
    return unpacked(rows.withColumn("nth", F.row_number().over(same)).where("nth = 1 or doc is null"), docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"))
