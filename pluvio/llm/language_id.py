"""Language identification by a small convolutional network over bytes.

Filters two, three and four bytes wide slide over windows of fixed length; each filter keeps
its strongest response in a window, and a softmax layer turns these into one probability per
language. A text's probabilities are those of all its windows, weighted by their length.
The network is trained in NumPy on a bounded sample and applied to Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import packed, read, unpacked

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Texts per language that training reads, about, and the bytes it takes from each.
TEXTS_PER_LANGUAGE, TEXT_BYTES = 1500, 1024


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into rows of ``WINDOW`` bytes, the last padded with zeros, and each text's first row."""
    rows = [max(1, -(-len(t) // WINDOW)) for t in texts]
    data = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, rows, strict=True))
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), np.cumsum([0, *rows[:-1]])


@dataclass
class ByteNetwork:
    """``filters[w]`` has shape (w, 256, FILTERS): the response of each filter to a byte at each of its places."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of every filter in each window, and where it begins."""
        best, places = [], []
        for width in WIDTHS:
            span = WINDOW - width + 1
            total = sum(self.filters[width][j][windows[:, j : j + span]] for j in range(width))
            at = total.argmax(axis=1)
            places.append(at)
            best.append(np.take_along_axis(total, at[:, None, :], axis=1)[:, 0])
        return np.concatenate(best, axis=1), np.concatenate(places, axis=1)

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.bias, 0) @ self.weights + self.offset
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        """Responses to byte pairs, so that a filter needs one look-up for every two bytes."""

        def flat(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return (a[:, None, :] + b[None, :, :]).reshape(65536, FILTERS)

        return {w: [flat(f[j], f[j + 1]) if j + 1 < w else f[j] for j in range(0, w, 2)] for w, f in self.filters.items()}


def fit(texts: list[bytes], labels: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 3) -> ByteNetwork:
    """Train on labelled texts by Adam; rare languages weigh as much as common ones."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows, firsts = windows_of(texts)
    sizes = np.diff([*firsts, len(windows)])
    truth = np.repeat([languages.index(x) for x in labels], sizes)
    weight = (len(truth) / len(languages) / np.maximum(1, np.bincount(truth, minlength=len(languages))))[truth]
    pooled = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        languages,
        {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        np.zeros(pooled, np.float32),
        rng.normal(0, 0.2, (pooled, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    params = [*net.filters.values(), net.bias, net.weights, net.offset]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            seen = windows[rows].copy()
            seen[np.arange(WINDOW)[None, :] >= rng.integers(32, 2 * WINDOW, len(rows))[:, None]] = 0
            best, places = net.responses(seen)
            hidden = np.maximum(best + net.bias, 0)
            error = net.chances(best)
            error[np.arange(len(rows)), truth[rows]] -= 1
            error *= (weight[rows] / len(rows))[:, None]
            back = (error @ net.weights.T) * (hidden > 0)
            grads = []
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                grad = np.zeros_like(net.filters[width])
                for j in range(width):
                    byte = np.take_along_axis(seen, places[:, own] + j, axis=1)
                    np.add.at(grad[j], (byte, np.arange(FILTERS)[None, :]), back[:, own])
                grads.append(grad)
            grads += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def classify(net: ByteNetwork, texts: list[bytes], tables: dict[int, list[np.ndarray]]) -> np.ndarray:
    """Probability of each language for each text, over all of its windows."""
    windows, firsts = windows_of(texts)
    chances = []
    for at in range(0, len(windows), 64):
        part = windows[at : at + 64]
        pairs = part[:, :-1].astype(np.uint16) * np.uint16(256) + part[:, 1:]
        best = []
        for width in WIDTHS:
            span = WINDOW - width + 1
            total = tables[width][0].take(pairs[:, :span], axis=0)
            for j, table in enumerate(tables[width][1:], 1):
                source = pairs if len(table) == 65536 else part
                total += table.take(source[:, 2 * j : 2 * j + span], axis=0)
            best.append(total.max(axis=1))
        chances.append(net.chances(np.concatenate(best, axis=1)))
    held = (windows != 0).sum(axis=1) + 1e-6
    total = np.add.reduceat(np.concatenate(chances) * held[:, None], firsts)
    return total / np.add.reduceat(held, firsts)[:, None]


def train(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, text_bytes: int = TEXT_BYTES) -> ByteNetwork | None:
    """Fit a network on rows of ``text`` and ``lang``; null without usable rows.

    Training reads about ``per_language`` texts of each language, chosen by a hash of the text,
    and of each the ``text_bytes`` that start at a place given by a second hash. Copies of a text
    count once, so that neither a crowd of them nor its absence decides what is learned.
    """
    usable = labelled.where("text is not null and lang is not null and text rlike '\\\\p{L}'")
    texts = F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("texts")
    counts = {r.lang: r.texts for r in usable.groupBy("lang").agg(texts).collect()}
    if not counts:
        return None
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(min(1.0, per_language / n))) for lang, n in counts.items()])
    hashed = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    data = F.lower("text").cast("binary")
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.octet_length(data) - text_bytes)).cast("int") + 1
    rows = usable.where(hashed < share * 1_000_000).select("lang", F.substring(data, start, F.lit(text_bytes)).alias("data")).distinct().collect()
    rows = sorted((r.lang, bytes(r.data)) for r in rows)
    return fit([data for _, data in rows], [lang for lang, _ in rows]) if rows else None


def identify(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, replacing columns of those names.

    The whole text counts. Null text, text without a letter, and any text where nothing could be
    learned get ``und`` with score 0.
    """
    rows = packed(docs, text="text")
    if net is None:
        return unpacked(rows.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)}), docs.columns, "lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        net = shared.value
        tables, found, held, waiting = net.pair_tables(), [], 0, []
        for text in texts:
            waiting.append(text or b"")
            held += len(waiting[-1])
            if held > 4 << 20:
                found.append(classify(net, waiting, tables))
                held, waiting = 0, []
        if waiting:
            found.append(classify(net, waiting, tables))
        chances = np.concatenate(found)
        return pd.DataFrame({"lang_pred": np.array(net.languages)[chances.argmax(axis=1)], "score": chances.max(axis=1).clip(0, 1)})

    written: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    judged = rows.withColumn("written", written).withColumn("guess", predict(F.lower("text").cast("binary")))
    judged = judged.withColumns({
        "lang_pred": F.when(F.col("written"), F.col("guess")["lang_pred"]).otherwise("und"),
        "score": F.when(F.col("written"), F.col("guess")["score"]).otherwise(0.0),
    })
    return unpacked(judged, docs.columns, "lang_pred", "score")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the two thirds that are not held out."""
    docs = read(spark, tables_dir, "documents")
    net = train(docs.where(~held_out()).select("text", "lang"))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), net).drop("text")
