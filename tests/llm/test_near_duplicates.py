"""Near-duplicate texts and vectors against comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.llm import components, minhash_dedup, vector_dedup
from pluvio.llm.components import connected_components
from pluvio.llm.minhash_dedup import drop_near_duplicates, near_duplicate_groups
from pluvio.llm.vector_dedup import near_duplicate_vectors


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def plain_shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited_texts(seed=2):
    """Families of texts with a few words changed, from clear copies to barely or not linked ones."""
    rng, texts = random.Random(seed), []
    for size in (60, 200, 400):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for _ in range(40):
            words = list(base)
            for _ in range(rng.randrange(1 + size // 40)):
                words[rng.randrange(size)] = f"z{rng.randrange(9999)}"
            texts.append(" ".join(words))
    return texts


def check_texts(spark, texts):
    docs = spark.createDataFrame([(3 * k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    sets = {3 * k: plain_shingles(t) for k, t in enumerate(texts)}
    near = lambda a, b: bool(a) and bool(b) and 100 * len(a & b) >= 75 * len(a | b)
    expected = smallest_reachable(sets, [(a, b) for a in sets for b in sets if a < b and near(sets[a], sets[b])])
    found = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert {k: r.component_id for k, r in found.items()} == expected
    assert all(r.n_shingles == len(sets[k]) and r.kept == (k == r.component_id) for k, r in found.items())
    return docs


def test_text_groups_equal_all_pairs(spark):
    odd = [None, None, "", " \n", "One two", "one  TWO", "one", "two one", "é É", "a b c d e", "a b c d e f", "x " * 30000, "x " * 9]
    check_texts(spark, odd + edited_texts())


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "SKETCH_BLOCK", 7)
    monkeypatch.setattr(minhash_dedup, "TEXT_BLOCK", 5)
    docs = check_texts(spark, edited_texts(5) + ["same text in many rows of this table"] * 50)
    kept = drop_near_duplicates(docs.union(docs).withColumn("doc", F.lit(1))).collect()
    groups = near_duplicate_groups(docs).where("kept").count()
    assert len(kept) == groups and len({r.doc_id for r in kept}) == groups


def test_documents_without_id_are_kept(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f")], "doc_id long, text string")
    assert drop_near_duplicates(docs).count() == 3
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    rng = random.Random(3)
    names = rng.sample(range(10_000), 400)
    links = list(zip(names, names[1:], strict=False))
    del links[150], links[300]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == smallest_reachable(names, links)


def check_vectors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("doc", F.lit("clash"))
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    units = {}
    for key, values, label in rows:
        v = np.array([np.nan if x is None else np.float32(x) for x in values or []], dtype=np.float64)
        if len(v) and np.isfinite(v).all() and v.any() and label is not None:
            units[key] = (label, v / np.linalg.norm(v))
    links = [(a, b) for a in units for b in units if a < b and units[a][0] == units[b][0] and len(units[a][1]) == len(units[b][1]) and units[a][1] @ units[b][1] >= 0.98]
    expected = smallest_reachable([r[0] for r in rows], links)
    assert {k: r.component_id for k, r in found.items()} == expected
    for key, row in found.items():
        assert row.n_links == sum(key in link for link in links)
        assert row.kept == (key == row.component_id)


def built_vectors(families, copies):
    rng, rows = np.random.default_rng(6), []
    for family in range(families):
        centre = rng.normal(size=24)
        for _ in range(copies):
            v = centre + rng.normal(size=24) * rng.choice([0, 0.05, 0.15])
            rows.append((len(rows), [float(x) for x in v], family % 3))
    return rows


def test_vector_links_equal_all_pairs(spark):
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23, [1.0, 0.0], [1.0, 0.1]]
    rows = built_vectors(40, 9)
    rows += [(1000 + k, v, 1) for k, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], 2)]
    check_vectors(spark, rows)


def test_dense_vector_groups_exceed_windows(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "COUNT_BLOCK", 16)
    check_vectors(spark, built_vectors(3, 120))


@pytest.mark.parametrize("many_passes", [100, 1])
def test_links_in_a_label_that_points_one_way(spark, monkeypatch, many_passes):
    """Vectors with a mean cosine of 0.95, and pairs planted just above the threshold; with few passes allowed the label is compared as a whole."""
    monkeypatch.setattr(vector_dedup, "MANY_PASSES", many_passes)
    rng, n, pairs = np.random.default_rng(12), 3000, 800
    around = rng.normal(size=(n, 64))
    around[:, 0] = 0
    vectors = around / np.linalg.norm(around, axis=1, keepdims=True) * (1 / 0.95 - 1) ** 0.5
    vectors[:, 0] = 1
    aside = rng.normal(size=(pairs, 64))
    aside -= (aside * vectors[:pairs]).sum(axis=1, keepdims=True) / (vectors[:pairs] ** 2).sum(axis=1, keepdims=True) * vectors[:pairs]
    length = np.linalg.norm(vectors[:pairs], axis=1, keepdims=True)
    partners = vectors[:pairs] + aside / np.linalg.norm(aside, axis=1, keepdims=True) * length * np.tan(np.arccos(0.981))
    rows = [(k, [float(x) for x in v], "one") for k, v in enumerate(np.concatenate([vectors, partners]))]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    linked = {r.vec_id for r in found if r.n_links}
    assert sum(n + k in linked for k in range(pairs)) >= 0.999 * pairs


def test_vectors_without_id_and_empty_tables(spark):
    schema = "vec_id long, embedding array<double>, label string"
    found = near_duplicate_vectors(spark.createDataFrame([(None, [1.0, 0.0], "a"), (None, [1.0, 0.0], "a"), (3, [1.0, 0.0], "a"), (3, [1.0, 0.0], "a")], schema))
    assert sorted(map(tuple, found.collect()), key=str) == [(3, 1, 3, True), (3, 1, 3, True), (None, 0, None, True), (None, 0, None, True)]
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0


def test_spread_reaches_chains():
    near = lambda i, others: abs(others - i) == 2
    assert list(components.spread(7, near)) == [0, 1, 0, 1, 0, 1, 0]
