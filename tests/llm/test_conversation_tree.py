"""Conversation trees against a plain version, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.llm.conversation_tree import conversation_tree, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_tree(rows, extra=()):
    talks = {c: [] for c in extra}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    members = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    found = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(o[:-1] == other and o for o in members)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(c) for c in sorted(c for c in convs if talks[c] == node))
        parent = min(members[node[:-1]]) if node else None
        found.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=lambda n: n[:2])


@pytest.mark.parametrize("component_turns", [50_000, 3])
def test_tree_equals_a_plain_version(spark, component_turns):
    rng = random.Random(7)
    rows = [(1 << 60, 0, "user", "long"), (5, None, None, None), (5, 1, "user", "é"), (6, None, "", ""), (6, 3, "user", "é"), (7, 0, "a", "b"), (8, 0, "ab", "")]
    for conv in range(20, 90):
        length = 40 if conv < 23 else rng.randint(1, 5)
        rows += [(conv, turn, "user" if turn % 2 else "system", "same" if turn == 0 or conv < 23 and turn < 38 else rng.choice(["a", "bb", "ü"])) for turn in range(length)]
    rows += rows[:9] + [(95, 1, "user", "x"), (95, 1, "user", "x"), (95, 1, "user", "w")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"depth": F.lit("clash"), "node": F.lit(1)}).repartition(5)
    extra = [-4, 5, 11]
    found = conversation_tree(turns, spark.createDataFrame([(c,) for c in extra], "conv_id long"), component_turns).collect()
    assert sorted((tuple(r) for r in found), key=lambda n: n[:2]) == plain_tree(rows, extra)


def test_trees_of_few_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_tree(none).count() == 0
    ids = spark.createDataFrame([(3,), (10,), (None,)], "conv_id long")
    assert [tuple(r) for r in conversation_tree(none, ids).collect()] == plain_tree([], [3, 10])


@pytest.mark.parametrize("shape", ["chain", "star", "random", "forest"])
def test_totals_by_centroids(shape):
    rng = random.Random(8)
    pick = {"chain": lambda k: k - 1, "star": lambda k: 0, "random": lambda k: rng.randrange(k), "forest": lambda k: rng.randrange(-1, k)}[shape]
    parents = [-1] + [pick(k) for k in range(1, 700)]
    values = np.array([[rng.randrange(9), 1] for _ in parents])
    expected = values.copy()
    for node in range(len(parents) - 1, 0, -1):
        if parents[node] >= 0:
            expected[parents[node]] += expected[node]
    assert (subtree_totals(parents, values) == expected).all()
