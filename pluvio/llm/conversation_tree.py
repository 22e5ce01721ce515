"""The tree of conversation openings: what many conversations share, and what sharing would save.

Conversations that begin with the same turns share a node per turn. Values of whole subtrees are
added up by centroid decomposition: a component of the forest is split at the node that leaves
only halves of it, the total below that node is added to everything between it and the
component's top, and the parts are split again. No path is walked more often than the forest
can be halved, however deep or uneven it is.

Nodes with few turns below them form components that one task can hold. Their totals are carried
to the busier nodes above them, which then form components in the same way.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.tables import materialize

#: Turns at or below the top of a component of the lowest level.
COMPONENT_TURNS = 50_000
#: What is added up over subtrees.
VALUES = ["n_leaves", "saved_tokens"]


def subtree_totals(parents: list[int], values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over every node and all nodes below it, by centroid decomposition.

    ``parents`` gives the position of each node's parent, which comes before the node, or -1.
    """
    totals = np.zeros_like(values)
    top_of, sizes = [-1] * len(parents), [0] * len(parents)

    def components(nodes: list[int]) -> list[list[int]]:
        found: dict[int, list[int]] = {}
        for node in nodes:
            found.setdefault(top_of[node], []).append(node)
        return list(found.values())

    for node, parent in enumerate(parents):
        top_of[node] = node if parent < 0 else top_of[parent]
    waiting = components(list(range(len(parents))))
    while waiting:
        nodes = waiting.pop()
        top = nodes[0]
        for node in nodes:
            sizes[node] = 1
        for node in reversed(nodes):
            if 2 * sizes[node] >= len(nodes):
                centroid = node
                break
            sizes[parents[node]] += sizes[node]

        below = [centroid]
        for node in nodes[1:]:
            if parents[node] == centroid:
                top_of[node] = node
                below.append(node)
            elif node != centroid and top_of[parents[node]] != top:
                top_of[node] = top_of[parents[node]]
                below.append(node)
        path = [centroid]
        while path[-1] != top:
            path.append(parents[path[-1]])
        totals[path] += values[below].sum(axis=0)
        waiting.extend(components([node for node in nodes if node != centroid]))
    return totals


def add_up_components(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn the own values of nodes into those of their subtrees, in partitions sorted by component and depth."""

    def added_up(frame: pd.DataFrame) -> pd.DataFrame:
        at = {node: k for k, node in enumerate(zip(frame["conv"], frame["depth"], strict=True))}
        ends = (frame["depth"] == frame["top_depth"]).tolist()
        above = zip(frame["parent"], frame["depth"] - 1, strict=True)
        parents = [-1 if end else at[node] for end, node in zip(ends, above, strict=True)]
        return frame.assign(**dict(zip(VALUES, subtree_totals(parents, frame[VALUES].to_numpy(np.int64)).T, strict=True)))

    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        last = frame[["top", "top_depth"]].eq(frame[["top", "top_depth"]].iloc[-1]).all(axis=1).to_numpy()
        yield added_up(frame[~last].reset_index(drop=True))
        rest = frame[last].reset_index(drop=True)
    if rest is not None:
        yield added_up(rest)


def digest_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's comma-joined conversation ids, in partitions sorted by node and id; ids are never held together."""
    node, digest = None, None
    for frame in frames:
        found = []
        for conv, depth, member in zip(frame["conv"], frame["depth"], frame["member"], strict=True):
            if (conv, depth) == node:
                digest.update(b",%d" % member)
            else:
                if node:
                    found.append((*node, digest.hexdigest()))
                node, digest = (conv, depth), hashlib.sha256(b"%d" % member)
        yield pd.DataFrame(found, columns=["conv", "depth", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv", "depth", "ends_sha256"])


def opening_paths(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv``, ``depth``, an ``opening`` that only equal sequences of turns up to here share, ``bytes`` of the text and ``length`` of the conversation.

    Every turn is hashed with its place; the sums of three 40-bit parts of the hashes name an opening.
    """
    filled = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    )
    whole = Window.partitionBy("conv")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = filled.withColumn("depth", F.row_number().over(order))
    digest = F.sha2(F.concat_ws(":", "depth", F.octet_length("role"), "role", "text"), 256)
    hashed = placed.select("conv", "depth", F.octet_length("text").cast("long").alias("bytes"), digest.alias("digest"))
    so_far = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.sum(F.conv(F.substring("digest", 1 + 10 * k, 10), 16, 10).cast("long")).over(so_far) for k in range(3)]
    return hashed.select("conv", "depth", F.array(*sums).alias("opening"), "bytes", F.count("*").over(whole).alias("length"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, component_turns: int = COMPONENT_TURNS) -> DataFrame:
    """One row per distinct opening of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), the empty one included.

    ``conv_id`` (the smallest that opens so) and ``depth`` (turns) name a node, ``parent_conv_id``
    its parent. ``n_convs`` conversations open so, ``n_children`` longer openings follow, and
    ``n_leaves`` ends lie in the subtree. ``saved_tokens`` are the bytes of text in the subtree
    that a cache of openings need not read again. ``ends_sha256`` digests the ascending ids of
    the conversations that end here.

    Turns go by ``turn`` (null first), then role and text, so repeated rows count as turns of
    their own. Null roles and texts are empty. Rows without ``conv_id`` are left out. The
    ``conv_id`` column of ``conversations`` adds those without turns. Without any conversation
    there is no row. A component has at most ``component_turns`` times the longest conversation's
    turns, whatever the number of conversations.
    """
    paths = materialize(opening_paths(turns), "opening-paths")
    named = [] if conversations is None else [conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv"))]
    ids = materialize(reduce(DataFrame.union, named, paths.where("depth = 1").select("conv")).distinct(), "conversation-ids")
    root = F.lit(ids.agg(F.min("conv")).first()[0]).cast("long")

    openings = paths.groupBy("depth", "opening").agg(
        F.min("conv").alias("node"), F.count("*").alias("n_convs"), F.sum(F.col("length") - F.col("depth") + 1).alias("turns_below")
    )
    level = F.when(F.col("turns_below") <= component_turns, 0).otherwise(F.ceil(F.log("turns_below") / math.log(component_turns)) - 1)
    along = Window.partitionBy("conv").orderBy("depth")
    joined = paths.join(openings, ["depth", "opening"]).withColumn("level", level.cast("int")).withColumn("parent", F.coalesce(F.lag("node").over(along), root))
    top = F.first(F.struct("node", "depth")).over(Window.partitionBy("conv", "level").orderBy("depth"))
    placed = materialize(joined.withColumn("tops", top).drop("opening", "turns_below"), "opening-nodes")

    nodes = placed.where("conv = node").select("conv", "depth", "parent", "n_convs", "bytes", "level", F.col("tops.node").alias("top"), F.col("tops.depth").alias("top_depth"))
    children = nodes.where("depth > 1").groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["conv", "depth"], "left").fillna(0, ["n_children"])
    own = {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}
    nodes = materialize(nodes.withColumns(own), "tree-nodes")

    finished = carried = None
    for k in range((nodes.agg(F.max("level")).first()[0] or 0) + 1):
        part = nodes.where(F.col("level") == k)
        if carried is not None:
            more = carried.groupBy("conv", "depth").agg(*[F.sum(v).alias(f"more_{v}") for v in VALUES])
            part = part.join(more, ["conv", "depth"], "left").withColumns({v: F.col(v) + F.coalesce(f"more_{v}", F.lit(0)) for v in VALUES}).select(*nodes.columns)
        component = part.repartition("top", "top_depth").sortWithinPartitions("top", "top_depth", "depth")
        added = materialize(component.mapInPandas(add_up_components, part.schema), "component-totals")
        up = added.where("depth = top_depth").select(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth"), *VALUES)
        finished, carried = (added, up) if finished is None else (finished.union(added), carried.union(up))

    tops = carried.where("depth = 0").select(F.lit(0).alias("n_convs"), F.lit(1).alias("n_children"), *VALUES)
    whole = ids.select(F.lit(1).alias("n_convs"), *[F.lit(0).alias(c) for c in ("n_children", *VALUES)]).union(tops)
    whole = whole.agg(*[F.sum(c).alias(c) for c in whole.columns]).where("n_convs > 0").withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))
    whole = whole.select(root.alias("conv"), F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent"), *whole.columns)

    silent = ids.join(paths.where("depth = 1"), "conv", "left_anti").select(root.alias("conv"), F.lit(0).alias("depth"), F.col("conv").alias("member"))
    ends = placed.where("depth = length").select(F.col("node").alias("conv"), "depth", F.col("conv").alias("member")).union(silent)
    ends = ends.repartition("conv", "depth").sortWithinPartitions("conv", "depth", "member").mapInPandas(digest_ids, "conv long, depth int, ends_sha256 string")
    tree = finished.select(*whole.columns).union(whole).join(ends, ["conv", "depth"], "left")
    return tree.select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", *VALUES,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
