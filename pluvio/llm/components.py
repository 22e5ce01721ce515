"""Connected components of a link table, and splitting of large groups into bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has bigint columns ``a`` and ``b``; the result has ``node`` and ``component``.
    Nodes without links to others are left out. Labels only ever fall: a node takes the
    smallest label of its neighbours, the node it points to takes that label too, and every
    node follows its pointer, so chains shorten by half or more per pass. The driver sees
    one sum per pass, by which it knows that nothing changed.
    """
    one_way = links.where("a <> b").select("a", "b")
    edges = materialize(one_way.union(one_way.select("b", "a")).distinct(), "edges")
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    before = None
    while (total := labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]) != before:
        before = total
        near, far = labels.toDF("a", "near"), labels.toDF("b", "far")
        ends = edges.join(near, "a").join(far, "b").where("far < near")
        offers = ends.select(F.explode(F.array("a", "near")).alias("node"), F.col("far").alias("component"))
        jumps = labels.toDF("node", "via").join(labels.toDF("via", "component"), "via").select("node", "component")
        labels = materialize(labels.union(offers).union(jumps).groupBy("node").agg(F.min("component").alias("component")), "labels")
    return labels


def block_pairs(df: DataFrame, size: str, member: str, rows: int) -> DataFrame:
    """Deal each group into blocks of about ``rows`` members and give every pair of blocks a place to meet.

    ``size`` names the group's member count and ``member`` the member's id. Adds ``block``
    (the member's own) and ``first`` and ``second`` (the pair of blocks that meets). A group
    of up to ``rows`` members has one block, and its rows appear once.
    """
    blocks = F.ceil(F.col(size) / rows).cast("int")
    own = F.pmod(F.xxhash64(F.col(member)), blocks).cast("int")
    dealt = df.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")).drop("other")


def spread(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """First item of each of ``n`` items' component, where ``near(i, others)`` tells which of ``others`` link to ``i``.

    An item that has been reached is not compared again, so a group of copies takes few steps.
    """
    first, waiting = np.arange(n), np.arange(n)
    while len(waiting):
        start, waiting = waiting[0], waiting[1:]
        reached = [start]
        while reached and len(waiting):
            hit = near(reached.pop(), waiting)
            first[waiting[hit]] = start
            reached.extend(waiting[hit])
            waiting = waiting[~hit]
    return first


def link_groups(keys: Sequence[str], prepare: Callable[[pd.DataFrame], Callable]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A ``mapInPandas`` function that links the members of each group in partitions sorted by ``keys`` and ``doc``.

    ``prepare`` takes the rows of whole groups and gives a function that takes a group's first
    and last row and gives the ``near`` of :func:`spread`. The result has one link, ``a`` to
    ``b``, from the first member of each component to every other one.
    """

    def linked(frame: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        docs, left, right = frame["doc"].to_numpy(), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        group = prepare(frame.iloc[: starts[-1]]) if len(starts) > 1 else None
        for start, end in zip(starts, starts[1:], strict=False):
            if end - start > 1:
                first = spread(end - start, group(start, end))
                moved = np.flatnonzero(first != np.arange(end - start))
                left.append(docs[start + first[moved]])
                right.append(docs[start + moved])
        return pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            changed = (frame[list(keys)] != frame[list(keys)].shift()).any(axis=1)
            starts = np.flatnonzero(changed.to_numpy())
            yield linked(frame, starts)
            rest = frame.iloc[starts[-1] :]
        if rest is not None:
            yield linked(rest.reset_index(drop=True), np.array([0, len(rest)]))

    return run


def link_blocks(df: DataFrame, group: str, size: str, rows: int, prepare: Callable[[pd.DataFrame], Callable]) -> DataFrame:
    """Links ``a``, ``b`` within every group of ``df`` (column ``doc`` has the ids), found in pairs of blocks of about ``rows`` members."""
    keys = [group, "first", "second"]
    dealt = block_pairs(df, size, "doc", rows).repartition(*keys).sortWithinPartitions(*keys, "doc")
    return dealt.mapInPandas(link_groups(keys, prepare), "a long, b long")
