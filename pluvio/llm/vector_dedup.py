"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes every vector against random hyperplanes and orders the vectors of a label by
the concatenated hashes, so that similar ones come close together; a bounded window of
neighbours is compared exactly. Passes use hyperplanes of their own, and the pairs verified in
all of them are united into components. Hyperplanes go through the mean vector of a label, so that
they part labels whose vectors point in similar directions too; the closer these lie together, the
more passes a label gets. Links can only lie inside a component, so the number of
links of each vector is then counted there exactly, however dense the component is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.components import block_pairs, connected_components, link_blocks, spread
from pluvio.llm.tables import materialize, read

#: Hyperplanes per pass, and vectors that are compared with as many before them.
HASHES, NEIGHBOURS = 30, 512
#: Most members per block when the links of a component are counted.
COUNT_BLOCK = 1024
#: A label that needs more passes is compared as a whole, if that costs less.
MANY_PASSES = 100


def passes_for(rows: int, spread: float, similarity: float) -> int:
    """Passes after which a pair at the threshold has missed every window with probability below 1e-5.

    Two vectors meet in a pass if they agree on the hashes that part their label into windows.
    ``spread`` is the mean squared distance of the label's vectors from their mean, 1 if they
    point anywhere. Seen from the mean, a pair is the less similar the smaller it is.
    """
    agree = 1 - np.arccos(max(0.0, 1 - (1 - similarity) / max(spread, 1e-9))) / np.pi
    depth = max(0.0, np.log2(max(rows, 1) / NEIGHBOURS)) + 1
    return int(np.ceil(np.log(1e-5) / np.log(1 - agree**depth)))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Stored unit vectors as rows of a matrix."""
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def normalise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unit vectors in double precision; null for those that are empty, zero or hold null or non-finite components."""
    for frame in frames:
        unit = []
        for vector in frame["embedding"]:
            values = np.array([] if vector is None else vector, dtype=np.float64)
            length = np.linalg.norm(values / scale) * scale if len(values) and np.isfinite(values).all() and (scale := np.abs(values).max()) > 0 else 0
            unit.append((values / length).tobytes() if length else None)
        yield pd.DataFrame({"doc": frame["doc"], "label": frame["label"], "unit": unit})


def sum_vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number and sum of the vectors of each label in a partition, batch by batch."""
    for frame in frames:
        rows = [(*key, len(part), unit_rows(part["unit"]).sum(axis=0).tobytes()) for key, part in frame.groupby(["label", frame["unit"].str.len()])]
        yield pd.DataFrame(rows, columns=["label", "width", "n", "total"])


def centre(similarity: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Mean vector of a label, its passes, and whether comparing all its vectors costs less than so many passes."""

    def run(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        n = int(parts["n"].sum())
        mean = unit_rows(parts["total"]).sum(axis=0) / n
        passes = passes_for(n, 1 - float(mean @ mean), similarity)
        whole = passes > MANY_PASSES and 2 * NEIGHBOURS * passes > n
        return pd.DataFrame([(*key, n, mean.tobytes(), passes, whole)], columns=["label", "width", "n", "mean", "passes", "whole"])

    return run


def order_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give each distinct vector its key in every pass: the bits of its hyperplane hashes, read as a number."""
    weights = 1 << np.arange(HASHES)[::-1]
    for frame in frames:
        for width, part in frame.groupby("width"):
            vectors = unit_rows(part["unit"]) - unit_rows(part["mean"])
            for turn in range(part["passes"].max()):
                planes = np.random.default_rng([turn, int(width)]).normal(size=(width // 8, HASHES))
                own = (part["passes"] > turn).to_numpy()
                keys = (vectors[own] @ planes > 0) @ weights
                yield part.loc[own, ["label", "width", "doc", "unit"]].assign(turn=turn, hashes=keys)


def compare_all(similarity: float) -> Callable[[pd.DataFrame], Callable]:
    """Tell for whole groups of vectors which ones are similar, as :func:`link_blocks` asks for it."""

    def prepare(frame: pd.DataFrame) -> Callable:
        def group(start: int, end: int) -> Callable:
            vectors = unit_rows(frame["unit"].iloc[start:end])
            return lambda i, others: vectors[others] @ vectors[i] >= similarity

        return group

    return prepare


def compare_neighbours(similarity: float) -> Callable:
    """Link each vector of an ordered partition with similar ones among its neighbours."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for frame in frames:
            for at in range(0, len(frame), NEIGHBOURS):
                part = frame.iloc[at : at + NEIGHBOURS]
                window = part if before is None else pd.concat([before, part])
                before = part
                for _, near in window.groupby(["turn", "label", "width"]):
                    docs, vectors = near["doc"].to_numpy(), unit_rows(near["unit"])
                    linked = vectors @ vectors.T >= similarity
                    busy = np.flatnonzero(linked.sum(axis=1) > 1)
                    linked, docs = linked[np.ix_(busy, busy)], docs[busy]
                    first = spread(len(docs), lambda i, others, linked=linked: linked[i, others])
                    moved = np.flatnonzero(first != np.arange(len(docs)))
                    yield pd.DataFrame({"a": docs[first[moved]], "b": docs[moved]})

    return run


def count_links(similarity: float) -> Callable:
    """How many vectors each one links to, for one pair of blocks of a component; ``copies`` weighs equal vectors."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        vectors, copies, block = unit_rows(group["unit"]), group["copies"].to_numpy(), group["block"].to_numpy()
        across = group["first"].iat[0] != group["second"].iat[0]
        links = np.zeros(len(group), np.int64)
        for at in range(0, len(group), 256):
            own = slice(at, at + 256)
            linked = vectors[own] @ vectors.T >= similarity
            if across:
                linked &= block[own, None] != block[None, :]
            links[own] = linked @ copies
        return pd.DataFrame({"doc": group["doc"], "n": links})

    return run


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal labels (not null) are linked if their cosine, in double precision, is
    ``similarity`` or more. ``n_links`` counts the other rows linked directly, ``component_id``
    is the smallest id reachable, and ``kept`` marks the row that bears it. Null or zero
    vectors, those with null or non-finite components, and vectors of different lengths link
    with nothing. Equal vectors are compared once, whatever their number. Rows without an id are kept
    and link with nothing.
    """
    known = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("doc"), "label", "embedding")
    usable = known.where("label is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))")
    label = vectors.schema["label"].dataType.simpleString()
    units = materialize(usable.mapInPandas(normalise, f"doc long, label {label}, unit binary").where("unit is not null"), "unit-vectors")
    firsts = materialize(units.groupBy("label", "unit").agg(F.min("doc").alias("doc"), F.count("*").alias("copies")), "distinct-vectors")

    sums = firsts.mapInPandas(sum_vectors, f"label {label}, width int, n long, total binary").groupBy("label", "width")
    centres = sums.applyInPandas(centre(similarity), f"label {label}, width int, n long, mean binary, passes int, whole boolean")
    centres = materialize(centres.withColumn("place", F.monotonically_increasing_id()), "label-centres")
    centred = firsts.withColumn("width", F.octet_length("unit")).join(centres, ["label", "width"])
    keyed = centred.where("not whole").mapInPandas(order_keys, f"label {label}, width int, doc long, unit binary, turn int, hashes long")
    order = ["turn", "label", "width", "hashes", "doc"]
    ordered = materialize(keyed, "projection-passes").repartitionByRange(*order).sortWithinPartitions(*order)
    links = ordered.mapInPandas(compare_neighbours(similarity), "a long, b long")
    crowded = link_blocks(centred.where("whole").select("place", "n", "doc", "unit"), "place", "n", COUNT_BLOCK, compare_all(similarity))
    components = connected_components(links.union(crowded))

    sizes = components.groupBy("component").agg(F.count("*").alias("n"))
    inside = firsts.join(components.join(sizes, "component").withColumnRenamed("node", "doc"), "doc")
    pairs = block_pairs(inside, "n", "doc", COUNT_BLOCK).groupBy("component", "first", "second")
    counted = pairs.applyInPandas(count_links(similarity), "doc long, n long").groupBy("doc").agg(F.sum("n").alias("linked"))

    classes = firsts.join(components, F.col("doc") == F.col("node"), "left").drop("node").join(counted, "doc", "left")
    classes = classes.select("label", "unit", F.coalesce("component", "doc").alias("component"), (F.coalesce("linked", "copies") - 1).alias("n_links"))
    linked = units.join(classes, ["label", "unit"]).select("doc", "component", "n_links")
    result = known.select("doc").join(linked.groupBy("doc").agg(F.min("component").alias("component"), F.max("n_links").alias("n_links")), "doc", "left")
    component = F.coalesce("component", "doc")
    linked = result.select(F.col("doc").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("doc") == component).alias("kept"))
    unnamed = vectors.where("vec_id is null").select(F.lit(None).cast("long"), F.lit(0).cast("long"), F.lit(None).cast("long"), F.lit(True))
    return linked.union(unnamed)


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicates among all embeddings."""
    return near_duplicate_vectors(read(spark, tables_dir, "embeddings"))
