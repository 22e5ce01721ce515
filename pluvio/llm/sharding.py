"""Shards of equal row counts from a consistent-hash ring with bounded loads.

Each shard owns many points (virtual nodes) on a ring. A document belongs to the
cell of the ring that its text hashes to, so equal texts start at one place; the
cell's owner takes it unless that shard is full, in which case the document goes on
clockwise to the next owner with room. Capacities are the row count divided by the
shards, rounded so that they add up exactly, so shards differ by one row at most.
"""

from __future__ import annotations

import bisect
import random

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.llm.tables import materialize, packed, read, unpacked

#: Cells of the ring: the counts per cell, and nothing larger, reach the driver.
CELLS = 4096
#: Most rows, about, that are numbered together; small inputs are split finer, so that no cell weighs on one task.
UNIT_ROWS = 50_000


def ring_owners(shards: int, points: int = 64, seed: int = 7) -> list[int]:
    """Owner of every ring cell: the first virtual node at or clockwise after it.

    A shard's nodes depend only on its own number, so adding one moves no other node.
    """
    nodes = sorted((random.Random(f"{seed}/{shard}/{k}").randrange(CELLS), shard) for shard in range(shards) for k in range(points))
    places = [place for place, _ in nodes]
    return [nodes[bisect.bisect_left(places, cell) % len(nodes)][1] for cell in range(CELLS)]


def place_cells(counts: dict[int, int], shards: int, owners: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Which rows of each cell go where: ``(cell, from_rank, to_rank, shard, first_slot)``.

    A cell's rows go to its owner as far as that has room; the rest walks clockwise.
    There are at most ``CELLS + shards`` pieces, since each cut fills a shard or ends a cell.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled, pieces = [0] * shards, []
    carried: list[list[int]] = []
    for step in range(2 * CELLS):
        cell = step % CELLS
        if step < CELLS and counts.get(cell):
            carried.append([cell, 0, counts[cell]])
        shard = owners[cell]
        while carried and filled[shard] < room[shard]:
            origin, start, end = carried[0]
            taken = min(end - start, room[shard] - filled[shard])
            pieces.append((origin, start, start + taken, shard, filled[shard]))
            filled[shard] += taken
            carried[0][1] += taken
            if carried[0][1] == end:
                carried.pop(0)
    return pieces


def shard_documents(docs: DataFrame, shards: int, key: Column | None = None, tie: Column | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (its gapless place in the shard, from 0) to every row.

    ``key`` places rows on the ring (the text by default; null counts as empty) and ``tie``
    orders rows with equal keys (``doc_id`` by default). Repeated rows each get a slot of
    their own; columns named ``shard`` or ``slot`` are replaced; an empty input stays empty.
    Only the columns that are read later move through the one shuffle.
    """
    key = F.coalesce(docs["text"], F.lit("")) if key is None else key
    tie = docs["doc_id"] if tie is None else tie
    rows = packed(docs, place=F.xxhash64(key), tie=tie)
    rows = rows.withColumn("cell", F.shiftrightunsigned("place", 52).cast("int"))
    counts = {r.cell: r["count"] for r in rows.groupBy("cell").count().collect()}

    owners = ring_owners(shards)
    if len(set(owners)) < shards:
        raise ValueError(f"a ring of {CELLS} cells has no room for {shards} shards")

    spark, unit_rows = docs.sparkSession, max(1, min(UNIT_ROWS, sum(counts.values()) // 2048))
    units = spark.createDataFrame([(cell, -(-n // unit_rows)) for cell, n in counts.items()], "cell int, units int")
    rows = rows.join(F.broadcast(units), "cell").withColumn("unit", F.pmod(F.xxhash64("tie"), "units").cast("int"))
    sizes = rows.groupBy("cell", "unit").count()
    before = Window.partitionBy("cell").orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(sizes.select("cell", "unit", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")), "shard-units")

    pieces = place_cells(counts, shards, owners)
    plan = spark.createDataFrame(pieces, "cell int, start long, end long, shard int, first_slot long")
    ranked = rows.withColumn("nth", F.row_number().over(Window.partitionBy("cell", "unit").orderBy("place", "tie")))
    ranked = ranked.join(offsets, ["cell", "unit"]).withColumn("rank", F.col("offset") + F.col("nth") - 1)
    placed = ranked.join(F.broadcast(plan), "cell").where("rank >= start and rank < end")
    return unpacked(placed.withColumn("slot", F.col("first_slot") + F.col("rank") - F.col("start")), docs.columns, "shard", "slot")


def shard_stream(docs: DataFrame, shards: int) -> DataFrame:
    """Like :func:`shard_documents`, but the slots of each shard follow the order in which ``docs`` stands in its files.

    Input that does not come straight from Parquet files is written to some first. Files are
    numbered in parts of bounded size, so that no task has to hold a whole shard.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = materialize(docs, "stream")
    place = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = packed(docs, key=F.xxhash64(F.coalesce("text", F.lit(""))), place=place)
    placed = shard_documents(rows, shards, rows["key"], rows["place"]).drop("slot")
    placed = placed.withColumn("part", F.struct(F.col("place")["file"].alias("file"), F.floor(F.col("place")["row"] / UNIT_ROWS).alias("nth")))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "part").count()
    offsets = materialize(sizes.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")), "stream-parts")
    nth = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place"))
    numbered = placed.withColumn("nth", nth).join(F.broadcast(offsets), ["shard", "part"])
    return unpacked(numbered.withColumn("slot", F.col("offset") + F.col("nth") - 1), docs.columns, "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 16 shards whose row counts differ by one at most."""
    docs = read(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_documents(sized, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
