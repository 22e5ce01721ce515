"""Mixing document sources to target weights by a proportionally fair (Pfair) schedule.

The mixed corpus is a stream of equal blocks. Block ``i`` of a source with weight ``w``
is released at slot ``floor(i / w)`` and due by ``ceil((i + 1) / w)``; each slot takes the
released block that is due first. So in every prefix of the stream each source is less
than one block away from its exact share. A source with fewer documents than its share
starts over (another epoch); the stream ends once every document has appeared.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.llm.tables import materialize, packed, read, unpacked
from pluvio.storage import run_folder

#: Weights are rounded to multiples of one part in so many, too fine to shift a block in any stream.
PERIOD = 1 << 44
#: Slots of a source that are kept in one row of the schedule.
RUN = 64
#: Rows of the schedule that are written together; no more of it is ever held at once.
PIECE_RUNS = 16_384
#: Most sources that one mix may name, since their counts and weights are sent to every task.
MAX_SOURCES = 1_000_000
#: Most rows, about, that are numbered together.
UNIT_ROWS = 50_000


def whole_parts(weights: dict, period: int) -> dict:
    """Slots per period for each source: proportional, at least one each, adding up to ``period``."""
    total = sum(weights.values())
    parts = {s: max(1, int(w * period / total)) for s, w in weights.items()}
    by_need = sorted(weights, key=lambda s: (parts[s] - weights[s] * period / total, str(s)))
    for k in range(period - sum(parts.values())):
        parts[by_need[k % len(by_need)]] += 1
    while sum(parts.values()) > period:
        parts[max(parts, key=lambda s: (parts[s] - weights[s] * period / total if parts[s] > 1 else float("-inf"), str(s)))] -= 1
    return parts


def fair_schedule(parts: dict, blocks: dict | None = None) -> Iterator[tuple[object, int, list[int]]]:
    """Slots that each source's blocks take, by earliest deadline first among released blocks.

    Yields ``(source, run, slots)`` with ``RUN`` slots each, fewer in a source's last run. Only
    unfinished runs are held, so memory follows the sources, not the stream. The schedule ends
    once every source has had its number of ``blocks``, by default after one period. Ties go to the block whose window overlaps the next one, then to the heavier source.
    """
    period = sum(parts.values())
    due: list[tuple] = []
    waiting = [(0, k, 0) for k in range(len(parts))]
    names, counts = list(parts), list(parts.values())
    slots: list[list[int]] = [[] for _ in names]
    wanted = [(parts if blocks is None else blocks)[s] for s in names]
    short = len(names)
    for slot in itertools.count():
        if not short:
            break
        while waiting and waiting[0][0] <= slot:
            _, k, i = heapq.heappop(waiting)
            ends = -(-(i + 1) * period // counts[k])
            overlaps = (i + 1) * period % counts[k] > 0
            heapq.heappush(due, (ends, not overlaps, -counts[k], k, i))
        *_, k, i = heapq.heappop(due)
        slots[k].append(slot)
        if len(slots[k]) == RUN:
            yield names[k], i // RUN, slots[k]
            slots[k] = []
        short -= i + 1 == wanted[k]
        heapq.heappush(waiting, ((i + 1) * period // counts[k], k, i + 1))
    for *_, k, i in waiting + due:
        if slots[k]:
            yield names[k], i // RUN, slots[k]


def stored_schedule(spark: SparkSession, schedule: Iterator[tuple[object, int, list[int]]], source_type: str) -> tuple[DataFrame, dict]:
    """Write a schedule piece by piece; returns it as ``taker, run, slots``, and the number of slots of each source."""
    folder, schema, taken = run_folder(spark, "mix-schedule"), f"taker {source_type}, run long, slots array<long>", {}
    spark.createDataFrame([], schema).write.parquet(folder)
    for piece in itertools.batched(schedule, PIECE_RUNS):
        taken.update({s: run * RUN + len(slots) for s, run, slots in piece})
        spark.createDataFrame(piece, schema).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder), taken


def mix_sources(docs: DataFrame, weights: dict | None = None, evenness: float = 0.3, block_rows: int = 16, source: Column | None = None) -> DataFrame:
    """The mixed stream: every document at least once, with its ``position`` and ``epoch`` (0 at first).

    ``weights`` maps sources to shares of the stream; None as a key stands for rows without
    a source, and a source it lacks, or gives no weight, gets the smallest weight given, so that no row is lost.
    Without weights, a source's share is its row count to the power ``1 - evenness``.
    Repeated rows count as rows of their own; columns named ``position`` or ``epoch`` are
    replaced; an empty input gives an empty stream.
    """
    rows = packed(docs, source=docs["source"] if source is None else source, tie=docs["doc_id"])
    counts = {r.source: r["count"] for r in rows.groupBy("source").count().limit(MAX_SOURCES + 1).collect()}
    if len(counts) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    if weights is None:
        weights = {s: n ** (1 - evenness) for s, n in counts.items()}
    least = min((w for w in weights.values() if w > 0), default=1)
    shares = {s: weights.get(s) or least for s in counts}
    schedule = fair_schedule(whole_parts(shares, PERIOD), {s: -(-n // block_rows) for s, n in counts.items()}) if counts else iter(())

    spark, source_type = docs.sparkSession, rows.schema["source"].dataType.simpleString()
    runs, taken = stored_schedule(spark, schedule, source_type)
    unit_rows = max(1, min(UNIT_ROWS, sum(counts.values()) // 2048))
    plan = spark.createDataFrame([(s, n, -(-n // unit_rows), taken[s] * block_rows) for s, n in counts.items()], f"name {source_type}, n long, units int, stream_rows long")

    units = F.broadcast(plan.select(F.col("name").alias("whole"), "units"))
    rows = rows.join(units, F.col("source").eqNullSafe(F.col("whole"))).withColumn("unit", F.pmod(F.xxhash64("tie"), "units").cast("int"))
    before = Window.partitionBy("source").orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("source", "unit").count()
    offsets = materialize(sizes.select(F.col("source").alias("of"), F.col("unit").alias("part"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")), "mix-units")
    nth = F.row_number().over(Window.partitionBy("source", "unit").orderBy(F.xxhash64("tie", F.lit(1)), "tie"))
    ranked = rows.withColumn("nth", nth).join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("unit") == F.col("part")))
    ranked = ranked.withColumn("rank", F.col("offset") + F.col("nth") - 1)
    ranked = ranked.join(F.broadcast(plan.drop("units")), F.col("source").eqNullSafe(F.col("name")))

    again = F.explode(F.sequence(F.lit(0), F.floor((F.col("stream_rows") - 1 - F.col("rank")) / F.col("n")).cast("int")))
    stream = ranked.withColumn("epoch", again).withColumn("at", F.col("epoch") * F.col("n") + F.col("rank"))
    stream = stream.withColumn("block", F.floor(F.col("at") / block_rows))
    stream = stream.join(runs, F.col("source").eqNullSafe(F.col("taker")) & (F.floor(F.col("block") / RUN) == F.col("run")))
    slot = F.get("slots", (F.col("block") % RUN).cast("int"))
    return unpacked(stream.withColumn("position", slot * block_rows + F.col("at") % block_rows), docs.columns, "position", "epoch")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training order of all documents, with small sources raised towards the large ones."""
    docs = read(spark, tables_dir, "documents")
    return mix_sources(docs.select("doc_id", "source"))
