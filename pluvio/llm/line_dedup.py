"""Removing passages that an earlier document, or earlier lines, already hold.

A passage is three or more units in a row. A line of up to 16 words is one unit; a longer one is
parted into several, so that a passage counts whether it fills many short lines or a single long one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import materialize, packed, read, unpacked

#: A whole line of up to 16 words; or a unit of a longer one: 8 words, and up to 8 more as far as no sentence ends. Every
#: 20 characters of a longer word count as a word, so that text without blanks is parted too.
UNIT = r"^\s*+(?:\S{1,20}+\s*+){1,16}+\z|\s*+(?:\S{1,20}+\s*+){1,8}+(?:(?<![.!?]\s)\S{1,20}+\s*+){0,8}+|\s++"


def units_of(text: Column) -> Column:
    """All units of a text in order, each with the number of its ``line``; joined, those of a line give it back."""

    def parted(line: Column, number: Column) -> Column:
        parts = F.when(F.length(line) < 32, F.array(line)).otherwise(F.regexp_extract_all(line, F.lit(UNIT), F.lit(0)))
        return F.transform(parts, lambda part: F.struct(number.alias("line"), part.alias("part")))

    return F.flatten(F.transform(F.split(text, "\n"), parted))


def drop_repeated_lines(docs: DataFrame, lines: int = 3) -> DataFrame:
    """Remove from ``text`` all that lies inside a window of ``lines`` consecutive units seen before.

    Units are short lines and parts of long ones (see :data:`UNIT`). They are compared without
    surrounding blanks, and blank lines are passed over when windows are formed. Of equal windows
    the first stays, in order of ``doc_id`` and position; all later ones go, overlapping ones as
    one passage. A line of which a part stays keeps its place. Adds ``n_lines`` (lines that are
    not blank) and ``n_dropped`` (those that went whole), which replace columns of the same name.
    Null texts stay null with no lines; texts of fewer units than a window stay as they are. Rows
    that repeat with the same ``doc_id`` count as one document and change alike.
    """
    rows = packed(docs, doc="doc_id")
    units = rows.select("doc", units_of(F.col("row")["text"]).alias("units"))
    numbered = F.transform("units", lambda unit, at: F.struct(at.alias("at"), F.trim(unit["part"]).alias("line")))
    filled = units.select("doc", F.filter(numbered, lambda x: x["line"] != "").alias("filled"))
    count = F.greatest(F.lit(0), F.size("filled") - lines + 1)
    shifted = [F.slice("filled", F.lit(k + 1), count) for k in range(lines)]
    window = filled.select("doc", F.explode(F.arrays_zip(*[part.alias(f"l{k}") for k, part in enumerate(shifted)])).alias("w"))
    digest = F.unhex(F.md5(F.concat_ws("\n", *[F.col("w").getField(f"l{k}")["line"] for k in range(lines)])))
    windows = materialize(
        window.select("doc", digest.alias("digest"), F.col("w").getField("l0")["at"].alias("start"), F.col("w").getField(f"l{lines - 1}")["at"].alias("end")),
        "line-windows",
    )

    place = F.struct("doc", "start")
    seen = windows.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    repeats = materialize(seen.select("digest", "first"), "repeated-windows")
    later = windows.join(repeats, "digest").where(place != F.col("first"))
    covered = later.select("doc", F.explode(F.sequence("start", "end")).alias("at")).distinct()
    drops = materialize(covered.groupBy(F.col("doc").alias("id")).agg(F.collect_list("at").alias("gone")), "covered-lines")

    marked = rows.join(drops.hint("merge"), F.col("doc") == F.col("id"), "left")
    marked = marked.withColumns({"gone": F.coalesce("gone", F.array().cast("array<int>")), "units": units_of(F.col("row")["text"])})
    left = F.array_except(F.sequence(F.lit(0), F.size("units") - 1), F.col("gone"))
    marked = marked.withColumn("kept", F.transform(left, lambda at: F.get("units", at)))

    def held(column: str) -> Column:
        filled = F.filter(column, lambda unit: F.trim(unit["part"]) != "")
        return F.when(F.col("units").isNull(), 0).otherwise(F.size(F.array_distinct(F.transform(filled, lambda unit: unit["line"]))))

    before = F.concat(F.slice("kept", 1, 1), F.col("kept"))
    joined = F.zip_with("kept", F.slice(before, F.lit(1), F.size("kept")), lambda unit, last: F.concat(F.when(unit["line"] != last["line"], "\n").otherwise(""), unit["part"]))
    marked = marked.withColumns({"text": F.array_join(joined, ""), "n_lines": held("units"), "n_dropped": held("units") - held("kept")})
    return unpacked(marked, docs.columns, "text", "n_lines", "n_dropped")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the passages removed that an earlier one holds."""
    docs = read(spark, tables_dir, "documents")
    return drop_repeated_lines(docs.select("doc_id", "text"))
