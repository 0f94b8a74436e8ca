"""Line deduplication by overlapping windows of three lines.

Every three consecutive lines that hold text are hashed, to 128 bits. Where a window occurs more than once
in the whole table, its first occurrence stays and the lines under later ones go. Windows
overlap, so a repeated passage of any length from three lines on goes whole.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.common import WHITE_SPACE, text_slices

LINES = 3


def _windows(documents: DataFrame) -> DataFrame:
    """One row per window: the document's key, the lines it covers and their hash."""
    solid = F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("i"), line.alias("line"))),
        lambda x: x["line"].rlike(f"[^{WHITE_SPACE}]"),
    )
    rows = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("print"), solid.alias("solid"))
    rows = rows.where(F.size("solid") >= LINES)

    def window(start: Column) -> Column:
        entries = [F.get("solid", start + k) for k in range(LINES)]
        return F.struct(F.struct(*[F.xxhash64(F.lit(seed), *[e["line"] for e in entries]) for seed in (0, 1)]).alias("hash"), F.array(*[e["i"] for e in entries]).alias("covers"))

    return rows.select("doc_id", "print", F.explode(F.transform(F.sequence(F.lit(0), F.size("solid") - LINES), window)).alias("w")).select(
        "doc_id", "print", "w.hash", "w.covers"
    )


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Removes repeated passages of three or more lines from ``text``, all but the first of
    each in the order of ``doc_id`` and line.

    Needs ``doc_id`` and ``text``; other columns are kept as they are. Adds ``removed_lines``.
    Blank lines count for nothing and stay. Null texts stay null, rows without id stay whole,
    and repeated rows are one document, so that none of them loses what all hold. A passage that
    repeats at once within itself loses its overlapping lines too.
    """
    # Numbered names can't clash with those of the columns added here.
    kept_as = documents.columns
    plain = {c: f"c{i}" for i, c in enumerate(kept_as) if c not in ("doc_id", "text")}
    documents = documents.toDF(*[plain.get(c, c) for c in kept_as])
    windows = _windows(documents)
    place = F.struct("doc_id", "print", F.col("covers")[0].alias("line"))
    repeated = windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").select("hash", "first")
    later = windows.join(repeated, "hash").where(place != F.col("first"))
    covered = later.groupBy("doc_id", "print").agg(F.array_distinct(F.flatten(F.collect_set("covers"))).alias("covered"))
    joined = documents.withColumn("print", F.xxhash64("text")).join(covered, ["doc_id", "print"], "left")
    names = documents.columns
    joined = joined.select(*[F.col(c) for c in names], "covered")

    def cut(batches):
        for batch in text_slices(batches):
            texts, removed = batch.column("text").to_pylist(), []
            for row, covered in enumerate(batch.column("covered").to_pylist()):
                removed.append(len(covered or ()))
                if covered:
                    gone = set(covered)
                    texts[row] = "\n".join(line for i, line in enumerate(texts[row].split("\n")) if i not in gone)
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*names, "removed_lines"])

    schema = documents.select(*names).schema.add("removed_lines", "long")
    done = joined.mapInArrow(cut, schema)
    return done.select(*[F.col(plain.get(c, c)).alias(c) for c in kept_as if c != "removed_lines"], "removed_lines")
