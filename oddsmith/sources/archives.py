"""Zip archives of model output, opened on the executors.

Spark has no zip reader, so this is the one place where Python runs per partition: a
``mapInArrow`` step that opens one archive after another, reads the named CSV member and
emits one row per data line (text values; typing happens back in Spark). Lines leave in
batches of bounded size, so a worker's memory follows its largest archive, not their number.
Archives that cannot be read give one status row instead, so they can be quarantined.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsmith.sources.schemas import MODEL_B_COLUMNS

UNPACKED = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in MODEL_B_COLUMNS],
    ]
)


LINES = 10_000
"""Lines that leave a worker at once."""

# The per-partition code below runs in Python workers; ship it by value so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _read_member(content: bytes, member: str) -> tuple[str, list[tuple[str | None, ...]]]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = archive.namelist()
    except (zipfile.BadZipFile, OSError, ValueError, EOFError, TypeError):
        return "unreadable", []
    if member not in names:
        return "missing_member", []
    try:
        text = archive.read(member).decode("utf-8-sig")
        return "ok", [tuple(row.get(c) for c in MODEL_B_COLUMNS) for row in csv.DictReader(io.StringIO(text))]
    except (zipfile.BadZipFile, zlib.error, csv.Error, OSError, ValueError, EOFError, RuntimeError):
        return "unreadable", []


def _unpack_batches(member: str):
    texts = ["status", *MODEL_B_COLUMNS]

    def lines(contents: pa.Array) -> Iterator[tuple]:
        """The archive's place in the batch, the line's number, the status and the values."""
        for place, content in enumerate(contents):
            status, rows = _read_member(content.as_py(), member) if content.is_valid else ("unreadable", [])
            if not rows:
                yield place, None, status, *(None for _ in MODEL_B_COLUMNS)
            for number, values in enumerate(rows):
                yield place, number, status, *values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = lines(batch.column("content"))
            while held := list(itertools.islice(found, LINES)):
                places, numbers, *values = zip(*held)
                columns = {c: batch.column(c).take(pa.array(places)) for c in ("archive_id", "published_at", "path")}
                columns |= {"line_no": pa.array(numbers, pa.int32())} | {c: pa.array(v, pa.string()) for c, v in zip(texts, values)}
                yield pa.RecordBatch.from_pydict({name: columns[name] for name in UNPACKED.fieldNames()})

    return run


def unpack_archives(archives: DataFrame, member: str) -> DataFrame:
    """One row per CSV data line of ``member`` in each archive, plus status rows.

    Input columns: ``archive_id, published_at, path, content``. Output ``status`` is
    'ok' for data lines (``line_no`` set), or 'unreadable' / 'missing_member' for archives
    that give no lines (``line_no`` null). An 'ok' archive with a header only gives one
    row with a null ``line_no``.
    """
    source = archives.select("archive_id", "published_at", "path", "content")
    return source.mapInArrow(_unpack_batches(member), UNPACKED)


def typed_lines(unpacked: DataFrame) -> DataFrame:
    """Data lines only, typed: ``code``, ``date`` and the decimal measures (blank = null)."""
    lines = unpacked.filter((F.col("status") == "ok") & F.col("line_no").isNotNull())
    measures = [c for c in MODEL_B_COLUMNS if c not in ("state", "date")]
    return lines.select(
        "archive_id",
        "published_at",
        "path",
        "line_no",
        F.col("state").alias("code"),
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
        *[F.nullif(F.trim(F.col(m)), F.lit("")).try_cast("double").alias(m) for m in measures],
    )
