"""Readers for feeds landed as files: market JSON, headed CSV, odds boards, zip archives.

Multi-line JSON, multi-line CSV and zip files cannot be split, so their parallelism comes
from the number of files; Spark assigns whole files to tasks.

Ids and times can travel with the files as folder names, as in
``snapshot_id=12/fetched_at=2028-06-01 09%3A02%3A14.324127/page.json``. Where they don't, a hash of
the path and the file's modification time stand in.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsmith.operators.setops import union_all
from oddsmith.sources import schemas
from oddsmith.sources.archives import unpack_archives

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": "\0"}
"""Only an unquoted empty cell is null: it is read as the null value, a quoted one as empty."""

UNNAMED = re.compile(r"_c\d+")
"""How Spark names a column whose header cell is empty."""


def _stamped(files: DataFrame, key: str, *times: str) -> list[Column]:
    """The id and the times of each file, from folder names or else from the file itself."""
    named = set(files.columns)
    ids = F.col(key).cast("long") if key in named else F.xxhash64("__path")
    return [ids.alias(key), *((F.col(t).cast("timestamp") if t in named else F.col("__mtime")).alias(t) for t in times)]


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scans a folder of CSV files, binding the cells of each file by its own header.

    All columns are text. Spark takes one file's header for all files that it reads together,
    so files are grouped by their header line and the groups are joined by column name; a
    column that a file lacks is null there. Columns without name are called ``unnamed_1`` and so
    on. ``__path`` and ``__mtime`` tell each row's file.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0").withColumn("line", F.monotonically_increasing_id()).groupBy("file").agg(F.min_by("value", "line").alias("header"))
    headers = [row["header"] for row in first.select("header").distinct().orderBy("header").collect()]

    def read(header: str) -> DataFrame:
        reader = spark.read.options(**CSV_OPTIONS)
        if len(headers) > 1:
            # The paths are no more than Spark itself lists to plan the scan.
            files = [unquote(row["file"]) for row in first.where(F.col("header") == header).select("file").collect()]
            rows = reader.option("basePath", path).csv(files)
        else:
            rows = reader.csv(path)
        unnamed = [c for c in rows.columns if UNNAMED.fullmatch(c)]
        names = {c: f"unnamed_{i}" for i, c in enumerate(unnamed, 1)}
        file = [F.col("_metadata.file_path").alias("__path"), F.col("_metadata.file_modification_time").alias("__mtime")]
        return rows.select(*(F.col(f"`{c}`").cast("string").alias(names.get(c, c)) for c in rows.columns), *file)

    if not headers:
        return spark.createDataFrame([], "__path string, __mtime timestamp")
    return union_all([read(header) for header in headers])


def read_market_snapshots(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Scans landed market API pages (JSON) with the declared nested schema.

    Each file is one document ``{"markets": [...]}``. With ``multi_line`` false, each line is one, and
    holds its id and times as well. Files can then hold many pages; a driver lists every file, so
    long histories need that.
    """
    if not multi_line:
        return spark.read.schema(schemas.MARKET_DOC).json(path)
    files = spark.read.schema(schemas.MARKET_PAYLOAD).option("multiLine", "true").option("mode", "PERMISSIVE").json(path)
    files = files.select("*", F.col("_metadata.file_path").alias("__path"), F.col("_metadata.file_modification_time").alias("__mtime"))
    return files.select(*_stamped(files, "snapshot_id", "fetched_at", "landed_at"), "markets")


def parse_market_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Parses a JSON text column holding an API page into the nested ``markets`` array."""
    parsed = F.from_json(F.col(payload), schemas.MARKET_PAYLOAD)
    return df.withColumn("markets", parsed.getField("markets")).drop(payload)


def read_feed_csv(spark: SparkSession, path: str, columns: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """Scans headed CSV files, binds columns **by name** and casts them.

    Values that do not cast become null instead of failing the job, as do missing columns.
    """
    raw = read_headed_csv(spark, path)
    present = set(raw.columns)
    out = []
    for name, dtype in columns:
        c = F.col(f"`{name}`") if name in present else F.lit(None).cast("string")
        out.append((c if isinstance(dtype, T.StringType) else c.try_cast(dtype)).alias(name))
    return raw.select(*out)


def read_odds_board(spark: SparkSession, path: str) -> DataFrame:
    """Scans scraped boards: all columns as text; the column without name is the line index.

    Each file is one scrape. Every column that is no key holds the quotes of one bookmaker.
    """
    raw = read_headed_csv(spark, path)
    if "unnamed_1" not in raw.columns:
        raw = raw.withColumn("unnamed_1", F.lit(None).cast("string"))
    known = {*schemas.ODDS_KEYS, "__path", "__mtime"}
    books = [c for c in raw.columns if c not in known and not c.startswith("unnamed_")]
    return raw.select(
        *_stamped(raw, "scrape_id", "scraped_at", "landed_at"),
        F.col("unnamed_1").try_cast("int").alias("idx"),
        "answer",
        *[F.col(f"`{b}`") for b in books],
        "state",
    )


def read_zipped_csv(spark: SparkSession, path: str, member: str) -> DataFrame:
    """Reads one named CSV member of every zip file under ``path``.

    Files are read as binary and opened on the executors; see ``unpack_archives``.
    """
    return unpack_archives(read_archives(spark, path), member)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Scans zip files as they are."""
    files = spark.read.format("binaryFile").load(path).withColumnsRenamed({"path": "__path", "modificationTime": "__mtime"})
    return files.select(*_stamped(files, "archive_id", "published_at"), F.col("__path").alias("path"), "content")
