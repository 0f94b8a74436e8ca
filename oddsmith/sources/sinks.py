"""Sinks: whole-table writes and versioned tables (optionally partitioned).

A versioned table is a folder of ``version=N`` sub-folders; a version is complete once
Spark's commit protocol has written its ``_SUCCESS`` marker. Readers take the highest
complete version, so replacing a table is atomic for readers and re-writing version N
(a repeated run) is idempotent.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_report(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Writes the whole report. A globally ordered DataFrame is range-partitioned, so its
    files (part-00000, part-00001, ...) hold consecutive key ranges in order; no single
    task has to carry the whole report."""
    df.write.format(fmt).mode(mode).option("header", "true").save(path)


def _all_version_numbers(spark: SparkSession, path: str) -> list[int]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        m = VERSION_FOLDER.fullmatch(status.getPath().getName())
        if m:
            out.append(int(m.group(1)))
    return sorted(out)


def write_new_version(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Writes ``df`` as the next version of a versioned table and returns its folder.

    The version number is one above every version folder present, complete or not, so a
    run never writes into an existing folder and nothing is deleted; the previous output
    stays readable until the new version is complete.
    """
    spark = df.sparkSession
    existing = _all_version_numbers(spark, path)
    target = version_path(path, (existing[-1] + 1) if existing else 0)
    out = df.hint("rebalance", *partition_by) if partition_by else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


VERSION_FOLDER = re.compile(r"version=(\d+)(?:-[0-9a-f]+)?")


def _version_attempts(spark: SparkSession, path: str) -> dict[int, list[tuple[str, bool]]]:
    """Version number -> [(folder name, complete?)] for every attempt found under ``path``."""
    fs, hpath, jvm = _fs(spark, path)
    out: dict[int, list[tuple[str, bool]]] = {}
    if not fs.exists(hpath):
        return out
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        m = VERSION_FOLDER.fullmatch(name)
        if m:
            done = bool(fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")))
            out.setdefault(int(m.group(1)), []).append((name, done))
    return out


def list_versions(spark: SparkSession, path: str) -> list[int]:
    """Complete versions of a versioned table, ascending."""
    return sorted(v for v, attempts in _version_attempts(spark, path).items() if any(done for _, done in attempts))


def version_path(path: str, version: int) -> str:
    """Folder of the first attempt at a version."""
    return os.path.join(path, f"version={version:08d}")


def complete_version_path(spark: SparkSession, path: str, version: int) -> str | None:
    attempts = sorted(name for name, done in _version_attempts(spark, path).get(version, []) if done)
    return os.path.join(path, attempts[0]) if attempts else None


def read_version(spark: SparkSession, path: str, version: int, schema=None) -> DataFrame:
    folder = complete_version_path(spark, path, version)
    if folder is None:
        raise FileNotFoundError(f"no complete version {version} under {path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)


def write_version(df: DataFrame, path: str, version: int) -> str:
    """Writes one version of a versioned table, deleting nothing.

    A version's content is determined by its inputs, so a complete version is kept as it
    is when the same version is written again (a replayed batch or a repeated run). An
    incomplete attempt left by a stop is not touched either: the new attempt goes to a
    fresh folder, and readers only take complete attempts.
    """
    spark = df.sparkSession
    existing = complete_version_path(spark, path, version)
    if existing is not None:
        return existing
    target = version_path(path, version)
    if _version_attempts(spark, path).get(version):
        target = f"{target}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(target)
    return target


def read_latest_version(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    versions = list_versions(spark, path)
    if not versions:
        return None
    return read_version(spark, path, versions[-1], schema)


def read_all_versions(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """The rows of all complete versions together, for tables whose versions add rows."""
    folders = [complete_version_path(spark, path, v) for v in list_versions(spark, path) if below is None or v < below]
    return spark.read.parquet(*folders) if folders else None


def append_once(rows: DataFrame, path: str, keys: Sequence[str], version: int) -> None:
    """Appends the rows whose keys no earlier version holds, as version ``version``.

    A version that is complete stays as it is, so a replayed batch adds nothing.
    """
    known = read_all_versions(rows.sparkSession, path, below=version)
    write_version(rows if known is None else rows.join(known.select(*keys), on=list(keys), how="left_anti"), path, version)


def _manifest(spark: SparkSession, target: str, version: int | None = None) -> DataFrame | None:
    """Of a table kept by day: the version that holds each day's rows, as of a version."""
    path = os.path.join(target, "manifest")
    versions = [v for v in list_versions(spark, path) if version is None or v <= version]
    return read_version(spark, path, versions[-1]) if versions else None


def read_days(spark: SparkSession, target: str, version: int | None = None) -> DataFrame | None:
    """A table kept by day, as of a version (default: the newest)."""
    manifest = _manifest(spark, target, version)
    held = [row[0] for row in manifest.select("stored_version").distinct().collect()] if manifest is not None else []
    if not held:
        return None
    rows = spark.read.parquet(*(complete_version_path(spark, os.path.join(target, "days"), v) for v in sorted(held)))
    return rows.join(manifest, ["stored_day", "stored_version"], "left_semi").drop("stored_day", "stored_version")


def upsert_days(batch: DataFrame, target: str, keys: Sequence[str], time: str, version: int) -> None:
    """Merges ``batch`` into a keyed table that is kept by day, as version ``version``.

    ``time`` is one of the keys. Only the days that the batch touches are written again; a small
    manifest says which version holds each day, and all others keep their files. A version that
    is complete stays as it is, so a replayed batch changes nothing.
    """
    spark, manifest = batch.sparkSession, os.path.join(target, "manifest")
    if complete_version_path(spark, manifest, version):
        return
    day = F.coalesce(F.to_date(time).cast("string"), F.lit("none")).alias("stored_day")
    batch = batch.persist()
    touched = batch.select(day, F.lit(version).alias("stored_version")).distinct()
    known, merged = _manifest(spark, target, version - 1), batch
    old = read_days(spark, target, version - 1)
    if old is not None and batch.isEmpty():
        touched = known
    elif old is not None:
        same = reduce(lambda a, b: a & b, [old[k].eqNullSafe(batch[k]) for k in keys])
        kept = old.select("*", day).join(touched, "stored_day", "left_semi").select(*batch.columns)
        merged = kept.join(batch, same, "left_anti").unionByName(batch)
        touched = touched.unionByName(known.join(touched, "stored_day", "left_anti"))
    if touched is not known:
        write_version(merged.select("*", day, F.lit(version).alias("stored_version")), os.path.join(target, "days"), version)
    write_version(touched.coalesce(1), manifest, version)
    batch.unpersist()


def upsert_version(batch: DataFrame, target: str, keys: Sequence[str], version: int) -> None:
    """Merges ``batch`` into a keyed versioned table as version ``version``.

    The base is the newest complete version below ``version``; rows of the base whose key
    appears in the batch are replaced. Re-running the same version gives the same table,
    so a replayed batch is idempotent.
    """
    spark = batch.sparkSession
    base_versions = [v for v in list_versions(spark, target) if v < version]
    merged = batch
    if base_versions:
        base = read_version(spark, target, base_versions[-1])
        batch_keys = batch.select(*[F.col(k).alias(f"__k_{k}") for k in keys]).distinct()
        # Null-safe key match: a null key (such as national polls) is a key like any other.
        cond = reduce(lambda a, b: a & b, [base[k].eqNullSafe(batch_keys[f"__k_{k}"]) for k in keys])
        kept = base.join(batch_keys, cond, how="left_anti")
        merged = kept.unionByName(batch.select(*base.columns))
    write_version(merged, target, version)
