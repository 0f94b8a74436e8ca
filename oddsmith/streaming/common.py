"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from oddsmith.sources.sinks import read_days, read_latest_version, upsert_days, upsert_version
from oddsmith.sources import schemas


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a file stream: new files ``<name>*.parquet`` under ``folder``, or in
    folders of such names, are picked up as they land. The schema is the declared (or
    current) schema of the table."""
    pattern = os.path.join(folder, f"{name}*.parquet")
    schema = schemas.MARKET_DOC if name == "market_docs" else spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)


def upsert_sink(target: str, keys: Sequence[str], prepare: Callable[[DataFrame], DataFrame] | None = None, time: str | None = None):
    """``foreachBatch`` function merging each micro-batch into a keyed versioned table, which is
    kept by day if ``time`` names a key to take the day from.

    The micro-batch id is the version, so a batch replayed after a restart rewrites the
    same version from the same base.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        if time:
            upsert_days(rows, target, keys, time, int(batch_id))
        else:
            upsert_version(rows, target, keys, int(batch_id))

    return run


def run_available_now(stream_writer, checkpoint: str) -> None:
    """Runs a stream over everything landed so far and stops; the checkpoint makes a rerun
    continue where the last one ended."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_result(spark: SparkSession, target: str, schema=None, by_day: bool = False) -> DataFrame:
    df = read_days(spark, target) if by_day else read_latest_version(spark, target, schema)
    if df is None:
        raise RuntimeError(f"stream wrote no output to {target}")
    return df


def paths(root: str) -> tuple[str, str]:
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")
