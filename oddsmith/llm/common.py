"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.session import scratch_path

WHITE_SPACE = r"\x20\x09-\x0D"
"""Characters that separate words, as the inside of a regular-expression class."""


def landed(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below the session's shared checkpoint folder and reads it back, so that
    later steps start from files that outlive lost executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", characters: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cuts record batches into runs of rows holding about ``characters`` bytes of text, so
    that a worker's memory follows its longest text and not the batch's row count."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for row, size in enumerate(sizes):
            if held and held + size > characters:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)


def word_array(text: str | Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space. Null text: none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{WHITE_SPACE}]+"), lambda w: w != "")


def read_shipped_file(spark: SparkSession, path: str):
    """A small model file as a broadcast of its bytes, so that executors need no copy of it."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
