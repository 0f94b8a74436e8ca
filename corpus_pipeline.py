"""The corpus pipeline: from landed documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that its predecessor left and
returns a table with the same columns, but for the last, which returns the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm import jaccard_join, line_dedup, packing, quality, substring_dedup
from oddsmith.llm.common import landed
from oddsmith.llm.queries import tokenizer_file
from oddsmith.sources.tables import read_table


def _with_words(changed: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with ``n_chars`` counted anew and without emptied texts."""
    changed = changed.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return changed.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in like.columns])


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return quality.keep_good_texts(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts repeated runs of lines; documents that consist of them go."""
    return _with_words(line_dedup.drop_repeated_lines(docs), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that stand in several places; documents that consist of them go."""
    return _with_words(substring_dedup.drop_repeated_passages(docs), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises what is left and packs it into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_texts),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("substring dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder, each to what the last one wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
