"""Ready-made jobs over landed tables: ``job(spark, folder) -> DataFrame``.

Each applies one operator with production settings to a whole table. Tokenizer files come
from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm import byte_bpe, html_wrappers, jaccard_join, line_dedup, neighbours, packing, quality, substring_dedup, token_counts, url_filters, warc_archive
from oddsmith.llm.common import word_array
from oddsmith.session import scratch_path
from oddsmith.sources.tables import read_table

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
CAPTURED_AT = "2028-11-07T00:00:00Z"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages may be used, by rules on their host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(read_table(spark, folder, "pages"), rules)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many unigram tokens each document has, to budget a training run."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), token_counts.zipf_vocabulary(tokenizer_file("piece_bpe_32k.model")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    measured = quality.measure_texts(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    failed = F.expr("quality.n_words < 10 OR 100 * quality.n_repeat_words > 20 * quality.n_words")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select("doc_id", *[f"quality.{n}" for n in names], failed.alias("base_failed"), (~failed & quality.passes()).alias("kept"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents with digests of their ids and of the decoded text."""
    file = tokenizer_file("byte_bpe_50k.json")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(read_table(spark, folder, "documents"), file), file)
    n_tokens = (F.length("ids") / 4).cast("long")
    return decoded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to a content-addressed archive and lists its records as read back."""
    path = scratch_path(spark, "warc")
    warc_archive.write_archive(read_table(spark, folder, "pages"), path, CAPTURED_AT)
    records = warc_archive.read_archive(spark, path)
    return records.select(F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of all crawled pages."""
    return html_wrappers.extract_main_text(read_table(spark, folder, "pages"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with passages of three or more repeated lines left only where they
    stand first."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, by five-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages found elsewhere, and a digest of the
    others."""
    kept = substring_dedup.drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(word_array("text"), " "), 256).alias("kept_sha256"))
