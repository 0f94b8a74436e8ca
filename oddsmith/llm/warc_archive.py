"""A content-addressed WARC archive.

Payload bytes are stored once, under their SHA-256 digest; the exact head of every record
(WARC header and HTTP header) is stored apart. The original records come back by joining the
two tables on the digest, which is computed again from the stored bytes and must agree.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEX_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
URN = "urn:page:"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest as upper-case base32 text, as WARC headers write it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), HEX_32, BASE_32)


def write_archive(pages: DataFrame, path: str, captured_at: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Writes one WARC record per row of ``pages`` below ``path``, a folder not in use yet.

    Of records with equal payloads, that with the largest key is a ``response``; the others
    are ``revisit`` records that refer to it and hold no payload. ``captured_at`` is the
    records' date (ISO 8601). Null payloads are empty, control characters and blanks in a URL
    are written as ``%20``, a null URL as an empty one. Repeated rows give repeated records;
    rows without key can't be referred to and are an error for the caller to avoid: they are
    left out. Other columns are not read.
    """
    rows = pages.where(F.col(key).isNotNull()).select(
        F.col(key).alias("page"), F.coalesce(F.col(url), F.lit("")).alias("url"), F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload")
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    rows.groupBy("digest").agg(F.max(F.struct("page", "payload")).alias("kept")).select("digest", F.col("kept.page").alias("response"), "kept.payload").write.parquet(os.path.join(path, "payloads"))

    spark = pages.sparkSession
    stored = spark.read.parquet(os.path.join(path, "payloads")).select("digest", "response")
    narrow = rows.select("page", "url", "digest", F.length("payload").alias("size"), base32_sha1(F.col("payload")).alias("sha1"))
    revisit = F.col("page") != F.col("response")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{URN}"), F.col("page"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{URN}"), F.col("response"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))),
    ]
    head = F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"), http)
    narrow.join(stored, "digest").select(head.cast("binary").alias("head"), "digest").write.parquet(os.path.join(path, "heads"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reads an archive back, one row per record.

    ``page`` (text), ``url``, ``record_type``, ``refers_to`` (text, null for responses),
    ``payload_digest`` (SHA-1 in base32), ``payload_bytes`` and ``payload`` of what was
    captured, also for revisits, and ``record``, the record's own bytes. Fails when stored
    bytes don't have the digest that names them or that a record gives.
    """
    payloads = spark.read.parquet(os.path.join(path, "payloads")).select(
        "digest",
        "payload",
        F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        F.assert_true(F.sha2("payload", 256) == F.col("digest"), "a stored payload doesn't have its digest").alias("verified"),
    )
    heads = spark.read.parquet(os.path.join(path, "heads"))
    text = F.decode("head", "UTF-8")

    def field(name: str, value: str) -> Column:
        found = F.regexp_extract(text, rf"\r\n{name}: {value}\r\n", 1)
        return F.when(found != "", found)

    named = heads.select(
        "digest",
        "head",
        field("WARC-Record-ID", f"<{URN}([^>]*)>").alias("page"),
        F.coalesce(field("WARC-Target-URI", "([^\r]*)"), F.lit("")).alias("url"),
        field("WARC-Type", r"(\w+)").alias("record_type"),
        field("WARC-Refers-To", f"<{URN}([^>]*)>").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("written_digest"),
    )
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return (
        named.join(payloads, "digest")
        .where(F.col("verified").isNull() & F.assert_true(F.col("written_digest") == F.col("payload_digest"), "a record doesn't have its payload's digest").isNull())
        .select("page", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload", F.concat("head", body, F.lit(b"\r\n\r\n")).alias("record"))
    )
