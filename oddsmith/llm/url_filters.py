"""URL filters: allow and block rules on hosts and path beginnings.

A URL is expanded into the expressions a rule could be written as (each host suffix with
each path beginning), the expressions meet the rules in an equi-join on a short prefix of
their digests, and a match counts only when the full digests agree. Of the rules that fit,
the longest wins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
"""Hex digits of a digest used as join key (32 bits)."""


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower
    case. Empty for null and for text without ``://``."""
    return F.translate(F.regexp_extract(_address(url), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is none."""
    return F.regexp_extract(_address(url), r"^[^/?#]*([^?#]*)", 1)


def _address(url: str | Column) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    start = F.instr(url, "://")
    return F.coalesce(F.when(start > 0, F.substring(url, start + F.lit(3), F.length(url))), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """Judges every row of ``pages`` by ``rules`` (``host``, ``path``, ``verdict``).

    A rule fits its host and all subdomains when the URL's path starts with the rule's path.
    The longest rule that fits wins; of equally long ones that with the longer host. Where no
    rule fits, ``rule`` is null and ``verdict`` is ``default``.

    Returns one row per input row: the key, ``host``, ``path``, ``rule``, ``verdict``. Other
    columns of ``pages`` are not read. Null URLs have an empty host and path, repeated rows
    stay repeated, rules without host or verdict are ignored, and of equal rules the greatest
    verdict in text order holds.
    """
    rules = (
        rules.where("host <> '' AND verdict IS NOT NULL")
        .select(F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
        .groupBy("rule_host", "rule_path")
        .agg(F.max("verdict").alias("verdict"))
    )
    # One row per distinct shape of rule: bounded by label count times path length, not by rules.
    shapes = rules.select(F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("reach")).distinct().collect()
    shapes = sorted({(s.labels, s.reach) for s in shapes}) or [(1, 0)]

    judged = pages.select(F.col(key), url_host(url).alias("host"), url_path(url).alias("path"))
    # A verdict depends only on the part of a URL that the longest rules can see.
    seen = {
        "host_seen": F.substring_index("host", ".", -max(labels for labels, _ in shapes)),
        "path_seen": F.substring("path", 1, max(reach for _, reach in shapes)),
    }
    judged = judged.withColumns(seen)
    expressions = F.array(*[F.struct(F.lit(labels).alias("labels"), F.lit(reach).alias("reach")) for labels, reach in shapes])
    candidates = (
        judged.select("host_seen", "path_seen")
        .distinct()
        .withColumn("shape", F.explode(expressions))
        .where("shape.labels <= size(split(host_seen, '[.]')) AND shape.reach <= length(path_seen)")
        .withColumn("digest", F.sha2(F.concat(F.expr("substring_index(host_seen, '.', -shape.labels)"), F.expr("substring(path_seen, 1, shape.reach)")), 256))
        .select("host_seen", "path_seen", "digest", F.substring("digest", 1, PREFIX_DIGITS).alias("prefix"))
    )
    named = rules.select(
        F.concat("rule_host", "rule_path").alias("rule"), F.length("rule_host").alias("host_length"), "verdict"
    ).withColumn("rule_digest", F.sha2("rule", 256)).withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    best = (
        candidates.join(named, "prefix")
        .where("digest = rule_digest")
        .groupBy("host_seen", "path_seen")
        .agg(F.max(F.struct(F.length("rule"), "host_length", "rule", "verdict")).alias("best"))
    )
    return judged.join(best, ["host_seen", "path_seen"], "left").select(
        key, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
