"""Contest names of all feeds, mapped to jurisdictions by canonical spelling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.text import spelling_key
from oddsmith.operators.setops import union_all


def jurisdiction_spellings(jurisdictions: DataFrame) -> DataFrame:
    """The codes that answer to each canonical spelling.

    A jurisdiction answers to its code and its name, a district also to its state's name, ``CD``
    and its number.
    """
    parents = jurisdictions.select(F.col("code").alias("parent_code"), F.col("name").alias("parent_name"))
    district = F.when(F.col("kind") == "district", F.concat("parent_name", F.lit(" CD-"), F.regexp_extract("code", "([0-9]+)$", 1)))
    names = jurisdictions.join(parents, "parent_code", "left").select("code", F.explode(F.array("code", "name", district)).alias("spelling"))
    keys = names.where(F.col("spelling").isNotNull()).select(spelling_key("spelling").alias("key"), "code")
    return keys.groupBy("key").agg(F.countDistinct("code").alias("n_codes"), F.min("code").alias("only_code"))


def contest_crosswalk(names: Mapping[str, DataFrame], jurisdictions: DataFrame) -> DataFrame:
    """One row per source and spelling (``names``: one-column frames by source) with the code of
    the one jurisdiction that answers to it, or why there is none."""
    found = union_all([df.toDF("raw_name").distinct().select(F.lit(source).alias("source"), "raw_name") for source, df in names.items()])
    found = found.where(F.col("raw_name").isNotNull()).withColumn("key", spelling_key("raw_name"))
    met = found.join(jurisdiction_spellings(jurisdictions), "key", "left")
    one = F.col("n_codes") == 1
    status = F.when(one, "matched").when(F.col("n_codes") > 1, "ambiguous").otherwise("unknown")
    return met.select("source", "raw_name", F.when(one, F.col("only_code")).alias("code"), status.alias("status"))
