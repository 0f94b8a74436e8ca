"""Quality rules: a table of thresholds on measures of a text, compiled into one projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.common import WHITE_SPACE, word_array

GRAM = 5
"""Words in a window that counts as repeated when it occurs twice in a text."""

STOP_WORDS = """
a an and are as at be by for from in is it of on or that the this to was were with
au ce dans de des du elle en est et il la le les ou par pas pour que qui sur un une
als auf das dem den der des die ein eine er für im in ist mit nicht sich sie und von zu
al con de del el en es la las lo los no para por que se su un una y
""".split()
"""Frequent function words of English, French, German and Spanish."""


class Rule(NamedTuple):
    """A measure must lie between ``low`` and ``high``; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("n_words", 10, None),
    Rule("mean_word_chars", 2, 14),
    Rule("symbols_per_word", None, 0.2),
    Rule("stop_word_share", 0.04, None),
    Rule("bare_mark_share", None, 0.25),
    Rule("upper_case_share", None, 0.4),
    Rule("duplicate_line_share", None, 0.4),
    Rule("repeated_word_share", None, 0.2),
)
"""Default thresholds: prose in the languages above passes; symbol noise, shouting, tables
of single words and repeated boilerplate do not."""


def _numbered(documents: DataFrame) -> DataFrame:
    """Columns called c0, c1 and so on, which can't clash with those added here."""
    return documents.toDF(*[f"c{i}" for i in range(len(documents.columns))])


def measure_texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds the column ``quality``, a struct of counts and ratios of the whole text.

    Counts: ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines holding a word that equal an earlier line),
    ``n_repeat_words`` (words within five-word windows found twice or more) and
    ``n_stop_words`` (words of ``STOP_WORDS``, also with punctuation around them). A null text
    measures like an empty one; ratios of texts without words are 0. A column ``quality`` that
    is there already is replaced.
    """
    names = documents.columns
    documents, text = _numbered(documents), f"c{names.index(text)}"
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    first = documents.withColumns({"_words": word_array(text), "_lines": lines, "_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", ""))})

    def window(start: Column) -> Column:
        return F.xxhash64(*[F.get("_words", start + k) for k in range(GRAM)])

    grams = F.when(F.size("_words") >= GRAM, F.transform(F.sequence(F.lit(0), F.size("_words") - GRAM), window))
    second = first.withColumn("_grams", F.coalesce(grams, F.array().cast("array<bigint>")))
    repeats = F.size(F.array_distinct("_grams")) < F.size("_grams")
    third = second.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_grams", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))))

    def meets_equal(entry: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("_sorted", i - 1)["g"])
        return F.coalesce(entry["g"] == before, F.lit(False)) | F.coalesce(entry["g"] == F.get("_sorted", i + 1)["g"], F.lit(False))

    fourth = third.withColumn("_starts", F.sort_array(F.transform(F.filter("_sorted", meets_equal), lambda e: e["i"])))
    covered = F.aggregate(
        F.transform("_starts", lambda s, i: F.least(F.lit(GRAM), F.coalesce(F.get("_starts", i + 1) - s, F.lit(GRAM)))), F.lit(0), lambda a, b: a + b
    )
    stop_words = sorted({form for w in STOP_WORDS for form in (w, w.capitalize())})
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.col("_symbols"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("_lines"),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.regexp_replace(w, r"^\p{P}+|\p{P}+$", "").isin(stop_words))),
        "n_bare_marks": F.size(F.filter("_words", lambda w: w.isin(["|", "-", "*", "•", "·", "#", ">", "–", "—"]))),
        "upper_chars": F.length(F.regexp_replace(F.array_join("_words", ""), r"[^\p{Lu}]+", "")),
    }
    counted = fourth.withColumn("_counts", F.struct(*[c.cast("long").alias(n) for n, c in counts.items()]))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"_counts.{part}"), F.col(f"_counts.{whole}")), F.lit(0.0))

    ratios = {
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "bare_mark_share": share("n_bare_marks", "n_words"),
        "upper_case_share": share("upper_chars", "word_chars"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
    }
    kept = [F.col(f"c{i}").alias(c) for i, c in enumerate(names) if c != "quality"]
    return counted.select(*kept, F.struct("_counts.*", *[c.alias(n) for n, c in ratios.items()]).alias("quality"))


def passes(rules: tuple[Rule, ...] = RULES, measures: str = "quality") -> Column:
    """The conjunction of a threshold table as one condition on measured texts."""
    verdict = F.lit(True)
    for rule in rules:
        value = F.col(f"{measures}.{rule.measure}")
        if rule.low is not None:
            verdict &= value >= rule.low
        if rule.high is not None:
            verdict &= value <= rule.high
    return verdict


def keep_good_texts(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows whose text keeps every rule, with the columns they came with."""
    measured = measure_texts(_numbered(documents), f"c{documents.columns.index(text)}")
    # Rows go by exploding a list that holds one entry or none. The optimiser would push a
    # filter below the projection and compute every measure again in each of its conditions.
    kept = measured.withColumn("quality", F.explode(F.when(passes(rules), F.array("quality"))))
    return kept.drop("quality").toDF(*documents.columns)
