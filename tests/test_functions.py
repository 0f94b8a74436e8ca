"""Column functions on small hand-written rows, including odd values (all made up for the test)."""

import pytest
from pyspark.sql import functions as F

from oddsmith.functions import apply_aliases, fraction_terms, implied_probability, poll_date, recode, round2, strip_whitespace, text_between
from oddsmith.functions.dates import MODEL_A_TIMESTAMP_FORMAT, US_DATE_FORMAT, parse_date, parse_timestamp
from oddsmith.functions.odds import quote_format, raw_probability
from oddsmith.operators.aggregates import consensus


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_round2_is_half_even_on_binary_values(spark):
    df = one_col(spark, [0.125, 0.375, 0.545, 0.575, 1.015, -0.001, None], "double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [0.12, 0.38, 0.55, 0.57, 1.01, 0.0, None]
    assert str(got[5]) == "0.0"


@pytest.mark.parametrize(
    "quotes, probs, expected",
    [
        (["26", "26"], [0.04, 0.04], 0.04),
        (["1/9", "1/18", "1/18", "2/15", "1/8"], [0.90, 0.95, 0.95, 0.88, 0.89], 0.91),
        (["5", "13/2", "13/2", "29/5", "29/5"], [0.17, 0.13, 0.13, 0.15, 0.15], 0.15),
        (["93/5", None], [0.05, None], 0.05),
        (["7"], [0.12], 0.12),
        (["7", "13/2"], [0.12, 0.13], 0.12),
        (["3/0"], [0.25], 0.25),
        (["2.5"], [0.33], 0.33),
        (["SP", "1/1"], [None, 0.50], 0.50),
        ([None, None], [None, None], None),
    ],
)
def test_quotes_to_consensus(spark, quotes, probs, expected):
    df = spark.createDataFrame([("c", q) for q in quotes], "k string, quote string").withColumn("p", implied_probability("quote"))
    assert [r.p for r in df.collect()] == probs
    out = consensus(df, ["k"], "p").first()
    assert out.book_prob == expected
    assert out.n_quotes == sum(p is not None for p in probs)


def test_fraction_terms_defaults(spark):
    df = one_col(spark, [" 29/5 ", "EVS", "", "4/x", "1e30", "7/2/3", "-1/1"])
    n, d = fraction_terms("x")
    rows = df.select(n.alias("n"), d.alias("d"), raw_probability("x").alias("p")).collect()
    assert [(r.n, r.d) for r in rows] == [(29, 5), (None, 1), (None, 1), (4, 1), (None, 1), (7, 1), (-1, 1)]
    assert rows[0].p == pytest.approx(5 / 34)
    assert rows[6].p is None  # d + n = 0


def test_probability_never_rises_as_odds_lengthen(spark):
    df = spark.range(1, 60).select(F.concat(F.col("id").cast("string"), F.lit("/4")).alias("q"), F.col("id"))
    ps = [r.p for r in df.select("id", raw_probability("q").alias("p")).orderBy("id").collect()]
    assert all(a >= b for a, b in zip(ps, ps[1:]))


def test_quote_formats(spark):
    df = one_col(spark, ["", "  ", "5/2", "7", "2.5", "SP", "EVS", " 3/0 "])
    assert [r[0] for r in df.select(quote_format("x")).collect()] == ["empty", "empty", "fraction", "whole", "decimal", "text", "text", "fraction"]


def test_title_to_contest(spark):
    titles = [
        "Which party will win ME-02 in the  2028 presidential election?",
        "Which party will win Ohio in the 2028 presidential election",
        "Which party will win  New Velmora\t in the 2028 presidential election?",
        "Which party will win Ohio (no end marker)",
    ]
    df = one_col(spark, titles)
    fixed = apply_aliases("x", [("in the  2028", "in the 2028")])
    got = [r[0] for r in df.select(strip_whitespace(text_between(fixed, "Which party will win", "in the 2028 presidential election?"))).collect()]
    assert got == ["ME-02", "Ohio", "New Velmora", "Ohio (no end marker)"]


def test_aliases_apply_in_order(spark):
    df = one_col(spark, ["Summits", "Harbour", "Harbors", "Summit", None])
    rules = [("Summits", "Quill"), ("Summit", "Quill"), ("Harbors", "Marlow"), ("Harbour", "Marlow"), ("Harbor", "Marlow")]
    assert [r[0] for r in df.select(apply_aliases("x", rules)).collect()] == ["Quill", "Marlow", "Marlow", "Quill", None]


def test_recode_whole_values_only(spark):
    df = one_col(spark, ["Tobias Quill", "Tobias Quill Jr.", None])
    got = [r[0] for r in df.select(recode("x", {"Tobias Quill": "Quill"})).collect()]
    assert got == ["Quill", "Tobias Quill Jr.", None]


def test_dates_parse_with_explicit_formats(spark):
    df = one_col(spark, ["9/9/28", "2028-11-03", "TBD", "11/3/2028", None])
    assert [str(r[0]) for r in df.select(poll_date("x")).collect()] == ["2028-09-09", "2028-11-03", "None", "None", "None"]
    us = one_col(spark, ["9/9/2028", "11/3/2028", "bad"])
    assert [str(r[0]) for r in us.select(parse_date("x", [US_DATE_FORMAT])).collect()] == ["2028-09-09", "2028-11-03", "None"]
    ts = one_col(spark, ["11:47:06  7 Nov 2028", "11:47:06 7 Nov 2028"])
    got = [r[0] for r in ts.select(parse_timestamp("x", [MODEL_A_TIMESTAMP_FORMAT])).collect()]
    assert str(got[0]) == "2028-11-07 11:47:06" and got[1] is None
