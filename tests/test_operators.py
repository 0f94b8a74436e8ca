"""Operators and per-feed plans on small rows built here, including odd rows; names, prices and polls are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET as P
from oddsmith.operators.aggregates import brier_score
from oddsmith.operators.filters import exclude_value
from oddsmith.operators.joins import lookup, opponent_value
from oddsmith.operators.reshape import flatten_contracts, unpivot_quotes
from oddsmith.operators.windows import keep_groups, latest_by, rows_of_latest
from oddsmith.plans import market, models, polls, report
from oddsmith.sources import schemas

JUR = [("OHIO", "Ohio", "state", None, 17), ("MAIN", "Maine", "state", None, 2), ("MAIN-02", "Maine District 2", "district", "MAIN", 1)]


def jurisdictions(spark):
    return spark.createDataFrame(JUR, "code string, name string, kind string, parent_code string, seats int")


def contract(cid, name, yes, no):
    return (cid, name, "Open", None, yes, no, None, None)


def test_flatten_drops_markets_without_contracts_and_zero_fills(spark):
    t = dt.datetime(2028, 10, 1, tzinfo=dt.timezone.utc)
    docs = spark.createDataFrame(
        [
            (1, t, t, [(10, "Which party will win Ohio in the 2028 presidential election?", "s", "Open", [contract(100, "Harbor", None, 0.6)]),
                       (11, "Will turnout exceed 60% in the 2028 presidential election?", "s", "Open", []),
                       (12, "Which party will win MAIN-02 in the  2028 presidential election?", "s", "Open", None)]),
        ],
        schemas.MARKET_DOC,
    )
    assert flatten_contracts(docs).count() == 1
    row = market.market_prices(docs, P).first()
    assert (row.contest, row.side, row.market_yes, row.best_buy_no, row.best_sell_yes) == ("Ohio", "Marlow", 0.0, 0.6, 0.0)


def test_market_prices_newest_occurrence_wins_even_when_landing_late(spark):
    early = dt.datetime(2028, 10, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2028, 10, 2, tzinfo=dt.timezone.utc)
    title = "Which party will win Ohio in the 2028 presidential election?"
    docs = spark.createDataFrame(
        [
            (2, late, late, [(10, title, "s", "Open", [contract(100, "Summit", 0.7, 0.3)])]),
            (1, early, late + dt.timedelta(days=5), [(10, title, "s", "Open", [contract(100, "Summit", 0.4, 0.6)])]),
            (2, late, late, [(10, title, "s", "Open", [contract(100, "Summit", 0.7, 0.3)])]),
        ],
        schemas.MARKET_DOC,
    )
    rows = market.market_prices(docs, P).collect()
    assert len(rows) == 1 and rows[0].market_yes == 0.7 and rows[0].side == "Quill"


def test_exclude_value_keeps_nulls(spark):
    df = spark.createDataFrame([("PanelPulse Online",), ("Beacon",), (None,)], "pollster string")
    assert sorted(r[0] or "" for r in exclude_value(df, "pollster", "PanelPulse Online").collect()) == ["", "Beacon"]


def poll(q, state, answer, pct, end="11/1/28", pollster="Beacon", cand=None):
    names = {"Marlow": "Adrienne C. Marlow", "Quill": "Tobias Quill", "Fenwick": "Fenwick"}
    return (q, state, pollster, answer, cand or names[answer], pct, end, "11/2/28 9:15")


POLL_SCHEMA = "question_id bigint, state string, pollster string, answer string, candidate_name string, pct double, end_date string, created_at string"


def test_latest_polls_complete_matchups_and_highest_question(spark):
    rows = [
        poll(10, "Ohio", "Marlow", 47.0, end="11/3/28"),
        poll(10, "Ohio", "Quill", 49.0, end="11/3/28"),
        poll(11, "Ohio", "Marlow", 45.0),
        poll(11, "Ohio", "Fenwick", 5.0),
        poll(12, "Ohio", "Marlow", 50.0, pollster="PanelPulse Online"),
        poll(12, "Ohio", "Quill", 40.0, pollster="PanelPulse Online"),
        poll(9, "Maine CD-2", "Marlow", 44.0, end="2028-10-30"),
        poll(9, "Maine CD-2", "Quill", 46.0, end="TBD"),
        poll(13, None, "Marlow", 48.0),
        poll(13, None, "Quill", 48.0),
        poll(8, "Maine CD-2 ", "Marlow", 40.0),
        poll(8, "Maine CD-2 ", "Quill", 41.0),
    ]
    out = polls.latest_polls(spark.createDataFrame(rows, POLL_SCHEMA), jurisdictions(spark), P)
    got = {(r.contest, r.side): (r.question_id, r.poll_pct, str(r.poll_date)) for r in out.collect()}
    assert got == {
        ("Ohio", "Marlow"): (10, 47.0, "2028-11-03"),
        ("Ohio", "Quill"): (10, 49.0, "2028-11-03"),
        ("MAIN-02", "Marlow"): (9, 44.0, "2028-10-30"),
        ("MAIN-02", "Quill"): (9, 46.0, "None"),
        ("Maine CD-2 ", "Marlow"): (8, 40.0, "2028-11-01"),
        ("Maine CD-2 ", "Quill"): (8, 41.0, "2028-11-01"),
    }


def test_latest_by_question_not_by_date(spark):
    rows = [poll(10, "Ohio", "Marlow", 47.0, end="11/5/28"), poll(10, "Ohio", "Quill", 49.0, end="11/5/28"),
            poll(12, "Ohio", "Marlow", 46.0, end="10/1/28"), poll(12, "Ohio", "Quill", 50.0, end="10/1/28")]
    out = polls.latest_polls(spark.createDataFrame(rows, POLL_SCHEMA), jurisdictions(spark), P)
    assert {r.question_id for r in out.collect()} == {12}


def test_latest_pick_survives_repartitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("k"), F.col("id").alias("v"), (F.col("id") % 3).alias("w"))
    a = {tuple(r) for r in latest_by(df, ["k"], [F.col("w"), F.col("v")]).collect()}
    b = {tuple(r) for r in latest_by(df.repartition(13, "v"), ["k"], [F.col("w"), F.col("v")]).collect()}
    assert a == b and len(a) == 37
    assert all(w == 2 for _, _, w in a)


def test_null_dates_lose(spark):
    df = spark.createDataFrame([("a", "9/9/2028"), ("a", "11/3/2028"), ("a", None)], "k string, d string")
    df = df.withColumn("day", F.try_to_date("d", "M/d/yyyy"))
    assert str(latest_by(df, ["k"], [F.col("day")]).first().day) == "2028-11-03"


def test_keep_groups_counts_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "q bigint")
    assert sorted(r.q for r in keep_groups(df, "q", 2).collect()) == [1, 1]


def test_rows_of_latest_keeps_all_rows_of_the_group(spark):
    df = spark.createDataFrame([("c", 1, "a"), ("c", 2, "b"), ("c", 2, "b"), ("d", 1, "x")], "c string, s int, v string")
    assert sorted(tuple(r) for r in rows_of_latest(df, ["c"], ["s"]).collect()) == [("c", 2, "b"), ("c", 2, "b"), ("d", 1, "x")]


def test_lookup_unknown_codes_are_null(spark):
    df = spark.createDataFrame([("OHIO",), ("ZZ",)], "code string")
    out = lookup(df, "code", jurisdictions(spark).filter("kind = 'state'"), "code", "name", "contest")
    assert {tuple(r) for r in out.collect()} == {("OHIO", "Ohio"), ("ZZ", None)}


def test_opponent_value_pairs_by_contest(spark):
    df = spark.createDataFrame(
        [("Ohio", "Marlow", 0.62), ("Ohio", "Quill", 0.39), ("MAIN-02", "Marlow", 0.55), ("Ohio", "Independent", 0.97)],
        "contest string, side string, no double",
    )
    out = opponent_value(df, ["contest"], "side", {"Marlow": "Quill", "Quill": "Marlow"}, "no", "opp")
    got = {(r.contest, r.side): r.opp for r in out.collect()}
    assert got == {("Ohio", "Marlow"): 0.39, ("Ohio", "Quill"): 0.62, ("MAIN-02", "Marlow"): None, ("Ohio", "Independent"): None}


def test_brier_score(spark):
    f = spark.createDataFrame([("a", "d1", 0.8), ("b", "d1", 0.4)], "contest string, day string, p double")
    y = spark.createDataFrame([("a", 1), ("b", 0)], "contest string, y int")
    r = brier_score(f, y, ["contest"], ["day"]).first()
    assert abs(r.brier_score - 0.10) < 1e-12 and r.n_contests == 2


def test_unpivot_keeps_or_drops_nulls(spark):
    df = spark.createDataFrame([(1, "5/2", None)], "k int, a string, b string")
    assert unpivot_quotes(df, ["k"], ["a", "b"]).count() == 1
    assert unpivot_quotes(df, ["k"], ["a", "b"], drop_nulls=False).count() == 2


def test_model_a_two_rows_per_run_and_padding(spark):
    cols = ["branch", "modeldate", "timestamp", "state", "candidate_inc", "candidate_chal"] + [
        c.format(s=s) for s in ("inc", "chal") for c in models.SIDE_MEASURES.values()
    ]
    def row(date, ts, state, p):
        return ("standard", date, ts, state, "Quill", "Marlow") + tuple([1 - p, 50.0, 52.0, 48.0, 0.5, 0.5, p, 45.0, 47.0, 43.0, 0.5, 0.5])
    rows = [row("9/9/2028", "10:00:00  9 Sep 2028", "ABCD-2", 0.3), row("11/3/2028", "10:00:00  3 Nov 2028", "ABCD-2", 0.4),
            row("11/3/2028", "22:00:00  3 Nov 2028", "ABCD-2", 0.45)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'string' if i < 6 else 'double'}" for i, c in enumerate(cols)))
    out = {(r.contest, r.side): r.model_a_prob for r in models.two_sided_forecast(df, P).collect()}
    assert out == {("ABCD-02", "Quill"): 0.55, ("ABCD-02", "Marlow"): 0.45}


def test_report_case(spark):
    """Report over hand-built normalised sources: pairing, spreads and order."""
    m = spark.createDataFrame(
        [(1, "Ohio", "Biden", 0.40, 0.62, dt.datetime(2028, 1, 1)), (2, "Ohio", "Trump", 0.63, 0.39, dt.datetime(2028, 1, 1)),
         (3, "ME-02", "Biden", 0.0, 0.55, dt.datetime(2028, 1, 1))],
        "contract_id long, contest string, side string, market_yes double, best_buy_no double, fetched_at timestamp",
    )
    b = spark.createDataFrame([("Ohio", "Biden", 0.41), ("Ohio", "Trump", 0.66)], "contest string, side string, book_prob double")
    p = spark.createDataFrame([("Ohio", "Biden", 47.0, dt.date(2020, 11, 1)), ("Ohio", "Trump", 49.0, dt.date(2020, 11, 1))],
                              "contest string, side string, poll_pct double, poll_date date")
    a = spark.createDataFrame([("Ohio", "Biden", 0.45), ("Ohio", "Trump", 0.55), ("ME-02", "Biden", 0.57)], "contest string, side string, model_a_prob double")
    mb = spark.createDataFrame([("Ohio", "Biden", 0.38), ("Ohio", "Trump", 0.62)], "contest string, side string, model_b_prob double")
    preset = type(P)(harbor_side="Biden", summit_side="Trump")
    rows = report.comparison_report(report.ReportSources(m, b, p, a, mb), preset).collect()
    got = [(r.contest, r.side, r.market_yes, r.market_opponent_no, r.book_prob, r.book_minus_market, r.model_a_minus_market,
            r.model_a_minus_book, r.model_a_minus_model_b) for r in rows]
    assert got == [
        ("ME-02", "Biden", 0.0, None, None, None, 0.57, None, None),
        ("Ohio", "Biden", 0.40, 0.39, 0.41, 0.01, 0.05, 0.04, 0.07),
        ("Ohio", "Trump", 0.63, 0.62, 0.66, 0.03, -0.08, -0.11, -0.07),
    ]


def test_projection_operators(spark):
    from oddsmith.operators.columns import add_spreads, drop_columns, drop_empty_columns, fill_missing, match_columns, project
    from oddsmith.operators.joins import attach_columns, enrich
    from oddsmith.operators.setops import union_all

    df = spark.createDataFrame([(1, None, "8/11", None), (2, None, None, "x")], "idx int, spacer string, kestrel string, ravenbook string")
    assert drop_empty_columns(df, ["spacer", "kestrel", "ravenbook"]).columns == ["idx", "kestrel", "ravenbook"]
    assert match_columns(df, exclude=["idx"]) == ["spacer", "kestrel", "ravenbook"]
    assert match_columns(df, pattern="^k") == ["kestrel"]
    assert project(df, {"idx": "line", "kestrel": "quote"}).columns == ["line", "quote"]
    assert drop_columns(df, ["spacer", "absent"]).columns == ["idx", "kestrel", "ravenbook"]
    prices = spark.createDataFrame([(0.4, None)], "a double, b double")
    assert tuple(fill_missing(prices, ["a", "b"], 0.0).first()) == (0.4, 0.0)
    assert tuple(fill_missing(prices, ["a", "b"], None).first()) == (0.4, None)
    spread = add_spreads(spark.createDataFrame([(0.41, 0.40, None)], "x double, y double, z double"), {"d": ("x", "y"), "e": ("x", "z")}).first()
    assert spread.d == 0.01 and spread.e is None
    left = spark.createDataFrame([("Ohio", "Marlow", 1.0)], "contest string, side string, v double")
    right = spark.createDataFrame([("Ohio", "Marlow", 2.0), ("Ohio", "Marlow", 3.0)], "contest string, side string, v double")
    joined = enrich(left, right, ["contest", "side"])
    assert sorted(joined.columns) == ["contest", "side", "v_x", "v_y"] and joined.count() == 2
    assert attach_columns(left, {"w": F.col("v") * 2}).first().w == 2.0
    u = union_all([left, spark.createDataFrame([("Ohio", "Quill")], "contest string, side string"), left])
    assert u.count() == 3 and u.filter(F.col("v").isNull()).count() == 1
