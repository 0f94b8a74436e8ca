"""Consistency of the report views and scoring series with the report and with each other."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oddsmith import jobs


@pytest.fixture(scope="module")
def report(spark, sf001):
    return jobs.comparison_report(spark, sf001).toPandas()


def test_coverage_flags_follow_the_report(spark, sf001, report):
    cov = jobs.coverage_matrix(spark, sf001).toPandas()
    dups = jobs.duplicate_key_audit(spark, sf001).toPandas()
    assert len(cov) == len(report[["contest", "side"]].drop_duplicates())
    unique = report.groupby(["contest", "side"]).filter(lambda g: len(g) == 1)
    m = unique.merge(cov, on=["contest", "side"])
    assert (m["has_book"] == m["book_prob"].notna()).all()
    assert (m["has_model_a"] == m["model_a_prob"].notna()).all()
    assert (m["has_model_b"] == m["model_b_prob"].notna()).all()
    assert (cov["n_sources"] == cov[["has_book", "has_poll", "has_model_a", "has_model_b"]].sum(axis=1)).all()
    assert set(dups["source"]) <= {"market", "odds", "polls", "model_a", "model_b"}


def test_expected_seats_recomputed(spark, sf001, report):
    out = jobs.expected_seats(spark, sf001).toPandas()
    jur = spark.read.parquet(f"{sf001}/jurisdictions.parquet").toPandas()
    jur["contest"] = jur["name"].where(jur["kind"] == "state", jur["code"])
    rep = report[report["side"].isin(["Marlow", "Quill"])].drop_duplicates(["contest", "side", "market_yes", "book_prob", "model_a_prob", "model_b_prob"])
    per = rep.groupby(["contest", "side"]).agg(market=("market_yes", "max"), books=("book_prob", "max"), model_a=("model_a_prob", "max"), model_b=("model_b_prob", "max")).reset_index()
    long = per.melt(["contest", "side"], var_name="source", value_name="p").dropna().merge(jur[["contest", "seats"]], on="contest")
    want = long.assign(ps=long.p * long.seats).groupby(["source", "side"]).agg(n=("p", "size"), e=("ps", "sum"), t=("seats", "sum")).reset_index()
    m = want.merge(out, on=["source", "side"])
    assert len(m) == len(want) == len(out)
    assert (m["n"] == m["n_contests"]).all() and ((m["e"] - m["expected_seats"]).abs() < 1e-9).all() and (m["t"] == m["total_seats"]).all()


def test_map_layer_has_every_jurisdiction(spark, sf001):
    layer = jobs.contest_map_layer(spark, sf001)
    assert layer.count() == spark.read.parquet(f"{sf001}/jurisdictions.parquet").count()
    bad = layer.filter((F.col("model_a_prob") > 0.5) & (F.col("leader_model_a") != "Marlow")).count()
    assert bad == 0


def test_gap_top_is_ranked(spark, sf001):
    rows = jobs.market_model_gap_top(spark, sf001).orderBy("rank_no").collect()
    assert 0 < len(rows) <= 50 and [r.rank_no for r in rows] == list(range(1, len(rows) + 1))
    gaps = [abs(r.model_a_minus_market) for r in rows]
    assert gaps == sorted(gaps, reverse=True)


def test_scoring_series_agree(spark, sf001):
    by_date = {r.date: (r.brier_score, r.n_contests) for r in jobs.brier_by_date(spark, sf001).collect()}
    by_source = jobs.brier_by_source(spark, sf001).cache()
    mb = {r.day: (r.brier_score, r.n_contests) for r in by_source.filter(F.col("source") == "model_b").collect()}
    assert by_date.keys() == mb.keys() and all(abs(by_date[k][0] - mb[k][0]) < 1e-12 and by_date[k][1] == mb[k][1] for k in mb)
    ll = {(r.source, r.day): r.n_contests for r in jobs.log_loss_by_source(spark, sf001).collect()}
    assert ll == {(r.source, r.day): r.n_contests for r in by_source.collect()}
    cal = jobs.calibration_table(spark, sf001).groupBy("source").agg(F.sum("n").alias("n")).collect()
    totals = {r.source: r.n for r in by_source.groupBy("source").agg(F.sum("n_contests").alias("n")).collect()}
    assert {r.source: r.n for r in cal} == totals


def test_model_disagreement_uses_both_series(spark, sf001):
    d = jobs.model_disagreement_daily(spark, sf001).toPandas()
    a = jobs.model_a_history(spark, sf001).filter(F.col("side") == "Marlow").toPandas()
    m = d.merge(a, left_on=["contest", "day"], right_on=["contest", "model_date"])
    assert len(m) == len(d) and ((m["model_a_prob_x"] - m["model_a_prob_y"]).abs() < 1e-12).all()
    assert ((d["gap"] - (d["model_a_prob"] - d["model_b_prob"]).round(2)).abs() < 0.0100001).all()


def test_fair_consensus_sides_sum_to_one(spark, sf001):
    out = jobs.fair_consensus(spark, sf001).toPandas()
    two = out[out["side"].isin(["Marlow", "Quill"])].groupby("contest").filter(lambda g: len(g) == 2)
    sums = two.groupby("contest")["fair_prob"].sum()
    assert len(sums) > 0 and ((sums - 1).abs() < 1e-9).all()


def test_model_b_complements_sum_to_one(spark, sf001):
    out = jobs.one_sided_forecast(spark, sf001).filter(F.col("model_b_prob").isNotNull()).groupBy("code").agg(F.sum("model_b_prob").alias("s"), F.count(F.lit(1)).alias("n"))
    rows = out.collect()
    assert rows and all(r.n == 2 and abs(r.s - 1) < 1e-12 for r in rows)


def test_model_a_gives_two_rows_per_run(spark, sf001):
    from oddsmith.plans import models

    runs = models.typed_toplines(spark.read.parquet(f"{sf001}/forecast_toplines.parquet"), "standard").filter(F.col("model_date").isNotNull())
    days = runs.select("state", "model_date").distinct().count()
    assert jobs.model_a_history(spark, sf001).count() == 2 * days


def test_rating_model_grades(spark, sf001):
    out = jobs.pollster_rating_model(spark, sf001).toPandas()
    assert out["pollster"].is_unique and set(out["rating"]) <= {"A", "B", "C", "D", "unrated"}
    rated = out[out["rating"] != "unrated"]
    order = {"A": 0, "B": 1, "C": 2, "D": 3}
    ranked = rated.assign(o=rated["rating"].map(order)).sort_values("predicted_rmse")
    assert ranked["o"].is_monotonic_increasing


def test_scores_by_source_brute_force(spark, sf001):
    import numpy as np

    daily = jobs.market_daily_prices(spark, sf001).toPandas()
    hist = jobs.consensus_history(spark, sf001).toPandas()
    ma = jobs.model_a_history(spark, sf001).toPandas()
    res = jobs.results_latest(spark, sf001).toPandas()
    y = res[res["candidate"] == "Marlow"].set_index("contest")["won"]

    m = daily[daily["side"] == "Marlow"].sort_values("contract_id").groupby(["contest", "day"]).tail(1)
    market = m.assign(source="market", p=m["close"])[["source", "contest", "day", "p"]]
    h = hist[(hist["side"] == "Marlow") & hist["book_prob"].notna()].copy()
    h["day"] = pd.to_datetime(h["scraped_at"]).dt.date
    h = h.sort_values(["scraped_at", "scrape_id"]).groupby(["contest", "day"]).tail(1)
    books = h.assign(source="books", p=h["book_prob"])[["source", "contest", "day", "p"]]
    a = ma[ma["side"] == "Marlow"]
    model_a = a.assign(source="model_a", day=a["model_date"], p=a["model_a_prob"])[["source", "contest", "day", "p"]]
    probs = pd.concat([market, books, model_a])
    probs = probs[probs["contest"].isin(y.index)].copy()
    probs["y"] = probs["contest"].map(y).astype(float)
    probs["se"] = (probs["p"] - probs["y"]) ** 2
    q = probs["p"].clip(0.001, 0.999)
    probs["ll"] = -(probs["y"] * np.log(q) + (1 - probs["y"]) * np.log(1 - q))
    want = probs.groupby(["source", "day"]).agg(n=("se", "size"), brier=("se", "mean"), ll=("ll", "mean")).reset_index()

    brier = jobs.brier_by_source(spark, sf001).toPandas()
    ll = jobs.log_loss_by_source(spark, sf001).toPandas()
    got = brier.merge(ll, on=["source", "day", "n_contests"])
    got = got[got["source"] != "model_b"]
    m2 = want.merge(got, on=["source", "day"], how="outer", indicator=True)
    assert (m2["_merge"] == "both").all()
    assert (m2["n"] == m2["n_contests"]).all()
    assert ((m2["brier"] - m2["brier_score"]).abs() < 1e-12).all() and ((m2["ll"] - m2["log_loss"]).abs() < 1e-12).all()

    cal = jobs.calibration_table(spark, sf001).toPandas()
    probs["bin"] = np.clip(np.floor(probs["p"] * 10), 0, 9).astype(int)
    cw = probs.groupby(["source", "bin"]).agg(n=("p", "size"), mp=("p", "mean"), wr=("y", "mean")).reset_index()
    mc = cw.merge(cal[cal["source"] != "model_b"], on=["source", "bin"], how="outer", indicator=True)
    assert (mc["_merge"] == "both").all() and (mc["n_x"] == mc["n_y"]).all()
    assert ((mc["mp"] - mc["mean_prob"]).abs() < 1e-12).all() and ((mc["wr"] - mc["win_rate"]).abs() < 1e-12).all()


def test_freshness_orphans_and_duplicates_brute_force(spark, sf001):
    mp = jobs.market_prices(spark, sf001).toPandas()
    bc = jobs.bookmaker_consensus(spark, sf001).toPandas()
    lp = jobs.latest_polls(spark, sf001).toPandas()
    ma = jobs.two_sided_forecast(spark, sf001).toPandas()
    mb = jobs.one_sided_forecast(spark, sf001).toPandas()

    fr = jobs.source_freshness(spark, sf001).toPandas().set_index("contest")
    assert set(fr.index) == set(mp["contest"])
    last = mp.groupby("contest")["fetched_at"].max()
    hours = (mp["fetched_at"].max() - last).dt.total_seconds() / 3600
    assert ((fr.loc[hours.index, "market_lag_hours"] - hours).abs() < 1e-9).all()
    poll_last = lp.dropna(subset=["poll_date"]).groupby("contest")["poll_date"].max()
    days = (max(poll_last) - poll_last).apply(lambda d: d.days)
    for c in fr.index:
        want = days.get(c)
        got = fr.loc[c, "poll_lag_days"]
        assert (pd.isna(got) and want is None) or got == want

    orph = jobs.orphan_contests(spark, sf001).toPandas()
    known = set(mp["contest"])
    for source, df in (("odds", bc), ("polls", lp), ("model_a", ma), ("model_b", mb)):
        counts = df[~df["contest"].isin(known)].groupby("contest", dropna=False).size()
        got = orph[orph["source"] == source].set_index("contest")["n_rows"]
        def name(c):
            return "<null>" if c is None or (isinstance(c, float) and pd.isna(c)) else c

        assert sorted(map(name, counts.index)) == sorted(map(name, got.index))
        assert sorted(counts.tolist()) == sorted(got.tolist())

    dup = jobs.duplicate_key_audit(spark, sf001).toPandas()
    for source, df in (("market", mp), ("polls", lp), ("model_a", ma), ("model_b", mb[mb["contest"].notna()])):
        want = df.groupby(["contest", "side"]).size()
        want = want[want > 1]
        got = dup[dup["source"] == source].set_index(["contest", "side"])["n_rows"]
        assert dict(want) == dict(got)
