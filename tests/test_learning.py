"""Learned views against brute-force solutions on small made-up data."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET as P
from oddsmith.plans import books, learning


def test_house_effect_matches_dense_least_squares(spark):
    rng = np.random.default_rng(7)
    pollsters = ["A", "B", "C", "D"]
    rows = []
    for q in range(300):
        contest = f"S{rng.integers(0, 5)}"
        day = int(rng.integers(0, 60))
        p = pollsters[int(rng.integers(0, 4))]
        rows.append((q, contest, p, day, float(rng.normal(2.0 * pollsters.index(p), 3.0))))
    df = spark.createDataFrame(rows, "question_id long, contest string, pollster string, day int, margin double")
    df = df.withColumn("end_date", F.date_add(F.lit("2028-06-01").cast("date"), F.col("day")))
    got = {r.pollster: r.house_effect for r in learning.pollster_house_effect(df, 10.0, "2028-06-01").collect()}
    cells = sorted({(c, d // 7) for _, c, _, d, _ in rows})
    x = np.zeros((len(rows), len(cells) + 4))
    y = np.zeros(len(rows))
    for i, (_, c, p, d, m) in enumerate(rows):
        x[i, cells.index((c, d // 7))] = 1
        x[i, len(cells) + pollsters.index(p)] = 1
        y[i] = m
    reg = np.zeros(x.shape[1])
    reg[len(cells):] = 10.0
    beta = np.linalg.solve(x.T @ x + np.diag(reg), x.T @ y)
    for k, p in enumerate(pollsters):
        assert abs(got[p] - beta[len(cells) + k]) < 1e-6


def test_house_effect_ignores_cell_shifts(spark):
    rows = [(i, "S", "AB"[i % 2], i % 14, float(i % 5)) for i in range(40)]
    df = spark.createDataFrame(rows, "question_id long, contest string, pollster string, day int, margin double")
    df = df.withColumn("end_date", F.date_add(F.lit("2028-06-01").cast("date"), F.col("day")))
    base = {r.pollster: r.house_effect for r in learning.pollster_house_effect(df, 10.0).collect()}
    shifted = df.withColumn("margin", F.when(F.col("day") < 7, F.col("margin") + 25).otherwise(F.col("margin")))
    moved = {r.pollster: r.house_effect for r in learning.pollster_house_effect(shifted, 10.0).collect()}
    assert base.keys() == moved.keys() and all(abs(base[k] - moved[k]) < 1e-9 for k in base)


def training(spark, n=40, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        truth = rng.uniform(0.05, 0.95)
        y = int(rng.uniform() < truth)
        noisy = [float(np.clip(truth + rng.normal(0, s), 0.01, 0.99)) for s in (0.05, 0.1, 0.15, 0.2)]
        rows.append((f"C{i}", y, *noisy))
    return spark.createDataFrame(rows, "contest string, y int, market_yes double, book_prob double, model_a_prob double, model_b_prob double"), rows


def test_source_weights_is_the_simplex_minimum(spark):
    df, rows = training(spark)
    out = {r.source: r for r in learning.source_weights(df).collect()}
    x = np.array([r[2:] for r in rows])
    y = np.array([r[1] for r in rows], dtype=float)
    w = np.array([out[s].weight for s in ("market", "books", "model_a", "model_b")])
    assert abs(w.sum() - 1) < 1e-9 and (w >= -1e-12).all()
    brier = out["market"].brier
    assert abs(np.mean((x @ w - y) ** 2) - brier) < 1e-9
    grid = [np.array(c) / 20 for c in itertools.product(range(21), repeat=4) if sum(c) == 20]
    assert brier <= min(np.mean((x @ g - y) ** 2) for g in grid) + 1e-12


def test_ensemble_matches_newton_solution(spark):
    df, rows = training(spark)
    got = {r.contest: r.combined_prob for r in learning.ensemble_forecast(df, 0.01).collect()}
    x = np.array([r[2:] for r in rows])
    y = np.array([r[1] for r in rows], dtype=float)
    xa = np.hstack([np.ones((len(rows), 1)), x])
    beta = np.zeros(5)
    pen = np.diag([0.0, 0.02, 0.02, 0.02, 0.02])
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (p - y) / len(y) + pen @ beta
        hess = (xa.T * (p * (1 - p))) @ xa / len(y) + pen
        beta -= np.linalg.solve(hess, grad)
    p = 1 / (1 + np.exp(-xa @ beta))
    for r, pr in zip(rows, p):
        assert abs(got[r[0]] - pr) < 0.005


def test_fair_probabilities_sum_to_one(spark):
    rows = [(1, "c", "k", "Marlow", 8, 11), (1, "c", "k", "Quill", 5, 6), (1, "c", "r", "Marlow", 1, 1), (1, "c", "r", "Quill", 1, 1),
            (2, "c", "k", "Marlow", 1, 1)]
    q = spark.createDataFrame(rows, "scrape_id long, contest string, book string, side string, numerator long, denominator long")
    q = q.withColumn("status", F.lit("fraction"))
    fair = books.fair_probability(q, P).groupBy("scrape_id", "book").agg(F.sum("fair_prob").alias("s")).collect()
    assert sorted((r.scrape_id, r.book) for r in fair) == [(1, "k"), (1, "r")]
    assert all(abs(r.s - 1) < 1e-12 for r in fair)
    shin = {(r.book, r.side): (r.z, r.fair_prob) for r in books.fair_probability_shin(q, P).collect()}
    assert shin[("r", "Marlow")][1] == pytest.approx(0.5) and shin[("r", "Quill")][1] == pytest.approx(0.5)
    zk = shin[("k", "Marlow")][0]
    pm, pq_ = 11 / 19, 6 / 11
    s = pm + pq_
    f = [(np.sqrt(zk * zk + 4 * (1 - zk) * p * p / s) - zk) / (2 * (1 - zk)) for p in (pm, pq_)]
    assert abs(sum(f) - 1) < 1e-9 and 0 <= zk < 1
    assert shin[("k", "Marlow")][1] == pytest.approx(f[0], rel=1e-9)


def test_ratings_predict_held_out_errors(spark, data_root):
    """Ratings fitted on questions before mid-September rank pollsters' later errors."""
    import os

    from oddsmith.plans import polls, scoring
    from oddsmith.sources.tables import Feeds

    f = Feeds(spark, os.path.join(data_root, "sf0.1"))
    clean = polls.clean_poll_facts(f.polls, f.jurisdictions)
    method = clean.groupBy("question_id").agg(F.max("methodology").alias("methodology"))
    errors = polls.question_margins(clean).join(scoring.actual_margins(f.results), on="contest").join(method, on="question_id", how="left")
    errors = errors.withColumn("error", F.col("margin") - F.col("actual_margin"))
    train, test = errors.filter(F.col("end_date") < "2028-09-15"), errors.filter(F.col("end_date") >= "2028-09-15")
    volume = clean.groupBy("pollster").agg(F.countDistinct("question_id").alias("n_questions")).withColumn("feed_grade", F.lit(None).cast("string"))
    house = spark.createDataFrame([], "pollster string, house_effect double")
    rated = learning.pollster_ratings(train, volume, house).toPandas()
    later = test.groupBy("pollster").agg(F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"), F.count(F.lit(1)).alias("n")).toPandas()
    m = rated.merge(later, on="pollster").dropna(subset=["predicted_rmse"])
    m = m[m["n"] >= 5]
    constant = np.sqrt(train.agg(F.avg(F.col("error") ** 2)).first()[0])
    assert len(m) >= 50
    assert m[["predicted_rmse", "rmse"]].corr(method="spearman").iloc[0, 1] > 0.3
    assert np.mean(np.abs(m["predicted_rmse"] - m["rmse"])) < np.mean(np.abs(constant - m["rmse"]))
