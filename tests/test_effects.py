"""Poll trends against a dense solution of the same penalised least squares."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from oddsmith.plans.effects import _contests, fit_effects, poll_trend_estimate


def dense_solution(rows, penalty, smooth):
    """Trends by (contest, week) and effects by pollster, from one big matrix."""
    spans = {}
    for contest, _, week, _ in rows:
        low, high = spans.get(contest, (week, week))
        spans[contest] = (min(low, week), max(high, week))
    cells = [(c, w) for c, (low, high) in spans.items() for w in range(low, high + 1)]
    houses = sorted({p for _, p, _, _ in rows}, key=str)
    place = {key: i for i, key in enumerate([*cells, *houses])}
    a, b = np.zeros((len(place), len(place))), np.zeros(len(place))
    for contest, pollster, week, margin in rows:
        pair = [place[contest, week], place[pollster]]
        a[np.ix_(pair, pair)] += 1
        b[pair] += margin
    for contest, week in cells:
        if (contest, week + 1) in place:
            i, j = place[contest, week], place[contest, week + 1]
            a[np.ix_([i, j], [i, j])] += smooth * np.array([[1, -1], [-1, 1]])
    for house in houses:
        a[place[house], place[house]] += penalty
    solution = np.linalg.solve(a, b)
    return {c: solution[place[c]] for c in cells}, {h: solution[place[h]] for h in houses}


def make_polls(spark, seed=3):
    rng = np.random.default_rng(seed)
    houses = ["A", "B", "C", "D", "Only here", None]
    rows = [(f"S{rng.integers(4)}", houses[min(int(rng.exponential(1.5)), 3)], int(rng.choice([-1, 0, 1, 2, 7, 8])), float(rng.normal(3, 9))) for _ in range(200)]
    rows += [("Lone", "Only here", 3, 5.0), ("S1", None, 2, -4.0)]
    table = spark.createDataFrame(rows, "contest string, pollster string, week int, margin double").repartition(3)
    return rows, table.withColumn("end_date", F.date_add(F.lit("2028-06-01").cast("date"), F.col("week") * 7 + 3))


def test_trends_equal_the_dense_solution(spark):
    rows, polls = make_polls(spark)
    trends, effects = fit_effects(polls, 10.0, 10.0, "2028-06-01")
    want, houses = dense_solution(rows, 10.0, 10.0)
    got = {(r.contest, r.week): r for r in trends.collect()}
    assert got.keys() == want.keys() and max(abs(got[c].trend - want[c]) for c in want) < 1e-5
    assert all(got[c].n_questions == sum((r[0], r[2]) == c for r in rows) for c in got)
    assert max(abs(r.house_effect - houses[r.pollster]) for r in effects.collect()) < 1e-5


def test_a_constant_shifts_only_its_contest(spark):
    _, polls = make_polls(spark, seed=8)
    shifted = polls.withColumn("margin", F.col("margin") + F.when(F.col("contest") == "S1", 20).otherwise(0))
    before, after = ({(r.contest, r.week): r.trend for r in poll_trend_estimate(p).collect()} for p in (polls, shifted))
    assert all(abs(after[c] - before[c] - (20 if c[0] == "S1" else 0)) < 1e-5 for c in before)
    assert poll_trend_estimate(polls.limit(0)).count() == 0


def test_contests_arrive_as_arrays_of_numbers():
    batch = pd.DataFrame({"contest": ["Ohio"], "week": [np.array([3, 3, 5])], "pollster": [np.array([0, 1, 0])], "n": [np.array([1, 3, 2])], "s": [np.array([2.0, 6.0, 10.0])]})
    [(contest, system)] = _contests(iter([batch]), 0.0)
    assert contest == "Ohio" and system.weeks.tolist() == [3, 5]
    assert system.trend(system.sums).tolist() == [2.0, 5.0]
