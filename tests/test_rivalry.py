"""Comparisons of sources against plain loops over made-up probabilities."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from oddsmith.plans.rivalry import SOURCES, source_lead_lag, source_skill_comparison


@pytest.fixture(scope="module")
def probabilities(spark):
    rng = random.Random(12)
    days = [dt.date(2028, 6, 1) + dt.timedelta(d) for d in range(25)]
    rows = [(s, c, d, rng.random() if s != "model_b" else 0.5) for s in SOURCES[:2] + SOURCES[3:] for c in "xyz" for d in days if rng.random() < 0.8]
    rows += [("market", "x", days[0], 2.0), ("market", "x", None, 0.3), ("books", None, days[1], 0.3), ("books", "x", days[2], None)]
    return rows, spark.createDataFrame(rows, "source string, contest string, day date, p double")


def values(rows):
    known = {}
    for source, contest, day, p in rows:
        if None not in (contest, day, p):
            known[source, contest, day] = max(p, known.get((source, contest, day), p))
    return known


def test_lead_lag_equals_plain_correlation(probabilities):
    rows, table = probabilities
    known, one = values(rows), dt.timedelta(1)
    changes = {(s, c, d): p - known[s, c, d - one] for (s, c, d), p in known.items() if (s, c, d - one) in known}
    found = {(r.leader, r.follower, r.lag_days): r for r in source_lead_lag(table).collect()}
    assert len(found) == 96
    for (leader, follower, lag), row in found.items():
        pairs = [(x, changes[follower, c, d + lag * one]) for (s, c, d), x in changes.items() if s == leader and (follower, c, d + lag * one) in changes]
        assert row.n == len(pairs)
        if "model" in leader + follower or len(pairs) < 2:
            assert row.correlation is None
        else:
            assert abs(row.correlation - np.corrcoef(np.array(pairs).T)[0, 1]) < 1e-9
            assert lag or math.isclose(row.correlation, found[follower, leader, 0].correlation)


def test_skill_comparison_equals_plain_sums(spark, probabilities):
    rows, table = probabilities
    outcomes = {"x": 1, "y": 0, "z": None}
    found = source_skill_comparison(table, spark.createDataFrame(list(outcomes.items()), "contest string, y int")).collect()
    assert {(r.source_1, r.source_2) for r in found} == set(itertools.combinations(SOURCES, 2))
    known = {k: (p - outcomes[k[1]]) ** 2 for k, p in values(rows).items() if outcomes[k[1]] is not None}
    for row in found:
        days = [(c, e, known[row.source_2, c, d]) for (s, c, d), e in known.items() if s == row.source_1 and (row.source_2, c, d) in known]
        assert (row.n, row.n_contests) == (len(days), len({c for c, _, _ in days}))
        if not days:
            assert row.brier_1 is row.difference is row.std_error is None
            continue
        gap = np.mean([a - b for _, a, b in days])
        spread = sum(sum(a - b - gap for c, a, b in days if c == contest) ** 2 for contest in "xy")
        assert math.isclose(row.difference, gap) and math.isclose(row.brier_1, np.mean([a for _, a, _ in days]))
        assert math.isclose(row.std_error, math.sqrt(2 * spread) / len(days), rel_tol=1e-6)
