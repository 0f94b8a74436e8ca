"""Chances of a majority against a fine numerical integration."""

import math
from statistics import NormalDist

import numpy as np

from oddsmith.plans import outlook
from oddsmith.plans.outlook import election_outlook


def exact(contests):
    """The distribution of seats by integrating over the shared swing in small steps."""
    normal, steps = NormalDist(), np.linspace(-7, 7, 7001)
    density = np.exp(-steps * steps / 2) / math.sqrt(2 * math.pi) * (steps[1] - steps[0])
    chances = np.zeros((len(steps), sum(s for s, _ in contests) + 1))
    chances[:, 0] = 1
    for seats, p in contests:
        won = np.array([float(p)] * len(steps)) if p in (0, 1) else np.array([normal.cdf((normal.inv_cdf(p) - math.sqrt(0.5) * f) / math.sqrt(0.5)) for f in steps])
        moved = np.zeros_like(chances)
        moved[:, seats:] = chances[:, : chances.shape[1] - seats]
        chances = chances * (1 - won[:, None]) + moved * won[:, None]
    return density @ chances


def test_outlook_is_near_the_exact_distribution(spark):
    rows = [(10, 0.5, None, 0.0, 0.9), (3, 0.2, 0.3, 0.25, None), (17, None, 0.55, None, 1.2), (4, 0.97, 0.0, 0.99, 0.9), (5, 0.45, 0.5, 0.6, 0.4), (1, 0.5, None, None, None)]
    columns = ["model_a", "model_b", "market", "books"]
    table = spark.createDataFrame(rows, "seats int, model_a_prob double, model_b_prob double, market_yes double, book_prob double")
    found = {r.source: r for r in election_outlook(table).collect()}
    assert found.keys() == set(columns)
    for i, source in enumerate(columns, 1):
        own = [None if source == "market" and r[i] == 0 else r[i] for r in rows]
        filled = [min(max(next(x for x in (p, r[1], 0.5) if x is not None), 0), 1) for p, r in zip(own, rows)]
        chances, row = exact([(r[0], p) for r, p in zip(rows, filled)]), found[source]
        assert (row.n_contests, row.n_filled, row.total_seats) == (6, own.count(None), 40)
        assert abs(row.expected_seats - sum(p * r[0] for p, r in zip(filled, rows))) < 1e-9
        assert abs(row.p_marlow - chances[21:].sum()) < 0.003 and abs(row.p_quill - chances[:20].sum()) < 0.003
        for level, seats in ((0.05, row.seats_low), (0.5, row.seats_median), (0.95, row.seats_high)):
            assert chances[: seats + 1].sum() >= level - 0.005 and chances[:seats].sum() <= level + 0.005


def test_many_contests_are_added_in_groups(monkeypatch):
    rng, swings, widths = np.random.default_rng(3), np.array([-1.5, 0.0, 0.7]), []
    probability, seats = np.r_[rng.random(500), 0.0, 1.0], np.r_[rng.integers(0, 30, 500), 5, 7]
    few = outlook._added_one_by_one
    whole = few(outlook.chances_under_swings(probability, swings), seats).mean(axis=0)
    monkeypatch.setattr(outlook, "_added_one_by_one", lambda won, seats: widths.append(len(seats)) or few(won, seats))
    found = outlook.seat_distribution(probability, seats, swings)
    assert np.abs(found - whole).max() < 1e-14 and abs(found.sum() - 1) < 1e-11
    assert sum(widths) == 502 and max(widths) <= outlook.GROUP
