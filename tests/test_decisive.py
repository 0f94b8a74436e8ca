"""Tipping contests, the shared swing, bets, price spells and poll odds against plain solutions
of small made-up cases."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from oddsmith.plans import books, decisive, polls

DAYS = [dt.date(2028, 9, d) for d in (1, 4, 5, 9, 12)]


@pytest.fixture(scope="module")
def leads(spark):
    rng = random.Random(5)
    rows = [(c, d, float(rng.choice([-6, -2, 0, 1, 2, 7]))) for c in "abcdefg" for d in DAYS if rng.random() < 0.8]
    return rows, spark.createDataFrame(rows, "contest string, day date, lead double")


def test_tipping_contest_carries_the_winner_past_half(spark, leads):
    rows, table = leads
    seats = dict(zip("abcdef", (3, 11, 5, 4, 7, 2)))
    found = {r.day: r for r in decisive.tipping_point_history(table, spark.createDataFrame(list(seats.items()), "contest string, seats int")).collect()}
    assert found.keys() == {d for _, d, _ in rows}
    for day, row in found.items():
        newest = {}
        for contest, d, lead in sorted(rows, key=lambda r: r[1]):
            if d <= day and contest in seats:
                newest[contest] = lead
        total = sum(seats[c] for c in newest)
        won = {side: sum(seats[c] for c, lead in newest.items() if lead * sign > 0) for side, sign in (("Marlow", 1), ("Quill", -1))}
        winner = next((side for side, n in won.items() if 2 * n > total), None)
        assert (row.total_seats, row.seats_marlow, row.seats_quill, row.winner) == (total, won["Marlow"], won["Quill"], winner)
        so_far, tipping = 0, (None, None)
        if winner:
            sign = 1 if winner == "Marlow" else -1
            for contest in sorted(newest, key=lambda c: (-sign * newest[c], c)):
                so_far += seats[contest]
                if 2 * so_far > total:
                    tipping = (contest, newest[contest])
                    break
        assert (row.tipping_contest, row.tipping_lead) == tipping


def test_shared_swing_is_the_largest_singular_vector(spark, leads):
    rows, table = leads
    contests, swing = decisive.shared_swing(table, spark.createDataFrame([(d,) for d in DAYS], "day date"))
    known = {(c, d): lead for c, d, lead in rows}
    x = np.array([[known[c, b] - known[c, a] if (c, a) in known and (c, b) in known else 0.0 for a, b in zip(DAYS, DAYS[1:])] for c in "abcdefg"])
    f = np.array([r.swing for r in swing.orderBy("day").collect()])
    found = {r.contest: r for r in contests.collect()}
    loadings = np.array([found[c].loading for c in "abcdefg"])
    assert math.isclose(f @ f, 1) and np.allclose(x @ f, loadings) and loadings.sum() >= 0
    assert math.isclose(found["a"].shared_part, np.linalg.svd(x)[1][0] ** 2 / (x * x).sum())


@pytest.mark.parametrize("certain", [False, True])
def test_no_small_change_of_stakes_grows_faster(spark, certain):
    rng = np.random.default_rng(2)
    rows = [(f"c{i}", "Marlow", "market", float(p), float(min(p + rng.random() * 0.3, 0.99))) for i, p in enumerate(rng.random(12) * 0.8 + 0.05)]
    rows += [("sure", "Quill", "kestrel", 0.9, 1.0)] * certain + [("dear", "Quill", "market", 0.6, 0.5)]
    found = decisive.bet_allocation(spark.createDataFrame(rows, "contest string, side string, venue string, price double, model_a_prob double")).collect()
    f, q, b = (np.array(x) for x in zip(*((r.budget_share, r.model_a_prob, 1 / r.price - 1) for r in found)))
    gains = q * b / (1 + f * b) - np.where(q < 1, (1 - q) / (1 - np.minimum(f, 0.999999)), 0)
    assert len(found) == len(rows) - 1 and f.min() >= 0 and f.sum() < 1 + 1e-6
    staked = f > 1e-7
    assert np.ptp(gains[staked]) < 1e-4 and (gains[~staked] <= gains[staked].min() + 1e-4).all()
    assert abs(f.sum() - 1) < 1e-6 or abs(gains[staked]).max() < 1e-4


def test_price_spells_equal_a_walk_over_the_scrapes(spark):
    rng = random.Random(8)
    rows = []
    for scrape in range(30):
        at = dt.datetime(2028, 9, 1) + dt.timedelta(hours=6 * scrape)
        for idx, (answer, state) in enumerate([("Harbor", "Ohio"), ("Summits", "Ohio"), ("Harbor", "Texas")]):
            if rng.random() < 0.8:
                rows += [(scrape, at, at, idx, answer, rng.choice(["1/2", "2/4", "3/1", "SP", None]), rng.choice(["1/1", "1"]), state)] * rng.choice([1, 2])
    boards = spark.createDataFrame(rows, "scrape_id long, scraped_at timestamp, landed_at timestamp, idx int, answer string, kestrel string, oakhurst string, state string")
    want, price = set(), {"1/2": 2 / 3, "2/4": 2 / 3, "3/1": 0.25, "1/1": 0.5, "1": 0.5}
    for answer, state in {(r[4], r[7]) for r in rows}:
        steps = sorted({(r[1], r[0], r[5], r[6]) for r in rows if (r[4], r[7]) == (answer, state)})
        for book, column in (("kestrel", 2), ("oakhurst", 3)):
            now, before = None, None
            for step, after in zip(steps, [*steps[1:], (None,)]):
                p = price.get(step[column])
                if p is not None and (now is None or now[2] != p):
                    now = [step[1], step[0], p, 0, before]
                if p is not None:
                    now[3] += 1
                if now and (after[0] is None or price.get(after[column]) != now[2]):
                    side = "Marlow" if answer == "Harbor" else "Quill"
                    want.add((state, side, book, now[0], now[1], after[0], now[3], round(now[2], 9), None if now[4] is None else round(now[2] - now[4], 9)))
                    now, before = None, now[2]
    found = books.quote_change_log(boards).collect()
    assert len(found) == len(want)
    assert {(*r[:7], round(r.prob, 9), None if r.change is None else round(r.change, 9)) for r in found} == want


def test_poll_odds_minimise_the_penalised_loss(spark):
    rng = random.Random(3)
    days = [dt.date(2028, 8, 1), dt.date(2028, 10, 1), dt.date(2028, 11, 7)]
    shares = {(c, d): (45 + rng.gauss(0, 4), 45 + rng.gauss(0, 4)) for c in range(30) for d in days}
    rows = [(str(c), side, d, p) for (c, d), pair in shares.items() for side, p in zip(("Marlow", "Quill"), pair)] + [("x", "Marlow", days[0], 50.0), ("even", "Marlow", days[0], 40.0), ("even", "Quill", days[0], 40.0)]
    won = {c: int(shares[c, days[2]][0] > shares[c, days[2]][1]) for c in range(25)}
    table = spark.createDataFrame(rows, "contest string, side string, day date, avg_pct double")
    outcomes = spark.createDataFrame([(str(c), y) for c, y in won.items()], "contest string, y int")
    found = {(r.contest, r.day): r.poll_prob for r in polls.poll_win_probability(table, outcomes).collect()}
    x = np.array([[(a - b) / 10, (a - b) / 10 * (days[2] - d).days / 160] for (c, d), (a, b) in shares.items()])
    known = np.array([c in won for c, _ in shares])
    y = np.array([won.get(c, 0) for c, _ in shares])
    p = np.array([found[str(c), d] for c, d in shares])
    w = np.linalg.lstsq(x, np.log(p / (1 - p)), rcond=None)[0]
    slope = x[known].T @ (p - y)[known] / known.sum() + 0.002 * w
    assert np.allclose(1 / (1 + np.exp(-x @ w)), p) and abs(slope).max() < 1e-7
    assert found["even", days[0]] == 0.5 and ("x", days[0]) not in found
    even = polls.poll_win_probability(table, outcomes.limit(0)).select("poll_prob").distinct().collect()
    assert [r.poll_prob for r in even] == [0.5]
