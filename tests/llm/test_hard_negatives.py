"""Hard negatives against brute force over all vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddsmith.llm.hard_negatives import PackedCandidates, mine_hard_negatives


@pytest.mark.parametrize("largest", [0, 1, 300, 2**20, 2**26])
def test_packed_scores_are_exact(largest):
    rng = np.random.default_rng(1)
    vectors, anchors = (rng.integers(-largest, largest + 1, (n, 600 if largest > 2**20 else 30)) for n in (101, 7))
    assert (PackedCandidates(vectors, largest).scores(anchors) == anchors @ vectors.T).all()


def test_hard_negatives_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.0, -0.5, 0.25, 0.7, 1.0]) for _ in range(6)], rng.randrange(3), "clash") for i in range(400)]
    odd = [(400, None, 1), (401, [1.0, None, 1.0], 1), (402, [math.nan] * 6, 1), (403, [math.inf] * 6, 1), (404, [1.0] * 6, None), (None, [1.0] * 6, 1), (405, [], 2), (410, [0.9, 0.8], 2), (420, [1e30] * 6, 2)]
    table = spark.createDataFrame([*rows, rows[7], *((*r, "clash") for r in odd)], "vec_id long, embedding array<double>, label int, part string")
    whole = {i: (label, np.array([math.floor(256 * x) for x in v] + [0] * (6 - len(v)))) for i, v, label, _ in [*rows, (405, [], 2, ""), (410, [0.9, 0.8], 2, "")]}
    want = set()
    for anchor in (i for i in whole if i % 10 == 0):
        label, vector = whole[anchor]
        scores = sorted((-int(v @ vector), i) for i, (_, v) in whole.items() if i != anchor)
        for positive, p in [(-s, i) for s, i in scores if whole[i][0] == label][:5]:
            fits = [(-s, i) for s, i in scores if whole[i][0] != label and 30 * positive <= -100 * s <= 90 * positive]
            want |= {(anchor, p, rank, i, positive, s) for rank, (s, i) in enumerate(fits[:10], 1)}
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table.where("vec_id = 3"), F.lit(True)).count() == 0
