"""As-of joins against a search over all rows, ties and nulls included."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from oddsmith.operators.asof import asof_join


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_equals_a_search_over_all_rows(spark, forward):
    rng = random.Random(6)
    moment = lambda: rng.choice([None, *(dt.datetime(2028, 6, rng.choice([1, 2, 9, 20]), h) for h in (0, 5, 5, 23))])
    left = [(i, rng.choice(["a", "b", "c", None]), moment()) for i in range(150)]
    right = [(rng.choice(["a", "b", None]), moment(), rng.randrange(3), rng.choice([None, 0.5, 0.7])) for _ in range(60)]
    asks = spark.createDataFrame(left, "id int, k string, t timestamp").repartition(3)
    offers = spark.createDataFrame(right, "k string, t timestamp, rank int, price double").repartition(2)
    found = asof_join(asks, offers, ["k"], F.col("t"), "t", ["price"], order=["rank"], forward=forward)
    assert found.columns == ["id", "k", "t", "price"]

    def search(key, at):
        fits = [r for r in right if None not in (key, at, r[1]) and r[0] == key and (r[1] >= at if forward else r[1] <= at)]
        sign = -1 if forward else 1
        return max(fits, key=lambda r: (sign * r[1].timestamp(), r[2], r[3] is not None, r[3] or 0))[3] if fits else None

    assert {r.id: r.price for r in found.collect()} == {i: search(k, t) for i, k, t in left}
    assert asof_join(asks, offers.limit(0), ["k"], F.col("t"), "t", ["price"]).where("price IS NULL").count() == len(left)
