"""Sources against each other: which moves first and which forecasts better."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCES = ("market", "books", "model_a", "model_b")


def one_value_a_day(probabilities: DataFrame) -> DataFrame:
    """The largest value per source, contest and day of ``(source, contest, day, p)`` rows."""
    known = probabilities.where(F.col("contest").isNotNull() & F.col("day").isNotNull() & F.col("p").isNotNull())
    return known.groupBy("source", "contest", "day").agg(F.max("p").alias("p"))


def source_lead_lag(probabilities: DataFrame, most_days: int = 7) -> DataFrame:
    """Correlation of one source's daily changes with another's up to ``most_days`` later.

    Changes are laid side by side per contest and day, once for leaders and once, moved back by
    each lag, for followers, so that one join on contest and day gives all pairs.
    """
    values = one_value_a_day(probabilities)
    before = values.select("source", "contest", F.date_add("day", 1).alias("day"), F.col("p").alias("before"))
    changes = values.join(before, ["source", "contest", "day"]).select("source", "contest", "day", (F.col("p") - F.col("before")).alias("change"))
    moved = changes.withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(most_days))))
    followers = moved.select(F.col("source").alias("follower"), "lag_days", "contest", F.date_sub("day", F.col("lag_days")).alias("day"), F.col("change").alias("y"))
    leaders = changes.select(F.col("source").alias("leader"), "contest", "day", F.col("change").alias("x"))
    pairs = leaders.join(followers, ["contest", "day"]).where("leader <> follower")
    keys = ["leader", "follower", "lag_days"]
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    found = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.when(varies, correlation).alias("correlation"))
    every = [(a, b, lag) for a, b in itertools.permutations(SOURCES, 2) for lag in range(most_days + 1)]
    every = probabilities.sparkSession.createDataFrame(every, "leader string, follower string, lag_days int")
    return every.join(found, keys, "left").select(*keys, F.coalesce("n", F.lit(0)).alias("n"), "correlation")


def source_skill_comparison(probabilities: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Brier scores of each two sources on the contest days that both cover.

    The standard error of their difference takes the days of a contest as one observation.
    """
    values = one_value_a_day(probabilities).join(outcomes.where(F.col("y").isNotNull()), "contest")
    wide = values.groupBy("contest", "day").agg(*(F.max(F.when(F.col("source") == s, F.pow(F.col("p") - F.col("y"), 2))).alias(s) for s in SOURCES))
    pairs = list(itertools.combinations(SOURCES, 2))
    both = F.explode(F.array(*(F.struct(F.lit(a).alias("source_1"), F.lit(b).alias("source_2"), F.col(a).alias("e1"), F.col(b).alias("e2")) for a, b in pairs)))
    keys = ["source_1", "source_2"]
    days = wide.select("contest", both.alias("pair")).select("contest", "pair.*").where("e1 IS NOT NULL AND e2 IS NOT NULL")
    contests = days.groupBy(*keys, "contest").agg(F.count(F.lit(1)).alias("days"), F.sum("e1").alias("s1"), F.sum("e2").alias("s2"))
    gap = F.col("s1") - F.col("s2")
    # The sum over contests of (gap - days * difference)^2, from sums that one pass gives.
    sums = contests.groupBy(*keys).agg(
        F.sum("days").alias("n"),
        F.count(F.lit(1)).alias("n_contests"),
        *(F.sum(c).alias(name) for c, name in ((F.col("s1"), "s1"), (F.col("s2"), "s2"), (gap * gap, "gg"), (gap * F.col("days"), "gn"), (F.col("days") * F.col("days"), "nn"))),
    )
    difference = (F.col("s1") - F.col("s2")) / F.col("n")
    spread = F.greatest(F.col("gg") - 2 * difference * F.col("gn") + difference * difference * F.col("nn"), F.lit(0.0))
    error = F.when(F.col("n_contests") > 1, F.sqrt(F.col("n_contests") / (F.col("n_contests") - 1) * spread) / F.col("n"))
    every = probabilities.sparkSession.createDataFrame(pairs, "source_1 string, source_2 string")
    return every.join(sums, keys, "left").select(
        *keys,
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "n_contests")),
        (F.col("s1") / F.col("n")).alias("brier_1"),
        (F.col("s2") / F.col("n")).alias("brier_2"),
        difference.alias("difference"),
        error.alias("std_error"),
    )
