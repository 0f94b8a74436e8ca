"""What decides the election: the tipping contest by day, the shared swing and the best bets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET, ElectionPreset


def daily_leads(model_history: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Harbor's vote share less Summit's per contest and model date, where both exist."""
    share = {name: F.max(F.when(F.col("side") == side, F.col("voteshare"))) for name, side in (("h", preset.harbor_side), ("s", preset.summit_side))}
    rows = model_history.where(F.col("contest").isNotNull() & F.col("model_date").isNotNull())
    leads = rows.groupBy("contest", "model_date").agg(*(c.alias(name) for name, c in share.items()))
    return leads.where("h IS NOT NULL AND s IS NOT NULL").select("contest", F.col("model_date").alias("day"), (F.col("h") - F.col("s")).alias("lead"))


def tipping_point_history(leads: DataFrame, seats: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Per day: each side's seats by newest lead, and the contest that carries the winner past
    half of all seats. ``seats``: contest, seats."""
    counted = leads.join(seats.groupBy("contest").agg(F.sum("seats").alias("seats")), "contest")
    days = leads.select("day").distinct()
    last = days.agg(F.max("day")).first()[0]
    # A lead holds until the contest's next one, so it is copied to the model dates in between.
    following = F.lead("day").over(Window.partitionBy("contest").orderBy("day"))
    spells = counted.withColumn("until", F.coalesce(F.date_sub(following, 1), F.lit(last).cast("date")))
    dates = F.explode(F.sequence("day", "until"))
    held = spells.select("contest", "seats", "lead", dates.alias("day")).join(days, "day", "left_semi")
    totals = held.groupBy("day").agg(
        F.sum("seats").cast("bigint").alias("total_seats"),
        *(F.sum(F.when(c, F.col("seats")).otherwise(0)).cast("bigint").alias(name) for c, name in ((F.col("lead") > 0, "seats_marlow"), (F.col("lead") < 0, "seats_quill"))),
    )
    half = F.col("total_seats") / 2
    sign = F.when(F.col("seats_marlow") > half, 1).when(F.col("seats_quill") > half, -1)
    totals = totals.withColumn("sign", sign)
    won = held.join(totals.select("day", "total_seats", "sign"), "day").where(F.col("lead") * F.col("sign") > 0)
    order = Window.partitionBy("day").orderBy(F.desc(F.col("lead") * F.col("sign")), "contest")
    so_far = won.withColumn("so_far", F.sum("seats").over(order)).where(F.col("so_far") > half)
    tipping = so_far.groupBy("day").agg(F.min(F.struct("so_far", "contest", "lead")).alias("at"))
    winner = F.when(F.col("sign") == 1, preset.harbor_side).when(F.col("sign") == -1, preset.summit_side)
    return totals.join(tipping, "day", "left").select(
        "day", "total_seats", "seats_marlow", "seats_quill", winner.alias("winner"), F.col("at.contest").alias("tipping_contest"), F.col("at.lead").alias("tipping_lead")
    )


def bet_prices(market_rows: DataFrame, best_prices: DataFrame, forecast: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """The lowest price of each contest side and where it is had, beside model A's chance."""
    market = market_rows.where("market_yes > 0").select("contest", "side", F.col("market_yes").alias("price"), F.lit("").alias("book"))
    both = market.unionByName(best_prices.select("contest", "side", F.col("best_prob").alias("price"), F.col("best_book").alias("book")))
    lowest = both.where(F.col("price").isNotNull() & F.col("side").isin(list(preset.main_sides))).groupBy("contest", "side").agg(F.min(F.struct("price", "book")).alias("best"))
    chances = forecast.groupBy("contest", "side").agg(F.max("model_a_prob").alias("model_a_prob"))
    venue = F.when(F.col("best.book") == "", "market").otherwise(F.col("best.book"))
    return lowest.join(chances, ["contest", "side"]).select("contest", "side", venue.alias("venue"), "best.price", "model_a_prob")


def stake(gain: Column) -> Column:
    """The share of the budget at which a bet gains ``gain`` more log growth per unit staked.

    It solves q b / (1 + f b) - (1 - q) / (1 - f) = gain for f, with odds b = 1 / price - 1.
    """
    q, b = F.col("model_a_prob"), 1 / F.col("price") - 1
    linear, free = b + gain * (b - 1), q * b - (1 - q) - gain
    root = F.sqrt(F.greatest(linear * linear - 4 * gain * b * free, F.lit(0.0)))
    return F.greatest(F.when(q < 1, F.try_divide(2 * free, linear + root)).otherwise(F.try_divide(F.lit(1.0), gain) - 1 / b), F.lit(0.0))


def bet_allocation(prices: DataFrame, accuracy: float = 1e-10) -> DataFrame:
    """The shares of one budget that maximise expected log growth over all bets at once.

    ``prices`` as from ``bet_prices``; bets priced below model A's chance count. At the best shares
    a little more money would gain equally on every staked bet. The shares add up to less the
    larger that gain, so it is closed in on, by one sum over all bets for 64 gains at a time.
    """
    bets = prices.where("price > 0 AND price < 1 AND price < model_a_prob AND model_a_prob <= 1").persist()
    low, high = 0.0, bets.agg(F.max(F.col("model_a_prob") / F.col("price"))).first()[0] or 0.0
    free = bets.agg(F.sum(stake(F.lit(0.0))), F.max("model_a_prob")).first()
    if free[1] is not None and free[0] <= 1 and free[1] < 1:
        high = 0.0  # the budget is larger than what all bets call for
    while high - low > accuracy:
        gains = [low + (high - low) * i / 64 for i in range(1, 64)]
        sums = bets.select(F.explode(F.array(*map(F.lit, gains))).alias("gain"), "price", "model_a_prob").groupBy("gain").agg(F.sum(stake(F.col("gain"))).alias("staked"))
        over = [row["gain"] for row in sums.where("staked > 1").collect()]
        low = max(over, default=low)
        high = min((g for g in gains if g > low), default=high)
    return bets.select("contest", "side", "venue", "price", "model_a_prob", stake(F.lit(high)).alias("budget_share"))


def shared_swing(leads: DataFrame, dates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The one movement over time that explains most of the contests' changes in lead.

    ``dates`` are all model dates. Returns the contests (``loading``, ``explained``,
    ``shared_part``) and the swing per date. The contests' products of changes on each two dates
    are summed in Spark; the largest eigenvector of that table of dates is the swing.
    """
    spark = leads.sparkSession
    known = [row[0] for row in dates.toDF("day").where("day IS NOT NULL").distinct().orderBy("day").collect()]
    steps = spark.createDataFrame(list(zip(known[1:], known, range(len(known)))), "day date, before date, step int")
    earlier = leads.select("contest", F.col("day").alias("before"), F.col("lead").alias("old"))
    changes = leads.join(steps, "day").join(earlier, ["contest", "before"]).select("contest", "step", (F.col("lead") - F.col("old")).alias("x")).persist()
    products = changes.join(changes.select("contest", F.col("step").alias("other"), F.col("x").alias("y")), "contest").groupBy("step", "other").agg(F.sum(F.col("x") * F.col("y")).alias("v"))
    table = np.zeros((max(len(known) - 1, 1),) * 2)
    for row in products.collect():
        table[row["step"], row["other"]] = row["v"]
    swing = np.linalg.eigh((table + table.T) / 2)[1][:, -1]
    total = changes.join(spark.createDataFrame([(i, float(f)) for i, f in enumerate(swing)], "step int, f double"), "step").agg(F.sum(F.col("x") * F.col("f"))).first()[0]
    swing = -swing if (total or 0) < 0 else swing
    shared = spark.createDataFrame([(day, i, float(f)) for i, (day, f) in enumerate(zip(known[1:], swing))], "day date, step int, swing double")
    sums = changes.join(shared, "step").groupBy("contest").agg(F.sum(F.col("x") * F.col("swing")).alias("loading"), F.sum(F.col("x") * F.col("x")).alias("size"))
    whole = sums.agg(F.sum(F.col("loading") * F.col("loading")), F.sum("size")).first()
    part = F.lit(whole[0] / whole[1] if whole[1] else None).cast("double")
    contests = leads.select("contest").distinct().join(sums, "contest", "left")
    loading = F.coalesce("loading", F.lit(0.0))
    explained = F.when(F.col("size") > 0, loading * loading / F.col("size"))
    return contests.select("contest", loading.alias("loading"), explained.alias("explained"), part.alias("shared_part")), shared.drop("step")
