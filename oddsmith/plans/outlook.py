"""The chance of a majority when contests swing together."""

from __future__ import annotations

import math
import sys
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Seat distributions are built in Python workers; ship the code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SWINGS = 512
"""Equally likely values that stand for the shared swing. A majority can hinge on the swing
alone, so the chance is known to about one in ``SWINGS``."""

SWINGS_A_TASK = 32

GROUP = 64
"""Contests whose seats are added one by one."""

ROUNDING = 1e-16


def chances_under_swings(probability: np.ndarray, swings: np.ndarray) -> np.ndarray:
    """Chance of winning each contest (rows) given each shared swing (columns).

    A contest is won when ``sqrt(0.5) shared + sqrt(0.5) own < z`` with ``z`` the normal quantile of its
    probability, both swings being standard normal.
    """
    normal = NormalDist()
    z = np.array([normal.inv_cdf(p) if 0 < p < 1 else math.copysign(math.inf, p - 0.5) for p in probability])
    limits = (math.sqrt(2) * z)[:, None] - swings
    return 0.5 * np.vectorize(math.erfc, otypes=[float])(-limits / math.sqrt(2))


def _added_one_by_one(won: np.ndarray, seats: np.ndarray) -> np.ndarray:
    """Chances of 0, 1, 2... seats (columns) under each swing (rows) in a few contests."""
    total = 0
    chances = np.zeros((won.shape[1], int(seats.sum()) + 1))
    chances[:, 0] = 1
    for chance, size in zip(won, seats):
        if size:
            kept = chances[:, : total + 1].copy()
            chances[:, : total + 1] *= 1 - chance[:, None]
            chances[:, size : size + total + 1] += kept * chance[:, None]
            total += size
    return chances


def _added(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Chances of the seats of two groups of contests together, by Fourier transform. What lies
    below its rounding error is taken as 0."""
    width = left.shape[1] + right.shape[1] - 1
    size = 1 << (width - 1).bit_length()
    chances = np.empty((len(left), width))
    for row, a, b in zip(chances, left, right):
        row[:] = np.fft.irfft(np.fft.rfft(a, size) * np.fft.rfft(b, size), size)[:width]
    chances[chances < ROUNDING] = 0
    return chances


def seat_distribution(probability: np.ndarray, seats: np.ndarray, swings: np.ndarray) -> np.ndarray:
    """Chances of 0, 1, 2... seats, averaged over the shared swings. Contests are independent
    given the swing: a few are added one by one, then groups of them two by two, so that the work
    grows little faster than the seats."""
    won, seats = chances_under_swings(probability, swings), seats.astype(int)
    groups = [_added_one_by_one(won[i : i + GROUP], seats[i : i + GROUP]) for i in range(0, len(seats), GROUP)]
    while len(groups) > 1:
        groups = [_added(*groups[i : i + 2]) if i + 1 < len(groups) else groups[i] for i in range(0, len(groups), 2)]
    return groups[0].mean(axis=0)


def election_outlook(contests: DataFrame) -> DataFrame:
    """Each source's chance of a majority of all seats for either side, and quantiles of seats.

    ``contests`` are rows of the contest map layer: ``seats`` and one Harbor-side probability per
    source. A missing one is taken from model A, else 0.5; a market price of 0 is missing.
    """
    columns = {"market": F.nullif("market_yes", F.lit(0.0)), "books": F.col("book_prob"), "model_a": F.col("model_a_prob"), "model_b": F.col("model_b_prob")}
    own = F.explode(F.array(*(F.struct(F.lit(name).alias("source"), value.alias("own")) for name, value in columns.items())))
    rows = contests.select("seats", "model_a_prob", own.alias("of")).select("of.*", "seats", "model_a_prob")
    p = F.least(F.greatest(F.coalesce("own", "model_a_prob", F.lit(0.5)), F.lit(0.0)), F.lit(1.0))
    rows = rows.select("source", "seats", p.alias("p"), F.col("own").isNull().alias("filled"))
    totals = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_contests"),
        F.count(F.when(F.col("filled"), 1)).alias("n_filled"),
        F.sum("seats").cast("bigint").alias("total_seats"),
        F.sum(F.col("p") * F.col("seats")).alias("expected_seats"),
    )

    def spread(rows: pd.DataFrame) -> pd.DataFrame:
        normal, first = NormalDist(), int(rows["part"].iloc[0]) * SWINGS_A_TASK
        swings = np.array([normal.inv_cdf((i + 0.5) / SWINGS) for i in range(first, first + SWINGS_A_TASK)])
        chances = seat_distribution(rows["p"].to_numpy(), rows["seats"].to_numpy(), swings)
        seats = np.flatnonzero(chances)
        return pd.DataFrame({"source": rows["source"].iloc[0], "won": seats, "chance": chances[seats] * SWINGS_A_TASK / SWINGS})

    # The contests are a dimension: a few numbers for each. The work lies in the swings.
    parts = rows.select("source", "p", "seats", F.explode(F.sequence(F.lit(0), F.lit(SWINGS // SWINGS_A_TASK - 1))).alias("part"))
    spreads = parts.groupBy("source", "part").applyInPandas(spread, "source string, won long, chance double")
    spreads = spreads.groupBy("source", "won").agg(F.sum("chance").alias("chance")).join(totals, "source")
    so_far = F.sum("chance").over(Window.partitionBy("source").orderBy("won"))
    half = F.col("total_seats") / 2

    def quantile(level: float) -> Column:
        return F.min(F.when(F.col("so_far") >= level, F.col("won")))

    found = spreads.withColumn("so_far", so_far).groupBy("source").agg(
        F.sum(F.when(F.col("won") > half, F.col("chance")).otherwise(0.0)).alias("p_marlow"),
        F.sum(F.when(F.col("won") < half, F.col("chance")).otherwise(0.0)).alias("p_quill"),
        quantile(0.05).alias("seats_low"),
        quantile(0.5).alias("seats_median"),
        quantile(0.95).alias("seats_high"),
    )
    return totals.join(found, "source")
