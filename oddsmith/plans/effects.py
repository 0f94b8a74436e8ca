"""Poll margins split into contests' trends and pollsters' house effects.

Both jobs minimise a penalised sum of squares over all questions. Given the house effects, each
contest's trend is a small banded system of its own; what is left is one equation per pollster.
These are solved by conjugate gradient: every product is one pass over the contests in Spark, and
only vectors with one number per pollster are held outside.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET, ElectionPreset

# The per-contest systems are solved in Python workers; ship the code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACCURACY = 1e-8
"""The solver stops once no single house effect would move by more, in points of margin."""

ENTRY = ("week", "pollster", "n", "s")
"""What a contest keeps per pollster and week, each as an array of numbers: a worker takes these as
they are, where an array of structs would become one Python object per entry in every pass."""


class ContestSystem:
    """The trend of one contest: a value per week, tied to its questions and its neighbours."""

    def __init__(self, weeks: np.ndarray, pollsters: np.ndarray, counts: np.ndarray, sums: np.ndarray, smooth: float):
        """One entry per pollster and week, with the number and the sum of margins.
        With ``smooth`` 0 weeks are independent, and only those with questions count."""
        self.weeks = np.arange(weeks.min(), weeks.max() + 1) if smooth else np.unique(weeks)
        self.rows, self.pollsters, self.counts = np.searchsorted(self.weeks, weeks), pollsters, counts.astype(float)
        self.sums = sums.astype(float)
        self.questions = np.bincount(self.rows, self.counts, len(self.weeks))
        self._off = -float(smooth)
        links = np.full(len(self.weeks), 2.0)
        links[0] -= 1
        links[-1] -= 1
        self._diagonal = self.questions + smooth * links

    def trend(self, margins: np.ndarray) -> np.ndarray:
        """The weeks' values for sums of ``margins`` given per entry (elimination, then back)."""
        right = np.bincount(self.rows, margins, len(self.weeks))
        if not self._off:
            return right / self._diagonal
        diagonal = self._diagonal.copy()
        for i in range(1, len(right)):
            factor = self._off / diagonal[i - 1]
            diagonal[i] -= factor * self._off
            right[i] -= factor * right[i - 1]
        for i in range(len(right) - 1, -1, -1):
            later = self._off * right[i + 1] if i + 1 < len(right) else 0.0
            right[i] = (right[i] - later) / diagonal[i]
        return right


def _contests(batches: Iterator[pd.DataFrame], smooth: float):
    for batch in batches:
        for contest, *entries in zip(batch["contest"], *(batch[name] for name in ENTRY)):
            yield contest, ContestSystem(*entries, smooth)


def _left_over(contests: DataFrame, size: int, smooth: float, effects: np.ndarray | None) -> np.ndarray:
    """Per pollster: the sum of what trends don't explain, of the margins or, if given, of house
    effects taken as margins."""

    def run(batches):
        total = np.zeros(size)
        for _, system in _contests(batches, smooth):
            margins = system.sums if effects is None else system.counts * effects[system.pollsters]
            total += np.bincount(system.pollsters, margins - system.counts * system.trend(margins)[system.rows], size)
        yield pd.DataFrame({"pollster": np.flatnonzero(total), "value": total[total != 0]})

    out = np.zeros(size)
    for row in contests.mapInPandas(run, "pollster int, value double").groupBy("pollster").agg(F.sum("value").alias("value")).collect():
        out[row["pollster"]] = row["value"]
    return out


def fit_effects(margins: DataFrame, penalty: float, smooth: float, origin: str) -> tuple[DataFrame, DataFrame]:
    """Minimises the sum over questions of (margin - trend - house effect)^2, plus ``penalty``
    times the squared house effects and ``smooth`` times the squared changes of a trend from week
    to week. ``margins``: contest, pollster, end_date, margin.

    Returns the trends (contest, week, n_questions, trend) and the pollsters' effects (pollster,
    n_questions, house_effect). Weeks count from ``origin``.
    """
    spark = margins.sparkSession
    week = F.floor(F.datediff("end_date", F.lit(origin).cast("date")) / 7).cast("int").alias("week")
    cells = margins.groupBy("contest", week, "pollster").agg(F.count(F.lit(1)).alias("n"), F.sum("margin").alias("s")).persist()
    totals = cells.groupBy("pollster").agg(F.sum("n").alias("n")).orderBy("pollster").collect()
    names, counts = [row["pollster"] for row in totals], np.array([row["n"] for row in totals], float)
    index = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    entry = F.struct("week", F.col("id").alias("pollster"), "n", "s")
    numbered = cells.join(index, F.col("pollster").eqNullSafe(F.col("name")))
    contests = numbered.groupBy("contest").agg(F.collect_list(entry).alias("entries"))
    contests = contests.select("contest", *(F.col("entries")[name].alias(name) for name in ENTRY)).persist()

    effects = np.zeros(len(names))
    scale = counts + penalty
    rest = _left_over(contests, len(names), smooth, None) if names else effects
    step = near = rest / scale
    while len(names) and np.abs(near).max() > ACCURACY:
        product = _left_over(contests, len(names), smooth, step) + penalty * step
        size = rest @ near
        length = size / (step @ product)
        effects, rest = effects + length * step, rest - length * product
        near = rest / scale
        step = near + (rest @ near) / size * step
    cells.unpersist()

    def trends(batches):
        for contest, system in _contests(batches, smooth):
            values = system.trend(system.sums - system.counts * effects[system.pollsters])
            yield pd.DataFrame({"contest": contest, "week": system.weeks, "n_questions": system.questions.astype(int), "trend": values})

    houses = [(name, int(n), float(h)) for name, n, h in zip(names, counts, effects)]
    found = contests.mapInPandas(trends, "contest string, week int, n_questions long, trend double")
    return found, spark.createDataFrame(houses, "pollster string, n_questions bigint, house_effect double")


def poll_trend_estimate(margins: DataFrame, preset: ElectionPreset = DEFAULT_PRESET, penalty: float = 10.0, smooth: float = 10.0) -> DataFrame:
    """Weekly trend of the Harbor-minus-Summit margin per contest, from its first to its last
    week with polls."""
    return fit_effects(margins, penalty, smooth, preset.campaign_start)[0]
