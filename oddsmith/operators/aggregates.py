"""Aggregates: consensus of rounded probabilities and proper scoring rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.numeric import cents


def consensus(df: DataFrame, keys: Sequence[str], prob: str, out: str = "book_prob", count_out: str = "n_quotes") -> DataFrame:
    """Mean of 2-decimal probabilities per key, skipping nulls, rounded to 2 decimals again.

    Summing whole cents and rounding ``sum / n`` once makes the result independent of
    partitioning and summation order. Null when no probability is present.
    """
    c = cents(prob)
    agg = df.groupBy(*keys).agg(F.sum(c).alias("__cents"), F.count(c).alias(count_out))
    return agg.select(*keys, count_out, consensus_from_cents("__cents", count_out).alias(out))


def consensus_from_cents(cents_sum: str, count: str):
    """``rint(sum of cents / n) / 100``; null when ``n`` is 0."""
    return F.when(F.col(count) > 0, F.rint(F.col(cents_sum) / F.col(count)) / 100 + F.lit(0.0))


def brier_score(forecasts: DataFrame, outcomes: DataFrame, keys: Sequence[str], by: Sequence[str], prob: str = "p", outcome: str = "y") -> DataFrame:
    """Mean squared error of probabilities against 0/1 outcomes per ``by`` group."""
    joined = forecasts.join(outcomes, on=list(keys), how="inner").filter(F.col(prob).isNotNull() & F.col(outcome).isNotNull())
    err = F.pow(F.col(prob) - F.col(outcome), 2)
    return joined.groupBy(*by).agg(F.avg(err).alias("brier_score"), F.count(F.lit(1)).alias("n_contests"))


def log_loss(forecasts: DataFrame, outcomes: DataFrame, keys: Sequence[str], by: Sequence[str], prob: str = "p", outcome: str = "y", eps: float = 0.001) -> DataFrame:
    """Mean negative log-likelihood with probabilities clipped to ``[eps, 1 - eps]``."""
    joined = forecasts.join(outcomes, on=list(keys), how="inner").filter(F.col(prob).isNotNull() & F.col(outcome).isNotNull())
    q = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    y = F.col(outcome)
    ll = y * F.log(q) + (F.lit(1) - y) * F.log(F.lit(1) - q)
    return joined.groupBy(*by).agg((-F.avg(ll)).alias("log_loss"), F.count(F.lit(1)).alias("n_contests"))
