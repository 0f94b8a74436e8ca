"""Stored runs of the comparison report, and what changed between two of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET, ElectionPreset
from oddsmith.functions.dates import MODEL_A_TIMESTAMP_FORMAT, parse_timestamp, poll_created_at
from oddsmith.plans import report
from oddsmith.sources.sinks import read_version, write_version
from oddsmith.sources.tables import Feeds

PARTS = {
    "market": ("market_yes", "market_opponent_no"),
    "books": ("book_prob",),
    "polls": ("poll_pct", "poll_date"),
    "model_a": ("model_a_prob",),
    "model_b": ("model_b_prob",),
}
"""The report columns that each source fills."""

SHOWN = ("market_yes", "book_prob", "poll_pct", "model_a_prob", "model_b_prob")


class FeedsAsOf(Feeds):
    """What had come in by ``cutoff`` of each feed (all of it without a cutoff). Rows whose time
    can't be read count as seen."""

    def __init__(self, spark: SparkSession, folder: str, cutoff: dt.datetime | None):
        super().__init__(spark, folder)
        self._cutoff = cutoff

    def _read(self, name: str) -> DataFrame:
        rows = super()._read(name)
        seen = {
            "market_docs": F.col("landed_at"),
            "odds_boards": F.col("landed_at"),
            "forecast_archives": F.col("published_at"),
            "polls": poll_created_at("created_at"),
            "forecast_toplines": parse_timestamp("timestamp", [MODEL_A_TIMESTAMP_FORMAT]),
        }.get(name)
        if seen is None or self._cutoff is None:
            return rows
        return rows.where(F.coalesce(seen <= F.lit(self._cutoff), F.lit(True)))


def store_run(feeds: Feeds, target: str, run: int, preset: ElectionPreset = DEFAULT_PRESET) -> None:
    """Keeps the report over ``feeds`` as run number ``run`` of the table ``target``: one row per
    contest and side with each column's largest value."""
    rows = report.comparison_report(report.ReportSources.from_feeds(feeds, preset), preset, ordered=False)
    columns = [c for part in PARTS.values() for c in part]
    write_version(rows.groupBy(*report.KEYS).agg(*(F.max(c).alias(c) for c in columns)), target, run)


def compare_runs(spark: SparkSession, target: str, first: int, second: int) -> DataFrame:
    """Contest sides whose values differ between two stored runs, and the sources that moved."""
    runs = read_version(spark, target, first).withColumn("late", F.lit(False)).unionByName(read_version(spark, target, second).withColumn("late", F.lit(True)))
    columns = [c for part in PARTS.values() for c in part]
    # Grouping, unlike a join, also brings rows with null keys together.
    both = runs.groupBy(*report.KEYS).agg(
        *(F.max(F.when(F.col("late") == late, F.col(c))).alias(f"{c}_{name}") for c in columns for late, name in ((False, "before"), (True, "after"))),
        F.bool_and("late").alias("added"),
        F.bool_and(~F.col("late")).alias("removed"),
    )
    moved = {source: ~F.forall(F.array(*(F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in part)), lambda same: same) for source, part in PARTS.items()}
    sources = F.concat_ws(",", *(F.when(changed, source) for source, changed in moved.items()))
    change = F.when(F.col("added"), "added").when(F.col("removed"), "removed").otherwise("changed")
    shown = [f"{c}_{name}" for c in SHOWN for name in ("before", "after")]
    return both.select(*report.KEYS, change.alias("change"), sources.alias("sources"), *shown).where("sources <> ''")
