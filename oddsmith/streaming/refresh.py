"""Incremental refresh of the comparison report.

Each run processes only rows landed since the previous run: market documents and board
lines by ``landed_at``, model B archives by ``published_at``. Their reductions are kept
as small state tables that merge associatively:

* market: newest occurrence per contract (max of fetched_at, snapshot_id);
* books: cents and quote counts per (scrape, contest, side), which add up;
* model B: newest line per state code (max of date, published_at, archive_id).

Polls and model A have no landing time and are reread whole. Run ``r`` writes version
``r`` of every state table from version ``r - 1``, then the report, then a progress
record; a restart resumes after the newest progress record, and repeating a run
rewrites the same versions.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET, ElectionPreset
from oddsmith.functions.numeric import cents
from oddsmith.functions.odds import implied_probability
from oddsmith.operators.aggregates import consensus_from_cents
from oddsmith.operators.reshape import add_complement, unpivot_quotes
from oddsmith.operators.windows import latest_by, rows_of_latest
from oddsmith.plans import books, market, models, polls, report
from oddsmith.session import ensure_utc, scratch_path
from oddsmith.sources.archives import typed_lines, unpack_archives
from oddsmith.sources.sinks import list_versions, read_version, write_version
from oddsmith.sources.tables import Feeds

SOURCES = {"market": ("market_docs", "landed_at"), "books": ("odds_boards", "landed_at"), "model_b": ("forecast_archives", "published_at")}
STATE_TABLES = ("market", "books", "model_b")
EPOCH = dt.datetime(1970, 1, 2)


def _prior(spark: SparkSession, path: str, run: int) -> DataFrame | None:
    prior = [v for v in list_versions(spark, path) if v < run]
    return read_version(spark, path, prior[-1]) if prior else None


def _between(col: str, lo, hi):
    return (F.col(col) > F.lit(lo)) & (F.col(col) <= F.lit(hi))


def market_delta(feeds: Feeds, lo, hi, preset: ElectionPreset) -> DataFrame:
    docs = feeds.market_docs.filter(_between("landed_at", lo, hi))
    rows = market.keep_contest_markets(market.contract_rows(docs), preset)
    return latest_by(rows, ["contract_id"], [F.col("fetched_at"), F.col("snapshot_id")], cols=["fetched_at", "snapshot_id", *market_fields()])


def market_fields() -> list[str]:
    return ["market_id", "market_name", "contract_name", "buy_yes", "buy_no", "sell_yes", "sell_no"]


def books_delta(feeds: Feeds, lo, hi, preset: ElectionPreset) -> DataFrame:
    boards = feeds.odds_boards.filter(_between("landed_at", lo, hi))
    long = unpivot_quotes(books.board_lines(boards, preset), ["scrape_id", "scraped_at", "contest", "side"], books.book_columns(boards), drop_nulls=False)
    c = cents(implied_probability("quote"))
    return long.groupBy("scrape_id", "scraped_at", "contest", "side").agg(F.sum(c).alias("cents"), F.count(c).alias("n_quotes"))


def model_b_delta(feeds: Feeds, lo, hi, preset: ElectionPreset) -> DataFrame:
    archives = feeds.forecast_archives.filter(_between("published_at", lo, hi))
    lines = typed_lines(unpack_archives(archives, preset.model_b_member))
    return latest_by(lines, ["code"], [F.col("date"), F.col("published_at"), F.col("archive_id")], cols=["date", "published_at", "archive_id", "projected_win_prob"])


def merge_state(name: str, base: DataFrame | None, delta: DataFrame) -> DataFrame:
    if base is None:
        return delta
    both = base.unionByName(delta)
    if name == "market":
        return latest_by(both, ["contract_id"], [F.col("fetched_at"), F.col("snapshot_id")], cols=["fetched_at", "snapshot_id", *market_fields()])
    if name == "books":
        keys = ["scrape_id", "scraped_at", "contest", "side"]
        return both.groupBy(*keys).agg(F.sum("cents").alias("cents"), F.sum("n_quotes").alias("n_quotes"))
    return latest_by(both, ["code"], [F.col("date"), F.col("published_at"), F.col("archive_id")], cols=["date", "published_at", "archive_id", "projected_win_prob"])


def report_from_state(feeds: Feeds, state: dict[str, DataFrame], preset: ElectionPreset) -> DataFrame:
    m = state["market"]
    prices = m.select(
        "contract_id",
        "market_id",
        market.contest_of("market_name", preset).alias("contest"),
        market.side_of("contract_name", preset).alias("side"),
        F.coalesce("buy_yes", F.lit(0.0)).alias("market_yes"),
        F.coalesce("buy_no", F.lit(0.0)).alias("best_buy_no"),
        "fetched_at",
    )
    per = state["books"].withColumn("book_prob", consensus_from_cents("cents", "n_quotes"))
    consensus = rows_of_latest(per, ["contest"], ["scraped_at", "scrape_id"])
    b = state["model_b"].join(models.state_codes(feeds.jurisdictions), F.col("code") == F.col("__code"), "left").drop("__code")
    model_b = add_complement(b, "projected_win_prob", preset.harbor_side, preset.summit_side, keep=["code", "contest", "date"]).withColumnRenamed(
        "projected_win_prob", "model_b_prob"
    )
    src = report.ReportSources(
        market=prices,
        books=consensus,
        polls=polls.latest_polls(feeds.polls, feeds.jurisdictions, preset),
        model_a=models.two_sided_forecast(feeds.forecast_toplines, preset),
        model_b=model_b,
    )
    return report.comparison_report(src, preset, ordered=False)


def _landed_until(feeds: Feeds, cutoff: dt.datetime | None, before: dict[str, dt.datetime]) -> dict[str, dt.datetime]:
    """The newest landing (publication for archives) of each source, up to ``cutoff``."""
    out = {}
    for name, (table, column) in SOURCES.items():
        rows = getattr(feeds, table)
        if cutoff is not None:
            rows = rows.filter(F.col(column) <= F.lit(cutoff))
        newest = rows.agg(F.max(column)).first()[0]
        out[name] = max(newest or before[name], before[name])
    return out


def refresh_report(spark: SparkSession, folder: str, root: str, cutoff: dt.datetime | None = None, preset: ElectionPreset = DEFAULT_PRESET, rerun_last: bool = False) -> DataFrame:
    """One refresh run: merge what each source landed since the previous run, up to ``cutoff``.

    Sources advance at their own speed, so each has its own reach. A run saves its reaches
    before any state; one that was stopped is finished with the same reaches, and what landed
    meanwhile waits for the next. Without ``cutoff`` everything landed so far is taken.
    ``rerun_last`` repeats the newest completed run, which changes nothing.
    """
    ensure_utc(spark)
    feeds = Feeds(spark, folder)
    started, finished = os.path.join(root, "started"), os.path.join(root, "progress")
    done = list_versions(spark, finished)
    run = done[-1] + 1 if done else 0
    if rerun_last and done:
        run -= 1
    before = read_version(spark, started, run - 1).first().asDict() if run else dict.fromkeys(SOURCES, EPOCH)
    resumed = not rerun_last and run in list_versions(spark, started)
    if run not in list_versions(spark, started):
        reach = _landed_until(feeds, cutoff, before)
        write_version(spark.createDataFrame([tuple(reach[n] for n in SOURCES)], ", ".join(f"{n} timestamp" for n in SOURCES)), started, run)
    reach = read_version(spark, started, run).first().asDict()
    deltas = {
        "market": market_delta(feeds, before["market"], reach["market"], preset),
        "books": books_delta(feeds, before["books"], reach["books"], preset),
        "model_b": model_b_delta(feeds, before["model_b"], reach["model_b"], preset),
    }
    state = {}
    for name in STATE_TABLES:
        path = os.path.join(root, name)
        write_version(merge_state(name, _prior(spark, path, run), deltas[name]), path, run)
        state[name] = read_version(spark, path, run)
    out = report_from_state(feeds, state, preset)
    write_version(report.sort_report(out, report.KEYS), os.path.join(root, "report"), run)
    write_version(read_version(spark, started, run), finished, run)
    if resumed:
        return refresh_report(spark, folder, root, cutoff, preset)
    return current_report(spark, root)


def current_report(spark: SparkSession, root: str) -> DataFrame:
    versions = list_versions(spark, os.path.join(root, "report"))
    df = read_version(spark, os.path.join(root, "report"), versions[-1])
    return report.sort_report(df, report.KEYS)


def incremental_report_refresh_job(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Refreshes the report over ``runs`` growing landing prefixes, repeats the last run,
    and returns the report table, which then equals the report over everything landed."""
    ensure_utc(spark)
    root = scratch_path(spark, "report_refresh")
    feeds = Feeds(spark, folder)
    bounds = feeds.market_docs.agg(F.min("landed_at"), F.max("landed_at")).first()
    lo, hi = bounds[0], bounds[1]
    if lo is not None and runs > 1:
        step = (hi - lo) / runs
        for k in range(1, runs):
            refresh_report(spark, folder, root, lo + step * k)
    refresh_report(spark, folder, root)
    return refresh_report(spark, folder, root, rerun_last=True)
