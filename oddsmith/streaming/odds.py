"""Hourly bookmaker consensus and market divergence alerts as event-time streams.

Lateness is a rule on the data, not on processing: a line counts for its hour only if
it landed before the hour's end plus two hours. That filter is applied to every row, so
the result does not depend on how rows are batched. The watermark (event time minus
two hours) only bounds the state: when rows arrive in landing order, no row that passes
the filter is ever behind the watermark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET, ElectionPreset
from oddsmith.functions.numeric import cents, round2
from oddsmith.functions.odds import implied_probability
from oddsmith.operators.aggregates import consensus_from_cents
from oddsmith.operators.reshape import unpivot_quotes
from oddsmith.plans import books, market
from oddsmith.session import ensure_utc, scratch_path
from oddsmith.sources.sinks import append_once, list_versions, path_exists, read_all_versions, read_days, read_version, upsert_days, write_version
from oddsmith.sources.tables import Feeds
from oddsmith.streaming.common import paths, read_result, read_table_stream, run_available_now

LATENESS = "2 hours"
OPEN_FOR = "3 hours"
"""How long after its event a row may still count: a whole window and the allowance."""
WINDOW = "1 hour"


def _hour_start(ts: str):
    return F.date_trunc("hour", F.col(ts))


def counted(rows: DataFrame, event: str) -> DataFrame:
    """Rows that landed before their hour's end plus the allowance, with the hour start."""
    start = _hour_start(event)
    ok = F.col("landed_at") < start + F.expr(f"INTERVAL {WINDOW}") + F.expr(f"INTERVAL {LATENESS}")
    return rows.withColumn("window_start", start).filter(ok)


def book_quotes_stream(boards: DataFrame, preset: ElectionPreset = DEFAULT_PRESET, dedupe: bool = True) -> DataFrame:
    """Counted board lines as quote cells: (window_start, scraped_at, landed_at, contest, side,
    scrape_id, idx, state, book, cents). With ``dedupe`` the repeated lines are dropped here
    (under a watermark on scraped_at); otherwise the caller de-duplicates the cells."""
    bks = books.book_columns(boards)
    lines = boards
    if dedupe:
        lines = boards.withWatermark("scraped_at", OPEN_FOR).dropDuplicates(["scrape_id", "idx", "state", "scraped_at"])
    lines = counted(books.board_lines(lines, preset), "scraped_at")
    keys = ["window_start", "scraped_at", "landed_at", "contest", "side", "scrape_id", "idx", "state"]
    long = unpivot_quotes(lines, keys, bks, drop_nulls=False)
    return long.withColumn("cents", cents(implied_probability("quote")))


def hourly_consensus(quotes: DataFrame) -> DataFrame:
    """Per hour window (an event-time window, so finished windows leave the state), contest and side."""
    agg = quotes.groupBy(F.window("scraped_at", WINDOW).alias("w"), "contest", "side").agg(
        F.size(F.collect_set("scrape_id")).cast("bigint").alias("n_scrapes"),
        F.count("cents").alias("n_quotes"),
        F.sum("cents").alias("cents"),
        F.max("landed_at").alias("max_landed"),
    )
    return agg


def _consensus_rows(batch: DataFrame) -> DataFrame:
    return batch.select(
        F.col("w.start").alias("window_start"),
        "contest",
        "side",
        F.col("w.end").alias("window_end"),
        "n_scrapes",
        "n_quotes",
        consensus_from_cents("cents", "n_quotes").alias("book_prob"),
    )


def run_consensus_hourly_stream(spark: SparkSession, folder: str, root: str, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Hourly consensus kept current per window, plus an append-only table of final windows.

    ``output`` holds every window by day, and only days with new lines are written again. A window is final once
    the newest landing seen is at least its end plus the allowance: no later-landing line
    can count for it. Final windows are appended to ``final`` exactly once; a replayed
    batch finds them there already.
    """
    ensure_utc(spark)
    output, checkpoint = paths(root)
    final = os.path.join(root, "final")
    progress = os.path.join(root, "landing_progress")
    keys = ["window_start", "contest", "side"]
    quotes = book_quotes_stream(read_table_stream(spark, folder, "odds_boards"), preset)
    state = hourly_consensus(quotes)

    def run(batch: DataFrame, batch_id: int) -> None:
        upsert_days(_consensus_rows(batch), output, keys, "window_start", int(batch_id))
        seen_now = batch.agg(F.max("max_landed")).first()[0]
        prior = [v for v in list_versions(spark, progress) if v < batch_id]
        seen_before = read_version(spark, progress, prior[-1]).first()[0] if prior else None
        seen = max([t for t in (seen_now, seen_before) if t is not None], default=None)
        write_version(spark.createDataFrame([(seen,)], "seen timestamp"), progress, int(batch_id))
        if seen is None:
            return
        current = read_days(spark, output, int(batch_id))
        if current is None:
            return
        done = current.filter(F.col("window_end") + F.expr(f"INTERVAL {LATENESS}") <= F.lit(seen))
        if path_exists(spark, final):
            emitted = spark.read.parquet(final).select(*keys)
            done = done.join(emitted, on=keys, how="left_anti")
        done.write.mode("append").parquet(final)

    writer = state.writeStream.outputMode("update").foreachBatch(run)
    run_available_now(writer, checkpoint)
    return read_result(spark, output, by_day=True)


def final_windows(spark: SparkSession, root: str) -> DataFrame:
    """The append-only table of final hourly windows written by the stream under ``root``."""
    return spark.read.parquet(os.path.join(root, "final"))


def consensus_hourly_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_consensus_hourly_stream(spark, folder, scratch_path(spark, "consensus_hourly_stream"))


# --- Divergence alerts ----------------------------------------------------------------------


def hourly_gaps(docs: DataFrame, boards: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Book consensus less market Yes price per hour, contest and side, of tables or streams.

    Both feeds become one series of events (fetched_at or scraped_at), each under its own
    watermark; repeated board lines are dropped before the unpivot (repeated documents cannot
    change a maximum). One aggregation by hour carries the market's newest price and the books'
    cents, so finished hours leave a stream's state.
    """
    docs = docs.withWatermark("fetched_at", OPEN_FOR)
    rows = market.with_contest_side(market.keep_contest_markets(market.contract_rows(docs), preset), preset)
    rows = counted(rows, "fetched_at")
    m = rows.select(
        F.col("fetched_at").alias("event_time"),
        "contest",
        "side",
        F.struct("fetched_at", "snapshot_id", "contract_id", F.coalesce("buy_yes", F.lit(0.0)).alias("yes")).alias("mk"),
        F.lit(None).cast("long").alias("cents"),
    )
    b = book_quotes_stream(boards, preset).select(
        F.col("scraped_at").alias("event_time"),
        "contest",
        "side",
        F.lit(None).cast(m.schema["mk"].dataType).alias("mk"),
        "cents",
    )
    hours = m.unionByName(b).groupBy(F.window("event_time", WINDOW).alias("w"), "contest", "side").agg(
        F.max("mk").alias("mk"), F.sum("cents").alias("cents"), F.count("cents").alias("n_quotes")
    )
    both = hours.withColumn("book_prob", consensus_from_cents("cents", "n_quotes"))
    both = both.select(F.col("w.start").alias("window_start"), "contest", "side", F.col("mk.yes").alias("market_yes"), "book_prob")
    return both.withColumn("gap", round2(F.col("book_prob") - F.col("market_yes")))


def run_divergence_alerts_stream(
    spark: SparkSession, folder: str, root: str, preset: ElectionPreset = DEFAULT_PRESET, threshold: float = 0.10, ended: bool = False
) -> DataFrame:
    """Appends an alert for each hour, contest and side where book consensus and market Yes
    differ by ``threshold``, and returns the log of all alerts.

    An alert is written once, when its hour is final: no row that still counts can land later.
    With ``ended`` both feeds are over, and the hours that were still open are judged as well.
    """
    ensure_utc(spark)
    log, checkpoint = paths(root)
    keys = ["window_start", "contest", "side"]

    def alerts(gaps: DataFrame) -> DataFrame:
        return gaps.filter(F.abs("gap") >= threshold - 1e-9)

    docs, boards = (read_table_stream(spark, folder, name) for name in ("market_docs", "odds_boards"))
    writer = alerts(hourly_gaps(docs, boards, preset)).writeStream.outputMode("append")
    run_available_now(writer.foreachBatch(lambda batch, batch_id: append_once(batch, log, keys, int(batch_id))), checkpoint)
    if ended:
        feeds = Feeds(spark, folder)
        newest = [df.agg(F.max(event)).first()[0] for df, event in ((feeds.market_docs, "fetched_at"), (feeds.odds_boards, "scraped_at"))]
        if None not in newest:
            # The stream has decided every hour that ended before its watermark.
            open_since = F.date_trunc("hour", F.lit(min(newest)) - F.expr(f"INTERVAL {OPEN_FOR}"))
            late = hourly_gaps(feeds.market_docs.filter(F.col("fetched_at") >= open_since), feeds.odds_boards.filter(F.col("scraped_at") >= open_since), preset)
            append_once(alerts(late), log, keys, (list_versions(spark, log) or [-1])[-1] + 1)
    return read_all_versions(spark, log)


def divergence_alerts_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_divergence_alerts_stream(spark, folder, scratch_path(spark, "divergence_alerts_stream"), ended=True)


# --- What the queries return, as DuckDB statements over the same tables -------------------

_HOURLY_QUOTES_SQL = books.BOARD_QUOTES_SQL.replace(
    "SELECT * FROM odds_boards WHERE", "SELECT DISTINCT * FROM odds_boards WHERE"
) + r"""
, counted AS (
  SELECT *, date_trunc('hour', scraped_at) AS window_start FROM quotes
  WHERE landed_at < date_trunc('hour', scraped_at) + INTERVAL 3 HOUR
), hourly AS (
  SELECT window_start, contest, side, window_start + INTERVAL 1 HOUR AS window_end,
         count(DISTINCT scrape_id) AS n_scrapes, count(prob) AS n_quotes,
         sum(CAST(round_even(prob * 100, 0) AS BIGINT)) AS cents
  FROM counted GROUP BY window_start, contest, side
)
"""

CONSENSUS_HOURLY_STREAM_SQL = _HOURLY_QUOTES_SQL + r"""
SELECT window_start, contest, side, window_end, n_scrapes, n_quotes,
       CASE WHEN n_quotes > 0 THEN round_even(cents / n_quotes, 0) / 100 + 0.0 END AS book_prob
FROM hourly
"""

DIVERGENCE_ALERTS_STREAM_SQL = _HOURLY_QUOTES_SQL + r"""
, mk AS (
  SELECT date_trunc('hour', fetched_at) AS window_start, contest, side,
         arg_max(coalesce(buy_yes, 0.0), (fetched_at, snapshot_id, contract_id)) AS market_yes
  FROM (""" + market.MARKET_OCCURRENCES_SQL.replace("SELECT DISTINCT * FROM flat", "SELECT * FROM flat") + r"""
        SELECT * FROM pres) p
  WHERE landed_at < date_trunc('hour', fetched_at) + INTERVAL 3 HOUR
  GROUP BY 1, 2, 3
), j AS (
  SELECT h.window_start, h.contest, h.side, mk.market_yes,
         round_even(h.cents / h.n_quotes, 0) / 100 + 0.0 AS book_prob
  FROM hourly h JOIN mk ON h.window_start = mk.window_start AND h.contest = mk.contest AND h.side = mk.side
  WHERE h.n_quotes > 0
)
SELECT window_start, contest, side, market_yes, book_prob,
       round_even((book_prob - market_yes) * 100, 0) / 100 + 0.0 AS gap
FROM j WHERE abs(round_even((book_prob - market_yes) * 100, 0) / 100) >= 0.10 - 1e-9
"""
