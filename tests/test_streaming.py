"""Streams and incremental jobs: restarts and replays converge to the batch result."""

import os
import tempfile

import pyarrow.parquet as pq

from oddsmith.plans import market, report
from oddsmith.sources.sinks import list_versions
from oddsmith.sources.tables import Feeds
from oddsmith.streaming import market as mstream
from oddsmith.streaming import refresh


def fresh_dir():
    return tempfile.mkdtemp(prefix="oddsmith-test-", dir="/tmp")


def split_table(src: str, dst_dir: str, name: str, parts: int) -> list[str]:
    """Writes the rows of one landed table as ``parts`` files, in landing order."""
    table = pq.read_table(src).sort_by("landed_at")
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(dst_dir, f"{name}-{i:03d}.parquet")
        paths.append(p)
        pq.write_table(table.slice(i * step, step), p)
    return paths


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_market_stream_restarts_from_checkpoint(spark, sf001):
    stage = fresh_dir()
    landing = fresh_dir()
    parts = split_table(os.path.join(sf001, "market_docs.parquet"), stage, "market_docs", 3)
    root = fresh_dir()
    for p in parts:
        os.link(p, os.path.join(landing, os.path.basename(p)))
        out = mstream.run_market_latest_stream(spark, landing, root)
    # A rerun with nothing new changes nothing.
    out = mstream.run_market_latest_stream(spark, landing, root)
    expected = market.market_prices(Feeds(spark, sf001).market_docs)
    assert rows(out.select(*expected.columns)) == rows(expected)


def test_snapshot_stream_emits_each_document_once(spark, sf001):
    landing = fresh_dir()
    parts = split_table(os.path.join(sf001, "market_docs.parquet"), fresh_dir(), "market_docs", 2)
    root = fresh_dir()
    os.link(parts[0], os.path.join(landing, os.path.basename(parts[0])))
    mstream.run_snapshot_dedup_stream(spark, landing, root)
    os.link(parts[1], os.path.join(landing, os.path.basename(parts[1])))
    out = mstream.run_snapshot_dedup_stream(spark, landing, root)
    docs = Feeds(spark, sf001).market_docs
    assert out.count() == docs.select("snapshot_id").distinct().count()
    assert out.select("snapshot_id").distinct().count() == out.count()


def test_upsert_resumes_after_stop(spark, sf001):
    target = os.path.join(fresh_dir(), "prices")
    mstream.run_upsert_current_prices(spark, sf001, target, stop_after=3)
    assert list_versions(spark, target) == [0, 1, 2]
    out = mstream.run_upsert_current_prices(spark, sf001, target)
    again = mstream.run_upsert_current_prices(spark, sf001, target)
    expected = market.market_latest_occurrence(Feeds(spark, sf001).market_docs).select(*mstream.CURRENT_PRICE_COLUMNS)
    assert rows(out) == rows(expected) == rows(again)


def test_incremental_refresh_equals_full_report(spark, sf001):
    out = refresh.incremental_report_refresh_job(spark, sf001, runs=3)
    expected = report.comparison_report(report.ReportSources.from_feeds(Feeds(spark, sf001)))
    assert [tuple(r) for r in out.collect()] == [tuple(r) for r in expected.collect()]


def test_landing_jobs_rerun_without_duplicates(spark, sf001):
    from oddsmith import jobs

    for job in (jobs.land_market_history, jobs.land_odds_quotes, jobs.land_polls, jobs.land_model_b_archives):
        target = os.path.join(fresh_dir(), "out")
        first = job(spark, sf001, target=target).count()
        again = job(spark, sf001, target=target).count()
        assert first == again > 0, job.__name__


def test_hourly_stream_appends_final_windows_once(spark, sf001):
    from pyspark.sql import functions as F

    from oddsmith.streaming import odds

    landing = fresh_dir()
    parts = split_table(os.path.join(sf001, "odds_boards.parquet"), fresh_dir(), "odds_boards", 3)
    root = fresh_dir()
    for p in parts:
        os.link(p, os.path.join(landing, os.path.basename(p)))
        current = odds.run_consensus_hourly_stream(spark, landing, root)
    odds.run_consensus_hourly_stream(spark, landing, root)
    final = odds.final_windows(spark, root)
    keys = ["window_start", "contest", "side"]
    assert final.count() == final.select(*keys).distinct().count() > 0
    # Every final window carries the values of the completed stream.
    assert final.join(current, on=list(final.columns), how="left_anti").count() == 0
    seen = spark.read.parquet(os.path.join(sf001, "odds_boards.parquet")).agg(F.max("landed_at")).first()[0]
    due = current.filter(F.col("window_end") + F.expr("INTERVAL 2 HOURS") <= F.lit(seen)).count()
    assert final.count() == due


def test_refresh_resumes_after_an_interrupted_run(spark, sf001):
    from pyspark.sql import functions as F

    from oddsmith.sources.sinks import version_path

    root = fresh_dir()
    docs = Feeds(spark, sf001).market_docs
    lo, hi = docs.agg(F.min("landed_at"), F.max("landed_at")).first()
    refresh.refresh_report(spark, sf001, root, lo + (hi - lo) / 2)
    # A run that stopped while writing: version 1 of one state table holds a file but no
    # commit marker, so it is incomplete.
    partial = version_path(os.path.join(root, "market"), 1)
    os.makedirs(partial)
    pq.write_table(pq.read_table(os.path.join(sf001, "jurisdictions.parquet")), os.path.join(partial, "part-00000.parquet"))
    out = refresh.refresh_report(spark, sf001, root)
    expected = report.comparison_report(report.ReportSources.from_feeds(Feeds(spark, sf001)))
    assert [tuple(r) for r in out.collect()] == [tuple(r) for r in expected.collect()]
    assert list_versions(spark, os.path.join(root, "progress")) == [0, 1]
    assert os.path.exists(os.path.join(partial, "part-00000.parquet"))
