"""Jobs whose input arrives in steps, as folders of part files, or damaged."""

import datetime as dt
import io
import os
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddsmith import jobs
from oddsmith.plans import books, learning
from oddsmith.sources import archives
from oddsmith.sources.tables import read_table
from oddsmith.streaming import market as market_stream
from oddsmith.streaming import odds as odds_stream
from oddsmith.streaming import refresh


def rows(df):
    return sorted(map(repr, df.collect()))


def test_upsert_goes_on_within_a_merged_month(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "market_docs")
    part, whole, target = str(tmp_path / "part"), str(tmp_path / "whole"), str(tmp_path / "prices")
    docs.where("landed_at < '2028-10-10'").write.parquet(f"{part}/market_docs.parquet")
    docs.write.parquet(f"{whole}/market_docs.parquet")
    market_stream.run_upsert_current_prices(spark, part, target, unit="month")
    got = market_stream.run_upsert_current_prices(spark, whole, target, unit="month")
    assert rows(got) == rows(market_stream.upsert_current_prices_job(spark, sf001))


def test_stream_reads_a_folder_of_part_files(spark, sf001, tmp_path):
    read_table(spark, sf001, "market_docs").repartition(3).write.parquet(str(tmp_path / "market_docs.parquet"))
    assert rows(market_stream.market_latest_stream_job(spark, str(tmp_path))) == rows(market_stream.market_latest_stream_job(spark, sf001))


def test_damaged_archive_is_unreadable():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("m.csv", "a,b\n" + "1,2\n" * 500)
    content = bytearray(packed.getvalue())
    content[40:60] = b"\xff" * 20  # deliberately corrupted for this test
    assert archives._read_member(bytes(content), "m.csv") == ("unreadable", [])


@pytest.mark.parametrize("price", [1.0, 0.7, 0.4])
def test_equal_prices_are_fair_at_one_half(spark, price):
    p = F.lit(price)
    z = books.shin_z(p, p)
    assert spark.range(1).select(books.shin_fair(p, p + p, z)).first()[0] == pytest.approx(0.5)


def test_house_effects_do_not_depend_on_batches(spark):
    rng = np.random.default_rng(3)
    day = dt.date(2028, 6, 5)
    polls = [(f"c{rng.integers(4)}", f"p{rng.integers(30):02}", day + dt.timedelta(int(rng.integers(20))), float(rng.normal())) for _ in range(900)]
    margins = spark.createDataFrame(polls, "contest string, pollster string, end_date date, margin double")
    usual = [r.house_effect for r in learning.pollster_house_effect(margins).orderBy("pollster").collect()]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        small = [r.house_effect for r in learning.pollster_house_effect(margins).orderBy("pollster").collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    names = sorted({p for _, p, _, _ in polls})
    cells = sorted({(c, (d - dt.date(2028, 6, 1)).days // 7) for c, _, d, _ in polls})
    design = np.zeros((len(polls), len(cells) + len(names)))
    for i, (c, p, d, _) in enumerate(polls):
        design[i, cells.index((c, (d - dt.date(2028, 6, 1)).days // 7))] = design[i, len(cells) + names.index(p)] = 1
    penalty = np.diag([0.0] * len(cells) + [10.0] * len(names))
    dense = np.linalg.lstsq(design.T @ design + penalty, design.T @ np.array([m for *_, m in polls]), rcond=None)[0][len(cells) :]
    assert np.allclose(usual, dense, atol=1e-6) and np.allclose(small, dense, atol=1e-6)


def test_refresh_with_feeds_of_different_speed(spark, sf001, tmp_path):
    part = tmp_path / "part"
    os.makedirs(part)
    for name in ("jurisdictions", "polls", "poll_averages", "forecast_toplines", "forecast_archives", "results"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), part / f"{name}.parquet")
    for name in ("market_docs", "odds_boards"):
        read_table(spark, sf001, name).where("landed_at < '2028-08-15'").write.parquet(str(part / f"{name}.parquet"))
    root = str(tmp_path / "root")
    refresh.refresh_report(spark, str(part), root)
    assert rows(refresh.refresh_report(spark, sf001, root)) == rows(jobs.comparison_report(spark, sf001))


def test_alerts_are_appended_once_when_their_hour_is_final(spark, sf001, tmp_path):
    """Feeds that land in three parts, with a restart in between and one at the end."""
    landing, root = tmp_path / "landing", str(tmp_path / "stream")
    log, cuts = [], ["2028-07-20", "2028-09-15", "2029-01-01"]
    for part, (after, until) in enumerate(zip(["2028-01-01", *cuts], cuts)):
        for name in ("market_docs", "odds_boards"):
            read_table(spark, sf001, name).where(f"landed_at > '{after}' AND landed_at <= '{until}'").coalesce(1).write.parquet(str(landing / f"{name}-{part}.parquet"))
        log.append(rows(odds_stream.run_divergence_alerts_stream(spark, str(landing), root, threshold=0.01)))
    assert 0 < len(log[0]) < len(log[1]) < len(log[2]) and set(log[0]) < set(log[1]) < set(log[2])
    assert rows(odds_stream.run_divergence_alerts_stream(spark, str(landing), root, threshold=0.01)) == log[2]
    whole = odds_stream.run_divergence_alerts_stream(spark, sf001, str(tmp_path / "whole"), threshold=0.01, ended=True)
    assert set(log[2]) <= set(rows(whole)) and whole.count() == whole.select("window_start", "contest", "side").distinct().count()
