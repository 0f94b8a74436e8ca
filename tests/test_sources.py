"""File readers: landed JSON, CSV bound by name, odds boards and zip archives, each written
to a fresh folder and read back. All contents are made up for the test."""

import io
import json
import os
import tempfile
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from oddsmith import jobs
from oddsmith.config import DEFAULT_PRESET as P
from oddsmith.plans import books, market
from oddsmith.sources import archives, readers, schemas
from oddsmith.sources.archives import typed_lines, unpack_archives
from oddsmith.sources.tables import RawFeeds

MEMBER = P.model_b_member


def fresh_dir():
    return tempfile.mkdtemp(prefix="oddsmith-test-", dir="/tmp")


def test_market_json_round_trip(spark):
    d = fresh_dir()
    doc = {"markets": [{"id": 7, "name": "Which party will win Ohio in the 2028 presidential election?", "contracts": [
        {"id": 70, "name": "Harbor", "bestBuyYesCost": 0.41, "bestBuyNoCost": None, "bestSellYesCost": 0.39, "bestSellNoCost": 0.57}]}]}
    with open(os.path.join(d, "page-1.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    docs = readers.read_market_snapshots(spark, d)
    rows = market.market_prices(docs, P).collect()
    assert [(r.contest, r.side, r.market_yes, r.best_buy_no) for r in rows] == [("Ohio", "Marlow", 0.41, 0.0)]


def test_files_may_hold_many_pages(spark):
    """Pages made up for the test: ids and times come from each line, to the microsecond."""
    d = fresh_dir()
    with open(os.path.join(d, "pages.json"), "w") as fh:
        for k in (1, 2):
            fh.write(json.dumps({"snapshot_id": k, "fetched_at": f"2028-06-01T09:02:14.00000{k}Z", "landed_at": "2028-06-01T09:03:00Z", "markets": [{"id": 7, "name": "x\ny", "contracts": []}]}) + "\n")
    docs = readers.read_market_snapshots(spark, d, multi_line=False)
    found = docs.select("snapshot_id", F.unix_micros("fetched_at") % 1000, "markets.name").orderBy("snapshot_id").collect()
    assert [tuple(r) for r in found] == [(1, 1, ["x\ny"]), (2, 2, ["x\ny"])]


def test_payload_column_parses(spark):
    df = spark.createDataFrame([('{"markets": [{"id": 1, "name": "x", "contracts": []}]}',)], "payload string")
    out = readers.parse_market_payload(df)
    assert out.schema["markets"].dataType == schemas.MARKET_PAYLOAD["markets"].dataType


def test_csv_binds_columns_by_name(spark):
    d = fresh_dir()
    with open(os.path.join(d, "avg.csv"), "w") as fh:
        fh.write("pct_estimate,state,candidate_name,modeldate,extra\n48.5,Ohio,Tobias Quill,11/3/2028,z\nnot-a-number,Ohio,Tobias Quill,11/2/2028,z\n")
    df = readers.read_feed_csv(spark, d, schemas.POLL_AVERAGE_COLUMNS)
    assert df.columns == [c for c, _ in schemas.POLL_AVERAGE_COLUMNS]
    rows = df.orderBy("modeldate").collect()
    assert rows[1].pct_estimate == 48.5 and rows[0].pct_estimate is None and rows[0].cycle is None


def test_odds_board_with_separator_lines(spark):
    d = fresh_dir()
    with open(os.path.join(d, "board.csv"), "w") as fh:
        fh.write(',answer,kestrel,ravenbook,spacer,state\n0,Harbors,8/11, 4/6 ,,North-Velmora\n1,"\n\n",,,,\n2,Summits,EVS,1,,North-Velmora\n')
    board = readers.read_odds_board(spark, d)
    assert board.count() == 3
    out = {(r.contest, r.side): (r.n_quotes, r.book_prob) for r in books.bookmaker_consensus(board, P).collect()}
    assert out == {("North Velmora", "Marlow"): (2, 0.59), ("North Velmora", "Quill"): (1, 0.5)}


def make_zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


CSV = "state,date,projected_win_prob,dem_average_low,dem_average_mean,dem_average_high,projected_vote_low,projected_vote_mean,projected_vote_high\n" \
      "OHIO,2028-11-01,0.25,40,44,48,0.4,0.44,0.48\nMAIN,2028-11-01,,40,44,48,0.4,0.44,0.48\n"


def test_zip_archives_from_files(spark):
    d = fresh_dir()
    good = make_zip({MEMBER: CSV, "output/site_data/README.txt": "x"})
    with open(os.path.join(d, "good.zip"), "wb") as fh:
        fh.write(good)
    with open(os.path.join(d, "truncated.zip"), "wb") as fh:
        fh.write(good[: len(good) // 2])
    with open(os.path.join(d, "single_slash.zip"), "wb") as fh:
        fh.write(make_zip({"output/site_data/state_averages_and_predictions_topline.csv": CSV}))
    out = readers.read_zipped_csv(spark, d, MEMBER)
    status = sorted(r.status for r in out.select("path", "status").distinct().collect())
    assert status == ["missing_member", "ok", "unreadable"]
    lines = typed_lines(out).collect()
    assert sorted((r.code, r.projected_win_prob) for r in lines) == [("MAIN", None), ("OHIO", 0.25)]


def test_archive_table_column(spark):
    rows = [(1, None, "a.zip", bytearray(make_zip({MEMBER: CSV}))), (2, None, "b.zip", bytearray(b"not a zip"))]
    df = spark.createDataFrame(rows, "archive_id long, published_at timestamp, path string, content binary")
    out = unpack_archives(df, MEMBER)
    assert out.filter(F.col("status") == "ok").count() == 2
    assert out.filter(F.col("status") == "unreadable").count() == 1


def test_write_report_round_trip(spark):
    from oddsmith.sources.sinks import write_report

    d = os.path.join(fresh_dir(), "report")
    df = spark.createDataFrame([("Ohio", "Marlow", 0.41), ("Ohio", "Quill", None)], "contest string, side string, book_prob double")
    write_report(df, d, fmt="csv")
    back = spark.read.option("header", "true").csv(d)
    assert sorted((r.contest, r.side) for r in back.collect()) == [("Ohio", "Marlow"), ("Ohio", "Quill")]


def test_csv_feed_round_trip_gives_same_averages(spark, sf001):
    from oddsmith.plans import polls
    from oddsmith.sources.tables import Feeds

    feeds = Feeds(spark, sf001)
    d = os.path.join(fresh_dir(), "averages")
    # Columns written in a different order than the declared schema: binding is by name.
    cols = [c for c, _ in schemas.POLL_AVERAGE_COLUMNS][::-1]
    feeds.poll_averages.select(*cols).write.option("header", "true").csv(d)
    from_csv = readers.read_feed_csv(spark, d, schemas.POLL_AVERAGE_COLUMNS)
    a = polls.polls_with_averages(feeds.polls, from_csv, feeds.jurisdictions, P).collect()
    b = polls.polls_with_averages(feeds.polls, feeds.poll_averages, feeds.jurisdictions, P).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_many_archives_leave_in_bounded_batches():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(MEMBER, ",".join(schemas.MODEL_B_COLUMNS) + "\n" + "OH,2028-10-01,0.4,1,2,3,4,5,6\n" * 3000)
    rows = {"archive_id": list(range(10)), "published_at": [None] * 10, "path": ["a.zip"] * 10, "content": [buffer.getvalue()] * 10}
    found = list(archives._unpack_batches(MEMBER)(iter([pa.RecordBatch.from_pydict(rows)])))
    assert sum(b.num_rows for b in found) == 30_000 and max(b.num_rows for b in found) <= archives.LINES
    assert pa.Table.from_batches(found)["archive_id"].to_pylist() == [i for i in range(10) for _ in range(3000)]


def test_landing_jobs_take_raw_files(spark):
    """Small feeds written as raw files land as the same rows as from Parquet tables."""
    raw, tables = fresh_dir(), fresh_dir()
    spark.createDataFrame([("OH", "Ohio", "state", None, 17)], "code string, name string, kind string, parent_code string, seats int").write.parquet(f"{raw}/jurisdictions.parquet")
    files = {
        "market_docs/page.json": '{"markets": [{"id": 7, "name": "m", "contracts": [{"id": 70, "name": "Harbor", "bestBuyYesCost": 0.41}]}]}',
        "odds_boards/board.csv": ',answer,kestrel,ravenbook,state\n0,Harbors,8/11, 4/6 ,Ohio\n1,"\n\n",,,\n',
        "polls/polls.csv": "pct,question_id,state,pollster,answer,candidate_id,end_date,notes\n48.5,1,Ohio CD-3,A,Quill,5,10/3/28,\"two\nlines\"\n101,2,Ohio,A,Quill,5,10/3/28,\n",
    }
    for name, content in files.items():
        os.makedirs(os.path.dirname(os.path.join(raw, name)), exist_ok=True)
        with open(os.path.join(raw, name), "w") as fh:
            fh.write(content)
    os.makedirs(os.path.join(raw, "forecast_archives"))
    with zipfile.ZipFile(os.path.join(raw, "forecast_archives", "b.zip"), "w") as archive:
        archive.writestr(MEMBER, ",".join(schemas.MODEL_B_COLUMNS) + "\nOH,2028-10-01,0.4,1,2,3,4,5,6\n")
    feeds = RawFeeds(spark, raw)
    for name in ("jurisdictions", "market_docs", "odds_boards", "polls", "forecast_archives"):
        getattr(feeds, name).write.parquet(f"{tables}/{name}.parquet")
    for job, rows in ((jobs.land_market_history, 1), (jobs.land_odds_quotes, 2), (jobs.land_polls, 1), (jobs.land_model_b_archives, 1)):
        landed = job(spark, raw, raw=True).collect()
        assert len(landed) == rows and landed == job(spark, tables).collect(), job.__name__


def test_each_csv_file_has_its_own_header(spark):
    """Two boards and two poll files whose columns stand in different orders."""
    d = fresh_dir()
    files = {
        "boards/scrape_id=7/scraped_at=2028-06-01 09%3A02%3A14.324127/landed_at=2028-06-01 10%3A00%3A00/a.csv": ',answer,kestrel,brightstake,state\n4,Harbors,8/11,,Ohio\n5,"\n\n",,"",\n',
        "boards/scrape_id=8/scraped_at=2028-06-02 09%3A02%3A14.5/landed_at=2028-06-02 10%3A00%3A00/b.csv": 'state,brightstake,,answer,ravenbook,kestrel\nTexas," 1,5 ",6,Summits,2/1,3/1\n',
        "polls/1.csv": 'question_id,state,pct,pollster\n1,Ohio,48.125,"A ""B"""\n',
        "polls/2.csv": "state,pollster,question_id,pct,extra\nTexas,C,2,51,x\n",
    }
    for name, content in files.items():
        os.makedirs(os.path.dirname(os.path.join(d, name)), exist_ok=True)
        with open(os.path.join(d, name), "w") as fh:
            fh.write(content)
    board = {r.idx: r for r in readers.read_odds_board(spark, f"{d}/boards").collect()}
    assert [(r.scrape_id, r.answer, r.state, r.kestrel, r.brightstake, r.ravenbook) for _, r in sorted(board.items())] == [
        (7, "Harbors", "Ohio", "8/11", None, None),
        (7, "\n\n", None, None, "", None),
        (8, "Summits", "Texas", "3/1", " 1,5 ", "2/1"),
    ]
    assert str(board[4].scraped_at) == "2028-06-01 09:02:14.324127" and str(board[6].landed_at) == "2028-06-02 10:00:00"
    polls = readers.read_feed_csv(spark, f"{d}/polls", schemas.POLL_COLUMNS).orderBy("question_id").collect()
    assert [(r.question_id, r.state, r.pct, r.pollster) for r in polls] == [(1, "Ohio", 48.125, 'A "B"'), (2, "Texas", 51.0, "C")]


def test_tables_kept_by_day_rewrite_only_touched_days(spark):
    from oddsmith.sources.sinks import read_days, upsert_days

    target = os.path.join(fresh_dir(), "counts")
    schema = "contest string, day date, n int"
    batches = [
        [("Ohio", "2028-06-01", 1), (None, "2028-06-01", 2), ("Ohio", "2028-06-02", 3), ("Ohio", None, 4)],
        [],
        [(None, "2028-06-01", 20), ("Texas", "2028-06-03", 5)],
    ]
    for version, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "contest string, day string, n int").withColumn("day", F.col("day").cast("date"))
        for _ in range(2):  # a replayed batch changes nothing
            upsert_days(batch, target, ["contest", "day"], "day", version)
    written = [{str(r.day) for r in spark.read.parquet(os.path.join(target, "days", f"version={v:08d}")).collect()} for v in (0, 2)]
    assert written == [{"2028-06-01", "2028-06-02", "None"}, {"2028-06-01", "2028-06-03"}]
    found = {(r.contest, str(r.day), r.n) for r in read_days(spark, target).collect()}
    assert found == {("Ohio", "2028-06-01", 1), (None, "2028-06-01", 20), ("Ohio", "2028-06-02", 3), ("Ohio", "None", 4), ("Texas", "2028-06-03", 5)}
    assert {r.n for r in read_days(spark, target, 1).collect()} == {1, 2, 3, 4}
    assert read_days(spark, target).schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
