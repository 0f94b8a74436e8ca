"""Poll intake as a stateful stream: newly published questions per contest and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.dates import poll_created_at
from oddsmith.plans.polls import with_contest
from oddsmith.session import ensure_utc, scratch_path
from oddsmith.sources.tables import read_table
from oddsmith.streaming.common import paths, read_result, read_table_stream, run_available_now, upsert_sink


def run_poll_intake_stream(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Counts per (contest, publication day), updated as poll rows arrive.

    Repeated rows are copies with the same (question_id, candidate_id), so the dedup
    state holds only those two ids. No row is dropped for lateness. The jurisdictions
    dimension is a static table joined to the stream.
    """
    ensure_utc(spark)
    output, checkpoint = paths(root)
    rows = read_table_stream(spark, folder, "polls").withColumn("created", poll_created_at("created_at")).filter(F.col("created").isNotNull())
    rows = rows.dropDuplicates(["question_id", "candidate_id"])
    rows = with_contest(rows, read_table(spark, folder, "jurisdictions"))
    state = rows.groupBy("contest", F.to_date("created").alias("created_date")).agg(
        F.size(F.collect_set("question_id")).cast("bigint").alias("n_questions"),
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("pollster")).cast("bigint").alias("n_pollsters"),
    )
    writer = state.writeStream.outputMode("update").foreachBatch(upsert_sink(output, ["contest", "created_date"], time="created_date"))
    run_available_now(writer, checkpoint)
    return read_result(spark, output, by_day=True)


def poll_intake_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_poll_intake_stream(spark, folder, scratch_path(spark, "poll_intake_stream"))


# --- What the queries return, as DuckDB statements over the same tables -------------------

POLL_INTAKE_STREAM_SQL = r"""
WITH st AS (SELECT name, min(code) AS code FROM jurisdictions WHERE kind = 'state' GROUP BY name),
d AS (SELECT DISTINCT * FROM polls WHERE try_strptime(created_at, '%m/%d/%y %H:%M') IS NOT NULL),
pc AS (
  SELECT d.*,
    CASE WHEN st.code IS NOT NULL THEN st.code || '-0' || regexp_extract(d.state, '^(.+) CD-([0-9])\z', 2)
         ELSE d.state END AS contest,
    CAST(try_strptime(created_at, '%m/%d/%y %H:%M') AS DATE) AS created_date
  FROM d LEFT JOIN st
    ON regexp_matches(d.state, '^(.+) CD-([0-9])\z') AND st.name = regexp_extract(d.state, '^(.+) CD-([0-9])\z', 1)
)
SELECT contest, created_date, count(DISTINCT question_id) AS n_questions, count(*) AS n_rows,
       count(DISTINCT pollster) AS n_pollsters
FROM pc GROUP BY contest, created_date
"""
