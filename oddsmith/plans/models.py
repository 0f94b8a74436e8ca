"""Forecast models: model A toplines (both sides per row) and model B archives (one side)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET, ElectionPreset
from oddsmith.functions.dates import MODEL_A_TIMESTAMP_FORMAT, US_DATE_FORMAT, parse_date, parse_timestamp
from oddsmith.functions.numeric import round2
from oddsmith.operators.reshape import add_complement, unpivot_sides
from oddsmith.operators.windows import latest_by
from oddsmith.sources.archives import typed_lines, unpack_archives
from oddsmith.sources.schemas import MODEL_B_MEASURES

# --- Model A ------------------------------------------------------------------------------

SIDE_MEASURES = {
    "model_a_prob": "winstate_{s}",
    "voteshare": "voteshare_{s}",
    "voteshare_hi": "voteshare_{s}_hi",
    "voteshare_lo": "voteshare_{s}_lo",
    "win_ec_if_win_state": "win_EC_if_win_state_{s}",
    "win_state_if_win_ec": "win_state_if_win_EC_{s}",
}


def model_a_contest(state: str = "state"):
    """District states written 'ABCD-2' get a zero-padded number: 'ABCD-02'."""
    return F.regexp_replace(F.col(state), "-([0-9])\\z", "-0$1")


def typed_toplines(toplines: DataFrame, branch: str) -> DataFrame:
    rows = toplines.filter(F.col("branch") == branch)
    return rows.withColumns(
        {
            "model_date": parse_date("modeldate", [US_DATE_FORMAT]),
            "run_timestamp": parse_timestamp("timestamp", [MODEL_A_TIMESTAMP_FORMAT]),
        }
    )


def _two_rows(runs: DataFrame, keys: list[str]) -> DataFrame:
    groups = {
        f"candidate_{s}": {out: src.format(s=s) for out, src in SIDE_MEASURES.items()} for s in ("inc", "chal")
    }
    return unpivot_sides(runs, keys, groups)


def _run_columns() -> list[str]:
    cols = ["state", "model_date", "run_timestamp", "candidate_inc", "candidate_chal"]
    for s in ("inc", "chal"):
        cols += [src.format(s=s) for src in SIDE_MEASURES.values()]
    return list(dict.fromkeys(cols))


def two_sided_forecast(toplines: DataFrame, preset: ElectionPreset = DEFAULT_PRESET, branch: str | None = None) -> DataFrame:
    """Newest model A run per state on one branch, as one row per side."""
    rows = typed_toplines(toplines, branch or preset.model_a_branch)
    newest = latest_by(
        rows, ["state"], [F.col("model_date"), F.col("run_timestamp"), F.col("winstate_chal")], cols=_run_columns()
    )
    newest = newest.withColumn("contest", model_a_contest())
    long = _two_rows(newest, ["contest", "model_date"])
    return long.select("contest", "side", "model_date", *SIDE_MEASURES.keys())


def model_a_history(toplines: DataFrame, preset: ElectionPreset = DEFAULT_PRESET, branch: str | None = None) -> DataFrame:
    """Daily model A probability per contest and side: the day's latest run per state."""
    rows = typed_toplines(toplines, branch or preset.model_a_branch).filter(F.col("model_date").isNotNull())
    daily = latest_by(rows, ["state", "model_date"], [F.col("run_timestamp"), F.col("winstate_chal")], cols=_run_columns())
    daily = daily.withColumn("contest", model_a_contest())
    long = _two_rows(daily, ["contest", "model_date", "run_timestamp"])
    return long.select("contest", "side", "model_date", "model_a_prob", "voteshare", "voteshare_lo", "voteshare_hi", "run_timestamp")


def model_a_branch_gap(toplines: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    def harbor(branch: str, name: str) -> DataFrame:
        h = model_a_history(toplines, preset, branch).filter(F.col("side") == preset.harbor_side)
        return h.select("contest", "model_date", F.col("model_a_prob").alias(name))

    std = harbor(preset.model_a_branch, "standard_prob")
    polls_only = harbor(preset.model_a_polls_only_branch, "polls_only_prob")
    out = std.join(polls_only, on=["contest", "model_date"], how="inner")
    return out.withColumn("gap", round2(F.col("standard_prob") - F.col("polls_only_prob")))


def voteshare_interval_check(toplines: DataFrame) -> DataFrame:
    """One row per distinct topline row and failed rule: interval, prob_range or bad_date."""
    rows = toplines.distinct()

    def interval_ok(s: str):
        lo, mid, hi = F.col(f"voteshare_{s}_lo"), F.col(f"voteshare_{s}"), F.col(f"voteshare_{s}_hi")
        return F.coalesce((lo <= mid) & (mid <= hi), F.lit(False))

    def in_unit(c: str):
        return F.coalesce(F.col(c).between(0, 1), F.lit(False))

    third = F.col("winstate_3rd")
    fails = [
        ("interval", ~(interval_ok("inc") & interval_ok("chal"))),
        ("prob_range", ~(in_unit("winstate_inc") & in_unit("winstate_chal")) | (third.isNotNull() & ~third.between(0, 1))),
        ("bad_date", parse_date("modeldate", [US_DATE_FORMAT]).isNull()),
    ]
    rules = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in fails]), lambda x: x.isNotNull())
    return rows.select("state", "branch", "modeldate", "timestamp", F.explode(rules).alias("rule"))


def complement_check(toplines: DataFrame, tolerance: float = 0.001) -> DataFrame:
    rows = toplines.filter(F.col("winstate_inc").isNotNull() & F.col("winstate_chal").isNotNull())
    rows = rows.select(
        "state", "branch", "modeldate", "timestamp", (F.col("winstate_inc") + F.col("winstate_chal") + F.coalesce(F.col("winstate_3rd"), F.lit(0.0))).alias("total")
    ).distinct()
    return rows.filter(F.abs(F.col("total") - 1) > tolerance)


# --- Model B ------------------------------------------------------------------------------


def state_codes(jurisdictions: DataFrame) -> DataFrame:
    """State code -> contest name. Codes are unique in the jurisdictions table, so no
    de-duplication (and no shuffle) is needed before the join."""
    return jurisdictions.filter(F.col("kind") == "state").select(F.col("code").alias("__code"), F.col("name").alias("contest"))


def model_b_lines(archives: DataFrame, jurisdictions: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Every data line of every readable archive, typed, with the contest of its state code."""
    lines = typed_lines(unpack_archives(archives, preset.model_b_member))
    return lines.join(state_codes(jurisdictions), F.col("code") == F.col("__code"), "left").drop("__code")


def one_sided_forecast(archives: DataFrame, jurisdictions: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Newest model B line per state code, plus its complement for the other side."""
    lines = typed_lines(unpack_archives(archives, preset.model_b_member))
    newest = latest_by(
        lines,
        ["code"],
        [F.col("date"), F.col("published_at"), F.col("archive_id")],
        cols=["date", "archive_id", "projected_win_prob"],
    )
    newest = newest.join(state_codes(jurisdictions), F.col("code") == F.col("__code"), "left").drop("__code")
    both = add_complement(newest, "projected_win_prob", preset.harbor_side, preset.summit_side, keep=["code", "contest", "date", "archive_id"])
    return both.select("code", "side", "contest", F.col("date").alias("model_date"), F.col("projected_win_prob").alias("model_b_prob"), "archive_id")


def model_b_daily(archives: DataFrame, jurisdictions: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Harbor-side model B probability per (contest, date): per code and date the line of the
    latest archive; null probabilities and unmapped codes dropped."""
    lines = typed_lines(unpack_archives(archives, preset.model_b_member))
    per_day = latest_by(lines, ["code", "date"], [F.col("published_at"), F.col("archive_id")], cols=["projected_win_prob"])
    per_day = per_day.filter(F.col("projected_win_prob").isNotNull())
    mapped = per_day.join(state_codes(jurisdictions), F.col("code") == F.col("__code"), "inner").drop("__code")
    return mapped.select("contest", "code", "date", F.col("projected_win_prob").alias("p"))


def land_model_b_archives(archives: DataFrame, jurisdictions: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> tuple[DataFrame, DataFrame]:
    """Long table of every data line of readable archives, and a quarantine of bad archives.

    Archive copies (same archive_id) are unpacked where they sit and their lines
    deduplicated afterwards, so archive bytes are never shuffled.
    """
    unpacked = unpack_archives(archives, preset.model_b_member)
    lines = typed_lines(unpacked).dropDuplicates(["archive_id", "line_no"])
    lines = lines.join(state_codes(jurisdictions), F.col("code") == F.col("__code"), "left").drop("__code")
    table = lines.select("archive_id", "code", "published_at", "path", "date", *MODEL_B_MEASURES, "contest")
    bad = unpacked.filter(F.col("status") != "ok").select("archive_id", "path", F.col("status").alias("reason")).distinct()
    return table, bad


def unmatched_model_b_codes(lines: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Codes of landed model B lines that are not state codes, with counts and date range."""
    states = jurisdictions.filter(F.col("kind") == "state").select(F.col("code").alias("__code")).distinct()
    unknown = lines.join(states, F.col("code") == F.col("__code"), "left_anti")
    return unknown.groupBy("code").agg(
        F.countDistinct("archive_id").alias("n_archives"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def model_disagreement_daily(toplines: DataFrame, archives: DataFrame, jurisdictions: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    a = model_a_history(toplines, preset).filter(F.col("side") == preset.harbor_side)
    a = a.select("contest", F.col("model_date").alias("day"), "model_a_prob")
    b = model_b_daily(archives, jurisdictions, preset).select("contest", F.col("date").alias("day"), F.col("p").alias("model_b_prob"))
    out = a.join(b, on=["contest", "day"], how="inner")
    return out.withColumn("gap", round2(F.col("model_a_prob") - F.col("model_b_prob")))


# --- What the queries return, as DuckDB statements over the same tables -------------------

MODEL_A_RUNS_SQL = r"""
WITH t AS (
  SELECT *, CAST(try_strptime(modeldate, '%m/%d/%Y') AS DATE) AS md,
         timezone('UTC', try_strptime("timestamp", '%H:%M:%S  %d %b %Y')) AS ts,
         regexp_replace(state, '-([0-9])\z', '-0\1') AS contest
  FROM forecast_toplines
)
"""

TWO_SIDED_FORECAST_SQL = MODEL_A_RUNS_SQL + r"""
, b AS (
  SELECT * FROM t WHERE branch = 'standard'
  QUALIFY row_number() OVER (PARTITION BY state ORDER BY md DESC NULLS LAST, ts DESC NULLS LAST, winstate_chal DESC NULLS LAST) = 1
)
SELECT contest, candidate_inc AS side, md AS model_date, winstate_inc AS model_a_prob, voteshare_inc AS voteshare,
       voteshare_inc_hi AS voteshare_hi, voteshare_inc_lo AS voteshare_lo,
       win_EC_if_win_state_inc AS win_ec_if_win_state, win_state_if_win_EC_inc AS win_state_if_win_ec FROM b
UNION ALL
SELECT contest, candidate_chal, md, winstate_chal, voteshare_chal, voteshare_chal_hi, voteshare_chal_lo,
       win_EC_if_win_state_chal, win_state_if_win_EC_chal FROM b
"""

MODEL_A_HISTORY_SQL = MODEL_A_RUNS_SQL + r"""
, b AS (
  SELECT * FROM t WHERE branch = 'standard' AND md IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY state, md ORDER BY ts DESC NULLS LAST, winstate_chal DESC NULLS LAST) = 1
)
SELECT contest, candidate_inc AS side, md AS model_date, winstate_inc AS model_a_prob, voteshare_inc AS voteshare,
       voteshare_inc_lo AS voteshare_lo, voteshare_inc_hi AS voteshare_hi, ts AS run_timestamp FROM b
UNION ALL
SELECT contest, candidate_chal, md, winstate_chal, voteshare_chal, voteshare_chal_lo, voteshare_chal_hi, ts FROM b
"""

MODEL_A_BRANCH_GAP_SQL = MODEL_A_RUNS_SQL + r"""
, b AS (
  SELECT * FROM t WHERE md IS NOT NULL AND branch IN ('standard', 'polls-only')
  QUALIFY row_number() OVER (PARTITION BY branch, state, md ORDER BY ts DESC NULLS LAST, winstate_chal DESC NULLS LAST) = 1
), h AS (
  SELECT branch, contest, md, CASE WHEN candidate_inc = 'Marlow' THEN winstate_inc ELSE winstate_chal END AS p
  FROM b WHERE candidate_inc = 'Marlow' OR candidate_chal = 'Marlow'
)
SELECT s.contest, s.md AS model_date, s.p AS standard_prob, o.p AS polls_only_prob,
       round_even((s.p - o.p) * 100, 0) / 100 + 0.0 AS gap
FROM h s JOIN h o ON s.contest = o.contest AND s.md = o.md AND s.branch = 'standard' AND o.branch = 'polls-only'
"""

VOTESHARE_INTERVAL_CHECK_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM forecast_toplines),
r AS (
  SELECT state, branch, modeldate, "timestamp", 'interval' AS rule FROM d
  WHERE NOT coalesce(voteshare_inc_lo <= voteshare_inc AND voteshare_inc <= voteshare_inc_hi
                 AND voteshare_chal_lo <= voteshare_chal AND voteshare_chal <= voteshare_chal_hi, false)
  UNION ALL
  SELECT state, branch, modeldate, "timestamp", 'prob_range' FROM d
  WHERE NOT coalesce(winstate_inc BETWEEN 0 AND 1 AND winstate_chal BETWEEN 0 AND 1, false)
     OR (winstate_3rd IS NOT NULL AND NOT (winstate_3rd BETWEEN 0 AND 1))
  UNION ALL
  SELECT state, branch, modeldate, "timestamp", 'bad_date' FROM d WHERE try_strptime(modeldate, '%m/%d/%Y') IS NULL
)
SELECT * FROM r
"""

COMPLEMENT_CHECK_SQL = r"""
SELECT DISTINCT state, branch, modeldate, "timestamp", winstate_inc + winstate_chal + coalesce(winstate_3rd, 0.0) AS total
FROM forecast_toplines
WHERE winstate_inc IS NOT NULL AND winstate_chal IS NOT NULL
  AND abs(winstate_inc + winstate_chal + coalesce(winstate_3rd, 0.0) - 1) > 0.001
"""


# Statements over a view ``model_b_lines`` (archive_id, published_at, path, line_no and the
# topline CSV columns as text) holding every data line of every readable archive member.
# DuckDB cannot open the archives, so tests build that view by unzipping them.

MODEL_B_LINES_SQL = r"""
WITH mbl AS (
  SELECT archive_id, published_at, path, line_no, state AS code,
    CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
    try_cast(nullif(trim(projected_win_prob), '') AS DOUBLE) AS projected_win_prob,
    try_cast(nullif(trim(dem_average_low), '') AS DOUBLE) AS dem_average_low,
    try_cast(nullif(trim(dem_average_mean), '') AS DOUBLE) AS dem_average_mean,
    try_cast(nullif(trim(dem_average_high), '') AS DOUBLE) AS dem_average_high,
    try_cast(nullif(trim(projected_vote_low), '') AS DOUBLE) AS projected_vote_low,
    try_cast(nullif(trim(projected_vote_mean), '') AS DOUBLE) AS projected_vote_mean,
    try_cast(nullif(trim(projected_vote_high), '') AS DOUBLE) AS projected_vote_high
  FROM model_b_lines
), stc AS (SELECT code AS scode, min(name) AS contest FROM jurisdictions WHERE kind = 'state' GROUP BY code)
"""

ONE_SIDED_FORECAST_FROM_LINES_SQL = MODEL_B_LINES_SQL + r"""
, b AS (
  SELECT * FROM mbl
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY date DESC NULLS LAST, published_at DESC, archive_id DESC, projected_win_prob DESC NULLS LAST) = 1
)
SELECT code, 'Marlow' AS side, contest, date AS model_date, projected_win_prob AS model_b_prob, archive_id
FROM b LEFT JOIN stc ON b.code = stc.scode
UNION ALL
SELECT code, 'Quill', contest, date, 1.0 - projected_win_prob, archive_id FROM b LEFT JOIN stc ON b.code = stc.scode
"""

LAND_MODEL_B_ARCHIVES_FROM_LINES_SQL = MODEL_B_LINES_SQL + r"""
, d AS (SELECT DISTINCT * FROM mbl)
SELECT archive_id, code, published_at, path, date, projected_win_prob, dem_average_low, dem_average_mean, dem_average_high,
       projected_vote_low, projected_vote_mean, projected_vote_high, contest
FROM d LEFT JOIN stc ON d.code = stc.scode
"""

UNMATCHED_MODEL_B_CODES_FROM_LINES_SQL = MODEL_B_LINES_SQL + r"""
, d AS (SELECT DISTINCT * FROM mbl)
SELECT code, count(DISTINCT archive_id) AS n_archives, count(*) AS n_lines, min(date) AS first_date, max(date) AS last_date
FROM d WHERE code IS NULL OR code NOT IN (SELECT scode FROM stc) GROUP BY code
"""

MODEL_B_DAILY_FROM_LINES_SQL = MODEL_B_LINES_SQL + r"""
, perday AS (
  SELECT * FROM mbl
  QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY published_at DESC, archive_id DESC, projected_win_prob DESC NULLS LAST) = 1
), mbd AS (
  SELECT stc.contest, perday.code, perday.date, perday.projected_win_prob AS p
  FROM perday JOIN stc ON perday.code = stc.scode WHERE perday.projected_win_prob IS NOT NULL
)
"""
