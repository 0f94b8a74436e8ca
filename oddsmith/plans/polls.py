"""Poll feed: contest keys, latest head-to-head polls, averages and poll quality views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET, ElectionPreset
from oddsmith.functions.dates import US_DATE_FORMAT, parse_date, poll_created_at, poll_date
from oddsmith.functions.numeric import round2
from oddsmith.functions.text import recode, strip_whitespace
from oddsmith.operators.asof import asof_join
from oddsmith.operators.filters import exclude_value, keep_values, require_keys
from oddsmith.operators.setops import distinct_rows
from oddsmith.operators.windows import keep_groups, latest_by

# A district poll names its state and district: '<State> CD-<n>' with one digit.
DISTRICT_STATE = "^(.+) CD-([0-9])\\z"


def state_names(jurisdictions: DataFrame) -> DataFrame:
    """State name -> code, one code per name.

    A dimension table: the planner broadcasts it while its measured size stays under
    ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks at run time) and falls back
    to a shuffle join beyond that.
    """
    states = jurisdictions.filter(F.col("kind") == "state").groupBy("name").agg(F.min("code").alias("__code"))
    return states.withColumnRenamed("name", "__name")


def with_contest(df: DataFrame, jurisdictions: DataFrame, state: str = "state", out: str = "contest") -> DataFrame:
    """Contest key of a poll-style state name.

    '<S> CD-<n>' with S the name of a state becomes '<code of S>-0<n>'; any other text is
    kept exactly, so unmatched districts fall through unchanged.
    """
    s = F.col(state)
    is_district = s.rlike(DISTRICT_STATE)
    base = F.when(is_district, F.regexp_extract(s, DISTRICT_STATE, 1))
    number = F.regexp_extract(s, DISTRICT_STATE, 2)
    tagged = df.withColumns({"__base": base, "__num": F.when(is_district, number)})
    joined = tagged.join(state_names(jurisdictions), F.col("__base") == F.col("__name"), "left")
    contest = F.when(F.col("__code").isNotNull(), F.concat(F.col("__code"), F.lit("-0"), F.col("__num"))).otherwise(s)
    return joined.withColumn(out, contest).drop("__base", "__num", "__name", "__code")


def qualifying_polls(polls: DataFrame, jurisdictions: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Head-to-head rows eligible for the latest-poll pick.

    State present, the excluded panel left out (null pollsters stay), main candidates
    only, and only questions that still have more than one row.
    """
    rows = require_keys(polls, ["state"])
    rows = exclude_value(rows, "pollster", preset.excluded_pollster)
    rows = keep_values(rows, "answer", preset.main_sides)
    rows = with_contest(rows, jurisdictions)
    return keep_groups(rows, "question_id", min_rows=2)


def latest_polls(polls: DataFrame, jurisdictions: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Latest head-to-head poll share per contest and candidate: highest question id wins.

    Among rows of that question, the higher share wins (null shares lose).
    """
    rows = qualifying_polls(polls, jurisdictions, preset)
    latest = latest_by(
        rows,
        ["contest", "candidate_name"],
        [F.col("question_id"), F.col("pct")],
        cols=["answer", "question_id", "pollster", "pct", "end_date", "created_at"],
    )
    return latest.select(
        "contest",
        "candidate_name",
        F.col("answer").alias("side"),
        "question_id",
        "pollster",
        F.col("pct").alias("poll_pct"),
        poll_date("end_date").alias("poll_date"),
        poll_created_at("created_at").alias("created_at"),
    )


def latest_averages(averages: DataFrame, jurisdictions: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Newest published polling average per contest and main candidate, rounded to 2 decimals."""
    rows = with_contest(averages, jurisdictions).withColumns(
        {
            "side": recode("candidate_name", preset.average_name_recode),
            "avg_date": parse_date("modeldate", [US_DATE_FORMAT]),
        }
    )
    rows = keep_values(rows, "side", preset.main_sides)
    latest = latest_by(
        rows,
        ["contest", "side"],
        [F.col("avg_date"), F.col("pct_estimate"), F.col("pct_trend_adjusted")],
        cols=["avg_date", "pct_estimate", "pct_trend_adjusted"],
    )
    return latest.select(
        "contest", "side", "avg_date", round2("pct_estimate").alias("pct_estimate"), round2("pct_trend_adjusted").alias("pct_trend_adjusted")
    )


def polls_with_averages(polls: DataFrame, averages: DataFrame, jurisdictions: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Latest polls with the newest published average of the same contest and side attached."""
    latest = latest_polls(polls, jurisdictions, preset)
    avg = latest_averages(averages, jurisdictions, preset)
    return latest.join(avg, on=["contest", "side"], how="left").select(
        "contest",
        "candidate_name",
        "side",
        "question_id",
        "pollster",
        "poll_pct",
        "poll_date",
        "created_at",
        "avg_date",
        "pct_estimate",
        "pct_trend_adjusted",
    )


# --- Clean poll table with quarantine ---------------------------------------------------

CLEAN_POLL_COLUMNS = (
    "question_id",
    "candidate_id",
    "poll_id",
    "pollster_id",
    "pollster",
    "state",
    "contest",
    "start_date",
    "end_date",
    "created_at",
    "sample_size",
    "population",
    "methodology",
    "answer",
    "candidate_name",
    "candidate_party",
    "pct",
)


# Raw columns the clean table is built from.
CLEAN_SOURCE_COLUMNS = (
    "question_id", "candidate_id", "poll_id", "pollster_id", "pollster", "state", "start_date", "end_date",
    "created_at", "sample_size", "population", "methodology", "answer", "candidate_name", "candidate_party", "pct",
)


def validated_polls(polls: DataFrame, jurisdictions: DataFrame, all_columns: bool = True) -> DataFrame:
    """Distinct raw rows with typed dates, their contest and the first failed rule (or null).

    With ``all_columns=False`` only the columns of the clean table are kept before the
    de-duplication, which then shuffles far less (no notes or URLs). Copies of a row share
    their (question_id, candidate_id), so both give the same clean rows.
    """
    rows = (polls if all_columns else polls.select(*CLEAN_SOURCE_COLUMNS)).distinct()
    end = poll_date("end_date")
    start = poll_date("start_date")
    reason = (
        F.when(F.col("question_id").isNull() | F.col("pollster").isNull() | F.col("answer").isNull(), F.lit("missing_key"))
        .when(F.col("pct").isNull() | (F.col("pct") < 0) | (F.col("pct") > 100), F.lit("bad_pct"))
        .when(end.isNull() | (start.isNotNull() & (start > end)), F.lit("bad_date"))
    )
    return rows.withColumns({"__start": start, "__end": end, "__created": poll_created_at("created_at"), "reason": reason})


def clean_polls(validated: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Passing rows, typed; national polls (null state) have a null contest."""
    ok = validated.filter(F.col("reason").isNull())
    ok = with_contest(ok, jurisdictions)
    return ok.select(
        "question_id",
        "candidate_id",
        "poll_id",
        "pollster_id",
        "pollster",
        "state",
        "contest",
        F.col("__start").alias("start_date"),
        F.col("__end").alias("end_date"),
        F.col("__created").alias("created_at"),
        "sample_size",
        "population",
        "methodology",
        "answer",
        "candidate_name",
        "candidate_party",
        "pct",
    )


def quarantined_polls(validated: DataFrame) -> DataFrame:
    """Failing rows with every raw column and the reason."""
    return validated.filter(F.col("reason").isNotNull()).drop("__start", "__end", "__created")


def clean_poll_facts(polls: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """The clean poll table without its quarantine, for jobs that only read passing rows."""
    return clean_polls(validated_polls(polls, jurisdictions, all_columns=False), jurisdictions)


# --- Poll-derived views ------------------------------------------------------------------


def poll_change_since_prior(polls: DataFrame, jurisdictions: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Latest qualifying share per contest and candidate, and its change since the prior question."""
    rows = qualifying_polls(polls, jurisdictions, preset)
    keys = ["contest", "candidate_name"]
    per_question = latest_by(rows, [*keys, "question_id"], [F.col("pct")], cols=["pct", "answer"])
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("question_id")))
    newest = per_question.withColumn("place", place).filter(F.col("place") <= 2)
    question = F.struct("question_id", "pct", "answer")
    both = newest.groupBy(*keys).agg(
        F.max(F.when(F.col("place") == 1, question)).alias("latest"),
        # Questions without a candidate name can't be followed from one to the next.
        F.max(F.when((F.col("place") == 2) & F.col("candidate_name").isNotNull(), question)).alias("prior"),
    )
    return both.select(
        *keys,
        F.col("latest.answer").alias("side"),
        F.col("latest.question_id").alias("latest_question_id"),
        F.col("latest.pct").alias("latest_pct"),
        F.col("prior.question_id").alias("prior_question_id"),
        F.col("prior.pct").alias("prior_pct"),
        round2(F.col("latest.pct") - F.col("prior.pct")).alias("change"),
    )


def rolling_poll_average(clean: DataFrame, preset: ElectionPreset = DEFAULT_PRESET, days: int = 14) -> DataFrame:
    """Trailing ``days``-day mean poll share per contest, main candidate and campaign day.

    Shares are first summed per (contest, side, end date), then each daily sum is spread
    over the days whose window contains it, so the expansion runs over daily totals.
    """
    rows = clean.filter(F.col("contest").isNotNull() & F.col("answer").isin(list(preset.main_sides)))
    daily = rows.groupBy("contest", F.col("answer").alias("side"), "end_date").agg(
        F.sum("pct").alias("s"), F.count(F.lit(1)).alias("n")
    )
    spread = daily.select(
        "contest", "side", "s", "n", F.explode(F.sequence(F.col("end_date"), F.date_add("end_date", days - 1))).alias("day")
    )
    spread = spread.filter(F.col("day").between(F.lit(preset.campaign_start).cast("date"), F.lit(preset.election_day).cast("date")))
    agg = spread.groupBy("contest", "side", "day").agg(F.sum("s").alias("s"), F.sum("n").alias("n_questions"))
    return agg.select("contest", "side", "day", (F.col("s") / F.col("n_questions")).alias("avg_pct"), "n_questions")


def published_daily_averages(averages: DataFrame, jurisdictions: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    rows = with_contest(averages, jurisdictions).withColumns(
        {"side": recode("candidate_name", preset.average_name_recode), "day": parse_date("modeldate", [US_DATE_FORMAT])}
    ).filter(F.col("day").isNotNull())
    return rows.groupBy("contest", "side", "day").agg(F.max("pct_estimate").alias("published"))


def average_vs_published(clean: DataFrame, averages: DataFrame, jurisdictions: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    own = rolling_poll_average(clean, preset)
    pub = published_daily_averages(averages, jurisdictions, preset)
    joined = own.join(pub, on=["contest", "side", "day"], how="inner")
    return joined.select(
        "contest", "side", "day", F.col("avg_pct").alias("own_avg"), "published", round2(F.col("avg_pct") - F.col("published")).alias("gap")
    )


def poll_win_probability(rolling: DataFrame, outcomes: DataFrame, preset: ElectionPreset = DEFAULT_PRESET, penalty: float = 0.001) -> DataFrame:
    """Harbor's chance per contest and day from trailing poll shares and the days left.

    A logistic curve through even shares; its two numbers are learned from contests with a
    certified winner (``outcomes``: contest, y). Newton's method needs five sums a step.
    """
    h, s = preset.harbor_side, preset.summit_side
    shares = (F.max(F.when(F.col("side") == side, F.col("avg_pct"))).alias(name) for side, name in ((h, "marlow_pct"), (s, "quill_pct")))
    rows = rolling.groupBy("contest", "day").agg(*shares).where("marlow_pct IS NOT NULL AND quill_pct IS NOT NULL")
    rows = rows.withColumn("days_left", F.datediff(F.lit(preset.election_day).cast("date"), "day"))
    m = (F.col("marlow_pct") - F.col("quill_pct")) / 10
    rows = rows.withColumns({"m": m, "mt": m * F.col("days_left") / 160}).persist()
    known = rows.join(outcomes.groupBy("contest").agg(F.max((F.coalesce("y", F.lit(0)) == 1).cast("int")).alias("y")), "contest").select("m", "mt", "y").persist()
    b = c = 0.0
    for _ in range(50):
        p = 1 / (1 + F.exp(-(b * F.col("m") + c * F.col("mt"))))
        w, miss = p * (1 - p), p - F.col("y")
        sums = [miss * F.col("m"), miss * F.col("mt"), w * F.col("m") * F.col("m"), w * F.col("m") * F.col("mt"), w * F.col("mt") * F.col("mt")]
        means = known.agg(*(F.avg(x) for x in sums)).first()
        if means[0] is None:
            break
        g1, g2 = means[0] + 2 * penalty * b, means[1] + 2 * penalty * c
        h11, h12, h22 = means[2] + 2 * penalty, means[3], means[4] + 2 * penalty
        size = h11 * h22 - h12 * h12
        step_b, step_c = (h22 * g1 - h12 * g2) / size, (h11 * g2 - h12 * g1) / size
        # Far from the minimum a full step can overshoot; a bounded one still descends.
        scale = min(1.0, 2.0 / max(abs(step_b), abs(step_c), 1e-300))
        b, c = b - scale * step_b, c - scale * step_c
        if max(abs(step_b), abs(step_c)) < 1e-9:
            break
    known.unpersist()
    chance = 1 / (1 + F.exp(-(b * F.col("m") + c * F.col("mt"))))
    return rows.select("contest", "day", "marlow_pct", "quill_pct", "days_left", chance.alias("poll_prob"))


def poll_counts_by_pollster(polls: DataFrame) -> DataFrame:
    """Poll volume per pollster and month of fieldwork end, with the month's row share."""
    rows = distinct_rows(polls, ["pollster", "end_date", "question_id", "poll_id", "state"]).withColumn("month", F.trunc(poll_date("end_date"), "month"))
    per = rows.groupBy("pollster", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("question_id").alias("n_questions"),
        F.countDistinct("poll_id").alias("n_polls"),
        F.countDistinct("state").alias("n_states"),
    )
    month_total = per.groupBy("month").agg(F.sum("n_rows").alias("__month_rows"))
    out = per.join(month_total, on=per["month"].eqNullSafe(month_total["month"]), how="left").drop(month_total["month"])
    return out.select("pollster", "month", "n_rows", "n_questions", "n_polls", "n_states", (F.col("n_rows") / F.col("__month_rows")).alias("share_rows"))


def publication_lag(polls: DataFrame) -> DataFrame:
    """Days from end of fieldwork to publication per pollster.

    The lower median comes from a per-pollster histogram of whole-day lags, so no group
    is ever collected into one task.
    """
    rows = polls.select("question_id", "pollster", poll_date("end_date").alias("end"), poll_created_at("created_at").alias("created"))
    per_q = rows.groupBy("question_id", "pollster").agg(F.max("end").alias("end"), F.min("created").alias("created"))
    per_q = per_q.filter(F.col("end").isNotNull() & F.col("created").isNotNull())
    per_q = per_q.withColumn("lag_days", F.datediff(F.to_date("created"), F.col("end")))
    stats = per_q.groupBy("pollster").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.count(F.when(F.col("lag_days") > 7, F.lit(1))).alias("n_late"),
    )
    hist = per_q.groupBy("pollster", "lag_days").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("pollster").orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumns({"cum": F.sum("k").over(w), "total": F.sum("k").over(Window.partitionBy("pollster"))})
    median = hist.filter(F.col("cum") * 2 >= F.col("total")).groupBy("pollster").agg(F.min("lag_days").alias("median_lag_days"))
    out = stats.join(median, on=stats["pollster"].eqNullSafe(median["pollster"]), how="left").drop(median["pollster"])
    return out.select("pollster", "n_questions", "mean_lag_days", "max_lag_days", F.col("median_lag_days").cast("int").alias("median_lag_days"), "n_late")


def third_party_share(polls: DataFrame, jurisdictions: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    rows = with_contest(distinct_rows(require_keys(polls, ["state"]), ["state", "question_id", "answer", "pct"]), jurisdictions)
    third = ~F.col("answer").isin(list(preset.main_sides))
    per_q = rows.groupBy("contest", "question_id").agg(
        F.max(third.cast("int")).alias("is_third"),
        F.sum(F.when(third, F.col("pct"))).alias("s3"),
        F.count(F.when(third, F.col("pct"))).alias("n3"),
    )
    per_c = per_q.groupBy("contest").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.sum("is_third").cast("bigint").alias("n_third_party"),
        F.sum("s3").alias("s3"),
        F.sum("n3").alias("n3"),
    )
    return per_c.select(
        "contest",
        "n_questions",
        "n_third_party",
        (F.col("n_third_party") / F.col("n_questions")).alias("share"),
        F.when(F.col("n3") > 0, F.col("s3") / F.col("n3")).alias("mean_third_pct"),
    )


def question_margins(clean: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """One row per question with both main candidates: Harbor share minus Summit share."""
    h, s = preset.harbor_side, preset.summit_side
    rows = clean.filter(F.col("contest").isNotNull() & F.col("answer").isin([h, s]))
    per_q = rows.groupBy("question_id", "contest", "pollster", "end_date").agg(
        F.max(F.when(F.col("answer") == h, F.col("pct"))).alias("pct_h"),
        F.max(F.when(F.col("answer") == s, F.col("pct"))).alias("pct_s"),
    )
    per_q = per_q.filter(F.col("pct_h").isNotNull() & F.col("pct_s").isNotNull())
    return per_q.withColumn("margin", F.col("pct_h") - F.col("pct_s"))


def head_to_head_questions(clean: DataFrame, jurisdictions: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Questions of the clean poll table with exactly one row for each main candidate.

    Contest, pollster and times are those of the Harbor candidate's row; white space around a
    state's name is ignored.
    """
    h, s = preset.harbor_side, preset.summit_side
    rows = with_contest(clean.drop("contest").withColumn("state", strip_whitespace("state")), jurisdictions)
    is_h, is_s = F.col("answer") == h, F.col("answer") == s
    questions = rows.where(is_h | is_s).groupBy("question_id").agg(
        F.count(F.when(is_h, 1)).alias("n_h"),
        F.count(F.when(is_s, 1)).alias("n_s"),
        F.max(F.when(is_h, F.struct("contest", "pollster", "end_date", "created_at", "pct"))).alias("row"),
        F.max(F.when(is_s, F.col("pct"))).alias("pct_s"),
    )
    margin = F.col("row.pct") - F.col("pct_s")
    return questions.where("n_h = 1 AND n_s = 1").select("question_id", "row.contest", "row.pollster", "row.end_date", "row.created_at", margin.alias("margin"))


def poll_market_reaction(questions: DataFrame, averages: DataFrame, prices: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """How the market moved in the day after each poll came out, beside the poll's surprise.

    ``questions`` as from ``head_to_head_questions``, ``averages`` as from
    ``published_daily_averages`` and ``prices`` as from ``market.contest_occurrences``. The surprise is the
    poll's margin less that of the latest published averages from before its day.
    """
    h, s = preset.harbor_side, preset.summit_side
    published = F.col("created_at")
    rows = questions.where(F.col("contest").isNotNull() & published.isNotNull())
    daily = averages.groupBy("contest", "day").agg(*(F.max(F.when(F.col("side") == side, F.col("published"))).alias(name) for side, name in ((h, "avg_h"), (s, "avg_s"))))
    daily = daily.where("avg_h IS NOT NULL AND avg_s IS NOT NULL").select("contest", "day", (F.col("avg_h") - F.col("avg_s")).alias("expected_margin"))
    rows = asof_join(rows, daily, ["contest"], F.date_sub(F.to_date("created_at"), 1), "day", ["expected_margin"])

    mine = prices.where(F.col("side") == h)
    contracts = mine.groupBy("contest").agg(F.max("contract_id").alias("contract_id"))
    quoted = mine.where(F.col("buy_yes").isNotNull()).join(contracts, ["contest", "contract_id"])
    for name, at, forward in (("price_before", published, False), ("price_after", published + F.expr("INTERVAL 24 HOURS"), True)):
        rows = asof_join(rows, quoted.withColumn(name, F.col("buy_yes")), ["contest"], at, "fetched_at", [name], order=["snapshot_id"], forward=forward)
    return rows.select(
        "question_id",
        "contest",
        "pollster",
        published.alias("published_at"),
        F.col("margin").alias("poll_margin"),
        "expected_margin",
        (F.col("margin") - F.col("expected_margin")).alias("surprise"),
        "price_before",
        "price_after",
        round2(F.col("price_after") - F.col("price_before")).alias("move"),
    )


# --- What the queries return, as DuckDB statements over the same tables -------------------

POLL_CONTEST_SQL = r"""
WITH st AS (SELECT name, min(code) AS code FROM jurisdictions WHERE kind = 'state' GROUP BY name),
pc AS (
  SELECT p.*,
    CASE WHEN st.code IS NOT NULL THEN st.code || '-0' || regexp_extract(p.state, '^(.+) CD-([0-9])\z', 2)
         ELSE p.state END AS contest
  FROM polls p LEFT JOIN st
    ON regexp_matches(p.state, '^(.+) CD-([0-9])\z') AND st.name = regexp_extract(p.state, '^(.+) CD-([0-9])\z', 1)
),
qual AS (
  SELECT * FROM pc
  WHERE state IS NOT NULL AND pollster IS DISTINCT FROM 'PanelPulse Online' AND answer IN ('Marlow', 'Quill')
),
qual2 AS (
  SELECT * FROM qual WHERE question_id IN (SELECT question_id FROM qual GROUP BY question_id HAVING count(*) > 1)
)
"""

LATEST_POLLS_SQL = POLL_CONTEST_SQL + r"""
SELECT contest, candidate_name, answer AS side, question_id, pollster, pct AS poll_pct,
  CAST(coalesce(try_strptime(end_date, '%m/%d/%y'), try_strptime(end_date, '%Y-%m-%d')) AS DATE) AS poll_date,
  timezone('UTC', try_strptime(created_at, '%m/%d/%y %H:%M')) AS created_at
FROM qual2
QUALIFY row_number() OVER (PARTITION BY contest, candidate_name ORDER BY question_id DESC, pct DESC NULLS LAST) = 1
"""

POLLS_WITH_AVERAGES_SQL = r"""
WITH lp AS (""" + LATEST_POLLS_SQL + r"""),
st AS (SELECT name, min(code) AS code FROM jurisdictions WHERE kind = 'state' GROUP BY name),
av AS (
  SELECT
    CASE WHEN st.code IS NOT NULL THEN st.code || '-0' || regexp_extract(a.state, '^(.+) CD-([0-9])\z', 2)
         ELSE a.state END AS contest,
    CASE a.candidate_name WHEN 'Adrienne C. Marlow' THEN 'Marlow' WHEN 'Tobias Quill' THEN 'Quill'
         ELSE a.candidate_name END AS side,
    CAST(try_strptime(a.modeldate, '%m/%d/%Y') AS DATE) AS avg_date, a.pct_estimate, a.pct_trend_adjusted
  FROM poll_averages a LEFT JOIN st
    ON regexp_matches(a.state, '^(.+) CD-([0-9])\z') AND st.name = regexp_extract(a.state, '^(.+) CD-([0-9])\z', 1)
),
best AS (
  SELECT contest, side, avg_date,
    round_even(pct_estimate * 100, 0) / 100 + 0.0 AS pct_estimate,
    round_even(pct_trend_adjusted * 100, 0) / 100 + 0.0 AS pct_trend_adjusted
  FROM av WHERE side IN ('Marlow', 'Quill')
  QUALIFY row_number() OVER (PARTITION BY contest, side
    ORDER BY avg_date DESC NULLS LAST, pct_estimate DESC NULLS LAST, pct_trend_adjusted DESC NULLS LAST) = 1
)
SELECT lp.contest, lp.candidate_name, lp.side, lp.question_id, lp.pollster, lp.poll_pct, lp.poll_date, lp.created_at,
       best.avg_date, best.pct_estimate, best.pct_trend_adjusted
FROM lp LEFT JOIN best ON lp.contest = best.contest AND lp.side = best.side
"""

POLL_CHANGE_SINCE_PRIOR_SQL = POLL_CONTEST_SQL + r"""
, perq AS (
  SELECT contest, candidate_name, question_id, pct, answer FROM qual2
  QUALIFY row_number() OVER (PARTITION BY contest, candidate_name, question_id ORDER BY pct DESC NULLS LAST) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY contest, candidate_name ORDER BY question_id DESC) AS rn FROM perq
)
SELECT a.contest, a.candidate_name, a.answer AS side, a.question_id AS latest_question_id, a.pct AS latest_pct,
  b.question_id AS prior_question_id, b.pct AS prior_pct,
  round_even((a.pct - b.pct) * 100, 0) / 100 + 0.0 AS change
FROM ranked a LEFT JOIN ranked b ON a.contest = b.contest AND a.candidate_name = b.candidate_name AND b.rn = 2
WHERE a.rn = 1
"""

THIRD_PARTY_SHARE_SQL = r"""
WITH st AS (SELECT name, min(code) AS code FROM jurisdictions WHERE kind = 'state' GROUP BY name),
d AS (SELECT DISTINCT * FROM polls WHERE state IS NOT NULL),
pc AS (
  SELECT d.*,
    CASE WHEN st.code IS NOT NULL THEN st.code || '-0' || regexp_extract(d.state, '^(.+) CD-([0-9])\z', 2)
         ELSE d.state END AS contest
  FROM d LEFT JOIN st
    ON regexp_matches(d.state, '^(.+) CD-([0-9])\z') AND st.name = regexp_extract(d.state, '^(.+) CD-([0-9])\z', 1)
), q AS (
  SELECT contest, question_id, max(CASE WHEN answer NOT IN ('Marlow', 'Quill') THEN 1 ELSE 0 END) AS t
  FROM pc GROUP BY contest, question_id
), m AS (
  SELECT contest, avg(pct) AS mean_third_pct FROM pc WHERE answer NOT IN ('Marlow', 'Quill') AND pct IS NOT NULL GROUP BY contest
)
SELECT q.contest, count(*) AS n_questions, CAST(sum(t) AS BIGINT) AS n_third_party, sum(t) / count(*) AS share,
       any_value(m.mean_third_pct) AS mean_third_pct
FROM q LEFT JOIN m ON q.contest IS NOT DISTINCT FROM m.contest GROUP BY q.contest
"""

POLL_COUNTS_BY_POLLSTER_SQL = r"""
WITH d AS (
  SELECT DISTINCT * FROM polls
), m AS (
  SELECT *, CAST(date_trunc('month', coalesce(try_strptime(end_date, '%m/%d/%y'), try_strptime(end_date, '%Y-%m-%d'))) AS DATE) AS month FROM d
), g AS (
  SELECT pollster, month, count(*) AS n_rows, count(DISTINCT question_id) AS n_questions,
         count(DISTINCT poll_id) AS n_polls, count(DISTINCT state) AS n_states
  FROM m GROUP BY pollster, month
)
SELECT pollster, month, n_rows, n_questions, n_polls, n_states,
       n_rows / sum(n_rows) OVER (PARTITION BY month) AS share_rows
FROM g
"""

PUBLICATION_LAG_SQL = r"""
WITH r AS (
  SELECT question_id, pollster,
    CAST(coalesce(try_strptime(end_date, '%m/%d/%y'), try_strptime(end_date, '%Y-%m-%d')) AS DATE) AS e,
    try_strptime(created_at, '%m/%d/%y %H:%M') AS c
  FROM polls
), q AS (
  SELECT question_id, pollster, max(e) AS e, min(c) AS c FROM r GROUP BY question_id, pollster
), l AS (
  SELECT pollster, CAST(date_diff('day', e, CAST(c AS DATE)) AS INTEGER) AS lag_days FROM q WHERE e IS NOT NULL AND c IS NOT NULL
)
SELECT pollster, count(*) AS n_questions, avg(lag_days) AS mean_lag_days, max(lag_days) AS max_lag_days,
       CAST(quantile_disc(lag_days, 0.5) AS INTEGER) AS median_lag_days,
       count(*) FILTER (WHERE lag_days > 7) AS n_late
FROM l GROUP BY pollster
"""

LAND_POLLS_SQL = r"""
WITH st AS (SELECT name, min(code) AS code FROM jurisdictions WHERE kind = 'state' GROUP BY name),
d AS (SELECT DISTINCT * FROM polls),
t AS (
  SELECT d.*,
    CAST(coalesce(try_strptime(end_date, '%m/%d/%y'), try_strptime(end_date, '%Y-%m-%d')) AS DATE) AS e,
    CAST(coalesce(try_strptime(start_date, '%m/%d/%y'), try_strptime(start_date, '%Y-%m-%d')) AS DATE) AS s,
    timezone('UTC', try_strptime(created_at, '%m/%d/%y %H:%M')) AS c
  FROM d
), ok AS (
  SELECT * FROM t
  WHERE NOT (question_id IS NULL OR pollster IS NULL OR answer IS NULL)
    AND NOT (pct IS NULL OR pct < 0 OR pct > 100)
    AND NOT (e IS NULL OR (s IS NOT NULL AND s > e))
)
SELECT question_id, candidate_id, poll_id, pollster_id, pollster, ok.state,
  CASE WHEN st.code IS NOT NULL THEN st.code || '-0' || regexp_extract(ok.state, '^(.+) CD-([0-9])\z', 2) ELSE ok.state END AS contest,
  s AS start_date, e AS end_date, c AS created_at, sample_size, population, methodology, answer, candidate_name, candidate_party, pct
FROM ok LEFT JOIN st
  ON regexp_matches(ok.state, '^(.+) CD-([0-9])\z') AND st.name = regexp_extract(ok.state, '^(.+) CD-([0-9])\z', 1)
"""

ROLLING_POLL_AVERAGE_SQL = r"""
WITH lpc AS (""" + LAND_POLLS_SQL + r"""),
r AS (SELECT contest, answer AS side, end_date, pct FROM lpc WHERE contest IS NOT NULL AND answer IN ('Marlow', 'Quill')),
x AS (SELECT contest, side, CAST(end_date + CAST(k AS INTEGER) AS DATE) AS day, pct FROM r, range(0, 14) t(k))
SELECT contest, side, day, avg(pct) AS avg_pct, count(*) AS n_questions FROM x
WHERE day BETWEEN DATE '2028-06-01' AND DATE '2028-11-07' GROUP BY contest, side, day
"""

AVERAGE_VS_PUBLISHED_SQL = r"""
WITH own AS (""" + ROLLING_POLL_AVERAGE_SQL + r"""),
st AS (SELECT name, min(code) AS code FROM jurisdictions WHERE kind = 'state' GROUP BY name),
pub AS (
  SELECT
    CASE WHEN st.code IS NOT NULL THEN st.code || '-0' || regexp_extract(a.state, '^(.+) CD-([0-9])\z', 2) ELSE a.state END AS contest,
    CASE a.candidate_name WHEN 'Adrienne C. Marlow' THEN 'Marlow' WHEN 'Tobias Quill' THEN 'Quill' ELSE a.candidate_name END AS side,
    CAST(try_strptime(a.modeldate, '%m/%d/%Y') AS DATE) AS day, max(a.pct_estimate) AS published
  FROM poll_averages a LEFT JOIN st
    ON regexp_matches(a.state, '^(.+) CD-([0-9])\z') AND st.name = regexp_extract(a.state, '^(.+) CD-([0-9])\z', 1)
  WHERE try_strptime(a.modeldate, '%m/%d/%Y') IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT own.contest, own.side, own.day, avg_pct AS own_avg, published, round_even((avg_pct - published) * 100, 0) / 100 + 0.0 AS gap
FROM own JOIN pub ON own.contest = pub.contest AND own.side = pub.side AND own.day = pub.day
"""

APPROX_DISTINCT_POLLSTERS_SQL = r"""
WITH st AS (SELECT name, min(code) AS code FROM jurisdictions WHERE kind = 'state' GROUP BY name),
d AS (SELECT DISTINCT * FROM polls),
pc AS (
  SELECT d.pollster,
    CASE WHEN st.code IS NOT NULL THEN st.code || '-0' || regexp_extract(d.state, '^(.+) CD-([0-9])\z', 2) ELSE d.state END AS contest
  FROM d LEFT JOIN st
    ON regexp_matches(d.state, '^(.+) CD-([0-9])\z') AND st.name = regexp_extract(d.state, '^(.+) CD-([0-9])\z', 1)
)
SELECT contest, count(*) AS n_rows, count(DISTINCT pollster) AS approx_pollsters FROM pc GROUP BY contest
"""

HEAVY_HITTER_POLLSTERS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM polls), n AS (SELECT count(*) AS n FROM d)
SELECT pollster, count(*) AS approx_rows, count(*) / any_value(n.n) AS share
FROM d, n WHERE pollster IS NOT NULL GROUP BY pollster HAVING count(*) / any_value(n.n) >= 0.01
"""
