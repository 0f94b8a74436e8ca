"""Certified results and the scoring of every source against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET, ElectionPreset
from oddsmith.functions.numeric import round2
from oddsmith.operators.aggregates import brier_score, log_loss
from oddsmith.operators.setops import union_all
from oddsmith.operators.windows import latest_by, rows_of_latest
from oddsmith.plans import market, models, polls


def results_latest(results: DataFrame) -> DataFrame:
    """Rows of each contest's latest certification, one per candidate (most votes), with shares."""
    latest = rows_of_latest(results, ["contest"], ["certified_at"])
    per_cand = latest_by(latest, ["contest", "candidate"], [F.col("votes")], cols=["votes", "party", "won", "certified_at"])
    totals = per_cand.groupBy("contest").agg(F.sum("votes").alias("__total"))
    out = per_cand.join(totals, on="contest")
    share = F.when(F.col("__total") != 0, F.col("votes") / F.col("__total"))
    return out.select("contest", "candidate", "party", "votes", "won", "certified_at", share.alias("vote_share"))


def harbor_outcomes(results: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """y per contest: whether the Harbor candidate won the latest certification."""
    rl = results_latest(results).filter(F.col("candidate") == preset.harbor_side)
    return rl.select("contest", F.col("won").alias("y"))


def brier_by_date(model_b_daily: DataFrame, outcomes: DataFrame) -> DataFrame:
    out = brier_score(model_b_daily.select("contest", "date", "p"), outcomes, keys=["contest"], by=["date"])
    return out.select("date", "brier_score", "n_contests")


def daily_harbor_probabilities(
    daily_prices: DataFrame,
    consensus_hist: DataFrame,
    model_a_hist: DataFrame,
    model_b_series: DataFrame,
    preset: ElectionPreset = DEFAULT_PRESET,
) -> DataFrame:
    """(source, contest, day, p): one Harbor-side probability per source, contest and day."""
    h = preset.harbor_side
    market_p = latest_by(
        daily_prices.filter(F.col("side") == h), ["contest", "day"], [F.col("contract_id")], cols=["close"]
    ).select(F.lit("market").alias("source"), "contest", "day", F.col("close").alias("p"))
    books_p = latest_by(
        consensus_hist.filter((F.col("side") == h) & F.col("book_prob").isNotNull()).withColumn("day", F.to_date("scraped_at")),
        ["contest", "day"],
        [F.col("scraped_at"), F.col("scrape_id")],
        cols=["book_prob"],
    ).select(F.lit("books").alias("source"), "contest", "day", F.col("book_prob").alias("p"))
    model_a_p = model_a_hist.filter(F.col("side") == h).select(
        F.lit("model_a").alias("source"), "contest", F.col("model_date").alias("day"), F.col("model_a_prob").alias("p")
    )
    model_b_p = model_b_series.select(F.lit("model_b").alias("source"), "contest", F.col("date").alias("day"), "p")
    return union_all([market_p, books_p, model_a_p, model_b_p])


def brier_by_source(probs: DataFrame, outcomes: DataFrame) -> DataFrame:
    out = brier_score(probs, outcomes, keys=["contest"], by=["source", "day"])
    return out.select("source", "day", "n_contests", "brier_score")


def log_loss_by_source(probs: DataFrame, outcomes: DataFrame) -> DataFrame:
    out = log_loss(probs, outcomes, keys=["contest"], by=["source", "day"])
    return out.select("source", "day", "n_contests", "log_loss")


def calibration_table(probs: DataFrame, outcomes: DataFrame, bins: int = 10) -> DataFrame:
    joined = probs.join(outcomes, on="contest").filter(F.col("p").isNotNull() & F.col("y").isNotNull())
    b = F.least(F.greatest(F.floor(F.col("p") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    agg = joined.groupBy("source", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_prob"), F.avg(F.col("y").cast("double")).alias("win_rate")
    )
    return agg.withColumns({"bin_low": F.col("bin") / bins, "bin_high": (F.col("bin") + 1) / bins})


def weekly_calibration(forecasts: DataFrame, outcomes: DataFrame, preset: ElectionPreset = DEFAULT_PRESET, bins: int = 10) -> DataFrame:
    """Calibration bins of dated forecasts per week of the campaign."""
    start = F.lit(preset.campaign_start).cast("date")
    joined = forecasts.join(outcomes, on="contest").filter(F.col("p").isNotNull() & F.col("y").isNotNull() & F.col("date").isNotNull())
    week = F.floor(F.datediff("date", start) / 7).cast("int").alias("week")
    b = F.least(F.greatest(F.floor(F.col("p") * bins), F.lit(0)), F.lit(bins - 1)).cast("int").alias("bin")
    agg = joined.groupBy(week, b).agg(F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_prob"), F.avg(F.col("y").cast("double")).alias("win_rate"))
    return agg.select("week", "bin", F.date_add(start, F.col("week") * 7).alias("week_start"), "n", "mean_prob", "win_rate")


def settlement_payoff(market_rows: DataFrame, results: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    rows = market_rows.filter(F.col("side").isin(list(preset.main_sides)) & (F.col("market_yes") > 0))
    rl = results_latest(results).select(F.col("contest").alias("__c"), F.col("candidate").alias("__cand"), "won")
    joined = rows.join(rl, (F.col("contest") == F.col("__c")) & (F.col("side") == F.col("__cand")), "inner")
    payout = F.when(F.col("won") == 1, F.lit(1.0)).otherwise(F.lit(0.0))
    profit = round2(payout - F.col("market_yes"))
    return joined.select("contract_id", "contest", "side", "market_yes", "won", profit.alias("profit"), (profit / F.col("market_yes")).alias("roi"))


def betting_backtest(daily_prices: DataFrame, model_a_hist: DataFrame, results: DataFrame, preset: ElectionPreset = DEFAULT_PRESET, edge: float = 0.05) -> DataFrame:
    """Each day, buy one Yes share wherever model A beats the market close by ``edge``."""
    days = daily_prices.filter(F.col("side").isin(list(preset.main_sides)) & (F.col("close") > 0))
    model = model_a_hist.select("contest", "side", F.col("model_date").alias("day"), "model_a_prob")
    trades = days.join(model, on=["contest", "side", "day"], how="inner").filter(round2(F.col("model_a_prob") - F.col("close")) >= edge)
    won = results_latest(results).filter(F.col("won") == 1).select(F.col("contest").alias("__c"), F.col("candidate").alias("__cand")).distinct()
    trades = trades.join(won, (F.col("contest") == F.col("__c")) & (F.col("side") == F.col("__cand")), "left")
    trades = trades.withColumn("payout", F.when(F.col("__c").isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)))
    per_side = trades.groupBy("side").agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum("close").alias("stake"), F.sum(F.col("payout") - F.col("close")).alias("profit")
    )
    overall = trades.agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum("close").alias("stake"), F.sum(F.col("payout") - F.col("close")).alias("profit")
    ).select(F.lit("all").alias("side"), "n_trades", "stake", "profit")
    sides = per_side.sparkSession.createDataFrame([(s,) for s in preset.main_sides], "side string")
    # Sides without trades still get a row with zero trades.
    per_side = sides.join(per_side, on="side", how="left").fillna({"n_trades": 0})
    out = union_all([per_side, overall])
    roi = F.when(F.coalesce(F.col("stake"), F.lit(0.0)) != 0, F.col("profit") / F.col("stake"))
    return out.select("side", F.col("n_trades").cast("bigint"), F.coalesce("stake", F.lit(0.0)).alias("stake"), F.coalesce("profit", F.lit(0.0)).alias("profit"), roi.alias("roi"))


def actual_margins(results: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Certified Harbor-minus-Summit margin per contest, in points."""
    h, s = preset.harbor_side, preset.summit_side
    rl = results_latest(results).filter(F.col("candidate").isin([h, s]))
    per = rl.groupBy("contest").agg(
        F.max(F.when(F.col("candidate") == h, F.col("vote_share"))).alias("vh"),
        F.max(F.when(F.col("candidate") == s, F.col("vote_share"))).alias("vs"),
        F.count(F.when(F.col("candidate") == h, F.lit(1))).alias("nh"),
        F.count(F.when(F.col("candidate") == s, F.lit(1))).alias("ns"),
    )
    per = per.filter((F.col("nh") > 0) & (F.col("ns") > 0) & F.col("vh").isNotNull() & F.col("vs").isNotNull())
    return per.select("contest", (100 * (F.col("vh") - F.col("vs"))).alias("actual_margin"))


def poll_error(latest: DataFrame, results: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    h, s = preset.harbor_side, preset.summit_side
    per = latest.groupBy("contest").agg(
        F.max(F.when(F.col("side") == h, F.col("poll_pct"))).alias("ph"),
        F.max(F.when(F.col("side") == s, F.col("poll_pct"))).alias("ps"),
    ).filter(F.col("ph").isNotNull() & F.col("ps").isNotNull())
    out = per.withColumn("poll_margin", F.col("ph") - F.col("ps")).join(actual_margins(results, preset), on="contest")
    err = F.col("poll_margin") - F.col("actual_margin")
    return out.select("contest", "poll_margin", "actual_margin", err.alias("error"), F.abs(err).alias("abs_error"))


def pollster_accuracy(margins: DataFrame, results: DataFrame, preset: ElectionPreset = DEFAULT_PRESET, start: str = "2028-10-17") -> DataFrame:
    """Signed and absolute margin error per pollster for questions fielded near the end."""
    window = margins.filter(F.col("end_date").between(F.lit(start).cast("date"), F.lit(preset.election_day).cast("date")))
    joined = window.join(actual_margins(results, preset), on="contest")
    err = F.col("margin") - F.col("actual_margin")
    return joined.groupBy("pollster").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.avg(err).alias("mean_error"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


# --- What the queries return, as DuckDB statements over the same tables -------------------

RESULTS_LATEST_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM results),
l AS (SELECT * FROM d WHERE certified_at = (SELECT max(certified_at) FROM d d2 WHERE d2.contest = d.contest)),
c AS (
  SELECT * FROM l
  QUALIFY row_number() OVER (PARTITION BY contest, candidate ORDER BY votes DESC, party DESC, won DESC) = 1
)
SELECT contest, candidate, party, votes, won, certified_at,
  CASE WHEN sum(votes) OVER (PARTITION BY contest) <> 0 THEN votes / sum(votes) OVER (PARTITION BY contest) END AS vote_share
FROM c
"""

# Over the unpacked ``model_b_lines`` view (see the model B statements).
BRIER_BY_DATE_FROM_LINES_SQL = r"""
WITH rl AS (""" + RESULTS_LATEST_SQL + r"""),
y AS (SELECT contest, won AS y FROM rl WHERE candidate = 'Marlow'),
mb AS (""" + models.MODEL_B_DAILY_FROM_LINES_SQL + r"""
  SELECT * FROM mbd)
SELECT date, avg((p - y) * (p - y)) AS brier_score, count(*) AS n_contests
FROM mb JOIN y ON mb.contest = y.contest GROUP BY date
"""

SETTLEMENT_PAYOFF_SQL = r"""
WITH mp AS (""" + market.MARKET_PRICES_SQL + r"""), rl AS (""" + RESULTS_LATEST_SQL + r""")
SELECT contract_id, mp.contest, side, market_yes, won,
  round_even(((CASE WHEN won = 1 THEN 1.0 ELSE 0.0 END) - market_yes) * 100, 0) / 100 + 0.0 AS profit,
  (round_even(((CASE WHEN won = 1 THEN 1.0 ELSE 0.0 END) - market_yes) * 100, 0) / 100 + 0.0) / market_yes AS roi
FROM mp JOIN rl ON mp.contest = rl.contest AND mp.side = rl.candidate
WHERE side IN ('Marlow', 'Quill') AND market_yes > 0
"""

ACTUAL_MARGIN_SQL = r"""
am AS (
  SELECT contest, 100 * (max(vote_share) FILTER (WHERE candidate = 'Marlow') - max(vote_share) FILTER (WHERE candidate = 'Quill')) AS actual_margin
  FROM (""" + RESULTS_LATEST_SQL + r""") r
  WHERE candidate IN ('Marlow', 'Quill') GROUP BY contest
  HAVING count(*) FILTER (WHERE candidate = 'Marlow') > 0 AND count(*) FILTER (WHERE candidate = 'Quill') > 0
)
"""

POLL_ERROR_SQL = r"""
WITH lp AS (""" + polls.LATEST_POLLS_SQL + r"""),
pm AS (
  SELECT contest, max(poll_pct) FILTER (WHERE side = 'Marlow') AS ph, max(poll_pct) FILTER (WHERE side = 'Quill') AS ps
  FROM lp GROUP BY contest
), """ + ACTUAL_MARGIN_SQL + r"""
SELECT pm.contest, ph - ps AS poll_margin, actual_margin, (ph - ps) - actual_margin AS error, abs((ph - ps) - actual_margin) AS abs_error
FROM pm JOIN am ON pm.contest = am.contest WHERE ph IS NOT NULL AND ps IS NOT NULL AND actual_margin IS NOT NULL
"""

POLLSTER_ACCURACY_SQL = r"""
WITH lpc AS (""" + polls.LAND_POLLS_SQL + r"""),
qm AS (
  SELECT question_id, contest, pollster, end_date,
         max(pct) FILTER (WHERE answer = 'Marlow') - max(pct) FILTER (WHERE answer = 'Quill') AS margin
  FROM lpc WHERE contest IS NOT NULL AND answer IN ('Marlow', 'Quill')
  GROUP BY question_id, contest, pollster, end_date
), """ + ACTUAL_MARGIN_SQL + r"""
SELECT pollster, count(*) AS n_questions, avg(margin - actual_margin) AS mean_error, avg(abs(margin - actual_margin)) AS mean_abs_error,
       sqrt(avg((margin - actual_margin) * (margin - actual_margin))) AS rmse
FROM qm JOIN am ON qm.contest = am.contest
WHERE margin IS NOT NULL AND actual_margin IS NOT NULL AND end_date BETWEEN DATE '2028-10-17' AND DATE '2028-11-07'
GROUP BY pollster
"""

BETTING_BACKTEST_SQL = r"""
WITH daily AS (""" + market.MARKET_DAILY_PRICES_SQL + r"""),
mah AS (""" + models.MODEL_A_HISTORY_SQL + r"""),
rl AS (""" + RESULTS_LATEST_SQL + r"""),
won AS (SELECT DISTINCT contest, candidate FROM rl WHERE won = 1),
t AS (
  SELECT d.side, d.close, CASE WHEN w.contest IS NOT NULL THEN 1.0 ELSE 0.0 END AS payout
  FROM daily d
  JOIN mah m ON m.contest = d.contest AND m.side = d.side AND m.model_date = d.day
  LEFT JOIN won w ON w.contest = d.contest AND w.candidate = d.side
  WHERE d.side IN ('Marlow', 'Quill') AND d.close > 0 AND round_even((m.model_a_prob - d.close) * 100, 0) / 100 + 0.0 >= 0.05
),
sides AS (SELECT 'Marlow' AS side UNION ALL SELECT 'Quill'),
per AS (
  SELECT s.side, count(t.close) AS n_trades, coalesce(sum(t.close), 0.0) AS stake, coalesce(sum(t.payout - t.close), 0.0) AS profit
  FROM sides s LEFT JOIN t ON t.side = s.side GROUP BY s.side
  UNION ALL
  SELECT 'all', count(*), coalesce(sum(close), 0.0), coalesce(sum(payout - close), 0.0) FROM t
)
SELECT side, n_trades, stake, profit, CASE WHEN stake <> 0 THEN profit / stake END AS roi FROM per
"""
