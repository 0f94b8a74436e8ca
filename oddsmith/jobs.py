"""Job entry points: each takes ``(spark, folder)``, reads the landed tables of ``folder``
and returns the job's result as a DataFrame.

Jobs that land data write their tables under a fresh folder below the session's
``spark.checkpoint.dir`` and return what they wrote, read back. With ``raw=True`` they take
the feeds as downloaded (JSON, CSV and zip files) instead of Parquet tables. ``raw="lines"`` says
that the JSON files hold one market page per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET
from oddsmith.operators.setops import distinct_rows
from oddsmith.plans import books, crosswalk, decisive, effects, history, learning, market, models, outlook, polls, report, report_runs, rivalry, scoring
from oddsmith.session import ensure_utc, scratch_path
from oddsmith.sources.sinks import write_new_version
from oddsmith.sources.tables import Feeds, RawFeeds

P = DEFAULT_PRESET


def _feeds(spark: SparkSession, folder: str, raw: bool | str = False) -> Feeds:
    ensure_utc(spark)
    return RawFeeds(spark, folder, page_lines=raw == "lines") if raw else Feeds(spark, folder)


# --- Market -------------------------------------------------------------------------------


def market_prices(spark: SparkSession, folder: str) -> DataFrame:
    return market.market_prices(_feeds(spark, folder).market_docs, P)


def market_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    return market.market_daily_prices(_feeds(spark, folder).market_docs, P)


def market_spread_stats(spark: SparkSession, folder: str) -> DataFrame:
    return market.market_spread_stats(_feeds(spark, folder).market_docs, P)


def market_overround(spark: SparkSession, folder: str) -> DataFrame:
    return market.market_overround(_feeds(spark, folder).market_docs, P)


def price_moves_top(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_moves_top(_feeds(spark, folder).market_docs, 100, P)


def land_market_history(spark: SparkSession, folder: str, target: str | None = None, raw: bool | str = False) -> DataFrame:
    """Writes the long price history, partitioned by fetch date, as a new version of the
    target table; a rerun makes a new complete version, so readers never see duplicates."""
    target = target or scratch_path(spark, "market_history")
    history_rows = market.market_history(_feeds(spark, folder, raw).market_docs)
    written = write_new_version(history_rows, target, ["fetch_date"])
    return spark.read.parquet(written).select(*market.HISTORY_COLUMNS, "fetch_date")


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of each contract's Yes price (Greenwald-Khanna sketch)."""
    occ = market.contest_occurrences(_feeds(spark, folder).market_docs, P).filter(F.col("buy_yes").isNotNull())
    last = F.max(F.struct("fetched_at", "snapshot_id", "contest", "side"))
    q = F.percentile_approx("buy_yes", [0.5, 0.9], 10000)
    agg = occ.groupBy("contract_id").agg(last.alias("c"), F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("contract_id", F.col("c.contest").alias("contest"), F.col("c.side").alias("side"), "n", F.col("q")[0].alias("approx_median"), F.col("q")[1].alias("approx_p90"))


def late_landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    docs = feeds.market_docs.groupBy("snapshot_id").agg(F.max("fetched_at").alias("event"), F.max("landed_at").alias("landed"))
    scrapes = feeds.odds_boards.groupBy("scrape_id").agg(F.max("scraped_at").alias("event"), F.max("landed_at").alias("landed"))
    items = docs.select(F.lit("market").alias("source"), "event", "landed").unionByName(scrapes.select(F.lit("odds").alias("source"), "event", "landed"))
    lag_h = (F.unix_micros("landed") - F.unix_micros("event")) / 3.6e9
    items = items.withColumns({"day": F.to_date("event"), "lag_h": lag_h})
    return items.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count(F.when(F.col("lag_h") > 1, F.lit(1))).alias("n_late_1h"),
        F.count(F.when(F.col("lag_h") > 24, F.lit(1))).alias("n_late_1d"),
        F.max("lag_h").alias("max_lag_hours"),
    )


# --- Polls --------------------------------------------------------------------------------


def latest_polls(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return polls.latest_polls(f.polls, f.jurisdictions, P)


def polls_with_averages(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return polls.polls_with_averages(f.polls, f.poll_averages, f.jurisdictions, P)


def land_polls(spark: SparkSession, folder: str, target: str | None = None, raw: bool | str = False) -> DataFrame:
    """Writes the clean poll table and the quarantine as new versions; a rerun replaces
    the output (readers take the newest version) and never duplicates it."""
    f = _feeds(spark, folder, raw)
    target = target or scratch_path(spark, "polls")
    checked = polls.validated_polls(f.polls, f.jurisdictions).persist(StorageLevel.DISK_ONLY)  # read by both writes
    written = write_new_version(polls.clean_polls(checked, f.jurisdictions), f"{target}/clean")
    write_new_version(polls.quarantined_polls(checked), f"{target}/quarantine")
    checked.unpersist()
    return spark.read.parquet(written).select(*polls.CLEAN_POLL_COLUMNS)


def _clean_polls(f: Feeds) -> DataFrame:
    return polls.clean_poll_facts(f.polls, f.jurisdictions)


def poll_change_since_prior(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return polls.poll_change_since_prior(f.polls, f.jurisdictions, P)


def rolling_poll_average(spark: SparkSession, folder: str) -> DataFrame:
    return polls.rolling_poll_average(_clean_polls(_feeds(spark, folder)), P)


def average_vs_published(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return polls.average_vs_published(_clean_polls(f), f.poll_averages, f.jurisdictions, P)


def poll_counts_by_pollster(spark: SparkSession, folder: str) -> DataFrame:
    return polls.poll_counts_by_pollster(_feeds(spark, folder).polls)


def publication_lag(spark: SparkSession, folder: str) -> DataFrame:
    return polls.publication_lag(_feeds(spark, folder).polls)


def third_party_share(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return polls.third_party_share(f.polls, f.jurisdictions, P)


def approx_distinct_pollsters(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows and distinct pollsters per contest, both exact.

    Distinct (contest, pollster) pairs are few at any scale (pollsters per contest), so
    the exact count costs one small partial-aggregated shuffle; a HyperLogLog sketch
    would trade exactness for nothing here.
    """
    f = _feeds(spark, folder)
    rows = polls.with_contest(distinct_rows(f.polls, ["state", "pollster"]), f.jurisdictions)
    return rows.groupBy("contest").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("pollster").alias("approx_pollsters"))


def heavy_hitter_pollsters(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Pollsters with at least ``min_share`` of the distinct poll rows.

    Per-pollster counts are a partial-aggregated group-by, exact and cheap, so no
    frequency sketch is needed; the shares are exact as well.
    """
    rows = distinct_rows(_feeds(spark, folder).polls, ["pollster"])
    counts = rows.groupBy("pollster").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows")).scalar()
    out = counts.filter(F.col("pollster").isNotNull()).withColumn("share", F.col("approx_rows") / total)
    return out.filter(F.col("share") >= min_share).select("pollster", "approx_rows", "share")


def poll_trend_estimate(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    questions = polls.head_to_head_questions(_clean_polls(f), f.jurisdictions, P)
    return effects.poll_trend_estimate(questions.where(F.col("contest").isNotNull()), P)


def poll_market_reaction(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    questions = polls.head_to_head_questions(_clean_polls(f), f.jurisdictions, P)
    averages = polls.published_daily_averages(f.poll_averages, f.jurisdictions, P)
    return polls.poll_market_reaction(questions, averages, market.contest_occurrences(f.market_docs, P), P)


# --- Models -------------------------------------------------------------------------------


def two_sided_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.two_sided_forecast(_feeds(spark, folder).forecast_toplines, P)


def model_a_history(spark: SparkSession, folder: str) -> DataFrame:
    return models.model_a_history(_feeds(spark, folder).forecast_toplines, P)


def model_a_branch_gap(spark: SparkSession, folder: str) -> DataFrame:
    return models.model_a_branch_gap(_feeds(spark, folder).forecast_toplines, P)


def voteshare_interval_check(spark: SparkSession, folder: str) -> DataFrame:
    return models.voteshare_interval_check(_feeds(spark, folder).forecast_toplines)


def complement_check(spark: SparkSession, folder: str) -> DataFrame:
    return models.complement_check(_feeds(spark, folder).forecast_toplines)


def one_sided_forecast(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return models.one_sided_forecast(f.forecast_archives, f.jurisdictions, P)


def land_model_b_archives(spark: SparkSession, folder: str, target: str | None = None, raw: bool | str = False) -> DataFrame:
    """Writes the long forecast table and the quarantine of bad archives as new versions."""
    f = _feeds(spark, folder, raw)
    target = target or scratch_path(spark, "model_b")
    table, bad = models.land_model_b_archives(f.forecast_archives, f.jurisdictions, P)
    written = write_new_version(table, f"{target}/lines")
    write_new_version(bad, f"{target}/quarantine")
    return spark.read.parquet(written)


def unmatched_model_b_codes(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    table, _ = models.land_model_b_archives(f.forecast_archives, f.jurisdictions, P)
    return models.unmatched_model_b_codes(table, f.jurisdictions)


def model_disagreement_daily(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return models.model_disagreement_daily(f.forecast_toplines, f.forecast_archives, f.jurisdictions, P)


# --- Bookmakers ---------------------------------------------------------------------------


def bookmaker_consensus(spark: SparkSession, folder: str) -> DataFrame:
    return books.bookmaker_consensus(_feeds(spark, folder).odds_boards, P)


def consensus_history(spark: SparkSession, folder: str) -> DataFrame:
    return books.consensus_history(_feeds(spark, folder).odds_boards, P)


def land_odds_quotes(spark: SparkSession, folder: str, target: str | None = None, raw: bool | str = False) -> DataFrame:
    """Writes the long quote table, partitioned by scrape day, as a new version; a restart
    writes a new complete version, so scrapes are never duplicated."""
    target = target or scratch_path(spark, "odds_quotes")
    quotes = books.odds_quotes(_feeds(spark, folder, raw).odds_boards, P).withColumn("scrape_day", F.to_date("scraped_at"))
    written = write_new_version(quotes, target, ["scrape_day"])
    return spark.read.parquet(written).drop("scrape_day")


def _quotes(spark: SparkSession, folder: str) -> DataFrame:
    return books.odds_quotes(_feeds(spark, folder).odds_boards, P)


def fair_probability(spark: SparkSession, folder: str) -> DataFrame:
    return books.fair_probability(_quotes(spark, folder), P)


def fair_probability_shin(spark: SparkSession, folder: str) -> DataFrame:
    return books.fair_probability_shin(_quotes(spark, folder), P)


def fair_consensus(spark: SparkSession, folder: str) -> DataFrame:
    return books.fair_consensus(_feeds(spark, folder).odds_boards, P)


def book_overround(spark: SparkSession, folder: str) -> DataFrame:
    return books.book_overround(_quotes(spark, folder), P)


def book_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    return books.book_dispersion(_feeds(spark, folder).odds_boards, P)


def best_price_by_side(spark: SparkSession, folder: str) -> DataFrame:
    return books.best_price_by_side(_feeds(spark, folder).odds_boards, P)


def book_house_bias(spark: SparkSession, folder: str) -> DataFrame:
    return books.book_house_bias(_feeds(spark, folder).odds_boards, P)


def cross_book_arbitrage(spark: SparkSession, folder: str) -> DataFrame:
    return books.cross_book_arbitrage(_quotes(spark, folder), P)


def odds_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    return books.odds_format_audit(_feeds(spark, folder).odds_boards, P)


def active_books(spark: SparkSession, folder: str) -> DataFrame:
    return books.active_books(_feeds(spark, folder).odds_boards, P)


def hedge_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return report.hedge_opportunities(market.market_prices(f.market_docs, P), books.best_price_by_side(f.odds_boards, P), P)


# --- Report -------------------------------------------------------------------------------


def _sources(spark: SparkSession, folder: str, raw: bool | str = False) -> report.ReportSources:
    return report.ReportSources.from_feeds(_feeds(spark, folder, raw), P)


def comparison_report(spark: SparkSession, folder: str, target: str | None = None, raw: bool | str = False) -> DataFrame:
    """Builds the report, writes it as a new version of the target (ordered files) and
    returns it in report order."""
    target = target or scratch_path(spark, "comparison_report")
    out = report.comparison_report(_sources(spark, folder, raw), P)
    written = write_new_version(out, target)
    return report.sort_report(spark.read.parquet(written), report.KEYS)


def coverage_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return report.coverage_matrix(_sources(spark, folder))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return report.source_freshness(_sources(spark, folder))


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return report.duplicate_key_audit(report.ReportSources.from_feeds(f, P), books.latest_lines(f.odds_boards, P, distinct=True))


def orphan_contests(spark: SparkSession, folder: str) -> DataFrame:
    return report.orphan_contests(_sources(spark, folder))


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return report.comparison_report(_sources(spark, folder), P, ordered=False)


def market_model_gap_top(spark: SparkSession, folder: str) -> DataFrame:
    return report.market_model_gap_top(_report(spark, folder), 50)


def contest_map_layer(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return report.contest_map_layer(report.comparison_report(report.ReportSources.from_feeds(f, P), P, ordered=False), f.jurisdictions, P)


def expected_seats(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return report.expected_seats(report.comparison_report(report.ReportSources.from_feeds(f, P), P, ordered=False), f.jurisdictions, P)


def election_outlook(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.election_outlook(contest_map_layer(spark, folder))


def contest_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    archived, _ = models.land_model_b_archives(f.forecast_archives, f.jurisdictions, P)
    names = {
        "market": market.market_prices(f.market_docs, P).select("contest"),
        "odds": f.odds_boards.select("state"),
        "polls": f.polls.select("state"),
        "averages": f.poll_averages.select("state"),
        "model_a": f.forecast_toplines.select("state"),
        "model_b": archived.select("code"),
        "results": f.results.select("contest"),
    }
    return crosswalk.contest_crosswalk(names, f.jurisdictions)


def report_history_diff(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2028, 10, 31, tzinfo=dt.timezone.utc), target: str | None = None) -> DataFrame:
    """What changed in the report between a run at ``cutoff`` and one over everything. Both runs
    are kept below ``target``, where any two can be compared."""
    ensure_utc(spark)
    target = target or scratch_path(spark, "report_runs")
    for run, until in enumerate((cutoff, None)):
        report_runs.store_run(report_runs.FeedsAsOf(spark, folder, until), target, run, P)
    return report_runs.compare_runs(spark, target, 0, 1)


# --- Scoring ------------------------------------------------------------------------------


def results_latest(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.results_latest(_feeds(spark, folder).results)


def brier_by_date(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return scoring.brier_by_date(models.model_b_daily(f.forecast_archives, f.jurisdictions, P), scoring.harbor_outcomes(f.results, P))


def _harbor_probabilities(f: Feeds) -> DataFrame:
    return scoring.daily_harbor_probabilities(
        market.market_daily_prices(f.market_docs, P),
        books.consensus_history(f.odds_boards, P),
        models.model_a_history(f.forecast_toplines, P),
        models.model_b_daily(f.forecast_archives, f.jurisdictions, P),
        P,
    )


def brier_by_source(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return scoring.brier_by_source(_harbor_probabilities(f), scoring.harbor_outcomes(f.results, P))


def log_loss_by_source(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return scoring.log_loss_by_source(_harbor_probabilities(f), scoring.harbor_outcomes(f.results, P))


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return scoring.calibration_table(_harbor_probabilities(f), scoring.harbor_outcomes(f.results, P))


def source_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    return rivalry.source_lead_lag(_harbor_probabilities(_feeds(spark, folder)))


def source_skill_comparison(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return rivalry.source_skill_comparison(_harbor_probabilities(f), scoring.harbor_outcomes(f.results, P))


def model_b_calibration(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return scoring.weekly_calibration(models.model_b_daily(f.forecast_archives, f.jurisdictions, P), scoring.harbor_outcomes(f.results, P), P)


def settlement_payoff(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return scoring.settlement_payoff(market.market_prices(f.market_docs, P), f.results, P)


def betting_backtest(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return scoring.betting_backtest(market.market_daily_prices(f.market_docs, P), models.model_a_history(f.forecast_toplines, P), f.results, P)


def poll_error(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return scoring.poll_error(polls.latest_polls(f.polls, f.jurisdictions, P), f.results, P)


def pollster_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return scoring.pollster_accuracy(polls.question_margins(_clean_polls(f), P), f.results, P)


def poll_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return polls.poll_win_probability(polls.rolling_poll_average(_clean_polls(f), P), scoring.harbor_outcomes(f.results, P), P)


def quote_change_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the price history as a new version of the target and returns it."""
    history = books.quote_change_log(_feeds(spark, folder).odds_boards, P)
    return spark.read.parquet(write_new_version(history, target or scratch_path(spark, "quote_changes")))


def bet_allocation(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    prices = decisive.bet_prices(market.market_prices(f.market_docs, P), books.best_price_by_side(f.odds_boards, P), models.two_sided_forecast(f.forecast_toplines, P), P)
    return decisive.bet_allocation(prices)


def tipping_point_history(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    leads = decisive.daily_leads(models.model_a_history(f.forecast_toplines, P), P)
    return decisive.tipping_point_history(leads, report.contest_seats(f.jurisdictions), P)


def shared_swing(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the contests' loadings and the swing per date as new versions; returns the first."""
    history = models.model_a_history(_feeds(spark, folder).forecast_toplines, P)
    target = target or scratch_path(spark, "shared_swing")
    contests, swing = decisive.shared_swing(decisive.daily_leads(history, P), history.select("model_date"))
    write_new_version(swing, f"{target}/swing")
    return spark.read.parquet(write_new_version(contests, f"{target}/contests"))


# --- History and learned views ------------------------------------------------------------


def daily_comparison_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.daily_comparison_history(_feeds(spark, folder), P)


def pollster_house_effect(spark: SparkSession, folder: str) -> DataFrame:
    return learning.pollster_house_effect(polls.question_margins(_clean_polls(_feeds(spark, folder)), P), 10.0, P.campaign_start)


def _training(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    rep = report.comparison_report(report.ReportSources.from_feeds(f, P), P, ordered=False)
    return learning.training_rows(rep, scoring.harbor_outcomes(f.results, P), P)


def ensemble_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learning.ensemble_forecast(_training(spark, folder).cache(), 0.01)


def source_weights(spark: SparkSession, folder: str) -> DataFrame:
    return learning.source_weights(_training(spark, folder))


def pollster_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    """Pollster ratings learned from margin errors against certified results (all questions
    with a certified contest), shrunk toward the pollster's methodology group, with volume
    and house effect beside them."""
    f = _feeds(spark, folder)
    clean = _clean_polls(f)
    # One row per question, read by several small fits below: keep it rather than
    # recompute the poll de-duplication for each.
    margins = polls.question_margins(clean, P).cache()
    method = clean.groupBy("question_id").agg(F.max("methodology").alias("methodology"))
    errors = margins.join(scoring.actual_margins(f.results, P), on="contest").join(method, on="question_id", how="left")
    errors = errors.withColumn("error", F.col("margin") - F.col("actual_margin")).cache()
    volume = clean.groupBy("pollster").agg(F.countDistinct("question_id").alias("n_questions"))
    # The feed's own letter grade (the most frequent one per pollster), shown beside ours.
    grades = f.polls.filter(F.col("fte_grade").isNotNull()).groupBy("pollster", "fte_grade").agg(F.count(F.lit(1)).alias("k"))
    grades = grades.groupBy("pollster").agg(F.max_by("fte_grade", F.struct("k", "fte_grade")).alias("feed_grade"))
    volume = volume.join(grades, on="pollster", how="left")
    house = learning.pollster_house_effect(margins, 10.0, P.campaign_start).select("pollster", "house_effect")
    return learning.pollster_ratings(errors, volume, house)
