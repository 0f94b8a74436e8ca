"""Each job against its DuckDB statement over the same landed tables.

Runs on the sf0.01 tables and on the small odd copy (nulls, repeated rows, repeated keys).
"""

import os

import pytest

from oddsmith import jobs, streaming
from oddsmith.plans import books, market, models, polls, report, scoring
from oddsmith.streaming import market as market_stream
from oddsmith.streaming import odds as odds_stream
from oddsmith.streaming import polls as polls_stream
from tests.compare import assert_same

CASES = {
    "market_prices": (jobs.market_prices, market.MARKET_PRICES_SQL),
    "land_market_history": (jobs.land_market_history, market.LAND_MARKET_HISTORY_SQL),
    "market_daily_prices": (jobs.market_daily_prices, market.MARKET_DAILY_PRICES_SQL),
    "market_spread_stats": (jobs.market_spread_stats, market.MARKET_SPREAD_STATS_SQL),
    "market_overround": (jobs.market_overround, market.MARKET_OVERROUND_SQL),
    "price_moves_top": (jobs.price_moves_top, market.PRICE_MOVES_TOP_SQL),
    "late_landing_audit": (jobs.late_landing_audit, market.LATE_LANDING_AUDIT_SQL),
    "latest_polls": (jobs.latest_polls, polls.LATEST_POLLS_SQL),
    "polls_with_averages": (jobs.polls_with_averages, polls.POLLS_WITH_AVERAGES_SQL),
    "poll_change_since_prior": (jobs.poll_change_since_prior, polls.POLL_CHANGE_SINCE_PRIOR_SQL),
    "third_party_share": (jobs.third_party_share, polls.THIRD_PARTY_SHARE_SQL),
    "poll_counts_by_pollster": (jobs.poll_counts_by_pollster, polls.POLL_COUNTS_BY_POLLSTER_SQL),
    "publication_lag": (jobs.publication_lag, polls.PUBLICATION_LAG_SQL),
    "results_latest": (jobs.results_latest, scoring.RESULTS_LATEST_SQL),
    "two_sided_forecast": (jobs.two_sided_forecast, models.TWO_SIDED_FORECAST_SQL),
    "model_a_history": (jobs.model_a_history, models.MODEL_A_HISTORY_SQL),
    "model_a_branch_gap": (jobs.model_a_branch_gap, models.MODEL_A_BRANCH_GAP_SQL),
    "voteshare_interval_check": (jobs.voteshare_interval_check, models.VOTESHARE_INTERVAL_CHECK_SQL),
    "complement_check": (jobs.complement_check, models.COMPLEMENT_CHECK_SQL),
    "bookmaker_consensus": (jobs.bookmaker_consensus, books.BOOKMAKER_CONSENSUS_SQL),
    "consensus_history": (jobs.consensus_history, books.CONSENSUS_HISTORY_SQL),
    "land_odds_quotes": (jobs.land_odds_quotes, books.LAND_ODDS_QUOTES_SQL),
    "fair_probability": (jobs.fair_probability, books.FAIR_PROBABILITY_SQL),
    "book_overround": (jobs.book_overround, books.BOOK_OVERROUND_SQL),
    "active_books": (jobs.active_books, books.ACTIVE_BOOKS_SQL),
    "odds_format_audit": (jobs.odds_format_audit, books.ODDS_FORMAT_AUDIT_SQL),
    "book_dispersion": (jobs.book_dispersion, books.BOOK_DISPERSION_SQL),
    "best_price_by_side": (jobs.best_price_by_side, books.BEST_PRICE_BY_SIDE_SQL),
    "book_house_bias": (jobs.book_house_bias, books.BOOK_HOUSE_BIAS_SQL),
    "cross_book_arbitrage": (jobs.cross_book_arbitrage, books.CROSS_BOOK_ARBITRAGE_SQL),
    "fair_probability_shin": (jobs.fair_probability_shin, books.FAIR_PROBABILITY_SHIN_SQL),
    "hedge_opportunities": (jobs.hedge_opportunities, report.HEDGE_OPPORTUNITIES_SQL),
    "settlement_payoff": (jobs.settlement_payoff, scoring.SETTLEMENT_PAYOFF_SQL),
    "poll_error": (jobs.poll_error, scoring.POLL_ERROR_SQL),
    "pollster_accuracy": (jobs.pollster_accuracy, scoring.POLLSTER_ACCURACY_SQL),
    "land_polls": (jobs.land_polls, polls.LAND_POLLS_SQL),
    "rolling_poll_average": (jobs.rolling_poll_average, polls.ROLLING_POLL_AVERAGE_SQL),
    "average_vs_published": (jobs.average_vs_published, polls.AVERAGE_VS_PUBLISHED_SQL),
    "approx_distinct_pollsters": (jobs.approx_distinct_pollsters, polls.APPROX_DISTINCT_POLLSTERS_SQL),
    "heavy_hitter_pollsters": (jobs.heavy_hitter_pollsters, polls.HEAVY_HITTER_POLLSTERS_SQL),
    "betting_backtest": (jobs.betting_backtest, scoring.BETTING_BACKTEST_SQL),
    "fair_consensus": (jobs.fair_consensus, books.FAIR_CONSENSUS_SQL),
    "approx_price_quantiles": (jobs.approx_price_quantiles, market.APPROX_PRICE_QUANTILES_SQL),
    "market_latest_stream": (streaming.market_latest_stream_job, market_stream.MARKET_LATEST_STREAM_SQL),
    "snapshot_dedup_stream": (streaming.snapshot_dedup_stream_job, market_stream.SNAPSHOT_DEDUP_STREAM_SQL),
    "upsert_current_prices": (streaming.upsert_current_prices_job, market_stream.UPSERT_CURRENT_PRICES_SQL),
    "consensus_hourly_stream": (streaming.consensus_hourly_stream_job, odds_stream.CONSENSUS_HOURLY_STREAM_SQL),
    "divergence_alerts_stream": (streaming.divergence_alerts_stream_job, odds_stream.DIVERGENCE_ALERTS_STREAM_SQL),
    "poll_intake_stream": (streaming.poll_intake_stream_job, polls_stream.POLL_INTAKE_STREAM_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_statement(spark, data_root, name, tables):
    folder = os.path.join(data_root, tables)
    job, sql = CASES[name]
    assert_same(job(spark, folder), folder, sql)


def test_report_rows_come_in_order(spark, sf001):
    rows = jobs.comparison_report(spark, sf001).collect()
    keys = [(r.contest is None, r.contest or "", r.side is None, r.side or "") for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1].encode("utf-8"), k[2], k[3].encode("utf-8")))


def test_report_keeps_spine_rows_when_sources_are_unique(spark, sf001):
    spine = jobs.market_prices(spark, sf001).count()
    dupes = jobs.duplicate_key_audit(spark, sf001).count()
    report = jobs.comparison_report(spark, sf001).count()
    assert dupes > 0 or report == spine
