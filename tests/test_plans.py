"""Physical plans: no Cartesian products, Python only where archives are opened, and
filters and column pruning reaching the Parquet scans."""

import pytest

from oddsmith import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_FREE = ["market_prices", "latest_polls", "polls_with_averages", "two_sided_forecast", "bookmaker_consensus", "results_latest", "consensus_history", "market_daily_prices"]


@pytest.mark.parametrize("name", PYTHON_FREE)
def test_no_python_and_no_cartesian(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert bad not in p, bad


def test_report_opens_archives_only_in_map_in_pandas(spark, sf001):
    p = plan(jobs.comparison_report(spark, sf001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = jobs.two_sided_forecast(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(branch), EqualTo(branch,standard)]" in p
    assert "tipping" not in p and "margin_hi" not in p


def test_latest_pick_is_a_partial_aggregate(spark, sf001):
    p = plan(jobs.market_prices(spark, sf001))
    assert "partial_max" in p and "Window" not in p


def test_latest_scrape_is_picked_before_quotes_are_unpivoted(spark, sf001):
    p = jobs.bookmaker_consensus(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert p.index("Generate" if "Generate" in p else "Expand") < p.index("LeftSemi")


def test_notes_stay_out_of_poll_shuffles(spark, sf001):
    p = jobs.poll_counts_by_pollster(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert all("notes" not in line for line in p.splitlines() if "Aggregate" in line)
