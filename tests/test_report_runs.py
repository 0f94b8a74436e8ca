"""What changed between stored runs of the report: one row of each kind, made up."""

from oddsmith.plans.report_runs import PARTS, compare_runs
from oddsmith.session import scratch_path
from oddsmith.sources.sinks import write_version


def test_runs_differ_by_added_removed_and_changed_rows(spark):
    columns = [c for part in PARTS.values() for c in part]
    schema = "contest string, side string, " + ", ".join(f"{c} {'date' if c == 'poll_date' else 'double'}" for c in columns)
    row = lambda contest, **known: (contest, "Marlow", *(known.get(c) for c in columns))
    first = [row("same", market_yes=0.4), row("moved", market_yes=0.4, book_prob=0.5), row("gone", poll_pct=48.0), row(None, model_a_prob=0.1), row("empty")]
    second = [row("same", market_yes=0.4), row("moved", market_yes=0.4, book_prob=0.6, model_b_prob=0.2), row("new", market_opponent_no=0.3), row(None, model_a_prob=0.2)]
    target = scratch_path(spark, "runs")
    for run, rows in enumerate((first, second, first)):
        write_version(spark.createDataFrame(rows, schema), target, run)
    found = {r.contest: (r.change, r.sources) for r in compare_runs(spark, target, 0, 1).collect()}
    assert found == {"moved": ("changed", "books,model_b"), "gone": ("removed", "polls"), "new": ("added", "market"), None: ("changed", "model_a")}
    assert compare_runs(spark, target, 0, 2).count() == 0
    moved = compare_runs(spark, target, 0, 1).where("contest = 'moved'").first()
    assert (moved.book_prob_before, moved.book_prob_after, moved.model_b_prob_before, moved.model_b_prob_after) == (0.5, 0.6, None, 0.2)
