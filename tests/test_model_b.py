"""Model B queries against statements over archive lines unpacked with plain Python."""

import os

import pytest

from oddsmith import jobs
from oddsmith.config import DEFAULT_PRESET as P
from oddsmith.plans import models, report, scoring
from tests.compare import assert_same, duckdb_rows, model_b_lines

CASES = {
    "one_sided_forecast": (jobs.one_sided_forecast, models.ONE_SIDED_FORECAST_FROM_LINES_SQL),
    "land_model_b_archives": (jobs.land_model_b_archives, models.LAND_MODEL_B_ARCHIVES_FROM_LINES_SQL),
    "unmatched_model_b_codes": (jobs.unmatched_model_b_codes, models.UNMATCHED_MODEL_B_CODES_FROM_LINES_SQL),
    "brier_by_date": (jobs.brier_by_date, scoring.BRIER_BY_DATE_FROM_LINES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_model_b_job(spark, data_root, name, tables):
    folder = os.path.join(data_root, tables)
    job, sql = CASES[name]
    lines = model_b_lines(folder, P.model_b_member)
    assert_same(job(spark, folder), folder, sql, extra={"model_b_lines": lines})


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_comparison_report_in_order(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    lines = model_b_lines(folder, P.model_b_member)
    out = jobs.comparison_report(spark, folder)
    assert_same(out, folder, report.comparison_report_from_lines_sql(), extra={"model_b_lines": lines})
    # Rows tied on (contest, side) may come in any order; the keys must be in order.
    keys = [(r.contest, r.side) for r in out.select("contest", "side").collect()]
    expected = duckdb_rows(folder, report.comparison_report_from_lines_sql(), {"model_b_lines": lines})
    assert keys == list(zip(expected["contest"], expected["side"]))
