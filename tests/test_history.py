"""The daily history against the batch jobs rerun on inputs cut at a given day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET as P
from oddsmith.functions.numeric import round2
from oddsmith.operators.reshape import add_complement
from oddsmith.operators.windows import latest_by
from oddsmith.plans import books, history, market, models
from oddsmith.sources.archives import typed_lines, unpack_archives
from oddsmith.sources.tables import Feeds


def as_of(feeds: Feeds, day: dt.date):
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    prices = market.market_prices(feeds.market_docs.filter(F.col("fetched_at") < F.lit(end)), P)
    cons = books.bookmaker_consensus(feeds.odds_boards.filter(F.col("scraped_at") < F.lit(end)), P)
    runs = feeds.forecast_toplines.filter(F.try_to_date("modeldate", "M/d/yyyy") <= F.lit(day))
    ma = models.two_sided_forecast(runs, P)
    lines = typed_lines(unpack_archives(feeds.forecast_archives.filter(F.col("published_at") < F.lit(end)), P.model_b_member))
    lines = lines.filter(F.col("date") <= F.lit(day))
    newest = latest_by(lines, ["code"], [F.col("date"), F.col("published_at"), F.col("archive_id")], cols=["projected_win_prob"])
    newest = newest.join(models.state_codes(feeds.jurisdictions), F.col("code") == F.col("__code")).drop("__code")
    mb = add_complement(newest, "projected_win_prob", P.harbor_side, P.summit_side, keep=["contest"]).withColumnRenamed("projected_win_prob", "model_b_prob")
    out = prices.select("contract_id", "contest", "side", "market_yes")
    out = out.join(cons.select("contest", "side", "book_prob"), ["contest", "side"], "left")
    out = out.join(ma.select("contest", "side", "model_a_prob"), ["contest", "side"], "left")
    out = out.join(mb.select("contest", "side", "model_b_prob"), ["contest", "side"], "left")
    return out.select(
        F.lit(day).alias("day"), "contract_id", "contest", "side", "market_yes", "book_prob", "model_a_prob", "model_b_prob",
        round2(F.col("book_prob") - F.col("market_yes")).alias("book_minus_market"),
        round2(F.col("model_a_prob") - F.col("market_yes")).alias("model_a_minus_market"),
    )


def norm(rows):
    return sorted(tuple(round(v, 12) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("offset", [0, 40, -1])
def test_history_matches_cut_inputs(spark, sf001, offset):
    feeds = Feeds(spark, sf001)
    hist = history.daily_comparison_history(feeds, P).cache()
    days = sorted(r[0] for r in hist.select("day").distinct().collect())
    day = days[offset]
    got = hist.filter(F.col("day") == F.lit(day)).collect()
    want = as_of(feeds, day).collect()
    assert norm(got) == norm(want)
