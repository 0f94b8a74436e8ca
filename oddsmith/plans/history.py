"""The report's core comparison rebuilt for every campaign day, as of that day.

Each source is first reduced to its best observation per key and *availability day*
(the day from which a job running at the end of that day could see it). A running
maximum over days then gives the best observation known by each day. Both steps work on
pre-aggregated rows, one per key and day, so no window ever holds more than the number
of campaign days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET, ElectionPreset
from oddsmith.functions.numeric import round2
from oddsmith.plans import books, market, models
from oddsmith.sources.archives import typed_lines, unpack_archives
from oddsmith.sources.tables import Feeds


def as_of_days(obs: DataFrame, keys: Sequence[str], day: Column, best: Column, first_day, last_day) -> DataFrame:
    """(keys, day, best) for every day from a key's first availability to ``last_day``.

    ``best`` is a comparable struct; observations available before ``first_day`` count
    from ``first_day``. The result at day D is the maximum over observations with
    availability day <= D.
    """
    keys = list(keys)
    lo = F.lit(first_day).cast("date")
    daily = obs.select(*keys, F.greatest(day, lo).alias("day"), best.alias("b")).filter(F.col("day") <= F.lit(last_day).cast("date"))
    daily = daily.groupBy(*keys, "day").agg(F.max("b").alias("b"))
    starts = daily.groupBy(*keys).agg(F.min("day").alias("start"))
    grid = starts.select(*keys, F.explode(F.sequence("start", F.lit(last_day).cast("date"))).alias("day"))
    filled = grid.join(daily, on=[*keys, "day"], how="left")
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("b", F.max("b").over(w))


def daily_comparison_history(feeds: Feeds, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    docs = feeds.market_docs
    rows = market.keep_contest_markets(market.contract_rows(docs), preset)
    bounds = docs.agg(F.min(F.to_date("fetched_at")), F.max(F.to_date("fetched_at"))).first()
    first_day, last_day = bounds[0], bounds[1]
    if first_day is None:
        first_day = last_day = "1970-01-01"

    # Market: newest occurrence fetched by the end of each day.
    mk = as_of_days(
        rows,
        ["contract_id"],
        F.to_date("fetched_at"),
        F.struct("fetched_at", "snapshot_id", "buy_yes", "market_name", "contract_name"),
        first_day,
        last_day,
    )
    mk = mk.select(
        "day",
        "contract_id",
        market.contest_of("b.market_name", preset).alias("contest"),
        market.side_of("b.contract_name", preset).alias("side"),
        F.coalesce("b.buy_yes", F.lit(0.0)).alias("market_yes"),
    )

    # Books: the contest's latest scrape by the end of each day, then that scrape's consensus.
    per_scrape = books.scrape_consensus(feeds.odds_boards, preset)
    scrapes = as_of_days(per_scrape, ["contest"], F.to_date("scraped_at"), F.struct("scraped_at", "scrape_id"), first_day, last_day)
    bk = scrapes.select("contest", "day", F.col("b.scrape_id").alias("scrape_id"), F.col("b.scraped_at").alias("scraped_at"))
    bk = bk.join(per_scrape.select("scrape_id", "scraped_at", "contest", "side", "book_prob"), on=["contest", "scrape_id", "scraped_at"])
    bk = bk.select("contest", "side", "day", "book_prob")

    # Model A: newest standard run with modeldate on or before each day.
    runs = models.typed_toplines(feeds.forecast_toplines, preset.model_a_branch).filter(F.col("model_date").isNotNull())
    ma = as_of_days(
        runs,
        ["state"],
        F.col("model_date"),
        F.struct("model_date", "run_timestamp", "winstate_chal", "winstate_inc", "candidate_inc", "candidate_chal"),
        first_day,
        last_day,
    )
    ma = ma.withColumn("contest", models.model_a_contest())
    ma = ma.select(
        "contest",
        "day",
        F.inline(
            F.array(
                F.struct(F.col("b.candidate_inc").alias("side"), F.col("b.winstate_inc").alias("model_a_prob")),
                F.struct(F.col("b.candidate_chal").alias("side"), F.col("b.winstate_chal").alias("model_a_prob")),
            )
        ),
    )

    # Model B: lines dated on or before the day, from archives published by its end.
    lines = typed_lines(unpack_archives(feeds.forecast_archives, preset.model_b_member))
    avail = F.greatest(F.col("date"), F.to_date("published_at"))
    mb = as_of_days(lines.filter(F.col("date").isNotNull()), ["code"], avail, F.struct("date", "published_at", "archive_id", "projected_win_prob"), first_day, last_day)
    mb = mb.join(models.state_codes(feeds.jurisdictions), F.col("code") == F.col("__code"), "inner").drop("__code")
    p = F.col("b.projected_win_prob")
    mb = mb.select(
        "contest",
        "day",
        F.inline(
            F.array(
                F.struct(F.lit(preset.harbor_side).alias("side"), p.alias("model_b_prob")),
                F.struct(F.lit(preset.summit_side).alias("side"), (F.lit(1.0) - p).alias("model_b_prob")),
            )
        ),
    )

    out = mk.join(bk, on=["contest", "side", "day"], how="left")
    out = out.join(ma, on=["contest", "side", "day"], how="left")
    out = out.join(mb, on=["contest", "side", "day"], how="left")
    return out.select(
        "day",
        "contract_id",
        "contest",
        "side",
        "market_yes",
        "book_prob",
        "model_a_prob",
        "model_b_prob",
        round2(F.col("book_prob") - F.col("market_yes")).alias("book_minus_market"),
        round2(F.col("model_a_prob") - F.col("market_yes")).alias("model_a_minus_market"),
    )
