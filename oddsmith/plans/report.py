"""The comparison report and the views built on it.

Every source is reduced to one row per key *before* it is joined, so the joins run on
small, pre-aggregated tables and the market spine keeps its partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET, ElectionPreset
from oddsmith.operators.columns import add_spreads
from oddsmith.operators.joins import align_sources, opponent_value
from oddsmith.operators.ordering import sort_report
from oddsmith.operators.setops import union_all
from oddsmith.plans import books, market, models, polls
from oddsmith.sources.tables import Feeds

REPORT_COLUMNS = (
    "contest",
    "side",
    "poll_pct",
    "poll_date",
    "model_a_prob",
    "model_b_prob",
    "market_yes",
    "market_opponent_no",
    "book_prob",
    "book_minus_market",
    "model_a_minus_market",
    "model_a_minus_book",
    "model_a_minus_model_b",
)

KEYS = ["contest", "side"]


@dataclass
class ReportSources:
    """The five normalised sources, each keyed by (contest, side)."""

    market: DataFrame
    books: DataFrame
    polls: DataFrame
    model_a: DataFrame
    model_b: DataFrame

    @classmethod
    def from_feeds(cls, feeds: Feeds, preset: ElectionPreset = DEFAULT_PRESET) -> "ReportSources":
        return cls(
            market=market.market_prices(feeds.market_docs, preset),
            books=books.bookmaker_consensus(feeds.odds_boards, preset),
            polls=polls.latest_polls(feeds.polls, feeds.jurisdictions, preset),
            model_a=models.two_sided_forecast(feeds.forecast_toplines, preset),
            model_b=models.one_sided_forecast(feeds.forecast_archives, feeds.jurisdictions, preset),
        )


def comparison_report(src: ReportSources, preset: ElectionPreset = DEFAULT_PRESET, ordered: bool = True) -> DataFrame:
    """Market spine left-joined to bookmakers, latest poll and both models, with spreads."""
    h, s = preset.harbor_side, preset.summit_side
    spine = opponent_value(src.market, ["contest"], "side", {h: s, s: h}, "best_buy_no", "market_opponent_no")
    joined = align_sources(
        spine.select("contest", "side", "market_yes", "market_opponent_no"),
        [
            (src.books, ["book_prob"]),
            (src.polls, ["poll_pct", "poll_date"]),
            (src.model_a, ["model_a_prob"]),
            (src.model_b, ["model_b_prob"]),
        ],
        KEYS,
    )
    diff = {
        "book_minus_market": ("book_prob", "market_yes"),
        "model_a_minus_market": ("model_a_prob", "market_yes"),
        "model_a_minus_book": ("model_a_prob", "book_prob"),
        "model_a_minus_model_b": ("model_a_prob", "model_b_prob"),
    }
    out = add_spreads(joined, diff).select(*REPORT_COLUMNS)
    return sort_report(out, KEYS) if ordered else out


def coverage_matrix(src: ReportSources) -> DataFrame:
    keys = src.market.select(*KEYS).distinct()
    flags = {
        "has_book": src.books.filter(F.col("book_prob").isNotNull()),
        "has_poll": src.polls,
        "has_model_a": src.model_a,
        "has_model_b": src.model_b.filter(F.col("model_b_prob").isNotNull()),
    }
    out = keys
    for name, df in flags.items():
        out = out.join(df.select(*KEYS).distinct().withColumn(name, F.lit(True)), on=KEYS, how="left")
    out = out.fillna(False, subset=list(flags))
    n = sum((F.col(c).cast("int") for c in flags), F.lit(0))
    return out.withColumn("n_sources", n.cast("int"))


def duplicate_key_audit(src: ReportSources, odds_lines: DataFrame) -> DataFrame:
    sources = {
        "market": src.market,
        "odds": odds_lines,
        "polls": src.polls,
        "model_a": src.model_a,
        "model_b": src.model_b.filter(F.col("contest").isNotNull()),
    }
    counted = [df.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("source", F.lit(name)) for name, df in sources.items()]
    return union_all(counted).filter(F.col("n_rows") > 1).select("source", *KEYS, "n_rows")


def orphan_contests(src: ReportSources) -> DataFrame:
    market_contests = src.market.select("contest").distinct()
    sources = {"odds": src.books, "polls": src.polls, "model_a": src.model_a, "model_b": src.model_b}
    parts = []
    for name, df in sources.items():
        orphans = df.select("contest").join(market_contests, on="contest", how="left_anti")
        parts.append(orphans.groupBy("contest").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("source", F.lit(name)))
    return union_all(parts).select("source", "contest", "n_rows")


def source_freshness(src: ReportSources) -> DataFrame:
    """Per market contest, how far each source's newest observation trails its newest overall."""
    contests = src.market.select("contest").distinct()

    def lag(df: DataFrame, col: str, name: str, unit: str) -> DataFrame:
        # One row per contest (null contest included for the overall maximum), small and
        # read twice, so it is cached rather than recomputed from the source.
        per = df.groupBy("contest").agg(F.max(col).alias("__last")).cache()
        overall = per.agg(F.max("__last")).first()[0]
        per = per.filter(F.col("contest").isNotNull())
        if overall is None:
            return per.select("contest", F.lit(None).cast("double" if unit == "hours" else "int").alias(name))
        if unit == "hours":
            value = (F.unix_micros(F.lit(overall).cast("timestamp")) - F.unix_micros("__last")) / 3.6e9
        else:
            value = F.datediff(F.lit(overall).cast("date"), F.col("__last"))
        return per.select("contest", value.alias(name))

    out = contests
    for df, col, name, unit in (
        (src.market, "fetched_at", "market_lag_hours", "hours"),
        (src.books, "scraped_at", "book_lag_hours", "hours"),
        (src.polls, "poll_date", "poll_lag_days", "days"),
        (src.model_a, "model_date", "model_a_lag_days", "days"),
        (src.model_b, "model_date", "model_b_lag_days", "days"),
    ):
        out = out.join(lag(df, col, name, unit), on="contest", how="left")
    return out.select(
        "contest",
        F.col("market_lag_hours").cast("double"),
        F.col("book_lag_hours").cast("double"),
        F.col("poll_lag_days").cast("int"),
        F.col("model_a_lag_days").cast("int"),
        F.col("model_b_lag_days").cast("int"),
    )


def contest_seats(jurisdictions: DataFrame) -> DataFrame:
    """Market contest name of each jurisdiction: a state by name, a district by code."""
    contest = F.when(F.col("kind") == "state", F.col("name")).when(F.col("kind") == "district", F.col("code"))
    return jurisdictions.withColumn("contest", contest)


def harbor_side_view(report: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Largest value per contest of each Harbor-side column of the report."""
    rows = report.filter(F.col("side") == preset.harbor_side).select("contest", "model_a_prob", "model_b_prob", "market_yes", "book_prob").distinct()
    return rows.groupBy("contest").agg(*[F.max(c).alias(c) for c in ("model_a_prob", "model_b_prob", "market_yes", "book_prob")])


def contest_map_layer(report: DataFrame, jurisdictions: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    dims = contest_seats(jurisdictions)
    probs = harbor_side_view(report, preset)
    out = dims.join(probs, on="contest", how="left")
    leader = (
        F.when(F.col("model_a_prob") > 0.5, F.lit(preset.harbor_side))
        .when(F.col("model_a_prob") < 0.5, F.lit(preset.summit_side))
        .when(F.col("model_a_prob") == 0.5, F.lit("tied"))
    )
    return out.select(
        "code", "name", "kind", "parent_code", "seats", "contest", "model_a_prob", "model_b_prob", "market_yes", "book_prob", leader.alias("leader_model_a")
    )


def expected_seats(report: DataFrame, jurisdictions: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    seats = contest_seats(jurisdictions).filter(F.col("contest").isNotNull()).groupBy("contest").agg(F.max("seats").alias("seats"))
    rows = report.filter(F.col("side").isin(list(preset.main_sides))).select("contest", "side", "market_yes", "book_prob", "model_a_prob", "model_b_prob").distinct()
    per_key = rows.groupBy("contest", "side").agg(
        F.max("market_yes").alias("market"), F.max("book_prob").alias("books"), F.max("model_a_prob").alias("model_a"), F.max("model_b_prob").alias("model_b")
    )
    long = per_key.unpivot(["contest", "side"], ["market", "books", "model_a", "model_b"], "source", "p").filter(F.col("p").isNotNull())
    long = long.join(seats, on="contest", how="inner").filter(F.col("seats").isNotNull())
    return long.groupBy("source", "side").agg(
        F.count(F.lit(1)).alias("n_contests"),
        F.sum(F.col("p") * F.col("seats")).alias("expected_seats"),
        F.sum("seats").cast("bigint").alias("total_seats"),
    )


def market_model_gap_top(report: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` report rows with the largest model A - market gap; the limit is the feature."""
    rows = report.filter(F.col("model_a_minus_market").isNotNull()).select("contest", "side", "market_yes", "model_a_prob", "model_a_minus_market").distinct()
    order = [F.abs("model_a_minus_market").desc(), F.asc_nulls_last("contest"), F.asc_nulls_last("side"), F.asc_nulls_last("market_yes"), F.asc_nulls_last("model_a_prob")]
    top = rows.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), "contest", "side", "market_yes", "model_a_prob", "model_a_minus_market")


def hedge_opportunities(market_rows: DataFrame, best_prices: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Buy a side's Yes on the market and back the opponent at the best book: cost below one."""
    h, s = preset.harbor_side, preset.summit_side
    rows = market_rows.filter(F.col("side").isin([h, s]) & (F.col("market_yes") > 0))
    rows = rows.withColumn("__opp", F.when(F.col("side") == h, F.lit(s)).otherwise(F.lit(h)))
    opp = best_prices.select(F.col("contest").alias("__c"), F.col("side").alias("__s"), F.col("best_book").alias("opponent_book"), F.col("best_prob").alias("opponent_prob"))
    joined = rows.join(opp, (F.col("contest") == F.col("__c")) & (F.col("__opp") == F.col("__s")), "inner")
    joined = joined.withColumn("cost", F.col("market_yes") + F.col("opponent_prob")).filter(F.col("cost") < 1)
    return joined.select("contract_id", "contest", "side", "market_yes", "opponent_book", "opponent_prob", "cost", (1 - F.col("cost")).alias("edge"))


# The whole report as one DuckDB statement, over the landed tables plus the unpacked
# ``model_b_lines`` view (see the model B statements).
def _cte(sql: str) -> str:
    return "(" + sql + ")"


def comparison_report_from_lines_sql() -> str:
    from oddsmith.plans.books import BOOKMAKER_CONSENSUS_SQL
    from oddsmith.plans.market import MARKET_PRICES_SQL
    from oddsmith.plans.models import ONE_SIDED_FORECAST_FROM_LINES_SQL, TWO_SIDED_FORECAST_SQL
    from oddsmith.plans.polls import LATEST_POLLS_SQL

    return (
        "WITH mp AS " + _cte(MARKET_PRICES_SQL)
        + ", bc AS " + _cte(BOOKMAKER_CONSENSUS_SQL)
        + ", lp AS " + _cte(LATEST_POLLS_SQL)
        + ", ma AS " + _cte(TWO_SIDED_FORECAST_SQL)
        + ", mb AS " + _cte(ONE_SIDED_FORECAST_FROM_LINES_SQL)
        + r"""
, opp AS (
  SELECT contest, side,
    count(*) OVER (PARTITION BY contest, side) AS n, max(best_buy_no) OVER (PARTITION BY contest, side) AS no
  FROM mp
), o2 AS (SELECT DISTINCT contest, side, n, no FROM opp)
, spine AS (
  SELECT mp.contest, mp.side, mp.market_yes,
    CASE WHEN o2.n = 1 THEN o2.no END AS market_opponent_no
  FROM mp LEFT JOIN o2 ON o2.contest = mp.contest
    AND o2.side = CASE mp.side WHEN 'Marlow' THEN 'Quill' WHEN 'Quill' THEN 'Marlow' END
), j AS (
  SELECT s.contest, s.side, lp.poll_pct, lp.poll_date, ma.model_a_prob, mb.model_b_prob, s.market_yes, s.market_opponent_no,
         bc.book_prob
  FROM spine s
  LEFT JOIN bc ON bc.contest = s.contest AND bc.side = s.side
  LEFT JOIN lp ON lp.contest = s.contest AND lp.side = s.side
  LEFT JOIN ma ON ma.contest = s.contest AND ma.side = s.side
  LEFT JOIN mb ON mb.contest = s.contest AND mb.side = s.side
)
SELECT contest, side, poll_pct, poll_date, model_a_prob, model_b_prob, market_yes, market_opponent_no, book_prob,
  round_even((book_prob - market_yes) * 100, 0) / 100 + 0.0 AS book_minus_market,
  round_even((model_a_prob - market_yes) * 100, 0) / 100 + 0.0 AS model_a_minus_market,
  round_even((model_a_prob - book_prob) * 100, 0) / 100 + 0.0 AS model_a_minus_book,
  round_even((model_a_prob - model_b_prob) * 100, 0) / 100 + 0.0 AS model_a_minus_model_b
FROM j ORDER BY contest NULLS LAST, side NULLS LAST
"""
    )


HEDGE_OPPORTUNITIES_SQL = (
    "WITH mp AS " + _cte(market.MARKET_PRICES_SQL)
    + ", bp AS " + _cte(books.BEST_PRICE_BY_SIDE_SQL)
    + r"""
SELECT contract_id, mp.contest, mp.side, market_yes, bp.best_book AS opponent_book, bp.best_prob AS opponent_prob,
       market_yes + bp.best_prob AS cost, 1 - (market_yes + bp.best_prob) AS edge
FROM mp JOIN bp ON bp.contest = mp.contest AND bp.side = CASE mp.side WHEN 'Marlow' THEN 'Quill' ELSE 'Marlow' END
WHERE mp.side IN ('Marlow', 'Quill') AND market_yes > 0 AND market_yes + bp.best_prob < 1
"""
)
