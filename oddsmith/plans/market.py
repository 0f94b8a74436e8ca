"""Prediction-market feed: landed documents to contract prices and price histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET, ElectionPreset
from oddsmith.functions.numeric import round2
from oddsmith.functions.text import apply_aliases, strip_whitespace, text_between
from oddsmith.operators.columns import fill_missing
from oddsmith.operators.filters import filter_matching
from oddsmith.operators.reshape import flatten_contracts
from oddsmith.operators.windows import latest_by

HISTORY_COLUMNS = (
    "snapshot_id",
    "contract_id",
    "fetched_at",
    "landed_at",
    "market_id",
    "market_name",
    "market_status",
    "contract_name",
    "contract_status",
    "last_trade",
    "buy_yes",
    "buy_no",
    "sell_yes",
    "sell_no",
)


def contract_rows(docs: DataFrame) -> DataFrame:
    """Every (document, market, contract) as a flat row with the prices as landed."""
    flat = flatten_contracts(docs, keep=["snapshot_id", "fetched_at", "landed_at"])
    return flat.select(
        "snapshot_id",
        F.col("contract.id").alias("contract_id"),
        "fetched_at",
        "landed_at",
        F.col("market.id").alias("market_id"),
        F.col("market.name").alias("market_name"),
        F.col("market.status").alias("market_status"),
        F.col("contract.name").alias("contract_name"),
        F.col("contract.status").alias("contract_status"),
        F.col("contract.lastTradePrice").alias("last_trade"),
        F.col("contract.bestBuyYesCost").alias("buy_yes"),
        F.col("contract.bestBuyNoCost").alias("buy_no"),
        F.col("contract.bestSellYesCost").alias("sell_yes"),
        F.col("contract.bestSellNoCost").alias("sell_no"),
    )


def distinct_occurrences(rows: DataFrame, columns: Sequence[str] = HISTORY_COLUMNS) -> DataFrame:
    """One row per (document, contract): copies of a document count once.

    Copies share a snapshot_id and are identical, so a partial-aggregated pick keeps one.
    """
    return latest_by(rows, ["snapshot_id", "market_id", "contract_id"], [], cols=columns)


def market_history(docs: DataFrame) -> DataFrame:
    """Long price history of every market and contract, with the UTC fetch date."""
    return distinct_occurrences(contract_rows(docs)).select(
        *HISTORY_COLUMNS, F.to_date("fetched_at").alias("fetch_date")
    )


def keep_contest_markets(rows: DataFrame, preset: ElectionPreset = DEFAULT_PRESET, name: str = "market_name") -> DataFrame:
    """Markets whose title contains the prefix and matches the title pattern (case-sensitive)."""
    return filter_matching(rows, name, contains=[preset.title_prefix], patterns=[preset.title_pattern])


def contest_of(name: str = "market_name", preset: ElectionPreset = DEFAULT_PRESET):
    fixed = apply_aliases(name, preset.title_fixes)
    return strip_whitespace(text_between(fixed, preset.title_prefix, preset.title_end_pattern))


def side_of(name: str = "contract_name", preset: ElectionPreset = DEFAULT_PRESET):
    return strip_whitespace(apply_aliases(name, preset.market_side_rules))


def with_contest_side(rows: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    return rows.withColumns({"contest": contest_of("market_name", preset), "side": side_of("contract_name", preset)})


def market_prices(docs: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Best prices per contest market contract, from its newest occurrence.

    Newest = latest fetched_at, then highest snapshot_id. Missing prices become 0.0, as
    the market API's consumers treat "no offer" as a zero price.
    """
    rows = keep_contest_markets(contract_rows(docs), preset)
    latest = latest_by(
        rows,
        ["contract_id"],
        [F.col("fetched_at"), F.col("snapshot_id")],
        cols=["market_id", "market_name", "contract_name", "buy_yes", "buy_no", "sell_yes", "sell_no", "fetched_at"],
    )
    latest = fill_missing(latest, ["buy_yes", "buy_no", "sell_yes", "sell_no"], 0.0)
    return latest.select(
        "contract_id",
        "market_id",
        contest_of("market_name", preset).alias("contest"),
        side_of("contract_name", preset).alias("side"),
        F.col("buy_yes").alias("market_yes"),
        F.col("buy_no").alias("best_buy_no"),
        F.col("sell_yes").alias("best_sell_yes"),
        F.col("sell_no").alias("best_sell_no"),
        "fetched_at",
    )


def contest_occurrences(docs: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Distinct occurrences of contest-market contracts, with contest, side and UTC day."""
    occ = distinct_occurrences(keep_contest_markets(contract_rows(docs), preset), ["fetched_at", "market_name", "contract_name", "buy_yes", "sell_yes"])
    return with_contest_side(occ, preset).withColumn("day", F.to_date("fetched_at"))


def market_daily_prices(docs: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Daily open, high, low and close of the Yes price per contract (null prices left out)."""
    occ = contest_occurrences(docs, preset).filter(F.col("buy_yes").isNotNull())
    first = F.min(F.struct("fetched_at", "snapshot_id", "buy_yes"))
    last = F.max(F.struct("fetched_at", "snapshot_id", "buy_yes", "contest", "side"))
    daily = occ.groupBy("contract_id", "day").agg(
        first.alias("o"), last.alias("c"), F.max("buy_yes").alias("high"), F.min("buy_yes").alias("low"), F.count(F.lit(1)).alias("n_fetches")
    )
    return daily.select(
        "contract_id",
        "day",
        F.col("c.contest").alias("contest"),
        F.col("c.side").alias("side"),
        F.col("o.buy_yes").alias("open"),
        "high",
        "low",
        F.col("c.buy_yes").alias("close"),
        "n_fetches",
    )


def market_spread_stats(docs: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Daily bid-ask spread of the Yes price per contract; a negative spread is a crossed quote."""
    occ = contest_occurrences(docs, preset).filter(F.col("buy_yes").isNotNull() & F.col("sell_yes").isNotNull())
    occ = occ.withColumn("spread", round2(F.col("buy_yes") - F.col("sell_yes")))
    last = F.max(F.struct("fetched_at", "snapshot_id", "contest", "side"))
    daily = occ.groupBy("contract_id", "day").agg(
        last.alias("c"),
        F.count(F.lit(1)).alias("n_fetches"),
        F.avg("spread").alias("mean_spread"),
        F.max("spread").alias("max_spread"),
        F.count(F.when(F.col("spread") < 0, F.lit(1))).alias("n_crossed"),
    )
    return daily.select(
        "contract_id", "day", F.col("c.contest").alias("contest"), F.col("c.side").alias("side"), "n_fetches", "mean_spread", "max_spread", "n_crossed"
    )


def market_overround(docs: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Sum of both sides' Yes prices per contest market and document."""
    occ = contest_occurrences(docs, preset)
    h, s = preset.harbor_side, preset.summit_side
    is_h, is_s = F.col("side") == h, F.col("side") == s
    per_market = occ.groupBy("snapshot_id", "market_id").agg(
        F.count(F.when(is_h, F.lit(1))).alias("n_h"),
        F.count(F.when(is_s, F.lit(1))).alias("n_s"),
        F.max(F.when(is_h, F.col("buy_yes"))).alias("yes_h"),
        F.max(F.when(is_s, F.col("buy_yes"))).alias("yes_s"),
        F.max("contest").alias("contest"),
        F.max("fetched_at").alias("fetched_at"),
    )
    ok = per_market.filter((F.col("n_h") == 1) & (F.col("n_s") == 1) & F.col("yes_h").isNotNull() & F.col("yes_s").isNotNull())
    total = F.col("yes_h") + F.col("yes_s")
    return ok.select("snapshot_id", "market_id", "contest", "fetched_at", round2(total).alias("yes_sum"), round2(total - 1).alias("overround"))


def price_moves(daily: DataFrame) -> DataFrame:
    """Day-over-day change of the closing price per contract (days without a row are skipped)."""
    w = Window.partitionBy("contract_id").orderBy("day")
    moves = daily.select(
        "contract_id",
        "contest",
        "side",
        "day",
        F.lag("day").over(w).alias("prev_day"),
        F.lag("close").over(w).alias("prev_close"),
        "close",
    ).filter(F.col("prev_day").isNotNull())
    return moves.withColumn("move", round2(F.col("close") - F.col("prev_close")))


def price_moves_top(docs: DataFrame, n: int = 100, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """The ``n`` largest day-over-day closing moves; a top-k report, so the limit is the feature."""
    moves = price_moves(market_daily_prices(docs, preset))
    order = [F.abs("move").desc(), F.col("contract_id").asc(), F.col("day").asc()]
    top = moves.orderBy(*order).limit(n)
    ranked = top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank_no", "contract_id", "contest", "side", "day", "prev_day", "prev_close", "close", "move")


def market_latest_occurrence(docs: DataFrame) -> DataFrame:
    """Current fields per contract (every market): its occurrence with the latest fetched_at, then snapshot_id."""
    rows = contract_rows(docs)
    return latest_by(
        rows,
        ["contract_id"],
        [F.col("fetched_at"), F.col("snapshot_id")],
        cols=["snapshot_id", "fetched_at", "market_id", "market_name", "contract_name", "buy_yes", "buy_no", "sell_yes", "sell_no"],
    )


__all__ = [
    "contract_rows",
    "contest_occurrences",
    "market_daily_prices",
    "market_history",
    "market_latest_occurrence",
    "market_overround",
    "market_prices",
    "market_spread_stats",
    "price_moves_top",
]


# --- What the queries return, as DuckDB statements over the tables (views by table name) ---
# Independent statements of what the market queries return, used by the tests.

MARKET_OCCURRENCES_SQL = r"""
WITH m AS (
  SELECT snapshot_id, fetched_at, landed_at, unnest(markets) AS m FROM market_docs
), c AS (
  SELECT snapshot_id, fetched_at, landed_at, m.id AS market_id, m.name AS market_name,
         m.status AS market_status, unnest(m.contracts) AS c
  FROM m
), flat AS (
  SELECT snapshot_id, c.id AS contract_id, fetched_at, landed_at, market_id, market_name, market_status,
         c.name AS contract_name, c.status AS contract_status, c.lastTradePrice AS last_trade,
         c.bestBuyYesCost AS buy_yes, c.bestBuyNoCost AS buy_no, c.bestSellYesCost AS sell_yes,
         c.bestSellNoCost AS sell_no
  FROM c
), occ AS (
  SELECT DISTINCT * FROM flat
), pres AS (
  SELECT *,
    regexp_replace(
      CASE WHEN regexp_matches(after, 'in the 2028 presidential election?')
           THEN regexp_extract(after, '(?s)^(.*?)in the 2028 presidential election?', 1) ELSE after END,
      '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS contest,
    regexp_replace(replace(replace(contract_name, 'Summit', 'Quill'), 'Harbor', 'Marlow'),
      '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS side,
    CAST(timezone('UTC', fetched_at) AS DATE) AS day
  FROM (
    SELECT *, substr(replace(market_name, 'in the  2028', 'in the 2028'),
                     instr(replace(market_name, 'in the  2028', 'in the 2028'), 'Which party will win') + 20) AS after
    FROM occ
    WHERE contains(market_name, 'Which party will win') AND regexp_matches(market_name, '2028 presidential election?')
  )
)
"""

MARKET_PRICES_SQL = MARKET_OCCURRENCES_SQL + r"""
SELECT contract_id, market_id, contest, side,
       coalesce(buy_yes, 0.0) AS market_yes, coalesce(buy_no, 0.0) AS best_buy_no,
       coalesce(sell_yes, 0.0) AS best_sell_yes, coalesce(sell_no, 0.0) AS best_sell_no, fetched_at
FROM pres
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
"""

LAND_MARKET_HISTORY_SQL = MARKET_OCCURRENCES_SQL + r"""
SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date FROM occ
"""

MARKET_DAILY_PRICES_SQL = MARKET_OCCURRENCES_SQL + r"""
, d AS (SELECT * FROM pres WHERE buy_yes IS NOT NULL)
SELECT contract_id, day,
  arg_max(contest, (fetched_at, snapshot_id)) AS contest,
  arg_max(side, (fetched_at, snapshot_id)) AS side,
  arg_min(buy_yes, (fetched_at, snapshot_id)) AS open,
  max(buy_yes) AS high, min(buy_yes) AS low,
  arg_max(buy_yes, (fetched_at, snapshot_id)) AS close,
  count(*) AS n_fetches
FROM d GROUP BY contract_id, day
"""

MARKET_SPREAD_STATS_SQL = MARKET_OCCURRENCES_SQL + r"""
, d AS (SELECT *, round_even((buy_yes - sell_yes) * 100, 0) / 100 + 0.0 AS spread
        FROM pres WHERE buy_yes IS NOT NULL AND sell_yes IS NOT NULL)
SELECT contract_id, day,
  arg_max(contest, (fetched_at, snapshot_id)) AS contest,
  arg_max(side, (fetched_at, snapshot_id)) AS side,
  count(*) AS n_fetches, avg(spread) AS mean_spread, max(spread) AS max_spread,
  count(*) FILTER (WHERE spread < 0) AS n_crossed
FROM d GROUP BY contract_id, day
"""

MARKET_OVERROUND_SQL = MARKET_OCCURRENCES_SQL + r"""
, g AS (
  SELECT snapshot_id, market_id, max(contest) AS contest, max(fetched_at) AS fetched_at,
    count(*) FILTER (WHERE side = 'Marlow') AS n_h, count(*) FILTER (WHERE side = 'Quill') AS n_s,
    max(buy_yes) FILTER (WHERE side = 'Marlow') AS yh, max(buy_yes) FILTER (WHERE side = 'Quill') AS ys
  FROM pres GROUP BY snapshot_id, market_id
)
SELECT snapshot_id, market_id, contest, fetched_at,
  round_even((yh + ys) * 100, 0) / 100 + 0.0 AS yes_sum,
  round_even((yh + ys - 1) * 100, 0) / 100 + 0.0 AS overround
FROM g WHERE n_h = 1 AND n_s = 1 AND yh IS NOT NULL AND ys IS NOT NULL
"""

PRICE_MOVES_TOP_SQL = r"""
WITH daily AS (""" + MARKET_DAILY_PRICES_SQL + r"""),
mv AS (
  SELECT contract_id, contest, side, day,
    lag(day) OVER (PARTITION BY contract_id ORDER BY day) AS prev_day,
    lag(close) OVER (PARTITION BY contract_id ORDER BY day) AS prev_close, close
  FROM daily
), m2 AS (
  SELECT *, round_even((close - prev_close) * 100, 0) / 100 + 0.0 AS move FROM mv WHERE prev_day IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY abs(move) DESC, contract_id, day) AS INTEGER) AS rank_no,
  contract_id, contest, side, day, prev_day, prev_close, close, move
FROM m2 ORDER BY abs(move) DESC, contract_id, day LIMIT 100
"""

LATE_LANDING_AUDIT_SQL = r"""
WITH items AS (
  SELECT 'market' AS source, max(fetched_at) AS ev, max(landed_at) AS la FROM market_docs GROUP BY snapshot_id
  UNION ALL
  SELECT 'odds', max(scraped_at), max(landed_at) FROM odds_boards GROUP BY scrape_id
), l AS (
  SELECT source, CAST(timezone('UTC', ev) AS DATE) AS day,
         (epoch_us(la) - epoch_us(ev)) / 3.6e9 AS lag_h FROM items
)
SELECT source, day, count(*) AS n_items, count(*) FILTER (WHERE lag_h > 1) AS n_late_1h,
       count(*) FILTER (WHERE lag_h > 24) AS n_late_1d, max(lag_h) AS max_lag_hours
FROM l GROUP BY source, day
"""

APPROX_PRICE_QUANTILES_SQL = MARKET_OCCURRENCES_SQL + r"""
, d AS (SELECT * FROM pres WHERE buy_yes IS NOT NULL)
, g AS (
  SELECT contract_id, arg_max(contest, (fetched_at, snapshot_id)) AS contest, arg_max(side, (fetched_at, snapshot_id)) AS side,
         count(*) AS n, list_sort(list(buy_yes)) AS v
  FROM d GROUP BY contract_id
)
SELECT contract_id, contest, side, n, v[CAST(ceil(0.5 * n) AS BIGINT)] AS approx_median, v[CAST(ceil(0.9 * n) AS BIGINT)] AS approx_p90 FROM g
"""
