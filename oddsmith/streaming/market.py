"""Streaming and batch-incremental views of the market feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET, ElectionPreset
from oddsmith.plans import market
from oddsmith.session import ensure_utc, scratch_path
from oddsmith.sources.sinks import list_versions, read_latest_version, read_version, write_version
from oddsmith.sources.tables import read_table
from oddsmith.streaming.common import paths, read_result, read_table_stream, run_available_now, upsert_sink

PRICE_FIELDS = ["market_id", "market_name", "contract_name", "buy_yes", "buy_no", "sell_yes", "sell_no"]


def latest_contract_state(docs: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Per contest-market contract, the newest occurrence so far, as a streaming aggregate.

    The state holds one struct per contract; a late-landing older document cannot
    replace it, and a repeated document leaves it unchanged.
    """
    rows = market.keep_contest_markets(market.contract_rows(docs), preset)
    best = F.max(F.struct("fetched_at", "snapshot_id", *PRICE_FIELDS)).alias("b")
    return rows.groupBy("contract_id").agg(best)


def _price_row(state: DataFrame, preset: ElectionPreset) -> DataFrame:
    s = state.select("contract_id", "b.*")
    return s.select(
        "contract_id",
        "market_id",
        market.contest_of("market_name", preset).alias("contest"),
        market.side_of("contract_name", preset).alias("side"),
        F.coalesce("buy_yes", F.lit(0.0)).alias("market_yes"),
        F.coalesce("buy_no", F.lit(0.0)).alias("best_buy_no"),
        F.coalesce("sell_yes", F.lit(0.0)).alias("best_sell_yes"),
        F.coalesce("sell_no", F.lit(0.0)).alias("best_sell_no"),
        "fetched_at",
    )


def run_market_latest_stream(spark: SparkSession, folder: str, root: str, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Streams market documents into a per-contract price table updated in place."""
    ensure_utc(spark)
    output, checkpoint = paths(root)
    state = latest_contract_state(read_table_stream(spark, folder, "market_docs"), preset)
    writer = state.writeStream.outputMode("update").foreachBatch(upsert_sink(output, ["contract_id"], lambda b: _price_row(b, preset)))
    run_available_now(writer, checkpoint)
    return read_result(spark, output)


def market_latest_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_market_latest_stream(spark, folder, scratch_path(spark, "market_latest_stream"))


def document_counts(docs: DataFrame) -> DataFrame:
    """Markets, contracts and null Yes prices per document, from the nested arrays."""
    contracts = F.flatten(F.transform(F.coalesce("markets", F.array()), lambda m: F.coalesce(m["contracts"], F.array())))
    return docs.select(
        "snapshot_id",
        "fetched_at",
        "landed_at",
        F.size(F.coalesce("markets", F.array())).cast("bigint").alias("n_markets"),
        F.size(contracts).cast("bigint").alias("n_contracts"),
        F.size(F.filter(contracts, lambda c: c["bestBuyYesCost"].isNull())).cast("bigint").alias("n_null_prices"),
    )


def run_snapshot_dedup_stream(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Passes each document once to an append-only table; repeats of a snapshot_id are dropped.

    The dedup state keeps the ids seen so far (8 bytes each, one per document); the file
    sink's commit log makes the output exactly-once across restarts.
    """
    ensure_utc(spark)
    output, checkpoint = paths(root)
    docs = read_table_stream(spark, folder, "market_docs").dropDuplicates(["snapshot_id"])
    writer = document_counts(docs).writeStream.outputMode("append").format("parquet").option("path", output)
    run_available_now(writer, checkpoint)
    return spark.read.parquet(output)


def snapshot_dedup_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_snapshot_dedup_stream(spark, folder, scratch_path(spark, "snapshot_dedup_stream"))


# --- Batch-by-batch upsert -------------------------------------------------------------------

CURRENT_PRICE_COLUMNS = ["contract_id", "snapshot_id", "fetched_at", "market_id", "market_name", "contract_name", "buy_yes", "buy_no", "sell_yes", "sell_no"]


def landing_batch(unit: str = "week"):
    """The merge batch of a document: the calendar ``unit`` (UTC) in which it landed."""
    return F.to_date(F.date_trunc(unit, F.col("landed_at")))


def merge_prices(current: DataFrame | None, batch_docs: DataFrame) -> DataFrame:
    """Newest occurrence per contract over the current table and a batch of documents."""
    latest = market.market_latest_occurrence(batch_docs).select(*CURRENT_PRICE_COLUMNS)
    if current is None:
        return latest
    both = current.select(*CURRENT_PRICE_COLUMNS).unionByName(latest)
    return market.latest_by(both, ["contract_id"], [F.col("fetched_at"), F.col("snapshot_id")], cols=CURRENT_PRICE_COLUMNS[1:])


def run_upsert_current_prices(spark: SparkSession, folder: str, target: str, stop_after: int | None = None, unit: str = "week") -> DataFrame:
    """Merges landed documents into the current-price table, one calendar ``unit`` of
    landings at a time.

    Version ``i`` holds the state after batch ``i``. The landing time up to which a batch
    reaches is saved before it is merged: a restart repeats the same batch, and the next run
    goes on after it, also within a unit that was merged in part.
    """
    ensure_utc(spark)
    docs = read_table(spark, folder, "market_docs")
    reached = f"{target}_reached"
    merged = list_versions(spark, target)
    version = merged[-1] + 1 if merged else 0
    low = read_version(spark, reached, version - 1).first()["landed_at"] if merged else None
    while stop_after is None or version < stop_after:
        # Ranges on landed_at (not a function of it) so the filter reaches the Parquet scan.
        waiting = docs.filter(F.col("landed_at") > F.lit(low)) if low is not None else docs.filter(F.col("landed_at").isNotNull())
        if version not in list_versions(spark, reached):
            batch = waiting.groupBy(landing_batch(unit).alias("batch")).agg(F.max("landed_at").alias("landed_at")).orderBy("batch").limit(1)
            if batch.isEmpty():
                break
            write_version(batch, reached, version)
        high = read_version(spark, reached, version).first()["landed_at"]
        base = read_version(spark, target, version - 1) if version else None
        write_version(merge_prices(base, waiting.filter(F.col("landed_at") <= F.lit(high))), target, version)
        low, version = high, version + 1
    out = read_latest_version(spark, target)
    return out.select(*CURRENT_PRICE_COLUMNS)


def upsert_current_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_upsert_current_prices(spark, folder, scratch_path(spark, "current_prices"), unit="month")


# --- What the queries return, as DuckDB statements over the same tables -------------------

MARKET_LATEST_STREAM_SQL = market.MARKET_PRICES_SQL

SNAPSHOT_DEDUP_STREAM_SQL = r"""
WITH d AS (
  SELECT snapshot_id, any_value(fetched_at) AS fetched_at, any_value(landed_at) AS landed_at, any_value(markets) AS markets
  FROM market_docs GROUP BY snapshot_id
), m AS (
  SELECT snapshot_id, fetched_at, landed_at, coalesce(markets, []) AS markets,
         flatten(list_transform(coalesce(markets, []), lambda x: coalesce(x.contracts, []))) AS cs
  FROM d
)
SELECT snapshot_id, fetched_at, landed_at, CAST(len(markets) AS BIGINT) AS n_markets, CAST(len(cs) AS BIGINT) AS n_contracts,
       CAST(len(list_filter(cs, lambda c: c.bestBuyYesCost IS NULL)) AS BIGINT) AS n_null_prices
FROM m
"""

UPSERT_CURRENT_PRICES_SQL = r"""
WITH m AS (SELECT snapshot_id, fetched_at, unnest(markets) AS m FROM market_docs),
c AS (SELECT snapshot_id, fetched_at, m.id AS market_id, m.name AS market_name, unnest(m.contracts) AS c FROM m)
SELECT c.id AS contract_id, snapshot_id, fetched_at, market_id, market_name, c.name AS contract_name,
       c.bestBuyYesCost AS buy_yes, c.bestBuyNoCost AS buy_no, c.bestSellYesCost AS sell_yes, c.bestSellNoCost AS sell_no
FROM c
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY fetched_at DESC, snapshot_id DESC, market_id DESC) = 1
"""
