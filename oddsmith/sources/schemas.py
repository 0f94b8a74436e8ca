"""Declared schemas of the landed feeds."""

from __future__ import annotations

from pyspark.sql import types as T

CONTRACT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("lastTradePrice", T.DoubleType()),
        T.StructField("bestBuyYesCost", T.DoubleType()),
        T.StructField("bestBuyNoCost", T.DoubleType()),
        T.StructField("bestSellYesCost", T.DoubleType()),
        T.StructField("bestSellNoCost", T.DoubleType()),
    ]
)

MARKET = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("shortName", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("contracts", T.ArrayType(CONTRACT)),
    ]
)

# One landed API page: a fetch of up to a few markets.
MARKET_DOC = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("markets", T.ArrayType(MARKET)),
    ]
)

# The API payload itself, as fetched (no landing metadata).
MARKET_PAYLOAD = T.StructType([T.StructField("markets", T.ArrayType(MARKET))])

ODDS_KEYS = ("scrape_id", "scraped_at", "landed_at", "idx", "answer", "state")

# Book columns of the landed odds boards, in header order. Jobs find books from the header
# (every non-key column); this list only serves statements that must name them.
ODDS_BOOKS = (
    "brightstake", "coppercoin", "dovetail", "emberodds", "foxglove", "gannetbet", "hollowtree", "ironwager",
    "junipers", "kestrel", "lanternbet", "marlinline", "nettlebet", "oakhurst", "pebblepunt", "quartzodds",
    "ravenbook", "spacer", "tidewager", "umberline", "vesperbet", "willowx", "yarrowbet",
)

POLL_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("question_id", T.LongType()),
    ("poll_id", T.LongType()),
    ("cycle", T.IntegerType()),
    ("state", T.StringType()),
    ("pollster_id", T.LongType()),
    ("pollster", T.StringType()),
    ("sponsor_ids", T.StringType()),
    ("sponsors", T.StringType()),
    ("display_name", T.StringType()),
    ("pollster_rating_id", T.LongType()),
    ("pollster_rating_name", T.StringType()),
    ("fte_grade", T.StringType()),
    ("sample_size", T.DoubleType()),
    ("population", T.StringType()),
    ("population_full", T.StringType()),
    ("methodology", T.StringType()),
    ("office_type", T.StringType()),
    ("seat_number", T.IntegerType()),
    ("seat_name", T.StringType()),
    ("start_date", T.StringType()),
    ("end_date", T.StringType()),
    ("election_date", T.StringType()),
    ("sponsor_candidate", T.StringType()),
    ("internal", T.StringType()),
    ("partisan", T.StringType()),
    ("tracking", T.StringType()),
    ("nationwide_batch", T.StringType()),
    ("ranked_choice_reallocated", T.StringType()),
    ("created_at", T.StringType()),
    ("notes", T.StringType()),
    ("url", T.StringType()),
    ("stage", T.StringType()),
    ("race_id", T.LongType()),
    ("answer", T.StringType()),
    ("candidate_id", T.LongType()),
    ("candidate_name", T.StringType()),
    ("candidate_party", T.StringType()),
    ("pct", T.DoubleType()),
)

POLL_AVERAGE_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("cycle", T.IntegerType()),
    ("state", T.StringType()),
    ("modeldate", T.StringType()),
    ("candidate_name", T.StringType()),
    ("pct_estimate", T.DoubleType()),
    ("pct_trend_adjusted", T.DoubleType()),
)

_MEASURED = ("inc", "chal", "3rd")

# Model A runs, one row per state, branch and run.
FORECAST_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("cycle", T.IntegerType()),
    *((name, T.StringType()) for name in ("branch", "model", "modeldate", "candidate_inc", "candidate_chal", "candidate_3rd", "state")),
    ("tipping", T.DoubleType()),
    ("vpi", T.DoubleType()),
    *((f"{measure}_{who}{end}", T.DoubleType()) for measure, end in (("winstate", ""), ("voteshare", ""), ("voteshare", "_hi"), ("voteshare", "_lo")) for who in _MEASURED),
    *((name, T.DoubleType()) for name in ("win_EC_if_win_state_inc", "win_EC_if_win_state_chal", "win_state_if_win_EC_inc", "win_state_if_win_EC_chal", "margin", "margin_hi", "margin_lo")),
    ("timestamp", T.StringType()),
    ("simulations", T.IntegerType()),
)

# Model B topline CSV inside each archive, in header order.
MODEL_B_COLUMNS = (
    "state",
    "date",
    "projected_win_prob",
    "dem_average_low",
    "dem_average_mean",
    "dem_average_high",
    "projected_vote_low",
    "projected_vote_mean",
    "projected_vote_high",
)
MODEL_B_MEASURES = MODEL_B_COLUMNS[2:]


def as_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in columns])
