"""Bookmaker boards: quotes to implied probabilities, consensus, margins and price shopping.

A board line is one row with a column per book. Per-line totals (sum of cents and the
number of usable quotes) are computed across the book columns inside the row, so the
consensus needs no explode at all; the long quote table is only built where each quote
is needed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.config import DEFAULT_PRESET, ElectionPreset
from oddsmith.functions.numeric import cents, round2
from oddsmith.functions.odds import fraction_terms, implied_probability, quote_format, raw_probability
from oddsmith.functions.text import apply_aliases, trim_spaces
from oddsmith.operators.aggregates import consensus_from_cents
from oddsmith.operators.columns import match_columns
from oddsmith.operators.filters import exclude_value, require_keys
from oddsmith.operators.reshape import unpivot_quotes
from oddsmith.operators.windows import earliest_by, rows_of_latest
from oddsmith.sources.schemas import ODDS_BOOKS, ODDS_KEYS

LINE_KEYS = ["scrape_id", "idx", "state"]


def book_columns(boards: DataFrame) -> list[str]:
    """Every column that is not a line key is a bookmaker, as found in the header."""
    return match_columns(boards, exclude=ODDS_KEYS)


def board_lines(boards: DataFrame, preset: ElectionPreset = DEFAULT_PRESET, distinct: bool = False) -> DataFrame:
    """Quote lines with their contest and side; separator lines and lines without a state dropped."""
    rows = boards.dropDuplicates(LINE_KEYS) if distinct else boards
    rows = require_keys(exclude_value(rows, "answer", preset.separator_answer), ["state"])
    return rows.withColumns(
        {"contest": apply_aliases("state", preset.odds_state_rules), "side": apply_aliases("answer", preset.odds_side_rules)}
    )


def latest_lines(boards: DataFrame, preset: ElectionPreset = DEFAULT_PRESET, distinct: bool = False) -> DataFrame:
    """The lines of each contest's latest scrape, picked before any quote is unpivoted."""
    return rows_of_latest(board_lines(boards, preset, distinct=distinct), ["contest"], ["scraped_at", "scrape_id"])


def scrape_consensus(boards: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Consensus per (scrape, contest, side) over all its lines, repeated lines included."""
    return lines_consensus(board_lines(boards, preset), book_columns(boards))


def lines_consensus(lines: DataFrame, books: list[str]) -> DataFrame:
    """Consensus per (scrape, contest, side) over the given lines.

    Null cells stay in the long table so that a side quoted by no book still forms a
    group (with a null consensus); the unpivot feeds a partial aggregate in the same stage.
    """
    long = unpivot_quotes(lines, ["scrape_id", "scraped_at", "contest", "side"], books, drop_nulls=False)
    c = cents(implied_probability("quote"))
    per = long.groupBy("scrape_id", "scraped_at", "contest", "side").agg(F.sum(c).alias("cents"), F.count(c).alias("n_quotes"))
    return per.withColumn("book_prob", consensus_from_cents("cents", "n_quotes")).drop("cents")


def bookmaker_consensus(boards: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Mean implied probability per contest and side, from the contest's latest scrape."""
    latest = lines_consensus(latest_lines(boards, preset), book_columns(boards))
    return latest.select("contest", "side", "scrape_id", "scraped_at", "n_quotes", "book_prob")


def consensus_history(boards: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Consensus for every scrape, with the change since the previous scrape that had one."""
    per = scrape_consensus(boards, preset)
    w = Window.partitionBy("contest", "side").orderBy("scraped_at", "scrape_id").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("book_prob", ignorenulls=True).over(w)
    return per.select(
        "scrape_id", "contest", "side", "scraped_at", "n_quotes", "book_prob", round2(F.col("book_prob") - prev).alias("change")
    )


def odds_quotes(boards: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Long table of every non-null cell of distinct lines, parsed, with a status."""
    return lines_quotes(board_lines(boards, preset, distinct=True), book_columns(boards))


def lines_quotes(lines: DataFrame, books: list[str]) -> DataFrame:
    """Every non-null cell of the given lines, parsed, with a status."""
    keys = ["scrape_id", "idx", "state", "scraped_at", "landed_at", "answer", "contest", "side"]
    long = unpivot_quotes(lines, keys, books)
    n, d = fraction_terms("quote")
    prob = implied_probability("quote")
    status = F.when(prob.isNull(), F.lit("bad")).when(F.instr("quote", "/") == 0, F.lit("whole")).otherwise(F.lit("fraction"))
    return long.select(
        "scrape_id",
        "idx",
        F.col("state").alias("raw_state"),
        "book",
        "scraped_at",
        "landed_at",
        F.col("answer").alias("raw_answer"),
        "contest",
        "side",
        "quote",
        n.alias("numerator"),
        d.alias("denominator"),
        prob.alias("implied_prob"),
        status.alias("status"),
    )


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Parsed quotes with a probability, plus the unrounded probability ``p``."""
    ok = quotes.filter(F.col("status") != "bad")
    d = F.col("denominator").cast("double")
    return ok.withColumn("p", F.try_divide(d, d + F.col("numerator").cast("double")))


def quote_change_log(boards: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """One row per spell in which a book kept its price for a contest side.

    Only scrapes that hold the contest side count as steps; one without a usable quote of the
    book ends its spell.
    """
    line = ["contest", "side"]
    steps = board_lines(boards, preset).groupBy(*line, "scrape_id").agg(F.max("scraped_at").alias("at"))
    in_order = Window.partitionBy(*line).orderBy("at", "scrape_id")
    steps = steps.withColumns({"step": F.row_number().over(in_order), "next_at": F.lead("at").over(in_order)})
    prices = usable_quotes(odds_quotes(boards, preset)).groupBy(*line, "scrape_id", "book").agg(F.min("p").alias("p"))
    same = [prices[c].eqNullSafe(steps[c]) for c in [*line, "scrape_id"]]
    rows = prices.join(steps, same).select(*(prices[c] for c in [*line, "scrape_id", "book", "p"]), "at", "step", "next_at")
    # Within equal prices, steps in a row differ from their rank by one constant.
    spell = F.col("step") - F.row_number().over(Window.partitionBy(*line, "book", "p").orderBy("step"))
    spells = rows.withColumn("spell", spell).groupBy(*line, "book", "p", "spell").agg(
        F.min(F.struct("step", "scrape_id", "at")).alias("first"), F.max(F.struct("step", "next_at")).alias("last"), F.count(F.lit(1)).alias("n_scrapes")
    )
    before = F.lag("p").over(Window.partitionBy(*line, "book").orderBy("first.step"))
    return spells.select(
        *line,
        "book",
        F.col("first.scrape_id").alias("first_scrape_id"),
        F.col("first.at").alias("valid_from"),
        F.col("last.next_at").alias("valid_to"),
        "n_scrapes",
        F.col("p").alias("prob"),
        (F.col("p") - before).alias("change"),
    )


def two_sided_groups(quotes: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """(scrape, contest, book) groups quoting exactly the two main sides, one price each."""
    h, s = preset.harbor_side, preset.summit_side
    q = usable_quotes(quotes).select("scrape_id", "contest", "book", "side", "p").distinct()
    g = q.groupBy("scrape_id", "contest", "book").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("side") == h, F.lit(1))).alias("n_h"),
        F.count(F.when(F.col("side") == s, F.lit(1))).alias("n_s"),
        F.max(F.when(F.col("side") == h, F.col("p"))).alias("p_h"),
        F.max(F.when(F.col("side") == s, F.col("p"))).alias("p_s"),
    )
    g = g.filter((F.col("n") == 2) & (F.col("n_h") == 1) & (F.col("n_s") == 1))
    return g.select("scrape_id", "contest", "book", "p_h", "p_s", (F.col("p_h") + F.col("p_s")).alias("overround"))


def _per_side(groups: DataFrame, preset: ElectionPreset, extra: dict) -> DataFrame:
    """Two rows per group, one per main side, with ``extra`` column templates per side."""
    structs = []
    for side, p in ((preset.harbor_side, "p_h"), (preset.summit_side, "p_s")):
        structs.append(F.struct(F.lit(side).alias("side"), F.col(p).alias("implied_prob"), *[f(p).alias(k) for k, f in extra.items()]))
    return groups.select("scrape_id", "contest", "book", *[c for c in groups.columns if c in ("overround", "z")], F.inline(F.array(*structs)))


def fair_probability(quotes: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Margin-free probabilities: each side's implied probability over the pair's sum."""
    groups = two_sided_groups(quotes, preset)
    out = _per_side(groups, preset, {"fair_prob": lambda p: F.col(p) / F.col("overround")})
    return out.select("scrape_id", "contest", "book", "side", "implied_prob", "overround", "fair_prob")


def shin_z(p1, p2):
    """Insider share z of Shin's model for two outcomes: the exact root in [0, 1).

    With S = p1 + p2 > 1 and d = p1 - p2, the fair probabilities sum to one at
    z = (S - 1)(d^2 - S) / (S (d^2 - 1)).
    """
    s = p1 + p2
    d2 = (p1 - p2) * (p1 - p2)
    return F.when(s <= 1, F.lit(0.0)).otherwise(F.try_divide((s - 1) * (d2 - s), s * (d2 - 1)))


def shin_fair(p, s, z):
    """The fair probability; equal prices (2 p = s) are even also where z is 1."""
    return F.when(2 * p == s, F.lit(0.5)).when(s <= 1, p / s).otherwise(F.try_divide(F.sqrt(z * z + 4 * (1 - z) * p * p / s) - z, 2 * (1 - z)))


def fair_probability_shin(quotes: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    groups = two_sided_groups(quotes, preset)
    groups = groups.withColumn("z", shin_z(F.col("p_h"), F.col("p_s")))
    out = _per_side(groups, preset, {"fair_prob": lambda p: shin_fair(F.col(p), F.col("overround"), F.col("z"))})
    return out.select("scrape_id", "contest", "book", "side", "implied_prob", "z", "fair_prob")


def fair_consensus(boards: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Margin-free consensus per contest and side from the contest's latest scrape.

    Each book quoting both main sides once contributes its fair probabilities (implied
    probabilities scaled to sum to one); the consensus is their mean, so the two sides of a
    contest sum to one. Computed over distinct lines, beside the mean implied probability
    of the same books.
    """
    quotes = lines_quotes(latest_lines(boards, preset, distinct=True), book_columns(boards))
    return fair_probability(quotes, preset).groupBy("contest", "side").agg(
        F.max("scrape_id").alias("scrape_id"),
        F.count(F.lit(1)).alias("n_books"),
        F.avg("implied_prob").alias("mean_implied_prob"),
        F.avg("fair_prob").alias("fair_prob"),
    )


def book_overround(quotes: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    groups = two_sided_groups(quotes, preset).withColumn("margin", F.col("overround") - 1)
    return groups.groupBy("book").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("margin").alias("mean_margin"),
        F.min("margin").alias("min_margin"),
        F.max("margin").alias("max_margin"),
        F.count(F.when(F.col("overround") < 1, F.lit(1))).alias("n_negative"),
    )


def latest_scrape_quotes(boards: DataFrame, preset: ElectionPreset = DEFAULT_PRESET, distinct: bool = False) -> DataFrame:
    """Usable quotes of each contest's latest scrape (the scrape picked by the consensus)."""
    books = book_columns(boards)
    lines = latest_lines(boards, preset, distinct=distinct)
    long = unpivot_quotes(lines, ["scrape_id", "idx", "state", "contest", "side"], books)
    long = long.withColumns({"prob": implied_probability("quote"), "p": raw_probability("quote"), "trimmed": trim_spaces("quote")})
    return long.filter(F.col("prob").isNotNull())


def book_dispersion(boards: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    q = latest_scrape_quotes(boards, preset, distinct=True)
    agg = q.groupBy("contest", "side").agg(
        F.countDistinct("book").alias("n_books"),
        F.min("prob").alias("min_prob"),
        F.max("prob").alias("max_prob"),
        F.stddev_pop("prob").alias("stddev_prob"),
    )
    return agg.select("contest", "side", "n_books", "min_prob", "max_prob", round2(F.col("max_prob") - F.col("min_prob")).alias("range_prob"), "stddev_prob")


def best_price_by_side(boards: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Book with the lowest implied probability (longest odds) per contest and side."""
    q = latest_scrape_quotes(boards, preset)
    best = F.min(F.struct("p", "book", "trimmed", "scrape_id")).alias("best")
    out = q.groupBy("contest", "side").agg(best, F.countDistinct("book").alias("n_books"))
    return out.select(
        "contest", "side", "best.scrape_id", F.col("best.book").alias("best_book"), F.col("best.trimmed").alias("best_quote"), F.col("best.p").alias("best_prob"), "n_books"
    )


def book_house_bias(boards: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Average signed deviation of each book from the consensus of the same line.

    The line consensus is a window over the line's quotes; the line de-duplication
    already partitions by the line keys, so the window adds no exchange.
    """
    books = book_columns(boards)
    lines = board_lines(boards, preset, distinct=True)
    long = unpivot_quotes(lines, LINE_KEYS, books)
    long = long.withColumn("prob", implied_probability("quote")).filter(F.col("prob").isNotNull())
    line = Window.partitionBy(*LINE_KEYS)
    c = cents("prob")
    long = long.withColumn("line_consensus", F.rint(F.sum(c).over(line) / F.count(c).over(line)) / 100 + F.lit(0.0))
    dev = F.col("prob") - F.col("line_consensus")
    return long.groupBy("book").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.avg(dev).alias("mean_deviation"),
        F.avg(F.abs(dev)).alias("mean_abs_deviation"),
        F.avg((dev > 0).cast("double")).alias("share_above"),
    )


def cross_book_arbitrage(quotes: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Scrapes where backing each side at its best book costs less than certainty."""
    h, s = preset.harbor_side, preset.summit_side
    q = usable_quotes(quotes).filter(F.col("side").isin([h, s]))
    best = earliest_by(q, ["scrape_id", "contest", "side"], [F.col("p"), F.col("book")], cols=["p", "book", "scraped_at"])
    g = best.groupBy("scrape_id", "contest").agg(
        F.max(F.when(F.col("side") == h, F.struct("p", "book"))).alias("bh"),
        F.max(F.when(F.col("side") == s, F.struct("p", "book"))).alias("bs"),
        F.max("scraped_at").alias("scraped_at"),
    )
    g = g.filter(F.col("bh").isNotNull() & F.col("bs").isNotNull())
    total = F.col("bh.p") + F.col("bs.p")
    out = g.select(
        "scrape_id",
        "contest",
        "scraped_at",
        F.col("bh.book").alias("book_marlow"),
        F.col("bh.p").alias("prob_marlow"),
        F.col("bs.book").alias("book_quill"),
        F.col("bs.p").alias("prob_quill"),
        total.alias("book_sum"),
    )
    return out.filter(F.col("book_sum") < 1).withColumn("margin", 1 - F.col("book_sum"))


def odds_format_audit(boards: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    books = book_columns(boards)
    lines = exclude_value(boards.dropDuplicates(LINE_KEYS), "answer", preset.separator_answer)
    long = unpivot_quotes(lines, LINE_KEYS, books)
    t = trim_spaces("quote")
    fmt = quote_format("quote")
    zero_den = (fmt == "fraction") & (F.get(F.split(t, "/", 2), 1).try_cast("double") == 0)
    return long.groupBy("book", fmt.alias("format")).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count(F.when(F.col("quote") != t, F.lit(1))).alias("n_padded"),
        F.count(F.when(zero_den, F.lit(1))).alias("n_zero_denominator"),
    )


def active_books(boards: DataFrame, preset: ElectionPreset = DEFAULT_PRESET) -> DataFrame:
    """Book columns holding at least one non-empty quote, with volume and time range."""
    books = book_columns(boards)
    lines = exclude_value(boards, "answer", preset.separator_answer)
    long = unpivot_quotes(lines, ["scrape_id", "scraped_at"], books).filter(trim_spaces("quote") != "")
    return long.groupBy("book").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.countDistinct("scrape_id").alias("n_scrapes"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
    )


# --- What the queries return, as DuckDB statements over the same tables -------------------

BOARD_QUOTES_SQL = r"""
WITH lines AS (
  SELECT * FROM odds_boards WHERE answer IS DISTINCT FROM chr(10) || chr(10) AND state IS NOT NULL
), cells AS (
  SELECT * FROM lines UNPIVOT INCLUDE NULLS (quote FOR book IN (""" + ", ".join(ODDS_BOOKS) + r"""))
), parsed AS (
  SELECT *, replace(state, '-', ' ') AS contest,
    replace(replace(replace(replace(replace(answer, 'Summits', 'Quill'), 'Summit', 'Quill'), 'Harbors', 'Marlow'),
            'Harbour', 'Marlow'), 'Harbor', 'Marlow') AS side,
    regexp_replace(quote, '^[ \t\n\r\f\x{0B}]+|[ \t\n\r\f\x{0B}]+$', '', 'g') AS t
  FROM cells
), terms AS (
  SELECT *,
    try_cast(trunc(try_cast(CASE WHEN instr(t, '/') > 0 THEN substr(t, 1, instr(t, '/') - 1) ELSE t END AS DOUBLE)) AS BIGINT) AS n,
    coalesce(nullif(try_cast(trunc(try_cast(CASE WHEN instr(t, '/') > 0 THEN substr(t, instr(t, '/') + 1) END AS DOUBLE)) AS BIGINT), 0), 1) AS d
  FROM parsed
), probs AS (
  SELECT *,
    CASE WHEN n IS NOT NULL AND CAST(d AS DOUBLE) + CAST(n AS DOUBLE) <> 0
         THEN CAST(d AS DOUBLE) / (CAST(d AS DOUBLE) + CAST(n AS DOUBLE)) END AS p_raw
  FROM terms
), quotes AS (
  SELECT *, round_even(p_raw * 100, 0) / 100 + 0.0 AS prob FROM probs
)
"""

BOOKMAKER_CONSENSUS_SQL = BOARD_QUOTES_SQL + r"""
, per AS (
  SELECT scrape_id, scraped_at, contest, side,
         sum(CAST(round_even(prob * 100, 0) AS BIGINT)) AS cents, count(prob) AS n_quotes
  FROM quotes GROUP BY scrape_id, scraped_at, contest, side
), latest AS (
  SELECT contest, max((scraped_at, scrape_id)) AS k FROM per GROUP BY contest
)
SELECT per.contest, side, scrape_id, scraped_at, n_quotes,
       CASE WHEN n_quotes > 0 THEN round_even(cents / n_quotes, 0) / 100 + 0.0 END AS book_prob
FROM per JOIN latest ON per.contest = latest.contest AND (per.scraped_at, per.scrape_id) = latest.k
"""

CONSENSUS_HISTORY_SQL = BOARD_QUOTES_SQL + r"""
, per AS (
  SELECT scrape_id, scraped_at, contest, side,
         sum(CAST(round_even(prob * 100, 0) AS BIGINT)) AS cents, count(prob) AS n_quotes
  FROM quotes GROUP BY scrape_id, scraped_at, contest, side
), c AS (
  SELECT *, CASE WHEN n_quotes > 0 THEN round_even(cents / n_quotes, 0) / 100 + 0.0 END AS book_prob FROM per
)
SELECT scrape_id, contest, side, scraped_at, n_quotes, book_prob,
  round_even((book_prob - last_value(book_prob IGNORE NULLS) OVER (PARTITION BY contest, side ORDER BY scraped_at, scrape_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) * 100, 0) / 100 + 0.0 AS change
FROM c
"""

LAND_ODDS_QUOTES_SQL = r"""
WITH dl AS (SELECT DISTINCT * FROM odds_boards)
""" + BOARD_QUOTES_SQL.replace("SELECT * FROM odds_boards WHERE", "SELECT * FROM dl WHERE").replace("WITH lines AS", ", lines AS") + r"""
SELECT scrape_id, idx, state AS raw_state, book, scraped_at, landed_at, answer AS raw_answer, contest, side, quote,
  n AS numerator, d AS denominator, prob AS implied_prob,
  CASE WHEN prob IS NULL THEN 'bad' WHEN instr(t, '/') = 0 THEN 'whole' ELSE 'fraction' END AS status
FROM quotes WHERE quote IS NOT NULL
"""

TWO_SIDED_GROUPS_SQL = r"""
WITH q AS (""" + LAND_ODDS_QUOTES_SQL + r"""),
u AS (
  SELECT DISTINCT scrape_id, contest, book, side,
         CAST(denominator AS DOUBLE) / (CAST(denominator AS DOUBLE) + CAST(numerator AS DOUBLE)) AS p
  FROM q WHERE status <> 'bad'
), g AS (
  SELECT scrape_id, contest, book, count(*) AS n,
    count(*) FILTER (WHERE side = 'Marlow') AS nh, count(*) FILTER (WHERE side = 'Quill') AS ns,
    max(p) FILTER (WHERE side = 'Marlow') AS ph, max(p) FILTER (WHERE side = 'Quill') AS ps
  FROM u GROUP BY scrape_id, contest, book
), ok AS (
  SELECT scrape_id, contest, book, ph, ps, ph + ps AS overround FROM g WHERE n = 2 AND nh = 1 AND ns = 1
)
"""

FAIR_PROBABILITY_SQL = TWO_SIDED_GROUPS_SQL + r"""
SELECT scrape_id, contest, book, 'Marlow' AS side, ph AS implied_prob, overround, ph / overround AS fair_prob FROM ok
UNION ALL
SELECT scrape_id, contest, book, 'Quill', ps, overround, ps / overround FROM ok
"""

BOOK_OVERROUND_SQL = TWO_SIDED_GROUPS_SQL + r"""
SELECT book, count(*) AS n_pairs, avg(overround - 1) AS mean_margin, min(overround - 1) AS min_margin,
       max(overround - 1) AS max_margin, count(*) FILTER (WHERE overround < 1) AS n_negative
FROM ok GROUP BY book
"""

ACTIVE_BOOKS_SQL = r"""
WITH lines AS (SELECT * FROM odds_boards WHERE answer IS DISTINCT FROM chr(10) || chr(10)),
cells AS (
  UNPIVOT lines ON COLUMNS(* EXCLUDE (scrape_id, scraped_at, landed_at, idx, answer, state)) INTO NAME book VALUE quote
)
SELECT book, count(*) AS n_quotes, count(DISTINCT scrape_id) AS n_scrapes,
       min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM cells WHERE regexp_replace(quote, '^[ \t\n\r\f\x{0B}]+|[ \t\n\r\f\x{0B}]+$', '', 'g') <> ''
GROUP BY book
"""

ODDS_FORMAT_AUDIT_SQL = r"""
WITH lines AS (SELECT DISTINCT * FROM odds_boards WHERE answer IS DISTINCT FROM chr(10) || chr(10)),
cells AS (
  UNPIVOT lines ON COLUMNS(* EXCLUDE (scrape_id, scraped_at, landed_at, idx, answer, state)) INTO NAME book VALUE quote
), t AS (
  SELECT book, quote, regexp_replace(quote, '^[ \t\n\r\f\x{0B}]+|[ \t\n\r\f\x{0B}]+$', '', 'g') AS t FROM cells
), f AS (
  SELECT *, CASE WHEN t = '' THEN 'empty' WHEN regexp_matches(t, '^[0-9]+/[0-9]+$') THEN 'fraction'
                 WHEN regexp_matches(t, '^[0-9]+$') THEN 'whole' WHEN regexp_matches(t, '^[0-9]+\.[0-9]+$') THEN 'decimal'
                 ELSE 'text' END AS format
  FROM t
)
SELECT book, format, count(*) AS n_cells, count(*) FILTER (WHERE quote <> t) AS n_padded,
  count(*) FILTER (WHERE format = 'fraction' AND try_cast(substr(t, instr(t, '/') + 1) AS DOUBLE) = 0) AS n_zero_denominator
FROM f GROUP BY book, format
"""

_DISTINCT_QUOTES_SQL = BOARD_QUOTES_SQL.replace("SELECT * FROM odds_boards WHERE", "SELECT DISTINCT * FROM odds_boards WHERE")

_LATEST_SCRAPE_SQL = r"""
, latest AS (SELECT contest, max((scraped_at, scrape_id)) AS k FROM quotes GROUP BY contest)
, lq AS (
  SELECT quotes.* FROM quotes JOIN latest ON quotes.contest = latest.contest AND (quotes.scraped_at, quotes.scrape_id) = latest.k
  WHERE prob IS NOT NULL
)
"""

BOOK_DISPERSION_SQL = _DISTINCT_QUOTES_SQL + _LATEST_SCRAPE_SQL + r"""
SELECT contest, side, count(DISTINCT book) AS n_books, min(prob) AS min_prob, max(prob) AS max_prob,
       round_even((max(prob) - min(prob)) * 100, 0) / 100 + 0.0 AS range_prob, stddev_pop(prob) AS stddev_prob
FROM lq GROUP BY contest, side
"""

BEST_PRICE_BY_SIDE_SQL = BOARD_QUOTES_SQL + _LATEST_SCRAPE_SQL + r"""
SELECT contest, side, any_value(scrape_id) AS scrape_id, arg_min(book, (p_raw, book, t)) AS best_book,
       arg_min(t, (p_raw, book, t)) AS best_quote, min(p_raw) AS best_prob, count(DISTINCT book) AS n_books
FROM lq GROUP BY contest, side
"""

BOOK_HOUSE_BIAS_SQL = _DISTINCT_QUOTES_SQL + r"""
, ok AS (SELECT * FROM quotes WHERE prob IS NOT NULL)
, lc AS (
  SELECT *, round_even(sum(CAST(round_even(prob * 100, 0) AS BIGINT)) OVER (PARTITION BY scrape_id, idx, state)
            / count(*) OVER (PARTITION BY scrape_id, idx, state), 0) / 100 + 0.0 AS line_consensus
  FROM ok
)
SELECT book, count(*) AS n_quotes, avg(prob - line_consensus) AS mean_deviation, avg(abs(prob - line_consensus)) AS mean_abs_deviation,
       avg(CASE WHEN prob - line_consensus > 0 THEN 1.0 ELSE 0.0 END) AS share_above
FROM lc GROUP BY book
"""

CROSS_BOOK_ARBITRAGE_SQL = r"""
WITH q AS (""" + LAND_ODDS_QUOTES_SQL + r"""),
u AS (
  SELECT scrape_id, scraped_at, contest, side, book,
         CAST(denominator AS DOUBLE) / (CAST(denominator AS DOUBLE) + CAST(numerator AS DOUBLE)) AS p
  FROM q WHERE status <> 'bad' AND side IN ('Marlow', 'Quill')
), best AS (
  SELECT scrape_id, contest, side, max(scraped_at) AS scraped_at, min(p) AS p, arg_min(book, (p, book)) AS book
  FROM u GROUP BY scrape_id, contest, side
), g AS (
  SELECT h.scrape_id, h.contest, greatest(h.scraped_at, s.scraped_at) AS scraped_at, h.book AS book_marlow, h.p AS prob_marlow,
         s.book AS book_quill, s.p AS prob_quill, h.p + s.p AS book_sum
  FROM best h JOIN best s ON h.scrape_id = s.scrape_id AND h.contest = s.contest AND h.side = 'Marlow' AND s.side = 'Quill'
)
SELECT *, 1 - book_sum AS margin FROM g WHERE book_sum < 1
"""

FAIR_PROBABILITY_SHIN_SQL = TWO_SIDED_GROUPS_SQL + r"""
, z AS (
  SELECT *, CASE WHEN overround <= 1 THEN 0.0
                 ELSE (overround - 1) * ((ph - ps) * (ph - ps) - overround) / (overround * ((ph - ps) * (ph - ps) - 1)) END AS z
  FROM ok
), s AS (
  SELECT scrape_id, contest, book, 'Marlow' AS side, ph AS implied_prob, z, overround FROM z
  UNION ALL SELECT scrape_id, contest, book, 'Quill', ps, z, overround FROM z
)
SELECT scrape_id, contest, book, side, implied_prob, z,
  CASE WHEN overround <= 1 THEN implied_prob / overround
       ELSE (sqrt(z * z + 4 * (1 - z) * implied_prob * implied_prob / overround) - z) / (2 * (1 - z)) END AS fair_prob
FROM s
"""

FAIR_CONSENSUS_SQL = (
    "WITH fp AS (" + FAIR_PROBABILITY_SQL + "), bc AS (" + BOOKMAKER_CONSENSUS_SQL + r""")
SELECT contest, side, max(scrape_id) AS scrape_id, count(*) AS n_books, avg(implied_prob) AS mean_implied_prob, avg(fair_prob) AS fair_prob
FROM fp WHERE (contest, scrape_id) IN (SELECT DISTINCT contest, scrape_id FROM bc)
GROUP BY contest, side
"""
)
