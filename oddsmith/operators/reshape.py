"""Reshaping: nested documents to rows, column groups to rows, wide boards to long tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_contracts(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (document, market, contract); a market without contracts gives no row.

    Output columns: ``keep`` columns of the document, ``market`` (struct) and ``contract``
    (struct). Both explodes are generators in the scan stage: no shuffle.
    """
    markets = docs.select(*keep, F.explode("markets").alias("market"))
    return markets.select(*keep, "market", F.explode("market.contracts").alias("contract"))


def unpivot_sides(df: DataFrame, keys: Sequence[str], groups: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Turns column groups into rows, one row per group, in one scan.

    ``groups`` maps a side label column value (an input column holding the side name, or a
    literal when prefixed with '=') to ``{output column: input column}``.
    Example: ``{"candidate_inc": {"winstate": "winstate_inc"}, "candidate_chal": {...}}``.
    """
    structs = []
    for side_col, measures in groups.items():
        side = F.lit(side_col[1:]) if side_col.startswith("=") else F.col(side_col)
        structs.append(F.struct(side.alias("side"), *[F.col(src).alias(dst) for dst, src in measures.items()]))
    return df.select(*keys, F.inline(F.array(*structs)))


def add_complement(df: DataFrame, prob: str, side: str, other: str, keep: Sequence[str] = ()) -> DataFrame:
    """Each row gives two: ``side`` with ``p`` and ``other`` with ``1 - p`` (null stays null)."""
    p = F.col(prob)
    return df.select(
        *keep,
        F.inline(
            F.array(
                F.struct(F.lit(side).alias("side"), p.alias(prob)),
                F.struct(F.lit(other).alias("side"), (F.lit(1.0) - p).alias(prob)),
            )
        ),
    )


def unpivot_quotes(df: DataFrame, keys: Sequence[str], books: Iterable[str], drop_nulls: bool = True) -> DataFrame:
    """Wide board (one column per book) to a long table ``keys + (book, quote)``.

    Null cells are dropped right after the generator, so the long table only carries
    quotes; pass ``drop_nulls=False`` to keep them. Cells are exploded from an array: after
    ``unpivot`` Spark 4.1 can't compile projections that use a quote several times.
    """
    cells = F.array(*(F.struct(F.lit(name).alias("book"), F.col(f"`{name}`").alias("quote")) for name in books))
    long = df.select(*keys, F.inline(cells))
    return long.filter(F.col("quote").isNotNull()) if drop_nulls else long
