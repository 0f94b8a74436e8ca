"""As-of join: each row meets the nearest earlier (or later) row of its key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000
"""Microseconds in a day, the length of a stretch of time that one task sorts."""


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], at: Column, time: str, values: Sequence[str], order: Sequence[str] = (), forward: bool = False) -> DataFrame:
    """Adds to each row of ``left`` the ``values`` of one row of ``right`` with equal ``keys``:
    that with the latest ``time`` not after ``at``, or with ``forward`` the earliest not before.

    Of equal times the row with the largest ``order`` counts, then that with the largest values.
    Rows without a match, with a null key or a null ``at`` get nulls. Both sides are sorted
    together day by day, never paired; what stood at the end of a day is carried on to the days
    that need it, so a key's history can be split between tasks.
    """
    keys, values = list(keys), list(values)

    def tick(c: Column) -> Column:
        micros = F.unix_micros(c.cast("timestamp"))
        return -micros if forward else micros

    day = F.floor(F.col("__at") / DAY).cast("long").alias("__day")
    known = reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in [*keys, time]))
    found = F.struct(*(F.col(c).alias(f"__o{i}") for i, c in enumerate(order)), *values).alias("__found")
    offers = right.where(known).select(*keys, tick(F.col(time)).alias("__at"), found).select("*", day)
    asks = left.select(*keys, tick(at).alias("__at"), F.struct(*left.columns).alias("__row")).select("*", day)

    ends = offers.groupBy(*keys, "__day").agg(F.max(F.struct("__at", "__found")).alias("__end"))
    days = ends.unionByName(asks.select(*keys, "__day").distinct().withColumn("__asked", F.lit(True)), allowMissingColumns=True)
    days = days.groupBy(*keys, "__day").agg(F.max("__end").alias("__end"), F.max("__asked").alias("__asked"))
    before = Window.partitionBy(*keys).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("__end", F.last("__end", ignorenulls=True).over(before)).where("__asked AND __end IS NOT NULL")
    carried = carried.select(*keys, "__day", F.col("__end.__found").alias("__found"))

    # Within a day: what was carried on (no time), then offers before asks of the same moment.
    both = asks.unionByName(offers, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "__day").orderBy(F.asc_nulls_first("__at"), F.col("__row").isNotNull(), "__found").rowsBetween(Window.unboundedPreceding, 0)
    met = both.withColumn("__found", F.last("__found", ignorenulls=True).over(so_far)).where("__row IS NOT NULL")
    return met.select("__row.*", *(F.col(f"__found.{v}").alias(v) for v in values))
