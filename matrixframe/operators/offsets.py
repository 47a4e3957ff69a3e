"""Running totals within groups of any size.

A plain window sends a whole group to one task. Here each group is first dealt
into parts by a hash of its rows; parts are summed, the few part totals are
accumulated, and rows are accumulated inside their part only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 2_000


def running_start(
    df: DataFrame, group: list[str], order: list[Column], size: Column, into: str, rows: int
) -> DataFrame:
    """Add ``into``: the sum of ``size`` over the rows of the group that come earlier.

    The order is pseudorandom but depends only on ``order``, which must tell
    the rows of a group apart (equal rows are interchangeable). ``rows`` is the
    row count of ``df``; it only sets how many parts a group is dealt into.
    ``group`` columns must not be null.
    """
    parts = max(1, -(-rows // ROWS_PER_PART))
    part, local, before = f"{into}_part", f"{into}_local", f"{into}_before"
    dealt = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    totals = dealt.groupBy(*group, part).agg(F.sum(size).alias(local))
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, part, F.coalesce(F.sum(local).over(earlier), F.lit(0)).alias(before))
    inside = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn(local, F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .join(offsets, [*group, part])
        .withColumn(into, (F.col(local) + F.col(before)).cast("long"))
        .drop(part, local, before)
    )
