"""The state of keyed matrices at the end of each day, from their write logs.

Only changes are followed: what a write puts into a cell, less what it replaces there. Running totals of the changes give each
day's state without listing all cells once a day.

Squares of values come and go, and a floating-point total would keep the rounding errors of large ones after they have
gone. So squares are scaled to whole numbers of up to 37 digits, by a power of ten for each matrix, and added exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Digits that a matrix's squares have in total at most.
DIGITS = 36


def daily_states(writes: DataFrame, keys: list[str], day: str = "day", order: str = "seq") -> DataFrame:
    """``(keys, day, writes, entries, nonzero, norm)`` for each day on which a matrix was written.

    ``writes`` has ``i, j, v``, the day, and ``order``: of a cell's writes up to a day, the one with the largest ``order`` is in force. Rows
    equal in ``order`` are copies of one write.
    """
    cell = [*keys, "i", "j"]
    latest = F.max_by("v", order).alias("v")
    by_day = writes.groupBy(*cell, day).agg(F.count_distinct(order).alias("writes"), F.max(order).alias(order), latest)
    past = Window.partitionBy(*cell).orderBy(day)
    in_force = lambda rows: F.max(F.struct(order, "v")).over(rows)["v"]
    changes = by_day.select(
        *keys, day, "writes", in_force(past.rowsBetween(Window.unboundedPreceding, 0)).alias("new"),
        in_force(past.rowsBetween(Window.unboundedPreceding, -1)).alias("old"),
    )
    # No total is above the number of changes times the largest square.
    most = changes.groupBy(*keys).agg((F.log10(F.max(F.abs("new"))) * 2 + F.log10(F.count(F.lit(1)))).alias("size"))
    scaled = changes.join(most.select(*keys, F.pow(F.lit(10.0), F.coalesce(DIGITS - F.ceil("size"), F.lit(0))).alias("scale")), keys)

    def square(v: str) -> Column:
        return F.coalesce((F.col(v) * F.col(v) * F.col("scale")).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))

    one_if = lambda c: F.coalesce(c.cast("int"), F.lit(0))
    per_day = scaled.groupBy(*keys, day).agg(
        F.sum("writes").alias("writes"), F.count_if(F.col("old").isNull()).alias("entries"),
        F.sum(one_if(F.col("new") != 0) - one_if(F.col("old") != 0)).alias("nonzero"),
        F.sum(square("new")).alias("gained"), F.sum(square("old")).alias("lost"), F.first("scale").alias("scale"),
    )
    so_far = Window.partitionBy(*keys).orderBy(day)
    left = (F.sum("gained").over(so_far) - F.sum("lost").over(so_far)).cast("double")
    return per_day.select(
        *keys, day, F.col("writes").cast("bigint").alias("writes"), F.sum("entries").over(so_far).cast("bigint").alias("entries"),
        F.sum("nonzero").over(so_far).cast("bigint").alias("nonzero"), F.sqrt(left / F.col("scale")).alias("norm"),
    )
