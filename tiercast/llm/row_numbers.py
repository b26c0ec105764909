"""Gapless row numbers over a whole table, without a window that sees all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiercast.session import materialize

# `monotonically_increasing_id` holds the partition above these bits and the row's place in it below
PLACE_BITS = 33


def number_rows(rows: DataFrame, order: list[str] | None = None) -> DataFrame:
    """`rows` with `number`, 0 to count - 1; a column of that name is replaced.

    With `order` the numbers follow those columns, nulls first, however the table is partitioned;
    rows that tie in all of them are numbered in any order. Rows are dealt by ranges of the order
    and written; each range then starts where the ones before it end, so only one count per range
    is ever gathered. Many ties are spread over ranges too. Without `order` nothing is shuffled.
    """
    packed = rows.select(F.struct(*[c for c in rows.columns if c != "number"]).alias("row"))
    if order:
        keys = [F.col("row")[c] for c in order]
        # the last key tells equal rows apart, so that a range need not hold all of them
        packed = packed.withColumn("apart", F.monotonically_increasing_id())
        packed = packed.repartitionByRange(*keys, "apart").sortWithinPartitions(*keys, "apart").drop("apart")
    placed = materialize(packed.withColumn("at", F.monotonically_increasing_id()), "numbered_rows")
    part = F.shiftright("at", PLACE_BITS)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    # one row per written partition
    return (placed.withColumn("part", part).join(F.broadcast(starts), "part")
            .select("row.*", (F.col("start") + F.col("at").bitwiseAND((1 << PLACE_BITS) - 1)).alias("number")))
