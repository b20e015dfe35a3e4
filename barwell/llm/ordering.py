"""Places of rows in an order over a whole table, without one task that holds them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwell.llm.components import settled

ROW_BITS = 33  # monotonic ids count rows in these bits, and partitions in those above


def numbered(frame: DataFrame, name: str, *order: Column) -> DataFrame:
    """The frame with each row's place in the order, from 1, as the long column ``name``.

    The rows are sorted by ranges and written once. A row's place is its place within its
    range after the rows of all earlier ranges, so only one row for each range meets in one
    task. Rows that the order leaves equal come in any order.
    """
    rows = settled(frame.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", ROW_BITS)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1)) + 1
    # One row for each partition of the sort, so small enough for every task.
    return rows.withColumn("_part", part).join(F.broadcast(ranges), "_part").select(*frame.columns, place.alias(name))
