"""Places of rows in an order over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockweave.llm.graph import saved


def numbered(rows: DataFrame, *order: Column | str, name: str = "place") -> DataFrame:
    """``rows`` with a column ``name``: how many rows come before each one in the given order.

    Ranges of the order are sorted by different tasks, so no group has to fit in one.
    Rows that are equal in all of ``order`` lie in one range; give a last column that
    tells them apart where there may be many. The sorted rows are written to the shared
    folder, so the numbers hold when a task runs again.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = saved(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", 33)
    # one row per task, so this window and the broadcast stay small
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return ordered.join(F.broadcast(starts), part == F.col("_part")).select(*rows.columns, place.alias(name))
