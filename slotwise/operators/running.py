"""Running balances that never fall below zero, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def floored_balance(events: DataFrame, by: str, order: list[str], opening: str, change: str) -> DataFrame:
    """Add ``balance`` after each event, and ``short``: what the event asked for beyond the balance.

    Within each ``by`` group, events apply in ``order`` (a total order) to the group's ``opening`` balance
    (0 or more, the same on all its rows). Each adds its ``change``; what would lead below zero is lost.

    Such a balance is the plain running sum, raised by how far that sum ever fell below zero. So events
    are spread over tasks by group and order, each stretch is summed up on its own, and stretches are
    put together from two numbers each: a group with a third of all events is worked on by many tasks.
    """
    spread = events.repartitionByRange(by, *order).withColumn("_stretch", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy(by, "_stretch").orderBy(*order)
    so_far, before = inside.rowsBetween(Window.unboundedPreceding, 0), inside.rowsBetween(Window.unboundedPreceding, -1)
    summed = spread.withColumn("_sum", F.sum(change).over(so_far))
    summed = summed.withColumn("_low", F.min("_sum").over(so_far)).withColumn("_low_before", F.min("_sum").over(before))

    stretches = summed.groupBy(by, "_stretch").agg(F.sum(change).alias("_total"), F.min("_sum").alias("_least"))
    earlier = Window.partitionBy(by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("_start", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    stretches = stretches.withColumn("_least_before", F.min(F.col("_start") + F.col("_least")).over(earlier)).select(by, "_stretch", "_start", "_least_before")

    joined = summed.join(stretches, [by, "_stretch"])
    opened = F.col(opening) + F.col("_start")
    # ``least`` skips nulls, which stand for no event before.
    fallen = lambda low: F.least(F.lit(0), F.col(opening) + F.col("_least_before"), opened + F.col(low))
    return joined.select(*events.columns, (opened + F.col("_sum") - fallen("_low")).alias("balance"), (fallen("_low_before") - fallen("_low")).alias("short"))
