"""Running totals over a whole table, or over each of its groups, that no single task has to read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.storage import written


def running_totals(df: DataFrame, order: list[Column], within: list[str] = [], **values: str) -> DataFrame:
    """``df`` with a column ``<name>_before`` for each ``name=column``: its sum over all rows before this one.

    Rows are sorted by ``within`` and ``order`` into ranges, each summed by one
    task; the sums of the ranges are few, and their own running totals are added
    to those within. A group may lie in many ranges.
    """
    ranged = written(df.repartitionByRange(*within, *order).withColumn("range_number", F.spark_partition_id()), "ranges")
    groups = [F.col(c) for c in within]
    earlier = Window.partitionBy(*groups).orderBy("range_number").rowsBetween(Window.unboundedPreceding, -1)
    above = Window.partitionBy(*groups, "range_number").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*groups, "range_number").agg(*(F.sum(c).alias(name) for name, c in values.items()))
    skipped = sums.select(
        F.struct(*groups, "range_number").alias("range_key"),
        *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_skipped") for name in values))
    found = ranged.select("*", *(
        F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{name}_before") for name, c in values.items()))
    return found.join(skipped, F.struct(*groups, "range_number").eqNullSafe(F.col("range_key"))).select(
        *df.columns, *((F.col(f"{name}_before") + F.col(f"{name}_skipped")).alias(f"{name}_before") for name in values))
