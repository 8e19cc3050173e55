"""Sorted tables in written ranges, so that places and running sums need no task that reads a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = "range_number"


def written_in_ranges(df: DataFrame, order: list[str | Column], folder: str) -> DataFrame:
    """``df`` written to ``folder``, with the number of the sorted range that each row lies in.

    Rows that are equal in ``order`` share a range. ``folder`` is replaced.
    """
    df.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()).write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def sums_before(ranged: DataFrame, within: list[str], **values: Column) -> DataFrame:
    """Per group of ``within`` and range: each value's sum over the group's earlier ranges, and ``<name>_in_all``.

    ``within`` must not be null. A group has at most one row for each range.
    """
    group = Window.partitionBy(*within)
    earlier = group.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*within, RANGE).agg(*(F.sum(value).alias(name) for name, value in values.items()))
    return sums.select(*within, RANGE, *(
        column for name in values for column in (
            F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name), F.sum(name).over(group).alias(f"{name}_in_all"))))


def with_place(ranged: DataFrame, within: str, order: list[Column], name: str) -> DataFrame:
    """``ranged`` (written in the order of ``within`` and ``order``) with each row's place in its group, from 1."""
    in_range = F.row_number().over(Window.partitionBy(within, RANGE).orderBy(*order))
    before = sums_before(ranged, [within], rows_before=F.lit(1))
    return ranged.withColumn(name, in_range).join(before, [within, RANGE]).withColumn(
        name, (F.col(name) + F.col("rows_before")).cast("bigint")).drop(RANGE, "rows_before", "rows_before_in_all")
