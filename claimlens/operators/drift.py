"""How far the columns of new batches have moved from the rows known so far.

Both tables are counted per column and value first, so a value that most rows
share is one row from then on. The counts are sorted into ranges and written;
all distribution functions are summed within ranges, and the few sums of whole
ranges are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.expressions import qcol
from claimlens.operators.ranges import RANGE, sums_before, written_in_ranges

# A value is kept in the column of its kind; the other two are null.
VALUE = ["text", "whole", "real"]


def compared_columns(schema: T.StructType) -> list[T.StructField]:
    """The text and number columns."""
    return [f for f in schema.fields if isinstance(f.dataType, (T.StringType, T.NumericType))]


def _values(fields: list[T.StructField]) -> Column:
    """One row per column of a table's row: column_name, is_text and the value."""
    def entry(field: T.StructField) -> Column:
        text = isinstance(field.dataType, T.StringType)
        whole = isinstance(field.dataType, T.IntegralType)
        value = qcol(field.name)
        empty = F.lit(None)
        return F.struct(
            F.lit(field.name).alias("column_name"), F.lit(text).alias("is_text"),
            (value if text else empty).cast("string").alias("text"),
            (value if whole else empty).cast("bigint").alias("whole"),
            (empty if text or whole else value).cast("double").alias("real"))
    return F.inline(F.array(*map(entry, fields)))


def _product(a: str | Column, b: str | Column) -> Column:
    """The exact product of two row counts."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return a.cast("decimal(19,0)") * b.cast("decimal(19,0)")


def column_drift(known: DataFrame, landed: DataFrame, batch: str, folder: str) -> DataFrame:
    """Per batch of ``landed`` and text or number column of ``known``: ``shift`` and ``unseen_rows``.

    ``shift`` lies between 0 (same shares) and 1 (nothing in common). For text
    it is half the sum of the differences between the shares of each value,
    null included. For numbers it is the largest difference between the shares
    of rows up to any value; null comes before all numbers and NaN after them.
    ``unseen_rows`` counts the batch's rows whose value ``known`` does not hold;
    null is never unseen. If ``known`` has no rows, ``shift`` is null. Rows
    without a batch are not looked at. ``folder`` takes the counted values.
    """
    fields = compared_columns(known.schema)
    keys = ["column_name", "is_text", *VALUE]
    none = F.lit(0).cast("bigint")
    before = known.select(_values(fields)).groupBy(*keys).agg(F.count("*").alias("known")).select(
        F.lit(None).cast(landed.schema[batch].dataType).alias(batch), *keys, "known", none.alias("landed"))
    now = landed.where(qcol(batch).isNotNull()).select(batch, _values(fields)).groupBy(batch, *keys).agg(
        F.count("*").alias("landed")).select(batch, *keys, none.alias("known"), "landed")
    counted = written_in_ranges(before.unionByName(now), ["column_name", *VALUE], folder)

    # Between two values of a batch its own share stands still, so the largest
    # difference lies at one of them or just before it.
    in_range = Window.partitionBy("column_name", RANGE)
    same = Window.partitionBy("column_name", RANGE, *VALUE)
    of_batch = Window.partitionBy("column_name", RANGE, batch)
    placed = counted.select(
        "*", F.sum("known").over(same).alias("known_same"),
        F.sum("known").over(in_range.orderBy(*VALUE)).alias("known_upto"),
        F.sum("landed").over(of_batch.orderBy(*VALUE)).alias("landed_upto")).where(qcol(batch).isNotNull())
    placed = placed.join(sums_before(counted, ["column_name"], known_before=F.col("known")), ["column_name", RANGE]).join(
        sums_before(counted.where(qcol(batch).isNotNull()), ["column_name", batch], landed_before=F.col("landed")),
        ["column_name", batch, RANGE])

    known_upto, landed_upto = F.col("known_before") + F.col("known_upto"), F.col("landed_before") + F.col("landed_upto")
    apart = F.abs(_product("landed", "known_before_in_all") - _product("known_same", "landed_before_in_all"))
    here = F.abs(_product(landed_upto, "known_before_in_all") - _product(known_upto, "landed_before_in_all"))
    below = F.abs(_product(landed_upto - F.col("landed"), "known_before_in_all")
                  - _product(known_upto - F.col("known_same"), "landed_before_in_all"))
    found = placed.groupBy(batch, "column_name", "is_text").agg(
        F.sum(F.when(F.col("is_text"), apart)).alias("apart"),
        F.max(F.when(~F.col("is_text"), F.greatest(here, below))).alias("furthest"),
        F.sum("known_same").alias("known_shared"),
        F.max("known_before_in_all").alias("known"), F.max("landed_before_in_all").alias("landed"),
        F.sum(F.when((F.col("known_same") == 0) & F.coalesce(*(F.col(c).cast("string") for c in VALUE)).isNotNull(),
                     F.col("landed")).otherwise(0)).alias("unseen_rows"))
    rows = F.col("known").cast("double") * F.col("landed").cast("double")
    elsewhere = _product(F.col("known") - F.col("known_shared"), "landed")
    shift = F.when(F.col("is_text"), (F.col("apart") + elsewhere).cast("double") / 2).otherwise(
        F.col("furthest").cast("double"))
    return found.select(batch, "column_name", F.when(F.col("known") > 0, F.try_divide(shift, rows)).alias("shift"),
                        "unseen_rows")
