"""Distributions: age summary, equal-width histograms, age bands, value shares
and positive-label rates.

Shares divide by a total taken from the grouped result itself (a window over
the output rows, which are one per distinct value), so the source is scanned
once and no raw rows are gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.expressions import (
    AGE_BANDS,
    HISTOGRAM_BINS,
    band,
    assign_bins,
    edge,
    is_positive,
    pct,
    qcol,
    text_number,
)
from claimlens.operators.roles import resolve_roles, require
from claimlens.operators.selection import exact_median


def _whole_result() -> Window:
    """Window over all rows of a small grouped result (one row per distinct value)."""
    return Window.partitionBy()


def _number(df: DataFrame, column: str) -> Column:
    """The column's value; null for NaN, and for text that does not read as a number."""
    c, data_type = qcol(column), df.schema[column].dataType
    if isinstance(data_type, T.StringType):
        c = text_number(c)
    return F.when(~F.isnan(c), c) if isinstance(data_type, (T.DoubleType, T.FloatType, T.StringType)) else c


def _rows(weight: str | None) -> Column:
    """How many rows a group has: ``weight`` names the column that says so when rows were counted before."""
    return F.count(F.lit(1)) if weight is None else F.coalesce(F.sum(qcol(weight)), F.lit(0)).cast("bigint")


def age_summary(df: DataFrame, column: str | None = None, weight: str | None = None) -> DataFrame:
    """One row: mean, exact median, min and max of the ages.

    Null, NaN and text that is no number are skipped. The first pass finds all
    but the median; few more find that in bounded memory, whatever the number
    of different values. ``weight`` names a column that says how many rows a
    row stands for.
    """
    name = column or require(resolve_roles(df.schema).age, "age")
    ages = df.select(_number(df, name).alias("age"), (F.lit(1) if weight is None else qcol(weight)).cast("bigint").alias("n")).where(
        "age is not null").withColumn("x", F.col("age").cast("double"))
    mean = F.avg("x") if weight is None else F.try_divide(F.sum(F.col("x") * F.col("n")), F.sum("n"))
    found = ages.agg(mean.alias("mean"), F.min("age").alias("min"), F.max("age").alias("max"), F.sum("n").alias("n"),
                     F.min("x").alias("low"), F.max("x").alias("high")).first()
    median = exact_median(ages, found["low"], found["high"], found["n"] or 0)
    kind = ages.schema["age"].dataType.simpleString()
    return df.sparkSession.createDataFrame(
        [(found["mean"], median, found["min"], found["max"])], f"mean double, median double, min {kind}, max {kind}")


def histograms(df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS,
               weight: str | None = None) -> DataFrame:
    """Equal-width histograms of several numeric columns.

    Per column, over non-null, non-NaN values: ``lo``/``hi`` are the min and
    max (widened by 0.5 each way for a constant column, 0 and 1 with no
    values); bins are ``[lower, upper)`` with the last one closed. One row
    per column and bin, empty bins included: column_name, bin, lower, upper, n.

    Two passes: one aggregate for the edges, then a broadcast of the
    per-column edges (one row per column) onto the unpivoted values and a
    grouped count. Only ``columns x bins`` counts are shuffled. ``weight``
    names a column that says how many rows a row stands for.
    """
    values = [_number(df, c).cast("double") for c in columns]
    edges_wide = df.agg(*[a for i, v in enumerate(values)
                          for a in (F.min(v).alias(f"lo_{i}"), F.max(v).alias(f"hi_{i}"))])
    lo0, hi0 = F.col("lo0"), F.col("hi0")
    edges = edges_wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"lo_{i}").alias("lo0"),
                 F.col(f"hi_{i}").alias("hi0"))
        for i, c in enumerate(columns)
    ]))).select(
        "column_name",
        F.when(lo0.isNull(), F.lit(0.0)).when(lo0 == hi0, lo0 - 0.5).otherwise(lo0).alias("lo"),
        F.when(hi0.isNull(), F.lit(1.0)).when(lo0 == hi0, hi0 + 0.5).otherwise(hi0).alias("hi"),
    )
    many = [] if weight is None else [qcol(weight).alias("weight")]
    long = df.select(*many, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), v.alias("x")) for c, v in zip(columns, values)
    ]))).filter(F.col("x").isNotNull())
    lo, hi = F.col("lo"), F.col("hi")
    placed = assign_bins(long.join(F.broadcast(edges), "column_name"), "x", "lo", "hi", "bin", bins)
    counts = placed.groupBy("column_name", "bin").agg(_rows("weight" if many else None).alias("n"))
    grid = edges.select("column_name", "lo", "hi",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin"), lo, hi, bins).alias("lower"),
        edge(F.col("bin") + 1, lo, hi, bins).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def histogram(df: DataFrame, column: str | None = None, bins: int = HISTOGRAM_BINS,
              weight: str | None = None) -> DataFrame:
    """Histogram of one column (the age role by default): bin, lower, upper, n."""
    name = column or require(resolve_roles(df.schema).age, "age")
    return histograms(df, [name], bins, weight).drop("column_name")


def _band_labels(df: DataFrame, bands) -> DataFrame:
    """The band labels in order, as a tiny DataFrame to left-join counts onto."""
    return df.sparkSession.createDataFrame(
        [(label, i) for i, (_, _, label) in enumerate(bands)], "band string, band_order int")


def band_counts(df: DataFrame, column: str | None = None, bands=AGE_BANDS, weight: str | None = None) -> DataFrame:
    """Rows per band, every band listed: band, n, pct of the rows that fall in any band."""
    name = column or require(resolve_roles(df.schema).age, "age")
    counts = (df.select(band(_number(df, name), bands).alias("band"), *([] if weight is None else [qcol(weight)]))
              .filter(F.col("band").isNotNull())
              .groupBy("band").agg(_rows(weight).alias("n")))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (_band_labels(df, bands).join(F.broadcast(counts), "band", "left")
            .select("band", "band_order", n.alias("n"))
            .select("band", "n", pct(F.col("n"), F.sum("n").over(_whole_result())).alias("pct"),
                    "band_order")
            .orderBy("band_order").drop("band_order"))


def band_positive_rate(df: DataFrame, age: str | None = None, label: str | None = None,
                       bands=AGE_BANDS) -> DataFrame:
    """Per band, every band listed: n, positives (fraud labels), positive_pct."""
    roles = resolve_roles(df.schema)
    age = age or require(roles.age, "age")
    label = label or require(roles.fraud, "fraud")
    counts = (df.select(band(_number(df, age), bands).alias("band"),
                        is_positive(qcol(label)).alias("positive"))
              .filter(F.col("band").isNotNull())
              .groupBy("band").agg(F.count(F.lit(1)).alias("n"),
                                   F.count_if(F.col("positive")).alias("positives")))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    positives = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    return (_band_labels(df, bands).join(F.broadcast(counts), "band", "left")
            .select("band", n.alias("n"), positives.alias("positives"), "band_order")
            .select("band", "n", "positives",
                    pct(F.col("positives"), F.col("n")).alias("positive_pct"), "band_order")
            .orderBy("band_order").drop("band_order"))


def value_share(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Count and share per value exactly as stored (null is a group): value, n, pct.

    The denominator is every row of ``df``; ``weight`` names a column that says
    how many rows a row stands for.
    """
    grouped = df.groupBy(qcol(column).cast("string").alias("value")).agg(_rows(weight).alias("n"))
    return grouped.select("value", "n", pct(F.col("n"), F.sum("n").over(_whole_result())).alias("pct"))


def gender_share(df: DataFrame, column: str | None = None, weight: str | None = None) -> DataFrame:
    """Share of rows per gender value as keyed in: value, n, pct."""
    return value_share(df, column or require(resolve_roles(df.schema).gender, "gender"), weight)


def fraud_share(df: DataFrame, column: str | None = None,
                positive_values: Sequence[str] | None = None, weight: str | None = None) -> DataFrame:
    """Share per fraud label: value, n, pct, is_positive, total (all rows of ``df``)."""
    name = column or require(resolve_roles(df.schema).fraud, "fraud")
    grouped = df.groupBy(qcol(name).cast("string").alias("value")).agg(_rows(weight).alias("n"))
    total = F.sum("n").over(_whole_result())
    return grouped.select(
        "value", "n", pct(F.col("n"), total).alias("pct"),
        is_positive(F.col("value"), positive_values).alias("is_positive"),
        total.cast("bigint").alias("total"),
    )


def positive_rate_by(df: DataFrame, group: str, label: str | None = None) -> DataFrame:
    """Per value of ``group`` (null a group): n, positives, positive_pct."""
    label = label or require(resolve_roles(df.schema).fraud, "fraud")
    return df.groupBy(qcol(group).alias(group)).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_positive(qcol(label))).alias("positives"),
    ).select(qcol(group), "n", "positives", pct(F.col("positives"), F.col("n")).alias("positive_pct"))
