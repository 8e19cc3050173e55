"""Approximate statistics for tables too large for exact ones.

All are single-pass aggregates with bounded, mergeable state: Greenwald-Khanna
style quantile summaries (``percentile_approx``) and HyperLogLog++ sketches
(``approx_count_distinct``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.expressions import qcol
from claimlens.operators.profile import numeric_columns
from claimlens.operators.roles import NUMERIC_LIMIT, require, resolve_roles

# percentile_approx accuracy: the rank error is at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10000
QUARTILES = (0.25, 0.5, 0.75)


def _finite(c, data_type: T.DataType):
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def approx_median(df: DataFrame, column: str | None = None,
                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row: an approximate median (rank error at most ``1/accuracy``), null with no values."""
    name = column or require(resolve_roles(df.schema).age, "age")
    c = _finite(qcol(name), df.schema[name].dataType)
    return df.agg(F.percentile_approx(c, 0.5, accuracy).cast("double").alias("median"))


def approx_quantiles(df: DataFrame, columns: Sequence[str] | None = None,
                     quantiles: Sequence[float] = QUARTILES, accuracy: int = QUANTILE_ACCURACY,
                     limit: int | None = NUMERIC_LIMIT) -> DataFrame:
    """Approximate quartiles per numeric column over non-null, non-NaN values.

    Columns: column_name, p25, p50, p75 (named after ``quantiles``). Columns
    with no values are left out. One aggregate for all columns.
    """
    cols = numeric_columns(df, columns, limit)
    names = [f"p{round(q * 100)}" for q in quantiles]
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs, structs = [], []
    for i, c in enumerate(cols):
        v = _finite(qcol(c), fields[c]).cast("double")
        aggs += [F.count(v).alias(f"n_{i}"),
                 F.percentile_approx(v, list(quantiles), accuracy).alias(f"q_{i}")]
        structs.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("n"),
                                *[F.col(f"q_{i}")[j].alias(nm) for j, nm in enumerate(names)]))
    long = df.agg(*aggs).select(F.inline(F.array(*structs)))
    return long.filter(F.col("n") > 0).select("column_name", *names)


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None,
                    rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null values per column: column_name, distinct_count.

    Values are unpivoted to (column, 64-bit hash) pairs and one
    HyperLogLog++ sketch with relative standard deviation ``rsd`` is kept per
    column, merged map-side. Small counts are exact. Text compares exactly
    and NaN counts as one value.
    """
    cols = list(columns) if columns is not None else df.columns
    hashed = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(qcol(c).isNotNull(), F.xxhash64(qcol(c))).alias("h"))
        for c in cols
    ])))
    counts = hashed.groupBy("column_name").agg(
        F.approx_count_distinct("h", rsd).cast("bigint").alias("distinct_count"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(F.broadcast(counts), "column_name", "left").select(
        "column_name", F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"))
