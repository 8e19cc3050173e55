"""Cleaning: drop rows missing a critical value, and audit what that removes.

Cleaning is a single filter of AND-ed ``IS NOT NULL`` tests, which Catalyst
pushes into the Parquet scan. It is deliberately not ``na.drop``: NaN, ``?``
and empty text are values and must survive.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.expressions import pct, qcol
from claimlens.operators.roles import resolve_roles


def critical_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """The columns cleaning checks: given ones, else the critical role (first five)."""
    return list(columns) if columns is not None else resolve_roles(df.schema).critical


def complete_predicate(columns: Sequence[str]) -> Column:
    """True when every listed column is non-null; always true for no columns."""
    tests = [qcol(c).isNotNull() for c in columns]
    return reduce(lambda a, b: a & b, tests) if tests else F.lit(True)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose critical columns are all non-null, every column unchanged.

    Copies stay, and cleaning twice gives the same rows.
    """
    cols = critical_columns(df, columns)
    return df.filter(complete_predicate(cols)) if cols else df


def cleaning_audit(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: rows_before, rows_after, rows_removed, removed_pct.

    Both counts come from one conditional aggregate, so the table is scanned once.
    """
    keep = complete_predicate(critical_columns(df, columns))
    counts = df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(keep).alias("rows_after"))
    removed = F.col("rows_before") - F.col("rows_after")
    return counts.select(
        "rows_before",
        "rows_after",
        removed.alias("rows_removed"),
        pct(removed, F.col("rows_before")).alias("removed_pct"),
    )


def column_null_audit(df: DataFrame) -> DataFrame:
    """Per column: rows, null_count, question_marks ('?' in text) and nan_count (floats).

    One aggregate over all columns, then unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    structs = []
    for i, f in enumerate(df.schema.fields):
        c = qcol(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"nulls_{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c == F.lit("?")).alias(f"q_{i}"))
            q = F.col(f"q_{i}")
        else:
            q = F.lit(0).cast("bigint")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"nan_{i}"))
            nan = F.col(f"nan_{i}")
        else:
            nan = F.lit(0).cast("bigint")
        structs.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("rows").alias("rows"),
            F.col(f"nulls_{i}").alias("null_count"),
            q.alias("question_marks"),
            nan.alias("nan_count"),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))
