"""Repeatable samples, scatter-plot points and ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.expressions import HASH_SPACE, in_keyed_sample, qcol, sample_hash
from claimlens.operators.roles import SCATTER_LIMIT, columns_by_type
from claimlens.operators.selection import middle_of

# Column pairs (0-based positions among the scatter columns) that the report plots.
SCATTER_PAIRS = ((0, 1), (0, 2), (1, 2), (2, 3))

PREVIEW_ROWS = 3


def keyed_sample(df: DataFrame, key: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Rows whose key hashes below ``fraction``; the same under any partitioning.

    The decision depends on the key alone, so copies of a key are kept or
    dropped together and the sample is a plain filter (no shuffle).
    """
    return df.filter(in_keyed_sample(qcol(key), fraction, seed))


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42, key: str | None = None) -> DataFrame:
    """Bernoulli sample without replacement; keyed (repeatable) when ``key`` is given."""
    if key is not None:
        return keyed_sample(df, key, fraction, seed)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_of_size(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows (all, if there are fewer), the same ones under any partitioning.

    They are the rows whose keys have the smallest hashes. Counting passes find
    the hash of the last of them, so no task gathers the sample; only among
    rows that share this hash is one ordering by all columns needed.
    """
    rows = df.withColumn("sample__hash", F.coalesce(sample_hash(qcol(key), seed), F.lit(int(HASH_SPACE))))
    if n <= 0 or df.count() <= n:
        return df.limit(0) if n <= 0 else df
    hashes = rows.select(F.col("sample__hash").cast("double").alias("x"), F.lit(1).alias("n"))
    last = int(middle_of(hashes, 0.0, HASH_SPACE, n - 1, n - 1))
    below, equal = rows.where(F.col("sample__hash") < last), rows.where(F.col("sample__hash") == last)
    return below.unionByName(preview(equal, n - below.count())).drop("sample__hash")


def scatter_pairs(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Points for the report's scatter plots: x_column, y_column, x, y.

    Pairs are taken among the first four numeric columns; two columns give
    one pair, three give three, four give four. Points with a null coordinate
    are left out.
    """
    cols = list(columns) if columns is not None else columns_by_type(df.schema, "numeric", SCATTER_LIMIT)
    pairs = [(cols[a], cols[b]) for a, b in SCATTER_PAIRS if b < len(cols)]
    if not pairs:
        return df.sparkSession.createDataFrame([], "x_column string, y_column string, x double, y double")
    points = df.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("x_column"), F.lit(b).alias("y_column"),
                 qcol(a).cast("double").alias("x"), qcol(b).cast("double").alias("y"))
        for a, b in pairs
    ])))
    return points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def preview(df: DataFrame, n: int = PREVIEW_ROWS, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order, every column unchanged.

    Rows are ordered by ``order_by`` then by every other column in schema
    order, ascending with nulls first, so ties leave only identical rows.
    Spark plans this as a top-k (``TakeOrderedAndProject``), not a full sort.
    """
    first = list(order_by or [])
    rest = [c for c in df.columns if c not in first]
    return df.orderBy(*[qcol(c).asc_nulls_first() for c in first + rest]).limit(n)
