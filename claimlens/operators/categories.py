"""Categorical results: top values per text column, grouped money amounts and
approximate frequent values.

Top-k per column is a grouped count followed by ``row_number() <= k``; Spark
plans a partial window group limit before the shuffle, so each map task sends
at most ``k`` rows per column however many distinct values a column has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.expressions import money, money_average, money_sum, qcol
from claimlens.operators.roles import (
    CATEGORICAL_LIMIT,
    columns_by_type,
    require,
    resolve_roles,
)

TOP_K = 10


def _unpivot_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) pairs, one per input row and column, values as text."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), qcol(c).cast("string").alias("value"))
        for c in columns
    ])))


def top_categories(df: DataFrame, columns: Sequence[str] | None = None, k: int = TOP_K,
                   limit: int | None = CATEGORICAL_LIMIT) -> DataFrame:
    """The ``k`` most frequent values of each text column: column_name, rank, value, n.

    Null is a value; text is compared exactly. Ties are broken by value in
    code-point order, null last, so the result is fixed.
    """
    cols = list(columns) if columns is not None else columns_by_type(df.schema, "string", limit)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, rank int, value string, n bigint")
    return most_frequent(_unpivot_text(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")), k)


def most_frequent(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """``top_categories`` of counted values (``column_name, value, n``)."""
    order = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc_nulls_last("value"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("column_name", F.col("rank").cast("int").alias("rank"), "value", "n"))


def category_amounts(df: DataFrame, group: str | None = None, amount: str | None = None) -> DataFrame:
    """Per non-null category: n (all its rows), avg_amount and total_amount in cents.

    The total is the exact decimal sum of the amounts read with two places;
    the average divides it by the count of non-null amounts and rounds half
    up to cents. Both are null when a category has no amount.
    """
    roles = resolve_roles(df.schema)
    group = group or require(roles.group, "group")
    amount = amount or require(roles.amount, "amount")
    grouped = df.filter(qcol(group).isNotNull()).groupBy(
        qcol(group).cast("string").alias("category")).agg(
        F.count(F.lit(1)).alias("n"),
        money_sum(qcol(amount)).alias("total_amount"),
        F.count(money(qcol(amount))).alias("amounts"),
    )
    return average_amounts(grouped)


def average_amounts(sums: DataFrame) -> DataFrame:
    """``category_amounts`` of added amounts (``category, n, total_amount, amounts``)."""
    return sums.select(
        "category", "n",
        money_average(F.col("total_amount"), F.col("amounts")).alias("avg_amount"),
        "total_amount",
    )


def approx_top_categories(df: DataFrame, columns: Sequence[str] | None = None,
                          min_share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Frequent values of text columns with their counts: column_name, value, n.

    Pass one finds candidates with Spark's frequent-items sketch (Karp et
    al.), which keeps ``1 / support`` counters per column and misses no value
    above ``support``. Pass two counts only those candidates exactly, with a
    broadcast of the candidate list (at most ``columns / support`` rows), and
    keeps the ones holding at least ``min_share`` of the rows; the same pass
    counts each column's rows, so the table is read twice in all. Null is a
    value.
    """
    cols = list(columns) if columns is not None else columns_by_type(df.schema, "string")
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, value string, n bigint")
    text = df.select(*[qcol(c).cast("string").alias(f"c{i}") for i, c in enumerate(cols)])
    sketch = text.freqItems([f"c{i}" for i in range(len(cols))], support)
    candidates = sketch.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}_freqItems").alias("values"))
        for i, c in enumerate(cols)
    ]))).select("column_name", F.explode("values").alias("value"))
    pairs = _unpivot_text(df, cols)
    marked = F.broadcast(candidates.select(
        F.col("column_name").alias("cand_column"), F.col("value").alias("cand_value"),
        F.lit(True).alias("candidate")))
    joined = pairs.join(
        marked,
        (pairs.column_name == F.col("cand_column")) & pairs.value.eqNullSafe(F.col("cand_value")),
        "left",
    )
    # Candidates are counted value by value; every other row of a column falls
    # in one bucket, so the same pass also yields the column's row count.
    is_candidate = F.coalesce(F.col("candidate"), F.lit(False))
    counts = joined.groupBy("column_name", is_candidate.alias("candidate"),
                            F.when(is_candidate, F.col("value")).alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return (counts.withColumn("total", total)
            .filter(F.col("candidate") & (F.col("n") >= F.lit(min_share) * F.col("total")))
            .select("column_name", "value", "n"))
