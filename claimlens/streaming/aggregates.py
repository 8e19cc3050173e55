"""Keep the report's aggregates current as claim rows arrive.

Claim rows arrive as Parquet files in a landing folder. Each aggregate is a
Structured Streaming query whose running state (counts and exact decimal
sums per key) lives in Spark's checkpointed state store, so a stop and
restart resumes from the last committed micro-batch: no row is lost or
counted twice. After every micro-batch the complete aggregate is written
as a new version of a result table, named by the batch (so a replayed batch
rewrites its own version), and readers take the newest complete one; older
versions are no longer needed. The final shares, ranks and averages are then derived from
that small table exactly as the batch operators derive them, so the
streaming result equals the batch result whatever the batch boundaries.

Every aggregate here is order-insensitive (counts and sums), which is why
late rows, reported long after the incident, and re-sent copies simply
count, as they do in the batch report; no watermark is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimlens.functions.expressions import is_positive, money, money_average, money_sum, pct, qcol
from claimlens.operators import cleaning
from claimlens.operators.categories import TOP_K
from claimlens.operators.roles import CATEGORICAL_LIMIT, columns_by_type, require, resolve_roles
from claimlens.workspace import file_system

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def claims_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def cleaned(stream: DataFrame) -> DataFrame:
    """The stream after cleaning (a stateless filter)."""
    return cleaning.drop_incomplete(stream)


def fraud_label_counts(stream: DataFrame) -> DataFrame:
    """Running count per fraud label of the cleaned rows: value, n."""
    df = cleaned(stream)
    label = require(resolve_roles(df.schema).fraud, "fraud")
    return df.groupBy(qcol(label).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))


def cleaning_counts(stream: DataFrame) -> DataFrame:
    """Running counts of raw and kept rows: rows_before, rows_after."""
    keep = cleaning.complete_predicate(cleaning.critical_columns(stream))
    return stream.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(keep).alias("rows_after"))


def category_value_counts(stream: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Running count per (column, value) over the first text columns of the cleaned rows."""
    df = cleaned(stream)
    cols = list(columns) if columns is not None else columns_by_type(df.schema, "string", CATEGORICAL_LIMIT)
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), qcol(c).cast("string").alias("value")) for c in cols
    ])))
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def category_amount_sums(stream: DataFrame, group: str | None = None,
                         amount: str | None = None) -> DataFrame:
    """Running count, exact decimal total and amount count per non-null category."""
    df = cleaned(stream)
    roles = resolve_roles(df.schema)
    group = group or require(roles.group, "group")
    amount = amount or require(roles.amount, "amount")
    return df.filter(qcol(group).isNotNull()).groupBy(qcol(group).cast("string").alias("category")).agg(
        F.count(F.lit(1)).alias("n"),
        money_sum(qcol(amount)).alias("total_amount"),
        F.count(money(qcol(amount))).alias("amounts"),
    )


def run_to_table(aggregate: DataFrame, checkpoint: str, table: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start a streaming aggregate that writes its full state to ``table`` after each batch.

    The running state is a row per key, however many rows have arrived, and each
    of its partitions is stored after every batch. So a new checkpoint gets no
    more of them than the cluster has cores; an older one keeps its number.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/version={epoch_id}")

    writer = (aggregate.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    spark = aggregate.sparkSession
    partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    spark.conf.set(SHUFFLE_PARTITIONS, min(partitions, spark.sparkContext.defaultParallelism))
    try:
        return writer.start()  # the stream takes a copy of the settings
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, partitions)


def current_state(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of a state table; empty before the first."""
    files, complete = file_system(spark, f"{table}/version=*/_SUCCESS")
    versions = [int(found.getPath().getParent().getName().removeprefix("version="))
                for found in files.globStatus(complete) or []]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/version={max(versions)}")


def fraud_share_result(counts: DataFrame) -> DataFrame:
    """fraud_share from label counts: value, n, pct, is_positive, total."""
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("value", "n", pct(F.col("n"), total).alias("pct"),
                         is_positive(F.col("value")).alias("is_positive"), total.cast("bigint").alias("total"))


def cleaning_audit_result(counts: DataFrame) -> DataFrame:
    """cleaning_audit from the running counts."""
    removed = F.col("rows_before") - F.col("rows_after")
    return counts.select("rows_before", "rows_after", removed.alias("rows_removed"),
                         pct(removed, F.col("rows_before")).alias("removed_pct"))


def top_categories_result(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """top_categories from (column, value) counts."""
    order = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc_nulls_last("value"))
    return (counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("column_name", F.col("rank").cast("int").alias("rank"), "value", "n"))


def category_amounts_result(sums: DataFrame) -> DataFrame:
    """category_amounts from running sums."""
    return sums.select("category", "n", money_average(F.col("total_amount"), F.col("amounts")).alias("avg_amount"),
                       "total_amount")


# Each streaming result: how to aggregate the stream, and how to finish the state table.
STREAMING_RESULTS = {
    "fraud_share": (fraud_label_counts, fraud_share_result),
    "cleaning_audit": (cleaning_counts, cleaning_audit_result),
    "top_categories": (category_value_counts, top_categories_result),
    "category_amounts": (category_amount_sums, category_amounts_result),
}


def run_streaming_result(spark: SparkSession, name: str, landing_dir: str, schema: T.StructType,
                         checkpoint: str, table: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file that has arrived (resuming from ``checkpoint``) and return the result.

    The returned DataFrame reads the state table, so it reflects all rows
    committed so far.
    """
    aggregate, finish = STREAMING_RESULTS[name]
    stream = claims_stream(spark, landing_dir, schema, max_files_per_trigger)
    running = aggregate(stream)
    query = run_to_table(running, checkpoint, table, available_now=True)
    query.awaitTermination()
    return finish(current_state(spark, table, running.schema))


def all_counts(stream: DataFrame) -> DataFrame:
    """The running counts behind all results, from one pass over the stream.

    Every claim counts once for the cleaning audit and, if cleaning keeps it,
    once per label, text column and category of the other results.
    """
    keep = cleaning.complete_predicate(cleaning.critical_columns(stream))
    roles = resolve_roles(stream.schema)
    group = qcol(require(roles.group, "group")).cast("string")
    amount = qcol(require(roles.amount, "amount")).cast("double")

    def entry(result: str, value: Column, column: str | None = None, amount: Column = F.lit(None),
              counts: Column = keep) -> Column:
        return F.struct(F.lit(result).alias("result"), F.lit(column).cast("string").alias("column_name"),
                        value.cast("string").alias("value"), keep.alias("keep"), amount.cast("double").alias("amount"),
                        counts.alias("counts"))

    # Entries that do not count are dropped after unfolding: a filter within the array would not be compiled.
    entries = F.array(
        entry("cleaning_audit", F.lit(None), counts=F.lit(True)),
        entry("fraud_share", qcol(require(roles.fraud, "fraud"))),
        entry("category_amounts", group, amount=amount, counts=keep & group.isNotNull()),
        *(entry("top_categories", qcol(c), c) for c in columns_by_type(stream.schema, "string", CATEGORICAL_LIMIT)))
    return stream.select(F.inline(entries)).where("counts").groupBy("result", "column_name", "value").agg(
        F.count("*").alias("n"), F.count_if("keep").alias("kept"),
        money_sum(F.col("amount")).alias("total_amount"), F.count(money(F.col("amount"))).alias("amounts"))


def results_of(state: DataFrame) -> dict[str, DataFrame]:
    """Every result of ``STREAMING_RESULTS`` from one version of the common state."""
    counts = {
        "cleaning_audit": [F.col("n").alias("rows_before"), F.col("kept").alias("rows_after")],
        "fraud_share": ["value", "n"],
        "top_categories": ["column_name", "value", "n"],
        "category_amounts": [F.col("value").alias("category"), "n", "total_amount", "amounts"],
    }
    return {name: STREAMING_RESULTS[name][1](state.where(F.col("result") == name).select(*columns))
            for name, columns in counts.items()}


def run_streaming_report(spark: SparkSession, landing_dir: str, schema: T.StructType, checkpoint: str, table: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep all results current together, in one run over one stream of claims.

    After each batch one new version of ``table`` holds the counts of all
    results, so they always stand for the same claims. Processes every file
    that has arrived, resuming from ``checkpoint``, and returns per result its
    rows and the claims it stands for: ``result_name, row_count, claims_seen``.
    """
    running = all_counts(claims_stream(spark, landing_dir, schema, max_files_per_trigger))
    run_to_table(running, checkpoint, table).awaitTermination()
    state = current_state(spark, table, running.schema)
    seen = state.where("result = 'cleaning_audit'").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return reduce(DataFrame.union, (
        result.agg(F.count("*").alias("row_count")).select(
            F.lit(f"streaming_{name}").alias("result_name"), "row_count", F.lit(seen).cast("bigint").alias("claims_seen"))
        for name, result in results_of(state).items()))


# ---------------------------------------------------------------- reference SQL
#
# After every row has arrived, each streaming result equals the batch result
# over the whole table, so it shares the batch result's reference SQL.

def _batch_sql(name: str) -> str:
    from claimlens.plans import claims

    return getattr(claims, name)


STREAMING_FRAUD_SHARE_SQL = _batch_sql("FRAUD_SHARE_SQL")
STREAMING_CLEANING_AUDIT_SQL = _batch_sql("CLEANING_AUDIT_SQL")
STREAMING_TOP_CATEGORIES_SQL = _batch_sql("TOP_CATEGORIES_SQL")
STREAMING_CATEGORY_AMOUNTS_SQL = _batch_sql("CATEGORY_AMOUNTS_SQL")

# Rows of every streaming result, and the claims they all stand for.
STREAMING_CLAIMS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT 'streaming_{name}' AS result_name, (SELECT COUNT(*) FROM ({sql})) AS row_count, "
    f"(SELECT COUNT(*) FROM insurance_claims) AS claims_seen"
    for name, sql in (("cleaning_audit", STREAMING_CLEANING_AUDIT_SQL), ("fraud_share", STREAMING_FRAUD_SHARE_SQL),
                      ("top_categories", STREAMING_TOP_CATEGORIES_SQL),
                      ("category_amounts", STREAMING_CATEGORY_AMOUNTS_SQL)))
