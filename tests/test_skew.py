"""One key holding a third of all rows: results stay whole and exact."""

import pytest
from pyspark.sql import functions as F

from claimlens.operators import categories, distributions, sampling
from claimlens.sources import extracts, landing


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows for the test: state 'HOT' holds a third of them.
    n = 60000
    df = spark.range(n).select(
        F.col("id").alias("case_number"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("S"), (F.col("id") % 997).cast("string"))).alias("policy_state"),
        (F.col("id") % 1000 / 10.0 + 0.01).alias("total_claim_amount"),
        F.when(F.col("id") % 5 == 0, F.lit("Y")).otherwise(F.lit("N")).alias("fraud_reported"),
    )
    return df.repartition(16)


def test_hot_key_counts_are_exact(skewed):
    top = categories.top_categories(skewed, ["policy_state"]).orderBy("rank").first()
    assert (top.value, top.n) == ("HOT", 20000)
    amounts = {r.category: r for r in categories.category_amounts(skewed, "policy_state", "total_claim_amount").collect()}
    hot = amounts["HOT"]
    exact = sum(round((i % 1000) / 10.0 + 0.01, 2) for i in range(0, 60000, 3))
    assert hot.n == 20000 and float(hot.total_amount) == pytest.approx(exact, abs=1e-6)
    assert sum(r.n for r in amounts.values()) == 60000


def test_hot_key_plan_aggregates_before_the_shuffle(skewed):
    plan = categories.category_amounts(skewed, "policy_state", "total_claim_amount")._jdf \
        .queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "partial_count" in plan


def test_shares_and_sample_keep_every_row(skewed):
    shares = distributions.value_share(skewed, "policy_state").collect()
    assert sum(r.n for r in shares) == 60000
    assert sum(r.pct for r in shares) == pytest.approx(100.0)
    kept = sampling.keyed_sample(skewed, "case_number").count()
    assert kept == sampling.keyed_sample(skewed.coalesce(1), "case_number").count()


@pytest.fixture
def one_large_file(spark):
    """A batch with a single extract, its listing and lines, without small partitions being put together."""
    keys = ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.autoBroadcastJoinThreshold")
    before = {key: spark.conf.get(key) for key in keys}
    for key, value in zip(keys, ("false", "-1")):
        spark.conf.set(key, value)
    files = spark.createDataFrame([(1, 7, "file:/data/", "insurance_claims.csv", "csv")],
                                  "batch_id bigint, file_id bigint, folder string, file_name string, source_format string")
    yield files, spark.range(1, 300_001).select(
        F.lit(7).cast("bigint").alias("file_id"), F.col("id").cast("int").alias("line_number"),
        F.when(F.col("id") == 1, "age,city").otherwise(F.concat("id", F.lit(",x"))).alias("line"))
    for key, value in before.items():
        spark.conf.set(key, value)


def _largest_part(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_lines_of_a_large_file_are_spread_over_tasks(one_large_file):
    files, lines = one_large_file
    assert _largest_part(extracts.line_states(lines)) <= 200_000


def test_typed_rows_of_a_large_file_are_spread_over_tasks(spark, one_large_file):
    schema = spark.createDataFrame([], "city string, age int").schema
    typed = landing.typed_located(landing.located_records(*one_large_file, chunk_lines=10_000), schema)
    assert typed.where("city = 'x' AND age = record_number + 1").count() == 299_999
    assert _largest_part(typed) <= 200_000
