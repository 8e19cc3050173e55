"""Streaming aggregates and ingest: stopping and restarting gives the batch result."""

import os
import re

import pytest
from pyspark.sql import functions as F

from claimlens.operators import categories, cleaning, distributions
from claimlens.streaming import aggregates


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` landing files in report order."""
    (df.withColumn("_o", F.monotonically_increasing_id())
     .repartitionByRange(parts, "report_ts", "_o").drop("_o").write.mode("append").parquet(folder))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def claims_half(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "odd", "insurance_claims.parquet"))
    early = df.filter(F.col("report_ts") < F.lit("2024-01-01").cast("timestamp_ntz"))
    late = df.filter(~(F.col("report_ts") < F.lit("2024-01-01").cast("timestamp_ntz")))
    return df, early, late


@pytest.mark.parametrize("name,batch", [
    ("fraud_share", lambda df: distributions.fraud_share(cleaning.drop_incomplete(df))),
    ("cleaning_audit", cleaning.cleaning_audit),
    ("top_categories", lambda df: categories.top_categories(cleaning.drop_incomplete(df))),
    ("category_amounts", lambda df: categories.category_amounts(cleaning.drop_incomplete(df))),
])
def test_stop_and_restart_equals_batch(spark, scratch, claims_half, name, batch):
    whole, early, late = claims_half
    landing_dir, ckpt, state = (os.path.join(scratch, p) for p in ("landing", "ckpt", "state"))
    _land(early, landing_dir, 3)
    first = aggregates.run_streaming_result(spark, name, landing_dir, whole.schema, ckpt, state, 1)
    assert _rows(first) == _rows(batch(early))
    _land(late, landing_dir, 2)
    final = aggregates.run_streaming_result(spark, name, landing_dir, whole.schema, ckpt, state, 1)
    assert _rows(final) == _rows(batch(whole))


def test_all_results_stand_for_the_same_claims(spark, scratch, claims_half):
    whole, early, late = claims_half
    landing_dir, ckpt, state = (os.path.join(scratch, p) for p in ("landing", "ckpt", "state"))
    for part, known in ((early, early), (late, whole)):
        _land(part, landing_dir, 2)
        status = aggregates.run_streaming_report(spark, landing_dir, whole.schema, ckpt, state, 1)
        results = aggregates.results_of(aggregates.current_state(spark, state, aggregates.all_counts(whole).schema))
        cleaned = cleaning.drop_incomplete(known)
        want = {"cleaning_audit": cleaning.cleaning_audit(known), "fraud_share": distributions.fraud_share(cleaned),
                "top_categories": categories.top_categories(cleaned),
                "category_amounts": categories.category_amounts(cleaned)}
        assert {name: _rows(result) for name, result in results.items()} == {n: _rows(r) for n, r in want.items()}
        assert _rows(status) == sorted(((f"streaming_{name}", rows.count(), known.count())
                                        for name, rows in want.items()), key=str)


def test_claims_are_unfolded_in_compiled_code(spark, claims_half):
    whole, _, _ = claims_half
    counts = aggregates.all_counts(whole)
    counts.collect()
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\*\(\d+\) Generate inline", plan), plan


@pytest.mark.parametrize("name", ["top_categories", "category_amounts", "fraud_share"])
def test_state_has_no_more_partitions_than_cores(spark, scratch, claims_half, name):
    whole, early, _ = claims_half
    landing_dir, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    _land(early, landing_dir, 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        aggregates.run_streaming_result(spark, name, landing_dir, whole.schema, ckpt, os.path.join(scratch, "state"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stored = [p for p in os.listdir(os.path.join(ckpt, "state", "0")) if p.isdigit()]
    assert len(stored) <= spark.sparkContext.defaultParallelism


def test_nothing_landed_gives_empty_result(spark, scratch, claims_half):
    whole, _, _ = claims_half
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(landing_dir)
    got = aggregates.run_streaming_result(spark, "fraud_share", landing_dir, whole.schema,
                                          os.path.join(scratch, "ckpt"), os.path.join(scratch, "state"))
    assert got.count() == 0 and got.columns == ["value", "n", "pct", "is_positive", "total"]
