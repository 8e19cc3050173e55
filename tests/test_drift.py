"""Column drift of landed batches against plain Python, and places counted over ranges."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimlens.operators import drift, ranges
from claimlens.plans import landed
from claimlens.plans.claims import load_claims

SCHEMA = "name string, `amount.due` double, number bigint, day date"


@pytest.fixture(autouse=True)
def several_ranges(spark):
    """Small tables lie in several ranges too."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def order(value):
    """Null first, NaN last."""
    return (0, 0) if value is None else (2, 0) if value != value else (1, value)


def expected_shift(known, batch, text):
    if not known:
        return None
    if text:
        a, b = Counter(known), Counter(batch)
        return sum(abs(a[v] / len(known) - b[v] / len(batch)) for v in a | b) / 2
    known, batch = sorted(map(order, known)), sorted(map(order, batch))
    return max(abs(sum(v <= x for v in known) / len(known) - sum(v <= x for v in batch) / len(batch))
               for x in {*known, *batch})


def check(got, known, batches, columns):
    rows = {(r[0], r["column_name"]): r for r in got.collect()}
    assert len(rows) == len(batches) * len(columns)
    for batch, landed_rows in batches.items():
        for name, at, text in columns:
            old, new = [r[at] for r in known], [r[at] for r in landed_rows]
            row, want = rows[batch, name], expected_shift(old, new, text)
            assert row["shift"] is None if want is None else math.isclose(row["shift"], want, abs_tol=1e-12), (row, want)
            seen = set(map(order, old)) if not text else set(old)
            assert row["unseen_rows"] == sum(v is not None and (v if text else order(v)) not in seen for v in new)


COLUMNS = [("name", 0, True), ("amount.due", 1, False), ("number", 2, False)]


def random_rows(rng, n, shift=0):
    return [(rng.choice(["a", "A", "a ", "", None, f"w{rng.randrange(30)}"]),
             rng.choice([None, math.nan, 0.0, -0.0, math.inf, rng.randrange(20) / 4 + shift]),
             rng.choice([None, 2**60 + rng.randrange(5), rng.randrange(-50, 50) + shift]), None) for _ in range(n)]


def test_drift_equals_plain_python(spark, scratch):
    rng = random.Random(5)
    known = random_rows(rng, 400)
    batches = {1: random_rows(rng, 90), 2: random_rows(rng, 40, 3), 3: [(None, None, None, None)] * 3, 4: known[:1]}
    landed_rows = spark.createDataFrame([(b, *r) for b, rows in batches.items() for r in rows] + [(None, "a", 1.0, 1, None)],
                                        "batch_id bigint, " + SCHEMA)
    got = drift.column_drift(spark.createDataFrame(known, SCHEMA), landed_rows, "batch_id", f"{scratch}/values")
    check(got, known, batches, COLUMNS)


def test_drift_of_equal_and_empty_tables(spark, scratch):
    rows = random_rows(random.Random(6), 50)
    known = spark.createDataFrame(rows, SCHEMA)
    same = drift.column_drift(known, known.withColumn("batch_id", F.lit(1)), "batch_id", f"{scratch}/same").collect()
    assert [(r["shift"], r["unseen_rows"]) for r in same] == [(0.0, 0)] * 3
    batches = known.withColumn("batch_id", F.lit(1))
    check(drift.column_drift(known.limit(0), batches, "batch_id", f"{scratch}/new"), [], {1: rows}, COLUMNS)
    assert drift.column_drift(known, batches.limit(0), "batch_id", f"{scratch}/none").count() == 0


def test_drift_of_landed_batches(spark, sf001, scratch):
    got = landed.landed_batch_drift(spark, sf001, scratch)
    typed = landed.landed_claims(spark, sf001).select("batch_id", "incident_severity", "age", "total_claim_amount").collect()
    known = load_claims(spark, sf001).select("incident_severity", "age", "total_claim_amount").collect()
    batches = {b: [r[1:] for r in typed if r["batch_id"] == b] for b in {r["batch_id"] for r in typed}}
    columns = [("incident_severity", 0, True), ("age", 1, False)]
    assert got.count() == 38 * len(batches)
    check(got.where(F.col("column_name").isin([c[0] for c in columns])), known, batches, columns)


def test_places_over_ranges(spark, scratch):
    rows = spark.range(5000).select("id", (F.col("id") % 3 % 2).alias("part"), (F.hash("id") % 50).alias("score"))
    order_by = [F.desc("score"), F.col("id")]
    ranged = ranges.written_in_ranges(rows.repartition(7), ["part", *order_by], scratch + "/ranged")
    assert ranged.select("range_number").distinct().count() > 1
    places = ranges.with_place(ranged, "part", order_by, "place").collect()
    for part in (0, 1):
        found = sorted((r for r in places if r["part"] == part), key=lambda r: (-r["score"], r["id"]))
        assert [r["place"] for r in found] == list(range(1, len(found) + 1))
