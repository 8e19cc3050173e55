"""Operators on small tables built in the tests, checked against hand-worked
answers, pandas and NumPy."""

import math
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimlens.functions.expressions import band, in_keyed_sample, is_positive, money_average
from claimlens.operators import approx, categories, cleaning, distributions, profile, roles, sampling

# Made-up claim rows for the tests, with the awkward cases the report must
# handle: band edges, missing values, label variants and a '?' placeholder.
SMALL_SCHEMA = ("id int, Age int, insured_sex string, policy_state string, incident_type string, "
                "total_claim_amount double, injury_claim int, vehicle_claim int, fraud_reported string")
SMALL_ROWS = [
    (1, 25, "MALE", "OH", "Theft", 100.0, 10, 90, "Y"),
    (2, 26, "FEMALE", "OH", "Theft", 200.0, 20, 180, "N"),
    (3, 35, "FEMALE", "IN", "?", 300.0, 30, 270, "N"),
    (4, 55, None, "IN", "Parked", 400.0, 40, 360, None),
    (5, 100, "MALE", "IL", "Parked", 500.0, 50, 450, "yes"),
    (6, 0, "FEMALE", None, "Theft", 600.0, 60, 540, "N"),
    (7, 101, "MALE", "OH", "Theft", None, 70, 630, "Y"),
    (8, None, "FEMALE", "IL", "Parked", 800.0, 80, None, "N"),
]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL_ROWS, SMALL_SCHEMA)


def test_roles_follow_names_and_types(small):
    r = roles.resolve_roles(small.schema)
    assert r.age == "Age"
    assert r.gender == "insured_sex"
    assert r.critical == ["policy_state", "incident_type", "total_claim_amount", "injury_claim",
                          "vehicle_claim"]
    assert r.numeric == ["id", "Age", "total_claim_amount", "injury_claim", "vehicle_claim"]
    assert r.fraud == "fraud_reported" and r.amount == "total_claim_amount" and r.group == "policy_state"


def test_cleaning_keeps_complete_rows_and_audits(small):
    kept = cleaning.drop_incomplete(small)
    assert sorted(r.id for r in kept.collect()) == [1, 2, 3, 4, 5]
    assert cleaning.drop_incomplete(kept).count() == 5
    audit = cleaning.cleaning_audit(small).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_removed) == (8, 5, 3)
    assert audit.removed_pct == pytest.approx(37.5)


def test_cleaning_audit_of_empty_table_has_null_share(spark, small):
    audit = cleaning.cleaning_audit(small.limit(0)).first()
    assert (audit.rows_before, audit.rows_after, audit.removed_pct) == (0, 0, None)


def test_age_summary_matches_pandas(small):
    row = distributions.age_summary(small).first()
    ages = pd.Series([r[1] for r in SMALL_ROWS], dtype="float64")
    assert row.mean == pytest.approx(ages.mean())
    assert row.median == ages.median() == 35
    assert (row.min, row.max) == (0, 101)


def test_band_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 25, 26, 35, 45, 55, 56, 100, 101, None]], "age int")
    got = [r.b for r in df.select(band(F.col("age")).alias("b")).collect()]
    assert got == [None, "<25", "<25", "25-35", "25-35", "35-45", "45-55", "55+", "55+", None, None]


def test_band_counts_keep_empty_bands(small):
    rows = distributions.band_counts(small).collect()
    assert [(r.band, r.n) for r in rows] == [("<25", 1), ("25-35", 2), ("35-45", 0), ("45-55", 1), ("55+", 1)]
    assert sum(r.pct for r in rows) == pytest.approx(100.0)


def test_positive_labels(spark):
    values = ["Y", "yes", "MAYBE", "YES", "y", "N ", "no", "1", "True", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.p for r in df.select(is_positive(F.col("v")).alias("p")).collect()]
    assert got == [True, True, True, True, False, False, False, False, False, False, False]


def test_shares_keep_null_and_empty_text_apart(spark):
    df = spark.createDataFrame([("M",), ("M",), ("",), (None,), (" M",)], "insured_sex string")
    got = {r.value: (r.n, r.pct) for r in distributions.gender_share(df).collect()}
    assert set(got) == {"M", "", None, " M"}
    assert got["M"] == (2, pytest.approx(40.0))
    assert sum(p for _, p in got.values()) == pytest.approx(100.0)


def test_fraud_share_flags(small):
    got = {r.value: r for r in distributions.fraud_share(cleaning.drop_incomplete(small)).collect()}
    assert {k: v.n for k, v in got.items()} == {"Y": 1, "N": 2, None: 1, "yes": 1}
    assert got["Y"].is_positive and got["yes"].is_positive and not got["N"].is_positive
    assert all(v.total == 5 for v in got.values())


@pytest.mark.parametrize("values", [
    list(range(63)),
    [5, 5],
    [0.1, 0.2, 0.30000000000000004, 1e-9, 7.5],
    [random.Random(3).gauss(0, 1) for _ in range(500)],
    [random.Random(4).randint(-1000, 10 ** 9) for _ in range(300)],
])
def test_histogram_matches_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = distributions.histogram(df, "x").orderBy("bin").collect()
    counts, edges = np.histogram(np.array(values, dtype="float64"), bins=30)
    assert [r.n for r in got] == counts.tolist()
    assert [r.lower for r in got] == edges[:-1].tolist()
    assert [r.upper for r in got] == edges[1:].tolist()


def test_histogram_of_no_values_spans_zero_to_one(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    got = distributions.histogram(df, "x").orderBy("bin").collect()
    assert len(got) == 30 and sum(r.n for r in got) == 0
    assert (got[0].lower, got[-1].upper) == (0.0, 1.0)


def test_numeric_profile_nan_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5, None), (float("nan"), 5, None), (3.0, 5, None)],
                               "a double, b int, c int")
    got = {r.column_name: r for r in profile.numeric_profile(df).collect()}
    assert set(got) == {"a", "b"}
    assert math.isnan(got["a"].mean) and math.isnan(got["a"].max) and got["a"].min == 1.0
    assert got["b"].stddev == 0.0 and got["b"].mean == 5.0
    one = profile.numeric_profile(df.limit(1)).collect()
    assert all(r.stddev is None for r in one)


def test_numeric_profile_is_exact_for_large_identifiers(spark):
    base = 5_000_000_000_000
    values = [base + v for v in random.Random(5).sample(range(100_000), 2000)]
    df = spark.createDataFrame([(v,) for v in values], "k bigint")
    row = profile.numeric_profile(df).first()
    s = pd.Series(values, dtype="int64")
    assert row.mean == pytest.approx(float(sum(values)) / len(values), rel=1e-15)
    assert row.stddev == pytest.approx(float(s.std()), rel=1e-12)


def test_summary_stats_text_columns(small):
    got = {r.column_name: r for r in profile.summary_stats(cleaning.drop_incomplete(small)).collect()}
    t = got["incident_type"]
    assert (t["count"], t.mean, t.stddev, t.min_text, t.max_text) == (5, None, None, "?", "Theft")
    amount = got["total_claim_amount"]
    assert amount.mean == pytest.approx(300.0) and amount.stddev == pytest.approx(158.113883, rel=1e-6)


def test_summary_stats_reads_numbers_in_text(spark):
    df = spark.createDataFrame([(" 7 ",), ("?",), ("1.5e1",), ("12abc",)], "q string")
    row = profile.summary_stats(df).first()
    assert row["count"] == 4 and row.mean == pytest.approx(11.0)


def test_describe_layout(small):
    d = profile.describe_table(small)
    assert d.columns[0] == "summary" and "fraud_reported" in d.columns
    rows = {r.summary: r for r in d.collect()}
    assert set(rows) == {"count", "mean", "stddev", "min", "max"}
    assert rows["count"]["id"] == "8" and rows["min"]["incident_type"] == "?"


def test_pair_correlations_constant_and_pairs(spark):
    rng = random.Random(6)
    rows = [(float(i), 2.0 * i + rng.random(), 4.0, None if i % 5 == 0 else float(-i)) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r.x_column, r.y_column): r for r in profile.pair_correlations(df).collect()}
    assert len(got) == 6
    assert got[("a", "c")].correlation is None
    assert got[("a", "d")].n == 40 and got[("a", "d")].correlation == pytest.approx(-1.0)
    pdf = pd.DataFrame(rows, columns=list("abcd"))
    assert got[("a", "b")].correlation == pytest.approx(pdf.a.corr(pdf.b), rel=1e-12)


def test_top_categories_ties_and_nulls(spark):
    rows = [("b",)] * 3 + [("a",)] * 3 + [(None,)] * 3 + [("c",)] * 2 + [(f"v{i:02d}",) for i in range(12)]
    df = spark.createDataFrame(rows, "x string")
    got = categories.top_categories(df).orderBy("rank").collect()
    assert [(r.rank, r.value, r.n) for r in got[:4]] == [(1, "a", 3), (2, "b", 3), (3, None, 3), (4, "c", 2)]
    assert len(got) == 10


def test_money_average_rounds_half_away_from_zero(spark):
    rows = [(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("1.00"), 3), (Decimal("0.01"), 2),
            (Decimal("100.00"), 0)]
    df = spark.createDataFrame(rows, "total decimal(38,2), n bigint")
    got = [r.a for r in df.select(money_average(F.col("total"), F.col("n")).alias("a")).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("0.33"), Decimal("0.01"), None]


def test_category_amounts_exact_cents(small):
    got = {r.category: r for r in categories.category_amounts(cleaning.drop_incomplete(small)).collect()}
    assert {k: (v.n, v.avg_amount, v.total_amount) for k, v in got.items()} == {
        "IN": (2, Decimal("350.00"), Decimal("700.00")),
        "OH": (2, Decimal("150.00"), Decimal("300.00")),
        "IL": (1, Decimal("500.00"), Decimal("500.00")),
    }


def test_keyed_sample_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = {r.k for r in sampling.keyed_sample(df, "k").collect()}
    b = {r.k for r in sampling.keyed_sample(df.repartition(13), "k").collect()}
    assert a == b and 350 < len(a) < 650
    assert df.filter(in_keyed_sample(F.col("k"), 1.0)).count() == 5000


def test_scatter_pair_counts(spark):
    for n_cols, n_pairs in [(1, 0), (2, 1), (3, 3), (4, 4), (5, 4)]:
        df = spark.createDataFrame([tuple(float(i) for i in range(n_cols))], ", ".join(f"c{i} double" for i in range(n_cols)))
        assert sampling.scatter_pairs(df).count() == n_pairs


def test_preview_order_is_fixed(spark):
    rows = [(2, "b"), (1, None), (1, "a"), (3, "c")]
    df = spark.createDataFrame(rows, "k int, v string")
    got = [tuple(r) for r in sampling.preview(df.repartition(3), 3, ["k"]).collect()]
    assert got == [(1, None), (1, "a"), (2, "b")]


def test_column_null_audit(small):
    got = {r.column_name: r for r in cleaning.column_null_audit(small).collect()}
    assert got["incident_type"].question_marks == 1
    assert got["Age"].null_count == 1 and got["Age"].question_marks == 0
    assert all(r.rows == 8 for r in got.values())


def test_dataset_shape_stops_on_empty(small):
    assert tuple(profile.dataset_shape(small).first()) == (8, 9)
    with pytest.raises(Exception, match="no rows"):
        profile.dataset_shape(small.limit(0)).collect()


def test_approx_quantiles_within_rank_error(spark):
    values = [random.Random(8).randint(0, 10 ** 6) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    row = approx.approx_quantiles(df, ["x"]).first()
    ordered = sorted(values)
    n = len(ordered)
    for q, got in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
        positions = [i + 1 for i, v in enumerate(ordered) if v == got]
        assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n


def test_approx_distinct_close_and_small_counts_exact(spark):
    rng = random.Random(9)
    rows = [(rng.randint(0, 30000), "same", None) for _ in range(60000)]
    df = spark.createDataFrame(rows, "a int, b string, c string")
    got = {r.column_name: r.distinct_count for r in approx.approx_distinct(df).collect()}
    true_a = len({r[0] for r in rows})
    assert abs(got["a"] - true_a) <= 0.05 * true_a
    assert (got["b"], got["c"]) == (1, 0)


def test_approx_top_categories_thresholds(spark):
    rng = random.Random(10)
    heavy = ["A"] * 300 + ["B"] * 120 + [None] * 150
    light = [f"x{rng.randint(0, 5000)}" for _ in range(9430)]
    df = spark.createDataFrame([(v,) for v in heavy + light], "s string")
    got = {r.value: r.n for r in categories.approx_top_categories(df).collect()}
    assert got == {"A": 300, "B": 120, None: 150}


def test_approx_top_categories_on_claims(spark, data_root):
    import os

    from claimlens.plans import claims

    data_dir = os.path.join(data_root, "sf0.01")
    got = {(r.column_name, r.value): r.n for r in claims.approx_top_categories(spark, data_dir).collect()}
    pdf = pd.read_parquet(os.path.join(data_dir, "insurance_claims.parquet"))
    pdf = pdf.dropna(subset=["policy_state", "incident_type", "collision_type", "incident_state",
                             "total_claim_amount"])
    n = len(pdf)
    for column in claims.STRING_CLAIM_COLUMNS:
        counts = pdf[column].value_counts(dropna=False)
        for value, count in counts.items():
            key = (column, None if value is None or (isinstance(value, float) and math.isnan(value)) else value)
            if count >= 0.01 * n:
                assert key in got and abs(got[key] - count) <= 0.001 * n, key
            if count < 0.005 * n:
                assert key not in got, key
