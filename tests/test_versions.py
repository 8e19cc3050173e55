"""Claim versions and spellings on small made-up claims."""

import datetime as dt
import os

from claimlens.plans import spelling, versions
from claimlens.plans.claims import claim_schema


def _claims(spark, folder, *rows):
    """A new data folder with claims of which only the given columns are filled."""
    folder = os.path.join(folder, "data")
    names = claim_schema().names
    values = [tuple(row.get(name) for name in names) for row in rows]
    spark.createDataFrame(values, claim_schema()).write.parquet(os.path.join(folder, "insurance_claims.parquet"))
    return folder


def _row(case, reported, **more):
    return {"case_number": case, "policy_number": 1, "incident_date": dt.date(2024, 1, 5),
            "report_ts": dt.datetime.fromisoformat(reported)} | more


def test_history_holds_each_superseded_version_once(spark, scratch):
    old, new = _row(1, "2024-01-06", age=30, total_claim_amount=float("nan")), _row(1, "2024-02-01")
    tied = _row(1, "2024-02-01", age=20)
    data = _claims(spark, scratch, old, old, new, tied, tied, _row(2, "2024-01-07"))
    output = os.path.join(scratch, "out")
    for _ in range(2):  # a second run replaces the first one's output
        current = {r.case_number: (r.age, r.versions) for r in versions.current_claims(spark, data, output).collect()}
        history = sorted((r.age or 0) for r in spark.read.parquet(f"{output}/history").collect())
        assert current == {1: (20, 3), 2: (None, 1)} and history == [0, 30]


def test_a_claim_sent_once_is_not_compared(spark, scratch):
    """Grouping by value would turn the negative zero into zero."""
    data = _claims(spark, scratch, _row(1, "2024-01-06", total_claim_amount=-0.0))
    (found,) = versions.current_claims(spark, data, os.path.join(scratch, "out")).collect()
    assert str(found.total_claim_amount) == "-0.0" and found.versions == 1


def test_corrections_count_from_their_own_month(spark, scratch):
    data = _claims(
        spark, scratch, _row(1, "2024-01-06", total_claim_amount=10.0), _row(1, "2024-03-06", total_claim_amount=4.5),
        _row(2, "2024-04-30", total_claim_amount=None, incident_date=dt.date(2024, 4, 1)))
    got = sorted((str(r.incident_month), r.lag_months, r.claims, r.total_amount and float(r.total_amount))
                 for r in versions.claims_development(spark, data).collect())
    assert got == [("2024-01-01", 0, 1, 10.0), ("2024-01-01", 1, 1, 10.0), ("2024-01-01", 2, 1, 4.5),
                   ("2024-01-01", 3, 1, 4.5), ("2024-04-01", 0, 1, None)]


def test_standardising_again_changes_nothing(spark, scratch):
    values = ["OH", "OH", "oh", " OH\t", "Žilina", "žilina ", "", " ", None]
    data = _claims(spark, scratch, *(_row(i, "2024-01-06", policy_state=v) for i, v in enumerate(values)))
    first = spelling.standardised_claims(spark, data, os.path.join(scratch, "first"))
    states = [r.policy_state for r in first.orderBy("case_number").collect()]
    assert states == ["OH", "OH", "OH", "OH", "Žilina", "Žilina", "", "", None]
    replaced = spark.read.parquet(os.path.join(scratch, "first", "replaced")).collect()
    assert {(r.value, r.replacement, r.row_count) for r in replaced} == {
        ("oh", "OH", 1), (" OH\t", "OH", 1), ("žilina ", "Žilina", 1), (" ", "", 1)}
    again = os.path.join(scratch, "again")
    first.write.parquet(os.path.join(again, "insurance_claims.parquet"))
    second = spelling.standardised_claims(spark, again, os.path.join(scratch, "second"))
    assert [r.policy_state for r in second.orderBy("case_number").collect()] == states
