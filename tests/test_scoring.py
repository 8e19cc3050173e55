"""Landed claims scored with a saved model: every row, once learnt, best ranked first."""

import os

import pytest
from pyspark.sql import functions as F

from claimlens.plans import scoring
from claimlens.plans.claims import claim_schema, load_claims
from claimlens.plans.landed import landed_claims


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    return scoring.learn_fraud_model(load_claims(spark, os.path.join(data_root, "sf0.01")), max_iter=10)


def test_every_landed_claim_is_ranked_with_the_saved_model(spark, sf001, scratch, fitted, monkeypatch):
    fitted.save(f"{scratch}/model")
    monkeypatch.setattr(scoring, "learn_fraud_model", lambda *_: pytest.fail("the model was learnt again"))
    for _ in range(2):  # a second run replaces the rows of the first
        result = scoring.score_landed_claims(spark, sf001, f"{scratch}/model", f"{scratch}/out")
    rows = result.collect()
    keys = {(r["batch_id"], r["file_id"], r["record_number"]) for r in landed_claims(spark, sf001).select(*scoring.CLAIM_KEY).collect()}
    assert len(rows) == len(keys) and {(r["batch_id"], r["file_id"], r["record_number"]) for r in rows} == keys
    for batch in {r["batch_id"] for r in rows}:
        found = sorted((r for r in rows if r["batch_id"] == batch), key=lambda r: (-r["fraud_probability"], r["record_number"]))
        assert [r["review_rank"] for r in found] == list(range(1, len(found) + 1))


def test_scores_of_missing_new_and_extreme_values(spark, fitted):
    # Made-up claims: nothing known, a new severity, extreme amounts; then the same with another label.
    odd = [{}, {"incident_severity": "Meteorite"}, {"total_claim_amount": float("inf")},
           {"total_claim_amount": 1e300, "policy_annual_premium": -1e300}, {"total_claim_amount": float("nan")}]
    names = claim_schema().names
    rows = [(1, 1, i, *(claim.get(n, label if n == "fraud_reported" else None) for n in names))
            for label in ("Y", None) for i, claim in enumerate(odd)]
    schema = claim_schema()
    keyed = spark.createDataFrame(rows, "batch_id bigint, file_id bigint, record_number bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schema))
    scores = [r["fraud_probability"] for r in scoring.scored(fitted, keyed, schema).collect()]
    assert all(s is not None and 0 <= s <= 1 for s in scores)
    assert scores[:len(odd)] == scores[len(odd):]


def test_the_model_finds_what_severity_alone_shows(spark, data_root, fitted):
    claims = load_claims(spark, os.path.join(data_root, "sf0.1")).where("fraud_reported is not null").select(
        F.lit(1).alias("batch_id"), F.lit(1).alias("file_id"), F.lit(1).alias("record_number"), "*")
    by_severity = scoring.scored(fitted, claims.where("incident_severity = 'Major Damage'"), claim_schema()).agg(
        F.avg("fraud_probability")).first()[0]
    others = scoring.scored(fitted, claims.where("incident_severity != 'Major Damage'"), claim_schema()).agg(
        F.avg("fraud_probability")).first()[0]
    assert by_severity > 1.5 * others
