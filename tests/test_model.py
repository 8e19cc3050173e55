"""Fraud model: repeatable held-out split and better-than-chance held-out ranking."""

import os

from claimlens.operators import cleaning
from claimlens.plans import model
from claimlens.plans.claims import load_claims


def test_held_out_scores(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    cleaned = cleaning.drop_incomplete(load_claims(spark, data_dir))
    fitted, held_out = model.fit_fraud_model(cleaned, max_iter=30)
    scored = model.score(fitted, held_out).cache()
    train, held = model.split(cleaned, "case_number")
    assert scored.count() == held.count()
    assert train.join(held, "case_number", "left_semi").count() == 0
    bounds = scored.agg({"fraud_probability": "min"}).first()[0], scored.agg({"fraud_probability": "max"}).first()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert model.area_under_roc(scored) > 0.55
