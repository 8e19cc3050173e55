"""Scoring landed claims for fraud with a saved model, so that reviewers see the most suspicious first."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.expressions import is_positive, qcol
from claimlens.operators.ranges import with_place, written_in_ranges
from claimlens.operators.roles import require, resolve_roles
from claimlens.plans.claims import claim_schema, load_claims
from claimlens.plans.landed import load_landed_claims
from claimlens.plans.model import HASH_FEATURES, feature_columns
from claimlens.workspace import file_system, guard_output, output_path

CLAIM_KEY = ["batch_id", "file_id", "record_number"]


def learn_fraud_model(claims: DataFrame, max_iter: int = 50, reg_param: float = 0.01) -> PipelineModel:
    """A model of the fraud label, learnt from all rows that have one."""
    label = require(resolve_roles(claims.schema).fraud, "fraud")
    columns, names = feature_columns(claims.schema, label)
    known = claims.where(qcol(label).isNotNull()).select(is_positive(qcol(label)).cast("double").alias("label"), *columns)
    return Pipeline(stages=[
        FeatureHasher(inputCols=names, outputCol="features", numFeatures=HASH_FEATURES),
        LogisticRegression(maxIter=max_iter, regParam=reg_param),
    ]).fit(known)


def scored(model: PipelineModel, claims: DataFrame, schema: T.StructType) -> DataFrame:
    """The key of each of the ``claims`` and its ``fraud_probability``; ``schema`` is that of the rows learnt from."""
    label = require(resolve_roles(schema).fraud, "fraud")
    columns, _ = feature_columns(schema, label)
    return model.transform(claims.select(*CLAIM_KEY, *columns)).select(
        *CLAIM_KEY, vector_to_array("probability")[1].alias("fraud_probability"))


def score_landed_claims(spark: SparkSession, data_dir: str, model: str | None = None,
                        output: str | None = None) -> DataFrame:
    """Score every landed claim and rank each batch's claims for review, most suspicious first.

    ``model`` is the folder of the fitted model. If it holds one, that is used
    as it is; otherwise the model is learnt from the known claims and saved
    there (default: a new folder). The landed fraud label is never used.
    ``<output>/scores`` holds the result by batch; batches scored again replace
    their earlier rows, and the batches of this run are returned.
    """
    model = model or output_path(spark, "fraud_models", uuid.uuid4().hex)
    output = output or output_path(spark, "scored_claims")
    target = guard_output(spark, f"{output}/scores", data_dir, partition_column="batch_id")
    unranked = guard_output(spark, f"{output}/unranked", data_dir)
    fs, folder = file_system(spark, model)
    if not fs.exists(folder):
        learn_fraud_model(load_claims(spark, data_dir)).save(model)
    landed = load_landed_claims(spark, data_dir, f"{output}/claims")
    order = [F.desc("fraud_probability"), F.col("record_number"), F.col("file_id")]
    ranged = written_in_ranges(scored(PipelineModel.load(model), landed, claim_schema()), ["batch_id", *order], unranked)
    ranked = with_place(ranged, "batch_id", order, "review_rank")
    ranked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target)
    return spark.read.schema(ranked.schema).parquet(target).join(
        ranged.select("batch_id").distinct(), "batch_id", "left_semi").select(*CLAIM_KEY, "fraud_probability", "review_rank")
