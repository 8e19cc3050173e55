"""Fraud risk model: learn the fraud label from a claim's other columns and
score held-out claims.

Features are hashed (``FeatureHasher``) into a fixed-width vector: text
columns become hashed indicators and numbers pass through, so fitting needs
no vocabulary pass and nothing grows on the driver with the data. Missing
and NaN numbers become 0 with a separate missing flag. The model is Spark
ML's logistic regression, trained by distributed gradient steps. Claims are
split by a hash of the case number, so the split is repeatable and copies
of one case never straddle training and held-out rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.expressions import in_keyed_sample, is_positive, qcol
from claimlens.operators import cleaning
from claimlens.operators.roles import require, resolve_roles
from claimlens.plans.claims import load_claims

HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 7
HASH_FEATURES = 1 << 14

# Columns that identify a claim or would leak the label, and free-text
# columns with a value per claim; none of them generalise to new claims.
EXCLUDED_FEATURES = ("case_number", "policy_number", "insured_zip", "incident_location", "report_ts",
                     "policy_bind_date", "incident_date")


@dataclass
class FraudModel:
    model: PipelineModel
    key: str
    label_column: str


def feature_columns(schema: T.StructType, *left_out: str) -> tuple[list[Column], list[str]]:
    """The features of a claims table, and their names: text as it is, numbers with a flag for missing ones."""
    columns, names = [], []

    def add(column: Column) -> None:
        names.append(f"f_{len(names)}")
        columns.append(column.alias(names[-1]))

    for f in schema.fields:
        if f.name in left_out or f.name in EXCLUDED_FEATURES:
            continue
        if isinstance(f.dataType, T.StringType):
            add(qcol(f.name))
        elif isinstance(f.dataType, T.NumericType):
            x = qcol(f.name).cast("double")
            known = F.coalesce(F.abs(x) < float("inf"), F.lit(False))
            add(F.when(known, x).otherwise(F.lit(0.0)))
            add(F.when(~known, F.lit("missing")))
    return columns, names


def model_frame(df: DataFrame, key: str, label_column: str) -> tuple[DataFrame, list[str]]:
    """Label plus cleaned feature columns; returns the frame and the feature names."""
    columns, names = feature_columns(df.schema, key, label_column)
    return df.select(qcol(key).alias(key), qcol(label_column).alias(label_column),
                     is_positive(qcol(label_column)).cast("double").alias("label"), *columns), names


def split(df: DataFrame, key: str, fraction: float = HOLDOUT_FRACTION,
          seed: int = HOLDOUT_SEED) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows), split by a hash of ``key``."""
    held = in_keyed_sample(qcol(key), fraction, seed)
    return df.filter(~held), df.filter(held)


def fit_fraud_model(df: DataFrame, key: str | None = None, label_column: str | None = None,
                    max_iter: int = 50, reg_param: float = 0.01) -> tuple[FraudModel, DataFrame]:
    """Fit on the labelled rows of the training split; returns the model and the held-out frame to score."""
    key = key or df.columns[0]
    label_column = label_column or require(resolve_roles(df.schema).fraud, "fraud")
    frame, features = model_frame(df, key, label_column)
    train, held_out = split(frame, key)
    pipeline = Pipeline(stages=[
        FeatureHasher(inputCols=features, outputCol="features", numFeatures=HASH_FEATURES),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param),
    ])
    known = train.filter(qcol(label_column).isNotNull())
    return FraudModel(pipeline.fit(known), key, label_column), held_out


def score(model: FraudModel, frame: DataFrame) -> DataFrame:
    """key, fraud label as stored, label (1 for fraud), fraud_probability, prediction."""
    scored = model.model.transform(frame)
    return scored.select(
        model.key, model.label_column, "label",
        vector_to_array("probability")[1].alias("fraud_probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of scored rows."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored)


def fraud_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row about the model on held-out claims: rows, fraud rate, mean score, ROC area."""
    cleaned = cleaning.drop_incomplete(load_claims(spark, data_dir))
    model, held_out = fit_fraud_model(cleaned)
    scored = score(model, held_out.filter(qcol(model.label_column).isNotNull())).cache()
    try:
        auc = area_under_roc(scored) if scored.select("label").distinct().count() == 2 else None
        stats = scored.agg(F.count(F.lit(1)).alias("held_out_rows"),
                           F.avg("label").alias("fraud_rate"),
                           F.avg("fraud_probability").alias("mean_fraud_probability")).first()
        return spark.createDataFrame(
            [(stats.held_out_rows, stats.fraud_rate, stats.mean_fraud_probability, auc)],
            "held_out_rows bigint, fraud_rate double, mean_fraud_probability double, area_under_roc double")
    finally:
        scored.unpersist()


def fraud_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the cleaned claims and score the held-out ones."""
    cleaned = cleaning.drop_incomplete(load_claims(spark, data_dir))
    model, held_out = fit_fraud_model(cleaned)
    return score(model, held_out)
