"""Text quality from how well two compression dictionaries fit a text.

One zstandard dictionary is trained on good texts, one on bad ones. Windows of
a text compress better with the dictionary that knows their patterns; the
difference of the compressed sizes, normalised by their sum, becomes a
calibrated score.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.labelled import fold, labelled_texts, prior_weights
from claimlens.tables import load_table

WINDOW_BYTES = 256
DICTIONARY_BYTES = 112_640
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the calibration; without dictionaries every text gets ``base``."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    base: float


def _windows(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i:i + WINDOW_BYTES] for i in range(0, len(data), WINDOW_BYTES)]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def size_features(text: str | None, good: bytes, bad: bytes) -> list[float]:
    """What the calibration sees of a text, all from compressed sizes of its windows.

    The normalised size difference over the whole text and in its worst
    window, how far the most repetitive full window shrinks, and how short the
    text is (a short text proves little either way).
    """
    windows = _windows(text or "")
    if not windows:
        return [0.0, 0.0, 0.0, 1.0, 1.0]
    by_good, by_bad = _compressor(good), _compressor(bad)
    a = np.array([len(by_good.compress(w)) for w in windows], float)
    b = np.array([len(by_bad.compress(w)) for w in windows], float)
    raw = sum(map(len, windows))
    full = a[:-1] / WINDOW_BYTES if len(a) > 1 else a / max(raw, 64)
    return [10 * (b.sum() - a.sum()) / (a.sum() + b.sum()), 10 * float(((b - a) / (a + b)).min()),
            max(0.0, 0.35 - float(full.min())) * 10, 1 / (1 + raw / 100), 1.0]


def fit_quality_model(documents: DataFrame, labels: DataFrame, label: str = "quality",
                      per_class: int = 2000, max_chars: int = 20_000) -> QualityModel:
    """Learn from ``labels`` (1 good, 0 bad), on a sample bounded as ``labelled_texts`` says.

    Half of the sampled texts train the dictionaries, the other half the
    calibration. If a label is missing or has too little text for a
    dictionary, every score is the share of good labels (0.5 without labels).
    """
    sample, counts = labelled_texts(documents, labels, label, per_class, max_chars)
    base = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    dictionaries = []
    for wanted in (1, 0):
        windows = [w for text, y in sample[::2] if y == wanted for w in _windows(text)]
        try:
            dictionaries.append(zstandard.train_dictionary(DICTIONARY_BYTES, windows).as_bytes())
        except (zstandard.ZstdError, ValueError):
            return QualityModel(b"", b"", (), base)
    rest = sample[1::2]
    y = [label for _, label in rest]
    if len(set(y)) < 2:
        return QualityModel(b"", b"", (), base)
    x = np.array([size_features(text, *dictionaries) for text, _ in rest])
    weights = _logistic(x, np.array(y, float), np.array(prior_weights(y, counts)))
    return QualityModel(*dictionaries, tuple(map(float, weights)), base)


def _logistic(x: np.ndarray, y: np.ndarray, w: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weighted logistic regression by Newton steps."""
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (w * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        beta += np.linalg.solve(hessian, x.T @ (w * (y - p)) - ridge * beta)
    return beta


def quality_score(model: QualityModel) -> Callable[[Column | str], Column]:
    """A column function from text to its score: 0 bad to 1 good; null texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not model.weights:
            return pd.Series([model.base] * len(texts), dtype="float64")
        beta = np.array(model.weights)
        return pd.Series([_probability(float(np.dot(size_features(t, model.good, model.bad), beta)))
                          for t in texts], dtype="float64")

    return score


def _probability(logit: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))


def learn_quality(spark: SparkSession, data_dir: str) -> QualityModel:
    """The model of the ``labels`` table; every third fold stays unseen for evaluation."""
    labels = load_table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
    return fit_quality_model(load_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted`` (1: good).

    ``held_out`` marks the documents whose labels the model never saw; it is
    null for a null id. Null and empty texts get the score of a text that
    proves nothing.
    """
    score = quality_score(learn_quality(spark, data_dir))
    return load_table(spark, data_dir, "documents").select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), score("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
