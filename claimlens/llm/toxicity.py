"""Toxic documents, and the sentences that make them so, learned from document labels.

Labels say whether a document is toxic, not where. Every sentence gets a
probability from its words; a document is toxic if any sentence is, so its
score is the noisy-or of theirs. Fitting that score to the labels teaches the
sentence scores (multiple-instance learning).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.labelled import fold, labelled_texts, prior_weights
from claimlens.tables import load_table

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
RESULT = "score double, sentences array<struct<start:int,length:int,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words (``=word``) and word beginnings (``^begin``), and a sentence's bias."""

    weights: dict[str, float]
    bias: float


def _features(word: str) -> list[str]:
    """A word and its beginnings: insults are inflected and compounded."""
    return ["=" + word, *("^" + word[:n] for n in range(4, min(len(word), 9)))]


def _sentences(text: str) -> list[set[str]]:
    return [set(WORD.findall(s)) for s in SENTENCE.findall(text.lower())]


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                       per_class: int = 2000, max_chars: int = 20_000, max_features: int = 3000,
                       steps: int = 300) -> ToxicityModel:
    """Learn from ``labels`` (1 toxic), on a sample bounded as ``labelled_texts`` says.

    Features are the ``max_features`` whose document frequency speaks most for
    toxic texts. Without labels of both kinds the model knows no words and
    gives every sentence the probability 0.
    """
    sample, counts = labelled_texts(documents, labels, label, per_class, max_chars)
    y = np.array([label for _, label in sample])
    if len(set(y)) < 2:
        return ToxicityModel({}, -30.0)
    documents_words = [_sentences(text) for text, _ in sample]
    frequency = [Counter(), Counter()]
    for sentences, toxic in zip(documents_words, y):
        frequency[toxic].update({f for word in set().union(*sentences) for f in _features(word)})
    n_clean, n_toxic = (y == 0).sum(), (y == 1).sum()

    def evidence(feature: str) -> float:
        p, q = frequency[1][feature] / n_toxic, frequency[0][feature] / n_clean
        return (p - q) / np.sqrt((p + q) * (1 / n_toxic + 1 / n_clean))

    ranked = sorted(((-evidence(f), f) for f, n in frequency[1].items() if n >= 3))
    names = [f for e, f in ranked[:max_features] if e < -2]
    if not names:
        return ToxicityModel({}, -30.0)
    index = {f: i for i, f in enumerate(names)}
    rows, columns, owner = [], [], []
    for d, sentences in enumerate(documents_words):
        for words in sentences:
            hits = {index[f] for word in words for f in _features(word) if f in index}
            if hits:
                rows += [len(owner)] * len(hits)
                columns += hits
                owner.append(d)
    weights, bias = _fit_noisy_or(np.array(rows), np.array(columns), np.array(owner), y,
                                  np.array(prior_weights(y.tolist(), counts)), len(names), steps)
    return ToxicityModel({f: float(w) for f, w in zip(names, weights) if abs(w) > 1e-3}, float(bias))


def _fit_noisy_or(rows, columns, owner, y, weight, n_features, steps, ridge=0.3, rate=0.05):
    """Adam steps on the likelihood of ``1 - prod(1 - p_sentence)``.

    Only sentences with a known feature are given; others keep the bias alone
    and are taken as harmless. ``rate`` is the step size.
    """
    theta = np.append(np.zeros(n_features), -2.0)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.bincount(rows, theta[columns], len(owner)) + theta[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(-np.bincount(owner, np.logaddexp(0, z), len(y)))
        pull = np.where(y == 1, -clean / np.maximum(1 - clean, 1e-6), 1.0) * weight
        gradient_z = p * pull[owner]
        gradient = np.append(np.bincount(columns, gradient_z[rows], n_features), gradient_z.sum())
        gradient[:-1] += ridge * theta[:-1]
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        theta -= rate * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return theta[:-1], theta[-1]


def score_text(text: str | None, model: ToxicityModel, known: dict[str, frozenset],
               threshold: float) -> tuple[float, list[tuple[int, int, float]]]:
    """The document's score and ``(start, length, score)`` of its sentences over ``threshold``.

    ``known`` remembers each word's features that carry weight.
    """
    clean, found = 1.0, []
    for sentence in SENTENCE.finditer(text or ""):
        hits: set[str] = set()
        for word in WORD.findall(sentence[0].lower()):
            features = known.get(word)
            if features is None:
                if len(known) > 500_000:
                    known.clear()
                features = known[word] = frozenset(f for f in _features(word) if f in model.weights)
            if features:
                hits |= features
        if hits:
            z = model.bias + sum(model.weights[f] for f in hits)
            p = float(1 / (1 + np.exp(-min(30.0, max(-30.0, z)))))
            clean *= 1 - p
            if p >= threshold:
                found.append((sentence.start(), len(sentence[0]), p))
    return 1 - clean, found


def toxicity_score(model: ToxicityModel, threshold: float = 0.3) -> Callable[[Column | str], Column]:
    """A column function from text to ``score`` and the offending ``sentences``.

    Sentences are given by first character and length, from ``threshold`` on.
    Null and empty texts, and texts without a known word, score 0.
    """

    @F.pandas_udf(RESULT)
    def score(texts: pd.Series) -> pd.DataFrame:
        known: dict[str, frozenset] = {}
        scored = [score_text(text, model, known, threshold) for text in texts]
        return pd.DataFrame({
            "score": pd.Series([s for s, _ in scored], dtype="float64"),
            "sentences": pd.Series([[{"start": a, "length": n, "score": p} for a, n, p in found]
                                    for _, found in scored], dtype="object")})

    return score


def learn_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model of the ``labels`` table; every fifth fold stays unseen for evaluation."""
    labels = load_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    return fit_toxicity_model(load_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted, sentences`` (1: toxic).

    ``held_out`` marks the documents whose labels the model never saw; it is
    null for a null id.
    """
    score = toxicity_score(learn_toxicity(spark, data_dir))
    return load_table(spark, data_dir, "documents").select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score("text").alias("toxicity"),
    ).select("doc_id", "held_out", "toxicity.score",
             (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.sentences")
