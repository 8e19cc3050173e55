"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The document's fold: crc32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                   max_chars: int) -> tuple[list[tuple[str, int]], dict[int, int]]:
    """Up to ``per_class`` texts of each label, and how many rows carry each label.

    ``labels`` holds the rows that may be learned from. Documents over
    ``max_chars`` characters are passed over, so what reaches the driver is at
    most ``2 * per_class * max_chars`` characters. Rows are chosen by a hash of
    their id: the same ones under any partitioning.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    short = documents.where(F.length("text") <= max_chars).select("doc_id", "text")
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("label = 0").orderBy(*order).limit(per_class).union(
        known.where("label = 1").orderBy(*order).limit(per_class))
    rows = short.join(F.broadcast(chosen), "doc_id").orderBy(*order, "text").collect()
    return [(row["text"], row["label"]) for row in rows], counts


def prior_weights(found: list[int], counts: dict[int, int]) -> list[float]:
    """Row weights that give the sampled labels their shares among all labelled rows."""
    total = sum(counts.values())
    return [counts[y] / total / (found.count(y) / len(found)) for y in found]
