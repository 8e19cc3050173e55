"""Spelling variants: words one letter apart, each led back to its usual form.

One edit leaves at least one of two disjoint letter pairs of a word whole. So
each word names two such pairs, its pivots, among its rarest, and is looked up
by them among the rarest pairs of all other words. Where a pivot survives, the
edit lies on one side of it: all else is equal, with the pivot in the same place
counted from its near end. Words that share a pivot and such parts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import written

LETTER = r"[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letter pairs are counted in this many classes; for Latin letters each pair has its own.
CLASSES = 1 << 16


def document_words(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """``doc_id, word`` for every run of at least ``min_length`` Latin letters, A-Z in lower case; null texts have none."""
    run = F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER}{{{min_length},}}"), F.lit(0)))
    return documents.select("doc_id", run.alias("word")).withColumn("word", F.when(
        F.lower("word") == F.col("word"), F.col("word")).otherwise(
        F.translate("word", CAPITALS, CAPITALS.lower())))


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.int64)


def _classes(points: np.ndarray) -> np.ndarray:
    return (points[:-1] << 8 ^ points[1:]) % CLASSES


def pair_ranks(words: DataFrame) -> np.ndarray:
    """The place of each class of letter pairs, the rarest in ``words`` first."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = _points("\n".join(batch["word"]))
            within = (points[:-1] != 10) & (points[1:] != 10)
            counts = np.bincount(_classes(points)[within], minlength=CLASSES)
            yield pd.DataFrame({"pair": np.flatnonzero(counts), "n": counts[counts > 0]})

    found = words.select("word").mapInPandas(counted, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CLASSES, np.int64)
    counts[found["pair"].to_numpy(int)] = found["n"]
    ranks = np.empty(CLASSES, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(CLASSES)
    return ranks


def pivotal_pairs(word: str, ranks: np.ndarray) -> tuple[int, list[int], list[int]]:
    """The rank of the word's third rarest letter pair, the places of all pairs up to it, and those of its pivots.

    The pivots are the two pairs among these that share no letter and have the
    smallest sum of ranks, found by dynamic programming from left to right.
    """
    points = _points(word)
    order = ranks[_classes(points)] << 42 | points[:-1] << 21 | points[1:]
    last = int(np.partition(order, 2)[2])
    rare = np.flatnonzero(order <= last).tolist()
    costs = (order >> 42).tolist()
    alone, best, pivots, waiting = None, None, [], 0
    for place in rare:
        while rare[waiting] <= place - 2:
            if alone is None or costs[rare[waiting]] < costs[alone]:
                alone = rare[waiting]
            waiting += 1
        if alone is not None and (best is None or costs[alone] + costs[place] < best):
            best, pivots = costs[alone] + costs[place], [alone, place]
    return last, rare, pivots


def _whole_parts(places: str, length: Column) -> Column:
    """Hashes of what one edit leaves whole of a ``word``, for each letter pair that survives it.

    ``length`` is that of the word which is cut in halves; of a word that is
    compared with it, the same parts are taken. The edit lies right or left of
    the pair, and in one of the halves: up to the pair or the middle, from the
    pair or the middle on, or on both sides of what lies between them, all is equal.
    """
    half, own = F.floor(length / 2).cast("int"), F.length("word")

    def part(first: Column, last: Column) -> Column:
        return F.xxhash64(F.substring("word", F.lit(1), first), F.substring("word", own - last + 1, last))

    return F.flatten(F.transform(places, lambda place: F.array(
        part(F.greatest(place + 2, half), F.lit(0)),
        part(F.lit(0), F.greatest(own - place, length - half)),
        F.when(place + 2 < half, part(place + 2, length - half)),
        F.when(place + length - own > half, part(half, own - place)))))


def near_words(words: DataFrame) -> DataFrame:
    """``a, b``, both ways round, for all distinct ``word`` s of four letters or more that are one edit apart."""
    ranks = pair_ranks(words)

    @F.pandas_udf("last bigint, rare array<int>, pivots array<int>")
    def pairs(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pivotal_pairs(word, ranks) for word in column], columns=["last", "rare", "pivots"])

    found = written(words.select("word", pairs("word").alias("pairs")).select("word", "pairs.*"), "letter-pairs")

    length = F.length("word")
    pivots = found.select(F.col("word").alias("a"), F.col("last").alias("a_last"),
                          F.explode(F.array_compact(_whole_parts("pivots", length))).alias("parts"))
    others = found.select(F.col("word").alias("b"), F.col("last").alias("b_last"), F.explode(F.array_distinct(F.array_compact(
        F.concat(*(_whole_parts("rare", length + change) for change in (-1, 0, 1)))))).alias("parts"))
    near = pivots.join(others, "parts").where(
        (F.col("a_last") <= F.col("b_last")) & (F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    pair = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pair.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias(
        "pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: where following forms from each word ends.

    Every round doubles the steps taken. Forms must not lead in a circle.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = written(roots.join(beyond, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Group the spellings of the words in ``words``, one row per occurrence in column ``word``.

    ``word, form, root, n, n_near, form_n`` for every distinct word of at least
    ``min_length`` letters (four or more) and ``min_count`` occurrences ``n``.
    ``n_near`` counts the words one inserted, deleted or replaced letter away.
    The most frequent of them (ties: the first in code-point order) is the
    word's ``form`` if it occurs at least ``times`` as often (two or more);
    ``root`` is where forms lead in the end, the word itself if it has none.
    Null words are ignored. Other columns of ``words`` are ignored.
    """
    if min_length < 4 or times < 2:
        raise ValueError("words need four letters or more, and forms twice the occurrences")
    counted = written(words.where(F.length("word") >= min_length).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    near = near_words(counted).join(counted.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    nearest = near.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("top"))
    known = written(counted.join(nearest, "word", "left").withColumn(
        "has_form", F.coalesce(-F.col("top.less") >= F.col("n") * times, F.lit(False))).select(
        "word", F.when(F.col("has_form"), F.col("top.b")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("has_form"), -F.col("top.less")).alias("form_n")), "near-words")
    return known.join(last_forms(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
