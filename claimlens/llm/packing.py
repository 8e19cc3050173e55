"""Packing documents into training sequences as a cutting-stock problem.

Documents longer than a sequence fill whole ones; what remains of each is one
piece. The histogram of piece lengths is small whatever the corpus, so the
best mix of cutting patterns for it is found by column generation on the
driver; the pieces themselves are ranked and dealt to the patterns on Spark.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.byte_bpe import token_ids, tokenizer_file
from claimlens.llm.storage import written
from claimlens.tables import load_table

RANK_BLOCKS = 1024


def token_pieces(documents: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's tokens, with ``end_id`` last, cut into pieces of at most ``capacity``."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("doc_tokens bigint, checksums array<bigint>")
    def cut(texts: pd.Series) -> pd.DataFrame:
        totals, checksums = [], []
        for text in texts:
            ids = np.append(token_ids(shared.value, text), end_id).astype("<u4")
            totals.append(len(ids))
            checksums.append([zlib.crc32(ids[i:i + capacity].tobytes()) for i in range(0, len(ids), capacity)])
        return pd.DataFrame({"doc_tokens": pd.Series(totals, dtype="int64"),
                             "checksums": pd.Series(checksums, dtype="object")})

    start = F.col("piece") * F.lit(capacity).cast("bigint")
    return documents.select("doc_id", cut("text").alias("cut")).select(
        "doc_id", "cut.doc_tokens", F.posexplode("cut.checksums").alias("piece", "ids_crc32")).select(
        "doc_id", "doc_tokens", start.alias("start"),
        F.least(F.lit(capacity), F.col("doc_tokens") - start).cast("bigint").alias("length"), "ids_crc32")


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` within ``capacity``, by dynamic programming."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        best[room] = best[room - 1]
        if fits:
            gains = best[room - sizes[:fits]] + values[:fits]
            top = int(gains.argmax())
            if gains[top] > best[room]:
                best[room], choice[room] = gains[top], top
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return best[capacity], pattern


def cutting_patterns(demand: dict[int, int], capacity: int, tolerance: float = 5e-3) -> list[tuple[dict[int, int], int]]:
    """Patterns ``({size: copies}, times)`` that use up ``demand`` (pieces by size) exactly.

    The linear program over all patterns is solved by the simplex method; each
    step adds the pattern that is worth most at the current dual prices, until
    none promises more than ``tolerance``. Rounding down leaves fewer pieces
    than patterns times copies; those are packed largest first.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n), dtype=int)
    if not len(sizes):
        return []
    left = np.array([demand[int(s)] for s in sizes], dtype=float)
    columns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    amounts = inverse @ left
    while True:
        worth, pattern = best_pattern(inverse.sum(0), sizes, capacity)
        if worth <= 1 + tolerance:
            break
        step = inverse @ pattern
        ratios = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        amounts = np.maximum(amounts - ratios[out] * step, 0)
        amounts[out] = ratios[out]
        inverse[out] /= step[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(step[others], inverse[out])
        columns[:, out] = pattern
    times = np.floor(amounts + 1e-6).astype(int)
    rest = np.rint(left - columns @ times).astype(int)
    for k in np.flatnonzero((columns @ np.diag(times) > 0).any(0)):
        while times[k] and (rest < 0).any():  # a rounding error of the program took a piece too many
            times[k] -= 1
            rest += columns[:, k].astype(int)
    patterns = [({int(sizes[i]): int(columns[i, k]) for i in np.flatnonzero(columns[:, k])}, int(times[k]))
                for k in np.flatnonzero(times)]
    while rest.any():
        room, pattern = capacity, {}
        for i in range(len(sizes) - 1, -1, -1):
            if copies := min(int(rest[i]), room // int(sizes[i])):
                pattern[int(sizes[i])] = copies
                room -= copies * int(sizes[i])
                rest[i] -= copies
        patterns.append((pattern, 1))
    return patterns


def pack(documents: DataFrame, definition: str, end_id: int = 0, capacity: int = 1024, unit: int = 8) -> DataFrame:
    """Pack all ``documents`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. A document with a null or empty text is its
    ``end_id`` alone. Lengths are classed by ``unit`` tokens, rounded up, which
    keeps the program small; a piece that nearly fills a sequence has one to
    itself. Other columns of ``documents`` are ignored.
    """
    unit = min(unit, capacity)
    spark = documents.sparkSession
    classed = written(
        token_pieces(documents, definition, end_id, capacity)
        .withColumn("size", F.least(F.ceil(F.col("length") / unit), F.lit(capacity // unit)).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(RANK_BLOCKS)).cast("int")),
        "pieces")
    counts = written(classed.groupBy("size", "block").agg(F.count("*").alias("n")), "piece-counts")
    demand = {row["size"]: row["n"] for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    dealt, taken, sequence = [], dict.fromkeys(demand, 0), 0
    for pattern, times in cutting_patterns(demand, capacity // unit):
        for size, copies in pattern.items():
            dealt.append((size, taken[size], taken[size] + copies * times, copies, sequence))
            taken[size] += copies * times
        sequence += times
    plan = spark.createDataFrame(dealt, "size int, first bigint, stop bigint, copies bigint, sequence bigint")
    before = counts.select("size", "block", (F.sum("n").over(
        Window.partitionBy("size").orderBy("block")) - F.col("n")).alias("before"))
    ranked = classed.withColumn("rank", F.row_number().over(
        Window.partitionBy("size", "block").orderBy("doc_id", "start", "length", "ids_crc32")) - 1).join(
        before, ["size", "block"]).withColumn("rank", F.col("rank") + F.col("before"))
    placed = ranked.join(F.broadcast(plan), "size").where("rank >= first and rank < stop").withColumn(
        "sequence_id", F.expr("sequence + (rank - first) div copies"))
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        (F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens of the byte-level vocabulary."""
    return pack(load_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
