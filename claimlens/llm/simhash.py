"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Every fingerprint is mapped to the bit counts of its two-bit segments. The
Manhattan distance of two such count vectors is never more than the
fingerprints' distance in bits, so a range join on a grid of counts finds
every near pair; the bits themselves then decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.storage import written
from claimlens.tables import load_table

SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash: a bit is set if over half of the shingles' hashes set it.

    Words are runs without white space, A-Z in lower case; repeated shingles
    count again. A text of fewer words is one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) <= shingle else [
        b" ".join(s) for s in zip(*(words[i:] for i in range(shingle)))]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(shingles), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles[i:i + BLOCK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<i8")[0])


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """The fingerprint of a text column, as bigint."""

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprint(text)


def near_pairs(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of ids whose fingerprints differ in at most ``max_bits`` bits.

    ``fingerprints`` has unique ``fingerprint`` values, each with an ``id``.
    The segments are dealt to ``max_bits // 2 + 1`` bands, so in one band the
    counts of a near pair differ by 1 at most: both lie in one grid cell, or
    in cells next to each other. Such neighbours have sums of unlike parity,
    so only odd cells look around. A pair may be found in several bands.
    """
    bands = max(2, max_bits // 2 + 1)
    low = F.col("fingerprint").bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned("fingerprint", 1).bitwiseAND(F.lit(LOW_BITS))
    counts = fingerprints.select("id", "fingerprint", low.bitwiseXOR(high).bitwiseOR(
        F.shiftleft(low.bitwiseAND(high), 1)).alias("counts"))
    home, around = [], []
    for band in range(bands):
        first, last = band * SEGMENTS // bands, (band + 1) * SEGMENTS // bands
        bits = 2 * (last - first)
        cell = F.shiftrightunsigned("counts", 2 * first).bitwiseAND(F.lit((1 << bits) - 1)) + F.lit(band << 34)
        odd = F.bit_count(F.col("counts").bitwiseAND(
            F.lit((LOW_BITS >> (64 - bits)) << (2 * first)))) % 2 == 1
        home.append(cell)
        for segment in range(last - first):
            count = F.shiftrightunsigned("counts", 2 * (first + segment)).bitwiseAND(F.lit(3))
            around += [F.when(odd & (count < 2), cell + F.lit(1 << 2 * segment)),
                       F.when(odd & (count > 0), cell - F.lit(1 << 2 * segment))]
    cells = counts.select("id", "fingerprint", F.explode(F.array(*home)).alias("cell"))
    same = cells.select(F.col("id").alias("a"), F.col("fingerprint").alias("x"), "cell", F.lit(True).alias("same"))
    near = counts.select(F.col("id").alias("a"), F.col("fingerprint").alias("x"),
                         F.explode(F.array_compact(F.array(*around))).alias("cell"), F.lit(False).alias("same"))
    differ = F.bit_count(F.col("x").bitwiseXOR(F.col("fingerprint")))
    return same.union(near).join(cells.withColumnRenamed("id", "b"), "cell").where(
        (differ <= max_bits) & (~F.col("same") | (F.col("x") < F.col("fingerprint")))).select("a", "b")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``documents``.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    bits reach. Equal fingerprints are linked as one node, however many rows
    share it; null and empty texts have fingerprint 0 and link like any other.
    Rows with a null id keep their fingerprint's component. Other columns of
    ``documents`` are ignored.
    """
    prints = written(documents.select("doc_id", simhash("text", shingle).alias("fingerprint")), "fingerprints")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint-nodes")
    components = connected_components(near_pairs(nodes.where("id is not null"), max_bits))
    linked = written(nodes.join(components, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")), "fingerprint-components")
    return prints.join(linked, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and its group's smallest id."""
    return near_duplicates(load_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
