"""Near-duplicate vectors by cosine, searched with an inverted multi-index.

Two independent codebooks, one for each half of the vectors, form a grid of
cells; every vector lies in the cell of its halves' nearest codes. A vector's
near ones lie in the cells nearest to it, which are visited in order until the
target recall is reached. All found candidates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.storage import written
from claimlens.tables import load_table

ENTRY = "length int, id bigint, copies bigint, vector binary, home int, visits array<int>"


@dataclass(frozen=True)
class MultiIndex:
    """Codes of the first and second halves of unit vectors, and how many cells a search visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int

    def nearest_cells(self, unit: np.ndarray) -> np.ndarray:
        """The ``visits`` nearest cells of each vector, nearest first.

        The cell of the i-th nearest first code and the j-th nearest second
        one comes after ``i * j`` others, so only cells with ``i * j`` up to
        ``visits`` (counting from 1) can be among them.
        """
        half = self.first.shape[1]
        a, b = _distances(unit[:, :half], self.first), _distances(unit[:, half:], self.second)
        by_a, by_b = a.argsort(1, kind="stable"), b.argsort(1, kind="stable")
        i, j = np.array([(i, j) for i in range(min(self.visits, a.shape[1]))
                         for j in range(min(self.visits // (i + 1), b.shape[1]))]).T
        far = np.take_along_axis(a, by_a, 1)[:, i] + np.take_along_axis(b, by_b, 1)[:, j]
        first = far.argsort(1, kind="stable")[:, :self.visits]
        cells = by_a[:, i] * b.shape[1] + by_b[:, j]
        return np.take_along_axis(cells, first, 1).astype(np.int32)


def _distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (x ** 2).sum(1)[:, None] - 2 * x @ codes.T + (codes ** 2).sum(1)


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """k-means codes of ``x``."""
    codes = x[rng.choice(len(x), size, replace=False)]
    for _ in range(rounds):
        nearest = _distances(x, codes).argmin(1)
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, x)
        counts = np.bincount(nearest, minlength=size)[:, None]
        codes = np.where(counts, sums / np.maximum(counts, 1), codes)
    return codes


def fit_index(sample: np.ndarray, codes: int, min_cosine: float, target_recall: float, seed: int = 7) -> MultiIndex:
    """Codebooks for unit vectors like ``sample``, and the visits that reach ``target_recall``.

    For that, every vector of a part of the sample gets a partner at exactly
    ``min_cosine`` in a random direction, the hardest one to find; enough
    cells are visited to reach the target share of these partners.
    """
    rng = np.random.default_rng(seed)
    half = max(1, sample.shape[1] // 2)
    codes = min(codes, len(sample))
    first, second = _codebook(sample[:, :half], codes, rng), _codebook(sample[:, half:], codes, rng)
    x = sample[:2000]
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(1)[:, None] * x
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
    partner = min_cosine * x + np.sqrt(1 - min_cosine ** 2) * aside
    a, b = _distances(x[:, :half], first), _distances(x[:, half:], second)
    rows = np.arange(len(x))
    far = (a[rows, _distances(partner[:, :half], first).argmin(1)]
           + b[rows, _distances(partner[:, half:], second).argmin(1)])
    b.sort(axis=1)
    nearer = np.array([np.searchsorted(b[r], far[r] - a[r]).sum() for r in rows])
    return MultiIndex(first, second, int(np.quantile(nearer, target_recall, method="higher")) + 1)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    x = x / np.abs(x).max(1)[:, None]
    return x / np.linalg.norm(x, axis=1)[:, None]


def _stored_vector(data: bytes, length: int) -> np.ndarray:
    return np.frombuffer(data, "<f4" if len(data) == 4 * length else "<f8")


def _stored(vectors: pd.Series) -> list[bytes]:
    """The vectors' bytes, of half the length if none loses a digit by it."""
    x = np.stack([np.asarray(v, dtype="<f8") for v in vectors])
    with np.errstate(over="ignore"):
        short = x.astype("<f4")
    return [v.tobytes() for v in (short if (short == x).all() else x)]


def _compare(min_cosine: float):
    """Links within a block: visitors of a cell against the vectors that live in it."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        visitors, members = block[block["visitor"]], block[~block["visitor"]]
        if visitors.empty or members.empty:
            return pd.DataFrame({"id": [], "links": [], "other": []}).astype("int64")
        x, y = (_unit(side["vector"].map(partial(_stored_vector, length=side["length"].iloc[0]))) for side in (visitors, members))
        ids, home = visitors["id"].to_numpy(), visitors["home"].to_numpy()
        own, back = members["id"].to_numpy(), np.stack(members["visits"])
        near = x @ y.T >= min_cosine
        near &= ids[:, None] != own
        i, j = near.nonzero()
        once = np.ones(len(i), bool)
        for start in range(0, len(i), 1 << 16):  # seen from both sides, a link counts for its visitor alone
            part = slice(start, start + (1 << 16))
            once[part] = ~(back[j[part]] == home[i[part], None]).any(1)
        links = np.concatenate([np.bincount(i, members["copies"].to_numpy()[j], len(ids)),
                                np.bincount(j[once], visitors["copies"].to_numpy()[i[once]], len(own))])
        least_x, least_y = ids.copy(), own.copy()
        while True:  # the smallest id that links within this block reach
            before = least_x.copy(), least_y.copy()
            np.minimum.at(least_x, i, least_y[j])
            np.minimum.at(least_y, j, least_x[i])
            if (before[0] == least_x).all() and (before[1] == least_y).all():
                break
        found = pd.DataFrame({"id": np.concatenate([ids, own]), "links": links.astype("int64"),
                              "other": np.concatenate([least_x, least_y])})
        return found[np.concatenate([near.any(1), near.any(0)])]

    return compare


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.9, target_recall: float = 0.95,
                           cell_size: int = 256, block_size: int = 1000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Vectors link at a cosine of ``min_cosine`` or more. ``component_id`` is the
    smallest id that links reach, and ``kept`` marks the row that has it. Equal
    vectors are searched once and count as many links as there are rows. Null
    and zero vectors, and those with null or non-finite components, link with
    nothing. Vectors of each length are searched among themselves. The
    codebooks are fitted on at most 40 vectors a code (20,000 at least);
    ``target_recall`` holds for a search from one side, and a link is found
    from either. Other columns of ``vectors`` are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding")
    sound = (F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
             & F.exists("embedding", lambda x: x != 0))
    nodes = written(rows.where(sound & F.col("vec_id").isNotNull()).groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    length = F.size("embedding")
    indexes = {}
    for size, count in nodes.groupBy(length).count().collect():
        codes = int(np.clip(np.ceil(np.sqrt(count / cell_size)), 1, 4096))
        if codes == 1:  # all in one cell
            half = max(1, size // 2)
            indexes[size] = MultiIndex(np.zeros((1, half)), np.zeros((1, size - half)), 1)
            continue
        sample = nodes.where(length == size).orderBy(F.xxhash64("id"), "id").limit(
            max(20_000, 40 * codes)).select("embedding").toPandas()
        indexes[size] = fit_index(_unit(sample["embedding"]), codes, min_cosine, target_recall)
    index = spark.sparkContext.broadcast(indexes)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                unit = _unit(part["embedding"])
                cells = index.value[size].nearest_cells(unit)
                yield pd.DataFrame({"length": size, "id": part["id"], "copies": part["copies"],
                                    "vector": _stored(part["embedding"]), "home": cells[:, 0], "visits": list(cells)})

    placed = written(nodes.mapInPandas(place, ENTRY), "vector-cells")
    members = placed.withColumn("cell", F.col("home")).withColumn("visitor", F.lit(False))
    visitors = placed.withColumn("cell", F.explode("visits")).withColumn("visitor", F.lit(True)).withColumn(
        "visits", F.lit(None).cast("array<int>"))  # only members are asked where they go
    parts = written(members.select("length", "cell", "visitor").union(
        visitors.select("length", "cell", "visitor")).groupBy("length", "cell").agg(
        F.ceil(F.count_if(~F.col("visitor")) / block_size).alias("member_parts"),
        F.ceil(F.count_if("visitor") / block_size).alias("visitor_parts")).where("member_parts > 0"), "cell-parts")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one part of its own side, beside every part of the other."""
        return side.join(parts, ["length", "cell"]).withColumn(
            f"{own}_part", F.pmod(F.xxhash64("id"), F.col(f"{own}_parts"))).withColumn(
            f"{other}_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_parts") - 1)))

    blocks = dealt(members, "member", "visitor").unionByName(dealt(visitors, "visitor", "member"))
    found = written(blocks.groupBy("length", "cell", "member_part", "visitor_part").applyInPandas(
        _compare(min_cosine), "id bigint, links bigint, other bigint"), "vector-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    linked = written(
        nodes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id")), "vector-groups")
    return rows.join(linked, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector of the ``embeddings`` table with its links and group at a cosine of 0.9."""
    return near_duplicate_vectors(load_table(spark, data_dir, "embeddings"))
