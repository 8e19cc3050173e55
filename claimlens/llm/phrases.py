"""Phrases of two to four words that occur together far more often than apart.

All counts come from a suffix tree over the words of the corpus, cut off at the
longest phrase. As no machine holds such a tree, it is partitioned vertically:
a first word starts its own branch, and the branch of a word that is too
frequent for the memory budget is split by its second word, then by its third.
Branches are dealt to groups that fit the budget, each group's subtree is built
alone, and the count of a phrase is the total of the leaves below its node.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.storage import written
from claimlens.tables import load_table

DEPTH = 4
#: One dot stands for every mark that ends a piece; words hold none of these marks.
BREAK = b"."
NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9)
CHUNK_WORDS = 1 << 20
SLICE_BYTES = 1 << 22
SALTS = 8
MIX = np.uint64(0x9E3779B97F4A7C15)
LEAVES = "lang string, branch_group bigint, words binary, leaves binary, counts binary"


class Chunk:
    """Words of one language as numbers, 0 for a break, until there are enough to count."""

    def __init__(self, lang: str):
        self.lang, self.parts, self.size = lang, [], 0
        self.codes = defaultdict(count().__next__)
        self.codes[BREAK]

    def add(self, texts: list[bytes]) -> None:
        words = BREAK.join([*texts, b""]).translate(NORMAL).replace(BREAK, b" . ").split()
        self.parts.append(np.fromiter(map(self.codes.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def words(self) -> list[bytes]:
        return list(self.codes)

    def word_counts(self) -> np.ndarray:
        return np.bincount(np.concatenate(self.parts), minlength=len(self.codes))

    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct suffixes of two words or more, cut to ``DEPTH`` and filled with 0, and how often each occurs."""
        ids = np.concatenate([*self.parts, np.zeros(DEPTH, np.int32)]).astype(np.int64)
        starts = np.flatnonzero((ids[:-1] != 0) & (ids[1:] != 0))
        columns = [ids[starts], ids[starts + 1]]
        for depth in range(2, DEPTH):
            columns.append(np.where(columns[-1] != 0, ids[starts + depth], 0))
        node = columns[0]
        for column in columns[1:-1]:
            _, node = np.unique(node * len(self.codes) + column, return_inverse=True)
        _, first, counts = np.unique(node * len(self.codes) + columns[-1], return_index=True, return_counts=True)
        return np.stack([column[first] for column in columns], axis=1).astype(np.int32), counts

    def branches(self, leaves: np.ndarray, split: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The key of every leaf's branch, and how many words the branch has in common.

        ``split`` holds, by length, the keys of the branches that are too large.
        """
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in self.words()], np.uint64)
        keys = hashes[leaves[:, 0]] ^ np.uint64(xxhash.xxh64_intdigest(self.lang))
        depths, open_ = np.ones(len(leaves), np.int8), np.arange(len(leaves))
        for depth, large in enumerate(split, 1):
            open_ = open_[np.isin(keys[open_], large)]
            keys[open_] = (keys[open_] * MIX + np.uint64(depth)) ^ hashes[leaves[open_, depth]]
            depths[open_] += 1
        return keys, depths


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """The texts of a task (columns ``lang``, ``text`` as binary), gathered by language."""
    open_: dict[str, Chunk] = {}
    for batch in batches:
        step = max(1, int(SLICE_BYTES * batch.num_rows / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            texts = defaultdict(list)
            for lang, text in zip(*(column.to_pylist() for column in batch.slice(start, step).columns)):
                texts[lang].append(text)
            for lang, found in texts.items():
                open_.setdefault(lang, Chunk(lang)).add(found)
            if sum(chunk.size for chunk in open_.values()) > CHUNK_WORDS:
                while open_:
                    yield open_.popitem()[1]
    yield from open_.values()


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, phrase, n`` of every single word."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            words, counts = chunk.words()[1:], chunk.word_counts()[1:]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([chunk.lang] * len(words), pa.string()), "phrase": pa.array(words, pa.binary()).cast(pa.string()), "n": counts})

    return texts.mapInArrow(counted, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n"))


def large_branches(texts: DataFrame, words: DataFrame, total: int, budget: int) -> list[np.ndarray]:
    """By number of common words, the keys of all branches with more than ``budget`` of the ``total`` suffixes.

    A branch is counted where its share is at least half of that limit, which
    misses at most half of it. The driver gets at most two keys per ``budget``
    words of the corpus and length. Smaller branches may be among them; that
    splits them further and changes no result.
    """
    frequent = words.where(F.col("n") > budget).select("lang", "phrase").toPandas()
    large = np.array([xxhash.xxh64_intdigest(lang) ^ xxhash.xxh64_intdigest(word)
                      for lang, word in zip(frequent["lang"], frequent["phrase"])], np.uint64)
    split: list[np.ndarray] = []
    while len(large):
        split.append(large)
        if len(split) == DEPTH - 1:
            break

        def counted(batches: Iterator[pa.RecordBatch], split: list[np.ndarray] = list(split)) -> Iterator[pa.RecordBatch]:
            for chunk in _chunks(batches):
                leaves, counts = chunk.leaves()
                keys, depths = chunk.branches(leaves, split)
                deep = depths > len(split)
                found, branch = np.unique(keys[deep], return_inverse=True)
                totals = np.bincount(branch, counts[deep], len(found)).astype(np.int64)
                many = totals >= counts.sum() * budget / (2 * total)
                yield pa.RecordBatch.from_pydict({"key": found[many].view(np.int64), "n": totals[many]})

        sums = texts.mapInArrow(counted, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
        large = sums.where(F.col("n") > budget / 2).select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64)
    return split


def _subtree(min_count: int):
    """Counts the phrases of one group of branches from its leaves."""

    def build(table: pa.Table) -> pa.Table:
        codes: dict[bytes, int] = {b"": 0}
        leaves, counts = [], []
        for words, ids, n in zip(*(table.column(c).to_pylist() for c in ("words", "leaves", "counts"))):
            own = np.array([codes.setdefault(word, len(codes)) for word in words.split(b" ")], np.int64)
            leaves.append(np.frombuffer(ids, np.int32).reshape(-1, DEPTH + 1))
            leaves[-1] = np.column_stack([own[leaves[-1][:, :DEPTH]], leaves[-1][:, DEPTH]])
            counts.append(np.frombuffer(n, np.int64))
        leaves, counts, spelled = np.concatenate(leaves), np.concatenate(counts), list(codes)
        phrases, totals, node = [], [], leaves[:, 0]
        for depth in range(2, DEPTH + 1):
            _, first, node = np.unique(node * len(codes) + leaves[:, depth - 1], return_index=True, return_inverse=True)
            total = np.zeros(len(first), np.int64)
            np.add.at(total, node, counts)
            # A branch split further down lies in several groups, so its upper nodes are only parts of the whole.
            kept = (leaves[first, depth - 1] != 0) & ((total >= min_count) | (leaves[first, DEPTH] > depth))
            phrases += [b" ".join(spelled[i] for i in leaf) for leaf in leaves[first[kept], :depth]]
            totals.append(total[kept])
            stay = kept[node]
            leaves, counts, node = leaves[stay], counts[stay], node[stay]
        return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(phrases), pa.string()),
                         "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "n": np.concatenate(totals)})

    return build


def phrase_counts(texts: DataFrame, words: DataFrame, min_count: int, budget: int) -> DataFrame:
    """``lang, phrase, n`` of the phrases of 2 to ``DEPTH`` words that occur ``min_count`` times or more."""
    total = words.agg(F.sum("n")).first()[0] or 0
    split = large_branches(texts, words, total, budget // 4)
    groups = np.uint64(1 + 2 * total // budget)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            leaves, counts = chunk.leaves()
            keys, depths = chunk.branches(leaves, split)
            group, spelled = (keys % groups).astype(np.int64), np.array([b"", *chunk.words()[1:]], object)
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.diff(group[order], prepend=-1))
            rows = []
            for part in np.split(order, starts[1:]) if len(order) else []:
                used, own = np.unique(leaves[part], return_inverse=True)
                own = np.column_stack([own.reshape(-1, DEPTH), depths[part]]).astype(np.int32)
                rows.append((b" ".join(spelled[used]), own.tobytes(), counts[part].astype(np.int64).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk.lang] * len(rows), pa.string()), pa.array(group[order[starts]], pa.int64()),
                 *(pa.array([row[i] for row in rows], pa.binary()) for i in range(3))],
                ["lang", "branch_group", "words", "leaves", "counts"])

    return texts.mapInArrow(dealt, LEAVES).groupBy("lang", "branch_group").applyInArrow(
        _subtree(min_count), "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Every way to cut ``phrases`` in two, with the counts ``l`` and ``r`` of both parts.

    A frequent word is a part of very many phrases, so both sides of the joins are salted.
    """
    words = F.split("phrase", " ")
    cut = phrases.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"),
                         F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cut = cut.select(
        "lang", "phrase", "a", "k", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).alias("salt"),
        F.concat_ws(" ", F.slice("words", F.lit(1), F.col("k"))).alias("first"),
        F.concat_ws(" ", F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest"))
    salted = counts.withColumn("salt", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")))
    for part, name in (("first", "l"), ("rest", "r")):
        cut = cut.join(salted.select("lang", F.col("phrase").alias(part), F.col("n").alias(name), "salt"),
                       ["lang", part, "salt"])
    return cut


def collocations(documents: DataFrame, min_count: int = 30, absorbed_percent: int = 80, top: int = 2000,
                 budget: int = 1 << 20) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    ``lang, rank, phrase, a, l, r, n, score``: ``a`` counts the phrase, ``l``
    and ``r`` the two parts of its weakest cut, ``n`` all words of the
    language, and ``score`` is ``2000000 * a / (l + r)``, rounded down. A phrase
    is left out if a longer one that contains it has at least
    ``absorbed_percent`` of its count. Phrases do not cross marks or line
    breaks; only A-Z count as capitals. A null language is ``und``; null and
    empty texts have no words. ``budget`` bounds the suffixes that a task holds.
    Other columns of ``documents`` are ignored.
    """
    texts = documents.where("text is not null").select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = written(word_counts(texts), "word-counts")
    phrases = written(phrase_counts(texts, words, min_count, budget), "phrase-counts")
    cuts = _cuts(phrases, words.where(F.col("n") >= min_count).union(phrases))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    split = F.split("phrase", " ")
    inner = phrases.select("lang", "n", split.alias("words"), F.explode(
        F.sequence(F.lit(2), F.size(split) - 1)).alias("length")).where("length < size(words)").select(
        "lang", "n", "words", "length", F.explode(F.expr("sequence(1, size(words) - length + 1)")).alias("start"))
    absorbed = inner.groupBy("lang", F.concat_ws(" ", F.slice("words", F.col("start"), F.col("length"))).alias(
        "phrase")).agg(F.max("n").alias("longer"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return weakest.join(absorbed, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * absorbed_percent)
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top).join(
        totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2,000 collocations of every language of the documents."""
    return collocations(load_table(spark, data_dir, "documents"))
