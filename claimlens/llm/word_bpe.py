"""BPE with word ends: propose tokens greedily, verify them in bulk, merge only what fails.

For every word the longest matching tokens are proposed. Merging a word gives
exactly these tokens if each of them is what merging its own text gives, and
if no merge would join what stands at either side of a boundary. Both are
checked for all boundaries of a batch at once; only failing words are merged
pair by pair.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm.byte_bpe import byte_characters, tokenizer_file
from claimlens.tables import load_table

END = "</w>"
NEVER = np.iinfo(np.int64).max
KNOWN_WORDS = 400_000
SLICE_ROWS = 500
#: Beyond these letters, Unicode versions differ in case and classes; the tokenizer's own rules decide.
BEYOND_LATIN = re.compile("[^\x00-ɏ]")


class WordBpe:
    """Encodes and decodes like the tokenizer file ``definition``."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, (split, *_) = parsed["model"], parsed["pre_tokenizer"]["pretokenizers"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != END or parsed["decoder"]:
            raise ValueError("not a BPE tokenizer with word ends")
        self.library = Tokenizer.from_str(definition)
        self.words = regex.compile(split["pattern"]["Regex"])
        self.letters = {b: c for c, b in byte_characters().items()}
        self.vocabulary: dict[str, int] = model["vocab"]
        self.longest = max(map(len, self.vocabulary))
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.marks = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.names = {i: t for t, i in (self.vocabulary | self.special).items()}
        size = max(self.names) + 1
        self.rank, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for order, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            x, y, made = self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]
            self.merges[x, y] = order, made
            self.rank[made], self.left[made], self.right[made] = order, x, y
        pairs = np.array([x * size + y for x, y in self.merges])
        orders = np.array([order for order, _ in self.merges.values()])
        by_pair = pairs.argsort()
        self.size, self.pairs, self.orders = size, pairs[by_pair], orders[by_pair]
        self.stable = self._stable_tokens()
        self.known: dict[str, tuple[bytes, str]] = {}

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether merging leaves the boundary between each ``a`` and ``b`` (up to merge ``before``).

        The last merges at both sides are undone step by step. If the tokens
        that then meet have a merge that came first, it would have crossed.
        """
        kept, open_ = np.ones(len(a), bool), np.arange(len(a))
        before = np.broadcast_to(before, len(a))
        while len(open_):
            key = a * self.size + b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            crosses = (self.pairs[at] == key) & (self.orders[at] < before)
            kept[open_[crosses]] = False
            undo_left = self.rank[a] > self.rank[b]
            on = ~crosses & (undo_left | (self.rank[b] >= 0))
            open_, a, b, undo_left = open_[on], a[on], b[on], undo_left[on]
            before = np.where(undo_left, self.rank[a], self.rank[b] + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return kept

    def _stable_tokens(self) -> np.ndarray:
        """Which tokens merging their own text gives back."""
        made = np.flatnonzero(self.rank >= 0)
        stable = np.ones(self.size, bool)
        stable[made] = self.compatible(self.left[made], self.right[made], self.rank[made])
        for token in made[self.rank[made].argsort()]:
            stable[token] &= stable[self.left[token]] and stable[self.right[token]]
        return stable

    def propose(self, word: str) -> list[int]:
        """Longest matching tokens from left to right; the last one carries the word's end."""
        tokens, start, length = [], 0, len(word)
        while start < length:
            for stop in range(min(length, start + self.longest), start, -1):
                token = self.vocabulary.get(word[start:stop] + END if stop == length else word[start:stop])
                if token is not None:
                    break
            tokens.append(token)
            start = stop
        return tokens

    def merge(self, word: str) -> list[int]:
        """Exact merging: always the earliest merge, the leftmost among equals."""
        tokens = [self.vocabulary[c] for c in word[:-1]] + [self.vocabulary[word[-1] + END]]
        after, ahead = [*range(1, len(tokens)), -1], [*range(-1, len(tokens) - 1)]
        heap = [(*self.merges[pair], i, pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merges]
        heap = [(order, i, made, pair) for order, made, i, pair in heap]
        heapq.heapify(heap)
        while heap:
            _, i, made, pair = heapq.heappop(heap)
            j = after[i]
            if tokens[i] is None or j < 0 or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j], after[i] = made, None, after[j]
            if after[j] >= 0:
                ahead[after[j]] = i
            for k in (ahead[i], i):
                if k >= 0 and after[k] >= 0 and (pair := (tokens[k], tokens[after[k]])) in self.merges:
                    heapq.heappush(heap, (self.merges[pair][0], k, self.merges[pair][1], pair))
        return [t for t in tokens if t is not None]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of distinct words."""
        spelled = ["".join(self.letters[b] for b in w.encode()) for w in words]
        proposed = [self.propose(w) for w in spelled]
        flat = np.fromiter((t for tokens in proposed for t in tokens), np.int64)
        owner = np.repeat(np.arange(len(words)), [len(tokens) for tokens in proposed])
        failed = np.zeros(len(words), bool)
        failed[owner[~self.stable[flat]]] = True
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        failed[owner[inside[~self.compatible(flat[inside], flat[inside + 1])]]] = True
        for i in np.flatnonzero(failed):
            proposed[i] = self.merge(spelled[i])
        return proposed

    def split(self, text: str) -> list[str]:
        """Words of a text; special tokens stand for themselves."""
        if "<" in text and self.marks.search(text):
            parts, start = [], 0
            for mark in self.marks.finditer(text):
                parts += [*self.split(text[start:mark.start()]), mark[0]]
                start = mark.end()
            return parts + self.split(text[start:])
        if BEYOND_LATIN.search(text):
            text = self.library.normalizer.normalize_str(text)
            return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return self.words.findall(unicodedata.normalize("NFC", text).lower())

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Each text's ids as little-endian unsigned 32-bit integers, and the text decoded from them."""
        split = [self.split(text) for text in texts]
        new = [w for w in dict.fromkeys(w for words in split for w in words) if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = list(dict.fromkeys(w for words in split for w in words))
        plain = [w for w in new if w not in self.special]
        found = dict(zip(plain, self.encode_words(plain))) | {w: [self.special[w]] for w in new if w in self.special}
        for word, ids in found.items():
            self.known[word] = np.array(ids, "<u4").tobytes(), self.decode(ids)
        for words in split:
            pieces = [self.known[w] for w in words]
            yield b"".join([ids for ids, _ in pieces]), " ".join([text for _, text in pieces])

    def decode(self, ids: list[int]) -> str:
        """The tokens' own names with spaces between them: these files define no other decoding."""
        return " ".join([self.names[i] for i in ids])


@lru_cache(maxsize=1)
def word_bpe(definition: str) -> WordBpe:
    """The tokenizer of ``definition``, built once per worker."""
    return WordBpe(definition)


def encode_texts(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every document: its token ids and the text decoded from them.

    ``ids`` holds little-endian unsigned 32-bit integers. Null texts count as
    empty and have no tokens. Other columns of ``documents`` are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("ids binary, decoded string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        bpe = word_bpe(shared.value)
        encoded = [found for start in range(0, len(texts), SLICE_ROWS)
                   for found in bpe.encode([text or "" for text in texts[start:start + SLICE_ROWS]])]
        return pd.DataFrame(encoded, columns=["ids", "decoded"], dtype="object")

    return documents.select("doc_id", encode("text").alias("encoded")).select("doc_id", "encoded.*")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded with the word-end vocabulary and decoded again."""
    return encode_texts(load_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
