"""Encoders, packing and record files against the tokenizers library and exact round trips."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

from claimlens.llm.byte_bpe import byte_encoder, token_ids, tokenizer_file
from claimlens.llm.checksums import crc32c
from claimlens.llm.packing import cutting_patterns, pack
from claimlens.llm.token_records import read_token_records, write_token_records
from claimlens.llm.word_bpe import encode_texts, word_bpe

SCHEMA = "doc_id bigint, text string, part string, file string, ids string"
ODD_TEXTS = [
    None, "", " ", "\n\n  \t", "a", "It's THEY'LL we'Ve", "don''t 12345 1a2b", "ΟΔΟΣ Σ", "été ẛ̣",
    "naïve café ŒUVRE İstanbul", "漢字かな 한국어", "👍🏽 ok 👩‍👩‍👧", "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|>",
    "a" * 5000, "ab" * 3000 + " " + "thequick" * 400, "\x00\x01\x7f", "½ ² ٣ Ⅷ", "</w> <w>", "word" * 3 + " next",
]


def made_up_texts(n=150):
    rng = random.Random(3)
    parts = ["th", "e", "ing", "tion", "ab", "q", "z", "é", "ß", "ñ", "'s", " ", " ", "\n", ".", "!!", "7", "A", "Re"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS + made_up_texts())] + [(7, "again"), (None, "no id"), (None, None)]
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)


def test_word_bpe_equals_library():
    definition = tokenizer_file("word_bpe_49k.json")
    library, texts = Tokenizer.from_str(definition), [t or "" for t in ODD_TEXTS + made_up_texts(2000)]
    for text, (ids, decoded) in zip(texts, word_bpe(definition).encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:80]
        assert decoded == library.decode(expected, skip_special_tokens=False)


def test_word_bpe_merges_only_failing_words():
    bpe = word_bpe(tokenizer_file("word_bpe_49k.json"))
    exact, merged = bpe.merge, []
    bpe.merge = lambda word: merged.append(word) or exact(word)
    words = ["".join(random.Random(i).choices(["th", "in", "er", "qu", "ous", "re"], k=5)) for i in range(300)]
    found = bpe.encode_words(words)
    bpe.merge = exact
    assert found == [exact(w) for w in words]
    assert 0 < len(merged) < len(words)


def test_encode_texts_keeps_every_row(documents):
    rows = encode_texts(documents, tokenizer_file("word_bpe_49k.json")).collect()
    assert len(rows) == documents.count()
    assert sum(r.doc_id is None for r in rows) == 2


def test_byte_encoder_equals_library():
    definition = tokenizer_file("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_str(definition), byte_encoder(definition)
    for text in (t or "" for t in ODD_TEXTS + made_up_texts(1000)):
        assert encoder.encode(text, allowed_special="all") == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("capacity", [16, 1024])
def test_pack_covers_every_token_once(documents, capacity):
    definition = tokenizer_file("byte_bpe_50k.json")
    encoder = byte_encoder(definition)
    pieces = pack(documents, definition, end_id=0, capacity=capacity, unit=4).collect()
    sequences, of_document = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        of_document.setdefault(p.doc_id, []).append(p)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    for row in documents.where("doc_id is not null and doc_id != 7").collect():
        ids = np.array(encoder.encode(row.text or "", allowed_special="all") + [0], "<u4")
        end = 0
        for p in sorted(of_document[row.doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (end, len(ids))
            end += p.length
            assert p.ids_crc32 == zlib.crc32(ids[p.start:end].tobytes())
        assert end == len(ids)
    assert pack(documents.limit(0), definition).collect() == []


def test_cutting_patterns_use_up_the_demand():
    rng = random.Random(5)
    for demand in [{}, {128: 3}, {1: 1}, {s: rng.randint(0, 400) for s in range(1, 129)}, {70: 1000, 58: 1000}]:
        patterns = cutting_patterns(demand, 128)
        used = {}
        for pattern, times in patterns:
            assert sum(s * n for s, n in pattern.items()) <= 128
            for size, copies in pattern.items():
                used[size] = used.get(size, 0) + copies * times
        assert used == {s: n for s, n in demand.items() if n}
    volume = sum(s * n for s, n in {70: 1000, 58: 1000}.items()) / 128
    assert sum(times for _, times in patterns) == volume == 1000


def test_crc32c_of_known_strings():
    def plain(data):
        state = 0xFFFFFFFF
        for byte in data:
            state ^= byte
            for _ in range(8):
                state = (state >> 1) ^ (0x82F63B78 if state & 1 else 0)
        return state ^ 0xFFFFFFFF

    rng = np.random.default_rng(1)
    strings = [b"123456789", b"", b"a", b"abc", b"\0" * 32, b"\xff" * 32, *(rng.bytes(n) for n in (4, 5, 255, 256, 257, 1000))]
    assert crc32c(strings).tolist() == [plain(s) for s in strings]
    assert crc32c(strings[:1])[0] == 0xE3069283


def test_token_records_round_trip(spark, documents, scratch):
    definition = tokenizer_file("byte_bpe_50k.json")
    encoder = byte_encoder(definition)
    index = write_token_records(documents, definition, f"file://{scratch}/records", end_id=2)
    found = read_token_records(index.orderBy("bytes"), f"file://{scratch}/records").collect()
    expected = sorted((str(r.doc_id), encoder.encode(r.text or "", allowed_special="all") + [2])
                      for r in documents.collect())
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    in_file = [r.doc_id for r in sorted(found, key=lambda r: (r.part, r.position)) if r.doc_id is not None]
    assert in_file == sorted(in_file)
    one = read_token_records(index.where("doc_id = 5"), f"file://{scratch}/records").collect()
    assert len(one) == 1 and isinstance(one[0], Row)
    empty = write_token_records(documents.limit(0), definition, f"file://{scratch}/none", end_id=2)
    assert read_token_records(empty, f"file://{scratch}/none").collect() == []


def test_damaged_records_are_refused(spark, scratch):
    from pathlib import Path

    texts = spark.createDataFrame([(1, "some text to damage")], "doc_id bigint, text string")
    index = write_token_records(texts, tokenizer_file("byte_bpe_50k.json"), scratch + "/r", end_id=2)
    (file,) = Path(scratch, "r", "records").glob("*.tfrecord")
    data = bytearray(file.read_bytes())
    data[14] ^= 1  # made-up damage: one flipped bit
    file.write_bytes(data)
    with pytest.raises(Exception, match="damaged records"):
        read_token_records(index, scratch + "/r").collect()


@pytest.mark.parametrize("text", [" " * 2_000_000, "\n" * 2_000_000 + "a"], ids=["spaces", "line breaks"])
def test_long_white_space_has_the_ids_of_the_library(text):
    definition = tokenizer_file("byte_bpe_50k.json")
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert token_ids(definition, text).tolist() == expected


def test_packs_to_a_capacity_that_is_no_multiple_of_the_unit(documents):
    rows = pack(documents, tokenizer_file("byte_bpe_50k.json"), capacity=1020).collect()
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) == 1020
    assert sum(filled.values()) == sum(r.doc_tokens for r in rows if r.start == 0)
