"""Near-duplicate texts and vectors against brute force over all pairs."""

import random

import numpy as np
import pytest

from claimlens.llm.components import connected_components
from claimlens.llm.simhash import near_duplicates, near_pairs, text_fingerprint
from claimlens.llm.vector_duplicates import near_duplicate_vectors


def groups(nodes, links):
    """Smallest reachable node of each node, by plain search."""
    near = {n: {n} for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for n in sorted(nodes):
        if n not in found:
            todo = [n]
            while todo:
                m = todo.pop()
                if m not in found:
                    found[m] = n
                    todo += near[m]
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)]
    table = spark.createDataFrame([*links, (None, 3), (5, 5)], "a bigint, b bigint")
    linked = {n for a, b in links if a != b for n in (a, b)}
    expected = {n: c for n, c in groups(linked, links).items()}
    assert dict(map(tuple, connected_components(table).collect())) == expected
    assert connected_components(table.limit(0)).collect() == []


@pytest.mark.parametrize("max_bits", [1, 2, 3, 4])
def test_near_pairs_finds_all(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(40):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(12)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    table = spark.createDataFrame(list(enumerate(prints)), "id bigint, fingerprint bigint")
    found = {tuple(sorted(pair)) for pair in near_pairs(table, max_bits).collect()}
    expected = {(i, j) for j in range(len(prints)) for i in range(j)
                if ((prints[i] ^ prints[j]) & ((1 << 64) - 1)).bit_count() <= max_bits}
    assert found == expected and expected


def test_fingerprint_is_the_majority_of_hashes(spark):
    text = "One two\tTHREE four  one two three É"
    words = ["one", "two", "three", "four", "one", "two", "three", "É"]
    shingles = [(" ".join(words[i:i + 3]),) for i in range(6)]
    hashes = [r[0] for r in spark.createDataFrame(shingles, "s string").selectExpr("xxhash64(s)").collect()]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert text_fingerprint(text) & ((1 << 64) - 1) == expected
    assert text_fingerprint(None) == text_fingerprint(" \n") == 0
    assert text_fingerprint("a b") != text_fingerprint("b a")


def test_near_duplicates_of_odd_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(4000))
    rows = [(9, long_text), (3, long_text + " end"), (5, None), (4, ""), (6, "one"), (7, "one"), (None, "one"), (7, "one"),
            (8, "another text")]
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                      "doc_id bigint, text string, fingerprint string, component_id int")
    found = near_duplicates(documents).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == {9: 3, 3: 3, 5: 4, 4: 4, 6: 6, 7: 6, None: 6, 8: 8}
    assert near_duplicates(documents.limit(0)).collect() == []


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(500, 16))
    close = base[:60].repeat(5, 0) + rng.normal(scale=0.12, size=(300, 16))
    x = np.concatenate([base, close, base[:30] * 3, np.tile(base[0], (40, 1))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [float("inf")] + [1.0] * 15),
           (5004, [None] + [1.0] * 15), (5005, [1.0, 2.0]), (5006, [1.0, 2.0]), (5007, [])]
    table = spark.createDataFrame([(*r, 1, "y") for r in rows + odd],
                                  "vec_id bigint, embedding array<float>, home int, copies string")
    found = {r.vec_id: r for r in near_duplicate_vectors(table, cell_size=16, block_size=50).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    assert len(found) == len(rows) + len(odd)
    got, expected = sum(found[i].n_links for i in range(len(x))), near.sum()
    assert 0.97 * expected <= got <= expected
    assert all(found[i].n_links <= near[i].sum() for i in range(len(x)))
    right = groups(range(len(x)), np.argwhere(near).tolist())
    assert np.mean([found[i].component_id == right[i] for i in range(len(x))]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert [found[i].n_links for i in range(5000, 5008)] == [0, 0, 0, 0, 0, 1, 1, 0]
    assert found[5006].component_id == 5005
    assert near_duplicate_vectors(table.limit(0)).collect() == []
    assert near_duplicate_vectors(table.where("vec_id = 5001")).collect()[0].kept


def test_vectors_of_several_lengths(spark):
    rng = np.random.default_rng(6)
    long = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 16)))]
    base = rng.normal(size=(40, 8))
    short = [(100 + i, v.tolist()) for i, v in enumerate(np.concatenate([base, base * 2]))]
    few = [(200, [1.0, 2.0]), (201, [2.0, 4.0]), (202, [3.0]), (203, [5.0]), (204, [-1.0])]
    table = spark.createDataFrame(long + short + few, "vec_id bigint, embedding array<float>")
    found = {r.vec_id: r for r in near_duplicate_vectors(table, cell_size=16).collect()}
    assert all(found[140 + i].component_id == found[100 + i].component_id for i in range(40))
    assert [found[i].component_id for i in range(200, 205)] == [200, 200, 202, 202, 204]
