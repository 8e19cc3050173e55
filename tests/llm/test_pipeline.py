"""The corpus pipeline on small tables made up here, with odd rows and columns of clashing names."""

import random
from collections import Counter

import pytest

import corpus_pipeline

PARTS = ["lan", "or", "ti", "ve", "sol", "am", "quen", "de", "ru", "mi", "ka", "bel"]
CLASHING = "ids string, score string, size string, block string, fingerprint string, component_id string"


def prose(rng, words=70):
    return " ".join(rng.choice(PARTS) + rng.choice(PARTS) + ("." if i % 9 == 8 else "") for i in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Ids by kind: under 400 clean, from 1000 junk, from 2000 toxic, from 3000 copies; odd rows beside them."""
    rng = random.Random(8)
    clean = [(i, prose(rng)) for i in range(400)]
    junk = [(1000 + i, " ".join(w.upper() + "!!#" for w in prose(rng).split())) for i in range(300)]
    toxic = [(2000 + i, f"{prose(rng, 30)} Lanor {rng.choice(['snorfel', 'grumbag'])} dede. {prose(rng, 30)}")
             for i in range(300)]
    copies = [(3000 + i, clean[i % 5][1].replace(" ", "  " if i % 2 else " ")) for i in range(200)]
    odd = [(4000, None), (4001, ""), (None, prose(rng)), (None, None), (4002, " ".join([prose(rng)] * 300))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(*row, *"xxxxxx") for row in clean + junk + toxic + copies + odd]
    spark.createDataFrame(rows, f"doc_id bigint, text string, {CLASHING}").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 1000 or i >= 2000), int(2000 <= i < 3000)) for i, _ in clean + junk + toxic]
    spark.createDataFrame([*labels, (None, 1, 0), (4000, None, None)],
                          "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def kept(spark, tables, stage):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    found = dict(corpus_pipeline.STAGES)[stage](spark, documents, tables)
    assert found.schema == documents.schema
    return Counter(r.doc_id for r in found.select("doc_id").collect())


def share(ids, first, count):
    return sum(first <= i < first + count for i in ids if i is not None) / count


def test_quality_drops_junk_only(spark, tables):
    ids = kept(spark, tables, "quality")
    assert share(ids, 0, 400) > 0.98 and share(ids, 1000, 300) < 0.02


def test_toxicity_drops_insults_only(spark, tables):
    ids = kept(spark, tables, "toxicity")
    assert share(ids, 0, 400) == 1 and share(ids, 1000, 300) == 1 and share(ids, 2000, 300) < 0.02
    assert ids[None] == 2 and ids[4000] == ids[4001] == 1


def test_one_of_each_group_of_copies_stays(spark, tables):
    ids = kept(spark, tables, "near_duplicates")
    assert share(ids, 0, 400) == 1 and share(ids, 3000, 200) == 0
    assert ids[4000] == 1 and ids[4001] == 0 and ids[None] == 2


def test_repeated_ids(spark):
    rng = random.Random(3)
    a, b, c = prose(rng), prose(rng), prose(rng)
    rows = [(1, a), (1, a), (2, a), (2, b), (3, c), (3, c), (3, b), (None, a)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert Counter(map(tuple, found.collect())) == Counter([(1, a), (2, b), (3, c), (None, a)])


def test_all_stages_together(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    ids = {p.doc_id for p in pieces}
    assert share(ids, 0, 400) > 0.98 and not any(share(ids, first, 200) > 0.02 for first in (1000, 2000, 3000))
    assert max(Counter((p.sequence_id, p.offset) for p in pieces).values()) == 1


def test_empty_tables(spark, tables, scratch):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
