"""Classifiers, licences, sketches and archives on small rows built here; insults are made up."""

import base64
import hashlib
import random
import textwrap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimlens.llm import licences
from claimlens.llm.archives import convert_arc, read_arc, read_warc
from claimlens.llm.licence_texts import KNOWN_TEXTS
from claimlens.llm.licences import known_licences, scan_licences
from claimlens.llm.quality import fit_quality_model, quality_score
from claimlens.llm.sketches import add_sketch, containment, sketch_text
from claimlens.llm.toxicity import fit_toxicity_model, toxicity_score


def prose(rng, words=60):
    parts = ["lan", "or", "ti", "ve", "sol", "am", "quen", "de", "ru", "mi"]
    text = [rng.choice(parts) + rng.choice(parts) for _ in range(words)]
    return " ".join(w + (". " if i % 9 == 8 else "") for i, w in enumerate(text))


@pytest.fixture(scope="module")
def labelled(spark):
    """Half of the texts are shouted junk; every fifth text insults in one sentence."""
    rng = random.Random(2)
    rows = []
    for i in range(600):
        text, toxic = prose(rng), int(i % 5 == 0)
        if toxic:
            text += f" Lanor {rng.choice(['snorfel', 'grumbag', 'snorfeling'])} dede. " + prose(rng, 20)
        if i % 2:
            text = " ".join(w.upper() + "!!#" for w in text.split())
        rows.append((i, text, 1 - i % 2, toxic, "extra"))
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int, score string")


def odd_documents(spark):
    return spark.createDataFrame([(1, None), (2, ""), (None, "ok"), (2, "word " * 200_000)], "doc_id bigint, text string")


def test_quality_separates_held_out_texts(spark, labelled):
    model = fit_quality_model(labelled, labelled.where("doc_id < 400"))
    found = labelled.where("doc_id >= 400").select("quality", quality_score(model)("text").alias("s")).collect()
    assert sum((r.s >= 0.5) == r.quality for r in found) > 0.97 * len(found)
    scores = [r[0] for r in odd_documents(spark).select(quality_score(model)("text")).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    one_kind = fit_quality_model(labelled, labelled.where("quality = 1"))
    assert one_kind.base == 1 and fit_quality_model(labelled, labelled.limit(0)).base == 0.5
    assert odd_documents(spark).select(quality_score(one_kind)("text")).first()[0] == 1


def test_toxicity_finds_documents_and_sentences(spark, labelled):
    model = fit_toxicity_model(labelled, labelled.where("doc_id < 400"))
    found = labelled.where("doc_id >= 400").select("text", "toxic", toxicity_score(model)("text").alias("t")).collect()
    assert sum((r.t.score >= 0.5) == r.toxic for r in found) > 0.97 * len(found)
    for r in found:
        located = [r.text[s.start:s.start + s.length].lower() for s in r.t.sentences]
        assert bool(located) == bool(r.toxic)
        assert all("snorfel" in s or "grumbag" in s for s in located)
    assert [r[0].score for r in odd_documents(spark).select(toxicity_score(model)("text")).collect()] == [0] * 4
    unlearned = fit_toxicity_model(labelled, labelled.where("toxic = 0"))
    assert not unlearned.weights and labelled.select(toxicity_score(unlearned)("text")["score"]).first()[0] == 0


def test_licences_in_other_spelling(spark):
    mit, zlib = KNOWN_TEXTS[1][1], dict(KNOWN_TEXTS[::-1])["Zlib"]
    rows = [
        (1, "Copyright (c) 2020 Someone\n\n" + mit.upper().replace("\n", "  \n")),
        (2, mit.replace("sublicense", "sub-licence").replace(",", " ;")),
        (3, zlib.replace("acknowledgment", "acknowledgement")),
        (4, mit + " But not on Sundays."),
        (5, "Some text.\nreleased under the MIT licence\nMore.\n  Licensed under CC BY-NC 4.0\n"),
        (6, None), (7, ""), (None, "All rights reserved."), (5, "text"),
    ]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, licence_id string")
    found = [(r.licence_id, r.notices) for r in scan_licences(documents, known_licences(spark)).collect()]
    assert [f[0] for f in found] == ["MIT", "MIT", "Zlib"] + [None] * 6
    assert found[4][1] == ["CC-BY-NC-4.0", "MIT"] and not any(f[1] for f in found[5:])
    nothing = scan_licences(documents, known_licences(spark).limit(0)).collect()
    assert len(nothing) == len(rows) and not any(r.licence_id or r.notices for r in nothing)


def test_whole_licence_texts(spark):
    """Each published text, also with lines broken elsewhere, names its licence."""
    folder = Path(licences.__file__).with_name("licence_files")
    texts = {f.stem: f.read_text() for f in folder.iterdir()}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause",
            "CC0-1.0"} <= texts.keys()
    rows = [(name.split("_")[0], text) for name, text in texts.items()]
    rows += [(name, "\n\n".join(textwrap.fill(p, 100) for p in texts[name].split("\n\n")))
             for name in ("Apache-2.0", "MPL-1.1", "MPL-2.0")]
    rows += [("Apache-2.0", texts["Apache-2.0"].split("APPENDIX")[0]), (None, texts["GPL-3.0"][:20_000]),
             ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Someone\n\n" + texts["BSD-3-Clause"]),
             ("MIT", "(c) Someone\n\n" + KNOWN_TEXTS[0][1])]
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id bigint, text string")
    found = {r.doc_id: r.licence_id for r in scan_licences(documents, known_licences(spark)).collect()}
    assert [(rows[i][0], found[i]) for i in found if found[i] != rows[i][0]] == []


def test_sketches_estimate_containment(spark):
    words = [f"w{i}" for i in range(8000)]
    rows = [(1, " ".join(words)), (2, "  ".join(words[:2000])), (3, " ".join(words[:4000] + words[:4000][::-1])),
            (4, None), (5, ""), (6, "w1 w2"), (7, "w1  w2\n")]
    table = add_sketch(spark.createDataFrame(rows, "doc_id int, text string"), "text", "sketch")
    pairs = table.alias("a").join(table.alias("b"), F.expr("a.doc_id < b.doc_id")).select(
        "a.doc_id", F.col("b.doc_id").alias("other"), containment("a.sketch", "b.sketch").alias("c"))
    found = {(r.doc_id, r.other): r.c for r in pairs.collect()}
    assert found[1, 2] == 1 and found[4, 5] == found[6, 7] == 1 and found[1, 6] == 0
    assert 0.4 < found[1, 3] < 0.6
    texts = {r.doc_id: r.t for r in table.select("doc_id", sketch_text("sketch").alias("t")).collect()}
    assert texts[4] == texts[5] and texts[6] == texts[7] and len(texts[1]) == 16 * table.where(
        "doc_id = 1").select(F.size("sketch")).first()[0]


def test_sketches_of_short_texts(spark):
    """Texts of 30 words whose last quarter differs still show what they share."""
    rng = random.Random(5)
    words = [[f"w{rng.randrange(10 ** 6)}" for _ in range(38)] for _ in range(300)]
    pairs = spark.createDataFrame([(" ".join(w[:30]), " ".join(w[:22] + w[30:])) for w in words], "a string, b string")
    found = [r[0] for r in add_sketch(add_sketch(pairs, "a", "x"), "b", "y").select(containment("x", "y")).collect()]
    assert min(found) > 0 and sum(abs(c - 18 / 26) for c in found) / len(found) < 0.12


def arc(version, records):
    """An ARC file made up for the test."""
    fields = ["URL IP-address Archive-date Content-type Archive-length",
              "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"]
    about = f"{version} 0 Test\n{fields[version - 1]}\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 20010101000000 text/plain %d\n" % len(about) + about + b"\n"
    for url, date, kind, content in records:
        middle = b" 200 - - 0 t.arc" if version == 2 else b""
        out += f"{url} 192.0.2.7 {date} {kind}".encode() + middle + b" %d\n" % len(content) + content + b"\n"
    return out


def test_archives_round_trip(spark, scratch):
    import gzip

    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    tricky = b"\n\nhttp://x/ 1.2.3.4 20010101000000 text/html 5\nWARC/1.0\r\n\r\n\r\n\xff\x00"
    files = {
        "one.arc.gz": arc(1, [("http://a/", "20010101000001", "text/html", http + tricky),
                              ("http://b/", "20010101000003", "text/html", http),
                              ("http://c/", "20010101000002", "text/html", http + b"same")]),
        "two.arc.gz": arc(2, [("http://d/", "20010101000000", "text/html; charset=x", http + b"same"),
                              ("dns:a", "20010101000000", "text/dns", b"1.2.3.4"),
                              ("http://e/", "20010101000009", "text/html", http)]),
        "none.arc.gz": arc(1, []),
    }
    Path(scratch, "arc").mkdir()
    for name, content in files.items():
        Path(scratch, "arc", name).write_bytes(gzip.compress(content))
    assert read_arc(spark, scratch + "/arc").count() == 6
    convert_arc(spark, scratch + "/arc", scratch + "/warc")
    found = {r.target_uri: r for r in read_warc(spark, scratch + "/warc").collect()}
    assert bytes(found["http://a/"].payload) == tricky and found["http://a/"].payload_bytes == len(tricky)
    assert found["http://a/"].payload_digest == base64.b32encode(hashlib.sha1(tricky).digest()).decode()
    assert {u: (r.record_type, r.refers_to_uri) for u, r in found.items()} == {
        "http://a/": ("response", None), "http://b/": ("response", None), "http://c/": ("revisit", "http://d/"),
        "http://d/": ("response", None), "http://e/": ("revisit", "http://b/"), "dns:a": ("resource", None)}
    assert found["http://c/"].refers_to == found["http://d/"].record_id and found["http://c/"].payload_bytes == 4
    assert found["http://c/"].date == "2001-01-01T00:00:02Z" and bytes(found["http://c/"].payload) == b""
