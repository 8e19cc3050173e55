"""Spellings, phrases and mixing against plain Python over small made-up tables."""

import random
import re
from collections import Counter, defaultdict

import pytest

from claimlens.llm.mixing import mix_sources, mixed_texts
from claimlens.llm.phrases import collocations
from claimlens.llm.running_totals import running_totals
from claimlens.llm.spellings import document_words, spelling_variants
from pyspark.sql import functions as F

#: Columns with the names that the operators use themselves.
CLASHING = "doc_id bigint, text string, lang string, source string, size string, word string, n string, phrase string"


def made_up_documents(n: int = 400) -> list[tuple]:
    """Invented texts of few words, with odd rows: nulls, repeats, no words, control characters, a hot source."""
    rng = random.Random(5)
    words = ["the", "THE", "of", "insurance", "claim", "é", "Été", "a\x00b", "\x01", "x" * 40, "new", "york", "city", "ÉTÉ"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ". ", "\n"]) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "fr", None, "und"]), rng.choice(["big", "big", "big", "a", "", None, "é", "z"]))
            for i in range(n)]
    rows += [(None, None, None, None), (7, "the new york city", "en", "big"), (n, "new york " * 3000, "fr", "a"), (n + 1, " \n", "xx", "none")]
    return [(*row, "s", "w", "n", "p") for row in rows + rows[:30]]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), CLASHING).repartition(5).cache()


def plain_collocations(rows, min_count, top):
    total, counts = Counter(), defaultdict(Counter)
    for row in rows:
        lang = row.lang if row.lang is not None else "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(zip(*(words[i:] for i in range(k))))
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if 100 * a >= 80 * f[p[i:i + k]]}
        ranked = sorted((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]) for p, a in phrases.items() if p not in inner
                        for score, k in [min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))])
        found += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(ranked[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("budget", [40, 2000, 1 << 20])
def test_phrases_equal_plain_counts_for_any_memory(documents, budget):
    found = collocations(documents, min_count=5, top=50, budget=budget)
    assert sorted(map(tuple, found.collect())) == plain_collocations(documents.collect(), 5, 50)


def test_phrases_of_no_texts(spark, documents):
    assert collocations(documents.limit(0)).collect() == []
    assert collocations(documents.where("text is null")).collect() == []


def plain_spellings(words, min_length, times):
    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= min_length and c >= 2}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    around = {w: [v for v in n if near(w, v)] for w in n}
    form = {w: min(found, key=lambda v: (-n[v], v)) for w, found in around.items() if found}
    form = {w: v for w, v in form.items() if n[v] >= times * n[w]}
    rows = []
    for word, count in n.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, count, len(around[word]), n.get(form.get(word))))
    return sorted(rows)


def test_spellings_equal_plain_comparison(spark):
    rng, words = random.Random(1), []
    for base in ["aaaaaaa", "abababab", "claimant", "insured", "été-été", "collision", "漢字漢字漢字", "x" * 300]:
        words += [base] * 200
        for _ in range(60):
            word = list(base)
            for _ in range(rng.randint(1, 2)):
                at = rng.randrange(len(word))
                word[at:at + rng.randint(0, 1)] = rng.choice([[], ["a"], ["b"], ["é"]])
            words += ["".join(word)] * rng.choice([1, 2, 3, 19, 21])
    df = spark.createDataFrame([(w, 1, "x") for w in [*words, None, None, "", "short"]], "word string, n int, root string")
    for min_length, times in ((7, 10), (4, 2)):
        assert sorted(map(tuple, spelling_variants(df, min_length, times=times).collect())) == plain_spellings(words, min_length, times)
    assert spelling_variants(df.limit(0)).collect() == []


def test_words_of_documents(documents):
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for r in documents.collect()
                       for w in re.findall("[A-Za-zÀ-ÿ]{3,}", r.text or ""))
    assert Counter(r.word for r in document_words(documents, 3).collect()) == expected


def plain_targets(sizes, weights, share, passes):
    names = sorted(s for s in sizes if s is not None) + [s for s in sizes if s is None]
    weight, full = {s: weights[i % len(weights)] for i, s in enumerate(names)}, set()
    while True:
        left = share * sum(sizes.values()) - passes * sum(sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        found = {s: passes * sizes[s] if s in full else left * weight[s] / rest for s in names}
        above = {s for s in names if s not in full and found[s] > passes * sizes[s]}
        if not above:
            return found
        full |= above


@pytest.mark.parametrize("share", [0.3, 1.5, 2.0])
def test_mix_takes_each_source_to_its_target(documents, share):
    rows = mix_sources(documents, share=share).collect()
    assert len(rows) == documents.count()
    sizes, taken = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row["size"]
    for source, target in plain_targets(sizes, (5, 2, 1), share, 2).items():
        assert {round(r.target, 6) for r in rows if r.source == source} == {round(target, 6)}
        assert abs(taken[source] - target) <= 0.5
    again = mix_sources(documents.repartition(3), share=share)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_mixed_texts_have_the_words_taken(documents):
    taken, found = Counter(), Counter()
    for row in mix_sources(documents).collect():
        taken[row.source] += row.taken
    for row in mixed_texts(documents).collect():
        found[row.source] += len(re.findall(r"[^ \t-\r]+", row.text))
    assert found == +taken
    assert mix_sources(documents.limit(0)).collect() == []


def test_running_totals_over_many_ranges(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("at"), (F.col("id") % 7).alias("v")).repartition(4)
    for row in running_totals(df, [F.col("at")], ["g"], total="v", rank="at").collect():
        assert row.total_before == sum(i % 7 for i in range(row.g, row["at"], 3))
        assert row.rank_before == sum(range(row.g, row["at"], 3))
