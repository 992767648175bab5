"""Word use by source against plain Python, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from railmine.llm import divergence


def expected(docs):
    """The rows of source_divergence for (lang, source, text) rows."""
    counts, langs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        langs[lang or ""].update(set(terms))
    rows = set()
    for lang, seen in langs.items():
        kept = sorted(t for t, n in seen.items() if n >= 10)
        groups = {s: {t: c[t] for t in kept} for (l, s), c in counts.items() if l == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}
        share = lambda g: {t: 1 + 10**9 * (g[t] + 2) // (sum(g.values()) + 2 * len(kept)) for t in kept}
        p, q = {s: share(g) for s, g in groups.items()}, share(whole)
        value = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            pairs = {o: sum(value(p[s][t], p[o][t]) for t in kept) for o in groups if o != s}
            terms = {t: value(p[s][t], q[t]) for t in kept if groups[s][t] and p[s][t] > q[t]}
            for part, found in (("pair", pairs), ("term", terms)):
                order = sorted(found, key=lambda t: (-found[t], t.encode()))
                rows |= {(lang, s, part, t, found[t], k) for k, t in enumerate(order, 1) if part == "pair" or k <= 10}
    return rows


def made_up_documents():
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("un", "É", "Xo", "ß", "中") for b in ("a", "É", "ta", "le", "i", "or", "😀")] + ["7", "a1b", "it's"]
    docs = []
    for i in range(400):
        lang, source = rng.choice(["en", "en", "fr", None, ""]), rng.choice(["web", "web", "books", "é", None])
        bias = words[len(str(source)) :: 7] if i % 2 else words
        docs.append((lang, source, " ".join(rng.choices(words + bias, k=rng.randrange(30)))))
    docs += [("de", "web", "selten"), ("de", "books", None), ("en", "none", ""), ("en", "long", "Una É " * 300_000), *docs[:20]]
    return docs


@pytest.mark.parametrize("sizes", [{}, {"SHARD_TERMS": 5, "BUNDLE_TERMS": 20, "_MOST_COUNTED": 4, "_CHUNK": 50}])
def test_divergence_equals_plain_python(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(divergence, name, value)
    docs = made_up_documents()
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, source string, text string, n int, term string").repartition(3)
    got = divergence.source_divergence(table).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(docs)


def test_hashes_equal_those_of_spark(spark):
    terms = ["", "a", "été", "word" * 20, "中文"]
    found = spark.createDataFrame([(t,) for t in terms], "t string").select(F.xxhash64("t")).collect()
    assert [r[0] % 2**64 for r in found] == divergence.hash_terms(t.encode() for t in terms).tolist()


def test_perfect_hash_fills_every_slot_and_knows_its_terms(monkeypatch):
    terms = [str(i).encode() for i in range(5000)]
    built = divergence.PerfectHash.build(terms)
    assert sorted(built.slots(terms, divergence.hash_terms(terms))) == list(range(5000))
    others = [b"x" + t for t in terms]
    assert set(built.slots(others, divergence.hash_terms(others))) == {-1}
    monkeypatch.setattr(divergence, "hash_terms", lambda found: divergence.np.array([len(t) for t in found], divergence.np.uint64))
    built = divergence.PerfectHash.build(terms[:30])
    assert sorted(built.slots(terms[:30], divergence.hash_terms(terms[:30]))) == list(range(30))


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
