"""The Jaccard join against all pairs compared with Python sets."""

from __future__ import annotations

import random

import pytest

from railmine.llm import jaccard


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                lo, hi = sorted((find(a), find(b)))
                root[hi] = lo
    return {(i, len(sets[i]), find(i)) for i in sets}


def made_up_documents(n_bases=12, copies=14):
    """Random words: bases, copies with more and more words changed, a line that many share, odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=5))
    line = " ".join(word() for _ in range(12))
    texts = [None, "", " \n\t ", "One two", "one TWO", "one two three", "a b c d e f", "É é", "x " * 3000, "x " * 2000]
    for _ in range(n_bases):
        base = [word() for _ in range(rng.choice([6, 40, 150]))]
        for k in range(copies):
            words = list(base)
            for _ in range(k // 3):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words) + rng.choice(["", "\n", "\n" + line]))
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block_tokens", [1 << 19, 300])
def test_components_equal_brute_force(spark, monkeypatch, block_tokens):
    monkeypatch.setattr(jaccard, "BLOCK_TOKENS", block_tokens)
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, n string, id int").repartition(5)
    got = jaccard.linked_components(docs).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == brute_force(rows)


def test_no_documents(spark):
    assert jaccard.linked_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_rows_and_missing_ids(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(4, text), (4, text), (9, text), (None, text), (None, None)], "doc_id long, text string")
    got = sorted(jaccard.linked_components(docs).collect(), key=str)
    assert sorted(map(tuple, got), key=str) == sorted([(4, 3, 4), (4, 3, 4), (9, 3, 4), (None, 3, 4), (None, 0, None)], key=str)
