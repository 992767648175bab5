"""Removal of repeated passages against a table of all strings, on made-up texts."""

from __future__ import annotations

import random

import pytest

from railmine.llm import repeats


def expected(texts):
    """The removed runs and the kept bytes of each text, in order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            string = data[i : i + 100]
            if string in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(string)
        edges = [i for i in range(len(data) + 1) if (i < len(data) and gone[i]) != (i > 0 and gone[i - 1])]
        results.append((len(data), edges, bytes(b for b, g in zip(data, gone) if not g)))
    return results


def made_up_texts():
    rng = random.Random(8)
    words = ["lo", "rem", "ip", "é", "dol", "x", "sit", "中", "am"]
    prose = lambda n: " ".join("".join(rng.choices(words, k=rng.randrange(1, 4))) for _ in range(n))
    common, shared = prose(60), [prose(rng.randrange(10, 60)) for _ in range(6)]
    texts = [None, "", "short", "a" * 99, "a" * 100, "b" * 3000, "ab" * 500, "ab" * 200, common]
    for _ in range(60):
        parts = [prose(rng.randrange(40)), rng.choice(shared), prose(rng.randrange(5)), common[rng.randrange(40) :], rng.choice(shared)]
        rng.shuffle(parts)
        texts.append(rng.choice(["", " "]).join(parts))
    for text in texts[20:40]:
        at = rng.randrange(len(text))
        texts.append(text[:at] + rng.choice("xyz") + text[at + 1 :])
    return [*texts, *texts[-5:]]


@pytest.mark.parametrize("sizes", [{}, {"_CHUNK": 300, "MOST_SUFFIXES": 3, "BROADCAST_RUNS": 0}])
@pytest.mark.parametrize("batch", ["10000", "9"])
def test_removed_runs_equal_table_of_strings(spark, monkeypatch, sizes, batch):
    for name, value in sizes.items():
        monkeypatch.setattr(repeats, name, value)
    texts = made_up_texts()
    table = spark.createDataFrame([(3 * i - 50, t, "n") for i, t in enumerate(texts)], "doc_id int, text string, runs string").repartition(4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = {r["doc_id"]: (r["n_bytes"], r["runs"], bytes(r["kept"])) for r in repeats.remove_repeats(table).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(texts)
    for i, want in enumerate(expected(texts)):
        assert got[3 * i - 50] == want, i


def test_rows_without_an_id_of_their_own_are_texts_of_their_own(spark):
    texts = made_up_texts()[9:15]
    rows = [("b", texts[0]), (None, texts[0]), (None, None), ("a", texts[1]), ("a", texts[0]), ("a", texts[1])]
    order = sorted(rows, key=lambda r: (r[0] or "", r[1] or ""))
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    want = [(key, *result) for (key, _), result in zip(order, expected([t for _, t in order]))]
    assert sorted(((r[0], r[1], r[2], bytes(r[3])) for r in got), key=str) == sorted(want, key=str)


def test_shared_prefixes_equal_those_of_all_pairs():
    rng = random.Random(5)
    strings = ["".join(rng.choices("ab", k=rng.randrange(12))).encode() for _ in range(300)]
    common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    assert repeats.shared_with_earlier(strings) == [max((common(s, t) for t in strings[:i]), default=0) for i, s in enumerate(strings)]


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
