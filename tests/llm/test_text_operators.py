"""Operators over single documents against plain Python, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from railmine.llm import licences, packing, passages, quality, queries, revisits, samples, token_counts, toxicity

DOCS = "doc_id long, text string, n_words string, score string"


def made_up_texts(seed=4, n=120):
    rng = random.Random(seed)
    words = ["a", "b", "É", "c1", "D", "é", "aa", "x", "😀", "."]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(n)]
    return [None, "", "  \n", "a", "b " * 30_000, "x" * 30_000, *texts, *texts[:5]]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "n", "s") for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.mark.parametrize("part_bytes", [4 << 20, 40])
def test_passages_equal_search_of_every_position(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(passages, "PART_BYTES", part_bytes)
    texts, items = made_up_texts(), [(i, t) for i, t in enumerate(made_up_texts(9, 12)) if i not in (4, 5)]
    items += [(50, "c1 é"), (51, "A b É"), (50, "aa aa aa"), (None, "x c1 x")]
    words = lambda t: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    want = {}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        joined = " " + " ".join(own) + " "
        for item, t in items:
            w = words(t)
            for k in range(max(len(w) - 9, 1) if w else 0):
                window = w[k : k + 10]
                if " " + " ".join(window) + " " in joined:
                    found |= {str(item)} - {"None"}
                    for at in range(len(own) - len(window) + 1):
                        if own[at : at + len(window)] == window:
                            hit.update(range(at, at + len(window)))
        want[i] = (len(own), len(hit), sorted(found))
    docs, table = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in passages.find_passages(docs, table).collect()} == want
    clean = passages.without_passages(docs, table)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {i for i, w in want.items() if not w[1]}


def test_token_counts_equal_a_unigram_tokenizer(spark):
    path = queries.tokenizer_file("piece_bpe_32k.model")
    pieces = token_counts.load_pieces(path)
    words = ["the", "there", "thereby", "internationalisation", "Zug", "zzzz", "naïve", "a" * 50]
    model = Tokenizer(Unigram([("<unk>", -100.0), *pieces.items()], 0, False))
    assert token_counts.UnigramCounter(pieces).count(words) == {w: len(model.encode("▁" + w).ids) for w in words}
    got = {r["doc_id"]: tuple(r)[1:] for r in token_counts.count_tokens(documents(spark, [None, "", "the the\n there", "\U0001f9ff"]), path).collect()}
    assert got == {0: (0, 0), 1: (0, 0), 2: (3, 3), 3: (1, 5)}


def test_packing_gives_back_every_document(spark):
    texts = [*made_up_texts(), "It's <|endoftext|> 12 ...  \n\n x", None]
    pieces = packing.token_pieces(documents(spark, texts), queries.tokenizer_file("byte_bpe_50k.tiktoken"), 64)
    rows = packing.pack(pieces, 64).collect()
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    of_doc, of_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        of_doc.setdefault(r["doc_id"], []).append(r)
        of_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = of_doc.pop(i)
        assert [r["start"] for r in own] == [sum(x["length"] for x in own[:k]) for k in range(len(own))]
        assert all(r["length"] == 64 for r in own[1:]) and sum(r["length"] for r in own) == len(ids)
        for r in own:
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes())
    assert not of_doc
    for places in of_sequence.values():
        places.sort()
        assert [p[0] for p in places] == [sum(x[1] for x in places[:k]) for k in range(len(places))] and sum(places[-1]) <= 64
    total = sum(r["length"] for r in rows)
    assert len(of_sequence) <= total / 64 * 1.05 + 1
    assert packing.pack(pieces.limit(0), 64).collect() == []


def test_evolution_saves_sequences_that_best_fit_needs(spark):
    rng, lengths = random.Random(1), []
    for _ in range(400):  # three pieces that fill a sequence together
        a = rng.randint(409, 1024)
        b = rng.randint(256, (2048 - a) * 3 // 4)
        lengths += [a, b, 2048 - a - b]
    rooms = []
    for n in sorted(lengths, reverse=True):
        room = min((r for r in rooms if r >= n), default=None)
        if room is not None:
            rooms.remove(room)
        rooms.append((2048 if room is None else room) - n)
    pieces = spark.createDataFrame([(i, 0, 0, n, 1) for i, n in enumerate(lengths)], packing.PIECES)
    assert 400 <= packing.pack(pieces).select("sequence_id").distinct().count() < len(rooms) - 1


def test_repeated_pieces_are_packed_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 50)
    pieces = spark.createDataFrame([(7, 0, 0, 30, 1)] * 400 + [(8, 0, 0, 64, 1)], packing.PIECES).repartition(3)
    sequences = packing.pack(pieces, 64).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.count("*").alias("rows")).collect()
    assert sum(r["rows"] for r in sequences) == 401 and max(r["n"] for r in sequences) == 64
    assert len({r["sequence_id"] >> 32 for r in sequences if r["sequence_id"] >= 0}) > 4


def test_ids_of_very_long_white_space():
    encoding = packing.load_encoding(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    for text in ("\n" * 1_000_000, "a" + " \t" * 500_000 + " b" + " " * 4097 + "c<|endoftext|>" + " " * 5000 + "<|endoftext|>", " " * 4096 + "\x1c"):
        assert packing.encode(encoding, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_revisits_against_a_search_through_all_records(spark):
    rng, at = random.Random(1), lambda h: datetime(2024, 1, 1 + h // 24, h % 24, 30)
    rows = []
    for i in range(400):
        kind = rng.choice(["response", "revisit", "revisit"])
        headers = rng.choice([{"etag": rng.choice("ab"), "date": str(i), "content-length": "0"}, {"last-modified": rng.choice("xy")}, None])
        rows.append((i, rng.choice(["http://A.org:80/p?b=1&a=2", "https://a.org/p?a=2&b=1#top", "a.org", None]), rng.choice([at(rng.randrange(40)), None]), kind, rng.choice([200, 200, 404]), headers))
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>")
    got = {r["record_id"]: (r["response_id"], r["outcome"], r["headers"]) for r in revisits.resolve_revisits(table).collect()}
    same = lambda u: None if u is None else "p" if "/p" in u else "/"
    assert set(got) == {r[0] for r in rows if r[3] == "revisit"}
    for i, url, time, _, _, headers in (r for r in rows if r[3] == "revisit"):
        known = [r for r in rows if r[3] == "response" and r[4] == 200 and url and time and same(r[1]) == same(url) and r[2] and r[2] <= time]
        own = headers or {}
        if not known:
            assert got[i] == (None, "no response", own)
            continue
        best = max(known, key=lambda r: (r[2], r[0]))
        stored = best[5] or {}
        if any(k in own and k in stored and own[k] != stored[k] for k in ("etag", "last-modified")):
            assert got[i] == (None, "changed", own)
        else:
            assert got[i] == (best[0], "resolved", stored | {k: v for k, v in own.items() if k in revisits.RENEWED})


def test_licence_rules(spark):
    bsd = [licences.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    texts = [None, "", "no licence here", "Some words.\nReleased under the MIT License.\nMore.", " ".join(bsd), "\n".join(bsd[:3]),
             "LICENSED UNDER CC BY-NC 4.0\nLicensed under the Apache License, Version 2.0.", bsd[1]]
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(documents(spark, texts)).collect()}
    assert [got[i] for i in range(8)] == [[], [], [], ["MIT"], ["BSD-3-Clause"], ["BSD-2-Clause"], ["Apache-2.0", "CC-BY-NC-4.0"], []]


def test_every_licence_is_found_however_it_is_wrapped(spark):
    """Each notice in one line, in lines of several widths, and as a comment in code, between other sentences."""
    sentences = licences.SENTENCES
    notices = [([name], text) for name, texts in sentences.items() for text in texts]
    notices += [(sequence, "\n".join(sentences[name][0] for name in sequence)) for _, sequence in licences.RULES]
    gpl = """Frob is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""
    texts, want = [f"A program.\n\n{gpl}\n\nFrob is distributed in the hope that it will be useful."], [["gpl-redistribute"]]
    for names, notice in notices:
        for width in (10_000, 78, 72, 60, 33):
            for start in ("", " * "):
                lines = [line for part in notice.split("\n") for line in textwrap.wrap(part, width)]
                texts.append("\n".join(start + line for line in ["A program.", *lines, "More about it."]))
                want.append(names)
    got = {r["doc_id"]: r for r in licences.find_licences(documents(spark, texts)).collect()}
    assert [got[i]["sentences"] for i in range(len(texts))] == want
    assert got[0]["licences"] == ["GPL-3.0-or-later"]
    named = {tuple(sequence): name for name, sequence in licences.RULES}
    assert all(got[i]["licences"] == [named[tuple(names)]] for i, names in enumerate(want) if tuple(names) in named)


def test_licence_notices_of_other_projects(spark):
    """Notices as invented projects would write them, with names of their own, and texts that are nearly all white space."""
    bsd = """Copyright (c) 2020, Example Inc.
        Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:
          1. Redistributions of source code must retain the above copyright
             notice, this list of conditions and the following disclaimer.
          2. Redistributions in binary form must reproduce the above copyright
             notice, this list of conditions and the following disclaimer in the
             documentation and/or other materials provided with the distribution.
          3. Neither the name of Example Inc. nor the names of its contributors
             may be used to endorse or promote products derived from this software
             without specific prior written permission."""
    lesser = """This library is free software; you can redistribute it and/or
        modify it under the terms of the GNU Lesser General Public
        License as published by the Free Software Foundation; either
        version 2.1 of the License, or (at your option) any later version.
        This library is distributed in the hope that it will be useful."""
    texts = [bsd, lesser, "// SPDX-License-Identifier: MPL-2.0\n// Code", "copyright notice" + "\n" * 1_000_000 + "word" + " " * 1_000_000 + "x",
             "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", bsd, "neither the name of " * 20_000]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(docs).collect()}
    assert [got[i] for i in range(7)] == [["BSD-3-Clause"], ["LGPL-2.1-or-later"], ["MPL-2.0"], [], ["CC-BY-SA-4.0"], ["BSD-3-Clause"], []]
    own = licences.find_licences(docs, {"code": ["Code"]}, [("House", ["code"])], "code").where("size(licences) > 0").collect()
    assert [(r["doc_id"], r["licences"]) for r in own] == [(2, ["House"])]
    assert licences.find_licences(docs.limit(0)).collect() == []


def test_folding_boundaries_and_exceptions():
    model = toxicity.ToxicityModel({"idiot": 5.0, "trash": 5.0}, slope=2.0, intercept=8.0)
    assert model.density("You 1D10T!") == model.density("You іdіоt!") == model.density("You idiot!") > 0
    assert model.density("the trash can") == model.density("a superidiot") == model.density(None) == model.density("") == 0
    assert model.density("trash can, trash") > 0 == model.density("trash can " * 100_000)
    assert model.density("trash cans") == 0 < model.density("trash candles")
    assert model.score("idiot") > 0.5 > model.score("")


def test_exception_phrases_are_learned(spark):
    rng = random.Random(2)  # made-up words; "grolk" is an insult except in "grolk stew"
    plain = lambda: " ".join(rng.choices(["river", "table", "seven", "moon", "walk"], k=40))
    rows = [(i, f"{plain()} you grolk {plain()}" if i % 2 else f"{plain()} {'grolk stew' if i % 20 == 0 else ''} {plain()}", i % 2) for i in range(400)]
    table = spark.createDataFrame(rows + rows[:50], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.drop("text"))
    assert "grolk stew" in model.exceptions and "you grolk" not in model.exceptions
    assert model.density("hot grolk stew") == 0 < model.density("you grolk, stew")


def test_sample_has_the_smallest_hashes(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    by_hash = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(samples.RANGE))
    want = {r[0] for r in rows.orderBy(by_hash, "doc_id").limit(50).collect()}
    assert {r[0] for r in samples.smallest_hashes(rows, "doc_id", 50, 3, 20_000).collect()} == want
    assert samples.smallest_hashes(rows.limit(30), "doc_id", 50, 3, 30).count() == 30


@pytest.mark.parametrize("label", ["toxic", "quality"])
def test_held_out_accuracy_of_classifiers(spark, data_root, label):
    folder = os.path.join(data_root, "sf0.1")
    scored = {"toxic": queries.document_toxicity, "quality": queries.document_quality}[label](spark, folder)
    known = queries.read(spark, folder, "labels").where(F.col(label).isNotNull())
    right = scored.where("held_out").join(known, "doc_id").groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).collect()
    assert len(right) == 2 and min(r[1] for r in right) >= 0.85


def test_classifiers_without_documents_or_labels(spark):
    docs, labels = documents(spark, [None, "", "some words"]), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert all(r["score"] < 0.3 for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect())
    assert {r["score"] for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs.limit(0), labels)).count() == 0
