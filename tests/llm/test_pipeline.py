"""The stages from raw documents to packed sequences, over small made-up tables with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

#: Columns beside those of documents are named like ones that the operators use themselves.
DOCS = "doc_id long, text string, n_chars int, id long, score string, component_id string, rep long, marks string, _row string, _new string, shard int"
LABELS = "doc_id long, toxic int, quality int"
ITEMS = "item_id string, text string, n_words int"


def write_tables(spark, folder, docs=(), labels=(), items=()):
    rows = [(i, t, len(t or ""), *[None] * 8) for i, t in docs]
    for name, content, schema in (("documents", rows, DOCS), ("labels", labels, LABELS), ("benchmark", items, ITEMS)):
        spark.createDataFrame(list(content), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def made_up_corpus():
    """Documents by what becomes of them; "grumblefoot" is an insult made up for the test."""
    rng = random.Random(8)
    words = lambda n: ["".join(rng.choices("bcdfghklmnprstaeiou", k=7)) for _ in range(n)]
    question, base = words(14), words(80)
    kept = {i: " ".join(words(60)) for i in range(1, 120)}
    kept |= {200: None, 201: "", 202: " \n", 203: " ".join(words(20_000)), 204: " ".join(base), 205: " ".join(question[:9])}
    kept |= {206: "Write to ann@mail.example.com " + " ".join(words(30))}
    toxic = {i: " ".join(["you", "grumblefoot", *words(12), "grumblefoot"]) for i in range(300, 360)}
    copies = {400: " ".join(base), 401: " ".join(base).upper(), 402: " ".join([*base[:-1], "other"])}
    leaks = {500: " ".join([*words(40), *question[2:12], *words(9)]), 501: " ".join([*words(30), "item without id", *words(9)])}
    return kept, toxic, copies, leaks, question


def test_each_stage_takes_out_its_documents(spark, tmp_path):
    kept, toxic, copies, leaks, question = made_up_corpus()
    docs = [*(kept | toxic | copies | leaks).items(), (1, kept[1]), (None, "a row without an id"), (None, None)]
    labels = [(i, int(i in toxic), None) for i in [*kept, *toxic]] + [(None, 1, 1), (1, None, None)]
    folder = write_tables(spark, tmp_path / "in", docs, labels, [("q", " ".join(question), 14), ("none", None, None), (None, "Item without id", 3)])
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), set(kept | toxic | copies | leaks) | {None}
    # Two rows have no id; the repeated row of document 1 is a copy.
    for (name, stage), gone, more in zip(corpus_pipeline.STAGES[:-1], (toxic, copies, leaks, ()), (2, 1, 1, 1)):
        after = stage(spark, docs, folder)
        assert after.schema.names == docs.schema.names, name
        after.write.parquet(str(tmp_path / name))
        docs, left = spark.read.parquet(str(tmp_path / name)), left - set(gone)
        ids = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert set(ids) == left and len(ids) == len(left) + more, name
    masked = docs.where("doc_id = 206").first()
    assert masked["text"] == kept[206].replace("ann@mail.example.com", "[email]") and masked["n_chars"] == len(masked["text"])
    packed = corpus_pipeline.run(spark, folder).select("doc_id", "piece").collect()
    assert {r["doc_id"] for r in packed} == left and sum(r["piece"] == 0 for r in packed) == len(left) + 1


def test_one_row_stays_of_each_group_of_copies(spark, tmp_path):
    """Made-up documents, delivered several times, with and without ids."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(80)) for x in "abc")
    docs = [(7, a), (7, a), (5, a.upper()), (5, a.upper()), (None, a), (None, b), (None, b), (None, b + " more"), (7, c), (8, ""), (8, ""), (8, None), (9, ""), (None, ""), (None, "")]
    folder = write_tables(spark, tmp_path / "in", docs)
    table = spark.read.parquet(f"{folder}/documents.parquet").repartition(4)
    left = [(r["doc_id"], (r["text"] or "-")[:2]) for r in corpus_pipeline.drop_near_copies(spark, table, folder).collect()]
    assert sorted(left, key=str) == sorted([(5, "A0"), (None, "b0"), (7, "c0"), (8, "-"), (8, "-"), (9, "-"), (None, "-"), (None, "-")], key=str)


@pytest.mark.parametrize("docs", [[], [(None, None)]])
def test_nothing_to_work_on(spark, tmp_path, docs):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path / "in", docs)).count() == len(docs)
