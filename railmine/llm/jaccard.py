"""Exact Jaccard similarity join of documents on word shingles, filtered under several token orders.

Two sets whose Jaccard similarity is at least 0.8 share a token among the first fifth or so of their
tokens, whatever order the tokens are put in, as long as all documents use the same order. The join
narrows its candidates under three orders and verifies only what passes all of them:

1. *Order by hash.* Each task sends the first part of every document's tokens. The part is longer than
   needed for one common token, so a candidate must find a tenth of its tokens again elsewhere. A
   common line or passage doesn't reach that. Tokens that a task has met in several documents are sent
   once, so a very common token costs one row for each task.
2. *Rarest first.* Over the remaining documents, tokens are ordered by how many documents have them.
   Documents that share one of their rarest tokens form a class; linked documents always do.
3. *Rarest first, ties in another order.* A document must also share a token with its class here.

Classes are compared in blocks of documents, and each comparison of two blocks returns a spanning
forest of its links instead of all pairs. Large classes first meet one block of their own; after that
only documents outside the class's main component are compared with the rest. No pair that could join
two components goes unchecked, so components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railmine.llm.components import connected_components
from railmine.llm.shingles import mix, shingle_sets
from railmine.session import cut_lineage

WIDTH = 5
#: Documents link when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Part of a document's tokens, in percent, by which the first order's prefix is longer than the least one.
SURPLUS = 10
#: Documents of a class are compared in blocks of about so many tokens (8 bytes each).
BLOCK_TOKENS = 1 << 19
SIGNATURE = "doc_id long, n long, d1 long, d2 long, single array<long>, witness array<long>, repeated long"
#: Up to so many candidate documents, their ids (8 bytes each) are broadcast; beyond it, a shuffle join.
BROADCAST_IDS = 1_000_000


def _ceil_percent(n: int, percent: int) -> int:
    return -(-n * percent // 100)


def linked_components(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that links reach. Documents without words (null or empty
    text too) have no shingles and are linked with nothing. A row without
    a doc_id joins the component of the rows with its words, if there are any, and else has none. A doc_id is expected to name one text; repeated rows are returned as often
    as they come. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    signed = cut_lineage(docs.mapInArrow(_signatures, SIGNATURE))
    sets = cut_lineage(signed.where("n > 0 and doc_id is not null").groupBy("n", "d1", "d2").agg(F.min("doc_id").alias("rep")))
    ids = cut_lineage(_found_elsewhere(signed).join(sets, ["n", "d1"]).select(F.col("rep").alias("doc_id")))
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    candidates = cut_lineage(docs.join(ids, "doc_id", "left_semi").mapInArrow(_token_sets, "id long, n long, tokens array<long>"))
    if candidates.count() > ids.count():
        candidates = cut_lineage(candidates.dropDuplicates(["id"]))
    links = _verified_links(candidates, _classes(candidates))
    found = connected_components(links)
    member = signed.select("doc_id", "n", "d1", "d2").join(sets, ["n", "d1", "d2"], "left")
    return member.join(found, F.col("rep") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "rep", "doc_id").alias("component_id")
    )


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, 128-bit digest and first tokens of each set.

    ``single`` holds tokens that only this set has in its batch. Those that several sets of the batch
    have are counted in ``repeated`` for each of them, and the first of these sets tells the other
    batches in ``witness``. Copies of a set in one batch count as one set.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        n, d1, d2, parts, seen = [], [], [], [], set()
        for s in shingle_sets(batch.column("text"), WIDTH):
            n.append(len(s))
            d1.append(int(mix(s, 3).sum(dtype=np.uint64)))
            d2.append(int(mix(s, 4).sum(dtype=np.uint64)))
            prefix = len(s) - _ceil_percent(len(s), PERCENT) + _ceil_percent(len(s), SURPLUS)
            parts.append(s[: 0 if (d1[-1], d2[-1]) in seen else prefix])
            seen.add((d1[-1], d2[-1]))
        tokens = np.concatenate(parts)
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        order = np.argsort(tokens, kind="stable")
        same = tokens[order][1:] == tokens[order][:-1]
        before, after = np.r_[False, same][: len(order)], np.r_[same, False][: len(order)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(n, pa.int64()),
                pa.array(np.array(d1, dtype=np.uint64).view(np.int64)),
                pa.array(np.array(d2, dtype=np.uint64).view(np.int64)),
                _lists(tokens, owner, np.sort(order[~before & ~after]), len(n)),
                _lists(tokens, owner, np.sort(order[~before & after]), len(n)),
                pa.array(np.bincount(owner[order[before | after]], minlength=len(n)).astype(np.int64)),
            ],
            names=["doc_id", "n", "d1", "d2", "single", "witness", "repeated"],
        )


def _lists(tokens: np.ndarray, owner: np.ndarray, at: np.ndarray, n: int) -> pa.Array:
    ends = np.searchsorted(owner[at], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[at].view(np.int64)))


def _found_elsewhere(signed: DataFrame) -> DataFrame:
    """Sets (n, d1) that have enough of their first tokens in common with other sets.

    A set with copies in several batches is counted in each, so its count may be too high, never too low. The
    same goes for tokens that agree in the 48 bits which are sent.
    """
    short = lambda tokens: F.explode(F.transform(tokens, lambda t: t.bitwiseAND(F.lit((1 << 48) - 1)))).alias("token")
    sent = signed.select("d1", short("single"), F.lit(1).alias("counts")).union(signed.select("d1", short("witness"), F.lit(0)))
    by_token = Window.partitionBy("token")
    shared = sent.withColumn("lo", F.min("d1").over(by_token)).withColumn("hi", F.max("d1").over(by_token)).where("lo != hi")
    hits = shared.select("d1", "counts").union(signed.where("repeated > 0").select("d1", "repeated"))
    hits = hits.groupBy("d1").agg(F.sum("counts").alias("hits"))
    need = F.ceil(F.col("n") * F.lit(PERCENT * SURPLUS) / F.lit(10000))
    return signed.where("n > 0").select("n", "d1").distinct().join(hits, "d1").where(F.col("hits") >= need).select("n", "d1")


def _token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column("text"), WIDTH))
        if sets:
            ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(ends).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                names=["id", "n", "tokens"],
            )


def _classes(candidates: DataFrame) -> DataFrame:
    """(id, class) such that linked candidates have the same class, from two rarest-first orders."""
    tokens = candidates.select("id", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("docs")).where("docs > 1")
    common = tokens.join(counts, "token").join(candidates.select("id", "n"), "id")
    of_doc = Window.partitionBy("id")
    # Tokens that no other document has come first in both orders and use up their share of the prefix.
    room = F.floor(F.col("n") * F.lit(100 - PERCENT) / F.lit(100)) + F.lit(1) - (F.col("n") - F.count("*").over(of_doc))
    ranked = common.withColumn("room", room)
    for k in (1, 2):
        order = of_doc.orderBy("docs", F.xxhash64("token", F.lit(k)), "token")
        ranked = ranked.withColumn(f"rank{k}", F.row_number().over(order))
    ranked = cut_lineage(ranked.where("rank1 <= room or rank2 <= room").select("id", "token", "room", "rank1", "rank2"))
    first = ranked.where("rank1 <= room")
    leaders = first.groupBy("token").agg(F.min("id").alias("leader"))
    joined = connected_components(first.join(leaders, "token").select(F.col("id").alias("a"), F.col("leader").alias("b")))
    second = ranked.where("rank2 <= room").join(joined.withColumnRenamed("node", "id"), "id")
    buckets = second.groupBy("component", "token").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo != hi")
    return second.join(buckets, ["component", "token"]).select("id", F.col("component").alias("class")).distinct()


def _verified_links(candidates: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (a, b) that join the same documents as all links do."""
    members = candidates.join(classes, "id")
    blocks = members.groupBy("class").agg(F.ceil(F.sum("n") / F.lit(BLOCK_TOKENS)).alias("blocks"))
    members = cut_lineage(members.join(blocks, "class").withColumn("block", F.pmod(F.xxhash64("id", F.lit(5)), F.col("blocks"))))
    in_first = F.col("block") == 0
    first = members.withColumn("with", F.explode(F.when(in_first, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))))
    links = cut_lineage(_compare(first.withColumn("chunk", F.lit(0)).withColumn("side", in_first)))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    found = connected_components(links)
    large = large.join(found, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
    sizes = large.groupBy("class", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("class").agg(F.max_by("component", F.struct("size", "component")).alias("main"))
    rest = cut_lineage(large.where("block > 0").join(main, "class").withColumn("side", F.col("component") != F.col("main")))
    strays = rest.where("side")
    chunks = strays.groupBy("class").agg(F.ceil(F.sum("n") / F.lit(BLOCK_TOKENS)).alias("chunks"))
    left = strays.join(chunks, "class").withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(6)), F.col("chunks"))).withColumn(
        "with", F.explode(F.sequence(F.lit(1), F.col("blocks") - 1))
    )
    right = rest.join(chunks, "class").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).withColumn(
        "with", F.col("block")
    )
    return links.union(_compare(left.unionByName(right.withColumn("side", F.lit(False)))))


def _compare(blocks: DataFrame) -> DataFrame:
    """Links between the documents of ``side`` and the others of each (class, chunk, with), or among the former."""
    columns = ["class", "chunk", "with", "side", "id", "tokens"]
    return blocks.select(*columns).groupBy("class", "chunk", "with").applyInPandas(_forest, "a long, b long")


def _forest(group: pd.DataFrame) -> pd.DataFrame:
    """Verify the pairs of two blocks and return only links that join two components so far."""
    group = group.sort_values(["side", "id"], ascending=[False, True], kind="stable")
    ids, sets = group["id"].to_numpy(), list(group["tokens"])
    sizes = np.array([len(s) for s in sets])
    block = int(group["side"].sum())
    if not block:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    tokens = np.concatenate(sets[:block])
    owner = np.repeat(np.arange(block), sizes[:block])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    root = np.arange(len(ids))
    out = []
    for i in range(block if block < len(ids) else 0, len(ids)):
        lo, hi = np.searchsorted(tokens, sets[i], "left"), np.searchsorted(tokens, sets[i], "right")
        n = hi - lo
        at = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.bincount(owner[at], minlength=block)
        for j in np.flatnonzero(100 * both >= PERCENT * (sizes[:block] + sizes[i] - both)):
            if root[j] != root[i]:
                out.append((ids[i], ids[j]))
                root[root == root[j]] = root[i]
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")
