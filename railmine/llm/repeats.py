"""Remove passages that stand earlier in a corpus, exactly, with a sparse suffix array.

Only suffixes that begin at anchors are sorted. Each string of LENGTH bytes has one anchor: of the ANCHOR bytes long
pieces in it, the one with the smallest hash. Neighbouring strings mostly share theirs, and equal strings have theirs
at the same place, so all repeats of a string meet where its anchor's suffixes meet. An anchor's segment is the text
of the strings that it stands for. Anchors that occur once, and equal segments, need no sorting.

The other suffixes are sorted deep and shallow. A multikey quicksort takes eight bytes at a time, as far as the
anchor reaches. Suffixes that are still equal share much more as a rule; a blind trie, which stores only where
strings part, takes them in the order of their places in the corpus. Adding one costs a single comparison and tells the
longest prefix that it shares with an earlier one. What stands before the anchor is compared in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from railmine.llm.shingles import mix, text_bytes
from railmine.operators.ranking import row_numbers
from railmine.session import cut_lineage

#: Bytes of a repeated string, and bytes of an anchor.
LENGTH, ANCHOR = 100, 16
#: Suffixes with one anchor that a task compares at most; the strings of larger groups are compared one by one.
MOST_SUFFIXES = 20_000
#: Runs of removed bytes that are broadcast at most.
BROADCAST_RUNS = 1_000_000

#: Bytes that are searched for anchors at once, and bits for a place among them and one more text part.
_CHUNK, _PLACE_BITS = 500_000, 20
_BASE = 0x9E3779B97F4A7C15
_SHORT = (1 << 8) - 1


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full((1 << _PLACE_BITS) - 1, base, np.uint64)])


class _Anchors:
    """Finds the anchors of texts. A piece's hash is a polynomial over its bytes, taken from running sums."""

    def __init__(self):
        self.codes = mix(np.arange(256, dtype=np.uint64), 3)
        self.powers, self.inverse = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))

    def find(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """For the texts between ``bounds``: each anchor, the first string it stands for, their number, and hashes of anchor and segment."""
        sums = np.r_[np.uint64(0), np.cumsum(self.codes[data] * self.powers[: len(data)])]
        piece = lambda a, b: mix((sums[b] - sums[a]) * self.inverse[a])
        grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * self.inverse[: len(sums) - ANCHOR])
        low = np.uint64((1 << _PLACE_BITS) - 1)
        least, width, pieces = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
        while width < pieces:
            step = min(width, pieces - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        last = np.maximum(bounds[1:] - LENGTH + 1, bounds[:-1])
        inside = np.zeros(len(data) + 1, np.int8)
        np.add.at(inside, bounds[:-1], 1)
        np.add.at(inside, last, -1)
        strings = np.flatnonzero(np.cumsum(inside[:-1]))
        anchors = (least[strings] & low).astype(np.int64)
        new = np.flatnonzero(np.r_[True, (np.diff(anchors) != 0) | (np.diff(strings) != 1)][: len(strings)])
        first, anchors, number = strings[new], anchors[new], np.diff(np.r_[new, len(strings)])
        return anchors, first, number, grams[anchors], piece(first, first + number + LENGTH - 1)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, place, anchor, segment, known) for each anchor; see :func:`_place`. Long texts are read in overlapping parts.

    Segments that stand earlier among the same texts are ``known`` already. So that a very common one doesn't burden one
    task with all its copies, these get a number of their own as anchor.
    """
    finder = _Anchors()
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        docs, parts, size = batch.column("doc").to_numpy(), [], 0
        for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            for a in range(start, end - LENGTH + 1, _CHUNK):
                parts.append((i, a, min(a + _CHUNK + LENGTH - 1, end)))
                size += parts[-1][2] - a
                if size > _CHUNK:
                    yield _anchor_rows(finder, data, offsets, docs, parts)
                    parts, size = [], 0
        if parts:
            yield _anchor_rows(finder, data, offsets, docs, parts)


def _anchor_rows(finder: _Anchors, data: np.ndarray, offsets: np.ndarray, docs: np.ndarray, parts: list[tuple[int, int, int]]) -> pa.RecordBatch:
    rows, starts, ends = np.array(parts).T
    bounds = np.r_[0, np.cumsum(ends - starts)]
    anchors, first, number, key, segment = finder.find(np.concatenate([data[a:b] for a, b in zip(starts, ends)]), bounds)
    part = np.searchsorted(bounds, anchors, side="right") - 1
    at = anchors - bounds[part] + starts[part] - offsets[rows[part]]
    doc, place = docs[rows[part]], at << 16 | (anchors - first) << 8 | number
    order = np.lexsort((place, doc, segment, key))
    known = np.zeros(len(key), bool)
    known[order[1:]] = (np.diff(key[order]) == 0) & (np.diff(segment[order]) == 0)
    key = np.where(known, mix(place.view(np.uint64) ^ segment), key)
    arrays = [pa.array(c, pa.int64()) for c in (doc, place, key.view(np.int64), segment.view(np.int64))]
    return pa.RecordBatch.from_arrays([*arrays, pa.array(known)], names=["doc", "place", "anchor", "segment", "known"])


def _place(place: int) -> tuple[int, int, int]:
    """An anchor's byte in its text, the bytes of its segment before it, and the number of strings it stands for."""
    return place >> 16, place >> 8 & _SHORT, place & _SHORT


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of anchors sorted by anchor, segment and place, those that occur again.

    ``known`` marks segments that stand earlier as a whole. Of the first ones, those are returned whose anchor has
    other segments too. The last first one of a batch is held back until it is clear whether others follow.
    """
    held, sent = None, False
    names = ["doc", "place", "anchor", "known"]
    for batch in batches:
        yield batch.filter(batch.column("known")).select(names)
        batch = batch.filter(pc.invert(batch.column("known")))
        if not len(batch):
            continue
        columns = np.stack([batch.column(c).to_numpy() for c in ("doc", "place", "anchor", "segment")])
        if held is not None:
            columns = np.c_[held, columns]
        first = np.r_[True, (np.diff(columns[2]) != 0) | (np.diff(columns[3]) != 0)]
        firsts = np.flatnonzero(first)
        same = np.diff(columns[2][firsts]) == 0
        several = np.r_[False, same] | np.r_[same, False]
        several[0] |= held is not None and sent
        last = bool(several[-1])
        if held is not None and sent:
            several[0] = False
        out = np.sort(np.r_[np.flatnonzero(~first), firsts[several]])
        held, sent = columns[:, firsts[-1:]], last
        arrays = [pa.array(columns[i][out]) for i in range(3)] + [pa.array(~first[out])]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted segment."""
    for batch in filter(len, batches):
        rows = []
        for doc, text, wanted in zip(*(batch.column(c) for c in ("doc", "text", "wanted"))):
            data = memoryview(text.as_buffer()) if text.is_valid else b""
            for x in wanted.as_py():
                at, lead, number = _place(x["place"])
                rows.append((x["anchor"], doc.as_py(), x["place"], bytes(data[at - lead : at - lead + number + LENGTH - 1])))
        anchors, docs, places, segments = zip(*rows)
        arrays = [*(pa.array(c, pa.int64()) for c in (anchors, docs, places)), pa.array(segments, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, names=["anchor", "doc", "place", "segment"])


class Suffix(NamedTuple):
    """A segment, cut at its anchor: ``before`` is reversed. Its strings begin ``least`` to len(before) bytes before the anchor."""

    before: bytes
    after: bytes
    least: int


def _common(a: bytes, b: bytes) -> int:
    """How many bytes two strings share from the start."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def shared_with_earlier(strings: list[bytes]) -> list[int]:
    """How many bytes each string shares from the start with any earlier one, at most.

    A node of the blind trie has the depth at which strings part, a child for each next byte (-1: the string ends), and
    any string below it. Going down by these bytes alone ends at a string that shares as much as any other.
    """
    root: list | bytes = strings[0]
    found = [0]
    for new in strings[1:]:
        node = root
        while isinstance(node, list):
            depth, children, below = node
            node = children.get(new[depth] if depth < len(new) else -1, below)
        shared = _common(new, node)
        found.append(shared)
        parent, node = None, root
        while isinstance(node, list) and node[0] < shared:
            parent, node = node, node[1][new[node[0]]]
        mine = new[shared] if shared < len(new) else -1
        if isinstance(node, list) and node[0] == shared:
            node[1].setdefault(mine, new)
            continue
        below = node[2] if isinstance(node, list) else node
        theirs = below[shared] if shared < len(below) else -1
        if mine != theirs:
            fork = [shared, {mine: new, theirs: node}, below]
            if parent is None:
                root = fork
            else:
                parent[1][new[parent[0]]] = fork
    return found


def earlier_strings(suffixes: list[Suffix]) -> Iterator[tuple[int, int, int]]:
    """(suffix, from, to): its strings that begin so many bytes before the anchor also belong to an earlier suffix."""
    groups = [(0, list(range(len(suffixes))))]
    while groups:
        least, group = groups.pop()
        first = suffixes[group[0]].before
        most = min(_common(first, suffixes[i].before) for i in group)
        for i, shared in zip(group, shared_with_earlier([suffixes[i].after for i in group])):
            low = max(least, LENGTH - shared, suffixes[i].least)
            if low <= most:
                yield i, low, most
        further: dict[int, list[int]] = {}
        for i in group:
            if len(suffixes[i].before) > most:
                further.setdefault(suffixes[i].before[most], []).append(i)
        groups += [(most + 1, x) for x in further.values() if len(x) > 1]


def shallow_groups(suffixes: list[Suffix]) -> list[list[int]]:
    """The suffixes that share the anchor's bytes, groups in order, by multikey quicksort."""
    keys = np.frombuffer(b"".join(s.after[:ANCHOR] for s in suffixes), dtype=">u8").reshape(len(suffixes), -1)
    group = np.zeros(len(suffixes), np.int64)
    for column in keys.T:
        _, rank = np.unique(column, return_inverse=True)
        _, group = np.unique(group * len(suffixes) + rank, return_inverse=True)
    order = np.argsort(group, kind="stable")
    return [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(group[order])) + 1)]


def _sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings (doc, start, number) that stand earlier too, from segments sorted by anchor and place.

    Of groups beyond MOST_SUFFIXES, every string is returned with its digest instead.
    """
    waiting: list[tuple] = []
    group: list[tuple] = []
    large = None

    def compared() -> Iterator[tuple]:
        suffixes = []
        for _, _, place, segment in waiting:
            _, lead, number = _place(place)
            suffixes.append(Suffix(segment[:lead][::-1], segment[lead:], lead - number + 1))
        for same in shallow_groups(suffixes) if suffixes else ():
            if len(same) > 1:
                for i, low, high in earlier_strings([suffixes[i] for i in same]):
                    _, doc, place, _ = waiting[same[i]]
                    yield doc, (place >> 16) - high, high - low + 1, None
        waiting.clear()

    def strings(rows: list[tuple]) -> Iterator[tuple]:
        for _, doc, place, segment in rows:
            at, lead, number = _place(place)
            for k in range(number):
                yield doc, at - lead + k, 1, hashlib.blake2b(segment[k : k + LENGTH], digest_size=16).digest()

    def found(rows: list[tuple]) -> Iterator[tuple]:
        nonlocal large
        for anchor, more in groupby(rows, key=itemgetter(0)):
            more = list(more)
            if group and group[0][0] != anchor:
                waiting.extend(group)
                group.clear()
                if len(waiting) > 5000:
                    yield from compared()
            if anchor != large and len(group) + len(more) > MOST_SUFFIXES:
                large = anchor
                more = group + more
                group.clear()
            if anchor == large:
                yield from strings(more)
            else:
                group.extend(more)

    for batch in batches:
        yield from _runs(found(list(zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc", "place", "segment"))))))
    waiting += group
    yield from _runs(compared())


def _runs(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    rows = list(rows)
    if rows:
        docs, starts, numbers, digests = zip(*rows)
        arrays = [*(pa.array(c, pa.int64()) for c in (docs, starts, numbers)), pa.array(digests, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc", "start", "number", "digest"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document, its repeated strings as separate runs of bytes."""
    for batch in batches:
        runs = []
        for found in batch.column("found"):
            start, number = (found.values.field(c).to_numpy() for c in ("start", "number"))
            order = np.argsort(start, kind="stable")
            start, end = start[order], np.maximum.accumulate((start + number + LENGTH - 1)[order])
            new = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
            runs.append(np.c_[start[new], np.r_[end[new[1:] - 1], end[-1]]].ravel())
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(runs, pa.list_(pa.int64()))], names=["doc", "runs"])


def repeated_runs(texts: DataFrame) -> DataFrame:
    """(doc, runs) for the rows of ``texts(doc, text)`` that repeat something earlier.

    ``doc`` is a whole number, different for each row, that orders the texts. ``runs`` holds start and end of each run in turn.
    """
    anchors = texts.mapInArrow(_find_anchors, "doc long, place long, anchor long, segment long, known boolean")
    anchors = anchors.repartition("anchor").sortWithinPartitions("anchor", "segment", "doc", "place")
    repeated = cut_lineage(anchors.mapInArrow(_repeated, "doc long, place long, anchor long, known boolean"))

    wanted = repeated.where("not known").groupBy("doc").agg(F.collect_list(F.struct("place", "anchor")).alias("wanted"))
    segments = texts.join(wanted, "doc").mapInArrow(_cut_segments, "anchor long, doc long, place long, segment binary")
    segments = segments.repartition("anchor").sortWithinPartitions("anchor", "doc", "place")
    found = cut_lineage(segments.mapInArrow(_sort_suffixes, "doc long, start long, number long, digest binary"))

    single = found.where("digest is not null")
    first = single.groupBy("digest").agg(F.min(F.struct("doc", "start")).alias("first"))
    later = single.join(first, "digest").where(F.struct("doc", "start") != F.col("first"))
    start = F.shiftright("place", 16) - F.shiftright("place", 8).bitwiseAND(_SHORT)
    whole = repeated.where("known").select("doc", start.alias("start"), F.col("place").bitwiseAND(_SHORT).alias("number"))
    every = whole.union(found.where("digest is null").drop("digest")).union(later.select("doc", "start", "number"))
    return every.groupBy("doc").agg(F.collect_list(F.struct("start", "number")).alias("found")).mapInArrow(_joined, "doc long, runs array<long>")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, runs, kept) for each row of ``docs(doc_id, text)``.

    Texts are UTF-8 bytes. Removed is every byte inside a string of LENGTH bytes that also begins earlier: in a row
    with a smaller doc_id, or further ahead in the same text. Strings don't reach from one text into the next, and are
    judged on the texts as they were. ``runs`` holds start and end of each run of removed bytes in turn, ``kept`` the
    remaining bytes. Null texts are empty. Rows that share a doc_id, or have none, are texts of their own; they are
    ordered by their texts, and those without an id come first. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    rows, ids = docs.agg(F.count("*"), F.countDistinct("doc_id")).first()
    if rows == ids and isinstance(docs.schema["doc_id"].dataType, IntegralType):
        texts = docs.withColumn("doc", F.col("doc_id").cast("long"))
    else:
        texts = cut_lineage(row_numbers(cut_lineage(docs.orderBy(F.asc_nulls_first("doc_id"), "text")), "doc"))
    runs = cut_lineage(repeated_runs(texts.select("doc", "text")))
    few = (runs.agg(F.sum(F.size("runs"))).first()[0] or 0) <= 2 * BROADCAST_RUNS
    joined = texts.join(F.broadcast(runs) if few else runs, "doc", "left").select("doc_id", "text", "runs")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(_without_runs, f"doc_id {kind}, n_bytes long, runs array<long>, kept binary")


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, every, kept = [], [], []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            data = memoryview(text.as_buffer()) if text.is_valid else memoryview(b"")
            runs = runs.as_py() or []
            edges = [0, *runs, len(data)]
            sizes.append(len(data))
            every.append(runs)
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        arrays = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(every, pa.list_(pa.int64())), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_bytes", "runs", "kept"])
