"""Find passages of benchmark items in documents, to keep test questions out of training data.

The search is Wu and Manber's for many strings at once, over words instead of characters. An item's
windows of consecutive words are the strings. A table tells for each block of two words how far the
search may jump, since no window can end earlier; most positions of a text are never looked at. Where
the jump is zero, the windows that end with this block are compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmine.session import cut_lineage

#: Words of a window. An item with fewer words is one window of its own.
WINDOW = 10
#: Items are searched for in parts of about so many bytes, so that a part's tables fit in every task.
PART_BYTES = 4 << 20
#: Runs of digits, letters and characters outside ASCII, after A-Z have become a-z.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

Table = tuple[dict[tuple, int], dict[tuple, list[tuple[tuple, frozenset[int]]]]]


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class PassageIndex:
    """Jump and suffix tables of all windows, one pair of tables for each window length."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW):
        self.ids: list[str | None] = []
        by_length: dict[int, dict[tuple, set[int]]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = words_of(text)
            length = min(window, len(words))
            self.ids.append(item_id)
            for i in range(len(words) - length + 1 if length else 0):
                by_length[length][tuple(words[i : i + length])].add(len(self.ids) - 1)
        self.tables: dict[int, Table] = {}
        for length, windows in by_length.items():
            block = min(2, length)
            jumps: dict[tuple, int] = {}
            ends: dict[tuple, list] = defaultdict(list)
            for words, items_with in windows.items():
                for end in range(block, length + 1):
                    key = words[end - block : end]
                    jumps[key] = min(jumps.get(key, length), length - end)
                ends[words[-block:]].append((words, frozenset(items_with)))
            self.tables[length] = jumps, dict(ends)

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans of all occurrences (start, end exclusive), and the items they belong to."""
        spans, found = [], set()
        for length, (jumps, ends) in self.tables.items():
            block = min(2, length)
            furthest = length - block + 1
            at = length
            while at <= len(words):
                key = tuple(words[at - block : at])
                jump = jumps.get(key, furthest)
                if jump:
                    at += jump
                    continue
                for window, items in ends[key]:
                    if tuple(words[at - length : at]) == window:
                        spans.append((at - length, at))
                        found |= items
                at += 1
        return spans, {self.ids[i] for i in found} - {None}


def _in_parts(docs: DataFrame, items: DataFrame, search: Callable[[DataFrame, PassageIndex], DataFrame]) -> DataFrame:
    """``docs`` after a search for each part of the items.

    Parts are of bounded size. What one has found is written before the next is read, so that neither the driver nor a
    task ever holds the index of more than one.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    for k in range(parts):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k)
        docs = search(docs, PassageIndex([tuple(r) for r in part.collect()]))
        docs = docs if k == parts - 1 else cut_lineage(docs)
    return docs


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for each row of ``docs(doc_id, text)``.

    ``n_hit`` counts the words inside any occurrence of a window of ``items(item_id, text)``, ``item_ids``
    lists the items found, sorted as strings. Null and empty texts have no words. Items without an id are
    searched for too, but not listed; an item_id with several texts is found with any of them. Other columns are ignored.
    """
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), *[F.expr(f"cast(array() as array<{t}>) as {c}") for c, t in (("marks", "long"), ("item_ids", "string"))])

    def with_part(found: DataFrame, index: PassageIndex) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for text, marks, known in zip(*(batch.column(c) for c in ("text", "marks", "item_ids"))):
                    words = words_of(text.as_py())
                    spans, ids = index.search(words)
                    marked = {i for span in spans for i in range(*span)}.union(marks.as_py())
                    rows.append((len(words), sorted(marked), sorted(ids.union(known.as_py()))))
                n, marks, ids = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), pa.array(n, pa.int64()),
                     pa.array(marks, pa.list_(pa.int64())), pa.array(ids, pa.list_(pa.string()))],
                    names=["doc_id", "text", "n_words", "marks", "item_ids"],
                )

        return found.mapInArrow(search, found.schema)

    found = _in_parts(found, items, with_part)
    return found.select("doc_id", "n_words", F.size("marks").cast("long").alias("n_hit"), "item_ids")


def without_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of any item, with all their columns."""

    def without_part(docs: DataFrame, index: PassageIndex) -> DataFrame:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean_rows = [not index.search(words_of(t.as_py()))[0] for t in batch.column("text")]
                yield batch.filter(pa.array(clean_rows, pa.bool_()))

        return docs.mapInArrow(clean, docs.schema)

    return _in_parts(docs, items, without_part)
