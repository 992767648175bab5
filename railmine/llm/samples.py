"""Bounded samples of labelled rows, the same on any partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE = 1 << 30


def smallest_hashes(rows: DataFrame, key: str, size: int, seed: int, count: int) -> DataFrame:
    """The ``size`` of ``count`` rows whose ``key`` has the smallest hashes; ``key`` is unique.

    A threshold on the hash first leaves about ``size`` rows, with room for chance, so that only these are sorted.
    """
    by_hash, room = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(RANGE)), size + 10 * size**0.5 + 100
    near = rows.where(by_hash < int(min(1.0, room / max(count, 1)) * RANGE))
    return near.orderBy(by_hash, key).limit(size)


def labelled_texts(docs: DataFrame, picked: DataFrame) -> DataFrame:
    """``picked(doc_id, y)`` with the text of each document; of rows with one id, the smallest text counts."""
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("doc_id", "y").agg(F.min("text").alias("text"))
