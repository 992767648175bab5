"""Pack tokenised documents into as few training sequences as possible.

A document's token ids end with a closing id. Only documents longer than a sequence are cut: all their
pieces but the first fill a sequence of their own. The remaining pieces are dealt into shards, and each
shard is packed by a grouping genetic algorithm. Its crossover copies whole well-filled sequences from
one solution into another, takes out the sequences that now hold a document twice, and puts the displaced
documents where they fit best. Every shard has several islands that evolve apart, in tasks of their own;
after each epoch an island's best solution moves on to the next island.
"""

from __future__ import annotations

import base64
import os
import random
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railmine.session import cut_lineage

LENGTH = 2048
CLOSING_ID = 0
#: Pieces of a shard, islands of a shard, solutions of an island, epochs, and generations of an epoch.
SHARD, ISLANDS, POPULATION, EPOCHS, GENERATIONS = 4096, 2, 8, 2, 40
#: Sequences filled to this share may be copied into other solutions.
WELL_FILLED = 0.98
#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
#: Written in a text, this is one token, with the id after the last of the vocabulary.
END_OF_TEXT = "<|endoftext|>"
#: White space in Unicode, and a run of it too long for the splitting pattern unless it ends the text.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_RUN = re.compile(rf"(?<![{WHITE}])[{WHITE}]{{4096,}}(?=[{WHITE}][^{WHITE}])")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level encoding of a rank file: a base64 token and its id in each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_OF_TEXT: len(ranks)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of ``text``, cut after very long white space, where a token ends in any case."""
    cuts = [0, *(run.end() for run in LONG_RUN.finditer(text)), len(text)]
    return [i for a, b in zip(cuts, cuts[1:]) for i in encoding.encode(text[a:b], allowed_special="all")]


def token_pieces(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """The pieces (doc_id, piece, start, length, ids_crc32) of each row of ``docs(doc_id, text)``.

    ``vocabulary`` is a rank file on the driver, which Spark hands to the executors. Null and empty texts
    have one piece with the closing id alone. Other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(SparkFiles.get(name))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array(encode(encoding, text.as_py() or "") + [CLOSING_ID], dtype="<u4")
                first = len(ids) % length or length
                for k, start in enumerate([0, *range(first, len(ids), length)]):
                    part = ids[start : start + length] if k else ids[:first]
                    rows.append((doc_id, k, start, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[x.split()[0] for x in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a place for every piece in a sequence of ``length`` tokens.

    ``pieces`` has a column ``length`` with values from 1 to ``length``. Repeated rows are packed as often as
    they come. Sequences have no gaps; their ids are unique, not consecutive.
    """
    pieces = cut_lineage(pieces)
    whole = pieces.where(F.col("length") >= length).select(
        F.struct(*pieces.columns).alias("row"), (-1 - F.monotonically_increasing_id()).alias("sequence_id")
    )
    small = pieces.where(F.col("length") < length)
    shards = small.count() // SHARD + 1
    # Dealt by place, not by value, so that repeated rows spread over all shards.
    shard = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).alias("shard")
    items = small.select(shard, F.struct("length", F.struct(*small.columns).alias("row")).alias("item"))
    dealt = cut_lineage(items.groupBy("shard").agg(F.sort_array(F.collect_list("item")).alias("rows")))
    island = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    state = dealt.select("shard", island, F.col("rows.length").alias("lengths"), F.expr("cast(array() as array<array<int>>)").alias("solutions"))
    state = state.repartition(ISLANDS * shards, "shard", "island")
    for epoch in range(EPOCHS):
        state = cut_lineage(state.mapInPandas(_evolver(length, epoch), "shard long, island int, lengths array<long>, solutions array<array<int>>, fitness double"))
        best = state.select("shard", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("solutions")[0].alias("guest"))
        arrived = state.drop("fitness").join(best, ["shard", "island"])
        if epoch + 1 < EPOCHS:
            state = arrived.withColumn("solutions", F.concat("solutions", F.array("guest"))).drop("guest")
    chosen = state.groupBy("shard").agg(F.max_by(F.col("solutions")[0], F.struct("fitness", "island")).alias("bins"))
    packed = dealt.join(chosen, "shard").select("shard", F.explode(F.arrays_zip(F.col("rows.row").alias("row"), "bins")).alias("x")).select(
        "x.row", (F.col("shard") * F.lit(1 << 32) + F.col("x.bins")).alias("sequence_id")
    )
    before = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    packed = packed.withColumn("offset", F.coalesce(F.sum("row.length").over(before), F.lit(0)))
    return packed.union(whole.withColumn("offset", F.lit(0).cast("long"))).select("row.*", "sequence_id", "offset")


def _evolver(length: int, epoch: int):
    def evolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for row in b.itertuples():
                island = Island([int(x) for x in row.lengths], length, random.Random(f"{row.shard} {row.island} {epoch}"))
                island.settle([list(map(int, s)) for s in row.solutions])
                island.evolve(GENERATIONS)
                yield pd.DataFrame(
                    {"shard": [row.shard], "island": [row.island], "lengths": [row.lengths],
                     "solutions": [[island.numbers(s) for s in island.solutions]], "fitness": [island.solutions[0].fitness]}
                )

    return evolve


class Packing(NamedTuple):
    """Bins of item numbers, and the load of each bin."""

    bins: list[list[int]]
    loads: list[int]
    fitness: float


class Island:
    """A population of packings, the best one first."""

    def __init__(self, lengths: list[int], capacity: int, rng: random.Random):
        self.lengths, self.capacity, self.rng = lengths, capacity, rng
        self.solutions: list[Packing] = []

    def packing(self, bins: list[list[int]], loads: list[int]) -> Packing:
        """Fewer bins are fitter; among as many, those with full bins beside emptier ones."""
        return Packing(bins, loads, -len(bins) + sum(x * x for x in loads) / self.capacity**2 / (len(bins) + 1))

    def numbers(self, solution: Packing) -> list[int]:
        of = [0] * len(self.lengths)
        for k, items in enumerate(solution.bins):
            for i in items:
                of[i] = k
        return of

    def settle(self, known: list[list[int]]) -> None:
        """Start from known packings (a bin number for each item), or from noisy best-fit decreasing ones."""
        for numbers in known:
            bins: dict[int, list[int]] = {}
            for i, k in enumerate(numbers):
                bins.setdefault(k, []).append(i)
            self.solutions.append(self.packing(list(bins.values()), [sum(self.lengths[i] for i in b) for b in bins.values()]))
        for k in range(len(self.solutions), POPULATION):
            self.solutions.append(self.best_fit(range(len(self.lengths)), [], [], 0.02 * k))
        self.solutions.sort(key=lambda s: s.fitness, reverse=True)

    def best_fit(self, items, bins: list[list[int]], loads: list[int], noise: float = 0.0) -> Packing:
        """Put items, long ones first, into the bins that they fill most, opening new bins where none has room."""
        lengths, capacity = self.lengths, self.capacity
        by_room: dict[int, list[int]] = {}
        rooms = 0  # bit r is set if a bin has room r
        for k, load in enumerate(loads):
            by_room.setdefault(capacity - load, []).append(k)
            rooms |= 1 << (capacity - load)
        key = (lambda i: -lengths[i] * (1 + noise * self.rng.random())) if noise else (lambda i: -lengths[i])
        for i in sorted(items, key=key):
            size = lengths[i]
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                k = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                room, k = capacity, len(bins)
                bins.append([])
                loads.append(0)
            bins[k].append(i)
            loads[k] += size
            by_room.setdefault(room - size, []).append(k)
            rooms |= 1 << (room - size)
        return self.packing(bins, loads)

    def cross(self, a: Packing, b: Packing) -> Packing:
        """Copy well-filled bins of ``b`` into ``a``; bins of ``a`` with the same items are dissolved."""
        least = WELL_FILLED * self.capacity
        full = [k for k, load in enumerate(b.loads) if load >= least]
        injected = self.rng.sample(full, self.rng.randint(0, len(full) // 2))
        kept, loads, displaced = [list(b.bins[k]) for k in injected], [b.loads[k] for k in injected], []
        taken = {i for x in kept for i in x}
        for x, load in zip(a.bins, a.loads):
            poor = load < least and self.rng.random() < 0.5
            if poor or not taken.isdisjoint(x):
                displaced += [i for i in x if i not in taken]
            else:
                kept.append(list(x))
                loads.append(load)
        return self.best_fit(displaced, kept, loads)

    def evolve(self, generations: int) -> None:
        for _ in range(generations):
            a, b = self.rng.sample(self.solutions, 2)
            self.solutions.append(self.cross(a, b))
            self.solutions.sort(key=lambda s: s.fitness, reverse=True)
            del self.solutions[POPULATION:]
