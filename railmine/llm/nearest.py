"""Exact top-k search by inner product with a KD-tree for each shard of the vectors.

Median splits deal the vectors into cells, so that near vectors stand together; a cell with too many rows, such
as copies of one vector, is dealt further into shards. Each shard's tree is built once. It splits at medians and
keeps the tight bounding box of every node. From a box follows the highest inner product that a query can reach
in it, so a search visits the best boxes first and stops when none can beat the k-th best score so far.

That score travels: each query is first searched in its own shard, and only cells whose box can reach the k-th
score found there get the query. Queries move to the trees; a tree moves only once for every SLICE queries.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from railmine.session import cut_lineage

#: Vectors of a shard and of a tree's leaf, and queries that a task searches in one tree.
SHARD, LEAF, SLICE = 8192, 256, 65536
#: Cells at most, and sampled vectors for each cell whose medians split them.
CELLS, SAMPLED = 1024, 32
#: Tasks of a search at most; each works through its trees one by one.
TASKS = 8192
FOUND = "row long, query_id long, vec_id long, score long"


class BoxTree:
    """A KD-tree over integer vectors: nodes in an array, children of node n at 2n + 1 and 2n + 2."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        depth = max(0, int(np.ceil(np.log2(max(len(ids), 1) / LEAF))))
        self.lo = np.zeros((2 ** (depth + 1) - 1, vectors.shape[1]))
        self.hi = np.zeros_like(self.lo)
        self.first_leaf = 2**depth - 1
        self.leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [None] * (self.first_leaf + 1)
        self._split(0, rows, ids, vectors)

    def _split(self, node: int, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.lo[node], self.hi[node] = vectors.min(axis=0), vectors.max(axis=0)
        if node >= self.first_leaf:
            self.leaves[node - self.first_leaf] = rows, ids, vectors
            return
        widest = int(np.argmax(self.hi[node] - self.lo[node])) if vectors.shape[1] else 0
        half = len(ids) // 2
        order = np.argpartition(vectors[:, widest], half) if vectors.shape[1] else np.arange(len(ids))
        for child, part in ((2 * node + 1, order[:half]), (2 * node + 2, order[half:])):
            self._split(child, rows[part], ids[part], vectors[part])

    def search(self, query: np.ndarray, own: int, k: int, least: float, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best vectors that score ``least`` or more, leaving out the row ``own``."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= least:
            node = heapq.heappop(queue)[1]
            if node < self.first_leaf:
                for child in (2 * node + 1, 2 * node + 2):
                    if bounds[child] >= least:
                        heapq.heappush(queue, (-bounds[child], child))
                continue
            rows, leaf, vectors = self.leaves[node - self.first_leaf]
            new = vectors @ query
            good = np.flatnonzero(new >= least)
            good = good[rows[good] != own]
            if len(good):
                ids, scores = np.r_[ids, leaf[good]], np.r_[scores, new[good]]
                if len(ids) >= k:
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                    least = max(least, scores[-1])
        return ids, scores

    def search_all(self, rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> dict[str, np.ndarray]:
        """What ``search`` finds for each query, as columns."""
        bounds = reach(queries, self.lo, self.hi)
        found = [self.search(q, own, k, low, b) for q, own, low, b in zip(queries, rows, least, bounds)]
        counts = [len(f[0]) for f in found]
        join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
        return {
            "row": np.repeat(rows, counts), "query_id": np.repeat(ids, counts),
            "vec_id": join([f[0] for f in found]), "score": join([f[1].astype(np.int64) for f in found]),
        }


def reach(queries: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """The highest inner product that each query can have with a vector in each box."""
    return np.maximum(queries, 0) @ hi.T + np.minimum(queries, 0) @ lo.T


def integer_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector) with floor(scale * x) of each component of ``table(vec_id, embedding)``.

    Rows without an id, null vectors and those with a null, infinite or undefined component are left out.
    Rows that are equal in id and vector count once; other rows with a common id all stay. Other columns are ignored.
    """
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    vector = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    rows = table.where("vec_id is not null and embedding is not null").where(whole)
    return rows.select("vec_id", vector.alias("vector")).distinct()


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has vec_id and an array of integers, ``vector``; shorter vectors count as padded with zeros.
    Ties go to the smaller vec_id. With fewer than ``k`` other vectors, all are returned. Where rows share a
    vec_id, each is a query of its own with its own ranks, and a candidate for the others.
    """
    vectors = cut_lineage(vectors.select("vec_id", "vector", is_query.alias("query"), F.monotonically_increasing_id().alias("row")))
    size = vectors.agg(F.count("*"), F.count_if("query"), F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    width, small = size[2] or 0, -(2**15) <= (size[3] or 0) and (size[4] or 0) < 2**15
    vectors = vectors.withColumn("vector", F.col("vector").cast("array<smallint>" if small else "array<bigint>"))
    vectors = vectors.withColumn("cell", _cell(vectors, size[0], width))
    counts = {r["cell"]: r["count"] for r in vectors.groupBy("cell").count().collect()}
    shards = F.lit([counts.get(c, 0) // (2 * SHARD) + 1 for c in range(max(counts, default=0) + 1)])
    vectors = vectors.withColumn("part", F.pmod(F.xxhash64("row"), F.get(shards, F.col("cell"))))
    total = sum(n // (2 * SHARD) + 1 for n in counts.values())

    def plant(table: pa.Table) -> pa.Table:
        rows, ids, matrix = _matrix(table, width)
        tree, asks = BoxTree(rows, ids, matrix), np.asarray(table["query"].combine_chunks().fill_null(False).to_numpy(zero_copy_only=False), bool)
        found = tree.search_all(rows[asks], ids[asks], matrix[asks], k, np.full(asks.sum(), -np.inf))
        columns = found | {"lo": tree.lo[0].astype(np.int64), "hi": tree.hi[0].astype(np.int64)}
        tree.leaves = [(r, i, v.astype(np.int16 if small else np.int64)) for r, i, v in tree.leaves]
        place = {"cell": table["cell"][:1], "part": table["part"][:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())}
        return pa.table(place | {c: pa.array([v], pa.list_(pa.int64())) for c, v in columns.items()})

    lists = ", ".join(f"{c} array<bigint>" for c in ("row", "query_id", "vec_id", "score", "lo", "hi"))
    dealt = vectors.repartition(min(4 * total + 1, TASKS), "cell", "part").groupBy("cell", "part")
    trees = cut_lineage(dealt.applyInArrow(plant, f"cell int, part bigint, tree binary, {lists}"))
    seen = trees.select(F.inline(F.arrays_zip("row", "query_id", "vec_id", "score")))

    kth = seen.groupBy("row").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") >= k).select("row", "least")
    queries = vectors.where("query").join(kth, "row", "left").select("row", "vec_id", "vector", "least", F.struct("cell", "part").alias("home"))
    slices = size[1] // SLICE + 1
    schema = StructType([*queries.schema, StructField("cells", ArrayType(IntegerType()))])
    sent = queries.mapInArrow(_reached_cells(_boxes(trees, width), width), schema).withColumn("cell", F.explode("cells"))
    sent = sent.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.get(shards, F.col("cell")).cast("long") - 1)))
    sent = sent.where(F.struct("cell", "part") != F.col("home")).withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(slices)))
    grown = trees.select("cell", "part", "tree", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"))

    def search(tree: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(tree) or not len(asked):
            return pa.table({c: pa.array([], pa.int64()) for c in ("row", "query_id", "vec_id", "score")})
        known = pickle.loads(tree["tree"][0].as_py())
        known.leaves = [(r, i, v.astype(float)) for r, i, v in known.leaves]
        rows, ids, matrix = _matrix(asked, width)
        least = asked["least"].cast(pa.float64()).fill_null(-np.inf).to_numpy()
        return pa.table(known.search_all(rows, ids, matrix, k, least))

    keys = ["cell", "part", "slice"]
    left, right = (t.repartition(min(4 * total * slices + 1, TASKS), *keys).groupBy(*keys) for t in (grown, sent.select(*keys, "row", "vec_id", "vector", "least")))
    found = seen.union(left.cogroup(right).applyInArrow(search, FOUND))
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _cell(vectors: DataFrame, count: int, width: int) -> Column:
    """The cell of ``vector``: where median splits of a bounded sample lead it."""
    depth = int(np.ceil(np.log2(min(max(count / SHARD, 1), CELLS)))) if width else 0
    if not depth:
        return F.lit(0)
    share = min(1.0, SAMPLED * 2**depth / count)
    picked = vectors.where(F.pmod(F.xxhash64("row", F.lit(5)), F.lit(1 << 30)) < int(share * (1 << 30))).select("row", "vec_id", "vector")
    sample = _matrix(picked.toArrow(), width)[2]
    axes, cuts, parts = [], [], [sample]
    for node in range(2**depth - 1):
        part = parts[node]
        axis = int(np.argmax(part.max(axis=0) - part.min(axis=0))) if len(part) else 0
        cut = int(np.median(part[:, axis])) if len(part) else 0
        axes.append(axis)
        cuts.append(cut)
        parts += [part[part[:, axis] < cut], part[part[:, axis] >= cut]]
    above = lambda node: F.coalesce(F.get("vector", F.get(F.lit(axes), node)), F.lit(0)) >= F.get(F.lit(cuts), node)
    leaf = F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(0), lambda node, _: 2 * node + 1 + above(node).cast("int"))
    return leaf - (2**depth - 1)


def _boxes(trees: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cells and the lowest and highest components of their vectors: at most CELLS boxes."""
    sides = trees.select("cell", F.posexplode(F.arrays_zip("lo", "hi"))).groupBy("cell", "pos")
    sides = sides.agg(F.min("col.lo").alias("lo"), F.max("col.hi").alias("hi")).toPandas().sort_values(["cell", "pos"])
    cells = np.array(sorted(r["cell"] for r in trees.select("cell").distinct().collect()), np.int32)
    return cells, *(sides[c].to_numpy(float).reshape(len(cells), width) for c in ("lo", "hi"))


def _reached_cells(boxes: tuple[np.ndarray, np.ndarray, np.ndarray], width: int):
    cells, lo, hi = boxes

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = batch.column("least").cast(pa.float64()).fill_null(-np.inf).to_numpy(zero_copy_only=False)
            good = reach(_matrix(batch, width)[2], lo, hi) >= least[:, None]
            yield batch.append_column("cells", pa.array([cells[g] for g in good], pa.list_(pa.int32())))

    return add_cells


def _matrix(table: pa.Table | pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows' numbers, their ids and their vectors, padded with zeros."""
    vectors = table["vector"]
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.asarray(vectors.value_lengths(), np.int64)
    out = np.zeros((len(sizes), width))
    at = np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[at] = vectors.flatten().to_numpy(zero_copy_only=False)
    return table["row"].to_numpy(), table["vec_id"].to_numpy(), out
