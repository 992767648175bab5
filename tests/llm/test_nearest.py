"""Top-k search against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from railmine.llm import nearest


@pytest.mark.parametrize("shard, queries", [(8192, 65536), (60, 4), (5, 65536)])
def test_equals_all_inner_products(spark, monkeypatch, shard, queries):
    monkeypatch.setattr(nearest, "SHARD", shard)
    monkeypatch.setattr(nearest, "SLICE", queries)
    monkeypatch.setattr(nearest, "LEAF", 8)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=6), 1)]) for i in range(300)]
    rows += [(300, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (320, [float("nan")] * 6), (340, [float("inf")] * 6), (360, None), (None, [1.0] * 6), (380, []), (400, [2.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + rows[:40]], "vec_id long, embedding array<float>, score int")
    got = nearest.top_neighbours(nearest.integer_vectors(table), F.col("vec_id") % 20 == 0).collect()
    kept = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in kept:
        if q % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items() if i != q)[:20]
            want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    find = lambda t: sorted(map(tuple, nearest.top_neighbours(nearest.integer_vectors(t), F.lit(True)).collect()))
    assert find(table) == [(0, 1, 1, 8192), (1, 1, 0, 8192)]
    assert find(table.limit(0)) == []


def test_rows_with_a_common_id_all_count(spark):
    rows = [(0, [1.0]), (0, [2.0]), (0, [2.0]), (1, [3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.top_neighbours(nearest.integer_vectors(table), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 12288), (0, 1, 1, 24576), (0, 2, 0, 8192), (0, 2, 0, 8192)]


def test_copies_of_one_vector_are_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 20)
    table = spark.range(400).select(F.col("id").alias("vec_id"), F.when(F.col("id") % 4 > 0, F.array(F.lit(1.0), F.lit(1.0))).otherwise(F.array(F.col("id") / -100, F.lit(0.5))).alias("embedding"))
    got = nearest.top_neighbours(nearest.integer_vectors(table), F.col("vec_id") == 1, 3).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 8192), (1, 2, 3, 8192), (1, 3, 5, 8192)]


def test_far_cells_are_not_searched():
    lo, hi = np.array([[0.0, 0.0], [-9.0, -9.0]]), np.array([[9.0, 9.0], [-1.0, -1.0]])
    assert nearest.reach(np.array([[1.0, 2.0], [-1.0, 0.0]]), lo, hi).tolist() == [[27.0, -3.0], [0.0, 9.0]]
