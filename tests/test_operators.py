"""DataFrame operators on small hand-made inputs, and the laws they promise."""

from __future__ import annotations

import math

import pytest

from railmine.operators import geo, profile, ranking


def brute_silhouette(points, labels):
    n = len(points)
    total = 0.0
    for i in range(n):
        own = [j for j in range(n) if labels[j] == labels[i] and j != i]
        if not own:
            continue
        a = sum(abs(points[i] - points[j]) for j in own) / len(own)
        b = min(
            sum(abs(points[i] - points[j]) for j in range(n) if labels[j] == c) / labels.count(c)
            for c in set(labels) if c != labels[i]
        )
        if max(a, b) > 0:
            total += (b - a) / max(a, b)
    return total / n


def test_row_numbers_are_a_permutation(spark):
    df = spark.createDataFrame([(i % 5,) for i in range(1000)], "v int").repartition(6)
    got = [r["row_number"] for r in ranking.row_numbers(df).collect()]
    assert sorted(got) == list(range(1, 1001))


def test_profile_laws(spark):
    df = spark.createDataFrame([("a", 1), ("", None), (None, 2), ("a", 2), (" ", None)], "s string, n int")
    got = {r["column_name"]: r for r in profile.profile(df).collect()}
    assert got["s"]["nulls"] == 1 and got["s"]["missing"] == 2 and got["s"]["distinct_values"] == 3
    assert got["n"]["nulls"] == 2 and got["n"]["missing"] == 2 and got["n"]["distinct_values"] == 2
    assert got["s"]["data_type"] == "string" and got["n"]["rows"] == 5


def test_value_counts_rank(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,)], "v string")
    got = [(r["value"], r["count"], r["rank"]) for r in profile.value_counts(df, "v").orderBy("rank").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3)]


def test_running_totals_blocks(spark):
    df = spark.createDataFrame([("g", v, (v % 4) + 1) for v in range(500)] + [("h", 1, 5)], "g string, v int, n int")
    got = {(r["g"], r["v"]): r["running"] for r in ranking.running_totals(df, "g", "v", "n", blocks=8).collect()}
    total = 0
    for v in range(500):
        total += (v % 4) + 1
        assert got[("g", v)] == total
    assert got[("h", 1)] == 5


def test_rows_without_a_county_are_kept_dropped_or_stop_the_job(spark):
    rows = spark.createDataFrame([(1, 1), (1, 2)], "state_fips int, county_fips int")
    lookup = spark.createDataFrame([(1, 1, 5.0, None)], "state_fips int, county_fips int, latitude double, longitude double")
    points = lambda how: sorted(map(tuple, geo.attach_points(rows, lookup, unmatched=how).collect()))
    assert points("null") == [(1, 1, 5.0, None), (1, 2, None, None)] and points("drop") == [(1, 1, 5.0, None)]
    with pytest.raises(Exception, match="codes 1, 2"):
        points("error")
