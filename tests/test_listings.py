"""Listings of itemsets and rules, and columns picked by type: content and order."""

from __future__ import annotations

import json

import pytest

from railmine import presets
from railmine.operators import columns
from railmine.plans import profiling

RULES = "antecedent array<string>, consequent array<string>, confidence double, lift double, support double"


@pytest.fixture
def rules(spark):
    rows = [(["b", "a"], ["y"], 0.5, 1.5, 0.1), (["a"], ["z"], 0.25, 1.0, 0.2), (["a"], ["É"], 1.0, 2.0, 0.3), (["B"], ["y"], 0.75, 1.25, 0.4)]
    return spark.createDataFrame(rows, RULES).repartition(3)


def test_types_part_the_columns_in_table_order(spark):
    df = spark.createDataFrame([("x", 1, None, 2.0), ("x", 1, None, 2.0)], "t string, n int, `u.v` string, d double")
    assert columns.select_by_type(df).columns == ["n", "d"] and columns.select_by_type(df, text=True).columns == ["t", "u.v"]
    assert [tuple(r) for r in columns.select_by_type(df).collect()] == [(1, 2.0)] * 2


def test_measures_are_no_text_once_they_are_read(spark, small):
    assert set(profiling.select_by_type(spark, small).columns) == {presets.REVISION, presets.RECEIVED_AT, *presets.MEASURES}
