"""Laws of the safety findings, and small cases that once went wrong."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from railmine.functions.numbers import read_number
from railmine.functions.text import strip_whitespace
from railmine.operators import encode
from railmine.plans import findings
from railmine.plans.cleaning import prepared_features
from railmine.sources.tables import read_reports


def test_crossing_risks_count_every_report(spark, small):
    rows = {r["characteristic"]: r for r in findings.crossing_risk_factors(spark, small).collect()}
    known = prepared_features(read_reports(spark, small)).where("injured is not null").cache()
    assert len(rows) == 34
    for name, r in rows.items():
        if name != "speed_over_60":
            assert r["reports_with"] + r["reports_without"] == known.count()
    want = known.agg(F.expr("count_if(public = 1 and injured >= 3)"), F.expr("count_if(public = 1)")).first()
    assert rows["public"]["risk_with"] == pytest.approx(want[0] / want[1])


def test_weather_shares_add_up(spark, small):
    shares = findings.weather_risk_by_state(spark, small).groupBy("state_fips").agg(F.sum("share")).collect()
    assert shares and all(r[1] == pytest.approx(1) for r in shares)


def test_number_text_and_white_space(spark):
    texts = ["12d", "5F", "0x1p3", "NaN", "1e3", " 12.7 ", "-.5", "."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(read_number("t")).collect()] == [None, None, None, None, 1000, 12, 0, None]
    df = spark.createDataFrame([("\u0085  a b\t ",), ("﻿a",)], "t string")
    assert [r[0] for r in df.select(strip_whitespace("t")).collect()] == ["a b", "﻿a"]


def test_levels_that_look_alike_have_columns_of_their_own(spark):
    df = spark.createDataFrame([("a b",), ("a-b",), ("Auto",), ("AUTO",), (None,)], "c string")
    out = encode.one_hot_dummies(df, "c")
    assert out.columns == ["c_AUTO", "c_Auto", "c_a b", "c_a-b"]
    assert sorted(map(tuple, out.collect())) == [(0, 0, 0, 0), (0, 0, 0, 1), (0, 0, 1, 0), (0, 1, 0, 0), (1, 0, 0, 0)]
