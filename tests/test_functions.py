"""Column expressions on small hand-made inputs, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railmine.functions import codes, numbers, text


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_read_number(spark):
    values = [" 12  ", "12.7", "-12.7", "1e3", "1,200", "UNK", "", "3000000000", "N/A", "?", "--", "NaN", None]
    got = [r[0] for r in one_col(spark, values).select(numbers.read_number("x")).collect()]
    assert got == [12, 12, -12, 1000, None, None, None, None, None, None, None, None, None]


def test_read_integer_code(spark):
    got = [r[0] for r in one_col(spark, [" 06 ", "6.0", "N", "", "-3", None]).select(numbers.read_integer_code("x")).collect()]
    assert got == [6, None, None, None, -3, None]


def test_cap_keeps_null(spark):
    got = [r[0] for r in one_col(spark, [0, 2, 3, 9, None], "int").select(numbers.cap("x", 3)).collect()]
    assert got == [0, 2, 3, 3, None]


def test_normalize_name(spark):
    values = ["Main Street", "MAIN ST.", "Broadway", "U.S. Highway 36", "-", None, "Straße", "a\tb"]
    got = [r[0] for r in one_col(spark, values).select(text.normalize_name("x")).collect()]
    assert got == ["MAINST", "MAINST", "BRDWAY", "USHWY36", "", None, "STRASSE", "A\tB"]
    again = one_col(spark, got).select(text.normalize_name("x")).collect()
    assert [r[0] for r in again] == got


def test_keyword_flag(spark):
    got = [r[0] for r in one_col(spark, ["PTC active", "no ptc", "Ptc off", None]).select(text.contains_any("x")).collect()]
    assert got == [1, 1, 0, 0]


def test_strip_whitespace(spark):
    values = ["  a b \t", " x\n", "   ", None, "inner  space"]
    got = [r[0] for r in one_col(spark, values).select(text.strip_whitespace("x")).collect()]
    assert got == ["a b", "x", "", None, "inner  space"]


def test_unify_unknown_code(spark):
    got = [r[0] for r in one_col(spark, [None, "0", "N", "2", " 00 ", "x"]).select(codes.unify_unknown_code("x")).collect()]
    assert got == [4, 4, 4, 2, 4, None]


def test_fill_code_and_text(spark):
    df = one_col(spark, [None, "7", "", "ab"])
    assert [r[0] for r in df.select(codes.fill_code("x")).collect()] == [11, 7, None, None]
    assert [r[0] for r in df.select(codes.fill_text("x")).collect()] == ["Unknown", "7", "", "ab"]


def test_sentinel_to_null(spark):
    got = [r[0] for r in one_col(spark, ["9", " 3", None, "x"]).select(codes.sentinel_to_null("x")).collect()]
    assert got == [None, 3, None, None]


def test_remap_county(spark):
    df = spark.createDataFrame([(12, 25), (51, 515), (2, 231), (13, 25), (51, 560), (51, 780)], "s int, c int")
    once = df.select("s", codes.remap_county("s", "c").alias("c"))
    assert [r[1] for r in once.collect()] == [86, 19, 230, 25, 5, 83]
    twice = once.select(codes.remap_county("s", "c"))
    assert [r[0] for r in twice.collect()] == [86, 19, 230, 25, 5, 83]


def test_split_point(spark):
    df = one_col(spark, ["34.5, -115.25", "1,2", None, "no comma", "x, 3"])
    lat, lon = codes.split_point("x")
    got = [(r[0], r[1]) for r in df.select(lat, lon).collect()]
    assert got == [(34.5, -115.25), (1.0, 2.0), (None, None), (None, None), (None, 3.0)]


@pytest.mark.parametrize(
    "bucket,label",
    [(0, "Extremely_Low"), (1, "Very_Low"), (3, "Moderately_Low"), (5, "Moderate"), (7, "Moderately_High"),
     (8, "Very_High"), (9, "Extremely_High"), (10, None), (-1, None), (None, None)],
)
def test_bucket_label(spark, bucket, label):
    assert one_col(spark, [bucket], "int").select(codes.bucket_label("x")).first()[0] == label


def test_item_token_null_label(spark):
    df = one_col(spark, ["High", None])
    assert [r[0] for r in df.select(codes.item_token("speed", "x")).collect()] == ["speed_High", None]


def test_item_token_from_column(spark):
    df = spark.createDataFrame([("speed", "Low")], "m string, l string")
    assert df.select(codes.item_token(F.col("m"), "l")).first()[0] == "speed_Low"
