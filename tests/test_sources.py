"""Readers, CSV round trips, batch ingest and streaming ingest."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from railmine.sources import csv
from railmine.sources.tables import current_reports, versions


def test_versions_and_current(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "x"), ("a", 2, "y"), ("b", 1, None), ("b", 1, None)],
        "report_key string, revision int, v string",
    )
    assert versions(df).count() == 3
    got = sorted(tuple(r) for r in current_reports(df).collect())
    assert got == [("a", 2, "y"), ("b", 1, None)]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up rows with quotes, commas, line breaks, padding, non-ASCII text, empty text and nulls.
    rows = [("a,b", ' x "q" ', None, "", "line1\nline2", "Núñez ß"), ("", "  ", "\t", None, '"', "x")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string, c5 string, c6 string")
    path = str(tmp_path / "stage")
    csv.write_csv(df, path)
    back = csv.read_csv_text(spark, path)
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert csv.read_csv_text(spark, path, columns=["c5"]).count() == 2


def test_one_csv_file_is_read_by_many_tasks(spark, tmp_path):
    # Made-up rows; some fields hold line breaks and quotes, and some reach over several parts of the file.
    texts = ["plain", 'two\nlines, "quoted"', "\n\n", "", None, 'say ""', "x" * 3000, "a\nb," * 2500, "Windows\r\nline", " padded "]
    rows = [(i, texts[i * 7 % 10], texts[i * 3 % 10] or "-") for i in range(400)]
    folder = tmp_path / "one"
    csv.write_csv(spark.createDataFrame(rows, "id int, a string, b string").coalesce(1), str(folder))
    (file,) = folder.glob("part-*.csv")
    want = sorted(((str(i), a, b) for i, a, b in rows), key=str)
    for size in ("2000", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            back = csv.read_csv_text(spark, str(file))
            tasks = back.rdd.getNumPartitions()
            assert sorted(map(tuple, back.collect()), key=str) == want
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert size != "2000" or tasks > 50


def test_csv_missing_words_and_single_lines(spark, tmp_path):
    path = tmp_path / "plain.csv"
    path.write_bytes(b'a;b;c;d\r\n1;NA;x;007\r\n\r\n"-2";;"";8\r\n;5; NA;NULL')
    back = csv.read_csv_inferred(spark, str(path), ";", multi_line=False)
    assert [t for _, t in back.dtypes] == ["int", "int", "string", "int"]
    assert back.collect() == [(1, None, "x", 7), (-2, None, None, 8), (None, 5, " NA", None)]
    assert csv.read_csv_text(spark, str(path), ";", ["c", "d"]).collect() == [("x", "007"), ("", "8"), (" NA", "NULL")]
    assert csv.read_csv_text(spark, str(path), ";", ["d"], missing_words=["NULL"]).collect()[2] == (None,)


def test_csv_typed_and_inferred(spark, tmp_path):
    df = spark.createDataFrame([("k1", 1, 5, " 12 "), ("k2", 2, None, "UNK")], "report_key string, revision int, speed int, t string")
    path = str(tmp_path / "inferred")
    csv.write_csv(df, path)
    back = csv.read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["string", "int", "int", "string"]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
