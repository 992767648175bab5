"""CSV input and output that round-trips text exactly, in as many tasks as a file has parts.

Spark's CSV defaults lose information: the writer trims surrounding spaces, and without an escape
character a doubled quote inside a field is not read back. These helpers always quote with '"',
escape quotes by doubling, keep surrounding white space, write null as an empty field and the empty
string as ``""``, and read the two back apart.

Fields may hold line breaks, and Spark reads a file with such fields in a single task. Here, lines are
read in parallel instead. Whether a part of a file begins inside a quoted field follows from the number
of quotes before it, so a first pass counts the quotes of each part. A second one joins lines into
records, and Spark's parser takes these apart. A field that holds a quote must be quoted itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# A quoted empty field is read as this mark and then turned back into the empty string, because
# Spark reads a field equal to the null value (here the empty text) as null.
EMPTY_MARK = "\u0000"
#: Words that commonly stand for a missing value, as spreadsheets and data tools write them.
MISSING_WORDS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN",
    "None", "n/a", "nan", "null",
)

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}

#: What a task knows of a record: all of it, or one of its parts in a part of the file.
_WHOLE, _END, _MIDDLE, _BEGIN = range(4)


def header_columns(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Column names from the header (reads only the header line)."""
    reader = spark.read.format("csv").option("sep", sep).options(**_COMMON)
    return list(reader.option("inferSchema", "false").load(path).columns)


def _records(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """(record): the text of each record of the files at ``path``, without their headers."""
    part = ["file", "start", "length"]
    of_part = [F.col(f"_metadata.{c}").alias(name) for c, name in zip(("file_path", "file_block_start", "file_block_length"), part)]
    lines = spark.read.option("lineSep", "\n").text(path).select("value", *of_part)
    if multi_line:
        quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
        # One row for each part of a file.
        before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
        parts = lines.groupBy(*part).agg(F.sum(quotes).alias("quotes"))
        parts = parts.select(*part, (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))
        lines = lines.join(F.broadcast(parts), part, "left")
        changed = F.raise_error(F.lit("the file was cut differently in the second pass; read it again"))
        lines = lines.withColumn("inside", F.coalesce("inside", changed.cast("boolean")))
    else:
        lines = lines.withColumn("inside", F.lit(None).cast("boolean"))
    joined = lambda whole: lines.mapInArrow(partial(_join_lines, whole=whole), "file string, start long, kind int, record string")
    if not multi_line:
        return joined(True).where("record != ''").select("record")
    # A record that reaches over parts of the file is put together from one piece of each. These few come from a pass of their own.
    cut = joined(False)
    begun = F.count_if(F.col("kind") == _BEGIN).over(Window.partitionBy("file").orderBy("start", "kind"))
    cut = cut.withColumn("number", begun).groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "record"))).alias("pieces"))
    cut = cut.select(F.array_join("pieces.record", "\n").alias("record"))
    return joined(True).select("record").union(cut).where("record != ''")


def _join_lines(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """The whole records in each part of a file, or else the pieces of records that other parts share, from its lines in order."""
    part, known, inside, begun, header, waiting = None, None, False, False, False, []

    def rest() -> list[tuple]:
        """What is left of a part: the beginning of a record, or the middle of one that began earlier."""
        return [(*part, _BEGIN if begun else _MIDDLE, "\n".join(waiting))] if waiting and not whole else []

    for batch in batches:
        rows = []
        files, starts = batch.column("file").to_pylist(), batch.column("start").to_pylist()
        lines, quotes = batch.column("value").to_pylist(), pc.count_substring(batch.column("value"), '"').to_numpy()
        cuts = [i for i in range(len(lines)) if i == 0 or (files[i], starts[i]) != (files[i - 1], starts[i - 1])]
        for a, b in zip(cuts, [*cuts[1:], len(lines)]):
            if (files[a], starts[a]) != part:
                rows += rest()
                part, waiting = (files[a], starts[a]), []
                known = batch.column("inside")[a].as_py()
                inside, begun, header = bool(known), not known, starts[a] == 0
            after = (np.cumsum(quotes[a:b]) + inside) % 2 == 1 if known is not None else np.zeros(b - a, bool)
            at = a
            for end in (np.flatnonzero(~after) + a + 1).tolist():
                if begun == whole and not header:
                    record = lines[at] if end == at + 1 and not waiting else "\n".join([*waiting, *lines[at:end]])
                    rows.append((*part, _WHOLE if begun else _END, record.removesuffix("\r")))
                at, begun, header, waiting = end, True, False, []
            waiting += lines[at:b]
            inside = bool(after[-1])
        yield _pieces(rows)
    if part:
        yield _pieces(rest())


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 4
    kinds = {"file": pa.string(), "start": pa.int64(), "kind": pa.int32(), "record": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], names=list(kinds))


def read_csv_text(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    columns: Sequence[str] | None = None,
    missing_words: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read a headed CSV file or folder with every column as nullable text.

    With ``columns``, only those columns are parsed. Fields that equal one of ``missing_words`` are read as null.
    Without ``multi_line``, every line is a record, and the files are read once instead of twice.
    """
    schema = StructType([StructField(n, StringType()) for n in header_columns(spark, path, sep)])
    df = read_csv_typed(spark, path, schema, sep, multi_line)
    df = df if columns is None else df.select(*[_quoted(c) for c in columns])
    return df.select(*[F.when(~_quoted(c).isin(*missing_words), _quoted(c)).alias(c) for c in df.columns]) if missing_words else df


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def read_csv_inferred(
    spark: SparkSession, path: str, sep: str = ",", missing_words: Sequence[str] = MISSING_WORDS, multi_line: bool = True
) -> DataFrame:
    """Read a headed CSV file or folder: columns whose values are all 32-bit integers are int, others text.

    Empty fields and those that equal one of ``missing_words`` are null, quoted or not; a column of nulls alone is int.
    Finding the types takes passes of their own.
    """
    text = read_csv_text(spark, path, sep, missing_words=("", *missing_words), multi_line=multi_line)
    is_other = lambda c: ~c.rlike(r"^[+-]?[0-9]+\z") | c.isNotNull() & c.try_cast("int").isNull()
    other = text.agg(*[F.count_if(is_other(_quoted(c))).alias(str(i)) for i, c in enumerate(text.columns)]).first()
    return text.select(*[_quoted(c) if n else _quoted(c).cast(IntegerType()).alias(c) for c, n in zip(text.columns, other)])


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Read a headed CSV folder with a declared schema (e.g. a stage written by :func:`write_csv`)."""
    declared = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)
    options = _COMMON | {"sep": sep, "emptyValue": EMPTY_MARK, "header": "false"}
    parsed = _records(spark, path, multi_line).select(F.from_csv("record", declared, options).alias("r"))
    return restore_empty(parsed.select("r.*"))


def restore_empty(df: DataFrame) -> DataFrame:
    """Turn the empty-field mark of text columns back into the empty string."""
    restored = lambda c: F.when(c == F.lit(EMPTY_MARK), F.lit("")).otherwise(c)
    return df.withColumns({f.name: restored(_quoted(f.name)) for f in df.schema.fields if isinstance(f.dataType, StringType)})


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as a headed CSV folder with exactly its columns; rerunning replaces the folder."""
    writer = df.write.mode("overwrite").format("csv").option("sep", sep).option("emptyValue", '""')
    for k, v in _COMMON.items():
        if k not in ("multiLine", "mode"):
            writer = writer.option(k, v)
    writer.save(path)
