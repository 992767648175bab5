"""Table profiling: shape, null and missing counts, distinct values and frequencies.

Every per-column statistic is computed for all columns in one pass. Null and missing values are plain
counts, one for each column, so a task sends a single row. For distinct values, the table is unpivoted to
``(column_name, value)`` and aggregated by both; the aggregation runs map-side first, so a column with few
values collapses before the shuffle, and long texts are shuffled as digests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from railmine.functions.text import as_column, normalize_name
from railmine.operators.ranking import row_numbers
from railmine.session import cut_lineage

#: Longer texts are told apart by digest. A digest is longer too, so it never equals a text that is kept.
LONG = 60


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (bigint) and ``columns`` (int)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).alias("columns"))


def _long_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(k, v)``: one row per (row, column) with the value as text, nulls kept.

    The text form is exact for strings, integers and timestamps (microseconds included), and only
    a string column can hold the empty string. Texts of more than LONG bytes become their digests.
    """
    cols = list(df.columns) if columns is None else list(columns)
    # Times count as microseconds: as text, two times an hour apart look alike when clocks go back.
    exact = lambda c: F.unix_micros(as_column(c)) if df.schema[c].dataType.typeName() == "timestamp" else as_column(c)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("k"), exact(c).cast("string").alias("v")) for c in cols]))
    value = F.when(F.octet_length("p.v") > LONG, F.sha2("p.v", 256)).otherwise(F.col("p.v")).alias("v")
    return df.select(pairs.alias("p")).select("p.k", value)


def _ordered(df: DataFrame, stats: DataFrame, fill: dict[str, object]) -> DataFrame:
    """One row per column of ``df`` in table order, with zeros for columns that had no rows."""
    names = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    out = names.join(stats.withColumnRenamed("k", "column_name"), "column_name", "left")
    return out.fillna(fill).orderBy("position")


def _count_columns(df: DataFrame, name: str, filled: Callable[[StructField], Column]) -> DataFrame:
    """One row per column: ``column_name`` and, as ``name``, the rows in which its ``filled`` value is null."""
    rows = F.count(F.lit(1))
    counts = df.agg(*[(rows - F.count(filled(f))).alias(str(i)) for i, f in enumerate(df.schema.fields)])
    pairs = [F.struct(F.lit(f.name).alias("column_name"), F.col(str(i)).alias(name)) for i, f in enumerate(df.schema.fields)]
    return counts.select(F.inline(F.array(*pairs)))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``nulls``. Empty strings are not null."""
    return _count_columns(df, "nulls", lambda f: as_column(f.name))


def missing_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``missing`` (null, or exactly '' for text columns)."""
    is_text = lambda f: isinstance(f.dataType, StringType)
    return _count_columns(df, "missing", lambda f: F.nullif(as_column(f.name), F.lit("")) if is_text(f) else as_column(f.name))


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``distinct_values`` (non-null, compared exactly)."""
    pairs = _long_text(df, columns).where(F.col("v").isNotNull()).distinct()
    counts = pairs.groupBy("k").agg(F.count(F.lit(1)).alias("distinct_values"))
    return _ordered(df, counts, {"distinct_values": 0}).select("column_name", "distinct_values")


def profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``data_type``, ``rows``, ``nulls``, ``missing``, ``distinct_values``.

    One unpivot feeds two aggregations: first by (column, value) with a count, then by column. Row,
    null and empty counts are sums of those counts, and the distinct count is the number of non-null
    values, so every statistic of every column comes out of one pass over the table.
    """
    values = _long_text(df).groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    stats = values.groupBy("k").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(F.lit(0))).alias("nulls"),
        F.sum(F.when(F.col("v").isNull() | (F.col("v") == F.lit("")), F.col("n")).otherwise(F.lit(0))).alias("missing"),
        F.count(F.col("v")).alias("distinct_values"),
    )
    return _ordered(df, stats, {"rows": 0, "nulls": 0, "missing": 0, "distinct_values": 0}).select(
        "column_name",
        "data_type",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("missing").cast("bigint").alias("missing"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column`` compared exactly, with one null row if any value is null."""
    return df.select(as_column(column).alias("value")).distinct()


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value: ``value``, ``count`` and ``rank`` (count descending, value ascending).

    Counting runs map-side first, so a hot value is pre-aggregated before the shuffle. The counts are
    sorted in ranges of (count, value) and numbered in that order, so many values with one count are
    ranked in many tasks.
    """
    counts = (
        df.where(as_column(column).isNotNull())
        .groupBy(as_column(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "value")
    )
    ranked = row_numbers(cut_lineage(counts), "rank")
    return ranked.select("value", "count", F.col("rank").cast("int").alias("rank"))


def distinct_name_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: distinct non-null raw values (``before``) and distinct name keys (``after``).

    The key is computed once per distinct raw value, after the first aggregation.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("k"), as_column(c).alias("v")) for c in columns])).alias("p")
    ).select("p.k", "p.v").where(F.col("v").isNotNull())
    raw = long.distinct()
    keyed = raw.withColumn("key", normalize_name("v"))
    counted = keyed.groupBy("k").agg(
        F.count(F.lit(1)).alias("before"), F.count_distinct("key").alias("after")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "k string")
    return names.join(counted, "k", "left").select(
        F.col("k").alias("column_name"),
        F.coalesce("before", F.lit(0)).cast("bigint").alias("before"),
        F.coalesce("after", F.lit(0)).cast("bigint").alias("after"),
    )
