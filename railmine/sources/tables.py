"""Declared schemas and readers for the report, county and railroad tables, and the two row views
that most analyses start from.

* **versions**: one row per (report_key, revision). Rows equal in that pair are re-deliveries of
  the same version, so any one of them stands for all.
* **current reports**: one row per report_key, its highest revision.

Both keep the first row per group of a window ordered by revision; Spark runs the group limit on
each map task before the shuffle and again after it, so a re-delivered version never crosses the
network twice. Report keys carry a handful of revisions at most, so neither shuffle can be skewed by
a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from railmine import presets
from railmine.functions.text import as_column

REPORTS_SCHEMA = StructType(
    [
        StructField(presets.REPORT_KEY, StringType()),
        StructField(presets.REVISION, IntegerType()),
        StructField(presets.RECEIVED_AT, TimestampType()),
    ]
    + [StructField(name, StringType()) for name in presets.REPORT_TEXT_COLUMNS]
)

COUNTY_POINTS_SCHEMA = StructType(
    [
        StructField("geoid", StringType()),
        StructField("statefp", StringType()),
        StructField("countyfp", StringType()),
        StructField("county_name", StringType()),
        StructField("namelsad", StringType()),
        StructField("state_name", StringType()),
        StructField("geo_point", StringType()),
        StructField("aland", LongType()),
        StructField("awater", LongType()),
    ]
)

RAILROADS_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in (
            "railroad_code", "railroad_name", "railroad_class", "railroad_type", "smt_grouping",
            "holding_company", "parent_railroad_name", "company_grouping",
        )
    ]
)

SCHEMAS = {
    "crossing_reports": REPORTS_SCHEMA,
    "county_points": COUNTY_POINTS_SCHEMA,
    "railroads": RAILROADS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema (no footer-driven inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crossing_reports")


def read_county_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "county_points")


def read_railroads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "railroads")


def versions(
    reports: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = (presets.REPORT_KEY, presets.REVISION),
) -> DataFrame:
    """One row per report version, keeping ``columns`` (all by default) after the keys.

    The projection comes first, so the shuffle carries only the needed columns.
    """
    cols = _with_keys(reports, columns, keys)
    return _first_per_group(reports.select(*[as_column(c) for c in cols]), list(keys), keys[-1])


def current_reports(
    reports: DataFrame,
    columns: Sequence[str] | None = None,
    key: str = presets.REPORT_KEY,
    order: str = presets.REVISION,
) -> DataFrame:
    """One row per ``key``: the row with the highest ``order``, keeping ``columns`` (all by default).

    Equal rows of the winning revision are copies, so the choice among them does not matter.
    """
    cols = _with_keys(reports, columns, (key, order))
    return _first_per_group(reports.select(*[as_column(c) for c in cols]), [key], order)


def _first_per_group(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The first row of each group by ``order`` descending.

    ``row_number() = 1`` over a window lets Spark plan a group limit on both sides of the shuffle:
    each map task keeps only its best row per key before the exchange, and rows are never compared
    field by field as a ``max(struct(...))`` aggregation would.
    """
    w = Window.partitionBy(*[as_column(k) for k in keys]).orderBy(as_column(order).desc())
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == F.lit(1)).drop("_first")


def _with_keys(df: DataFrame, columns: Sequence[str] | None, keys: Sequence[str]) -> list[str]:
    names = list(df.columns) if columns is None else list(columns)
    return list(keys) + [c for c in names if c not in keys]
