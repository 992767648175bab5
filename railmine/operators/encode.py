"""One-hot encoding into named 0/1 columns, as one projection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railmine.functions.text import as_column


def indicators(value: Column, levels: Mapping[str, object]) -> dict[str, Column]:
    """``{name: 1 if value equals level else 0}``; a None level matches null. Unlisted values give zeros."""
    out = {}
    for name, level in levels.items():
        hit = value.isNull() if level is None else value.eqNullSafe(F.lit(level))
        out[name] = F.when(hit, F.lit(1)).otherwise(F.lit(0))
    return out


def one_hot_labeled(
    df: DataFrame,
    column: str,
    levels: Mapping[str, object],
    source: Column | None = None,
    drop: bool = True,
) -> DataFrame:
    """Replace ``column`` with one named indicator per level (``{name: value}``).

    ``source`` may repair the column first (e.g. map a sentinel to null). At most one indicator is 1
    per row when the levels are distinct.
    """
    out = df.withColumns(indicators(as_column(column) if source is None else source, levels))
    return out.drop(column) if drop else out


def discover_levels(df: DataFrame, column: str) -> list:
    """The distinct non-null values of a column, sorted: as many as the encoded table has columns for them."""
    found = df.where(as_column(column).isNotNull()).select(as_column(column).alias("v")).distinct().orderBy("v")
    return [r["v"] for r in found.collect()]


def dummy_name(column: str, value: object) -> str:
    """``<column>_<value>``, with the value as it is."""
    return f"{column}_{value}"


def one_hot_dummies(
    df: DataFrame,
    column: str,
    levels: Sequence | None = None,
) -> DataFrame:
    """Replace ``column`` with one 0/1 column per level named ``<column>_<value>``; missing gives all zeros.

    Levels are discovered from the data unless given, so a fitted list can be reused on new data. Values that
    differ only in case have columns of their own.
    """
    found = discover_levels(df, column) if levels is None else list(levels)
    col = as_column(column)
    dummies = [F.when(col == F.lit(v), F.lit(1)).otherwise(F.lit(0)).alias(dummy_name(column, v)) for v in found]
    return df.select(*[as_column(c) for c in df.columns if c != column], *dummies)
