"""Reshaping and ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmine.functions.text import as_column


def wide_to_long(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name: str = "feature",
    value: str = "value",
) -> DataFrame:
    """One row per (row, column): the ids, the column name and its value, nulls kept.

    The columns must share one type; cast them first (mixed types fail to unpivot).
    """
    return df.unpivot(list(ids), list(columns), name, value)


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (ascending); a top-k that Spark runs as TakeOrderedAndProject."""
    return df.orderBy(*[as_column(c).asc() for c in order]).limit(n)


def array_key(c: str, sep: str = "|") -> F.Column:
    """Items of an array joined by ``sep``: a total order for sorting arrays of text."""
    return F.array_join(as_column(c), sep)
