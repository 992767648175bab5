"""Column selection and row filters driven by names, types and missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from railmine.functions.numbers import read_number
from railmine.functions.text import as_column, is_missing_text, quote


def drop_named_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the listed columns; names the table does not have are ignored."""
    present = set(df.columns)
    return df.drop(*[n for n in names if n in present])


def drop_columns_containing(df: DataFrame, marker: str) -> DataFrame:
    """Drop every column whose name contains ``marker`` (case-sensitive)."""
    return df.select(*[as_column(c) for c in df.columns if marker not in c])


def select_by_type(df: DataFrame, text: bool = False) -> DataFrame:
    """Keep the string columns (``text=True``) or all the others, in table order.

    The two choices partition the columns. With no matching column the result has rows but no columns.
    """
    keep = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) == text]
    return df.select(*[as_column(c) for c in keep])


def select_by_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Keep the columns whose name starts with ``prefix`` (case-sensitive, anchored), in table order."""
    return df.select(*[as_column(c) for c in df.columns if c.startswith(prefix)])


def cast_to_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read the listed text columns as integers with :func:`read_number`, in one projection."""
    return df.withColumns({c: read_number(c) for c in columns})


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where no listed column is missing: null, or the empty string for text columns.

    Other text, including junk and spaces, counts as present. The result is a sub-multiset of the input.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    keep = F.lit(True)
    for c in columns:
        missing = is_missing_text(c) if isinstance(types[c], StringType) else as_column(c).isNull()
        keep = keep & ~missing
    return df.where(keep)


def select_quoted(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``select`` by names that may hold spaces, dots or other punctuation."""
    return df.select(*[F.col(quote(c)) for c in columns])
