"""Reading numbers and integer codes that were landed as text.

All expressions are built-in Spark SQL, so they stay inside whole-stage code generation and behave
the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railmine.functions.text import as_column

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_number(c: Column | str) -> Column:
    """Read text as a decimal number truncated toward zero, as a 32-bit integer.

    The text is trimmed; ``'12.7'`` gives 12, ``'-12.7'`` gives -12 and ``'1e3'`` gives 1000.
    Empty text, junk, thousands separators, NaN, infinities and values outside the 32-bit range
    give null. Going through ``double`` is what keeps fractions: a direct ``try_cast`` to ``int``
    would turn ``'12.7'`` into null.
    """
    text = F.trim(as_column(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double").try_cast("int"))


def read_integer_code(c: Column | str) -> Column:
    """Read a code as an integer: the trimmed text must be an optionally signed run of digits.

    ``' 06 '`` gives 6; ``'6.0'``, ``'N'`` and the empty string give null, as do values outside
    the 32-bit range.
    """
    trimmed = F.trim(as_column(c))
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("int"))


def cap(c: Column | str, top: int) -> Column:
    """Fold values above ``top`` into ``top``; null stays null (``least`` would turn null into ``top``)."""
    col = as_column(c)
    return F.when(col > F.lit(top), F.lit(top)).otherwise(col)
