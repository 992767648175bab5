"""Text expressions: name keys, keyword flags and white-space trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from railmine import presets


def quote(name: str) -> str:
    """Back-quote a column name so spaces, dots, slashes and hyphens are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(c: Column | str) -> Column:
    """A Column for ``c``; a string is a column name and is quoted, never parsed."""
    return F.col(quote(c)) if isinstance(c, str) else c


def normalize_name(
    c: Column | str,
    deleted: str = presets.NAME_DELETED_CHARACTERS,
    replacements: Sequence[tuple[str, str]] = tuple(presets.STREET_ABBREVIATIONS),
) -> Column:
    """Compact upper-case matching key for a free-typed name.

    Deletes every character of ``deleted`` (space, dot and hyphen), upper-cases with full Unicode
    mapping (``ß`` becomes ``SS``), then applies ``replacements`` in order at every occurrence, even
    inside words: ``'Broadway'`` becomes ``BRDWAY``. Tabs and other characters stay; null stays null.
    The result is a fixed point: normalising it again changes nothing.
    """
    key = F.upper(F.translate(as_column(c), deleted, ""))
    for old, new in replacements:
        key = F.replace(key, F.lit(old), F.lit(new))
    return key


def contains_any(c: Column | str, keywords: Sequence[str] = tuple(presets.PTC_KEYWORDS)) -> Column:
    """1 if the text contains any keyword as a case-sensitive substring, else 0; null gives 0."""
    col = as_column(c)
    hit = F.lit(False)
    for word in keywords:
        hit = hit | col.contains(word)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def strip_whitespace(c: Column | str) -> Column:
    """Remove every leading and trailing Unicode white-space character.

    ``trim`` removes only the space character; this also removes tabs, line breaks, no-break
    spaces and the other Unicode separators. Inner characters stay, null stays null and white
    space alone gives the empty string.
    """
    return F.regexp_replace(as_column(c), r"(?U)^\s+|\s+$", "")


def is_missing_text(c: Column | str) -> Column:
    """True where the text is null or exactly the empty string (spaces are a value)."""
    col = as_column(c)
    return col.isNull() | (col == F.lit(""))
