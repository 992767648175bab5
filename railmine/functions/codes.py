"""Repairs of coded columns: sentinels, constant fills, unified unknowns, county updates, points, labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from railmine import presets
from railmine.functions.numbers import DECIMAL_TEXT, read_integer_code
from railmine.functions.text import as_column


def sentinel_to_null(code: Column | str, sentinel: int = presets.OBSTRUCTION_UNKNOWN) -> Column:
    """The trimmed code as an integer, null if it is not an integer or equals ``sentinel``."""
    value = read_integer_code(code)
    return F.when(value != F.lit(sentinel), value)


def fill_text(c: Column | str, value: str = "Unknown") -> Column:
    """Replace null text with ``value``; the empty string and other text stay."""
    return F.coalesce(as_column(c), F.lit(value))


def fill_code(code: Column | str, value: int = presets.WARNING_CODE_MISSING) -> Column:
    """The trimmed code as an integer with null replaced by ``value``; other text gives null."""
    col = as_column(code)
    return F.when(col.isNull(), F.lit(value)).otherwise(read_integer_code(col))


def unify_unknown_code(
    code: Column | str,
    unknown: int = presets.WARNING_LOCATION_UNKNOWN,
    spellings: tuple[str, ...] = ("0", "N"),
) -> Column:
    """Merge the spellings of an unknown code into ``unknown``.

    Null, the listed spellings (after trimming) and any text read as the integer 0 become
    ``unknown``; other integers are kept and other text gives null.
    """
    col = as_column(code)
    trimmed = F.trim(col)
    value = read_integer_code(col)
    return (
        F.when(col.isNull() | trimmed.isin(*spellings) | (value == F.lit(0)), F.lit(unknown))
        .otherwise(value)
    )


def remap_county(
    state: Column | str,
    county: Column | str,
    mapping: Mapping[tuple[int, int], int] = presets.RETIRED_COUNTIES,
) -> Column:
    """The county code, updated where (state, county) is a retired pair of ``mapping``.

    Both inputs are integer columns. The update is idempotent because no successor code is itself
    retired.
    """
    s, c = as_column(state), as_column(county)
    out = None
    for (old_state, old_county), new_county in mapping.items():
        hit = (s == F.lit(old_state)) & (c == F.lit(old_county))
        out = F.when(hit, F.lit(new_county)) if out is None else out.when(hit, F.lit(new_county))
    return c if out is None else out.otherwise(c)


def split_point(point: Column | str) -> tuple[Column, Column]:
    """Split a ``'latitude, longitude'`` text at its first comma into two doubles.

    Each part is trimmed and read as a double; a null point, a missing comma or an unreadable part
    gives null for that part.
    """
    col = as_column(point)
    has_comma = F.instr(col, ",") > 0
    lat = F.when(has_comma, F.substring_index(col, ",", 1))
    lon = F.when(has_comma, F.substr(col, F.instr(col, ",") + F.lit(1)))
    return (_read_double(lat), _read_double(lon))


def _read_double(c: Column) -> Column:
    text = F.trim(c)
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def bucket_label(bucket: Column | str, labels: Mapping[int, str] = presets.BUCKET_LABELS) -> Column:
    """Ordinal label of a decile bucket index; any other value, including null, gives null."""
    pairs = []
    for k, v in sorted(labels.items()):
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), as_column(bucket))


def item_token(feature: Column | str, label: Column | str) -> Column:
    """``<feature>_<label>``; a null label gives null, never a bare prefix."""
    f = F.lit(feature) if isinstance(feature, str) else feature
    return F.concat(f, F.lit("_"), as_column(label))
