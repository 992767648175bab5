"""Fragments of the reference SQL (DuckDB dialect) that states what a query returns.

Each query's SQL is a constant at the end of the module that holds the query, written independently of
the Spark code; the tests run it with DuckDB over the same Parquet tables and compare.
"""

from __future__ import annotations

from railmine import presets

REPORT_COLUMNS = [presets.REPORT_KEY, presets.REVISION, presets.RECEIVED_AT] + presets.REPORT_TEXT_COLUMNS


def num(c: str) -> str:
    """SQL reading text as a decimal number truncated toward zero, null outside 32-bit range or unreadable."""
    return f"TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS INTEGER)"


def code(c: str) -> str:
    """SQL reading a trimmed run of digits (optionally signed) as an integer."""
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"


def name_key(c: str) -> str:
    """SQL name key: delete space, dot and hyphen, upper-case (sharp s as SS), abbreviate street words."""
    s = f"upper(replace(replace(replace(replace({c}, ' ', ''), '.', ''), '-', ''), 'ß', 'ss'))"
    for old, new in presets.STREET_ABBREVIATIONS:
        s = f"replace({s}, '{old}', '{new}')"
    return s


VERSIONS = "(SELECT * FROM crossing_reports QUALIFY row_number() OVER (PARTITION BY report_key, revision) = 1)"
CURRENT = (
    "(SELECT * FROM crossing_reports "
    "QUALIFY row_number() OVER (PARTITION BY report_key ORDER BY revision DESC) = 1)"
)
#: County code c of state s after the changes to the code list.
COUNTY_REMAPPED = (
    "CASE WHEN s = 12 AND c = 25 THEN 86 WHEN s = 51 AND c = 515 THEN 19 WHEN s = 51 AND c = 560 THEN 5 "
    "WHEN s = 51 AND c = 780 THEN 83 WHEN s = 2 AND c = 231 THEN 230 ELSE c END"
)
