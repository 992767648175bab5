"""Cleaning and feature preparation for the severity analysis.

* ``clean_incidents``: name columns become matching keys and narratives get a positive-train-control
  flag; written as the cleaned stage table.
* ``prepare_features``: crossing codes are repaired and six crossing attributes become 33 named
  indicators beside train speed and injuries; written as the prepared stage table.

The remaining jobs expose each repair on its own, over report versions. Every job takes
``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmine import presets, reference_sql
from railmine.functions import codes, text
from railmine.functions.numbers import read_integer_code, read_number
from railmine.operators import encode
from railmine.operators.geo import checked_broadcast
from railmine.session import new_stage_path
from railmine.sources.tables import current_reports, read_railroads, read_reports, versions

KEYS = [presets.REPORT_KEY, presets.REVISION]


def _versions(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    return versions(read_reports(spark, data_dir), list(columns))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions with the nine name columns turned into matching keys."""
    df = _versions(spark, data_dir, presets.NAMES)
    return df.select(*KEYS, *[text.normalize_name(c).alias(c) for c in presets.NAMES])


def keyword_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions with ``ptc_check``: 1 if the narrative mentions PTC (case-sensitive)."""
    flagged = read_reports(spark, data_dir).withColumn("ptc_check", text.contains_any("narrative"))
    return versions(flagged, ["ptc_check"])


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions with surrounding Unicode white space removed from highway and city names."""
    df = _versions(spark, data_dir, ["highway_name", "city_name"])
    return df.select(*KEYS, *[text.strip_whitespace(c).alias(c) for c in ("highway_name", "city_name")])


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions with the obstruction code as an integer and its 'unknown' code 9 as null."""
    df = _versions(spark, data_dir, ["view_obstruction_code"])
    return df.select(*KEYS, codes.sentinel_to_null("view_obstruction_code").alias("view_obstruction_code"))


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions with missing illumination and signal text as 'Unknown' and a missing warning code as 11."""
    df = _versions(spark, data_dir, ["crossing_illuminated", "warning_connected_to_signal", "crossing_warning_expanded_code_12"])
    return df.select(
        *KEYS,
        codes.fill_text("crossing_illuminated").alias("crossing_illuminated"),
        codes.fill_text("warning_connected_to_signal").alias("warning_connected_to_signal"),
        codes.fill_code("crossing_warning_expanded_code_12").alias("warning_code"),
    )


def unify_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions with the unknown spellings of the warning location merged into code 4."""
    df = _versions(spark, data_dir, ["crossing_warning_location_code"])
    return df.select(*KEYS, codes.unify_unknown_code("crossing_warning_location_code").alias("warning_location"))


def remap_county_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions with integer state and county codes and the county updated for retired codes."""
    df = _versions(spark, data_dir, ["state_code", "county_code"])
    state, county = read_integer_code("state_code"), read_integer_code("county_code")
    return df.select(
        *KEYS,
        state.alias("state_fips"),
        county.alias("county_fips"),
        codes.remap_county(state, county).alias("county_updated"),
    )


OBSTRUCTION_INDICATORS = [f"obstruction_{k}" for k in range(1, 9)] + ["obstruction_unknown"]


def one_hot_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions with the view obstruction code as nine named indicators; null and 9 are 'unknown'."""
    df = with_repaired_codes(_versions(spark, data_dir, PREPARE_SOURCE_COLUMNS))
    ind = crossing_indicators()
    return df.select(*KEYS, *[ind[n].alias(n) for n in OBSTRUCTION_INDICATORS])


def one_hot_dummies(spark: SparkSession, data_dir: str, column: str = "weather_condition") -> DataFrame:
    """Current reports with one 0/1 column per discovered level of ``column``, named ``<column>_<value>``."""
    df = current_reports(read_reports(spark, data_dir), [column])
    return encode.one_hot_dummies(df, column)


REPAIRED_CODES = {
    "_obstruction": lambda: read_integer_code("view_obstruction_code"),
    "_obstruction_missing": lambda: F.col("view_obstruction_code").isNull(),
    "_illuminated": lambda: codes.fill_text("crossing_illuminated"),
    "_side": lambda: codes.unify_unknown_code("crossing_warning_location_code"),
    "_signal": lambda: codes.fill_text("warning_connected_to_signal"),
    "_public": lambda: F.trim(F.col("public_private_code")),
    "_warning": lambda: codes.fill_code("crossing_warning_expanded_code_12"),
}


def with_repaired_codes(df: DataFrame) -> DataFrame:
    """Add the repaired crossing codes once, so each indicator is a plain comparison of one column."""
    return df.withColumns({name: make() for name, make in REPAIRED_CODES.items()})


def _flag(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def crossing_indicators() -> dict[str, Column]:
    """The 33 crossing indicators, in order, over the columns of :func:`with_repaired_codes`."""
    out: dict[str, Column] = {}
    obstruction = F.col("_obstruction")
    for k in range(1, 9):
        out[f"obstruction_{k}"] = _flag(obstruction == F.lit(k))
    out["obstruction_unknown"] = _flag(F.col("_obstruction_missing") | (obstruction == F.lit(presets.OBSTRUCTION_UNKNOWN)))
    for name, value in (("yes", "Yes"), ("no", "No"), ("unknown", "Unknown")):
        out[f"illuminated_{name}"] = _flag(F.col("_illuminated") == F.lit(value))
    for k in range(1, 5):
        out[f"warning_side_{k}"] = _flag(F.col("_side") == F.lit(k))
    for name, value in (("yes", "Yes"), ("no", "No"), ("unknown", "Unknown")):
        out[f"signal_connected_{name}"] = _flag(F.col("_signal") == F.lit(value))
    out["public"] = _flag(F.col("_public") == F.lit("Y"))
    out["private"] = _flag(F.col("_public") == F.lit("N"))
    for k in range(1, 13):
        out[f"warning_{k}"] = _flag(F.col("_warning") == F.lit(k))
    return out


PREPARE_SOURCE_COLUMNS = [
    "train_speed", "total_injured_form_55a", "view_obstruction_code", "crossing_illuminated",
    "crossing_warning_location_code", "warning_connected_to_signal", "public_private_code",
    "crossing_warning_expanded_code_12",
]


def prepared_features(reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Current reports as report_key, train_speed, injured and the 33 indicators (one projection), then ``keep``."""
    current = with_repaired_codes(current_reports(reports, [*PREPARE_SOURCE_COLUMNS, *keep]))
    ind = crossing_indicators()
    return current.select(
        presets.REPORT_KEY,
        read_number("train_speed").alias("train_speed"),
        read_number("total_injured_form_55a").alias("injured"),
        *[c.alias(n) for n, c in ind.items()],
        *keep,
    )


def prepare_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the prepared stage table (overwritten on rerun) and return it read back."""
    path = output or new_stage_path(spark, "prepared")
    prepared_features(read_reports(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def select_feature_set(spark: SparkSession, data_dir: str, preset: str = "reduced_tree") -> DataFrame:
    """Prepared rows as report_key, one feature preset and ``label`` (the injury count); no row dropped."""
    df = prepared_features(read_reports(spark, data_dir))
    return df.select(presets.REPORT_KEY, *presets.FEATURE_PRESETS[preset], F.col("injured").alias("label"))


def cleaned(reports: DataFrame) -> DataFrame:
    """Current reports as report_key, the nine name keys and ``ptc_check``.

    Narratives are searched where they are read, so only the flag is shuffled.
    """
    flagged = reports.withColumn("ptc_check", text.contains_any("narrative"))
    current = current_reports(flagged, [*presets.NAMES, "ptc_check"])
    return current.select(
        presets.REPORT_KEY,
        *[text.normalize_name(c).alias(c) for c in presets.NAMES],
        "ptc_check",
    )


def clean_incidents(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the cleaned stage table (overwritten on rerun) and return it read back."""
    path = output or new_stage_path(spark, "cleaned")
    cleaned(read_reports(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def railroad_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts per railroad name key, matched to the railroad list by the same key.

    Reports are counted per key first (map-side), so only one row per distinct key meets the
    railroad list, which is a fixed reference table broadcast behind a size check.
    """
    keys = (
        read_reports(spark, data_dir)
        .select(text.normalize_name("railroad_name").alias("name_key"))
        .where(F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    railroads = read_railroads(spark, data_dir).select(
        text.normalize_name("railroad_name").alias("name_key"), "railroad_code"
    ).where(F.col("name_key").isNotNull())
    matched = keys.join(checked_broadcast(railroads, 1_000_000), "name_key", "left")
    return matched.select("name_key", "railroad_code", "reports")


# Reference SQL of the queries above, by name.

KEYWORD_FLAG_SQL = f"""
SELECT report_key, revision,
       CASE WHEN contains(narrative, 'PTC') OR contains(narrative, 'ptc') THEN 1 ELSE 0 END AS ptc_check
FROM {reference_sql.VERSIONS}
"""

UNIFY_CODES_SQL = f"""
SELECT report_key, revision,
  CASE WHEN crossing_warning_location_code IS NULL OR trim(crossing_warning_location_code) IN ('0', 'N')
            OR {reference_sql.code('crossing_warning_location_code')} = 0 THEN 4
       ELSE {reference_sql.code('crossing_warning_location_code')} END AS warning_location
FROM {reference_sql.VERSIONS}
"""

FILL_CONSTANT_SQL = f"""
SELECT report_key, revision, coalesce(crossing_illuminated, 'Unknown') AS crossing_illuminated,
       coalesce(warning_connected_to_signal, 'Unknown') AS warning_connected_to_signal,
       CASE WHEN crossing_warning_expanded_code_12 IS NULL THEN 11
            ELSE {reference_sql.code('crossing_warning_expanded_code_12')} END AS warning_code
FROM {reference_sql.VERSIONS}
"""

SENTINEL_TO_NULL_SQL = f"""
SELECT report_key, revision,
       CASE WHEN {reference_sql.code('view_obstruction_code')} = 9 THEN NULL ELSE {reference_sql.code('view_obstruction_code')} END
         AS view_obstruction_code
FROM {reference_sql.VERSIONS}
"""

REMAP_COUNTY_CODES_SQL = f"""
SELECT report_key, revision, s AS state_fips, c AS county_fips, {reference_sql.COUNTY_REMAPPED} AS county_updated
FROM (SELECT report_key, revision, {reference_sql.code('state_code')} AS s, {reference_sql.code('county_code')} AS c FROM {reference_sql.VERSIONS})
"""

ONE_HOT_LABELED_SQL = (
    f"SELECT report_key, revision, "
    + ", ".join(
        f"CASE WHEN {reference_sql.code('view_obstruction_code')} = {k} THEN 1 ELSE 0 END AS obstruction_{k}" for k in range(1, 9)
    )
    + f", CASE WHEN view_obstruction_code IS NULL OR {reference_sql.code('view_obstruction_code')} = 9 THEN 1 ELSE 0 END"
    + f" AS obstruction_unknown FROM {reference_sql.VERSIONS}"
)

NORMALIZE_TEXT_SQL = (
    "SELECT report_key, revision, "
    + ", ".join(f"{reference_sql.name_key(c)} AS {c}" for c in presets.NAMES)
    + f" FROM {reference_sql.VERSIONS}"
)

CLEAN_INCIDENTS_SQL = (
    "SELECT report_key, "
    + ", ".join(f"{reference_sql.name_key(c)} AS {c}" for c in presets.NAMES)
    + ", CASE WHEN contains(narrative, 'PTC') OR contains(narrative, 'ptc') THEN 1 ELSE 0 END AS ptc_check"
    + f" FROM {reference_sql.CURRENT}"
)

RAILROAD_NAME_MATCH_SQL = f"""
WITH k AS (SELECT {reference_sql.name_key('railroad_name')} AS name_key, count(*) AS reports FROM crossing_reports
           WHERE railroad_name IS NOT NULL GROUP BY 1),
r AS (SELECT {reference_sql.name_key('railroad_name')} AS name_key, railroad_code FROM railroads)
SELECT k.name_key, r.railroad_code, k.reports::BIGINT AS reports FROM k LEFT JOIN r USING (name_key)
"""


def _flag_sql(cond: str) -> str:
    return f"CASE WHEN {cond} THEN 1 ELSE 0 END"


_WARNING_SIDE_SQL = (
    "CASE WHEN crossing_warning_location_code IS NULL OR trim(crossing_warning_location_code) IN ('0', 'N') "
    f"OR {reference_sql.code('crossing_warning_location_code')} = 0 THEN 4 ELSE {reference_sql.code('crossing_warning_location_code')} END"
)

_WARNING_CODE_SQL = f"CASE WHEN crossing_warning_expanded_code_12 IS NULL THEN 11 ELSE {reference_sql.code('crossing_warning_expanded_code_12')} END"

_INDICATOR_SQL = {
    **{f"obstruction_{k}": _flag_sql(f"{reference_sql.code('view_obstruction_code')} = {k}") for k in range(1, 9)},
    "obstruction_unknown": _flag_sql(f"view_obstruction_code IS NULL OR {reference_sql.code('view_obstruction_code')} = 9"),
    **{
        f"illuminated_{n}": _flag_sql(f"coalesce(crossing_illuminated, 'Unknown') = '{v}'")
        for n, v in (("yes", "Yes"), ("no", "No"), ("unknown", "Unknown"))
    },
    **{f"warning_side_{k}": _flag_sql(f"({_WARNING_SIDE_SQL}) = {k}") for k in range(1, 5)},
    **{
        f"signal_connected_{n}": _flag_sql(f"coalesce(warning_connected_to_signal, 'Unknown') = '{v}'")
        for n, v in (("yes", "Yes"), ("no", "No"), ("unknown", "Unknown"))
    },
    "public": _flag_sql("trim(public_private_code) = 'Y'"),
    "private": _flag_sql("trim(public_private_code) = 'N'"),
    **{f"warning_{k}": _flag_sql(f"({_WARNING_CODE_SQL}) = {k}") for k in range(1, 13)},
}

PREPARE_FEATURES_SQL = (
    f"SELECT report_key, {reference_sql.num('train_speed')} AS train_speed, {reference_sql.num('total_injured_form_55a')} AS injured, "
    + ", ".join(f"{_INDICATOR_SQL[n]} AS {n}" for n in presets.INDICATORS)
    + f" FROM {reference_sql.CURRENT}"
)

SELECT_FEATURE_SET_SQL = (
    "SELECT report_key, "
    + ", ".join(presets.FEATURES_REDUCED_TREE)
    + f", injured AS label FROM ({PREPARE_FEATURES_SQL})"
)
