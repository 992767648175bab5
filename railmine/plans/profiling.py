"""Inspection jobs over the raw report table: shape, missing values, distinct values, selections, samples.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs over "all rows" keep re-delivered
copies; jobs over "versions" count each (report_key, revision) once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmine import presets, reference_sql
from railmine.operators import columns as cols
from railmine.operators import profile, ranking, reshape, sampling
from railmine.sources.tables import read_reports, versions

KEYS = [presets.REPORT_KEY, presets.REVISION]


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw report table."""
    return profile.table_shape(read_reports(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the raw report table."""
    return profile.null_counts(read_reports(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or empty values per column of the raw report table."""
    return profile.missing_counts(read_reports(spark, data_dir))


def profile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count, nulls, missing values and distinct values of every column."""
    return profile.profile(read_reports(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str, column: str = "highway_user") -> DataFrame:
    """Distinct values of one column, null included."""
    return profile.distinct_values(read_reports(spark, data_dir), column)


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw and normalised values of the nine name columns."""
    return profile.distinct_name_counts(read_reports(spark, data_dir), presets.NAMES)


def value_counts(spark: SparkSession, data_dir: str, column: str = "state_code") -> DataFrame:
    """Frequency and rank of every non-null value of one column."""
    return profile.value_counts(read_reports(spark, data_dir), column)


def cast_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with the 18 measures read as integers."""
    df = read_reports(spark, data_dir).select(*KEYS, *presets.MEASURES)
    return cols.cast_to_int(df, presets.MEASURES)


def select_by_type(spark: SparkSession, data_dir: str, text: bool = False) -> DataFrame:
    """The non-text (or text) columns of the table after the measures are read as integers."""
    df = cols.cast_to_int(read_reports(spark, data_dir), presets.MEASURES)
    return cols.select_by_type(df, text)


def select_by_prefix(spark: SparkSession, data_dir: str, prefix: str = "maintenance_") -> DataFrame:
    """The columns whose names start with ``prefix``."""
    return cols.select_by_prefix(read_reports(spark, data_dir), prefix)


def drop_null_rows(
    spark: SparkSession,
    data_dir: str,
    columns=("temperature", "weather_condition_code"),
) -> DataFrame:
    """Rows with none of ``columns`` null or empty."""
    df = read_reports(spark, data_dir).select(*KEYS, "temperature", "weather_condition_code")
    return cols.drop_null_rows(df, list(columns))


def drop_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row without the identifier and sparse columns that pattern mining leaves out."""
    return cols.drop_named_columns(read_reports(spark, data_dir), presets.MINING_DROP_COLUMNS)


def drop_columns_containing(spark: SparkSession, data_dir: str, marker: str = presets.CODED_COLUMN_MARKER) -> DataFrame:
    """Every row without the pre-coded columns (names containing ``marker``)."""
    return cols.drop_columns_containing(read_reports(spark, data_dir), marker)


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.001, seed: int = 3) -> DataFrame:
    """A reproducible Bernoulli sample of rows, decided by a hash of each version's key.

    Only the key columns are read, and the sample doesn't depend on how the session writes times.
    """
    return sampling.sample_rows(read_reports(spark, data_dir).select(*KEYS), fraction, seed)


def row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row numbered 1..N without a single-partition step."""
    return ranking.row_numbers(read_reports(spark, data_dir).select(*KEYS))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` versions by report key and revision, found by their keys before other columns are read."""
    reports = read_reports(spark, data_dir)
    first = reports.select(*KEYS).distinct().orderBy(*KEYS).limit(n)
    df = versions(
        reports.join(F.broadcast(first), KEYS, "left_semi"),
        [presets.RECEIVED_AT, "date", "railroad_name", "narrative"],
    )
    return reshape.preview_rows(df, KEYS, n)


# Reference SQL of the queries above, by name.

TABLE_SHAPE_SQL = (
    "SELECT count(*)::BIGINT AS rows, "
    "(SELECT count(*) FROM (DESCRIBE crossing_reports))::INTEGER AS columns FROM crossing_reports"
)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count(*) - count({c}))::BIGINT AS nulls FROM crossing_reports"
    for c in reference_sql.REPORT_COLUMNS
)

_TEXT_COLUMNS = set(presets.REPORT_TEXT_COLUMNS) | {presets.REPORT_KEY}

MISSING_COUNTS_SQL = " UNION ALL ".join(
    (
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c} = '')::BIGINT AS missing "
        if c in _TEXT_COLUMNS
        else f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS missing "
    )
    + "FROM crossing_reports"
    for c in reference_sql.REPORT_COLUMNS
)

VALUE_COUNTS_SQL = """
SELECT state_code AS value, count(*)::BIGINT AS count,
       (row_number() OVER (ORDER BY count(*) DESC, state_code COLLATE "C" ASC))::INTEGER AS rank
FROM crossing_reports WHERE state_code IS NOT NULL GROUP BY state_code
"""

DISTINCT_VALUES_SQL = "SELECT DISTINCT highway_user AS value FROM crossing_reports"

CAST_TO_INT_SQL = (
    "SELECT report_key, revision, "
    + ", ".join(f"{reference_sql.num(c)} AS {c}" for c in presets.MEASURES)
    + " FROM crossing_reports"
)

DROP_NULL_ROWS_SQL = """
SELECT report_key, revision, temperature, weather_condition_code FROM crossing_reports
WHERE temperature IS NOT NULL AND temperature <> '' AND weather_condition_code IS NOT NULL AND weather_condition_code <> ''
"""

PREVIEW_ROWS_SQL = f"""
SELECT report_key, revision, received_at, date, railroad_name, narrative FROM {reference_sql.VERSIONS}
ORDER BY report_key COLLATE "C", revision LIMIT 5
"""

DISTINCT_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS before, count(DISTINCT {reference_sql.name_key(c)})::BIGINT AS after "
    "FROM crossing_reports"
    for c in presets.NAMES
)


def _type_name(c: str) -> str:
    return {presets.REVISION: "int", presets.RECEIVED_AT: "timestamp"}.get(c, "string")


PROFILE_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_type_name(c)}' AS data_type, count(*)::BIGINT AS rows, "
    f"(count(*) - count({c}))::BIGINT AS nulls, "
    + (
        f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '')::BIGINT AS missing, "
        if c in _TEXT_COLUMNS
        else f"(count(*) - count({c}))::BIGINT AS missing, "
    )
    + f"count(DISTINCT {c})::BIGINT AS distinct_values FROM crossing_reports"
    for c in reference_sql.REPORT_COLUMNS
)

SELECT_BY_PREFIX_SQL = (
    "SELECT "
    + ", ".join(c for c in presets.REPORT_TEXT_COLUMNS if c.startswith("maintenance_"))
    + " FROM crossing_reports"
)

DROP_NAMED_COLUMNS_SQL = (
    "SELECT "
    + ", ".join(c for c in reference_sql.REPORT_COLUMNS if c not in presets.MINING_DROP_COLUMNS)
    + " FROM crossing_reports"
)

DROP_COLUMNS_CONTAINING_SQL = (
    "SELECT "
    + ", ".join(c for c in reference_sql.REPORT_COLUMNS if presets.CODED_COLUMN_MARKER not in c)
    + " FROM crossing_reports"
)
