"""Saving stages as CSV for tools outside Spark, and reading them back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railmine import presets, reference_sql
from railmine.session import new_stage_path
from railmine.sources import csv
from railmine.sources.tables import current_reports, read_reports

STAGE_COLUMNS = [presets.REPORT_KEY, presets.REVISION, presets.RECEIVED_AT, "highway_name", "narrative"]


def csv_sink(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the current-report stage as a headed CSV folder (no index column) and read it back typed.

    Text keeps its surrounding spaces and line breaks, null and empty text stay apart, and
    timestamps are written in ISO 8601 with microseconds and offset.
    """
    path = output or new_stage_path(spark, "csv_stage")
    stage = current_reports(read_reports(spark, data_dir), STAGE_COLUMNS).select(*STAGE_COLUMNS)
    csv.write_csv(stage, path)
    return csv.read_csv_typed(spark, path, stage.schema)


# Reference SQL of the queries above, by name.

CSV_SINK_SQL = f"SELECT report_key, revision, received_at, highway_name, narrative FROM {reference_sql.CURRENT}"
