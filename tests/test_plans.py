"""Physical plans: pruned scans, no Python in the row-level work, no single-task windows over reports."""

from __future__ import annotations

from railmine.plans import  profiling
from railmine.sources.tables import current_reports, read_reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_measure_read_prunes_columns(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = plan_of(profiling.cast_to_int(spark, small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema.count(":") == 20 and "narrative" not in read_schema


def test_current_reports_limits_before_shuffle(spark, small):
    plan = plan_of(current_reports(read_reports(spark, small), ["train_speed"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan
