"""County lookup and geocoding of reports.

Reports name their place by FIPS state and county codes, sometimes with retired county codes. The
county table gives one centre point per county. Geocoding updates the retired codes, then looks the
pair up; a report without a match keeps null coordinates instead of failing the job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmine import presets, reference_sql
from railmine.functions.codes import remap_county
from railmine.functions.numbers import read_integer_code, read_number
from railmine.operators import geo
from railmine.session import cut_lineage, new_stage_path
from railmine.sources.tables import current_reports, read_county_points, read_reports, versions

log = logging.getLogger(__name__)


def load_county_points(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the county lookup (one point per integer state and county code) and return it read back."""
    path = output or new_stage_path(spark, "county_points")
    lookup = geo.county_points_lookup(read_county_points(spark, data_dir)).drop("geo_point")
    lookup.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def split_geo_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per county geoid with its point split into latitude and longitude."""
    return geo.split_geo_points(read_county_points(spark, data_dir))


def _coded(df: DataFrame) -> DataFrame:
    """Rows whose state and county codes are integers, with the county updated for retired codes."""
    state, county = read_integer_code("state_code"), read_integer_code("county_code")
    return (
        df.withColumn("state_fips", state)
        .withColumn("county_fips", county)
        .where(F.col("state_fips").isNotNull() & F.col("county_fips").isNotNull())
        .withColumn("county_fips", remap_county("state_fips", "county_fips"))
    )


def geocoded(reports: DataFrame, counties: DataFrame) -> DataFrame:
    """Current reports with integer codes: report_key, state_fips, county_fips (updated), latitude, longitude."""
    current = _coded(current_reports(reports, ["state_code", "county_code"]))
    return _located(current.select(presets.REPORT_KEY, "state_fips", "county_fips"), counties).drop("has_county")


def _located(coded: DataFrame, counties: DataFrame, unmatched: str = "null") -> DataFrame:
    """``coded`` with its county's point, and has_county, null where no county has the codes."""
    lookup = geo.county_points_lookup(counties).withColumn("has_county", F.lit(True))
    joined = geo.attach_points(coded, lookup, ("latitude", "longitude", "has_county"), unmatched)
    return joined.select(presets.REPORT_KEY, "state_fips", "county_fips", "latitude", "longitude", "has_county")


def geocode_incidents(spark: SparkSession, data_dir: str, output: str | None = None, unmatched: str = "null") -> DataFrame:
    """Write the geocoded stage table, record how many reports found no county, and return the table.

    ``unmatched`` says what becomes of those reports; see :func:`railmine.operators.geo.attach_points`.
    """
    path = output or new_stage_path(spark, "geocoded")
    current = _coded(current_reports(read_reports(spark, data_dir), ["state_code", "county_code"]))
    _located(current, read_county_points(spark, data_dir), unmatched).write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)
    unmatched = result.where(F.col("has_county").isNull())
    summary = unmatched.agg(F.count(F.lit(1)).alias("reports_without_county"))
    summary.write.mode("overwrite").parquet(path + "_unmatched")
    log.info("geocode: %s reports without a county match", spark.read.parquet(path + "_unmatched").first()[0])
    return result.drop("has_county")


def county_centroid_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (state, updated county) pair used by report versions: its geo_point and the version count.

    Versions are counted per pair first, so only the distinct pairs meet the county table.
    """
    coded = _coded(versions(read_reports(spark, data_dir), ["state_code", "county_code"]))
    pairs = coded.groupBy("state_fips", "county_fips").agg(F.count(F.lit(1)).alias("reports"))
    lookup = geo.county_points_lookup(read_county_points(spark, data_dir))
    joined = geo.attach_points(pairs, lookup, columns=("geo_point",))
    return joined.select("state_fips", "county_fips", "geo_point", "reports")


def county_accident_map(spark: SparkSession, data_dir: str, on_missing: str = "null") -> DataFrame:
    """Accidents, deaths and injuries of every county, also of those without any.

    Reports are counted per pair of codes first, so only the distinct pairs meet the county table. ``on_missing``
    rules on pairs that no county has: "null" keeps them without name and point, "drop" leaves them out, and "error"
    stops with the pairs in the message.
    """
    if on_missing not in ("null", "drop", "error"):
        raise ValueError(f"on_missing must be null, drop or error, not {on_missing}")
    harm = {"killed": "total_killed_form_55a", "injured": "total_injured_form_55a"}
    current = _coded(current_reports(read_reports(spark, data_dir), ["state_code", "county_code", *harm.values()]))
    pairs = current.groupBy("state_fips", "county_fips").agg(
        F.count(F.lit(1)).alias("reports"), *[F.sum(F.coalesce(read_number(c), F.lit(0))).alias(name) for name, c in harm.items()]
    )
    lookup = geo.county_points_lookup(read_county_points(spark, data_dir))
    if on_missing == "error":
        pairs = cut_lineage(pairs)
        missing = pairs.join(lookup, ["state_fips", "county_fips"], "left_anti").select("state_fips", "county_fips")
        named = ", ".join(f"({r[0]}, {r[1]})" for r in missing.sort("state_fips", "county_fips").toLocalIterator())
        if named:
            raise ValueError(f"no county has these state and county codes: {named}")
    table = lookup.join(pairs, ["state_fips", "county_fips"], "left" if on_missing == "drop" else "full")
    return table.select(
        "state_fips", "county_fips", "county_name", "latitude", "longitude",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("reports", *harm)],
    )


# Reference SQL of the queries above, by name.

SPLIT_GEO_POINT_SQL = """
SELECT geoid,
  CASE WHEN strpos(geo_point, ',') > 0 THEN TRY_CAST(trim(split_part(geo_point, ',', 1)) AS DOUBLE) END AS latitude,
  CASE WHEN strpos(geo_point, ',') > 0 THEN TRY_CAST(trim(substr(geo_point, strpos(geo_point, ',') + 1)) AS DOUBLE) END
    AS longitude
FROM (SELECT * FROM county_points QUALIFY row_number() OVER (PARTITION BY geoid) = 1)
"""

_COUNTY_LOOKUP_SQL = f"""
(SELECT {reference_sql.code('statefp')} AS state_fips, {reference_sql.code('countyfp')} AS county_fips, geoid, geo_point, county_name, state_name,
  CASE WHEN strpos(geo_point, ',') > 0 THEN TRY_CAST(trim(split_part(geo_point, ',', 1)) AS DOUBLE) END AS latitude,
  CASE WHEN strpos(geo_point, ',') > 0 THEN TRY_CAST(trim(substr(geo_point, strpos(geo_point, ',') + 1)) AS DOUBLE) END
    AS longitude
 FROM county_points
 WHERE {reference_sql.code('statefp')} IS NOT NULL AND {reference_sql.code('countyfp')} IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY {reference_sql.code('statefp')}, {reference_sql.code('countyfp')} ORDER BY geoid COLLATE "C") = 1)
"""

LOAD_COUNTY_POINTS_SQL = f"SELECT state_fips, county_fips, latitude, longitude, county_name, state_name FROM {_COUNTY_LOOKUP_SQL}"

COUNTY_CENTROID_LOOKUP_SQL = f"""
WITH v AS (SELECT s AS state_fips, {reference_sql.COUNTY_REMAPPED} AS county_fips
           FROM (SELECT {reference_sql.code('state_code')} AS s, {reference_sql.code('county_code')} AS c FROM {reference_sql.VERSIONS})
           WHERE s IS NOT NULL AND c IS NOT NULL)
SELECT v.state_fips, v.county_fips, any_value(l.geo_point) AS geo_point, count(*)::BIGINT AS reports
FROM v LEFT JOIN {_COUNTY_LOOKUP_SQL} l USING (state_fips, county_fips)
GROUP BY v.state_fips, v.county_fips
"""

GEOCODE_INCIDENTS_SQL = f"""
WITH v AS (SELECT report_key, s AS state_fips, {reference_sql.COUNTY_REMAPPED} AS county_fips
           FROM (SELECT report_key, {reference_sql.code('state_code')} AS s, {reference_sql.code('county_code')} AS c FROM {reference_sql.CURRENT})
           WHERE s IS NOT NULL AND c IS NOT NULL)
SELECT v.report_key, v.state_fips, v.county_fips, l.latitude, l.longitude
FROM v LEFT JOIN {_COUNTY_LOOKUP_SQL} l USING (state_fips, county_fips)
"""

COUNTY_ACCIDENT_MAP_SQL = f"""
WITH v AS (SELECT s AS state_fips, {reference_sql.COUNTY_REMAPPED} AS county_fips, killed, injured
           FROM (SELECT {reference_sql.code('state_code')} AS s, {reference_sql.code('county_code')} AS c,
                        coalesce({reference_sql.num('total_killed_form_55a')}, 0) AS killed,
                        coalesce({reference_sql.num('total_injured_form_55a')}, 0) AS injured FROM {reference_sql.CURRENT})
           WHERE s IS NOT NULL AND c IS NOT NULL)
SELECT state_fips, county_fips, any_value(l.county_name), any_value(l.latitude), any_value(l.longitude),
       count(v.killed) AS reports, coalesce(sum(v.killed), 0)::BIGINT AS killed, coalesce(sum(v.injured), 0)::BIGINT AS injured
FROM v FULL JOIN {_COUNTY_LOOKUP_SQL} l USING (state_fips, county_fips)
GROUP BY state_fips, county_fips
"""
