"""County centre points and their lookup from report codes.

The county table is a fixed reference list (about 3,000 rows) that does not grow with the reports.
It is reduced to one row per integer (state, county) pair and joined as a broadcast, but only after
its size has been checked; above the limit the join falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmine.functions.codes import split_point
from railmine.functions.numbers import read_integer_code


def checked_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(small)`` if it has at most ``max_rows`` rows, else ``small`` unchanged."""
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def county_points_lookup(counties: DataFrame) -> DataFrame:
    """One row per integer (state_fips, county_fips): latitude, longitude, county and state name.

    Codes are read as integers so leading zeros do not matter. Repeated rows count once; if
    distinct rows share a pair, the smallest geoid wins.
    """
    lat, lon = split_point("geo_point")
    keyed = counties.select(
        read_integer_code("statefp").alias("state_fips"),
        read_integer_code("countyfp").alias("county_fips"),
        F.struct(
            F.col("geoid"),
            lat.alias("latitude"),
            lon.alias("longitude"),
            F.col("county_name"),
            F.col("state_name"),
            F.col("geo_point"),
        ).alias("row"),
    ).where(F.col("state_fips").isNotNull() & F.col("county_fips").isNotNull())
    best = keyed.groupBy("state_fips", "county_fips").agg(F.min("row").alias("row"))
    return best.select("state_fips", "county_fips", "row.*").drop("geoid")


def split_geo_points(counties: DataFrame) -> DataFrame:
    """One row per geoid with the point split into latitude and longitude doubles."""
    lat, lon = split_point("geo_point")
    return counties.dropDuplicates(["geoid"]).select("geoid", lat.alias("latitude"), lon.alias("longitude"))


def attach_points(
    df: DataFrame,
    lookup: DataFrame,
    columns=("latitude", "longitude"),
    unmatched: str = "null",
) -> DataFrame:
    """Join the lookup's ``columns`` on (state_fips, county_fips).

    Rows whose codes no county has keep nulls, are dropped (``unmatched="drop"``), or stop the job ("error").
    """
    if unmatched not in ("null", "drop", "error"):
        raise ValueError(f"unmatched must be null, drop or error, not {unmatched}")
    small = lookup.select("state_fips", "county_fips", *columns, F.lit(True).alias("_matched"))
    joined = df.join(small, ["state_fips", "county_fips"], "inner" if unmatched == "drop" else "left")
    if unmatched == "error":
        codes = F.concat_ws(", ", "state_fips", "county_fips")
        stop = F.raise_error(F.concat(F.lit("no county has the state and county codes "), codes))
        joined = joined.withColumns({c: F.when(F.col("_matched").isNull(), stop.cast(joined.schema[c].dataType)).otherwise(F.col(c)) for c in columns})
    return joined.drop("_matched")
