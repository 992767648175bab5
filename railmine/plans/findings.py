"""What the reports say about safety: crossing characteristics, regulation over the years, and weather by place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railmine import presets
from railmine.functions.numbers import read_number
from railmine.functions.text import contains_any
from railmine.operators import cluster as km
from railmine.plans import weather
from railmine.plans.cleaning import crossing_indicators, prepared_features
from railmine.plans.geocode import geocoded
from railmine.session import cut_lineage
from railmine.sources.ingest import flag_invalid, keep_current, known_states
from railmine.sources.tables import current_reports, read_county_points, read_reports

INJURED = "total_injured_form_55a"
SEVERE = 3
FAST = 60


def _ratio(part: Column, whole: Column) -> Column:
    return part / F.nullif(whole, F.lit(0))


def crossing_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of three or more injuries with and without each crossing characteristic, and above 60 mph."""
    rows = prepared_features(read_reports(spark, data_dir)).where(F.col("injured").isNotNull())
    fast = F.when(F.col("train_speed") > FAST, 1).when(F.col("train_speed").isNotNull(), 0)
    names = [*crossing_indicators(), "speed_over_60"]
    long = rows.withColumn("speed_over_60", fast).unpivot(["injured"], names, "characteristic", "present")
    counts = [
        F.count_if((F.col("present") == present) & (F.col("injured") >= least)).alias(f"{name}_{side}")
        for name, least in (("reports", -(2**31)), ("severe", SEVERE)) for side, present in (("with", 1), ("without", 0))
    ]
    risks = {f"risk_{side}": _ratio(F.col(f"severe_{side}"), F.col(f"reports_{side}")) for side in ("with", "without")}
    table = long.groupBy("characteristic").agg(*counts).withColumns(risks)
    return table.withColumn("risk_ratio", _ratio(F.col("risk_with"), F.col("risk_without")))


def regulation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, deaths and injuries by year, with and without mention of positive train control."""
    needed = [presets.REPORT_KEY, presets.REVISION, "date", "state_code", "county_code", "total_killed_form_55a", INJURED]
    reports = read_reports(spark, data_dir).select(*needed, contains_any("narrative").alias("ptc_check"))
    valid = flag_invalid(reports, known_states(read_county_points(spark, data_dir))).where(F.col("reason").isNull())
    injured = read_number(INJURED)
    years = keep_current(valid).groupBy(F.year("incident_date").alias("year"), "ptc_check").agg(
        F.count("*").alias("reports"),
        F.sum(F.coalesce(read_number("total_killed_form_55a"), F.lit(0))).alias("killed"),
        F.sum(F.coalesce(injured, F.lit(0))).alias("injured"),
        F.count_if(injured >= SEVERE).alias("severe"),
        F.count(injured).alias("known"),
    )
    # One row per year and flag is left, so this window is small.
    before = Window.partitionBy("ptc_check").orderBy("year").rangeBetween(-1, -1)
    change = F.col("reports") / F.max("reports").over(before) - 1
    return years.select(
        "year", "ptc_check", "reports", "killed", "injured", "severe", _ratio(F.col("severe"), F.col("known")).alias("severe_share"), change.alias("change")
    )


def weather_risk_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """How common each kind of weather is at a state's accidents, compared with all states, and its injuries."""
    reports = read_reports(spark, data_dir)
    current = current_reports(reports, ["weather_condition_code", INJURED])
    current = current.select(presets.REPORT_KEY, read_number("weather_condition_code").alias("weather_code"), read_number(INJURED).alias("injured"))
    placed = geocoded(reports, read_county_points(spark, data_dir)).join(current.where("weather_code is not null"), presets.REPORT_KEY)
    counts = placed.groupBy("state_fips", "weather_code").agg(
        F.count("*").alias("reports"), F.sum("latitude").alias("latitudes"), F.count("latitude").alias("located"),
        F.count_if(F.col("injured") >= 1).alias("hurt"), F.count("injured").alias("known"),
    )
    counts = cut_lineage(counts)
    states = counts.groupBy("state_fips").agg(
        F.sum("reports").alias("in_state"), _ratio(F.sum("latitudes"), F.sum("located")).alias("latitude")
    )
    kinds = counts.groupBy("weather_code").agg(F.sum("reports").alias("of_kind"))
    total = kinds.agg(F.sum("of_kind")).first()[0] or 0
    share = F.col("reports") / F.col("in_state")
    return counts.join(states, "state_fips").join(kinds, "weather_code").select(
        "state_fips", "weather_code", "latitude", "reports", share.alias("share"),
        (share / (F.col("of_kind") / F.lit(total))).alias("ratio"), _ratio(F.col("hurt"), F.col("known")).alias("injured_share"),
    )


def weather_cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reports of each weather cluster fall on each county centre point."""
    reports = read_reports(spark, data_dir)
    points = geocoded(reports, read_county_points(spark, data_dir)).where("latitude is not null and longitude is not null")
    rows = cut_lineage(weather.weather_rows(reports).join(points, presets.REPORT_KEY))
    stats = km.fit_standard_scaler(rows, presets.CLUSTER_FEATURES)
    scaled = km.standardize(rows, stats, weather.Z_NAMES)
    distinct = cut_lineage(km.weighted_points(scaled, weather.Z_FEATURES))
    centers = km.fit_kmeans(distinct, weather.Z_FEATURES, presets.CLUSTERS, presets.KMEANS_SEED, presets.KMEANS_RESTARTS, presets.KMEANS_MAX_ITER)
    clustered = km.assign(scaled, weather.Z_FEATURES, centers)
    middle = km.cluster_centers(clustered, weather.Z_FEATURES, stats, weather.CENTER_NAMES).drop("rows")
    counts = clustered.groupBy(F.col("cluster").cast("int").alias("cluster"), "latitude", "longitude").agg(F.count("*").alias("reports"))
    return counts.join(middle, "cluster")
