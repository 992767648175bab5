"""Column lists, code tables and model settings for the crossing report tables.

Everything that is specific to the accident data lives here, so the operators themselves stay
schema-agnostic and take column names as arguments.
"""

from __future__ import annotations

# Natural key of a report version.
REPORT_KEY = "report_key"
REVISION = "revision"
RECEIVED_AT = "received_at"

# Every column of crossing_reports after the three typed header fields, in table order.
# All of them are landed as text.
REPORT_TEXT_COLUMNS = [
    "report_year", "incident_number", "incident_year", "incident_month", "grade_crossing_id", "date",
    "time", "month", "day", "hour", "minute", "am_pm", "railroad_code", "railroad_name", "railroad_type",
    "reporting_railroad_class", "reporting_railroad_smt_grouping", "reporting_parent_railroad_name",
    "reporting_railroad_holding_company", "reporting_railroad_company_grouping", "other_railroad_code",
    "other_railroad_name", "other_railroad_class", "other_railroad_smt_grouping", "other_parent_railroad_name",
    "other_railroad_holding_company", "other_railroad_grouping", "other_incident_number",
    "maintenance_railroad_code", "maintenance_railroad_name", "maintenance_railroad_class",
    "maintenance_railroad_smt_grouping", "maintenance_parent_railroad_name",
    "maintenance_railroad_holding_company", "maintenance_railroad_grouping", "maintenance_incident_year",
    "maintenance_incident_month", "state_code", "state_name", "county_code", "county_name", "city_name",
    "highway_name", "district", "division", "subdivision", "nearest_station", "public_private_code",
    "public_private", "highway_user_code", "highway_user", "estimated_vehicle_speed", "vehicle_direction",
    "highway_user_position_code", "highway_user_position", "equipment_involved_code", "equipment_involved",
    "railroad_car_unit_position", "equipment_struck", "hazmat_involvement", "hazmat_released_by",
    "hazmat_released_name", "hazmat_released_quantity", "hazmat_released_measure", "temperature",
    "visibility_code", "visibility", "weather_condition_code", "weather_condition", "roadway_condition",
    "equipment_type_code", "equipment_type", "track_type_code", "track_type", "track_name", "track_class",
    "number_of_locomotive_units", "number_of_cars", "train_speed", "estimated_recorded_speed",
    "train_direction", "crossing_warning_expanded_code_12", "crossing_warning_expanded_12",
    "signaled_crossing_warning", "crossing_warning_explanation", "crossing_warning_location_code",
    "crossing_warning_location", "warning_connected_to_signal", "crossing_illuminated", "user_age",
    "user_gender", "user_struck_by_second_train", "highway_user_action_code", "highway_user_action",
    "driver_passed_vehicle", "view_obstruction_code", "view_obstruction", "driver_condition_code",
    "driver_condition", "driver_in_vehicle", "whistle_ban", "vehicle_damage_cost", "number_vehicle_occupants",
    "number_people_on_train", "crossing_users_killed_for_reporting_railroad",
    "crossing_users_injured_for_reporting_railroad", "employees_killed_for_reporting_railroad",
    "employees_injured_for_reporting_railroad", "passengers_killed_for_reporting_railroad",
    "passengers_injured_for_reporting_railroad", "total_killed_form_55a", "total_injured_form_55a",
    "total_killed_form_57", "total_injured_form_57", "video_taken", "video_used", "form_54_filed",
    "special_study_1", "special_study_2", "narrative",
]

# The six measures imputed with their (truncated) mean.
MEAN_MEASURES = [
    "estimated_vehicle_speed", "number_people_on_train", "temperature", "train_speed", "user_age",
    "vehicle_damage_cost",
]

# The twelve count measures imputed with their most frequent value.
MODE_MEASURES = [
    "number_of_cars", "number_of_locomotive_units", "number_vehicle_occupants", "railroad_car_unit_position",
    "total_killed_form_55a", "total_injured_form_55a",
    "crossing_users_killed_for_reporting_railroad", "crossing_users_injured_for_reporting_railroad",
    "employees_killed_for_reporting_railroad", "employees_injured_for_reporting_railroad",
    "passengers_killed_for_reporting_railroad", "passengers_injured_for_reporting_railroad",
]

# The 18 measures that are read as integers, binned and mined.
MEASURES = MEAN_MEASURES + MODE_MEASURES

# The 56 category columns imputed with their most frequent value.
CATEGORIES = [
    "railroad_name", "maintenance_railroad_name", "maintenance_incident_year", "maintenance_incident_month",
    "month", "day", "hour", "am_pm", "division", "subdivision", "state_name", "city_name", "highway_name",
    "public_private", "highway_user", "vehicle_direction", "highway_user_position", "equipment_involved",
    "equipment_struck", "hazmat_involvement", "hazmat_released_measure", "visibility", "weather_condition",
    "equipment_type", "track_type", "track_name", "track_class", "estimated_recorded_speed",
    "train_direction", "crossing_warning_location", "warning_connected_to_signal", "crossing_illuminated",
    "user_gender", "user_struck_by_second_train", "highway_user_action", "driver_passed_vehicle",
    "view_obstruction", "driver_condition", "driver_in_vehicle", "railroad_type", "district", "whistle_ban",
    "reporting_railroad_company_grouping", "reporting_railroad_class", "reporting_railroad_smt_grouping",
    "reporting_parent_railroad_name", "reporting_railroad_holding_company", "other_railroad_class",
    "other_railroad_smt_grouping", "other_parent_railroad_name", "other_railroad_holding_company",
    "maintenance_railroad_grouping", "maintenance_railroad_class", "maintenance_railroad_smt_grouping",
    "maintenance_parent_railroad_name", "maintenance_railroad_holding_company",
]

# Free-typed name columns that are normalised into matching keys.
NAMES = [
    "highway_name", "highway_user", "nearest_station", "railroad_name", "maintenance_railroad_name",
    "reporting_parent_railroad_name", "maintenance_parent_railroad_name",
    "reporting_railroad_holding_company", "maintenance_railroad_holding_company",
]

# Identifier and sparse columns dropped before pattern mining. Names absent from a table are
# ignored. The maintenance incident year, month and railroad name are not in the list: they are
# kept and imputed with the other categories.
MINING_DROP_COLUMNS = (
    [
        "report_year", "report_key", "grade_crossing_id", "date", "time", "minute", "incident_number",
        "incident_year", "incident_month", "other_incident_number", "other_incident_year",
        "other_incident_month", "other_railroad_name", "other_railroad_grouping", "county_name",
        "nearest_station", "narrative", "roadway_condition", "hazmat_released_by", "hazmat_released_name",
        "hazmat_released_quantity", "video_taken", "video_used", "form_54_filed", "special_study_1",
        "special_study_2", "total_killed_form_57", "total_injured_form_57", "signaled_crossing_warning",
        "crossing_warning_explanation",
    ]
    + [f"crossing_warning_expanded_{k}" for k in range(1, 13)]
    + [f"crossing_warning_expanded_code_{k}" for k in range(8, 12)]
)

# Columns whose name contains this text hold pre-coded duplicates of another column.
CODED_COLUMN_MARKER = "_code"

# Street-word abbreviations applied, in this order, by the name normaliser.
STREET_ABBREVIATIONS = [
    ("ROAD", "RD"), ("STREET", "ST"), ("AVENUE", "AVE"), ("DRIVE", "DR"), ("COURT", "CT"),
    ("HIGHWAY", "HWY"), ("LANE", "LN"),
]

# Characters deleted by the name normaliser before upper-casing.
NAME_DELETED_CHARACTERS = " .-"

# Ordinal label of each decile bucket index 0-9.
BUCKET_LABELS = {
    0: "Extremely_Low", 1: "Very_Low", 2: "Moderately_Low", 3: "Moderately_Low", 4: "Moderate",
    5: "Moderate", 6: "Moderately_High", 7: "Moderately_High", 8: "Very_High", 9: "Extremely_High",
}

# Retired (state, county) FIPS pairs and the county code that replaced each.
RETIRED_COUNTIES = {(12, 25): 86, (51, 515): 19, (51, 560): 5, (51, 780): 83, (2, 231): 230}

# Default category columns itemised by build_baskets.
BASKET_COLUMNS = [
    "weather_condition", "visibility", "highway_user", "crossing_warning_expanded_12", "public_private",
]

# Pattern-mining settings.
MIN_SUPPORT = 0.1
MIN_CONFIDENCE = 0.1
TARGET_ITEM = "total_injured_form_55a_Moderate"
MAX_ITEMS = 2

# Keyword that marks positive train control in a narrative (case-sensitive, either spelling).
PTC_KEYWORDS = ["PTC", "ptc"]

# Code that means "unknown" in view_obstruction_code.
OBSTRUCTION_UNKNOWN = 9
# Replacement for a missing expanded warning code.
WARNING_CODE_MISSING = 11
# Replacement for the unknown spellings of crossing_warning_location_code.
WARNING_LOCATION_UNKNOWN = 4

# Severity classification features: the 33 indicators, in table order, after train_speed.
INDICATORS = (
    [f"obstruction_{k}" for k in range(1, 9)] + ["obstruction_unknown"]
    + ["illuminated_yes", "illuminated_no", "illuminated_unknown"]
    + [f"warning_side_{k}" for k in range(1, 5)]
    + ["signal_connected_yes", "signal_connected_no", "signal_connected_unknown"]
    + ["public", "private"]
    + [f"warning_{k}" for k in range(1, 13)]
)

FEATURES_FULL = ["train_speed"] + INDICATORS
# Columns that stand for an unknown value, dropped by the reduced presets.
UNKNOWN_INDICATORS = [
    "signal_connected_unknown", "warning_side_4", "illuminated_unknown", "obstruction_unknown",
    "obstruction_7", "warning_11",
]
FEATURES_REDUCED_FOREST = [c for c in FEATURES_FULL if c not in UNKNOWN_INDICATORS]
FEATURES_REDUCED_TREE = [c for c in FEATURES_REDUCED_FOREST if c not in ("private", "signal_connected_no")]

FEATURE_PRESETS = {
    "full": FEATURES_FULL,
    "reduced_forest": FEATURES_REDUCED_FOREST,
    "reduced_tree": FEATURES_REDUCED_TREE,
}

# Injury counts above this value share the top class.
TOP_INJURY_CLASS = 3

# Split and model settings of the severity analysis.
TEST_SHARE = 0.2
SPLIT_SEED = 1
FOLDS = 10
TREE_MAX_DEPTH = 30
FOREST_TREES = 100
MODEL_SEED = 7

# Clustering settings of the weather analysis.
CLUSTER_FEATURES = ["temperature", "weather_condition_code"]
CLUSTERS = 4
KMEANS_MAX_ITER = 300
KMEANS_RESTARTS = 10
KMEANS_SEED = 11
