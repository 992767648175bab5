"""Pattern mining over crossing reports: which conditions go together with which injury levels.

The pipeline goes from the raw delivered rows to rules about one target item:

1. current reports (highest revision per report key);
2. drop identifier and sparse columns, and the pre-coded duplicates of other columns;
3. read the 18 measures as integers and impute them (truncated mean for six, mode for twelve),
   and, where rules use them, impute the 56 categories with their most frequent text;
4. cut every measure into at most ten equal-frequency buckets and label them;
5. one basket of ``<measure>_<label>`` items per report (:func:`mine_attribute_rules` adds the
   ``<category>_<value>`` items);
6. frequent patterns, association rules, and the rules that predict the target.

Every job function here takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet tables,
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmine import presets, reference_sql
from railmine.functions.codes import bucket_label, item_token
from railmine.functions.numbers import cap, read_number
from railmine.operators import binning, impute, patterns
from railmine.operators.columns import cast_to_int, drop_columns_containing, drop_named_columns
from railmine.operators.reshape import wide_to_long as unpivot
from railmine.session import cut_lineage, new_stage_path
from railmine.sources.ingest import read_date
from railmine.sources.tables import current_reports, read_reports, versions

KEYS = [presets.REPORT_KEY, presets.REVISION]


def _measure_versions(spark: SparkSession, data_dir: str, columns=presets.MEASURES) -> DataFrame:
    """Versions with the listed measures read as integers."""
    return cast_to_int(versions(read_reports(spark, data_dir), list(columns)), columns)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions with the six mean-imputed measures filled by their truncated mean."""
    df = _measure_versions(spark, data_dir, presets.MEAN_MEASURES)
    return impute.impute_mean(df, presets.MEAN_MEASURES)


def impute_mode_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions with the twelve count measures filled by their most frequent value."""
    df = _measure_versions(spark, data_dir, presets.MODE_MEASURES)
    return impute.impute_mode(df, presets.MODE_MEASURES)


def impute_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions with the 56 category columns filled by their most frequent text (empty text is a value)."""
    df = versions(read_reports(spark, data_dir), presets.CATEGORIES)
    return impute.impute_mode(df, presets.CATEGORIES)


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (version, measure) with the measure read as an integer, nulls kept."""
    return unpivot(_measure_versions(spark, data_dir), KEYS, presets.MEASURES, "feature", "value")


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decile bucket of every (version, measure); measures are not imputed."""
    df = cut_lineage(_measure_versions(spark, data_dir))
    cuts = binning.fit_exact_cuts(df, presets.MEASURES)
    return binning.buckets_long(df, KEYS, cuts)


def quantile_bins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate decile cuts of every measure over all versions (relative rank error 0.001)."""
    return binning.approx_cut_table(_measure_versions(spark, data_dir), presets.MEASURES, 10, 0.001)


def impute_reports(reports: DataFrame, categories=tuple(presets.CATEGORIES), keep=()) -> DataFrame:
    """Current reports prepared for mining: identifiers dropped, measures read and imputed, categories imputed.

    The report key is kept as the row identity. Fill values are fitted on the current reports. Only
    the measure and category columns are carried through the shuffle that picks the current rows;
    the drop lists then remove whatever identifier or pre-coded columns remain. Columns in ``keep`` stay as they are.
    """
    wanted = [c for c in reports.columns if c in set(presets.MEASURES) | set(categories) | set(keep)]
    current = current_reports(reports, wanted)
    trimmed = drop_named_columns(current, [c for c in presets.MINING_DROP_COLUMNS if c not in (presets.REPORT_KEY, *keep)])
    trimmed = drop_columns_containing(trimmed, presets.CODED_COLUMN_MARKER)
    typed = cut_lineage(cast_to_int(trimmed, presets.MEASURES))
    fills = impute.fit_truncated_mean(typed, presets.MEAN_MEASURES)
    modes = impute.fit_mode(typed, [c for c in presets.MODE_MEASURES if c not in presets.MEAN_MEASURES])
    fills.update(modes)
    fills.update(impute.fit_mode(typed, [c for c in categories if c in typed.columns]))
    return impute.apply_fills(typed, fills)


def _labelled(spark: SparkSession, data_dir: str, categories=(), keep=()) -> DataFrame:
    """Current reports with each measure replaced by its bucket label, beside the imputed ``categories`` and ``keep``."""
    imputed = impute_reports(read_reports(spark, data_dir), categories, keep)
    cuts = binning.fit_exact_cuts(imputed, presets.MEASURES)
    return imputed.select(
        presets.REPORT_KEY,
        *[bucket_label(binning.bucket_of(c, cuts[c])).alias(c) for c in presets.MEASURES],
        *categories,
        *keep,
    )


def discretize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (current report, measure): the decile bucket of the imputed measure and its label."""
    imputed = impute_reports(read_reports(spark, data_dir), ())
    cuts = binning.fit_exact_cuts(imputed, presets.MEASURES)
    long = binning.buckets_long(imputed, [presets.REPORT_KEY], cuts)
    return long.withColumn("label", bucket_label("bucket"))


def item_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (current report, measure): the ``<measure>_<label>`` item, null for a null label."""
    long = discretize_measures(spark, data_dir)
    return long.select(presets.REPORT_KEY, "measure", item_token(F.col("measure"), "label").alias("item"))


def incident_baskets(spark: SparkSession, data_dir: str, categories=()) -> DataFrame:
    """One basket of measure-bucket items per current report, built in place from the wide row.

    ``categories`` are imputed with the measures; they give no items.
    """
    return patterns.baskets_from_labels(_labelled(spark, data_dir, categories), [presets.REPORT_KEY], presets.MEASURES)


def build_baskets(spark: SparkSession, data_dir: str, columns=tuple(presets.BASKET_COLUMNS)) -> DataFrame:
    """One basket per version of ``<column>_<value>`` items from category columns (values as stored)."""
    df = versions(read_reports(spark, data_dir), list(columns))
    return patterns.baskets_from_columns(df, KEYS, list(columns))


def fit_incident_model(
    spark: SparkSession,
    data_dir: str,
    support: float = presets.MIN_SUPPORT,
    confidence: float = presets.MIN_CONFIDENCE,
    categories=(),
):
    """The frequent patterns of the incident baskets (written first, since the fit scans them several times)."""
    path = new_stage_path(spark, "baskets")
    incident_baskets(spark, data_dir, categories).select("items").write.parquet(path)
    return patterns.fit_fpgrowth(spark.read.parquet(path), support, confidence)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every itemset in at least 10% of the incident baskets, with its frequency."""
    return patterns.frequent_itemsets(fit_incident_model(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-consequent rules with confidence at least 0.1 over the incident baskets."""
    return patterns.association_rules(fit_incident_model(spark, data_dir))


def rules_for_consequent(
    spark: SparkSession,
    data_dir: str,
    target: str = presets.TARGET_ITEM,
    max_items: int = presets.MAX_ITEMS,
) -> DataFrame:
    """Mined rules predicting ``target`` with at most ``max_items - 1`` antecedents and lift above 1, ranked."""
    return patterns.rules_for_consequent(association_rules(spark, data_dir), target, max_items)


def mine_incident_rules(
    spark: SparkSession,
    data_dir: str,
    target: str = presets.TARGET_ITEM,
    max_items: int = presets.MAX_ITEMS,
    support: float = presets.MIN_SUPPORT,
    confidence: float = presets.MIN_CONFIDENCE,
) -> DataFrame:
    """From raw reports to the rules whose consequent is exactly ``[target]``, lift above 1.

    All frequent itemsets are mined; of their rules, those with at most ``max_items`` items are kept.
    """
    model = fit_incident_model(spark, data_dir, support, confidence, presets.CATEGORIES)
    rules = patterns.rules_for_consequent(patterns.association_rules(model), target, max_items, only_target=True)
    return rules.drop("rank")


def mine_attribute_rules(
    spark: SparkSession,
    data_dir: str,
    target_column: str = "total_injured_form_55a",
    max_items: int = presets.MAX_ITEMS,
    support: float = presets.MIN_SUPPORT,
    confidence: float = presets.MIN_CONFIDENCE,
    max_item_share: float = 1.0,
) -> DataFrame:
    """Which attributes go with each level of ``target_column``: rules over categories and measures together.

    Items that more than ``max_item_share`` of the reports have are ignored: most categories have one value
    that nearly every report shares.
    """
    baskets = _attribute_baskets(spark, data_dir, target_column).drop("year")
    return patterns.rules_to_own_target(cut_lineage(baskets), support, confidence, max_items, max_item_share)


def _attribute_baskets(spark: SparkSession, data_dir: str, target_column: str) -> DataFrame:
    """Each current report's category and measure ``items``, its ``target`` item and the ``year`` of its date."""
    labelled = _labelled(spark, data_dir, presets.CATEGORIES, ["date"])
    target = item_token(target_column, F.col(target_column).cast("string")).alias("target")
    return patterns.baskets_from_columns(labelled, [target, F.year(read_date()).alias("year")], [*presets.MEASURES, *presets.CATEGORIES])


def attribute_rules_by_year(
    spark: SparkSession,
    data_dir: str,
    target_column: str = "total_injured_form_55a",
    max_items: int = presets.MAX_ITEMS,
    support: float = presets.MIN_SUPPORT,
    confidence: float = presets.MIN_CONFIDENCE,
    max_item_share: float = 1.0,
) -> DataFrame:
    """How each rule of :func:`mine_attribute_rules` held in every year: its support, confidence and lift there.

    The rules are found over all years together; no limit applies within a year. Reports without a real date count
    for the rules but in no year.
    """
    baskets = cut_lineage(_attribute_baskets(spark, data_dir, target_column))
    rules = patterns.rules_to_own_target(baskets.drop("year"), support, confidence, max_items, max_item_share)
    return patterns.rules_by_period(rules, baskets.where(F.col("year").isNotNull()), "year")


def top_itemsets(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The ``n`` most frequent itemsets of the incident baskets."""
    return patterns.top_itemsets(frequent_itemsets(spark, data_dir), n)


def sorted_rules(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` rules by antecedent, then consequent."""
    return patterns.sorted_rules(association_rules(spark, data_dir), n)


def rules_to_records(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every rule as a JSON record; saved as a JSON-lines folder (overwritten on rerun) and read back."""
    records = patterns.rules_to_records(association_rules(spark, data_dir))
    path = output or new_stage_path(spark, "rule_records")
    records.write.mode("overwrite").json(path)
    return spark.read.schema("antecedent_key string, consequent_key string, record string").json(path)


def cap_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions with the injury count and its class 0, 1, 2 or 3-or-more (null stays null)."""
    df = versions(read_reports(spark, data_dir), ["total_injured_form_55a"])
    injured = read_number("total_injured_form_55a")
    return df.select(*KEYS, injured.alias("injured"), cap(injured, presets.TOP_INJURY_CLASS).alias("injured_class"))


# Reference SQL of the queries above, by name.

CAP_LABEL_SQL = f"""
SELECT report_key, revision, {reference_sql.num('total_injured_form_55a')} AS injured,
       CASE WHEN {reference_sql.num('total_injured_form_55a')} > 3 THEN 3 ELSE {reference_sql.num('total_injured_form_55a')} END AS injured_class
FROM {reference_sql.VERSIONS}
"""

IMPUTE_MEAN_SQL = (
    "WITH v AS (SELECT report_key, revision, "
    + ", ".join(f"{reference_sql.num(c)} AS {c}" for c in presets.MEAN_MEASURES)
    + f" FROM {reference_sql.VERSIONS}), m AS (SELECT "
    + ", ".join(f"trunc(avg({c}))::INTEGER AS {c}" for c in presets.MEAN_MEASURES)
    + " FROM v) SELECT report_key, revision, "
    + ", ".join(f"coalesce(v.{c}, m.{c}) AS {c}" for c in presets.MEAN_MEASURES)
    + " FROM v, m"
)

IMPUTE_MODE_NUMERIC_SQL = (
    "WITH v AS (SELECT report_key, revision, "
    + ", ".join(f"{reference_sql.num(c)} AS {c}" for c in presets.MODE_MEASURES)
    + f" FROM {reference_sql.VERSIONS}), m AS (SELECT "
    + ", ".join(
        f"(SELECT {c} FROM v WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}"
        for c in presets.MODE_MEASURES
    )
    + ") SELECT report_key, revision, "
    + ", ".join(f"coalesce(v.{c}, m.{c}) AS {c}" for c in presets.MODE_MEASURES)
    + " FROM v, m"
)

WIDE_TO_LONG_SQL = (
    "SELECT report_key, revision, feature, value FROM (SELECT report_key, revision, "
    + ", ".join(f"{reference_sql.num(c)} AS {c}" for c in presets.MEASURES)
    + f" FROM {reference_sql.VERSIONS}) UNPIVOT INCLUDE NULLS (value FOR feature IN ("
    + ", ".join(presets.MEASURES)
    + "))"
)

QUANTILE_BINS_SQL = (
    "WITH v AS (SELECT report_key, revision, "
    + ", ".join(f"{reference_sql.num(c)} AS {c}" for c in presets.MEASURES)
    + f" FROM {reference_sql.VERSIONS}), "
    + "long AS (SELECT report_key, revision, measure, value FROM v UNPIVOT INCLUDE NULLS (value FOR measure IN ("
    + ", ".join(presets.MEASURES)
    + "))), "
    + "counts AS (SELECT measure, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY measure, value), "
    + "cum AS (SELECT measure, value, sum(n) OVER (PARTITION BY measure ORDER BY value) AS c, "
    + "sum(n) OVER (PARTITION BY measure) AS total FROM counts), "
    + "cuts AS (SELECT DISTINCT measure, (SELECT min(value) FROM cum c2 WHERE c2.measure = cum.measure "
    + "AND c2.c * 10 >= i * c2.total) AS cut FROM cum, range(1, 10) r(i)) "
    + "SELECT report_key, revision, long.measure, CASE WHEN value IS NULL THEN NULL ELSE "
    + "(SELECT count(*) FROM cuts WHERE cuts.measure = long.measure AND cuts.cut <= long.value)::INTEGER END AS bucket "
    + "FROM long"
)

IMPUTE_MOST_FREQUENT_SQL = (
    f"WITH v AS {reference_sql.VERSIONS}, m AS (SELECT "
    + ", ".join(
        f'(SELECT {c} FROM v WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} COLLATE "C" LIMIT 1) AS {c}'
        for c in presets.CATEGORIES
    )
    + ") SELECT report_key, revision, "
    + ", ".join(f"coalesce(v.{c}, m.{c}) AS {c}" for c in presets.CATEGORIES)
    + " FROM v, m"
)

BUILD_BASKETS_SQL = (
    "SELECT report_key, revision, list_sort(list_distinct(list_filter(["
    + ", ".join(f"'{c}_' || {c}" for c in presets.BASKET_COLUMNS)
    + f"], lambda x: x IS NOT NULL))) AS items FROM {reference_sql.VERSIONS}"
)
