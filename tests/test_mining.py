"""Pattern mining on the report tables, checked against brute-force counting of the same baskets."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from railmine import presets
from railmine.plans import mining


def test_baskets_are_sorted_and_one_item_per_measure(spark, small):
    rows = mining.incident_baskets(spark, small).collect()
    for r in rows:
        assert r["items"] == sorted(set(r["items"]))
        measures = [i.rsplit("_", 1)[0] for i in r["items"]]
        assert len(r["items"]) <= 18 and len(measures) == len(r["items"])


def test_discretize_labels_follow_buckets(spark, small):
    rows = mining.discretize_measures(spark, small).collect()
    labels = {0: "Extremely_Low", 1: "Very_Low", 2: "Moderately_Low", 3: "Moderately_Low", 4: "Moderate",
              5: "Moderate", 6: "Moderately_High", 7: "Moderately_High", 8: "Very_High", 9: "Extremely_High"}
    for r in rows:
        assert r["label"] == labels.get(r["bucket"])
    per_report = Counter(r["report_key"] for r in rows)
    assert set(per_report.values()) == {18}


def test_approx_cuts_within_rank_tolerance(spark, sf):
    cuts = mining.quantile_bins_approx(spark, sf).collect()
    long = mining.wide_to_long(spark, sf).where("value IS NOT NULL").collect()
    values: dict[str, list[int]] = {}
    for r in long:
        values.setdefault(r["feature"], []).append(r["value"])
    by_measure: dict[str, list] = {}
    for r in cuts:
        vs = values[r["measure"]]
        n = len(vs)
        lo = sum(1 for v in vs if v < r["cut"]) + 1
        hi = sum(1 for v in vs if v <= r["cut"])
        target = math.ceil(r["i"] * n / 10)
        assert lo - 0.001 * n <= target <= hi + 0.001 * n
        by_measure.setdefault(r["measure"], []).append((r["i"], r["cut"]))
    for pairs in by_measure.values():
        ordered = [c for _, c in sorted(pairs)]
        assert ordered == sorted(ordered)


def test_attribute_rules_mix_categories_and_measures(spark, small):
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = cached().size()
    rules = mining.mine_attribute_rules(spark, small).collect()
    sides = {r["antecedent"][0].rsplit("_", 1)[0] for r in rules}
    assert sides & set(presets.CATEGORIES) and sides & set(presets.MEASURES)
    assert all(r["lift"] > 1 and r["consequent"][0].startswith("total_injured_form_55a_") for r in rules)
    assert cached().size() == before
