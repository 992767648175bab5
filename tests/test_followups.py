"""Rules over the years, scores of new reports, drivers of severity, the county map and the choice of a cluster count."""

from __future__ import annotations

import math

import pytest
from railmine.plans import geocode, mining


def test_yearly_rules_are_the_mined_rules(spark, small):
    rows = mining.attribute_rules_by_year(spark, small).collect()
    rules = {(tuple(r["antecedent"]), r["consequent"][0]) for r in mining.mine_attribute_rules(spark, small).collect()}
    years = {r["year"]: r["reports"] for r in rows}
    assert rules and {(tuple(r["antecedent"]), r["consequent"][0], r["year"]) for r in rows} == {(*rule, y) for rule in rules for y in years}
    assert len(rows) == len(rules) * len(years) and all(r["reports"] == years[r["year"]] for r in rows)


def test_counties_without_a_match(spark, small):
    everywhere = {m: geocode.county_accident_map(spark, small, m).collect() for m in ("null", "drop")}
    coded = geocode.geocode_incidents(spark, small).count()
    assert sum(r["reports"] for r in everywhere["null"]) == coded
    counties = geocode.load_county_points(spark, small).select("state_fips", "county_fips").collect()
    assert sorted(r[:2] for r in everywhere["drop"]) == sorted(map(tuple, counties))
    unmatched = {r[:2] for r in everywhere["null"]} - {r[:2] for r in everywhere["drop"]}
    if unmatched:
        with pytest.raises(ValueError) as error:
            geocode.county_accident_map(spark, small, "error")
        assert all(f"({state}, {county})" in str(error.value) for state, county in unmatched)
