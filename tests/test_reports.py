"""Reporting jobs on small made-up exports with answers written by hand."""

import os
import re

import pytest

from areapulse.functions import trimmed_double
from areapulse.operators.models import fit_boosted_regressor, with_vector
from areapulse.operators.quality import column_profile
from areapulse.plans import classification, clustering, incidents, reports
from areapulse.sources import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from rows import incident


@pytest.fixture
def export(spark, scratch):
    def write(rows):
        spark.createDataFrame(rows, INCIDENT_SCHEMA).write.parquet(os.path.join(scratch, "incidents.parquet"))
        return scratch

    return write


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _dated(i, year, month=1, **fields):
    return incident(i, date=f"{month:02d}/05/{year} 10:00:00 AM", year=str(year), **fields)


def test_quarantine_names_the_first_failing_check(spark, export):
    good = {"community": " ", "beat": None, "arrest": " TRUE", "domestic": "False "}
    rows = [
        incident(1, date="1/05/2013 10:00:00 AM", year="2012", community="x"), incident(2, date="02/30/2013 10:00:00 AM"),
        incident(3, year="2012", community="x"), incident(4, year=None), incident(5, community="04B", beat="08A"),
        incident(6, beat="08A", arrest="maybe"), incident(7, ward="x"), incident(8, district="1.5"),
        incident(9, arrest="maybe"), incident(10, domestic=None), incident(11, **good),
        incident(12, arrest="maybe"), incident(12, updated_on="01/07/2013 10:00:00 AM"),
    ]
    found = {r.incident_id: r.reason for r in incidents.quarantine_incidents(spark, export(rows)).collect()}
    assert found == {1: "date", 2: "date", 3: "year", 4: "year", 5: "area", 6: "code", 7: "code", 8: "code", 9: "flag", 10: "flag"}


def test_encoding_numbers_categories_before_filtering(spark, export):
    rows = [incident(1, primary_type="THEFT"), incident(2, primary_type="Theft", arrest="False"),
            incident(3, primary_type="ARSON", beat=" "), incident(4, primary_type="THEFT ", arrest="true", fbi_code="08A"),
            incident(5, primary_type="THEFT", domestic="", ward="1"), incident(6, primary_type="BATTERY", fbi_code="04A")]
    found = {r.incident_id: (r.category, r.arrest, r.domestic, r.label) for r in incidents.encode_incidents(spark, export(rows)).collect()}
    # ARSON 1, BATTERY 2, THEFT 3, 'THEFT ' 4, Theft 5
    assert found == {1: ("THEFT", 0, 0, 3), 2: ("Theft", 1, 0, 5), 6: ("BATTERY", 0, 0, 2)}


def test_incidents_are_not_shuffled_by_category(spark, sf_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = incidents.encode_incidents(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(category" not in plan


def test_history_flags_are_strictly_above_the_mean(spark, export):
    rows = [_dated(100 * area + i, year, community=str(area)) for year, counts in {2001: (1, 2, 3), 2002: (2, 2, 2)}.items()
            for area, n in enumerate(counts, start=1) for i in range(10 * (year - 2001), 10 * (year - 2001) + n)]
    found = {r.area: (r.flags[:2], r.above_mean_years) for r in clustering.area_history_flags(spark, export(rows)).collect()}
    assert found == {1: ([0, 0], 0), 2: ([0, 0], 0), 3: ([1, 0], 1)}


def test_gaps_and_rolling_counts_follow_the_calendar(spark, export):
    months = [(2012, 3), (2012, 12), (2012, 12), (2013, 3), (2013, 11)]
    folder = export([_dated(i, *when) for i, when in enumerate(months)] + [_dated(9, 2013, 5, community="8")])
    assert _rows(reports.panel_gaps(spark, folder)) == [(7, 2012, 3, 2013, 11, 21, 17), (8, 2013, 5, 2013, 5, 1, 0)]
    rolling = [r for r in _rows(reports.rolling_twelve_month_counts(spark, folder)) if r[0] == 7]
    assert rolling == [(7, 2012, 12, 2, 3, 0), (7, 2012, 3, 1, 1, 0), (7, 2013, 11, 1, 4, 0), (7, 2013, 3, 1, 3, 1)]


def test_top_lists_break_ties_by_code_point(spark, export):
    kinds = ["b", "a", "B", "é", "b", "c"]
    rows = [incident(i, primary_type=k, location_desc=k, block=k) for i, k in enumerate(kinds)] + [incident(9, community="0", location_desc=None, block="b")]
    folder = export(rows)
    assert _rows(reports.top_categories_per_area_year(spark, folder)) == [(7, 2013, 1, "b", 2), (7, 2013, 2, "B", 1), (7, 2013, 3, "a", 1)]
    assert [r[2] for r in _rows(reports.top_locations_per_area(spark, folder))] == ["b", "B", "a", "c", "é"]
    assert _rows(reports.hot_blocks_by_year(spark, folder))[0] == (2013, 1, "b", 3)


def test_reporting_lag_at_the_bucket_edges(spark, export):
    edges = {"01/05/2013 09:59:59 AM": "negative", "01/05/2013 10:00:00 AM": "day", "01/06/2013 09:59:59 AM": "day",
             "01/06/2013 10:00:00 AM": "week", "01/12/2013 10:00:00 AM": "month", "02/05/2013 10:00:00 AM": "year",
             "01/06/2014 09:59:59 AM": "year", "01/06/2014 10:00:00 AM": "later"}
    folder = export([incident(i, updated_on=t) for i, t in enumerate(edges)] + [incident(99, date="2013-01-05T10:00:00")])
    want = {(2013, b, [*edges.values()].count(b)) for b in edges.values()}
    assert {tuple(r) for r in reports.reporting_lag_profile(spark, folder).collect()} == want


def test_column_profile_and_repeats(spark, export):
    rows = [incident(1, ward=None), incident(1, ward=None), incident(1, ward=" \t", updated_on="01/07/2013 10:00:00 AM"),
            incident(2, ward="\xa0"), incident(3, ward=""), incident(3, ward="")]
    folder = export(rows)
    found = {r.column_name: tuple(r)[1:] for r in incidents.column_quality_profile(spark, folder).collect()}
    assert len(found) == 22 and found["ward"] == (6, 2, 3, 3) and found["incident_id"] == (6, 0, 0, 3)
    assert _rows(incidents.export_repeat_summary(spark, folder)) == [(6, 3, 4, 2, 1)]


def test_column_profile_of_missing_values_and_no_rows(spark, export):
    folder = export([incident(None, ward=None, beat="É"), incident(None, ward=None, beat="é"), incident(7, ward=None, beat="é ")])
    found = {r.column_name: tuple(r)[1:] for r in incidents.column_quality_profile(spark, folder).collect()}
    assert (found["incident_id"], found["ward"], found["beat"]) == ((3, 2, 0, 1), (3, 3, 0, 0), (3, 0, 0, 3))
    assert column_profile(spark.createDataFrame([], INCIDENT_SCHEMA), INCIDENT_COLUMNS, numeric=("incident_id",)).collect() == []


def test_column_profile_holds_one_column_at_a_time(spark, sf_dir):
    plan = incidents.column_quality_profile(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert sorted(re.findall(r"ReadSchema: struct<(\w+):\w+>", plan)) == sorted(INCIDENT_COLUMNS)


def test_repeats_are_combined_before_the_shuffle(spark, sf_dir):
    plan = incidents.export_repeat_summary(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan.split("Exchange")[-1]  # below the first shuffle


@pytest.mark.parametrize("text, number", [("12.5", 12.5), (" -3 ", -3.0), (".5", 0.5), ("7.", 7.0), ("1e3", 1000.0), ("NaN", None),
                                          ("Infinity", None), ("5d", None), ("06F", None), (".", None), ("", None), (None, None), ("1\n", None)])
def test_numbers_are_read_strictly(spark, text, number):
    assert spark.createDataFrame([(text,)], "v string").select(trimmed_double("v")).first()[0] == number


def test_boosted_trees_learn_a_step(spark):
    rows = [([float(i % 7), float(i % 3)], 100.0 if i % 7 > 3 else 10.0) for i in range(400)]
    data = with_vector(spark.createDataFrame(rows, "features array<double>, label double"))
    errors = [abs(r.label - r.prediction) for r in fit_boosted_regressor(data).transform(data).collect()]
    assert max(errors) < 45  # ten rounds at rate 0.1 close more than half of the step


def test_classifiers_use_the_planted_field(spark):
    # Made-up encoded rows: the class code gives the category, the beat gives the arrest.
    rows = [(i, ["ARSON", "THEFT"][i % 2], int(i % 10 > 6), 0, str(i % 10), "1", str(i % 50), "7", "0" + "96"[i % 2], 1 + i % 2) for i in range(3_000)]
    encoded = spark.createDataFrame(rows, "incident_id long, category string, arrest int, domestic int, beat string, district string, "
                                          "ward string, community string, fbi_code string, label int")
    for classify in (classification.classify_encoded, classification.classify_encoded_arrests):
        found = classify(encoded).collect()
        assert sum(r.label == r.prediction for r in found) > 0.95 * len(found) > 500
