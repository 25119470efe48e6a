"""The monthly panel on small made-up tables."""

from areapulse.operators.panel import (
    count_feature_rows,
    keyed_incidents,
    l1_normalize,
    monthly_panel,
    validate_offence_types,
    with_category_slot,
    with_future_total,
)
from areapulse.operators.versions import current_incidents
from areapulse.sources import OFFENCE_TYPE_SCHEMA
from rows import incident, incidents_df


def _features(spark, rows, width=4):
    lookup = validate_offence_types(
        spark.createDataFrame([(0, "THEFT"), (1, "BATTERY"), (3, "ARSON")], OFFENCE_TYPE_SCHEMA), width
    )
    keyed = keyed_incidents(current_incidents(incidents_df(spark, rows)))
    panel = with_future_total(monthly_panel(with_category_slot(keyed, lookup), width))
    return {(r.area, r.year, r.month): r for r in count_feature_rows(panel).collect()}


def test_label_counts_all_incidents_a_year_later(spark):
    rows = [
        incident(1, date="01/05/2013 10:00:00 AM", year="2013", primary_type="THEFT"),
        incident(2, date="01/20/2013 10:00:00 AM", year="2013", primary_type="THEFT"),
        incident(3, date="01/07/2013 10:00:00 AM", year="2013", primary_type="ARSON"),
        # Next year: one listed and two unlisted (case and space differ) incidents.
        incident(4, date="01/02/2014 10:00:00 AM", year="2014", primary_type="BATTERY"),
        incident(5, date="01/03/2014 10:00:00 AM", year="2014", primary_type="Theft"),
        incident(6, date="01/03/2014 10:00:00 AM", year="2014", primary_type="THEFT "),
        # A month with only unlisted incidents has no row but still labels the year before.
        incident(7, date="02/03/2014 10:00:00 AM", year="2014", primary_type="UNKNOWN"),
        incident(8, date="02/03/2013 10:00:00 AM", year="2013", primary_type="BATTERY"),
        # Gap: nothing in 03/2014, so 03/2013 has a null label; 03/2015 is not next year.
        incident(9, date="03/03/2013 10:00:00 AM", year="2013", primary_type="BATTERY"),
        incident(10, date="03/03/2015 10:00:00 AM", year="2015", primary_type="BATTERY"),
        # Area 0 stays; blank area and an unreadable month drop out.
        incident(11, community="0"),
        incident(12, community=" "),
        incident(13, date="1/05/2013 10:00:00 AM"),
    ]
    out = _features(spark, rows)
    assert out[(7, 2013, 1)].features == [2.0, 0.0, 0.0, 1.0]
    assert out[(7, 2013, 1)].label == 3
    assert (7, 2014, 2) not in out
    assert out[(7, 2013, 2)].label == 1
    assert out[(7, 2013, 3)].label is None
    assert (0, 2013, 1) in out
    assert len(out) == 6


def test_current_version_moves_an_incident(spark):
    rows = [
        incident(1, community="7", updated_on="01/06/2013 10:00:00 AM"),
        incident(1, community="8", updated_on="01/07/2013 10:00:00 AM"),
    ]
    out = _features(spark, rows)
    assert list(out) == [(8, 2013, 1)]


def test_l1_normalize(spark):
    df = spark.createDataFrame([([1.0, -3.0, 0.0],), ([0.0, 0.0, 0.0],)], "features array<double>")
    once = l1_normalize(df)
    twice = l1_normalize(once)
    got = [r.features for r in once.collect()]
    assert got[0] == [0.25, -0.75, 0.0]
    assert got[1] == [0.0, 0.0, 0.0]
    assert [r.features for r in twice.collect()] == got
