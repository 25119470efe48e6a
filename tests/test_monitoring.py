"""Monitoring jobs on small made-up exports with answers written by hand."""

import os

import pytest

from areapulse.operators.versions import version_periods
from areapulse.plans import classification, features, forecasting, monitoring
from areapulse.sources import INCIDENT_SCHEMA
from rows import incident, incidents_df


@pytest.fixture
def export(spark, scratch):
    def write(rows):
        spark.createDataFrame(rows, INCIDENT_SCHEMA).write.parquet(os.path.join(scratch, "incidents.parquet"))
        return scratch

    return write


def _counts(area, month, by_year, first_id):
    """As many incidents of an area and month as ``by_year`` says."""
    ids = iter(range(first_id, first_id + 10_000))
    return [incident(next(ids), community=str(area), date=f"{month:02d}/05/{year} 10:00:00 AM", year=str(year))
            for year, n in by_year.items() for _ in range(n)]


def test_anomalies_need_more_than_three_deviations_and_five_years(spark, export):
    steady = dict.fromkeys(range(2001, 2017), 2)
    rows = _counts(1, 3, steady | {2004: 9, 2016: 0}, 0)  # 2004 has no history yet; its 9 widens what follows
    rows += _counts(2, 3, steady | {2010: 3, 2011: 0}, 1_000)
    # 1, 3, 1, 3, 1, 3, 1, 3, 2 has mean 2 and deviation 1: 5 is at exactly three deviations.
    rows += _counts(3, 3, dict(zip(range(2001, 2011), [1, 3, 1, 3, 1, 3, 1, 3, 2, 5])), 2_000)
    found = {(r.area, r.year, r.month): (r.n, r.mean_count, r.deviation) for r in monitoring.area_month_anomalies(spark, export(rows)).collect()}
    assert found[2, 2010, 3] == (3, 2.0, 0.0)
    assert found[2, 2011, 3][0] == 0
    assert (1, 2004, 3) not in found and (1, 2016, 3) not in found and (3, 2010, 3) not in found


def test_mismatches_by_share_of_the_beat(spark, export):
    rows = [incident(i, beat="0721", community="7") for i in range(97)]
    rows += [incident(i, beat=" 721", community="8") for i in (100, 101)]  # 2 of 100
    rows += [incident(102, beat="0721", community="9")]  # 1 of 100
    rows += [incident(103, beat="08A", community="7"), incident(104, beat="0721", community="04B"),
             incident(105, beat="0721", community="0"), incident(106, beat=" ", community="9"), incident(107, beat="0721", community=None)]
    found = {tuple(r) for r in monitoring.beat_area_mismatches(spark, export(rows)).collect()}
    assert found == {(102, "0721", "9", 7), (103, "08A", "7", None), (104, "0721", "04B", 7)}


def test_near_repeats_at_their_limits(spark, export):
    def at(i, x, y, date, kind="THEFT"):
        return incident(i, x_coordinate=str(x), y_coordinate=str(y), date=date, primary_type=kind)

    rows = [
        at(1, 1000, 1000, "03/01/2013 10:00:00 AM"),
        at(2, 1300, 1400, "03/15/2013 10:00:00 AM"),  # exactly 500 feet and 14 days after the first
        at(3, 1300.1, 1400, "03/01/2013 10:00:00 AM"),  # a little too far from the first, and at the same second
        at(4, 1000, 1000, "03/15/2013 10:00:01 AM"),  # a second too late for the first, but near the second
        at(5, 9000, 9000, "03/02/2013 10:00:00 AM"), at(6, 9000, 9000, "03/03/2013 10:00:00 AM", "ARSON"),
        at(7, "NaN", 1000, "03/03/2013 10:00:00 AM"), incident(8),
    ]
    found = {r.primary_type: (r.incidents, r.near_repeats, r.share) for r in monitoring.near_repeat_rates(spark, export(rows)).collect()}
    assert found == {"THEFT": (5, 2, 0.4), "ARSON": (1, 0, 0.0)}


def test_busy_cells_are_not_sorted_as_a_whole(spark, export, capsys):
    times = ["01/01/2013 10:00:00 AM", "01/01/2013 10:00:00 AM", "01/15/2013 10:00:00 AM", "01/29/2013 10:00:01 AM", "01/29/2013 10:00:02 AM"]
    rows = [incident(i, x_coordinate="1000", y_coordinate="1000", date=t) for i, t in enumerate(times)]
    found = monitoring.near_repeat_rates(spark, export(rows))
    assert [(r.incidents, r.near_repeats) for r in found.collect()] == [(5, 2)]
    found.explain()
    windows = [line for line in capsys.readouterr().out.splitlines() if "Window [" in line and "cx" in line]
    assert windows and all("fortnight" in line for line in windows)


def test_near_repeats_move_no_pairs_of_incidents(spark, export, capsys):
    monitoring.near_repeat_rates(spark, export([incident(1, x_coordinate="1000", y_coordinate="1000")])).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Join" not in plan and "Generate explode(array" not in plan


def test_version_periods(spark):
    def version(day, **fields):
        return incident(1, updated_on=f"01/{day:02d}/2013 10:00:00 AM", **fields)

    table = [version(1), version(1), version(3, arrest="true"), version(4, arrest="true", block="B"), incident(2, location_desc=None)]
    feed = [version(2, ward="9"), version(3, arrest="false"), version(5, arrest="true"), version(6), incident(2, location_desc=None)]
    rows = version_periods(incidents_df(spark, table), incidents_df(spark, feed)).collect()
    periods = sorted((r.incident_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.arrest) for r in rows)
    # the feed's row of day 3 wins, so the flag changes on day 4 and back on day 6
    assert periods == [(1, 1, 4, "false"), (1, 4, 6, "true"), (1, 6, None, "false"), (2, 6, None, "false")]


def test_calibration_counts_every_scored_row(spark, sf_dir):
    rows = forecasting.forecast_level_calibration(spark, sf_dir).collect()
    scored = features.build_level_features(spark, sf_dir).where("year = 2014").count()
    assert [r.level for r in sorted(rows)] == [0, 1, 2, 3, 4]
    assert sum(r.true_rows for r in rows) == sum(r.forecasts for r in rows) == scored
    assert all(r.came_true <= min(r.true_rows, r.forecasts) for r in rows)
    assert all((r.share is None) == (r.forecasts == 0) for r in rows)


def test_category_report_covers_every_category(spark, sf_dir, scratch):
    report, metrics = classification.run_category_classifier_report(spark, sf_dir, scratch)
    rows = report.collect()
    stored = spark.read.parquet(os.path.join(scratch, "encoded"))
    assert {(r.label, r.category) for r in rows} == {tuple(r) for r in stored.select("label", "category").distinct().collect()}
    assert sum(r.test_rows for r in rows) == sum(r.predicted for r in rows) == metrics["n"]
    assert abs(sum(r.correct for r in rows) / metrics["n"] - (1 - metrics["error"])) < 1e-9
    assert os.path.isdir(os.path.join(scratch, "model"))
