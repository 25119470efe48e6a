"""Expected daily counts and correction delays worked out by hand; all rows are made up."""

import datetime

import pytest

from areapulse.plans import base, delays
from rows import incident, incidents_df

DAY = datetime.timedelta(days=1)


def arrival(i, day, delay, hour=10):
    happened = datetime.datetime(2016, 7, day, hour)
    return i, happened.strftime("%m/%d/%Y %I:%M:%S %p"), "7", (happened + delay * DAY).strftime("%m/%d/%Y %I:%M:%S %p")


def arrivals(spark, rows):
    return spark.createDataFrame(rows, "incident_id long, date string, community string, received_on string")


def test_a_triangle_worked_out_by_hand(spark):
    ids = iter(range(100))
    rows = [arrival(next(ids), day, delay) for day, delays_ in {1: [0, 0, 1, 2], 2: [0, 1, 1], 3: [0, 0], 4: [0]}.items() for delay in delays_]
    rows += [rows[0], (0, rows[0][1], None, "07/03/2016 10:00:00 PM"),  # delivered again
             (90, "07/09/2016 10:00:00 AM", "7", "07/03/2016 10:00:00 AM"),  # a clock that was ahead
             (91, "2016-07-01T10:00:00", "7", "07/02/2016 10:00:00 AM"),
             (92, "06/20/2016 10:00:00 AM", "7", "07/02/2016 10:00:00 AM"),  # before the feed began
             (93, "07/04/2016 10:00:00 AM", "7", "07/05/2016 12:00:00 AM")]
    found = {r.day.day: (r.received, r.expected) for r in delays.expected_daily_counts(arrivals(spark, rows)).collect()}
    # from delay 0 to 1, days 1 to 3 grew from 5 to 8; from 1 to 2, days 1 and 2 grew from 6 to 7
    assert found == {1: (4, 4.0), 2: (3, 3.0), 3: (2, pytest.approx(2 * 7 / 6)), 4: (1, pytest.approx(8 / 5 * 7 / 6))}
    early = delays.expected_daily_counts(arrivals(spark, rows), datetime.datetime(2016, 7, 3)).collect()
    assert sorted((r.day.day, r.received) for r in early) == [(1, 3), (2, 1)]
    assert delays.expected_daily_counts(arrivals(spark, [])).count() == 0


def test_expected_counts_beat_the_raw_ones(spark, data_root):
    feed = base.table(spark, f"{data_root}/sf0.1", "incident_arrivals")
    final = {r.day: r.received for r in delays.expected_daily_counts(feed).collect()}
    cut = min(final) + 20 * DAY
    past = delays.expected_daily_counts(feed, datetime.datetime.combine(cut, datetime.time())).collect()
    recent = [r for r in past if (cut - r.day).days <= 4]
    assert len(recent) == 4
    assert sum(abs(r.expected - final[r.day]) for r in recent) < 0.5 * sum(abs(r.received - final[r.day]) for r in recent)


def test_survival_with_ties_and_open_ends(spark):
    def version(i, day, hour=10):
        return incident(i, updated_on=f"01/{day:02d}/2013 {hour:02d}:00:00 AM")

    exported = [version(1, 1), version(1, 3), version(2, 1), version(3, 1), version(4, 5), version(5, 1), version(6, 9)]
    corrections = [version(1, 4), version(1, 6), version(2, 4, 11), version(3, 8, 9), version(5, 1), version(6, 2), version(99, 11)]
    # days: 1 and 2 corrected after 3, 3 after 6 (an hour short of 7); 4 open for 6, 5 for 10 and 6 for 2
    want = [(3, 5, 2, pytest.approx(3 / 5)), (6, 3, 1, pytest.approx(3 / 5 * 2 / 3))]
    tables = [incidents_df(spark, rows + rows[:2]) for rows in (exported, corrections)]
    assert sorted(tuple(r) for r in delays.correction_survival(*tables).collect()) == want
    nothing = incidents_df(spark, [])
    assert delays.correction_survival(tables[0], nothing).count() == delays.correction_survival(nothing, nothing).count() == 0


def test_everything_corrected_leaves_nothing(spark):
    versions = [incidents_df(spark, [incident(1, updated_on=f"01/0{day}/2013 10:00:00 AM")]) for day in (1, 3)]
    assert [tuple(r) for r in delays.correction_survival(*versions).collect()] == [(2, 1, 1, 0.0)]
