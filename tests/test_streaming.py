"""Streaming jobs end where the batch jobs end, for any file order and after restarts."""

import datetime
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from areapulse.operators.validation import quarantined_incidents, with_failure_reason
from areapulse.operators.versions import latest_versions
from areapulse.plans import base, incidents
from areapulse.plans.reports import _area_month_counts
from areapulse.sources import INCIDENT_COLUMNS
from areapulse.streaming import jobs
from compare import normalized
from rows import incident

ARROW_SCHEMA = pa.schema([("incident_id", pa.int64())] + [(c, pa.string()) for c in INCIDENT_COLUMNS[1:]])


def _write_file(rows, path):
    table = pa.Table.from_pylist([dict(zip(INCIDENT_COLUMNS, r)) for r in rows], schema=ARROW_SCHEMA)
    pq.write_table(table, path)


def _chunks(df, n, newest_first=True):
    """Split a table into n chunks so that newer versions tend to arrive before older ones."""
    key = F.col("updated_on")
    rows = [tuple(r) for r in df.orderBy(key.desc() if newest_first else key.asc(), "incident_id").collect()]
    size = (len(rows) + n - 1) // n
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def _same(a, b):
    assert a.columns == b.columns
    assert normalized(a.collect()) == normalized(b.collect())


@pytest.fixture
def feed(scratch):
    """A source folder, a work folder, and a function that adds a file of rows to the source."""
    source, work = os.path.join(scratch, "source"), os.path.join(scratch, "work")
    os.makedirs(source)

    def add(rows):
        _write_file(rows, os.path.join(source, f"part-{len(os.listdir(source))}.parquet"))

    return source, work, add


def test_ingest_with_restart_matches_batch(spark, sf_dir, feed):
    source, work, add = feed
    for i, rows in enumerate(_chunks(base.incidents(spark, sf_dir), 4)):
        add(rows)
        if i == 1:
            jobs.ingest_incidents(spark, source, work, files_per_batch=1)
    found = jobs.ingest_incidents(spark, source, work, files_per_batch=1)
    _same(found.typed, incidents.load_incidents(spark, sf_dir))
    _same(found.quarantine, incidents.quarantine_incidents(spark, sf_dir))


def test_corrected_incident_leaves_an_emptied_quarantine(spark, feed):
    source, work, add = feed
    assert [t.count() for t in jobs.ingest_incidents(spark, source, work)] == [0, 0]
    add([incident(1, date="some day")])
    assert [t.count() for t in jobs.ingest_incidents(spark, source, work)] == [0, 1]
    add([incident(1, updated_on="01/07/2013 10:00:00 AM")])
    assert [t.count() for t in jobs.ingest_incidents(spark, source, work)] == [1, 0]


def test_ingest_stores_micro_batches_as_they_come(spark, feed):
    source, work, add = feed
    newer = incident(1, updated_on="01/07/2013 10:00:00 AM", beat="0112")
    add([incident(1), incident(1), newer, newer, incident(2, ward=None), incident(None), incident(3, updated_on="?", arrest="?")])
    found = jobs.ingest_incidents(spark, source, work)
    assert spark.read.parquet(os.path.join(work, "rows")).count() == 7
    assert {(r.incident_id, r.beat, r.ward is None) for r in found.typed.collect()} == {(None, 111, False), (1, 112, False), (2, 111, True)}
    assert [(r.incident_id, r.reason) for r in found.quarantine.collect()] == [(3, "flag")]


def test_ingest_types_incidents_before_they_are_shuffled(spark, feed):
    source, work, add = feed
    add([incident(1)])
    plan = jobs.ingest_incidents(spark, source, work).typed._jdf.queryExecution().executedPlan().toString()
    moved, read = plan.split("Exchange")
    assert "community#" in read and "community#" not in moved


def test_area_month_counts_match_batch(spark, sf_dir, feed):
    source, work, add = feed
    for rows in _chunks(base.incidents(spark, sf_dir), 3):
        add(rows)
    _same(jobs.count_area_months(spark, source, work, files_per_batch=1), _area_month_counts(spark, sf_dir))


def test_moved_incident_leaves_its_old_count(spark, feed):
    source, work, add = feed
    add([incident(i, community="7", updated_on="01/06/2013 10:00:00 AM") for i in (1, 2)])
    jobs.count_area_months(spark, source, work)
    add([incident(1, community="8", updated_on="01/07/2013 10:00:00 AM"),
         incident(1, community="9", updated_on="01/05/2013 10:00:00 AM"),
         incident(2, community=" ", updated_on="01/07/2013 10:00:00 AM")])
    assert [tuple(r) for r in jobs.count_area_months(spark, source, work).collect()] == [(8, 2013, 1, 1)]


def test_upserts_match_batch(spark, sf_dir, feed):
    source, work, add = feed
    for rows in _chunks(base.incident_updates(spark, sf_dir), 3):
        add(rows)
    merged = jobs.upsert_feed(spark, base.incidents(spark, sf_dir), source, work, files_per_batch=1)
    _same(merged, incidents.upsert_incident_updates(spark, sf_dir))


def test_quarantine_log_is_the_same_in_any_order(spark, scratch):
    def version(day, i=1, **fields):
        return incident(i, updated_on=f"01/{day:02d}/2013 10:00:00 AM", **fields)

    table = [version(6), version(7, date="?"), version(7, date="?"), version(8, year="1999"), version(10), version(9, 2, arrest="?"), version(6, 3)]
    corrections = [version(9), version(10, ward="x"), version(9, 3)]
    want = [(1, 7, "entered", "date"), (1, 9, "left", "year"), (1, 10, "entered", "code"), (2, 9, "entered", "flag")]
    for order in (1, -1):
        folder = os.path.join(scratch, f"order{order}")
        sources = [os.path.join(folder, name) for name in ("table", "corrections")]
        for source in sources:
            os.makedirs(source)
        for i, (first, second) in enumerate(((table[:4], corrections[:1]), (table[4:], corrections[1:]))[::order]):
            _write_file(first, os.path.join(sources[0], f"{i}.parquet"))
            _write_file(second, os.path.join(sources[1], f"{i}.parquet"))
            log = jobs.log_quarantine_changes(spark, *sources, os.path.join(folder, "work"))
        assert sorted((r.incident_id, r.changed_at.day, r.change, r.reason) for r in log.collect()) == want


def test_last_quarantine_change_tells_the_newest_version(spark, sf_dir):
    log = jobs.stream_quarantine_changes(spark, sf_dir).collect()
    by_id = {}
    for row in sorted(log):
        by_id.setdefault(row.incident_id, []).append(row.change)
    assert all(changes == (["entered", "left"] * len(changes))[: len(changes)] for changes in by_id.values())
    both = base.incidents(spark, sf_dir).union(spark.read.parquet(os.path.join(sf_dir, "incident_corrections.parquet")))
    bad = {r.incident_id for r in quarantined_incidents(with_failure_reason(latest_versions(both))).collect()}
    assert {i for i, changes in by_id.items() if changes[-1] == "entered"} == bad


def test_windowed_counts_drop_late_rows(spark, feed):
    source, work, add = feed
    day = "03/{:02d}/2015 10:00:00 AM"
    add([incident(i, date=day.format(d)) for i, d in enumerate([1, 2, 2, 3, 5], start=1)])
    jobs.windowed_daily_counts(spark, source, work, lateness="2 days")
    add([incident(10, date=day.format(10))])
    jobs.windowed_daily_counts(spark, source, work, lateness="2 days")
    # Day 2 is closed by now: this row is late and dropped. Day 9 is still open.
    add([incident(11, date=day.format(2)), incident(12, date=day.format(9))])
    out = jobs.windowed_daily_counts(spark, source, work, lateness="2 days")
    assert {(r.area, r.day.day): r.n for r in out.collect()} == {(7, 1): 1, (7, 2): 2, (7, 3): 1, (7, 5): 1}


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_windowed_counts_take_each_incident_once_on_its_own_day(spark, feed, zone):
    source, work, add = feed
    late, early = "07/05/2015 11:30:00 PM", "07/05/2015 12:10:00 AM"
    add([incident(1, date=late), incident(1, date=late), incident(1, date=late, updated_on="07/09/2015 10:00:00 AM"),
         incident(2, date=early), incident(3, date="07/20/2015 10:00:00 AM")])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = jobs.windowed_daily_counts(spark, source, work).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in rows] == [(7, datetime.date(2015, 7, 5), 2)]


JOBS = (jobs.stream_ingest_incidents, jobs.stream_area_month_counts, jobs.stream_incident_upserts,
        jobs.stream_windowed_daily_counts)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_table_may_be_one_file_or_a_folder(spark, data_root, scratch, job):
    files = os.path.join(data_root, "sf0.001")
    for name in ("incidents", "incident_updates"):
        table = spark.read.parquet(os.path.join(files, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    one = job(spark, files)
    assert one.count() > 0
    _same(job(spark, scratch), one)


def test_registered_stream_jobs_match_batch(spark, sf_dir):
    _same(jobs.stream_ingest_incidents(spark, sf_dir), incidents.load_incidents(spark, sf_dir))
    _same(jobs.stream_incident_upserts(spark, sf_dir), incidents.upsert_incident_updates(spark, sf_dir))


def corrections_by_hand(exported, corrections):
    """Every match, found by comparing all rows."""
    at = INCIDENT_COLUMNS.index("updated_on")
    read = lambda row: datetime.datetime.strptime(row[at], "%m/%d/%Y %I:%M:%S %p")
    return sorted(
        (a[0], read(a), read(b), tuple(c for c, x, y in zip(INCIDENT_COLUMNS, a, b) if x != y and c != "updated_on"))
        for a in set(exported) for b in set(corrections)
        if a[0] == b[0] and datetime.timedelta(0) < read(b) - read(a) <= datetime.timedelta(days=90)
    )


def found_corrections(table):
    return sorted((*r[:3], tuple(r[3])) for r in table.collect())


@pytest.mark.parametrize("order", [1, -1])
def test_corrections_match_in_any_order_and_after_restarts(spark, scratch, order):
    def version(i, day, **fields):
        return incident(i, updated_on=(datetime.datetime(2013, 1, 1, 10) + datetime.timedelta(days=day)).strftime("%m/%d/%Y %I:%M:%S %p"), **fields)

    exported = [version(1, 0), version(1, 0), version(1, 5, ward=""), version(2, 0, ward=None), version(3, 9), version(4, 0)]
    corrections = [version(1, 90, ward=None, beat="0112"), version(1, 5), version(2, 91), version(2, 90, ward=""), version(3, 9), version(4, 1), version(4, 1), version(5, 1)]
    want = corrections_by_hand(exported, corrections)
    assert [(m[0], m[3]) for m in want] == [(1, ()), (1, ("beat", "ward")), (1, ("beat", "ward")), (2, ("ward",)), (4, ())]
    sources = [os.path.join(scratch, name) for name in ("exported", "corrections")]
    for source in sources:
        os.makedirs(source)
    # one side runs ahead of the other, in two runs of the stream
    for half in range(2):
        for source, rows in list(zip(sources, (exported, corrections)))[::order]:
            for i, row in list(enumerate(rows))[half * len(rows) // 2 : (half + 1) * len(rows) // 2]:
                _write_file([row], os.path.join(source, f"{i}.parquet"))
            found = jobs.match_corrections(spark, *sources, os.path.join(scratch, "work"), files_per_batch=2)
    assert found_corrections(found) == want
    assert found_corrections(jobs.match_corrections(spark, *sources, os.path.join(scratch, "bounded"), "100 days")) == want


@pytest.fixture
def corrected(spark, scratch):
    """A function that matches the rows of an export with those of its corrections."""

    def match(exported, corrections):
        sources = [os.path.join(scratch, f"{name}.parquet") for name in ("exported", "corrections")]
        for source, rows in zip(sources, (exported, corrections)):
            _write_file(rows, source)
        return jobs.match_corrections(spark, *sources, os.path.join(scratch, "work"))

    return match


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_corrections_are_compared_exactly_as_stored(spark, corrected, zone):
    # Texts made up for the test: each differs from all others, some only by quotes, spaces, control characters or being missing.
    texts = [None, "", " ", "null", '"null"', "[]", 'a","b', "a\\", "a\\\\", "a\n", "a\r\n", "a\x00", "é", "e\u0301", "\U0001f600", "\xa0"]
    times = [("12/31/1899 11:59:59 PM", "01/01/1900 12:00:00 AM"), ("03/10/2013 01:30:00 AM", "03/10/2013 02:30:00 AM"), ("11/03/2052 01:30:00 AM", "11/03/2052 01:30:01 AM")]
    pairs = [(a, b, *times[(i + j) % 3]) for i, a in enumerate(texts) for j, b in enumerate(texts)]
    exported = [incident(i, case_number=a, location=a, updated_on=t) for i, (a, b, t, u) in enumerate(pairs)] + [incident(None)]
    corrections = [incident(i, case_number=b, location=b, updated_on=u) for i, (a, b, t, u) in enumerate(pairs)] + [incident(None, updated_on="01/07/2013 10:00:00 AM")]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = found_corrections(corrected(exported, corrections))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    read = lambda text: datetime.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    assert found == [(i, read(t), read(u), ("case_number", "location") if a != b else ()) for i, (a, b, t, u) in enumerate(pairs)]


def test_corrections_move_their_columns_as_one_text(corrected, monkeypatch):
    monkeypatch.setattr(jobs, "stream_to_folders", lambda stream, work_dir: stream)
    plan = corrected([incident(1)], [incident(1)])._jdf.queryExecution().analyzed().toString()
    moved, read = plan.split("Deduplicate", 1)
    assert "ward#" in read and "ward#" not in moved


def test_all_corrections_match_as_in_a_batch(spark, sf_dir):
    exported, corrections = ([tuple(r) for r in read(spark, sf_dir).collect()] for read in (base.incidents, base.incident_corrections))
    ids = {r[0] for r in corrections}
    want = corrections_by_hand([r for r in exported if r[0] in ids], corrections)
    assert want and found_corrections(jobs.stream_match_corrections(spark, sf_dir)) == want


def test_a_repeated_micro_batch_replaces_its_rows(spark, feed):
    source, work, add = feed
    add([incident(1), incident(2)])
    assert jobs.ingest_incidents(spark, source, work).typed.count() == 2
    # without its commit, the stream takes the micro-batch for failed and repeats it
    for commit in glob.glob(os.path.join(work, "checkpoint", "commits", "*0*")) + glob.glob(os.path.join(work, "checkpoint", "commits", ".*0*")):
        os.remove(commit)
    assert jobs.ingest_incidents(spark, source, work).typed.count() == 2
    assert len(glob.glob(os.path.join(work, "rows", "batch=*"))) == 1
