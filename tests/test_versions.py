from pyspark.sql import functions as F

from areapulse.operators.versions import feed_outcomes, latest_versions, merge_versions, newest_of_merge
from rows import incident, incidents_df


def _by_id(df):
    return {r["incident_id"]: r for r in df.collect()}


def test_latest_version_compares_times_not_text(spark):
    df = incidents_df(spark, [
        incident(1, updated_on="01/02/2015 11:00:00 AM", arrest="false"),
        incident(1, updated_on="01/02/2015 01:00:00 PM", arrest="true"),
        incident(1, updated_on="01/02/2015 01:00:00 PM", arrest="true"),
        incident(2, updated_on="12/31/2014 11:00:00 PM"),
    ])
    out = _by_id(latest_versions(df))
    assert len(out) == 2
    assert out[1]["arrest"] == "true"


def test_merge_keeps_newest_and_inserts(spark):
    base = incidents_df(spark, [
        incident(1, updated_on="01/02/2015 01:00:00 PM", arrest="false"),
        incident(2, updated_on="01/02/2015 01:00:00 PM", arrest="false"),
        incident(3, updated_on="01/02/2015 01:00:00 PM", arrest="false"),
    ])
    feed = incidents_df(spark, [
        incident(1, updated_on="01/03/2015 01:00:00 AM", arrest="true"),   # newer: replaces
        incident(2, updated_on="01/01/2015 01:00:00 AM", arrest="true"),   # older: loses
        incident(3, updated_on="01/02/2015 01:00:00 PM", arrest="true"),   # same time: feed wins
        incident(4, updated_on="01/02/2015 01:00:00 PM", ward="9"),        # new incident
        incident(4, updated_on="01/02/2015 01:00:00 PM", ward="10"),       # tie in feed: greatest text
    ])
    out = _by_id(merge_versions(base, feed))
    assert out[1]["arrest"] == "true"
    assert out[2]["arrest"] == "false"
    assert out[3]["arrest"] == "true"
    assert out[4]["ward"] == "9"


def test_merge_is_order_free_over_batches(spark):
    base = incidents_df(spark, [incident(i, updated_on="01/02/2015 01:00:00 PM") for i in range(1, 6)])
    feed_rows = [
        incident(1, updated_on="01/05/2015 01:00:00 PM", arrest="true"),
        incident(1, updated_on="01/04/2015 01:00:00 PM", arrest="false"),
        incident(2, updated_on="01/02/2015 01:00:00 PM", block="B"),
        incident(2, updated_on="01/02/2015 01:00:00 PM", block="A"),
        incident(9, updated_on="01/02/2015 01:00:00 PM"),
    ]
    once = merge_versions(base, incidents_df(spark, feed_rows))
    state = base.withColumn("_from_feed", F.lit(0))
    for part in (feed_rows[3:], feed_rows[:3]):
        state = newest_of_merge(state.unionByName(incidents_df(spark, part).withColumn("_from_feed", F.lit(1))))
    twice = state.drop("_from_feed")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_feed_outcomes(spark):
    base = incidents_df(spark, [incident(1, updated_on="01/02/2015 01:00:00 PM"),
                                incident(2, updated_on="01/02/2015 01:00:00 PM")])
    feed = incidents_df(spark, [
        incident(1, updated_on="01/03/2015 01:00:00 PM"),
        incident(1, updated_on="01/01/2015 01:00:00 PM"),
        incident(2, updated_on="01/02/2015 01:00:00 PM"),
        incident(3, updated_on="01/02/2015 01:00:00 PM"),
        incident(3, updated_on="01/02/2015 01:00:00 PM"),
    ])
    got = {r["outcome"]: r["n"] for r in feed_outcomes(base, feed).collect()}
    assert got == {"replace": 1, "stale": 1, "same_time": 1, "insert": 2}


def test_hot_incident_with_many_copies(spark):
    # One incident repeated a few thousand times (a third of all rows) next to ordinary ones.
    hot = [incident(1, updated_on="01/02/2015 01:00:00 PM")] * 3000
    hot += [incident(1, updated_on="01/03/2015 01:00:00 PM", arrest="true")] * 1000
    rows = hot + [incident(i, updated_on="01/02/2015 01:00:00 PM") for i in range(2, 8002)]
    df = incidents_df(spark, rows).repartition(16)
    out = _by_id(latest_versions(df))
    assert len(out) == 8001 and out[1]["arrest"] == "true"
    feed = incidents_df(spark, [incident(1, updated_on="01/01/2015 01:00:00 PM")] * 2000)
    got = {r["outcome"]: r["n"] for r in feed_outcomes(df, feed).collect()}
    assert got == {"stale": 2000}
