"""Version handling for the incident export and its change feed.

The export holds one row per incident version; a re-exported incident comes
again with a later ``updated_on``, and some rows are exact repeats.  The jobs
work on *current* incidents: per ``incident_id`` the version whose update time
is latest.  Times are compared as times, not as text ('01:00:00 PM' is after
'11:00:00 AM').

At scale the de-duplication is one shuffle on ``incident_id``: Spark's window
group limit keeps one row per key on the map side before the exchange, so an
incident with very many copies sends one row per task.  Column
pruning reaches through the window, so a job that needs four columns shuffles
four columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areapulse.functions import parse_incident_time
from areapulse.sources.tables import INCIDENT_COLUMNS

#: 1 for rows that came from a change feed, 0 for rows of the table it is merged into.
FROM_FEED = "_from_feed"


def latest_versions(
    df: DataFrame, key: str | Sequence[str] = "incident_id", time_col: str = "updated_on"
) -> DataFrame:
    """One row per ``key``: the version with the latest update time.

    Rows equal in key and update time are copies, so the pick is unique.  The
    output has the input's columns.
    """
    ts = parse_incident_time(time_col)
    w = Window.partitionBy(key).orderBy(ts.desc_nulls_last())
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def current_incidents(df: DataFrame) -> DataFrame:
    """Current incidents of a raw export: per incident its newest version."""
    return latest_versions(df)


def newest_of_merge(rows: DataFrame, key: str | Sequence[str] = "incident_id") -> DataFrame:
    """One row per ``key`` of a table and feed rows together, told apart by ``FROM_FEED``.

    The latest update time wins, on a tie the feed row, and of tied feed rows
    the greatest, comparing the columns as text in table order with null
    lowest.  The table's own tied rows are copies, so only feed rows carry their
    columns a second time for that comparison.
    """
    text = F.struct(*[F.col(c).cast("string").alias(c) for c in INCIDENT_COLUMNS if c in rows.columns])
    order = (
        parse_incident_time("updated_on").desc_nulls_last(),
        F.col(FROM_FEED).desc(),
        F.when(F.col(FROM_FEED) == 1, text).desc(),
    )
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("_merge_rank", rank).where("_merge_rank = 1").drop("_merge_rank")


def merge_versions(base: DataFrame, feed: DataFrame, cols: Sequence[str] = INCIDENT_COLUMNS) -> DataFrame:
    """Merge a change feed into a table so each incident holds its newest version.

    An older feed row never replaces a newer stored one; incidents first seen
    in the feed are inserted.  See :func:`newest_of_merge` for ties.
    """
    both = base.select(*cols, F.lit(0).alias(FROM_FEED)).unionByName(feed.select(*cols, F.lit(1).alias(FROM_FEED)))
    return newest_of_merge(both).drop(FROM_FEED)


TRACKED = ("primary_type", "location_desc", "arrest")


def version_periods(base: DataFrame, feed: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """When the ``tracked`` columns of each incident had which values: (incident_id, valid_from, valid_to, ...).

    A period starts with the first version and with each one that changes a
    tracked value (null equals null), and ends where the next one starts; the
    last has no end.  Of versions with the same update time one counts, as in a
    merge.
    """
    both = base.select(*INCIDENT_COLUMNS, F.lit(0).alias(FROM_FEED)).unionByName(
        feed.select(*INCIDENT_COLUMNS, F.lit(1).alias(FROM_FEED))
    )
    versions = newest_of_merge(both, ["incident_id", "updated_on"]).select(
        "incident_id", parse_incident_time("updated_on").alias("valid_from"), *tracked
    )
    in_order = Window.partitionBy("incident_id").orderBy("valid_from")
    values = F.struct(*tracked)
    starts = versions.withColumn("_before", F.lag(values).over(in_order)).where(~F.col("_before").eqNullSafe(values))
    return starts.select("incident_id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), *tracked)


def feed_outcomes(incidents: DataFrame, feed: DataFrame) -> DataFrame:
    """What each feed row would do to the table: insert, replace, stale or same_time.

    Every feed row counts, repeats included.  Feed rows are first counted per
    (incident, update time) with map-side combining, so many copies of one
    row reach the join as a single row with its count.  Returns (outcome, n)
    for the outcomes that occur.
    """
    current = latest_versions(incidents.select("incident_id", "updated_on")).select(
        "incident_id", parse_incident_time("updated_on").alias("current_at"), F.lit(True).alias("_known")
    )
    rows = feed.groupBy("incident_id", "updated_on").agg(F.count(F.lit(1)).alias("_copies"))
    rows = rows.select("incident_id", parse_incident_time("updated_on").alias("feed_at"), "_copies")
    joined = rows.join(current, "incident_id", "left")
    outcome = (
        F.when(F.col("_known").isNull(), "insert")
        .when(F.col("feed_at") > F.col("current_at"), "replace")
        .when(F.col("feed_at") < F.col("current_at"), "stale")
        .otherwise("same_time")
    )
    return joined.groupBy(outcome.alias("outcome")).agg(F.sum("_copies").cast("long").alias("n"))
