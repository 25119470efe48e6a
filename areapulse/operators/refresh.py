"""Incremental upkeep of the count feature table when a change feed arrives.

An incident whose area, month or category slot changes moves at most two
area-months: the one of its old version and the one of its new version.  The
features of those area-months change, and so do the labels of the rows twelve
months earlier.  Only those rows are recounted; every other row of the stored
table is kept as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.operators.panel import (
    PANEL_KEYS,
    count_feature_rows,
    keyed_incidents,
    monthly_panel,
    with_category_slot,
    with_future_total,
)
from areapulse.operators.versions import latest_versions, merge_versions
from areapulse.session import materialize

# Raw columns the count table depends on.
_COUNT_COLUMNS = ["incident_id", "updated_on", "community", "year", "date", "primary_type"]


def changed_area_months(before: DataFrame, after: DataFrame, lookup: DataFrame) -> DataFrame:
    """Area-months that an incident enters, leaves, or stays in with another category slot.

    An incident has at most one row before and one after; equal rows cancel out.
    """
    slots = [with_category_slot(keyed_incidents(v, ("incident_id", "primary_type")), lookup) for v in (before, after)]
    rows = slots[0].unionByName(slots[1]).groupBy("incident_id", *PANEL_KEYS, "ct_id").count()
    return rows.where(F.col("count") == 1).select(*PANEL_KEYS).distinct()


def refresh_features(
    stored: DataFrame,
    incidents: DataFrame,
    feed: DataFrame,
    lookup: DataFrame,
    width: int,
) -> tuple[DataFrame, DataFrame]:
    """New feature table and the keys of the rows that were recounted.

    ``stored`` is the feature table of ``incidents``; the result equals the
    feature table of the merged incidents.  Only incidents named in the feed
    can change, so the changed area-months come from their versions alone.
    Recounted are those area-months and the rows one year before them (their
    labels), which takes the counts of one year on either side.  Of the other
    incidents only those with a version in one of these area-months are
    de-duplicated.  A feed that changes nothing recounts nothing.
    """
    export, changes = incidents.select(*_COUNT_COLUMNS), feed.select("incident_id").distinct()
    fed = export.join(changes, "incident_id", "left_semi")
    after = materialize(_merged(incidents, feed, changes))
    affected = materialize(changed_area_months(latest_versions(fed), after, lookup))

    def shifted(*years: int) -> DataFrame:
        moves = F.explode(F.array(*map(F.lit, years)))
        moved = affected.select("area", F.col("year"), "month", moves.alias("_by"))
        return moved.select("area", (F.col("year") + F.col("_by")).alias("year"), "month").distinct()

    recount_keys, needed = shifted(-1, 0), materialize(shifted(-1, 0, 1))
    nearby = keyed_incidents(export, ("incident_id",)).join(needed, PANEL_KEYS, "left_semi").select("incident_id").distinct()
    others = latest_versions(
        export.join(nearby, "incident_id", "left_semi").join(changes, "incident_id", "left_anti")
    )
    keyed = keyed_incidents(others.unionByName(after)).join(needed, PANEL_KEYS, "left_semi")
    panel = with_future_total(monthly_panel(with_category_slot(keyed, lookup), width))
    fresh = count_feature_rows(panel).join(recount_keys, PANEL_KEYS, "left_semi")
    kept = stored.join(recount_keys, PANEL_KEYS, "left_anti")
    return kept.unionByName(fresh), recount_keys


def _merged(incidents: DataFrame, feed: DataFrame, changes: DataFrame) -> DataFrame:
    """The fed incidents after the merge, which compares all columns on a tie."""
    return merge_versions(incidents.join(changes, "incident_id", "left_semi"), feed).select(*_COUNT_COLUMNS)
