"""Bringing later versions of incidents into figures that are already published."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.functions import trimmed_int
from areapulse.operators.profiles import PROFILE_YEARS, area_year_keyed, year_matrix
from areapulse.operators.rankings import sort_panel
from areapulse.operators.versions import FROM_FEED, current_incidents, newest_of_merge
from areapulse.plans import base
from areapulse.session import state_dir
from areapulse.sources import INCIDENT_COLUMNS, write_table


def merge_feeds(table: DataFrame, *feeds: DataFrame) -> DataFrame:
    """One row per incident of a table and its feeds: the newest version; on a tie that of the later feed."""
    tables = (t.select(*INCIDENT_COLUMNS, F.lit(i).alias(FROM_FEED)) for i, t in enumerate((table, *feeds)))
    merged = next(tables)
    for rows in tables:
        merged = merged.unionByName(rows)
    return newest_of_merge(merged).drop(FROM_FEED)


def _figures(current: DataFrame, name: str) -> DataFrame:
    """(incident_id, ``name``): the area and year in which each incident counts, for those that count."""
    area, year = trimmed_int("community"), trimmed_int("year")
    counts = (area != 0) & year.between(PROFILE_YEARS[0], PROFILE_YEARS[-1])
    return current.where(counts).select("incident_id", F.struct(area.alias("area"), year.alias("year")).alias(name))


def changed_figures(published: DataFrame, revised: DataFrame) -> DataFrame:
    """(area, year, published, revised, added, removed) of every yearly count that an incident enters or leaves.

    Takes the current incidents before and after a revision.  A count that as many enter as leave is listed too.
    """
    before = _figures(published, "before")
    moved = before.join(_figures(revised, "after"), "incident_id", "full").where(~F.col("before").eqNullSafe(F.col("after")))
    steps = F.array(F.struct(F.col("before").alias("figure"), F.lit(0).alias("enters")), F.struct(F.col("after").alias("figure"), F.lit(1).alias("enters")))
    changes = moved.select(F.inline(steps)).where("figure is not null").groupBy("figure").agg(
        F.sum("enters").alias("added"), F.sum(1 - F.col("enters")).alias("removed")
    )
    counts = before.groupBy(F.col("before").alias("figure")).agg(F.count(F.lit(1)).alias("published"))
    rows = changes.join(counts, "figure", "left").withColumn("published", F.coalesce("published", F.lit(0)))
    return rows.select("figure.*", "published", (F.col("published") + F.col("added") - F.col("removed")).alias("revised"), "added", "removed")


def run_republish_yearly_counts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the incidents with both feeds merged in and the revised area profiles, and return the figures they change.

    Everything is worked out from the export and the feeds, so a rerun with the same ones changes nothing.
    """
    export = base.incidents(spark, data_dir)
    merged = os.path.join(out_dir, "incidents")
    write_table(merge_feeds(export, base.incident_updates(spark, data_dir), base.incident_corrections(spark, data_dir)), merged)
    revised = spark.read.parquet(merged)
    write_table(sort_panel(year_matrix(area_year_keyed(revised)), ["area"]).coalesce(1), os.path.join(out_dir, "profiles"))
    return changed_figures(current_incidents(export), revised)


def republish_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`run_republish_yearly_counts`; its tables lie in the checkpoint folder."""
    return run_republish_yearly_counts(spark, data_dir, state_dir(spark, "republish_yearly_counts"))
