"""Jobs on how late reports arrive and how long records are still corrected."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.functions import parse_incident_time
from areapulse.operators.common import with_table_totals
from areapulse.plans import base

#: Days after which a day's reports count as complete.
COMPLETE_AFTER = 14
DAILY_COUNTS = "day date, received long, expected double"


def expected_daily_counts(arrivals: DataFrame, as_of: datetime.datetime | None = None) -> DataFrame:
    """(day, received, expected): each day's reports up to ``as_of``, and how many there will be in the end.

    The table of days by reporting delay is a triangle, as recent days have seen
    only short delays.  From the days that have seen more it takes by what factor counts grow from
    each delay to the next, and a day's count is multiplied by the factors still
    ahead of it.  ``as_of`` is the last midnight in the feed by default.
    """
    rows = arrivals.select(
        "incident_id", parse_incident_time("date").alias("happened"), parse_incident_time("received_on").alias("received")
    )
    first, last = rows.agg(F.min("received"), F.max("received")).first()
    spark = arrivals.sparkSession
    if first is None:
        return spark.createDataFrame([], DAILY_COUNTS)
    as_of = as_of or datetime.datetime.combine(last.date(), datetime.time())
    last_day = (as_of - datetime.timedelta(microseconds=1)).date()
    days = spark.range((last_day - first.date()).days + 1).select(
        F.date_sub(F.lit(last_day), F.col("id").cast("int")).alias("day"), F.col("id").alias("age")
    )
    once = rows.where((F.col("happened") <= F.col("received")) & (F.col("received") < F.lit(as_of).cast("timestamp_ntz")))
    once = once.groupBy("incident_id", F.to_date("happened").alias("day")).agg(F.min("received").alias("received"))
    delay = F.datediff(F.to_date("received"), "day")
    within = [f"within_{k}" for k in range(COMPLETE_AFTER + 1)]
    counts = once.groupBy("day").agg(*(F.count_if(delay <= k).alias(name) for k, name in enumerate(within)))
    triangle = days.join(counts, "day", "left").fillna(0, within)
    seen = {
        f"{part}_{k}": F.sum(F.when(F.col("age") > k, F.col(within[k + more])))
        for k in range(COMPLETE_AFTER) for part, more in (("now", 0), ("next", 1))
    }
    ahead = [
        F.when(F.col("age") <= k, F.coalesce(F.try_divide(f"next_{k}", f"now_{k}"), F.lit(1.0))).otherwise(1.0)
        for k in range(COMPLETE_AFTER)
    ]
    received = F.col(within[-1])
    expected = reduce(lambda product, factor: product * factor, ahead, received.cast("double"))
    return with_table_totals(triangle, **seen).select("day", received.alias("received"), expected.alias("expected"))


def nowcast_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`expected_daily_counts` of the live feed."""
    return expected_daily_counts(base.table(spark, data_dir, "incident_arrivals"))


def correction_survival(exported: DataFrame, corrections: DataFrame) -> DataFrame:
    """(days, at_risk, corrected, uncorrected_share): how long after its first export an incident stays uncorrected.

    The product-limit estimate: incidents without a correction count as at risk
    until the last update in either table.  ``days`` are those with a correction.
    """
    updated = parse_incident_time("updated_on")
    starts = exported.groupBy("incident_id").agg(F.min(updated).alias("start"), F.max(updated).alias("latest"))
    mends = corrections.select("incident_id", updated.alias("mended")).distinct()
    latest = starts.select("latest").union(mends.select("mended")).agg(F.max("latest")).first()[0]
    later = F.when(F.col("mended") > F.col("start"), F.col("mended"))
    followed = starts.join(mends, "incident_id", "left").groupBy("incident_id", "start").agg(F.min(later).alias("end"))
    length = F.timestamp_diff("SECOND", F.col("start"), F.coalesce("end", F.lit(latest).cast("timestamp_ntz")))
    by_day = followed.where("start is not null").groupBy(F.floor(length / 86_400).cast("int").alias("days")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count("end").alias("corrected")
    )
    # one row for each length in days, so the windows are small
    onward = Window.orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    rows = by_day.select("days", F.sum("incidents").over(onward).alias("at_risk"), "corrected").where("corrected > 0")
    stayed = F.col("at_risk") - F.col("corrected")
    share = F.exp(F.sum(F.ln(F.when(stayed > 0, stayed / F.col("at_risk")))).over(so_far))
    return rows.select("days", "at_risk", "corrected", F.when(stayed == 0, 0.0).otherwise(share).alias("uncorrected_share"))


def correction_delay_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`correction_survival` of the export and its corrections."""
    return correction_survival(base.incidents(spark, data_dir), base.incident_corrections(spark, data_dir))
