"""Jobs that point out incidents and counts worth a closer look."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.functions import blank, trimmed_int
from areapulse.operators.nearby import NEAR_SECONDS, count_earlier, distinct_events, placed_incidents
from areapulse.operators.panel import PANEL_KEYS, keyed_incidents
from areapulse.plans import base

# First year of the export, and the last complete month as (year, month).
FIRST_YEAR = 2001
LAST_MONTH = (2016, 6)
LEAST_HISTORY = 5
DEVIATIONS = 3
# A beat's usual areas hold at least one in this many of its incidents.
USUAL_ONE_IN = 50
# Any two points of a square cell with this side are nearer than 500 feet.
CELL_FEET = 353


def area_month_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-months whose count lies more than three standard deviations off the same month of earlier years.

    Months without incidents count as 0, as history and as anomalies.  The
    comparison multiplies out all divisions and roots, so it is exact.
    """
    last = LAST_MONTH[0] * 12 + LAST_MONTH[1] - 1
    number = F.col("year") * 12 + F.col("month") - 1
    counts = keyed_incidents(base.current(spark, data_dir), extra=()).where(number.between(FIRST_YEAR * 12, last))
    counts = counts.groupBy(*PANEL_KEYS).agg(F.count(F.lit(1)).alias("n"))
    months = F.explode(F.sequence(F.lit(FIRST_YEAR * 12), F.lit(last)))
    calendar = counts.select("area").distinct().select("area", months.alias("_number")).select(
        "area", F.floor(F.col("_number") / 12).cast("int").alias("year"), (F.col("_number") % 12 + 1).alias("month")
    )
    full = calendar.join(counts, PANEL_KEYS, "left").withColumn("n", F.coalesce("n", F.lit(0)))
    earlier = Window.partitionBy("area", "month").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    exact = F.col("n").cast("decimal(18,0)")
    history = full.select(
        *PANEL_KEYS, "n",
        F.count("n").over(earlier).alias("years"),
        F.sum("n").over(earlier).alias("total"),
        F.sum(exact * exact).over(earlier).cast("decimal(38,0)").alias("squares"),
    ).where(F.col("years") >= LEAST_HISTORY)
    # years * (years - 1) * variance, and (years * distance from the mean) squared
    spread = F.col("years") * F.col("squares") - F.col("total") * F.col("total")
    distance = F.col("years") * F.col("n") - F.col("total")
    far = (F.col("years") - 1) * distance * distance > DEVIATIONS**2 * F.col("years") * spread
    return history.where(far).select(
        *PANEL_KEYS, "n",
        (F.col("total") / F.col("years")).alias("mean_count"),
        F.sqrt(spread.cast("double") / (F.col("years") * (F.col("years") - 1))).alias("deviation"),
    )


def beat_area_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents whose area isn't usual for their beat, or whose beat or area doesn't read.

    An area is usual when it has at least 2% of the beat's incidents.  Blank
    fields and area 0 are unknown, not mismatched.
    """
    rows = base.current(spark, data_dir).select(
        "incident_id", "beat", "community", trimmed_int("beat").alias("_beat"), trimmed_int("community").alias("_area")
    ).where(~blank("beat") & ~blank("community") & ~F.coalesce(F.col("_area") == 0, F.lit(False)))
    pairs = rows.where("_beat is not null and _area is not null").groupBy("_beat", "_area").count()
    whole = F.sum("count").over(Window.partitionBy("_beat"))
    usual = pairs.withColumn("is_usual", F.col("count") * USUAL_ONE_IN >= whole).groupBy("_beat").agg(
        F.max_by("_area", F.struct("count", -F.col("_area"))).alias("usual_area"),
        F.collect_list(F.when(F.col("is_usual"), F.col("_area"))).alias("areas"),
    )
    fits = F.coalesce(F.array_contains("areas", F.col("_area")), F.lit(False))
    return rows.join(usual, "_beat", "left").where(~fits).select("incident_id", "beat", "community", "usual_area")


def near_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how many incidents follow another within 500 feet and 14 days.

    An incident that isn't the first of its small grid cell and fortnight follows
    that one, and needs no distance.  Only the others are compared with the
    incidents around them, so a busy place costs no more than its number of
    incidents.
    """
    events = distinct_events(placed_incidents(base.incidents(spark, data_dir))).select(
        "*", *(F.floor(F.col(c) / CELL_FEET).alias(f"c{c}") for c in "xy"), F.floor(F.col("t") / NEAR_SECONDS).alias("fortnight")
    )
    first = F.min("t").over(Window.partitionBy("primary_type", "cx", "cy", "fortnight"))
    counted = count_earlier(events.withColumn("asks", F.col("t") == first))
    repeats = F.sum(F.when(~F.col("asks") | (F.col("k") > 0), F.col("n")).otherwise(0))
    return counted.groupBy("primary_type").agg(
        F.sum("n").alias("incidents"), repeats.alias("near_repeats")
    ).withColumn("share", F.col("near_repeats") / F.col("incidents"))
