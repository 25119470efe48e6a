"""Approximate and sampled summaries with bounded memory.

These jobs use Spark's mergeable sketches: HyperLogLog++ for distinct counts
and the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles.
Each task builds a fixed-size sketch of its rows and the sketches are merged,
so memory per group stays bounded however hot a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.functions import trimmed_int
from areapulse.operators.common import with_table_totals
from areapulse.operators.panel import keyed_incidents
from areapulse.operators.profiles import area_year_keyed
from areapulse.plans import base
from areapulse.plans.reports import _lag_rows

# percentile_approx accuracy: the rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01
SAMPLE_SEED = 42


def monthly_count_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quintile edges of the monthly incident count of an area."""
    keyed = keyed_incidents(base.current(spark, data_dir), extra=())
    counts = keyed.groupBy("area", "year", "month").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.2, 0.4, 0.6, 0.8], QUANTILE_ACCURACY)
    out = counts.agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select("rows", *[F.col("q")[i].cast("long").alias(f"q{20 * (i + 1)}") for i in range(4)])


def approx_distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct blocks per area and year (HyperLogLog++, 1% error)."""
    keyed = area_year_keyed(base.current(spark, data_dir), extra=("block",))
    return keyed.groupBy("area", "year").agg(
        F.approx_count_distinct("block", rsd=DISTINCT_RSD).cast("long").alias("blocks")
    )


def approx_top_locations(
    spark: SparkSession, data_dir: str, support: float = 0.05
) -> DataFrame:
    """Kinds of place holding at least ``support`` of an area's incidents.

    One pass over the incidents builds (area, location_desc) counts with
    map-side combining, so each task holds one counter per distinct place and
    area it has seen; the per-area totals are a second small aggregate over
    those counts.  The counts are exact, which is within any error allowance.
    """
    cur = base.current(spark, data_dir)
    rows = cur.select(trimmed_int("community").alias("area"), "location_desc").where(
        F.col("area").isNotNull() & (F.col("area") != 0)
    )
    per_value = rows.groupBy("area", "location_desc").agg(F.count(F.lit(1)).alias("est_n"))
    w = Window.partitionBy("area")
    with_total = per_value.withColumn("_area_n", F.sum("est_n").over(w))
    return with_total.where(
        F.col("location_desc").isNotNull() & (F.col("est_n") >= F.lit(support) * F.col("_area_n"))
    ).select("area", "location_desc", "est_n")


def sampled_category_shares(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Each category's share of a Bernoulli sample of current incidents.

    An incident is kept when a hash of its id and the seed falls below
    ``fraction``: each incident is an independent draw, and the sample is the
    same on every run and partitioning.
    """
    cur = base.current(spark, data_dir)
    u = F.pmod(F.xxhash64(F.lit(seed), "incident_id"), F.lit(1 << 53)).cast("double") / float(1 << 53)
    sample = cur.where(u < fraction).select("primary_type")
    counts = sample.groupBy("primary_type").agg(F.count(F.lit(1)).alias("sampled"))
    return with_table_totals(counts, _size=F.sum("sampled")).select(
        "primary_type", "sampled", (F.col("sampled") / F.col("_size")).alias("share")
    )


def approx_reporting_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the reporting lag in hours, per year."""
    rows = _lag_rows(spark, data_dir).withColumn("lag_hours", F.col("lag_seconds") / 3600.0)
    q = F.percentile_approx("lag_hours", [0.5, 0.9], QUANTILE_ACCURACY)
    out = rows.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    )
    return out.select("year", "rows", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))
