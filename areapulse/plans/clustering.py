"""Area profiles and the clustering of similar areas.

Points are per area (at most one row per community area), so the k-means fits
see a small table however large the incident export grows; the work that
grows with the data is the single aggregation that builds the profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.operators.measures import at_or_above_mean_flags
from areapulse.operators.models import assign_clusters, fit_kmeans_best_of, renumber
from areapulse.operators.profiles import PROFILE_YEARS, above_mean_flags, area_year_keyed, year_matrix
from areapulse.plans import base
from areapulse.session import materialize
from areapulse.sources import write_table

YEAR_COLUMNS = [f"y{y}" for y in PROFILE_YEARS]
HISTORY_RUNS = {"k": 3, "max_iter": 100, "seeds": list(range(1, 11))}
MEASURE_RUNS = {"k": 3, "max_iter": 40, "seeds": list(range(20, 30))}


def _small_table(points: DataFrame) -> DataFrame:
    """Materialise the per-area points in the checkpoint folder.

    The k-means runs and the assignment all read these few rows; the
    checkpoint cuts their lineage back to the incident scan, so neither a
    rerun of each fit nor a lost executor recomputes the aggregation.
    """
    return materialize(points)


def build_area_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per area with its incident count for each year 2001-2015."""
    keyed = area_year_keyed(base.current(spark, data_dir)).where(F.col("year") != 2016)
    return year_matrix(keyed, PROFILE_YEARS)


def run_build_area_profiles(spark: SparkSession, data_dir: str, out: str) -> str:
    """Write the profile table to ``out``."""
    write_table(build_area_profiles(spark, data_dir), out)
    return out


def history_flags(profiles: DataFrame) -> DataFrame:
    """Per area, 15 flags for the years it was strictly above the all-area mean, and their sum.

    ``profiles`` is the profile table, stored or just built.
    """
    flags = above_mean_flags(profiles, YEAR_COLUMNS)
    return flags.select("area", "flags", F.col("above_mean_years").cast("int"))


def area_history_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`history_flags` on the profiles of the export."""
    return history_flags(build_area_profiles(spark, data_dir))


def _history_points(profiles: DataFrame) -> DataFrame:
    """Sorted flag vectors: an area's point depends only on how many years it was above the mean."""
    flags = history_flags(profiles)
    return flags.select(
        "area", "above_mean_years",
        F.transform(F.array_sort("flags"), lambda x: x.cast("double")).alias("point"),
    )


def _history_clusters(profiles: DataFrame) -> DataFrame:
    points = _small_table(_history_points(profiles))
    fit = fit_kmeans_best_of(points, order_key=lambda c: (sum(c), c), **HISTORY_RUNS)
    return renumber(assign_clusters(fit, points), fit)


def cluster_by_history(profiles: DataFrame) -> DataFrame:
    """Three k-means clusters of the areas of a profile table by how many years they were above average."""
    return _history_clusters(profiles).select("area", "above_mean_years", "cluster")


def cluster_areas_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`cluster_by_history` on the profiles of the export."""
    return cluster_by_history(build_area_profiles(spark, data_dir))


def history_cluster_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's Euclidean distance from the mean point of its cluster.

    The centres are recomputed from the members (one aggregate per cluster,
    at most k rows) and joined back by cluster.
    """
    clustered = _history_clusters(build_area_profiles(spark, data_dir))
    width = len(YEAR_COLUMNS)
    centres = clustered.groupBy("cluster").agg(
        F.array(*[F.avg(F.col("point")[i]) for i in range(width)]).alias("centre")
    )
    joined = clustered.join(F.broadcast(centres), "cluster")
    sq = F.aggregate(
        F.zip_with("point", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )
    return joined.select("area", "cluster", F.sqrt(sq).alias("distance"))


def history_cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clusters, summed distances and summed squared distances (the k-means cost)."""
    res = history_cluster_residuals(spark, data_dir)
    return res.agg(
        F.count_distinct("cluster").cast("int").alias("clusters"),
        F.sum("distance").alias("sum_distance"),
        F.sum(F.col("distance") * F.col("distance")).alias("sum_squared"),
    )


def area_measure_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, nine flags: 0 when the measure is below its all-area mean, else 1."""
    return at_or_above_mean_flags(base.measures(spark, data_dir))


def cluster_by_measures(flags: DataFrame) -> DataFrame:
    """Three k-means clusters of areas by their flags of above-average measures."""
    points = _small_table(flags.select("area", F.transform("flags", lambda x: x.cast("double")).alias("point")))
    fit = fit_kmeans_best_of(points, **MEASURE_RUNS)
    return renumber(assign_clusters(fit, points), fit).select("area", "cluster")


def cluster_areas_by_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means clusters of areas by their pattern of above-average measures."""
    return cluster_by_measures(area_measure_flags(spark, data_dir))
