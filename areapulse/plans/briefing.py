"""One line per community area for planners, put together from the other jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.operators.panel import count_feature_rows
from areapulse.operators.profiles import area_year_keyed, year_matrix
from areapulse.plans import base, clustering, forecasting
from areapulse.plans.features import label_panel
from areapulse.session import materialize, state_dir
from areapulse.sources import read_feature_table, write_feature_table, write_table

BRIEFED_YEAR = 2015


def run_area_briefing(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write profiles, count features and the briefing under ``out_dir``, and return the briefing.

    Clusters come from the stored profiles and the forecast from the stored
    features.  A rerun replaces the earlier outputs.
    """
    tables = {name: os.path.join(out_dir, name) for name in ("profiles", "features", "briefing")}
    # both tables come from the same few columns, so the export is reduced to current incidents once
    current = materialize(base.current(spark, data_dir).select("community", "year", "date", "primary_type"))
    write_table(year_matrix(area_year_keyed(current)), tables["profiles"])
    profiles = spark.read.parquet(tables["profiles"])
    write_feature_table(count_feature_rows(label_panel(current, base.offence_types(spark, data_dir))), tables["features"])
    forecast = forecasting.forecast_next_counts(read_feature_table(spark, tables["features"]))
    forecast = forecast.where(F.col("target_year") == BRIEFED_YEAR + 1).groupBy("area").agg(
        F.sum("prediction").alias(f"forecast_{BRIEFED_YEAR + 1}")
    )
    history = clustering.cluster_by_history(profiles).withColumnRenamed("cluster", "history_cluster")
    measures = clustering.cluster_areas_by_measures(spark, data_dir).withColumnRenamed("cluster", "measure_cluster")
    counts = profiles.select("area", F.col(f"y{BRIEFED_YEAR}").alias(f"incidents_{BRIEFED_YEAR}"))
    briefing = counts.join(history, "area").join(measures, "area", "left").join(forecast, "area", "left")
    write_table(
        briefing.select("area", f"incidents_{BRIEFED_YEAR}", "above_mean_years", "history_cluster", "measure_cluster",
                        f"forecast_{BRIEFED_YEAR + 1}"),
        tables["briefing"],
    )
    return spark.read.parquet(tables["briefing"])


def area_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last full year's incidents, similar areas and next year's forecast; its files lie in the checkpoint folder."""
    return run_area_briefing(spark, data_dir, state_dir(spark, "area_briefing"))
