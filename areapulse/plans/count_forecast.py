"""The yearly count forecast in one run: compare the methods on past years, then forecast with the best."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.functions import month_start, shift_months
from areapulse.operators.models import fit_boosted_regressor, fit_least_squares, with_vector
from areapulse.operators.panel import DEFAULT_WIDTH, PANEL_KEYS, count_feature_rows
from areapulse.operators.rankings import sort_panel
from areapulse.plans import base
from areapulse.plans.features import label_panel
from areapulse.plans.forecasting import SCORE_FROM
from areapulse.plans.series import forecast_seasons
from areapulse.session import materialize, state_dir
from areapulse.sources import read_feature_table, write_feature_table, write_table

TESTED_YEARS = (2012, 2013, 2014)
#: Of methods with equal errors, the first is chosen.
METHODS = ("naive", "linear", "boosted", "seasonal")
REPORT = "method string, test_rows long, rmse double, chosen boolean"


def _predict(method: str, known: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the method's ``prediction``, fitted on ``known`` if it needs that.

    The counts of the same month and the seasonal forecasts come with the rows.
    """
    if method == "linear":
        return fit_least_squares(known, DEFAULT_WIDTH).transform(wanted)
    if method == "boosted":
        return fit_boosted_regressor(with_vector(known)).transform(with_vector(wanted))
    return wanted.withColumn("prediction", F.col(method))


def compare_count_forecasts(rows: DataFrame) -> DataFrame:
    """(method, test_rows, rmse, chosen): how well each method would have forecast the tested years.

    Methods that need fitting are fitted on the years before each tested one.
    """
    found = []
    for method in METHODS:
        scored, squares = 0, 0.0
        for year in TESTED_YEARS:
            tested = _predict(method, rows.where(F.col("year") < year), rows.where(F.col("year") == year))
            count, total = tested.agg(F.count(F.lit(1)), F.sum(F.pow(F.col("prediction") - F.col("label"), 2))).first()
            scored, squares = scored + count, squares + (total or 0.0)
        found.append((method, scored, (squares / scored) ** 0.5 if scored else None))
    best = min(found, key=lambda f: f[2] or 0.0)
    return rows.sparkSession.createDataFrame([(*f, f is best) for f in found], REPORT)


def run_forecast_counts_with_best(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the count features and the best method's forecast under ``out_dir``, and return the comparison.

    The forecast has one row for each area-month from 2015 on, in order of time,
    with the month that it is about as ``target``.  A missing label counts as 0.
    A rerun replaces the earlier outputs.
    """
    current = materialize(base.current(spark, data_dir).select("community", "year", "date", "primary_type"))
    panel = materialize(label_panel(current, base.offence_types(spark, data_dir)))
    features = os.path.join(out_dir, "features")
    write_feature_table(count_feature_rows(panel), features)
    seasonal = forecast_seasons(current).select(
        "area", month_start("year", "month").alias("target"), F.col("prediction").alias("seasonal")
    )
    a_year_on = shift_months(month_start("year", "month"), 12)
    rows = read_feature_table(spark, features).withColumn("label", F.coalesce("label", F.lit(0)).cast("double"))
    rows = rows.join(panel.select(*PANEL_KEYS, F.col("total").cast("double").alias("naive")), PANEL_KEYS)
    rows = materialize(rows.withColumn("target", a_year_on).join(seasonal, ["area", "target"], "left"))

    report = compare_count_forecasts(rows)
    best = report.where("chosen").first()["method"]
    forecast = _predict(best, rows.where(F.col("year") < SCORE_FROM), rows.where(F.col("year") >= SCORE_FROM))
    write_table(sort_panel(forecast.select(*PANEL_KEYS, "target", "prediction")), os.path.join(out_dir, "forecast"))
    return report


def run_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`run_forecast_counts_with_best`; its files lie in the checkpoint folder."""
    return run_forecast_counts_with_best(spark, data_dir, state_dir(spark, "run_count_forecast"))
