"""Forecasting jobs: next year's monthly count and level per area.

Regressions train on the count or enriched feature tables, forests on the
L1-normalised level table.  Splits are by time or by a hash of the row keys,
never by ``randomSplit``, so every run and every partitioning gives the same
rows to train and test.  Each job returns a DataFrame; the ``run_`` variants
also write the outputs and return the reported metrics.
"""

from __future__ import annotations

import os
from itertools import product
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.functions import bucket_right_closed
from areapulse.operators.metrics import classification_summary, confusion_counts
from areapulse.operators.models import (
    fit_boosted_regressor,
    fit_forest,
    fit_least_squares,
    gradient_descent,
    gramian,
    with_vector,
)
from areapulse.operators.measures import complete_census
from areapulse.operators.panel import (
    DEFAULT_LEVEL_EDGES,
    DEFAULT_WIDTH,
    PANEL_KEYS,
    count_feature_rows,
    enrich_with_measures,
    l1_normalize,
    validate_offence_types,
    with_level_label,
)
from areapulse.operators.versions import current_incidents
from areapulse.plans import base
from areapulse.session import materialize, state_dir
from areapulse.plans.features import (
    build_count_features,
    build_enriched_features,
    build_level_features,
    history_rows,
    label_panel,
    labelled_panel,
    with_hash_split,
)
from areapulse.sources import (
    CENSUS_MEASURES,
    read_area_measures_csv,
    read_feature_table,
    read_incident_csv,
    read_offence_types_csv,
    write_feature_table,
    write_forecast_lines,
    write_table,
)

ENRICHED_WIDTH = 7 + DEFAULT_WIDTH
TRAIN_BEFORE = 2010
TEST_YEARS = (2010, 2014)
SCORE_FROM = 2015
SPLIT_TRAIN_SHARE = 0.7
NORMALIZED_TRAIN_SHARE = 10 / 14


def _time_split(df: DataFrame) -> DataFrame:
    """Tag rows 'train' (before 2010) or 'test' (2010-2014); later years drop out."""
    split = F.when(F.col("year") < TRAIN_BEFORE, "train").when(F.col("year").between(*TEST_YEARS), "test")
    return df.withColumn("split", split).where(F.col("split").isNotNull())


def _split_errors(scored: DataFrame) -> DataFrame:
    """One row: rows and RMSE of each split of a scored table."""
    sq = F.pow(F.col("label").cast("double") - F.col("prediction"), 2)
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    return scored.agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.sqrt(F.avg(F.when(is_train, sq))).alias("train_rmse"),
        F.sqrt(F.avg(F.when(is_test, sq))).alias("test_rmse"),
    )


def _with_targets(scored: DataFrame, prediction) -> DataFrame:
    return scored.select(
        *PANEL_KEYS,
        (F.col("year") + 1).cast("int").alias("target_year"),
        F.col("month").alias("target_month"),
        prediction.alias("prediction"),
    )


def _split_count_rows(counts: DataFrame) -> DataFrame:
    """Count feature rows with a missing label as 0, tagged by the time split."""
    rows = counts.withColumn("label", F.coalesce(F.col("label"), F.lit(0)).cast("double"))
    return materialize(_time_split(rows))


def backtest_counts(counts: DataFrame) -> DataFrame:
    """Least squares of next year's count on the 36 counts: train before 2010, test 2010-2014.

    ``counts`` is the count feature table, stored or just built.  A missing
    label counts as 0.
    """
    rows = _split_count_rows(counts)
    model = fit_least_squares(rows.where(F.col("split") == "train"), DEFAULT_WIDTH)
    return _split_errors(model.transform(rows)).select("train_rows", "test_rows", "test_rmse")


def backtest_count_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`backtest_counts` on the count features of the export."""
    return backtest_counts(build_count_features(spark, data_dir))


def backtest_boosted_counts(counts: DataFrame) -> DataFrame:
    """Gradient-boosted trees (10 rounds, depth 3, rate 0.1) on the same split as the linear backtest."""
    rows = with_vector(_split_count_rows(counts))
    model = fit_boosted_regressor(rows.where(F.col("split") == "train"))
    return _split_errors(model.transform(rows)).select("train_rows", "test_rows", "test_rmse")


def boosted_count_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`backtest_boosted_counts` on the count features of the export."""
    return backtest_boosted_counts(build_count_features(spark, data_dir))


def _normalized_history(enriched: DataFrame) -> DataFrame:
    rows = history_rows(l1_normalize(enriched))
    return materialize(with_hash_split(rows, NORMALIZED_TRAIN_SHARE))


def evaluate_normalized(enriched: DataFrame) -> DataFrame:
    """Least squares on L1-normalised enriched features, 10 to 4 keyed split; train and test RMSE."""
    rows = _normalized_history(enriched)
    model = fit_least_squares(rows.where(F.col("split") == "train"), ENRICHED_WIDTH)
    return _split_errors(model.transform(rows))


def evaluate_normalized_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`evaluate_normalized` on the enriched features of the export."""
    return evaluate_normalized(build_enriched_features(spark, data_dir))


def gd_count_regression(
    spark: SparkSession, data_dir: str, max_steps: int = 100_000, tol: float = 0.001
) -> DataFrame:
    """Weights of the normalised regression fitted by full-batch gradient descent, step 1/sqrt(t)."""
    train = _normalized_history(build_enriched_features(spark, data_dir)).where(F.col("split") == "train")
    width = ENRICHED_WIDTH
    xtx, xty, n = gramian(train, width)
    w, steps = gradient_descent(xtx, xty, n, max_steps=max_steps, tol=tol)
    rows = [(i, float(w[i]), int(steps)) for i in range(width)]
    return spark.createDataFrame(rows, "slot int, weight double, steps int")


def forecast_next_counts(counts: DataFrame) -> DataFrame:
    """Next year's count for every area-month from 2015, by least squares fitted on the labelled past."""
    rows = materialize(counts)
    model = fit_least_squares(history_rows(rows, SCORE_FROM), DEFAULT_WIDTH)
    scored = model.transform(rows.where(F.col("year") >= SCORE_FROM))
    return _with_targets(scored, F.col("prediction"))


def forecast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`forecast_next_counts` on the count features of the export."""
    return forecast_next_counts(build_count_features(spark, data_dir))


def run_forecast_counts(spark: SparkSession, data_dir: str, out: str) -> str:
    """Write the count forecast table to ``out``."""
    write_table(forecast_counts(spark, data_dir), out)
    return out


def naive_count_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of forecasting next year's count as this year's count, 2010-2014."""
    panel = labelled_panel(spark, data_dir)
    rows = panel.where(
        (F.col("listed") > 0) & F.col("label").isNotNull() & F.col("year").between(*TEST_YEARS)
    )
    sq = F.pow((F.col("label") - F.col("total")).cast("double"), 2)
    return rows.agg(F.count(F.lit(1)).alias("n"), F.avg(sq).alias("mse")).withColumn("rmse", F.sqrt("mse"))


# Level forest -----------------------------------------------------------------

FOREST = {"trees": 3, "depth": 20, "bins": 32}
LEVEL_REPORT = (
    "incidents long, feature_rows long, train_rows long, test_rows long, forecast_rows long, "
    "error double, weighted_precision double, weighted_recall double"
)


class ScoredLevels(NamedTuple):
    """A fitted level forest with its confusion counts on the test rows and the rows it was given."""

    model: RandomForestClassificationModel
    confusion: DataFrame
    rows: DataFrame


def _fit_and_test(rows: DataFrame, split: DataFrame) -> ScoredLevels:
    model = fit_forest(split.where(F.col("split") == "train"), **FOREST)
    confusion = confusion_counts(model.transform(split.where(F.col("split") == "test")))
    return ScoredLevels(model, confusion, rows)


def _level_rows(levels: DataFrame) -> DataFrame:
    return materialize(with_vector(l1_normalize(levels)))


def fit_levels(levels: DataFrame) -> ScoredLevels:
    """Train the level forest on the keyed split of the labelled years before 2015.

    ``levels`` is the level feature table, stored or just built.
    """
    rows = _level_rows(levels)
    return _fit_and_test(rows, with_hash_split(history_rows(rows, SCORE_FROM), SPLIT_TRAIN_SHARE))


def backtest_levels(levels: DataFrame) -> ScoredLevels:
    """Train the level forest before 2010 and test it on 2010-2014."""
    rows = _level_rows(levels)
    return _fit_and_test(rows, _time_split(rows.where(F.col("label").isNotNull())))


def forecast_next_levels(fit: ScoredLevels) -> DataFrame:
    """Next year's level for every area-month from 2015."""
    scored = fit.model.transform(fit.rows.where(F.col("year") >= SCORE_FROM))
    return _with_targets(scored, F.col("prediction").cast("int"))


def forecast_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's level for every area-month from 2015, from a forest trained on the keyed split."""
    return forecast_next_levels(fit_levels(build_level_features(spark, data_dir)))


def evaluate_level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the level forest on the held-out rows of the keyed split."""
    return fit_levels(build_level_features(spark, data_dir)).confusion


def backtest_level_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the level forest trained before 2010 and scored on 2010-2014."""
    return backtest_levels(build_level_features(spark, data_dir)).confusion


TUNED_TREES, TUNED_DEPTHS, TUNED_YEARS = (3, 20), (5, 10, 20), (2012, 2013, 2014)


def run_tune_level_forest(spark: SparkSession, levels: DataFrame, out: str) -> DataFrame:
    """Score forest settings on past years and save the best one, fitted on all labelled rows, to ``out``.

    For each test year a setting is fitted on the years before it.  Returns
    (trees, depth, test_rows, error, chosen); equal errors go to fewer trees,
    then to the smaller depth.
    """
    rows = _level_rows(levels).where(F.col("label").isNotNull())
    found = []
    for trees, depth in product(TUNED_TREES, TUNED_DEPTHS):
        scored, wrong = 0, 0
        for year in TUNED_YEARS:
            model = fit_forest(rows.where(F.col("year") < year), trees, depth, FOREST["bins"])
            counts = model.transform(rows.where(F.col("year") == year)).agg(
                F.count(F.lit(1)), F.count_if(F.col("prediction") != F.col("label"))
            ).first()
            scored, wrong = scored + counts[0], wrong + counts[1]
        found.append((wrong, trees, depth, scored))
    _, trees, depth, _ = best = min(found)
    fit_forest(rows, trees, depth, FOREST["bins"]).write().overwrite().save(out)
    table = [(t, d, n, w / n if n else None, (w, t, d, n) == best) for w, t, d, n in found]
    return spark.createDataFrame(table, "trees int, depth int, test_rows long, error double, chosen boolean")


def tune_level_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`run_tune_level_forest` on the level features of the export; the model lies in the checkpoint folder."""
    return run_tune_level_forest(spark, build_level_features(spark, data_dir), state_dir(spark, "tune_level_forest"))


LAST_COMPLETE_YEAR = 2015


def forecast_level_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level, how many forecasts for the last complete year came true, from a model of what was known before it.

    An area-month without a label had no incident a year later, which is level 0.
    """
    rows = _level_rows(build_level_features(spark, data_dir))
    known = rows.where(F.col("label").isNotNull() & (F.col("year") < LAST_COMPLETE_YEAR - 1))
    scored = fit_forest(known, **FOREST).transform(rows.where(F.col("year") == LAST_COMPLETE_YEAR - 1))
    pairs = scored.select(F.coalesce("label", F.lit(0)).alias("truth"), F.col("prediction").cast("int").alias("forecast"))
    level = F.explode(F.array(*map(F.lit, range(len(DEFAULT_LEVEL_EDGES) + 1))))
    counts = [F.count_if(F.col(c) == F.col("level")) for c in ("truth", "forecast")]
    hit = F.count_if((F.col("truth") == F.col("level")) & (F.col("forecast") == F.col("level")))
    found = pairs.select("truth", "forecast", level.alias("level")).groupBy("level").agg(
        counts[0].alias("true_rows"), counts[1].alias("forecasts"), hit.alias("came_true")
    )
    levels = spark.range(len(DEFAULT_LEVEL_EDGES) + 1).select(F.col("id").cast("int").alias("level"))
    return levels.join(found, "level", "left").fillna(0).withColumn(
        "share", F.try_divide("came_true", "forecasts").cast("double")
    )


def _report(confusion: DataFrame, out: str) -> dict:
    """Write confusion counts to ``out`` and return the metrics they give."""
    write_table(confusion.coalesce(1), out)
    return classification_summary(confusion.sparkSession.read.parquet(out)).first().asDict()


def run_evaluate_level_classifier(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Train once, write the confusion counts to ``out`` and report error, weighted precision and weighted recall."""
    return _report(evaluate_level_classifier(spark, data_dir), out)


def run_backtest_level_forest(spark: SparkSession, data_dir: str, out: str) -> dict:
    """As :func:`run_evaluate_level_classifier`, for the split by time."""
    return _report(backtest_level_forest(spark, data_dir), out)


def run_forecast_levels(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Train once, write one text line '(area, year, month, prediction)' per forecast, report the test error."""
    fit = fit_levels(build_level_features(spark, data_dir))
    write_forecast_lines(forecast_next_levels(fit), out, ["area", "year", "month", "prediction"])
    return classification_summary(fit.confusion).first().asDict()


def forecast_levels_from_csv(
    spark: SparkSession, incidents: str, offence_types: str, census_areas: str, out_dir: str
) -> DataFrame:
    """The whole yearly level forecast, from three CSV exports without headers to files under ``out_dir``.

    Stores the level features by year, trains from the stored table alone,
    saves the model and writes one text line per forecast.  Returns one row with
    the numbers of incidents and rows and the metrics on the test rows, which
    are null when there are none.  A rerun replaces the earlier outputs.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("features", "model", "forecast")}
    export = read_incident_csv(spark, incidents, line_breaks=True)
    offences = validate_offence_types(read_offence_types_csv(spark, offence_types))
    census = complete_census(read_area_measures_csv(spark, census_areas, CENSUS_MEASURES))
    counts = count_feature_rows(label_panel(current_incidents(export), offences))
    write_feature_table(with_level_label(enrich_with_measures(counts, census, CENSUS_MEASURES)), paths["features"])

    fit = fit_levels(read_feature_table(spark, paths["features"]))
    fit.model.write().overwrite().save(paths["model"])
    forecast = materialize(forecast_next_levels(fit))
    write_forecast_lines(forecast, paths["forecast"], ["area", "year", "month", "prediction"])
    splits = with_hash_split(history_rows(fit.rows, SCORE_FROM), SPLIT_TRAIN_SHARE).groupBy("split").count().collect()
    rows = {r["split"]: r["count"] for r in splits}
    metrics = classification_summary(fit.confusion).first()
    report = (
        export.select("incident_id").distinct().count(), fit.rows.count(), rows.get("train", 0), rows.get("test", 0),
        forecast.count(), metrics["error"], metrics["weighted_precision"], metrics["weighted_recall"],
    )
    return spark.createDataFrame([report], LEVEL_REPORT)


def _naive_level_rows(spark: SparkSession, data_dir: str, edges=DEFAULT_LEVEL_EDGES) -> DataFrame:
    panel = labelled_panel(spark, data_dir).where(F.col("listed") > 0)
    areas = base.census_complete(spark, data_dir).select("area")
    rows = panel.join(areas, "area").where(F.col("label").isNotNull() & F.col("year").between(*TEST_YEARS))
    return rows.select(
        bucket_right_closed("label", edges).alias("label"),
        bucket_right_closed("total", edges).alias("prediction"),
    )


def naive_level_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of forecasting next year's level as this year's level, 2010-2014."""
    return confusion_counts(_naive_level_rows(spark, data_dir))


def naive_level_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error, weighted and micro precision and recall of the same-level forecast."""
    return classification_summary(naive_level_confusion(spark, data_dir))
