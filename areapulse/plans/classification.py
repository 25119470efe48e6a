"""Incident classifiers: offence category and arrest.

Both train a small Gini forest on the encoded incidents.  The rows are split
by a hash of the incident id, so an incident is always on the same side.
The feature list is explicit; note that the national class code largely
determines the category, so the category model's precision overstates what
the other fields carry.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.functions import unit_hash
from areapulse.operators.encoding import CATEGORY_FEATURES, classifier_rows, encode
from areapulse.operators.metrics import classification_summary, confusion_counts
from areapulse.operators.models import assemble, fit_forest
from areapulse.plans import base
from areapulse.session import materialize, state_dir
from areapulse.sources import write_predictions_csv, write_table

SPLIT_SEED = 42
TRAIN_SHARE = 0.7
FOREST = {"trees": 3, "depth": 4, "bins": 32}
ARREST_FEATURES = ["domestic", "beat", "district", "ward", "community", "fbi_code", "category_label"]


def _split_rows(encoded: DataFrame) -> DataFrame:
    h = unit_hash(SPLIT_SEED, "incident_id")
    split = F.when(h < TRAIN_SHARE, "train").otherwise("test")
    return materialize(classifier_rows(encoded).withColumn("split", split))


def _fit_and_score(rows: DataFrame, label: str, features: list[str]) -> DataFrame:
    data = assemble(rows.withColumn("target", F.col(label).cast("double")), features)
    model = fit_forest(data.where(F.col("split") == "train"), label="target", **FOREST)
    scored = model.transform(data.where(F.col("split") == "test"))
    return scored.select(
        "incident_id", F.col("target").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
    )


def classify_encoded(encoded: DataFrame) -> DataFrame:
    """Predicted offence category of every held-out row of the encoded table, with its true label."""
    return _fit_and_score(_split_rows(encoded), "label", CATEGORY_FEATURES)


def classify_encoded_arrests(encoded: DataFrame) -> DataFrame:
    """Predicted arrest flag of every held-out row of the encoded table from its other fields."""
    rows = _split_rows(encoded).withColumn("category_label", F.col("label").cast("double"))
    return _fit_and_score(rows, "arrest", ARREST_FEATURES)


def classify_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`classify_encoded` on the incidents of the export."""
    return classify_encoded(encode(base.current(spark, data_dir)))


def classify_arrests(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`classify_encoded_arrests` on the incidents of the export."""
    return classify_encoded_arrests(encode(base.current(spark, data_dir)))


def _report(scored: DataFrame, out: str) -> dict:
    scored = materialize(scored)
    write_predictions_csv(scored, out, ["incident_id", "label", "prediction"])
    return classification_summary(confusion_counts(scored)).first().asDict()


def run_classify_incidents(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write held-out category predictions with their true labels to ``out`` and report the metrics."""
    return _report(classify_incidents(spark, data_dir), out)


def run_classify_arrests(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write held-out arrest predictions with their true flags to ``out`` and report the metrics."""
    return _report(classify_arrests(spark, data_dir), out)


def category_report(encoded: DataFrame, scored: DataFrame) -> DataFrame:
    """Per category of the encoded table, how many test rows have it, are predicted as it, and both."""
    pairs = confusion_counts(scored)
    correct = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")))
    by_label = pairs.groupBy("label").agg(F.sum("n").alias("test_rows"), correct.alias("correct"))
    by_prediction = pairs.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted"))
    labels = encoded.select("label", "category").distinct()
    counts = labels.join(by_label, "label", "left").join(by_prediction, "label", "left")
    return counts.fillna(0, ["test_rows", "predicted", "correct"]).select(
        "label", "category", "test_rows", "predicted", "correct",
        F.coalesce(F.try_divide("correct", "predicted"), F.lit(0.0)).alias("precision"),
        F.try_divide("correct", "test_rows").alias("recall"),
    )


def run_category_classifier_report(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, dict]:
    """Store the encoded incidents, train on the stored table, save the model; the report and its overall metrics."""
    table = os.path.join(out_dir, "encoded")
    write_table(encode(base.current(spark, data_dir)), table)
    encoded = spark.read.parquet(table)
    rows = assemble(_split_rows(encoded).withColumn("target", F.col("label").cast("double")), CATEGORY_FEATURES)
    model = fit_forest(rows.where(F.col("split") == "train"), label="target", **FOREST)
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    scored = materialize(model.transform(rows.where(F.col("split") == "test")).select("label", "prediction"))
    return category_report(encoded, scored), classification_summary(confusion_counts(scored)).first().asDict()


def category_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the category classifier finds each offence category; its files lie in the checkpoint folder."""
    return run_category_classifier_report(spark, data_dir, state_dir(spark, "category_classifier_report"))[0]
