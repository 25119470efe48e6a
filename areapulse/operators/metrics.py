"""Model evaluation as DataFrame aggregates.

Every metric is computed from a scored table (label, prediction) or from its
confusion counts, so it runs where the data is and composes with the rest of
a plan.  The confusion table has at most classes x classes rows, so the
per-class steps after it touch only that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.operators.common import with_table_totals


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(label, prediction, n) for every pair that occurs; a class predicted but never true keeps its rows."""
    return scored.groupBy(
        F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("n"))


def classification_summary(confusion: DataFrame) -> DataFrame:
    """One row: n, error, weighted precision and recall, micro precision and recall.

    Weighted metrics sum over true classes, weighting each class by its share
    of rows; a class that is never predicted has precision 0.  Micro precision
    and recall both equal the share of correct rows.
    """
    by_label = confusion.groupBy("label").agg(F.sum("n").alias("true_n"))
    by_pred = confusion.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("pred_n"))
    diag = confusion.where(F.col("label") == F.col("prediction")).select("label", F.col("n").alias("hit_n"))
    per_class = by_label.join(by_pred, "label", "left").join(diag, "label", "left").fillna(0, ["pred_n", "hit_n"])
    per_class = with_table_totals(per_class, _total=F.sum("true_n"))
    weight = F.col("true_n") / F.col("_total")
    precision = F.when(F.col("pred_n") > 0, F.col("hit_n") / F.col("pred_n")).otherwise(0.0)
    recall = F.col("hit_n") / F.col("true_n")
    summary = per_class.agg(
        F.first("_total").cast("long").alias("n"),
        F.sum("hit_n").alias("_hits"),
        F.sum(weight * precision).alias("weighted_precision"),
        F.sum(weight * recall).alias("weighted_recall"),
    )
    accuracy = F.col("_hits") / F.col("n")
    return summary.select(
        "n",
        (1 - accuracy).alias("error"),
        "weighted_precision",
        "weighted_recall",
        accuracy.alias("micro_precision"),
        accuracy.alias("micro_recall"),
    )
