"""Models and metrics on small planted-signal tables built by the tests."""

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from areapulse.operators.metrics import classification_summary, confusion_counts
from areapulse.operators.models import (
    assign_clusters,
    fit_forest,
    fit_kmeans_best_of,
    fit_least_squares,
    gradient_descent,
    gramian,
    renumber,
    with_vector,
)


def test_least_squares_recovers_planted_weights(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 5, size=(200, 4))
    x[:, 3] = 0.0  # a slot that is never used, so X^T X is singular
    w = np.array([1.5, -2.0, 0.5, 0.0])
    y = x @ w
    df = spark.createDataFrame([(list(map(float, r)), float(v)) for r, v in zip(x, y)], "features array<double>, label double")
    fit = fit_least_squares(df, 4)
    assert np.allclose(fit.weights, w, atol=1e-8)
    scored = fit.transform(df)
    assert max(abs(r.prediction - r.label) for r in scored.collect()) < 1e-7


def test_gramian_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 3))
    y = rng.normal(size=50)
    df = spark.createDataFrame([(list(map(float, r)), float(v)) for r, v in zip(x, y)], "features array<double>, label double")
    xtx, xty, n = gramian(df, 3)
    assert n == 50
    assert np.allclose(xtx, x.T @ x) and np.allclose(xty, x.T @ y)


def test_gradient_descent_follows_the_rule():
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 1, size=(40, 3))
    y = x @ np.array([0.3, 0.2, 0.1])
    xtx, xty, n = x.T @ x, x.T @ y, 40
    w, steps = gradient_descent(xtx, xty, n, max_steps=5)
    ref = np.zeros(3)
    for t in range(1, 6):
        ref = ref - (xtx @ ref - xty) / n / np.sqrt(t)
    assert steps == 5 and np.allclose(w, ref)
    w_full, steps_full = gradient_descent(xtx, xty, n)
    assert 2 <= steps_full <= 100_000


def test_forest_learns_a_separable_rule(spark):
    rows = [([float(i % 10), float(i % 3)], float(1 if i % 10 >= 5 else 0)) for i in range(300)]
    df = with_vector(spark.createDataFrame(rows, "features array<double>, label double"))
    model = fit_forest(df, trees=3, depth=4)
    scored = model.transform(df)
    summary = classification_summary(confusion_counts(scored)).first()
    assert summary["error"] == 0.0


def test_kmeans_recovers_groups_and_numbers_by_centre(spark):
    pts = [(i, [0.0 + 0.01 * (i % 3)]) for i in range(10)] + [(100 + i, [10.0]) for i in range(10)] + \
          [(200 + i, [5.0]) for i in range(10)]
    df = spark.createDataFrame(pts, "id int, point array<double>")
    fit = fit_kmeans_best_of(df, k=3, max_iter=20, seeds=list(range(1, 11)))
    out = {r["id"]: r["cluster"] for r in renumber(assign_clusters(fit, df), fit).collect()}
    assert {out[i] for i in range(10)} == {0}
    assert {out[200 + i] for i in range(10)} == {1}
    assert {out[100 + i] for i in range(10)} == {2}


@pytest.mark.parametrize("kinds", [1, 2])
def test_fewer_distinct_points_than_clusters(spark, kinds):
    df = spark.createDataFrame([(i, [float(i % kinds), 0.0]) for i in range(9)], "id int, point array<double>")
    fit = fit_kmeans_best_of(df, k=3, max_iter=20, seeds=list(range(1, 11)))
    assert fit.cost == 0
    assert {r["id"]: r["cluster"] for r in renumber(assign_clusters(fit, df), fit).collect()} == {i: i % kinds for i in range(9)}


def test_metrics_match_spark_evaluator(spark):
    rows = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 2), (2, 2), (2, 2), (2, 0), (1, 1), (0, 3)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    conf = confusion_counts(df)
    # A class that is predicted but never true keeps its rows.
    assert {(r.label, r.prediction) for r in conf.collect()} >= {(0, 3)}
    got = classification_summary(conf).first()
    scored = df.select(F.col("label").cast("double"), F.col("prediction").cast("double"))
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert got["weighted_recall"] == pytest.approx(ev.setMetricName("weightedRecall").evaluate(scored))
    assert got["weighted_precision"] == pytest.approx(ev.setMetricName("weightedPrecision").evaluate(scored))
    assert got["error"] == pytest.approx(1 - ev.setMetricName("accuracy").evaluate(scored))
    assert got["micro_recall"] == pytest.approx(1 - got["error"])
