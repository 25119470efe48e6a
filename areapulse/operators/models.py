"""Model fitting: ``pyspark.ml`` estimators and a normal-equations least squares.

Training tables are small per row (a few dozen doubles) but may have many
rows; every fit below is a distributed ``pyspark.ml`` estimator, and only the
fitted model (a few hundred numbers at most) reaches the driver.  Training
input is persisted for the duration of a fit, since all of these estimators
pass over it many times, and released afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.stat import Summarizer
from pyspark.ml.classification import RandomForestClassifier
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_SEED = 42


def with_vector(df: DataFrame, col: str = "features", out: str = "features") -> DataFrame:
    """Turn an array<double> column into an ML vector column."""
    return df.withColumn(out, array_to_vector(col))


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one vector column, in the given order."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def _fit(estimator, train: DataFrame):
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(train)
    finally:
        train.unpersist()


@dataclass
class LinearFit:
    """Weights of a linear model on an array<double> feature column, no intercept."""

    weights: np.ndarray
    rows: int

    def predict(self, features: str = "features"):
        """The fitted value as a column expression: the dot product with the weights."""
        w = F.array(*[F.lit(float(v)) for v in self.weights])
        return F.aggregate(F.zip_with(features, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        return df.withColumn("prediction", self.predict(features))


def fit_least_squares(train: DataFrame, width: int, features: str = "features", label: str = "label") -> LinearFit:
    """Least-squares linear fit with no intercept and no penalty, by the normal equations.

    One pass over the data builds X^T X and X^T y; the driver solves the
    width x width system.  When X^T X is singular (a feature that is always
    zero) the minimum-norm solution is returned, which gives the same fitted
    values as any other least-squares solution on the training rows.
    """
    xtx, xty, n = gramian(train, width, features, label)
    weights = np.linalg.lstsq(xtx, xty, rcond=None)[0] if n else np.zeros(width)
    return LinearFit(weights=weights, rows=n)


def fit_forest(
    train: DataFrame,
    trees: int = 3,
    depth: int = 20,
    bins: int = 32,
    seed: int = MODEL_SEED,
    label: str = "label",
):
    """Gini random forest classifier with a fixed seed.

    Labels are numbers from 0 up.  Their count is named in the column's
    metadata, since Spark infers no more than 100 classes by itself.
    """
    rf = RandomForestClassifier(
        featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth, maxBins=bins,
        impurity="gini", featureSubsetStrategy="auto", seed=seed,
    )
    train = train.withColumn(label, F.col(label).cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classes = int(train.agg(F.max(label)).first()[0] or 0) + 1
        return rf.fit(train.withMetadata(label, {"ml_attr": {"type": "nominal", "num_vals": classes}}))
    finally:
        train.unpersist()


def fit_boosted_regressor(
    train: DataFrame, rounds: int = 10, depth: int = 3, step: float = 0.1, seed: int = MODEL_SEED, label: str = "label"
):
    """Gradient-boosted regression trees with squared loss."""
    gbt = GBTRegressor(
        featuresCol="features", labelCol=label, maxIter=rounds, maxDepth=depth, stepSize=step,
        lossType="squared", seed=seed,
    )
    return _fit(gbt, train.withColumn(label, F.col(label).cast("double")))


def gramian(df: DataFrame, width: int, features: str = "features", label: str = "label"):
    """X^T X, X^T y and n of an array<double> feature column, in one aggregation.

    Each row contributes its outer product and x * y as one vector; Spark's
    ``Summarizer`` adds the vectors element-wise with partial sums per task,
    so the data is read once and only width^2 + width numbers per task are
    shuffled, however many rows there are.
    """
    x = F.col(features)
    y = F.col(label).cast("double")
    outer = F.flatten(F.transform(x, lambda a: F.transform(x, lambda b: a * b)))
    xy = F.transform(x, lambda a: a * y)
    vec = array_to_vector(F.concat(outer, xy)).alias("v")
    rows = df.where(x.isNotNull() & y.isNotNull())
    # one group, so that an empty table gives no row; the summary fails without any
    summary = Summarizer.metrics("sum", "count").summary(F.col("v"))
    stats = rows.select(vec).groupBy(F.lit("all").alias("rows")).agg(summary.alias("s")).first()
    if stats is None:
        return np.zeros((width, width)), np.zeros(width), 0
    n = int(stats["s"]["count"])
    total = stats["s"]["sum"].toArray()
    xtx = total[: width * width].reshape(width, width)
    xty = total[width * width:]
    return xtx, xty, n


def gradient_descent(
    xtx: np.ndarray, xty: np.ndarray, n: int, max_steps: int = 100_000, tol: float = 0.001
) -> tuple[np.ndarray, int]:
    """Full-batch gradient descent on the least-squares loss with step 1/sqrt(t).

    w starts at 0; w <- w - (X^T X w - X^T y) / n / sqrt(t).  From step 2 on,
    stop after the first step whose change has norm below
    tol * max(norm(w), 1).  Works on the Gramian, so each step costs
    width^2 operations on the driver and no pass over the data.
    """
    if n <= 0:
        return np.zeros_like(xty), 0
    w = np.zeros_like(xty)
    for t in range(1, max_steps + 1):
        grad = (xtx @ w - xty) / n
        new = w - grad / np.sqrt(t)
        change = np.linalg.norm(new - w)
        w = new
        if t >= 2 and change < tol * max(np.linalg.norm(w), 1.0):
            return w, t
    return w, max_steps


@dataclass
class Clustering:
    """A k-means fit: the model, its cost and the centres in their new numbering.

    Without a model, all points are equal and form one cluster.
    """

    model: KMeansModel | None
    cost: float
    order: list[int]


def fit_kmeans_best_of(
    points: DataFrame,
    k: int,
    max_iter: int,
    seeds: Sequence[int],
    order_key=None,
    point_col: str = "point",
) -> Clustering:
    """Euclidean k-means with random starts; keeps the run with the lowest cost.

    ``point_col`` is an array<double> column.  Identical points are merged
    into one weighted point first: the weighted cost equals the cost over
    all points, and random starts are then drawn among distinct points, so a
    run does not lose a centre because it drew the same point twice.  With
    fewer distinct points than ``k``, each is a cluster of its own.
    Clusters are renumbered 0, 1, ... by sorting the centres with
    ``order_key`` (default: the centre as a list).
    """
    weighted = points.groupBy(point_col).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    # At most one row per distinct point (a few dozen): one partition saves the
    # per-task overhead of every k-means iteration.
    weighted = with_vector(weighted, point_col, "features").coalesce(1).persist(StorageLevel.MEMORY_AND_DISK)

    def run(seed: int):
        km = KMeans(k=k, initMode="random", maxIter=max_iter, seed=seed, featuresCol="features", weightCol="weight")
        model = km.fit(weighted)
        return model.summary.trainingCost, seed, model

    try:
        k = min(k, weighted.count())
        if k < 2:
            return Clustering(model=None, cost=0.0, order=[0])
        # The runs are independent Spark jobs; submitting them together lets the
        # scheduler overlap their many short stages.
        with ThreadPoolExecutor(max_workers=len(seeds)) as pool:
            fits = list(pool.map(run, seeds))
    finally:
        weighted.unpersist()
    # Lowest cost wins; equal costs go to the earliest seed, so the pick is repeatable.
    cost, _, model = min(fits, key=lambda f: (f[0], list(seeds).index(f[1])))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    key = order_key or (lambda c: c)
    order = sorted(range(len(centres)), key=lambda i: (key(centres[i]), i))
    return Clustering(model=model, cost=cost, order=order)


def assign_clusters(clustering: Clustering, points: DataFrame, point_col: str = "point") -> DataFrame:
    """Nearest centre of every point, as a raw model id ``_raw_cluster``.

    The caller renumbers with :func:`renumber`, counting only non-empty
    clusters.
    """
    if clustering.model is None:
        return points.withColumn("_raw_cluster", F.lit(0))
    vectors = with_vector(points, point_col, "_point_vector")
    model = clustering.model.copy().setFeaturesCol("_point_vector").setPredictionCol("_raw_cluster")
    return model.transform(vectors).drop("_point_vector")


def renumber(assigned: DataFrame, clustering: Clustering) -> DataFrame:
    """Dense numbering 0, 1, ... of the non-empty clusters in centre order."""
    rank_of = {raw: pos for pos, raw in enumerate(clustering.order)}
    used = sorted({r["_raw_cluster"] for r in assigned.select("_raw_cluster").distinct().collect()},
                  key=lambda r: rank_of[r])
    mapping = F.create_map(*[x for i, raw in enumerate(used) for x in (F.lit(raw), F.lit(i))])
    return assigned.withColumn("cluster", mapping[F.col("_raw_cluster")].cast("int")).drop("_raw_cluster")
