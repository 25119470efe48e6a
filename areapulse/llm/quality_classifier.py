"""Text quality classifier: naive Bayes features under a linear support vector machine.

A text is the set of its character n-grams.  Each n-gram's indicator is scaled
by the logarithm of how much more often texts of one class hold it than texts of
the other, and a linear model with hinge loss is fitted to these features by
dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from areapulse.llm.common import map_batches, texts_of, with_text
from areapulse.llm.word_encoding import text_slices

NGRAM_BYTES = 4
BUCKET_BITS = 18
BYTES_AT_ONCE = 1 << 20
#: Labelled texts to fit on at most.
TRAINING_TEXTS = 6_000
#: Every so many of them are kept to turn margins into probabilities.
CALIBRATION_SHARE = 5
SMOOTHING = 1.0
#: Added to a text's squared length before it is scaled to 1, so that short texts stay near the average score.
LITTLE_EVIDENCE = 30.0
COST = 10.0
EPOCHS = 15


class Model(NamedTuple):
    ratios: np.ndarray  # per bucket, the log-count ratio
    weights: np.ndarray  # per bucket, the linear model's weight
    bias: float
    slope: float  # of the logistic curve from margin to probability
    offset: float


def buckets(text: bytes | None) -> np.ndarray:
    """Hash buckets of the distinct n-grams (of bytes, so that case and symbols count); none in a shorter text."""
    found = [np.empty(0, np.int32)]
    for first in range(0, len(text or b"") - NGRAM_BYTES + 1, BYTES_AT_ONCE):
        codes = np.frombuffer(text[first : first + BYTES_AT_ONCE + NGRAM_BYTES - 1], np.uint8).astype(np.uint32)
        grams = sum(codes[i : len(codes) - NGRAM_BYTES + 1 + i] << np.uint32(8 * i) for i in range(NGRAM_BYTES))
        found.append(np.unique(grams * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32))
    return np.unique(np.concatenate(found))


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per bucket, the logarithm of its share among all n-grams of good texts over that among the others'."""
    shares = []
    for label in (True, False):
        held = [t for t, g in zip(texts, good) if g == label]
        counts = SMOOTHING + np.bincount(np.concatenate([*held, np.empty(0, np.int32)]), minlength=1 << BUCKET_BITS)
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias with the least hinge loss plus squared norm, one dual variable at a time."""
    weights, bias = np.zeros(1 << BUCKET_BITS), 0.0
    duals = np.zeros(len(rows))
    squares = [values @ values + 1 for _, values in rows]
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            gradient = signs[i] * (weights[at] @ values + bias) - 1
            new = min(max(duals[i] - gradient / squares[i], 0.0), COST)
            step = (new - duals[i]) * signs[i]
            if step:
                weights[at] += step * values
                bias += step
                duals[i] = new
    return weights, bias


def fit_logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, with smoothed targets."""
    n_good, n_bad = good.sum(), (~good).sum()
    targets = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        curve -= np.clip(np.linalg.solve(hessian, x.T @ (p - targets) + 1e-3 * (curve - [1, 0])), -2, 2)
    return float(curve[0]), float(curve[1])


def _scaled(at: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = ratios[at]
    return at, values / np.sqrt(values @ values + LITTLE_EVIDENCE)


def fit(texts: list[np.ndarray], good: np.ndarray) -> Model:
    """Fit on the n-gram buckets of labelled texts.  Without texts of both classes, every score is their share."""
    if not 0 < good.sum() < len(good):
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    kept = np.arange(len(texts)) % CALIBRATION_SHARE == 0
    if not (0 < good[kept].sum() < kept.sum() and 0 < good[~kept].sum() < (~kept).sum()):
        kept[:] = True  # too few texts to set some aside
    learned = ~kept if not kept.all() else kept
    ratios = log_count_ratios([t for t, k in zip(texts, learned) if k], good[learned])
    rows = [_scaled(t, ratios) for t in texts]
    weights, bias = fit_hinge([r for r, k in zip(rows, learned) if k], np.where(good[learned], 1.0, -1.0))
    margins = np.array([weights[at] @ values + bias for at, values in rows])
    return Model(ratios, weights, bias, *fit_logistic(margins[kept], good[kept]))


def learn_quality(
    docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
    training_texts: int = TRAINING_TEXTS,
) -> Model:
    """Fit a model of ``label`` = 1 on at most ``training_texts`` rows of ``labels``, those with the lowest key hashes.

    Rows with a null key or label are left out, and of repeated keys one counts.
    Only n-gram buckets reach the Spark driver, no texts.
    """
    chosen = (
        labels.select(F.col(key).alias("key"), (F.col(label) == 1).alias("good"))
        .dropna()
        .groupBy("key")
        .agg(F.max("good").alias("good"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(training_texts)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([buckets(t).tobytes() for t in batch.column(2).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], names=["key", "good", "buckets"])

    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    # the rows chosen are bounded by training_texts, so they fit a broadcast
    rows = texts.join(F.broadcast(chosen), "key").select("key", "good", "text")
    schema = StructType([rows.schema["key"], *StructType.fromDDL("good boolean, buckets binary").fields])
    found = sorted(map_batches(rows, extract, schema).collect())
    return fit(
        [np.frombuffer(r["buckets"], np.int32) for r in found], np.array([r["good"] for r in found], bool)
    )


def score_quality(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``score`` of every document: the probability that its label is 1.

    A null text counts as empty.  Texts too short for an n-gram get the score
    of the model's bias.  One row comes back for each row.  The text may be a
    field of the key.
    """
    ratios, weights, bias, slope, offset = model
    parts = (ratios * weights).astype(np.float32), np.square(ratios).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(parts)
    schema = StructType([docs.schema[key], StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, squares = shared.value
        for batch in batches:
            for first, part in text_slices(texts_of(batch, text)):
                found = map(buckets, part.cast(pa.binary()).to_pylist())
                margins = [products[at].sum() / np.sqrt(squares[at].sum() + LITTLE_EVIDENCE) + bias for at in found]
                scores = 1 / (1 + np.exp(-np.clip(slope * np.array(margins, float) + offset, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), pa.array(scores)], names=schema.names)

    return map_batches(with_text(docs, key, text), score, schema)
