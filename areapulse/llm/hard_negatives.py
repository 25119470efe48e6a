"""Hard negatives for contrastive training: rows of another label that lie close to an anchor.

Anchors and candidates meet in tiles of whole numbers, which are multiplied by
Strassen's recursion.  Whatever a task keeps of its tiles is a heap of bounded size
for each anchor, and heaps of different tiles and tasks merge.  The first pass
fills the heaps of positives; their scores set the windows that the heaps of the second
pass collect negatives from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from areapulse.llm.common import map_batches, stored
from areapulse.llm.vectors import matrix, whole_vectors

#: Matrices with a side of at most this length are multiplied directly.
LEAF = 32
#: Rows of a tile: anchors and candidates.
TILE = (512, 2_048)
#: Bytes of anchors that one pass over the candidates holds; more take more passes.
BLOCK_BYTES = 16_000_000


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product; in floating point, which is faster, where no sum can need rounding."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if largest < 1 << 53 else a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices from seven products of their quarters.  Odd sides are padded with a zero."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return _direct(a, b)
    if m % 2 or k % 2 or n % 2:
        return strassen(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


class Heaps:
    """For each of ``count`` owners, the ``most`` entries with the highest scores; ties go to the smaller id."""

    def __init__(self, count: int, most: int):
        self.most = most
        self.owners, self.scores, self.ids = (np.empty(0, np.int64) for _ in range(3))
        #: What an entry must score to get into its owner's heap.
        self.least = np.full(count, np.iinfo(np.int64).min)

    def merge(self, owners: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take further entries in, such as those of another heap."""
        owners, scores, ids = (
            np.concatenate(pair) for pair in zip((self.owners, self.scores, self.ids), (owners, scores, ids))
        )
        order = np.lexsort((ids, -scores, owners))
        owners = owners[order]
        place = np.arange(len(owners)) - np.searchsorted(owners, owners, "left")
        kept = place < self.most
        self.owners, self.scores, self.ids = owners[kept], scores[order][kept], ids[order][kept]
        full = place[kept] == self.most - 1
        self.least[self.owners[full]] = self.scores[full]

    def add_tile(self, owners: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take in the allowed scores of a tile with a row for each of ``owners`` and a column for each of ``ids``."""
        allowed = allowed & (scores >= self.least[owners, None])
        busy = np.flatnonzero(np.count_nonzero(allowed, axis=1) > self.most)
        if len(busy):  # leaves the best of a row, and what ties with the last of them
            open_scores = np.where(allowed[busy], scores[busy], np.iinfo(np.int64).min)
            allowed[busy] &= open_scores >= np.partition(open_scores, -self.most, axis=1)[:, -self.most, None]
        row, column = np.nonzero(allowed)
        if len(row):
            self.merge(owners[row], scores[row, column], ids[column])


class Anchors(NamedTuple):
    """A block of anchors in order of their labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _anchor_blocks(anchors: DataFrame, size: int) -> Iterator[Anchors]:
    blocks = -(-anchors.count() * size * 8 // BLOCK_BYTES)
    for block in range(blocks):
        rows = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("label", "id").toArrow().combine_chunks()
        ids, labels = (rows[c].to_numpy() for c in ("id", "label"))
        yield Anchors(ids, labels, matrix(rows["vector"].combine_chunks(), size))


def _tiles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Anchors]:
    """The candidates of a task in pieces of a tile's width."""
    for batch in batches:
        ids, labels = (batch.column(i).to_numpy() for i in (0, 1))
        vectors = matrix(batch.column(2), size)
        for first in range(0, len(ids), TILE[1]):
            yield Anchors(*(x[first : first + TILE[1]] for x in (ids, labels, vectors)))


def _merged(found: DataFrame, most: int) -> DataFrame:
    """The heaps of all tasks as one for each owner, with ``rank`` from 1."""
    order = Window.partitionBy("owner").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _entries(heaps: Heaps) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (heaps.owners, heaps.scores, heaps.ids)], names=["owner", "score", "id"]
    )


ENTRIES = "owner long, score long, id long"


def _find_positives(rows: DataFrame, anchors: Broadcast[Anchors], size: int, most: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = anchors.value
        heaps = Heaps(len(ids), most)
        for tile in _tiles(batches, size):
            for label in np.unique(tile.labels):
                own = tile.labels == label
                first, last = np.searchsorted(labels, [label, label + 1])
                for a in range(first, last, TILE[0]):
                    owners = np.arange(a, min(a + TILE[0], last))
                    scores = strassen(vectors[owners], tile.vectors[own].T)
                    heaps.add_tile(owners, scores, tile.ids[own], ids[owners, None] != tile.ids[own])
        yield _entries(heaps)

    return _merged(map_batches(rows, search, ENTRIES), most)


def _find_negatives(
    rows: DataFrame, anchors: Broadcast[Anchors], windows: Broadcast[tuple[np.ndarray, np.ndarray]], size: int, most: int
) -> DataFrame:
    """Entries whose owner is the anchor's place times the number of its windows, plus the window's."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = anchors.value
        lowest, highest = windows.value
        heaps = Heaps(lowest.size, most)
        for tile in _tiles(batches, size):
            for a in range(0, len(ids), TILE[0]):
                own = np.arange(a, min(a + TILE[0], len(ids)))
                scores = strassen(vectors[own], tile.vectors.T)
                others = labels[own, None] != tile.labels
                for place in range(lowest.shape[1]):
                    inside = others & (scores >= lowest[own, place, None]) & (scores <= highest[own, place, None])
                    heaps.add_tile(own * lowest.shape[1] + place, scores, tile.ids, inside)
        yield _entries(heaps)

    return _merged(map_batches(rows, search, ENTRIES), most)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
    key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of another label.

    A score is the inner product of two vectors as whole numbers (see
    ``whole_vectors``).  Higher ones come first, ties by the smaller key.  A
    negative's score must lie in the ``window``, whose bounds are percentages of
    the positive's score; so an anchor with negative positives has no row.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    ``key`` and ``label`` are whole numbers.  Rows without a key, a label or a
    usable vector take no part.  Rows that share an anchor's key are not its
    positives, and repeated keys among the others are each returned.

    Every anchor is compared with every candidate, in blocks of anchors of
    bounded size.  The result of one block is stored before the next starts.
    """
    schema = StructType([StructField(c, LongType()) for c in ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")])
    found = rows.sparkSession.createDataFrame([], schema).withColumn("rank", F.col("rank").cast("int"))
    chosen = rows.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where("id is not null and label is not null")
    usable, size = whole_vectors(chosen, "vector")
    usable = stored(usable.select("id", "label", "vector", "is_anchor"))
    spark, candidates = rows.sparkSession, usable.select("id", "label", "vector")
    for block in _anchor_blocks(usable.where("is_anchor").drop("is_anchor"), size):
        anchors = spark.sparkContext.broadcast(block)
        nearest = stored(_find_positives(candidates, anchors, size, positives))
        # at most ``positives`` rows for each anchor of the block
        owner, place, score = (c.to_numpy() for c in nearest.select("owner", F.col("rank") - 1, "score").toArrow().columns)
        lowest = np.ones((len(block.ids), positives), np.int64)
        highest = np.zeros_like(lowest)  # a window without a positive takes nothing
        lowest[owner, place] = -(-score * window[0] // 100)
        highest[owner, place] = score * window[1] // 100
        windows = spark.sparkContext.broadcast((lowest, highest))
        near = _find_negatives(candidates, anchors, windows, size, negatives)
        positive = nearest.select(
            (F.col("owner") * positives + F.col("rank") - 1).alias("owner"),
            F.col("owner").alias("anchor"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        )
        names = spark.createDataFrame(pa.table({"anchor": np.arange(len(block.ids)), "anchor_id": block.ids}))
        triples = near.join(positive, "owner").join(names, "anchor")
        found = found.union(stored(triples.select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        )))
        anchors.unpersist()
        windows.unpersist()
    return found
