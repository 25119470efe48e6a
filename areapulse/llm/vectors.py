"""Embeddings as whole numbers, whose sums and products are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An entry is multiplied by this and rounded down.
SCALE = 256
#: Products of vectors with larger entries would not fit a long.
LARGEST = float(1 << 14)


def whole_vectors(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose ``vector`` can be used, as whole numbers, and its length, which is 0 if there are none.

    Left out are vectors that are null or empty, have entries that are null, not
    finite or beyond ``LARGEST``, or are of another length than most.
    """
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) > LARGEST))
    usable = rows.where((F.size(vector) > 0) & ~bad)
    lengths = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))
    return usable.where(F.size(vector) == size).withColumn(vector, whole), size


def matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    """One row for each vector of the column."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
