"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in few bits differ in even fewer within at least
one of their segments.  So every fingerprint is filed under each of its segment
values, and looked up under all values in a small Hamming ball around its own
segments.  What is found that way is checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from areapulse.llm.common import map_batches, stored
from areapulse.llm.word_encoding import text_slices
from areapulse.operators.components import connected_components

BITS = 64
SEED = 42
#: Two segments of 32 bits stay selective up to billions of fingerprints.
SEGMENTS = 2
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included, as an unsigned number.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words than ``shingle`` is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    votes = np.zeros(BITS, np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        part = hashes[i : i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, BITS // 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``fingerprint`` (64 bits in a signed long) of every document."""
    schema = StructType([docs.schema[key], StructField("fingerprint", LongType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle) for _, part in text_slices(batch.column(1)) for t in part.to_pylist()]
            values = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=schema.names)

    return map_batches(docs.select(key, F.col(text).cast("binary").alias("text")), compute, schema)


def _segment(value: Column, i: int, width: int) -> Column:
    return F.shiftrightunsigned(value, i * width).bitwiseAND(F.lit((1 << width) - 1))


def ball_sizes(max_bits: int, segments: int) -> list[int]:
    """How many bits a lookup may flip in each segment; -1 where no lookup is needed.

    If a pair differed in more bits than that in every segment, it would differ
    in more than ``max_bits`` in all.
    """
    return [(max_bits + 1 - segments + i) // segments for i in reversed(range(segments))]


def similar_pairs(prints: DataFrame, max_bits: int, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (``a``, ``b``) of the distinct ``fingerprint`` values that differ in at most ``max_bits`` bits.

    A pair can be found, and returned, once per segment.
    """
    width = BITS // segments

    def entries(i: int, radius: int, name: str) -> Column:
        masks = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        ball = F.array(*(F.lit(m).cast("long") for m in masks))
        own = _segment(F.col(name), i, width)
        return F.transform(ball, lambda m: F.struct(F.lit(i).alias("segment"), m.bitwiseXOR(own).alias("value")))

    def looked_up(name: str, radii: list[int]) -> DataFrame:
        values = F.concat(*(entries(i, radius, name) for i, radius in enumerate(radii) if radius >= 0))
        return prints.select(F.col("fingerprint").alias(name)).select(name, F.inline(values))

    balls = ball_sizes(max_bits, segments)
    filed, probes = looked_up("b", [min(radius, 0) for radius in balls]), looked_up("a", balls)
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probes.join(filed, ["segment", "value"]).where((F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, shingle: int, max_bits: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The key, ``fingerprint`` and ``component`` of every document.

    ``component`` is the smallest key that can be reached over fingerprints
    differing in at most ``max_bits`` bits; a document without near-duplicates
    is its own component.  The search links fingerprints, not keys: documents
    with equal ones are one node, however many there are, one without a key
    still links its neighbours, and one key on two texts links nothing.  Null
    texts and texts without words share fingerprint 0; rows with equal keys are
    each returned; a null key is never a component unless all keys of the group
    are null.
    """
    prints = stored(with_fingerprints(docs, shingle, key, text))
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("least")))
    links = stored(connected_components(similar_pairs(nodes, max_bits)).toDF("fingerprint", "root"))
    linked = nodes.join(links, "fingerprint")
    roots = linked.groupBy("root").agg(F.min("least").alias("component"))
    moved = links.join(roots, "root").select("fingerprint", "component")
    labels = nodes.join(moved, "fingerprint", "left").select(
        "fingerprint", F.when(F.col("component").isNull(), F.col("least")).otherwise(F.col("component")).alias("component")
    )
    return prints.join(labels, "fingerprint").select(key, "fingerprint", "component")
