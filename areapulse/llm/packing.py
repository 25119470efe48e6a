"""Packing documents into token sequences of a fixed length.

Hierarchical best fit: the items are dealt evenly over the tasks, so that each
has sizes of every kind, and a task packs its own, largest first, each into the
fullest bin that still takes it.  Full and hopeless bins are final.
The rest go up a tree: several partitions' open bins meet in one task, which
packs whole bins as if they were items, until one task has seen all that is
left.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from areapulse.llm.common import fresh_name, map_batches, stored
from areapulse.llm.word_encoding import text_slices, word_encoder

#: Partitions whose open bins meet in one task of the next round.
FAN_IN = 8
#: Items that a task gets at least; with fewer of them some bins find no item that fills them.
ITEMS_PER_TASK = 2_000


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and the fill of each bin, by best fit in order of falling size."""
    if len(sizes) and (sizes.max() > capacity or sizes.min() < 0):
        raise ValueError(f"an item is larger than {capacity} or smaller than 0")
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n_bins = 0, 0  # rooms: bit r is set if a bin has room r left
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, n_bins = capacity, n_bins, n_bins + 1
        bins[i], offsets[i] = chosen, capacity - room
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins, offsets, np.bincount(bins, sizes, n_bins).astype(np.int64)


def still_open(fills: np.ndarray, capacity: int, partitions: int) -> np.ndarray:
    """Which bins of a packed task another task could still add to, or put into a bin of its own.

    Best fit leaves each task at most one bin that is half full or less, as two
    of them would share one.  All other bins can only take such a small bin, and
    there are at most ``partitions`` of these, so the emptiest ``partitions + 1``
    bins are enough: every bin beyond them is final, and no merge is lost.
    """
    chosen = np.zeros(len(fills), bool)
    chosen[np.argsort(fills, kind="stable")[: partitions + 1]] = True
    return chosen & (fills < capacity)


def _packer(size: str, capacity: int, partitions: int, id_column: str | None) -> Callable:
    """Packs a task's rows; new bins are numbered by task, merged bins keep the number of their first member."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        bins, offsets, fills = best_fit(rows[size].to_numpy().astype(np.int64), capacity)
        _, first = np.unique(bins, return_index=True)
        if id_column:
            ids = rows[id_column].to_numpy()[first]
        else:
            ids = (TaskContext.get().partitionId() << 33) + np.arange(len(fills))
        leads = np.zeros(len(bins), bool)
        leads[first] = still_open(fills, capacity, partitions)
        # one row of every open bin carries the bin's fill into the next round
        added = [ids[bins], offsets, np.where(leads, fills[bins], -1)]
        for column in map(pa.array, added):
            rows = rows.append_column(f"_{rows.num_columns}", column)
        yield from rows.to_batches()

    return pack


def pack_items(items: DataFrame, size: str, capacity: int) -> DataFrame:
    """``items`` with the columns ``sequence_id`` and ``offset``: the bin of each row and its place there.

    Places in a bin have no gaps, and no bin holds more than ``capacity``.
    The order and partitions of ``items`` do not matter, as the rows are dealt
    anew before they are packed; that leaves about as many bins as packing all
    in one task.
    ``size`` must be a whole number between 0 and ``capacity``; a null size
    counts as 0.  An empty table gives an empty table.  Columns of ``items``
    named like the new ones are replaced.  Every task holds the rows dealt
    to it, so drop wide columns first.
    """
    items = items.drop("sequence_id", "offset")
    length = fresh_name(items, "_size")
    items = stored(items.withColumn(length, F.coalesce(F.col(size), F.lit(0)).cast("long")))
    fill = fresh_name(items, "_fill")
    places = [StructField(c, LongType()) for c in ("sequence_id", "offset", fill)]
    partitions = max(1, min(items.rdd.getNumPartitions(), items.count() // ITEMS_PER_TASK))
    packed = stored(
        map_batches(items.repartition(partitions), _packer(length, capacity, partitions, None), StructType([*items.schema.fields, *places]))
    )
    bins = packed.where(F.col(fill) >= 0).select(F.col("sequence_id").alias("bin"), F.col(fill).alias("fill"))
    moves = None
    count = partitions
    while count > 1:
        count = -(-count // FAN_IN)
        schema = StructType([*bins.schema.fields, *(StructField(c, LongType()) for c in ("into", "shift", "left"))])
        merged = stored(map_batches(bins.coalesce(count), _packer("fill", capacity, partitions, "bin"), schema))
        step = merged.select("bin", "into", "shift")
        if moves is None:
            moves = step
        else:
            # a bin moved earlier moves on with the bin that took it
            onward = step.select(F.col("bin").alias("into"), F.col("into").alias("_to"), F.col("shift").alias("_by"))
            moves = moves.join(onward, "into", "left").select(
                "bin", F.coalesce("_to", "into").alias("into"), (F.col("shift") + F.coalesce("_by", F.lit(0))).alias("shift")
            )
        bins = merged.where("left >= 0").select(F.col("into").alias("bin"), F.col("left").alias("fill"))
    if moves is None:
        return packed.drop(length, fill)
    changed = moves.where("bin != into or shift != 0").select(
        F.col("bin").alias("sequence_id"), F.col("into").alias("_into"), F.col("shift").alias("_shift")
    )
    return (
        packed.join(changed, "sequence_id", "left")
        .withColumn("sequence_id", F.coalesce("_into", "sequence_id"))
        .withColumn("offset", F.col("offset") + F.coalesce("_shift", F.lit(0)))
        .select(*(c for c in packed.columns if c not in (length, fill)))
    )


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens that the documents' ids are cut into.

    A document's ids are those of its whole text (null: none) and ``end_id``.
    One that fits stays whole.  A longer one is cut so that only its first
    piece may be shorter than ``capacity``.  ``vocabulary`` is the content of a
    tokenizer's JSON file.  Columns: the key, ``piece``, ``start`` (ids of the
    document before it), ``length`` and ``ids_crc32`` (CRC-32 of the ids as
    little-endian unsigned 32-bit integers).
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<u4")
    schema = StructType(
        [docs.schema[key], StructField("piece", IntegerType())]
        + [StructField(c, LongType()) for c in ("start", "length", "ids_crc32")]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                rows = []
                for at, ids in enumerate(encoder.encode(texts), first):
                    ids = np.concatenate([ids, end])
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    if len(ids) <= capacity:
                        cuts = [0, len(ids)]
                    rows += [(at, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                at, piece, start, length, crc = map(pa.array, np.array(rows, np.int64).T)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), piece.cast(pa.int32()), start, length, crc], names=schema.names
                )

    return map_batches(docs.select(key, text), cut, schema)
