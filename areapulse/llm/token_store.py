"""Token ids of documents as binary files with constant-time access by key.

A store is a folder of shards.  Each shard is one file: a header, an index and
the raw ids of its documents in ascending key order.  The index is a minimal
perfect hash: it maps the shard's n keys to the numbers 0 to n - 1 without
storing them, in a few bits each.  A stored fingerprint tells a key that is in
the shard from one that is not.  Lookups read the index and then only the ids
that are asked for.

File layout, all numbers little-endian: ``HEADER``; the index, which has the
number of words of each hash level, each level's bits in words of 64 and the set bits before
each word, per key its fingerprint, its first record and its number of records,
and the records' end offsets in ids; the ids.
"""

from __future__ import annotations

import bisect
import itertools
import struct
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from areapulse.llm.common import map_batches
from areapulse.llm.word_encoding import ragged, text_slices, word_encoder

MAGIC = b"TOKENSET"
#: Magic, bytes per id, hash levels, seed of the key hashes, keys, records and bytes of the index.
HEADER = struct.Struct("<8s3I3Q")
#: Bytes of text whose ids go to one shard, which a task holds while it writes them.
SHARD_BYTES = 16_000_000
#: Slots per key on each level of the hash.
SPREAD = 2
RECORDS_PER_BATCH = 1_000
MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def _slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """The slot of each hash on a level: a mixed value modulo the level's size."""
    mixed = hashes + np.uint64((level * 0x9E3779B97F4A7C15) & (2**64 - 1))
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * multiplier
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class Level(NamedTuple):
    """One level of a hash: a bit for each slot, in words of 64, and the number of set bits before each word."""

    words: np.ndarray
    before: np.ndarray


def build_hash(hashes: np.ndarray) -> list[Level]:
    """Levels of a minimal perfect hash for distinct 64-bit values.

    On each level the keys that have a slot to themselves set its bit; the
    others try again on the next.  A key's number is the rank of its bit.
    """
    levels: list[Level] = []
    numbered = 0
    while len(hashes):
        size = -(-SPREAD * len(hashes) // 64) * 64
        slots = _slots(hashes, len(levels), size)
        alone = np.bincount(slots, minlength=size) == 1
        words = np.packbits(alone, bitorder="little").view("<u8")
        ends = numbered + np.cumsum(np.bitwise_count(words), dtype=np.int64)
        levels.append(Level(words, np.concatenate([[numbered], ends[:-1]])))
        numbered = int(ends[-1])
        hashes = hashes[~alone[slots]]
    return levels


def numbers_of(levels: list[Level], hashes: np.ndarray) -> np.ndarray:
    """Number of each key; -1 for some, and an arbitrary number for other, values that are not keys."""
    found = np.full(len(hashes), -1, np.int64)
    for level, (words, before) in enumerate(levels):
        slots = _slots(hashes, level, 64 * len(words))
        word, bit = words[slots >> 6], np.uint64(1) << (slots & 63).astype(np.uint64)
        hit = (found < 0) & (word & bit != 0)
        found[hit] = before[slots[hit] >> 6] + np.bitwise_count(word[hit] & (bit[hit] - np.uint64(1)))
    return found


def with_key_hashes(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with two independent 64-bit hashes of the key, ``hash`` and ``check``; a null key is a key of its own."""
    hashes = F.xxhash64(key), F.xxhash64(F.lit("check"), key)
    return rows.withColumns(dict(zip(("hash", "check"), hashes)))


def _shard_file(folder: str, shard: int) -> tuple[pyarrow.fs.FileSystem, str]:
    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    return files, f"{path}/shard-{shard:06d}.tokens"


def _seeded(hashes: np.ndarray, checks: np.ndarray, seed: int) -> np.ndarray:
    """Key hashes that differ between seeds even for keys whose first hashes are the same."""
    return hashes + np.uint64(seed) * checks


def shard_bytes(hashes: np.ndarray, checks: np.ndarray, records: list[np.ndarray], id_bytes: int) -> Iterator[bytes]:
    """The parts of a shard's file.  Records with one key must follow each other."""
    distinct = len(np.unique(np.stack([hashes, checks]), axis=1).T)
    for seed in itertools.count():
        keys, first, count = np.unique(_seeded(hashes, checks, seed), return_index=True, return_counts=True)
        if len(keys) == distinct:
            break
    levels = build_hash(keys)
    order = np.argsort(numbers_of(levels, keys))
    index = [
        np.array([len(level.words) for level in levels], "<u8"),
        *(part.astype("<u8") for level in levels for part in level),
        *(x[order].astype(t) for x, t in ((checks[first], "<u8"), (first, "<u4"), (count, "<u4"))),
        np.cumsum([len(r) for r in records], dtype="<u8"),
    ]
    yield HEADER.pack(MAGIC, id_bytes, len(levels), seed, len(keys), len(records), sum(part.nbytes for part in index))
    yield from (part.tobytes() for part in index)
    yield from (r.astype(f"<u{id_bytes}").tobytes() for r in records)


class Shard:
    """A shard's file, opened for lookups.  ``read(length, at)`` gives that many of its bytes from a position on."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self._read = read
        magic, self._id_bytes, n_levels, self._seed, n_keys, n_records, n_index = HEADER.unpack(read(HEADER.size, 0))
        if magic != MAGIC:
            raise ValueError("not a token shard")
        index, self._ids_at, at = read(n_index, HEADER.size), HEADER.size + n_index, 0

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(index, kind, int(count), at)
            at += found.nbytes
            return found

        self._levels = [Level(take("<u8", n), take("<u8", n)) for n in take("<u8", n_levels)]
        self._checks, self._first, self._count = (take(t, n_keys) for t in ("<u8", "<u4", "<u4"))
        self._ends = np.concatenate([[0], take("<u8", n_records)]).astype(np.int64)

    def lookup(self, hashes: np.ndarray, checks: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """For each record of the keys: the key's position in ``hashes``, the ids before it in the shard, and its ids.

        Records come in the file's order, and those that follow each other are read together.
        """
        numbers = numbers_of(self._levels, _seeded(hashes, checks, self._seed))
        known = np.flatnonzero(numbers >= 0)
        known = known[self._checks[numbers[known]] == checks[known]]
        first, count = (x[numbers[known]].astype(np.int64) for x in (self._first, self._count))
        wanted = np.stack([ragged(first, count), np.repeat(known, count)])
        wanted = wanted[:, np.lexsort(wanted[::-1])]
        for part in np.split(wanted, range(RECORDS_PER_BATCH, wanted.shape[1], RECORDS_PER_BATCH), axis=1):
            for run in np.split(part, np.flatnonzero(np.diff(part[0]) > 1) + 1, axis=1):
                if run.size:
                    yield from self._records(*run)

    def _records(self, records: np.ndarray, asked: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        start, end = self._ends[records[0]], self._ends[records[-1] + 1]
        content = self._read(int(end - start) * self._id_bytes, self._ids_at + int(start) * self._id_bytes)
        ids = np.frombuffer(content, f"<u{self._id_bytes}")
        for record, at in zip(records.tolist(), asked.tolist()):
            yield at, int(self._ends[record]), ids[self._ends[record] - start : self._ends[record + 1] - start]


class Store(NamedTuple):
    """Where the shards lie; per shard its number, its smallest key and the ids in the shards before it."""

    folder: str
    shards: list[int]
    first_keys: list[Any]
    starts: list[int]


def write_tokens(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> Store:
    """Encode every document, end it with ``end_id`` and write the ids to new files in ``folder``.

    ``folder`` must be on storage that all executors share.  There is a shard for
    about every ``SHARD_BYTES`` of text, cut by key range, so repeated
    keys stay together; null keys come first.  A null text has only the end id.
    A task that runs again replaces its own shard's file as a whole.  An empty
    table gives an empty store.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    partitions = size // SHARD_BYTES + 1
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange(partitions, "key")
    rows = with_key_hashes(rows.sortWithinPartitions("key"), "key")
    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        end = np.array([end_id], "<u4")
        first, keys, checks, records = None, [], [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            first = batch.column(0).slice(0, 1) if first is None else first
            keys.append(batch.column(2).to_numpy().view(np.uint64))
            checks.append(batch.column(3).to_numpy().view(np.uint64))
            for _, texts in text_slices(batch.column(1)):
                records += [np.concatenate([ids, end]).astype(encoder.id_type) for ids in encoder.encode(texts)]
        if first is None:
            return
        task = TaskContext.get()
        files, path = _shard_file(folder, task.partitionId())
        attempt = f"{path}.{task.taskAttemptId()}"
        with files.open_output_stream(attempt) as out:
            for part in shard_bytes(np.concatenate(keys), np.concatenate(checks), records, encoder.id_type.itemsize):
                out.write(part)
        files.move(attempt, path)
        sizes = [pa.array([task.partitionId()]), first, pa.array([sum(map(len, records))])]
        yield pa.RecordBatch.from_arrays(sizes, names=["shard", "first_key", "n_ids"])

    schema = StructType.fromDDL("shard long, first_key int, n_ids long")
    schema["first_key"].dataType = rows.schema["key"].dataType
    shards = sorted(map_batches(rows, write, schema).collect())
    sizes = [r["n_ids"] for r in shards]
    starts = np.cumsum([0, *sizes])[:-1].tolist()
    return Store(folder, [r["shard"] for r in shards], [r["first_key"] for r in shards], starts)


def read_tokens(store: Store, rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """The key, ``start`` and ``ids`` of every stored document whose key is in ``rows``.

    ``start`` counts the ids of all documents before it, and ``ids`` are
    little-endian unsigned 32-bit integers.  Keys that are not in the store give
    no row; a key with several documents gives them all, once for each time it
    is asked for.
    """
    folder, shards, first_keys, starts = store
    spark = rows.sparkSession
    if not shards:
        return spark.createDataFrame([], StructType([rows.schema[key], *StructType.fromDDL("start long, ids binary").fields]))
    # Shard i holds the keys from its first one up to the next shard's; null sorts before all.
    bounds = [k for k in first_keys if k is not None]
    nulls = len(first_keys) - len(bounds)
    schema = StructType([rows.schema[key], *StructType.fromDDL("hash long, check long, place int").fields])
    names = schema.names

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_pylist()
            places = [0 if k is None else max(0, nulls + bisect.bisect_right(bounds, k) - 1) for k in keys]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int32())], names=names)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.Table.from_batches(batches, pa_schema).combine_chunks()
        places = wanted["place"].to_numpy()
        for place in np.unique(places):
            files, path = _shard_file(folder, shards[place])
            asked = wanted.filter(pa.array(places == place))
            hashes, checks = (asked[c].to_numpy().view(np.uint64) for c in ("hash", "check"))
            with files.open_input_file(path) as file:
                found = Shard(file.read_at).lookup(hashes, checks)
                while part := list(itertools.islice(found, RECORDS_PER_BATCH)):
                    at, before, ids = zip(*part)
                    columns = [
                        asked[names[0]].take(pa.array(at)).combine_chunks(),
                        pc.add(pa.array(before, pa.int64()), starts[place]),
                        pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=[names[0], "start", "ids"])

    pa_schema = to_arrow_schema(schema)
    routed = map_batches(with_key_hashes(rows.select(key), key), route, schema)
    found = StructType([rows.schema[key], *StructType.fromDDL("start long, ids binary").fields])
    return map_batches(routed.repartitionById(len(shards), F.col("place")), look_up, found)
