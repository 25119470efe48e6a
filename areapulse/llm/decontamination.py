"""Finding benchmark items inside documents.

Containment asks how much of a short item lies in a document, however long the
document is.  Each item gets a MinHash signature, the smallest hashes of its
word shingles, and a document is a candidate if it holds one of them.  Items
are partitioned by size, and each partition's signatures are just long enough
that a document with the wanted containment cannot miss all of them.  For
candidates the shingles themselves are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from areapulse.llm.common import map_batches, stored, texts_of, whole_rows
from areapulse.llm.word_encoding import text_slices

SHINGLE = 5
CONTAINMENT = 0.8
#: Bytes of item texts that are held in memory for one pass over the documents; more take more passes.
BLOCK_BYTES = 16_000_000
#: Items whose shingles a task remembers.
SHINGLES_KEPT = 1_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Items(NamedTuple):
    """A block of items: their ids and texts, and all signature hashes in order with the item of each."""

    ids: pa.Array
    texts: pa.Array
    hashes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> pa.ListArray:
    """Lower-cased words of letters, marks and digits; an empty list for a text without any."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM\pN]+", " ")
    plain = pc.utf8_trim(plain, " ")
    return pc.if_else(pc.equal(plain, ""), pa.scalar([], pa.list_(pa.string())), pc.split_pattern(plain, " "))


def shingle_hashes(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle and the row it lies in.  Fewer words than a shingle has are one shingle."""
    distinct = words.flatten().dictionary_encode()
    known = [xxhash.xxh64_intdigest(w) | 1 for w in distinct.dictionary.to_pylist()]
    # zeros stand for the words that a short text lacks
    hashes = np.concatenate([np.array(known, np.uint64)[distinct.indices.to_numpy()], np.zeros(SHINGLE, np.uint64)])
    ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
    counts = np.diff(ends, prepend=0)
    row = np.repeat(np.arange(len(words)), counts)
    at = np.arange(len(row))
    starts = (at + SHINGLE <= ends[row]) | (at == (ends - counts)[row])
    at, row = at[starts], row[starts]
    found = np.zeros(len(at), np.uint64)
    for place in range(SHINGLE):
        found = found * FACTOR + np.where(at + place < ends[row], hashes[at + place], np.uint64(0))
    return found ^ (found >> np.uint64(32)), row


def shingles_of(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def signature_length(size: int, containment: float) -> int:
    """Hashes that an item of ``size`` shingles needs, by the largest size in its partition (powers of two).

    A document with enough of the item lacks at most this many less one.
    """
    largest = (1 << size.bit_length()) - 1
    return int((1 - containment) * largest + 1e-9) + 1


def signatures(texts: pa.Array, containment: float) -> list[np.ndarray]:
    """The smallest distinct shingle hashes of each text; none for a text without words."""
    hashes, rows = shingle_hashes(split_words(texts))
    own = map(np.unique, np.split(hashes, np.searchsorted(rows, np.arange(1, len(texts)))))
    return [h[: signature_length(len(h), containment)] for h in own]


def _known_shingles(items: Items) -> Callable[[int], set[tuple[str, ...]]]:
    """The shingles of an item by its place in the block; the latest ones are remembered."""

    @lru_cache(SHINGLES_KEPT)
    def shingles(place: int) -> set[tuple[str, ...]]:
        return shingles_of(split_words(items.texts.slice(place, 1))[0].as_py())

    return shingles


def _contained(
    texts: pa.Array, items: Items, shingles: Callable[[int], set[tuple[str, ...]]], containment: float
) -> Iterator[tuple[int, int, float]]:
    """Row, place of the item in its block, and containment of every item that a text holds enough of."""
    words = split_words(texts)
    hashes, rows = shingle_hashes(words)
    if not len(items.hashes):
        return
    first = np.searchsorted(items.hashes, hashes, "left")
    hit = np.flatnonzero(items.hashes[np.minimum(first, len(items.hashes) - 1)] == hashes)
    candidates: dict[int, set[int]] = defaultdict(set)
    last = np.searchsorted(items.hashes, hashes[hit], "right")
    for row, a, b in zip(rows[hit].tolist(), first[hit], last):
        candidates[row].update(items.owners[a:b].tolist())
    for row, found in candidates.items():
        own = shingles_of(words[row].as_py())
        for item in sorted(found):
            wanted = shingles(item)
            share = len(wanted & own) / len(wanted)
            if share >= containment:
                yield row, item, share


def _digest(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def _item_blocks(items: DataFrame, containment: float, text: str) -> Iterator[Broadcast[Items]]:
    """All items with a text, in blocks of about ``BLOCK_BYTES``; equal texts are one item, known by the text's digest."""
    texts = items.where(F.col(text).isNotNull()).select(F.col(text).alias("text")).distinct()
    texts = texts.withColumn("item", _digest("text"))
    schema = StructType([*texts.schema.fields, StructField("signature", ArrayType(LongType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(0)):
                signed = [h.view(np.int64) for h in signatures(part, containment)]
                columns = [part, batch.column(1).slice(first, len(part)), pa.array(signed, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    signed = stored(map_batches(texts, sign, schema))
    size = signed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        rows = signed.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        found, ids, lists = (rows[c].combine_chunks() for c in ("text", "item", "signature"))
        hashes = lists.flatten().to_numpy().view(np.uint64)
        owners = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        order = np.argsort(hashes, kind="stable")
        yield items.sparkSession.sparkContext.broadcast(Items(ids, found, hashes[order], owners[order]))


def find_contained_items(
    docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT,
    key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Key, item and ``containment`` for every document that holds at least this share of an item's shingles.

    Shingles are five lower-cased words without punctuation; a text of fewer
    words is one shingle, so a very short item is only found in documents that
    consist of it.  Texts that are null or without words hold nothing and are
    in nothing.  Items with the same text are each reported.
    """
    found = _find_texts(docs, items, containment, key, text, item_text).toDF("key", "digest", "containment")
    named = items.select(F.col(item).alias("item"), _digest(item_text).alias("digest")).distinct()
    return found.join(named, "digest").select(F.col("key").alias(key), F.col("item").alias(item), "containment")


def _find_texts(docs: DataFrame, items: DataFrame, containment: float, key: str, text: str, item_text: str) -> DataFrame:
    """Key, digest of the item's text as ``item``, and ``containment``, once for each distinct text of ``items``."""
    schema = StructType([docs.schema[key], StructField("item", StringType()), StructField("containment", DoubleType())])

    def search(block: Broadcast[Items]) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = block.value
            shingles = _known_shingles(held)
            for batch in batches:
                for first, part in text_slices(batch.column(1)):
                    if found := list(_contained(part, held, shingles, containment)):
                        at, places, shares = map(pa.array, zip(*found))
                        columns = [batch.column(0).slice(first).take(at), held.ids.take(places), shares]
                        yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        # what one block finds is written before the next is loaded, so only one is held at a time
        found = stored(map_batches(docs.select(key, text), scan, schema))
        block.unpersist()
        return found

    found = docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, map(search, _item_blocks(items, containment, item_text)), found)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT,
    text: str = "text", item_text: str = "text",
) -> DataFrame:
    """The rows of ``docs``, with all columns, that hold no item as ``find_contained_items`` would report it.

    Rows are dropped where they are read, so no text is shuffled.  If the items
    fill several blocks, what one block leaves is stored before the next is loaded.
    """
    for number, block in enumerate(_item_blocks(items, containment, item_text)):
        rows = whole_rows(stored(docs) if number else docs)
        docs = map_batches(rows, _clean_rows(block, containment, text), rows.schema).select("row.*")
    return docs


def _clean_rows(
    block: Broadcast[Items], containment: float, text: str
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the rows whose text holds no item of the block."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = _known_shingles(block.value)
        for batch in batches:
            for first, part in text_slices(texts_of(batch, text)):
                clean = np.ones(len(part), bool)
                clean[[row for row, *_ in _contained(part, block.value, shingles, containment)]] = False
                yield batch.slice(first, len(part)).filter(pa.array(clean))

    return keep
