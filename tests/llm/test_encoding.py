"""Packing, token stores and token counts against the tokenizers run on each whole text."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from areapulse.llm.common import tokenizer_file
from areapulse.llm.jobs import store_document_tokens
from areapulse.llm.packing import best_fit, pack_items, token_pieces
from areapulse.llm.token_counts import PieceCounter, count_tokens
from areapulse.llm import token_store
from areapulse.llm.token_store import Shard, build_hash, numbers_of, read_tokens, shard_bytes, write_tokens
from areapulse.llm.word_encoding import WordEncoder

PARTITIONS = 20
VOCABULARIES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def vocabulary(name):
    with open(tokenizer_file(name), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def piece_model():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return f.read()


def generated_texts(n):
    """Made-up strings that mix words, spacing and characters in ways that could confuse a cut at spaces."""
    draw = random.Random(2)
    parts = ["a", "The", "'s", "n't", " ", "  ", "\n", "\t", " ", "é", "é", "İ", "Σς", "漢字", "🙂", "!!", "...", "23",
             "<|endoftext|>", "<|startoftext|>", "<s>", "▁", "\0", "\r\n", "don't", "ß", " the", "'", "́", "\x85", "क़"]
    return [None, "", " "] + ["".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(draw.randint(1, 25))) for _ in range(1500)]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_word_encoder_gives_the_ids_of_whole_texts(name):
    texts = generated_texts(1500)
    encoder, tokenizer = WordEncoder(vocabulary(name), words_kept=40), Tokenizer.from_str(vocabulary(name))
    found = [ids.tolist() for i in range(0, len(texts), 90) for ids in encoder.encode(pa.array(texts[i : i + 90], pa.string()))]
    assert found == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_piece_counter_counts_the_pieces_of_whole_texts(piece_model):
    texts = generated_texts(1500)
    counter, model = PieceCounter(piece_model, words_kept=40), SentencePieceProcessor(model_proto=piece_model)
    found = np.concatenate([counter.count(pa.array(texts[i : i + 90], pa.string())) for i in range(0, len(texts), 90)])
    assert found.tolist() == [len(model.encode(t or "")) for t in texts]


def test_token_counts_of_odd_documents(odd_docs, no_docs, odd_texts, piece_model):
    model = SentencePieceProcessor(model_proto=piece_model)
    rows = count_tokens(odd_docs, piece_model).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        text = odd_texts[10 if row["doc_id"] is None else row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(model.encode(text)))
    assert count_tokens(no_docs, piece_model).count() == 0


def test_best_fit_takes_the_fullest_bin():
    bins, offsets, fills = best_fit(np.array([6, 3, 5, 4, 2, 10, 0]), 10)
    assert fills.tolist() == [10, 10, 10]
    assert bins[0] == bins[3] and bins[2] == bins[1] == bins[4]
    assert offsets.tolist()[:5] == [0, 5, 0, 6, 8]
    with pytest.raises(ValueError):
        best_fit(np.array([11]), 10)


@pytest.mark.parametrize("sizes", [[1] * 500, [51] * 60, [60, 40] * 200, list(range(101)) * 40])
def test_packing_is_gapless_and_tight(spark, sizes):
    items = spark.createDataFrame([(i, s, 7) for i, s in enumerate(sizes)], "id int, size int, offset int").repartition(PARTITIONS)
    sequences = defaultdict(list)
    for row in pack_items(items, "size", 100).collect():
        sequences[row["sequence_id"]].append((row["offset"], row["size"]))
    assert sum(map(len, sequences.values())) == len(sizes)
    for places in sequences.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert end <= 100
    fewest = len(sizes) if min(sizes) > 50 else -(-sum(sizes) // 100)
    assert len(sequences) <= fewest * 1.03 + PARTITIONS  # sizes that are uneven between partitions cost a bin each


def test_packing_does_not_depend_on_how_items_are_stored(spark):
    sizes = [55] * 4_000 + [15 + i % 33 for i in range(8_000)]
    items = spark.createDataFrame([(s,) for s in sizes], "size int").repartitionByRange(PARTITIONS, "size")
    fewest = best_fit(np.array(sizes), 100)[0].max() + 1
    assert pack_items(items, "size", 100).select("sequence_id").distinct().count() <= fewest * 1.01


def test_pieces_are_the_documents_ids(odd_docs, no_docs, odd_texts):
    tokenizer, capacity = Tokenizer.from_str(vocabulary(VOCABULARIES[0])), 64
    pieces = token_pieces(odd_docs, vocabulary(VOCABULARIES[0]), capacity, end_id=0)
    found = defaultdict(list)
    for row in pack_items(pieces, "length", capacity).collect():
        found[row["doc_id"]].append(row)
    assert set(found) == {None, *range(len(odd_texts))}
    for doc_id, rows in found.items():
        ids = np.array(tokenizer.encode(odd_texts[10 if doc_id is None else doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        rows = sorted(rows, key=lambda r: r["piece"])[:: 2 if doc_id == 9 else 1]  # document 9 is there twice
        assert sum(r["length"] for r in rows) == len(ids)
        assert all(r["length"] == capacity for r in rows[1:])
        assert [zlib.crc32(ids[r["start"] : r["start"] + r["length"]]) for r in rows] == [r["ids_crc32"] for r in rows]
    assert pack_items(token_pieces(no_docs, vocabulary(VOCABULARIES[0]), capacity, 0), "length", capacity).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**63, 5_000).astype(np.uint64))
    assert sorted(numbers_of(build_hash(keys), keys)) == list(range(len(keys)))
    assert build_hash(keys[:0]) == []


def test_repeated_ids_come_back_once_a_document(spark, scratch):
    docs = spark.createDataFrame([(1, "one"), (1, "two"), (1, "three"), (2, "four")], "doc_id long, text string")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    assert sorted(r["doc_id"] for r in store_document_tokens(spark, scratch).collect()) == [1, 1, 1, 2]


def test_token_store_round_trip(spark, odd_docs, no_docs, odd_texts, make_docs, scratch):
    tokenizer = Tokenizer.from_str(vocabulary(VOCABULARIES[1]))
    store = write_tokens(odd_docs, os.path.join(scratch, "tokens"), vocabulary(VOCABULARIES[1]), end_id=2)
    asked = make_docs([""] * (len(odd_texts) + 50), [None, *range(len(odd_texts) + 49)])
    rows = read_tokens(store, asked).collect()
    assert len(rows) == odd_docs.count()  # those asked for in vain give nothing
    start = 0
    for row in sorted(rows, key=lambda r: r["start"]):
        text = odd_texts[10 if row["doc_id"] is None else row["doc_id"]] or ""
        assert row["start"] == start
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [2]
        start += len(ids)
    empty = write_tokens(no_docs, os.path.join(scratch, "none"), vocabulary(VOCABULARIES[1]), end_id=2)
    assert read_tokens(empty, asked).count() == 0


def test_a_lookup_reads_a_small_part_of_a_large_shard():
    draw = np.random.default_rng(4)
    hashes, checks = draw.integers(0, 2**63, (2, 5_000)).astype(np.uint64)
    records = [draw.integers(0, 50_000, n).astype("<u2") for n in draw.integers(0, 900, 5_000)]
    content, reads = b"".join(shard_bytes(hashes, checks, records, 2)), []
    shard = Shard(lambda length, at: reads.append(length) or content[at : at + length])
    found = list(shard.lookup(hashes[77:78], checks[77:78]))
    assert [(at, start, ids.tolist()) for at, start, ids in found] == [(0, sum(map(len, records[:77])), records[77].tolist())]
    assert sum(reads) < 0.06 * len(content) and len(reads) == 3
    assert {at: ids.tolist() for at, _, ids in shard.lookup(hashes, checks)} == dict(enumerate(r.tolist() for r in records))
    assert len(reads) == 3 + -(-len(records) // token_store.RECORDS_PER_BATCH)  # neighbours are read together
    assert list(shard.lookup(hashes[:9], checks[1:10])) == []


def test_keys_with_the_same_hash_are_told_apart():
    hashes, checks = np.array([5, 5, 5, 9], np.uint64), np.array([1, 1, 2, 2**64 - 1], np.uint64)
    records = [np.array([i], "<u2") for i in range(4)]
    content = b"".join(shard_bytes(hashes, checks, records, 2))
    shard = Shard(lambda length, at: content[at : at + length])
    found = sorted((at, ids.tolist()) for at, _, ids in shard.lookup(hashes[1:], checks[1:]))
    assert found == [(0, [0]), (0, [1]), (1, [2]), (2, [3])]


def test_shards_follow_the_size_of_the_texts(spark, make_docs, scratch, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_BYTES", 2_000)
    docs = make_docs(["some words " * 10] * 200)
    store = write_tokens(docs, os.path.join(scratch, "tokens"), vocabulary(VOCABULARIES[1]), end_id=2)
    assert 9 <= len(store.shards) <= 12
    rows = sorted(read_tokens(store, docs.where("doc_id % 7 = 0")).collect())
    assert [(r["doc_id"], r["start"]) for r in rows] == [(i, 21 * i) for i in range(0, 200, 7)]
