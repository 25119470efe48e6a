"""Each corpus job, with the settings it runs with, against plain Python over a table with odd rows."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from areapulse.llm import jobs
from areapulse.llm.common import tokenizer_file
from areapulse.llm.language import DIMENSIONS, NGRAM, letter_vector, profiles
from areapulse.llm.quality_classifier import BUCKET_BITS, buckets
from areapulse.llm.url_filter import host_and_path

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text for r in jobs.documents(spark, odd_dir).select("doc_id", "text").collect()}


def by_id(rows):
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def is_held_out(key):
    return zlib.crc32(str(key).encode()) % 4 == 2


def test_shards(spark, odd_dir, texts):
    def winner(doc_id, shards):
        def score(shard):
            # the hash of the id seeds that of the shard number
            seed = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
            uniform = ((xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 11) + 0.5) / 2**53
            return -1 / math.log(uniform), shard
        return max(map(score, range(shards)))[1]

    rows = by_id(jobs.shard_documents(spark, odd_dir).collect())
    slots = {}
    for doc_id, text in texts.items():
        row, content = rows[doc_id], (text or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (len(content) + 16, zlib.crc32(content), "key")
        assert (row["shard"], row["grown_shard"]) == (winner(doc_id, 40), winner(doc_id, 41))
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packing(spark, odd_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for row in jobs.pack_documents(spark, odd_dir).collect():
        pieces.setdefault(row["doc_id"], []).append(row)
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    total = 0
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own, at = sorted(pieces[doc_id], key=lambda r: r["piece"]), 0
        for i, row in enumerate(own):
            assert (row["piece"], row["start"], row["ids_crc32"]) == (i, at, zlib.crc32(ids[at : at + row["length"]]))
            at += row["length"]
        assert at == len(ids) and all(r["length"] == 2048 for r in own[1:]) and (len(own) == 1 or len(ids) > 2048)
        total += at
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= -(-total // 2048) * 1.01 + 1


def test_near_duplicates(spark, odd_dir, texts):
    def print_of(text):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], "<u8")
        votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
        return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0]) if words else 0

    prints = {doc_id: print_of(t) for doc_id, t in texts.items()}
    ids, values = np.array(sorted(prints)), np.array([prints[i] for i in sorted(prints)], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    component = np.arange(len(ids))
    while True:  # everyone takes the smallest number around
        smaller = np.where(near, component, len(ids)).min(axis=1)
        if (smaller == component).all():
            break
        component = smaller
    want = {i: (f"{prints[i]:016x}", ids[c]) for i, c in zip(ids.tolist(), component)}
    found = by_id(jobs.group_near_duplicates(spark, odd_dir).collect())
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == want


def test_urls(spark, odd_dir):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    urls = {r.page_id: r.url for r in jobs.read_corpus_table(spark, odd_dir, "pages").select("page_id", "url").collect()}
    rows = jobs.judge_page_urls(spark, odd_dir).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path = host_and_path(urls[row["page_id"]])
        parts = [rule.partition("/") for rule in rules]
        fitting = ["".join(p) for p in parts if (host == p[0] or host.endswith("." + p[0])) and path.startswith("/" + p[2])]
        best = max(fitting, key=len, default=None)
        assert (row["host"], row["path"], row["rule"]) == (host, path, best)
        assert row["verdict"] == rules[best] if best else (row["verdict"] == "block") == (row["pattern"] is not None)


def test_profiles_are_sums_of_bound_letters():
    text = "Où est l'été? été 42 ab"
    letters = " " + re.sub(r"[\W\d_]+", " ", text.lower()) + " "
    letters = re.sub(" +", " ", letters)
    vector = lambda c: letter_vector(0 if c == " " else ord(c))
    want = sum(
        np.prod([np.roll(vector(letters[i + k]), k) for k in range(NGRAM)], axis=0) for i in range(len(letters) - NGRAM + 1)
    )
    assert want.shape == (DIMENSIONS,) and (profiles(["x", text, None])[1] == want).all()


def test_long_texts_are_profiled_in_parts():
    words = "der kleine Fluss, the river " * 60_000
    short, long, joined = (v / np.linalg.norm(v) for v in profiles([words[:2_800], words, words.replace(" ", "").replace(",", "")]))
    assert short @ long > 0.9999 and 0 < joined @ long < 0.999


def test_languages(spark, odd_dir, texts):
    known = {r.doc_id: r.lang for r in jobs.documents(spark, odd_dir).collect()}
    rows = by_id(jobs.identify_document_languages(spark, odd_dir).collect())
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        assert row["held_out"] == is_held_out(doc_id) and 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (not any(map(str.isalpha, texts[doc_id] or "")))
    judged = [r["lang_pred"] == known[i] for i, r in rows.items() if r["held_out"] and known[i] and r["lang_pred"] != "und"]
    assert len(judged) > 100 and sum(judged) >= 0.98 * len(judged)


def test_stored_tokens(spark, odd_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    rows, start = by_id(jobs.store_document_tokens(spark, odd_dir).collect()), 0
    for doc_id in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(rows[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_token_counts(spark, odd_dir, texts):
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    rows = by_id(jobs.count_document_tokens(spark, odd_dir).collect())
    for doc_id, text in texts.items():
        n = len(model.encode(text or "", num_threads=1))
        assert tuple(rows[doc_id]) == (doc_id, len((text or "").encode()), n, n > 4096)


def test_quality_rules(spark, odd_dir, texts):
    rows = by_id(jobs.judge_document_quality(spark, odd_dir).collect())
    for doc_id, text in texts.items():
        words, row = re.findall(WORD, text or ""), rows[doc_id]
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        triples = list(zip(words, words[1:], words[2:]))
        often = {t for t, n in Counter(triples).items() if n > 1}
        repeated = len({i + k for i, t in enumerate(triples) if t in often for k in range(3)})
        want = len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), repeated
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert row["base_failed"] == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (row["kept"] and row["base_failed"])
    assert 0.5 * len(rows) < sum(r["kept"] for r in rows.values())


def test_ngram_buckets():
    text = "aé b" * 3 + "zz"
    raw = text.encode()
    want = {int.from_bytes(raw[i : i + 4], "little") * 2654435761 % 2**32 >> (32 - BUCKET_BITS) for i in range(len(raw) - 3)}
    assert set(buckets(raw).tolist()) == want and len(buckets(raw)) == len(want)
    assert len(buckets(b"abc")) == len(buckets(None)) == 0


def test_quality_scores(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in jobs.quality_labels(spark, folder).collect() if r.quality is not None}
    rows = by_id(jobs.score_document_quality(spark, folder).collect())
    assert all(r["held_out"] == is_held_out(i) and r["predicted"] == (r["score"] >= 0.7) and 0 <= r["score"] <= 1 for i, r in rows.items())
    good, bad = ([r["score"] for i, r in rows.items() if r["held_out"] and labels.get(i) == q] for q in (1, 0))
    ahead = np.mean(np.array(good)[:, None] > np.array(bad))
    assert len(bad) > 50 and ahead > 0.98
