"""Token ids of whole texts, running the tokenizer once per distinct word.

A vocabulary whose pre-tokenizer never joins text across a space gives the
same ids for a text as for its words one by one, and likewise for the
punctuation after a word.  Natural text repeats its
words, so most of them are looked up instead of encoded.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered per worker process; the oldest memory is dropped beyond it, which changes no result.
WORDS_KEPT = 300_000
#: Text handled at once, which bounds a worker's memory.
SLICE_BYTES = 4_000_000
#: White space before a space, or the character that marks the cuts below.
IRREGULAR = r"[\s\pZ\x0b\x1c-\x1f\x85] |\x00"
#: A letter or digit and the ASCII punctuation after it, which no pre-tokenizer joins; contractions aside.
#: Only letters that stay single letters under every normalization.
PUNCTUATED = r"([A-Za-z0-9À-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~])"
WORDS_PER_CALL = 2_000


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of ``texts`` of about ``most`` bytes, with the index of their first row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each run, one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class WordEncoder:
    """Encodes texts with a vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, vocabulary: str, words_kept: int = WORDS_KEPT):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = "|".join([IRREGULAR, *special])
        #: The smallest unsigned integers that hold every id.
        self.id_type = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._kept = words_kept
        self._forget()

    def _forget(self) -> None:
        self._row: dict[str, int] = {}
        self._ids = np.empty(0, "<u4")
        self._starts = np.zeros(1, np.int64)  # where each word's ids start, and where the last ones end

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, as little-endian unsigned 32-bit integers; a null text is empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self._whole)
        out: list[np.ndarray] = [self._ids[:0]] * len(texts)
        marked = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        for at, encoded in zip(marked, self._encode_each(texts.take(pa.array(marked)).to_pylist()), strict=True):
            out[at] = encoded
        regular = np.flatnonzero(~whole.to_numpy(zero_copy_only=False))
        if len(regular):
            ids, ends = self._encode_words(texts.take(pa.array(regular)))
            for at, a, b in zip(regular, ends, ends[1:]):
                out[at] = ids[a:b]
        return out

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        marked = pc.replace_substring_regex(pc.replace_substring(texts, " ", "\0 "), PUNCTUATED, "\\1\0\\2")
        words = pc.split_pattern(marked, "\0")
        distinct = words.flatten().dictionary_encode()
        rows = self._rows(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
        starts = self._starts[rows]
        lengths = self._starts[rows + 1] - starts
        offsets = words.offsets.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths)])[offsets - offsets[0]]
        return self._ids[ragged(starts, lengths)], ends

    def _rows(self, words: list[str]) -> np.ndarray:
        if len(self._row) > self._kept:
            self._forget()
        if new := [w for w in words if w not in self._row]:
            inner = [w for w in new if w.startswith(" ")]
            first = [w for w in new if not w.startswith(" ")]
            parts = [(np.concatenate([*each, self._ids[:0]]), np.array([len(x) for x in each], np.int64))
                     for each in [self._encode_each(first)]]
            parts += [self._encode_joined(inner[i : i + WORDS_PER_CALL]) for i in range(0, len(inner), WORDS_PER_CALL)]
            self._row.update(zip(first + inner, range(len(self._row), len(self._row) + len(new))))
            lengths = np.concatenate([n for _, n in parts])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])
            self._ids = np.concatenate([self._ids, *(ids for ids, _ in parts)])
        return np.fromiter(map(self._row.__getitem__, words), np.int64, len(words))

    def _encode_each(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in encoded]

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words that start with a space as one text, and tell them apart by where their tokens start."""
        encoded = self._tokenizer.encode("".join(words), add_special_tokens=False)
        word_starts = np.cumsum([0, *map(len, words[:-1])])
        token_starts = np.array([start for start, _ in encoded.offsets], np.int64)
        word_of_token = np.searchsorted(word_starts, token_starts, "right") - 1
        return np.array(encoded.ids, "<u4"), np.bincount(word_of_token, minlength=len(words))


@functools.lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The worker process's encoder for ``vocabulary``, kept from task to task."""
    return WordEncoder(vocabulary)
