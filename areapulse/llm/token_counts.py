"""Token counts of whole texts without producing their ids.

A text is a list of pre-tokens, the stretches between its spaces.  Each
distinct pre-token is encoded once and only its number of pieces is kept; a
document's count is the sum over its pre-tokens of frequency times pieces.
Counting inside the tasks that read the texts keeps (document, pre-token) pairs,
which outnumber the documents by hundreds, out of the shuffle.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from areapulse.llm.common import map_batches
from areapulse.llm.word_encoding import WORDS_KEPT, text_slices

#: Runs of spaces, spaces at an end, and the character that stands for a space in the pieces.
IRREGULAR = "  |^ | $|▁"


class PieceCounter:
    """Counts pieces with a model file's content, remembering the pre-tokens it has met."""

    def __init__(self, model: bytes, words_kept: int = WORDS_KEPT):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=model)
        self._kept = words_kept
        self._pieces: dict[str, int] = {}

    def _count_each(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(texts, num_threads=1)]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of pieces of each text; a null text has none.

        No piece holds a space after another character, so cutting at single
        spaces changes nothing.  Texts with other spacing are encoded whole.
        """
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, IRREGULAR).to_numpy(zero_copy_only=False)
        whole |= pc.equal(texts, "").to_numpy(zero_copy_only=False)
        counts = np.zeros(len(texts), np.int64)
        counts[whole] = self._count_each(texts.filter(pa.array(whole)).to_pylist())
        if not whole.all():
            pretokens = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
            distinct = pretokens.flatten().dictionary_encode()
            pieces = self._pieces_of(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
            offsets = pretokens.offsets.to_numpy()
            counts[~whole] = np.add.reduceat(pieces, offsets[:-1] - offsets[0])
        return counts

    def _pieces_of(self, pretokens: list[str]) -> np.ndarray:
        if len(self._pieces) > self._kept:
            self._pieces = {}
        new = [p for p in pretokens if p not in self._pieces]
        self._pieces.update(zip(new, self._count_each(new)))
        return np.fromiter(map(self._pieces.__getitem__, pretokens), np.int64, len(pretokens))


@functools.lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    """The worker process's counter for ``model``, kept from task to task."""
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``model`` is the content of a SentencePiece model.  Begin and end tokens
    are not counted.  A null text has no bytes and no tokens.  One row comes
    back for each row, also for repeated or null keys.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([docs.schema[key], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(shared.value)
        for batch in batches:
            n_tokens = [counter.count(part) for _, part in text_slices(batch.column(2))]
            if n_tokens:
                columns = [batch.column(0), batch.column(1), pa.array(np.concatenate(n_tokens))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return map_batches(docs.select(key, n_bytes.alias("n_bytes"), text), count, schema)
