"""Language identification with hyperdimensional n-gram profiles.

Every letter has a random vector of signs.  An n-gram's vector is the product
of its letters' vectors, each rotated by its place in the n-gram, so that the
order of the letters counts.  A text's profile is the sum over its n-grams, and
a language's prototype the sum over the profiles of its training texts.  Texts
get the language whose prototype has the largest cosine with their profile.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from areapulse.llm.common import map_batches, texts_of, with_text
from areapulse.llm.word_encoding import text_slices

DIMENSIONS = 1024
NGRAM = 3
SEED = 7
UNKNOWN = "und"
#: Training texts per language at most; profiles change little beyond a few hundred.
TEXTS_PER_LANGUAGE = 500
#: How sharply cosines turn into scores.
SHARPNESS = 20.0
#: Text whose n-grams are counted at once, and n-grams whose vectors are held at once.
SLICE_BYTES = 500_000
NGRAMS_AT_ONCE = 2_048
#: As much of a long text as is taken at once, up to a break if there is one.
PART = re.compile(rf".{{1,{SLICE_BYTES}}}(?=[\W\d_]|\Z)|.{{1,{SLICE_BYTES}}}", re.DOTALL)


class Prototypes(NamedTuple):
    languages: list[str]
    vectors: np.ndarray  # one row of length 1 per language


@functools.cache
def letter_vector(code: int) -> np.ndarray:
    """The random signs of a character; code 0, the break between words, leaves n-grams as they are."""
    if not code:
        return np.ones(DIMENSIONS, np.float32)
    return np.random.default_rng([SEED, code]).choice(np.array([-1, 1], np.float32), DIMENSIONS)


def profiles(texts: list[str | None]) -> np.ndarray:
    """The sum of each text's n-gram vectors, one row per text; all zero for a text without a letter.

    Texts are lower-cased, and every run of characters other than letters is one
    break.  A very long text is summed up in parts that end at breaks, without the
    n-grams across them.
    """
    if max((len(t) for t in texts if t), default=0) <= SLICE_BYTES:
        return _profiles(texts)
    parts = (PART.findall(t) if t and len(t) > SLICE_BYTES else [t] for t in texts)
    return np.concatenate([sum(_profiles([part]) for part in own) for own in parts])


def _profiles(texts: list[str | None]) -> np.ndarray:
    lowered = [f" {(t or '').lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    distinct, codes = np.unique(codes, return_inverse=True)
    alphabet = np.where([chr(c).isalpha() for c in distinct], distinct, 0)
    letter, size = np.where(alphabet > 0, np.arange(1, len(distinct) + 1), 0)[codes], len(distinct) + 1
    # a break stays if it opens a text or follows a letter
    stays = (letter > 0) | (np.roll(letter, 1) > 0) | (owner != np.roll(owner, 1))
    stays[:1] = True
    letter, owner = letter[stays], owner[stays]

    grams = np.zeros(max(0, len(letter) - NGRAM + 1), np.int64)
    for place in range(NGRAM):
        grams = grams * size + letter[place : place + len(grams)]
    inside = owner[: len(grams)] == owner[NGRAM - 1 :]
    pairs, counts = np.unique(grams[inside] * len(texts) + owner[: len(grams)][inside], return_counts=True)
    grams, column = np.unique(pairs // max(1, len(texts)), return_inverse=True)
    row = pairs % max(1, len(texts))

    vectors = np.stack([letter_vector(0), *(letter_vector(int(c)) for c in alphabet)])
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for first in range(0, len(grams), NGRAMS_AT_ONCE):
        part = grams[first : first + NGRAMS_AT_ONCE]
        bound = np.ones((len(part), DIMENSIONS), np.float32)
        for place in range(NGRAM):
            rotated = np.roll(vectors, place, axis=1)
            bound *= rotated[part // size ** (NGRAM - 1 - place) % size]
        a, b = np.searchsorted(column, [first, first + len(part)])
        frequency = np.zeros((len(texts), len(part)), np.float32)
        frequency[row[a:b], column[a:b] - first] = counts[a:b]
        out += frequency @ bound
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_languages(
    docs: DataFrame, use: Column, key: str = "doc_id", text: str = "text", lang: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> Prototypes:
    """Prototypes of the languages in column ``lang``, from rows where ``use`` holds and text and language are not null.

    Each language is learned from at most ``texts_per_language`` texts, those
    whose keys have the lowest hashes.  Texts weigh the same whatever their length.
    """
    rows = docs.where(use & F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")
    )
    counts = rows.groupBy("lang").count().collect()
    if not counts:
        return Prototypes([], np.empty((0, DIMENSIONS), np.float32))
    # A hash threshold leaves about as many rows of each language as are wanted, so ranking them is cheap.
    draw = F.shiftrightunsigned(F.xxhash64("key"), 11) / F.lit(float(1 << 53))
    share = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], texts_per_language / r["count"])))
    drawn = rows.select("key", "lang", draw.alias("draw")).where(F.col("draw") <= share[F.col("lang")])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "key"))
    chosen = drawn.withColumn("rank", rank).where(F.col("rank") <= texts_per_language)
    # the keys chosen are bounded by texts_per_language for each language, so they fit a broadcast
    texts = rows.join(F.broadcast(chosen.select("key").distinct()), "key").select("lang", "text").repartition("lang")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
        for batch in batches:
            for first, part in text_slices(batch.column(1), SLICE_BYTES):
                found = zip(batch.column(0).slice(first, len(part)).to_pylist(), _unit(profiles(part.to_pylist())))
                for language, profile in found:
                    sums[language] += profile
        vectors = pa.array([v.tobytes() for v in sums.values()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), vectors], names=["lang", "vector"])

    found = sorted(map_batches(texts, add, "lang string, vector binary").collect())
    vectors = np.array([np.frombuffer(r["vector"]) for r in found]).reshape(-1, DIMENSIONS)
    return Prototypes([r["lang"] for r in found], _unit(vectors).astype(np.float32))


def identify_languages(
    docs: DataFrame, prototypes: Prototypes, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The key, ``lang_pred``, ``score`` and ``similarity`` of every document.

    ``similarity`` is the cosine with the nearest prototype, and ``score`` its
    share of the exponentials of all cosines.  A null text, one without a letter
    and every text if no language was learned get ``und`` with score and
    similarity 0.  Equal cosines go to the first language in the alphabet.
    The text may be a field of the key.
    """
    shared = docs.sparkSession.sparkContext.broadcast(prototypes)
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("similarity", DoubleType())]
    schema = StructType([docs.schema[key], *fields])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, vectors = shared.value
        for batch in batches:
            for first, part in text_slices(texts_of(batch, text), SLICE_BYTES):
                own = profiles(part.to_pylist())
                known = own.any(axis=1) & bool(languages)
                cosines = _unit(own) @ vectors.T if languages else np.zeros((len(own), 1))
                best = cosines.argmax(axis=1)
                top = cosines.max(axis=1)
                scores = 1 / np.exp(SHARPNESS * (cosines - top[:, None])).sum(axis=1)
                names = [languages[i] if k else UNKNOWN for i, k in zip(best, known)]
                columns = [pa.array(names), *(pa.array(np.where(known, x, 0.0).astype(float)) for x in (scores, top))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), *columns], names=schema.names)

    return map_batches(with_text(docs, key, text), identify, schema)
