"""Rule-based quality decisions as one Spark projection.

Measures are column expressions over the whole text, and the rules are a table
of bounds on ratios between them.  Both compile into projections that run in
the JVM, without user functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that ends a word: the ASCII space and the control characters 9 to 13.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_capitals", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words",
)

#: Frequent function words of the languages in the corpus.
STOP_WORDS = (
    # English
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "it", "for", "was", "as", "on", "are",
    # French
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "qui", "dans", "pour", "en", "du", "au", "sur",
    # German
    "der", "die", "das", "und", "ist", "von", "den", "dem", "ein", "eine", "mit", "zu", "auf", "nicht", "sich", "im",
    # Spanish
    "el", "los", "las", "del", "por", "con", "una", "para", "se", "su", "al", "lo", "y", "no", "como", "es",
)


class Rule(NamedTuple):
    """``low <= numerator / denominator <= high`` must hold; a ratio with denominator 0 passes."""

    numerator: str
    denominator: str
    low: float
    high: float


#: Published web-text heuristics: mean word length, symbols, repeated lines, shouting and stop words.
RULES = (
    Rule("word_chars", "n_words", 2.0, 12.0),
    Rule("n_symbols", "n_words", 0.0, 0.1),
    Rule("n_dup_lines", "n_lines", 0.0, 0.5),
    Rule("n_capitals", "word_chars", 0.0, 0.4),
    Rule("n_stop_words", "n_words", 0.04, 1.0),
)


def _occurrences(text: Column, characters: str) -> Column:
    """How many of ``characters`` the text holds."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the counts that the rules use, as longs, for every document.

    Words end at ASCII white space; a null text has none.  ``word_chars`` counts
    code points in words, ``n_symbols`` characters of ``SYMBOLS``, ``n_lines``
    lines with a word, ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` the words in three-word windows that the text holds at
    least twice, the first included.

    Every select is a step that later ones refer to more than once.
    """
    whole = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("whole"))
    words = F.split(F.btrim("whole", F.lit(SPACES)), "[ \\x09-\\x0D]+")
    split = whole.select(
        key,
        "whole",
        F.filter(words, lambda w: w != "").alias("words"),
        F.filter(F.split("whole", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("lines"),
    )
    # Windows as (hash, place), sorted, so that equal windows are neighbours.
    windows = F.transform(
        F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)),
        lambda i: F.struct(F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))).alias("hash"), i.alias("at")),
    )
    counted = split.select(
        key,
        F.size("words").alias("n_words"),
        F.length(F.translate("whole", SPACES, "")).alias("word_chars"),
        _occurrences(F.col("whole"), SYMBOLS).alias("n_symbols"),
        F.length(F.regexp_replace("whole", "\\P{Lu}+", "")).alias("n_capitals"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.sort_array(windows).alias("windows"),
    )

    def hash_at(i: Column) -> Column:
        return F.get("windows", i)["hash"]

    repeated = F.filter(
        "windows", lambda x, i: x["hash"].eqNullSafe(hash_at(i - 1)) | x["hash"].eqNullSafe(hash_at(i + 1))
    )
    places = counted.withColumn("places", F.sort_array(F.transform(repeated, lambda x: x["at"]))).drop("windows")
    # A window covers its three words, less those that the next repeated window covers too.
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda done, at: F.struct(
            (done["words"] + F.least(at - done["last"], F.lit(WINDOW))).alias("words"), at.alias("last")
        ),
        lambda done: done["words"],
    )
    return places.select(
        key,
        *(F.col(c).cast("long") for c in MEASURES[:-1]),
        F.coalesce(covered, F.lit(0)).cast("long").alias(MEASURES[-1]),
    )


def passes(rules: Sequence[Rule]) -> Column:
    """One expression that is true where every rule holds."""
    within = (
        F.col(r.numerator).between(F.col(r.denominator) * F.lit(r.low), F.col(r.denominator) * F.lit(r.high))
        for r in rules
    )
    return reduce(Column.__and__, within, F.lit(True))
