"""Licence notices in texts: known phrases, identifier tags and the expressions behind them.

One Aho-Corasick automaton finds all phrases and tags in a single scan of a
text's words.  What follows a tag is a licence expression such as
``(MIT OR GPL-3.0-only) AND CC-BY-4.0``; a shunting-yard parser brings its
operators into the order in which they apply, and evaluates them to the labels
that bind whoever picks the freest choice.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from areapulse.llm.common import map_batches
from areapulse.llm.word_encoding import text_slices

#: How freely a text under each licence may be used, from 0 (not at all) to 1 (with attribution at most).
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "apache-2": 1.0, "bsd": 1.0, "isc": 1.0, "zlib": 1.0, "public-domain": 1.0, "cc0": 1.0,
    "unlicense": 1.0, "cc-by": 1.0, "mpl": 0.7, "epl": 0.7, "lgpl": 0.7, "cc-by-sa": 0.6, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.1, "all-rights-reserved": 0.0, "other": 0.5,
}
#: An exception to a licence's terms (``GPL-2.0 WITH Classpath-exception-2.0``) makes it at least this free.
WITH_EXCEPTION = 0.7
#: Phrases of lower-cased words, and the label that each stands for.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: Words of the tags in front of an expression.
TAGS = ("spdx license identifier", "spdx license expression")

#: Every byte that isn't part of a word becomes a space, and A-Z lower case; bytes of other characters stay.
WORDS = bytes(
    b if b > 127 else ord(chr(b).lower()) if chr(b) in string.ascii_letters + string.digits else 32 for b in range(256)
)
WORD = rb"[0-9A-Za-z\x80-\xff]+"
TOKEN = re.compile(r"[ \t:]*([()]|[A-Za-z0-9.+-]+)")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}


class Terms(NamedTuple):
    """What an expression comes to."""

    freedom: float
    labels: frozenset[str]


def licence_label(identifier: str) -> str:
    """The label of an identifier: the longest known one that it starts with, so ``GPL-3.0-only`` is ``gpl``."""
    name = identifier.lower()
    return max((known for known in FREEDOM if name.startswith(known)), key=len, default="other")


def _combine(operator: str, a: Terms, b: Terms) -> Terms:
    if operator == "with":
        return Terms(max(a.freedom, WITH_EXCEPTION), a.labels)
    if operator == "and":
        return Terms(min(a.freedom, b.freedom), a.labels | b.labels)
    return a if a.freedom >= b.freedom else b


def evaluate(text: str) -> tuple[str, Terms] | None:
    """The licence expression that ``text`` starts with, and its terms; None if it starts with none.

    ``with`` binds tighter than ``and``, and that tighter than ``or``, in any
    case.  The expression ends with its line, or where something follows that
    can't continue it; an operator without a right side is left out, and open
    brackets are closed there.
    """
    values: list[Terms] = []
    operators: list[str] = []
    at = end = 0
    wants_operand = True

    def apply() -> None:
        b, a = values.pop(), values.pop()
        values.append(_combine(operators.pop(), a, b))

    while found := TOKEN.match(text, at):
        token = found[1].lower()
        if wants_operand:
            if token == "(":
                operators.append(token)
            elif token in PRECEDENCE or token == ")":
                break
            else:
                label = licence_label(token)
                values.append(Terms(FREEDOM[label], frozenset([label])))
                wants_operand = False
        elif token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif token in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                apply()
            operators.append(token)
            wants_operand = True
        else:
            break
        at = found.end()
        end = end if wants_operand else at
    if wants_operand and values:  # nothing came after the last operator and its brackets
        while operators.pop() == "(":
            pass
    if not values:
        return None
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return text[:end].strip(" \t:"), values[0]


class LicenseScanner:
    """Finds ``phrases`` (of lower-cased words, each with its label) and tagged expressions."""

    def __init__(self, phrases: Mapping[str, str]):
        self._phrases = [*phrases]
        self._automaton = ahocorasick.Automaton()
        for i, phrase in enumerate([*phrases, *TAGS]):
            spaced = f" {phrase} ".encode().decode("latin-1")
            self._automaton.add_word(spaced, (i, len(spaced)))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, dict[str, list[int]], list[tuple[str, Terms]]]:
        """The number of words, the first word of every place of each phrase, and the expressions with their terms."""
        words = text.translate(WORDS).split()
        # one character a byte, so that the automaton also takes bytes that are no text
        plain = (b" " + b" ".join(words) + b" ").decode("latin-1")
        places: dict[str, list[int]] = {}
        expressions = []
        if hits := [(end + 1 - length, i) for end, (i, length) in self._automaton.iter(plain)]:
            spaces = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 32)
            starts = np.searchsorted(spaces, [start for start, _ in hits]).tolist()
            tagged = []
            for (_, i), start in zip(hits, starts):
                if i < len(self._phrases):
                    places.setdefault(self._phrases[i], []).append(start)
                else:
                    tagged.append(start + TAGS[0].count(" "))
            if tagged:
                expressions = self._expressions(text, set(tagged))
        return len(words), places, expressions

    def _expressions(self, text: bytes, tag_ends: set[int]) -> list[tuple[str, Terms]]:
        found = []
        for i, word in enumerate(re.finditer(WORD, text)):
            if i in tag_ends:
                line = text[word.end() : word.end() + 1_000].split(b"\n", 1)[0]
                found.append(evaluate(line.decode("utf-8", "replace")))
        return [f for f in found if f]


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """What every document says about its licence.

    Returns the key; ``n_words``; ``notices``, a list of (phrase, label, places,
    first_word, last_word) with the number of places of a phrase and its
    smallest and largest start, words counted from 0; ``expressions``, the
    distinct ones behind identifier tags with their labels and freedom; and
    ``freedom``, how freely the text may be used by the strictest of all, 1
    without any.  Words are runs of ASCII letters, digits and all characters
    beyond ASCII.  A null text is empty; one row comes back for each row.
    """
    fields = StructType.fromDDL(
        "n_words long, notices array<struct<phrase string, label string, places long, first_word long, last_word long>>, "
        "expressions array<struct<expression string, labels array<string>, freedom double>>, freedom double"
    )
    schema = StructType([docs.schema[key], *fields])
    labels = dict(phrases)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(fields)
        scanner = LicenseScanner(labels)
        for batch in batches:
            rows = []
            for _, part in text_slices(batch.column(1)):
                for content in part.to_pylist():
                    n_words, places, expressions = scanner.scan(content or b"")
                    notices = [
                        {"phrase": p, "label": labels[p], "places": len(at), "first_word": min(at), "last_word": max(at)}
                        for p, at in sorted(places.items())
                    ]
                    terms = [
                        {"expression": e, "labels": sorted(t.labels), "freedom": t.freedom}
                        for e, t in sorted(set(expressions), key=lambda found: found[0])
                    ]
                    freedom = min([1.0, *(FREEDOM[n["label"]] for n in notices), *(t["freedom"] for t in terms)])
                    rows.append((n_words, notices, terms, freedom))
            columns = [pa.array(c, t.type) for c, t in zip(zip(*rows), types)] or [pa.array([], t.type) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return map_batches(docs.select(key, F.col(text).cast("binary").alias("text")), scan, schema)
