"""Licence scans against a plain search.  All texts are made up for the tests."""

import re

import pytest

from areapulse.llm import jobs
from areapulse.llm.license_scan import evaluate, scan_licenses

GRANTS = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@pytest.mark.parametrize(("text", "read", "freedom", "labels"), [
    ("MIT", "MIT", 1.0, "mit"),
    (": Apache-2.0 */", "Apache-2.0", 1.0, "apache-2"),
    ("GPL-3.0-only OR MIT AND CC-BY-NC-4.0", "GPL-3.0-only OR MIT AND CC-BY-NC-4.0", 0.4, "gpl"),
    ("(GPL-3.0-only OR MIT) and CC-BY-NC-4.0", "(GPL-3.0-only OR MIT) and CC-BY-NC-4.0", 0.1, "cc-by-nc mit"),
    ("GPL-2.0+ WITH Classpath-exception-2.0 AND BSD-3-Clause", "GPL-2.0+ WITH Classpath-exception-2.0 AND BSD-3-Clause", 0.7, "bsd gpl"),
    ("MIT OR", "MIT", 1.0, "mit"),
    ("((MIT OR (", "((MIT", 1.0, "mit"),
    ("((AGPL-3.0) AND (MPL-2.0 OR Own-1)", "((AGPL-3.0) AND (MPL-2.0 OR Own-1)", 0.3, "agpl mpl"),
    ("MIT) Apache-2.0", "MIT", 1.0, "mit"),
    ("MIT and more words", "MIT and more", 0.5, "mit other"),
])
def test_expressions(text, read, freedom, labels):
    assert evaluate(text) == (read, (freedom, frozenset(labels.split())))


@pytest.mark.parametrize("text", ["", ")", "or MIT", "(", "((", "?", "with"])
def test_no_expression(text):
    assert evaluate(text) is None


def by_hand(text):
    """Words, and the start of every place of the grants, found word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grants = {tuple(p.split()): label for p, label in GRANTS.items()}
    places = [(i, label) for i in range(len(words)) for p, label in grants.items() if tuple(words[i : i + len(p)]) == p]
    return len(words), [i for i, _ in places], ",".join(sorted({label for _, label in places}))


NOTICED = [
    "Released under the MIT License. under the mit\nlicense under the mit license",
    "cc by nc by nc CC-BY-NC cc-by-ncé cc by nc 4.0",
    "Under the Apache License, Version 2.0 and under the GNU General Public License, version 3",
    "x\n// SPDX-License-Identifier: GPL-2.0-only OR MIT\ny SPDX-License-Identifier: LGPL-2.1",
    "SPDX-License-Identifier:",
    "under the mit",
    "été UNDER\0THE\x7fMIT-LICENSE",
]


def test_documents_match_a_search_by_hand(make_docs, odd_texts, spark, scratch):
    texts = [*NOTICED, *odd_texts, " ".join(NOTICED * 3_000)]
    make_docs(texts).write.parquet(f"{scratch}/documents.parquet")
    rows = sorted(jobs.scan_document_licenses(spark, scratch).collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        n_words, places, labels = by_hand(text)
        found = (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"])
        assert found == (n_words, len(places), min(places, default=None), max(places, default=None), labels)
        assert set(filter(None, labels.split(","))) <= set(row["labels"].split(","))
    assert [r["labels"] for r in rows[:7]] == ["mit", "cc-by-nc", "apache-2,gpl", "lgpl,mit", "", "", "mit"]
    assert [r["score"] for r in rows[:7]] == [1.0, 0.1, 0.4, 0.7, 1.0, 1.0, 1.0]


def test_scans_of_odd_tables(odd_docs, no_docs):
    assert scan_licenses(odd_docs, GRANTS).count() == odd_docs.count()
    assert scan_licenses(no_docs, GRANTS).count() == 0
