import random

import pytest

#: Names that the operators use for their own columns.
CLASHING = ("shard", "slot", "score", "fingerprint", "component", "key", "row", "piece", "offset", "_part", "n_words", "count")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents from texts; the other columns are there to be in the way."""

    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, "en", "made up", len(t or ""), *(["x"] * len(CLASHING))) for i, t in zip(ids, texts)]
        extra = ", ".join(f"`{c}` string" for c in CLASHING)
        return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {extra}")

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: missing, empty, blank, short, repeated, with odd spacing and characters, and one very long."""
    draw = random.Random(5)
    words = ["the", "and", "of", "ginger", "Tram", "über", "été", "don't", "漢字", "🙂", "x1", "1,5", "|", "***", "<|endoftext|>"]
    spaces = [" ", " ", " ", "  ", "\n", "\t", "\n\n", ". ", ", ", "\xa0"]
    mixed = ["".join(draw.choice(words) + draw.choice(spaces) for _ in range(draw.randint(1, 80))) for _ in range(60)]
    capitals = "".join(c.upper() if c.isascii() else c for c in mixed[3])
    long = " ".join(draw.choice(words) for _ in range(60_000))
    return [None, "", " \n\t ", "one", "two words", "İ!!", "a\0b", *mixed, *mixed[:7], capitals, long]


@pytest.fixture(scope="session")
def odd_docs(make_docs, odd_texts):
    """The odd texts under their numbers, then a repeated row and one without an id."""
    return make_docs([*odd_texts, odd_texts[9], odd_texts[10]], [*range(len(odd_texts)), 9, None])


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
