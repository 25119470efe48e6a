"""URL filtering by pattern rules behind a token index.

Running every rule on every URL would cost their product.  Each rule is filed
under one literal token that a URL must contain to match, the one that is
rarest in the URLs at hand.  A URL's own tokens then fetch the few rules that
could match, and only their regular expressions run.
"""

from __future__ import annotations

import functools
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from areapulse.llm.common import map_batches

TOKEN = "[A-Za-z0-9]+"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Rule(NamedTuple):
    """``text`` as written, its regular expression on host and path, its verdict, and the tokens a match must have."""

    text: str
    regex: str
    verdict: str
    tokens: tuple[str, ...]
    is_site: bool


def site_rule(text: str, verdict: str) -> Rule:
    """A rule ``host/path`` for the host, its subdomains and all paths that start with the path.

    The last token may go on in the URL, so it only counts if something ends it.
    """
    tokens = re.findall(TOKEN + r"(?![A-Za-z0-9]|\Z)", text)
    return Rule(text, r"(?:[^/]*\.)?" + re.escape(text), verdict, tuple(tokens), True)


def pattern_rule(text: str, verdict: str) -> Rule:
    """A rule that matches anywhere: ``*`` stands for any characters, ``^`` for a separator or an end.

    ``||`` in front ties it to the start of the host or of a parent domain, ``|`` to
    the start of the host, and ``|`` at the end to the end of the path.
    """
    front, body, bar = re.fullmatch(r"(\|{0,2})(.*?)(\|?)", text, re.DOTALL).groups()
    regex, start = {"||": (r"(?:[^/]*\.)?", "^"), "|": ("", "^"), "": ("(?s:.*?)", "*")}[front]
    translated = {"*": ".*", "^": r"(?:\A|\Z|[^A-Za-z0-9])"}
    regex += "".join(translated.get(c) or re.escape(c) for c in body) + (r"\Z" if bar else "")
    tokens = re.findall(r"(?<![A-Za-z0-9*])" + TOKEN + r"(?![A-Za-z0-9*])", start + body + ("^" if bar else "*"))
    return Rule(text, regex, verdict, tuple(tokens), False)


def read_filter_list(text: str) -> list[Rule]:
    """Pattern rules from a filter list: one a line, which blocks, or allows after ``@@``.

    Comments (``!``), headers (``[``) and rules that need the page around a link, with ``$``
    options or ``##`` selectors, are left out.
    """
    lines = (line.strip() for line in text.splitlines())
    kept = [line for line in lines if line and line[0] not in "![" and not re.search(r"\$|#[@?]?#", line)]
    return [pattern_rule(line.removeprefix("@@"), "allow" if line.startswith("@@") else "block") for line in kept]


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host, A-Z lower-cased, and the path of ``url``; both empty without a ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(LOWER), re.match(r"[^?#]*", rest[len(host) :])[0]


def token_counts(urls: DataFrame, url: str, rules: Iterable[Rule]) -> dict[str, int]:
    """How many URLs hold each token that the rules use; no more rows than tokens in the rules."""
    tokens = sorted({t for rule in rules for t in rule.tokens})
    if not tokens:
        return {}
    wanted = F.broadcast(urls.sparkSession.createDataFrame([(t,) for t in tokens], "token string"))
    found = urls.select(F.explode(F.array_distinct(F.split(url, "[^A-Za-z0-9]+"))).alias("token"))
    return {r["token"]: r["count"] for r in found.join(wanted, "token").groupBy("token").count().collect()}


class RuleIndex:
    """Rules, each filed under the token that is rarest by ``counts``; one without a token is tried on every URL."""

    def __init__(self, rules: list[Rule], counts: dict[str, int]):
        self.rules = rules
        self._filed: dict[str | None, list[int]] = defaultdict(list)
        for i, rule in enumerate(rules):
            self._filed[min(rule.tokens, key=lambda t: counts.get(t, 0), default=None)].append(i)

    def candidates(self, where: str) -> set[int]:
        """The rules whose token is in a host and path."""
        return {i for token in {None, *re.findall(TOKEN, where)} for i in self._filed.get(token, ())}

    def best(self, where: str) -> Rule | None:
        """The rule that decides on a host and path."""
        fitting = [self.rules[i] for i in self.candidates(where) if _compiled(self.rules[i].regex).match(where)]
        return min(fitting, key=lambda rule: (not rule.is_site, -len(rule.text), rule.text), default=None)


@functools.lru_cache(100_000)
def _compiled(regex: str) -> re.Pattern[str]:
    """A rule's expression, compiled when a URL first needs it."""
    return re.compile(regex)


def judge_urls(
    pages: DataFrame, rules: list[Rule], default: str = "allow", key: str = "page_id", url: str = "url"
) -> DataFrame:
    """The key, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` of every page.

    The longest matching site rule decides and is named in ``rule``.  Without
    one, the longest matching pattern rule decides and is named in ``pattern``;
    equal lengths go to the first in the alphabet.  If none matches, the
    verdict is ``default``, which also holds for null URLs and those without a
    ``://``.  Rows with equal keys or URLs are each judged.
    """
    shared = pages.sparkSession.sparkContext.broadcast(RuleIndex(rules, token_counts(pages, url, rules)))
    schema = StructType(
        [pages.schema[key], *(StructField(c, StringType()) for c in ("host", "path", "rule", "verdict", "pattern"))]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value

        def verdict(address: str | None) -> tuple[str | None, ...]:
            host, path = host_and_path(address)
            rule = index.best(host + path)
            if rule is None:
                return host, path, None, default, None
            return host, path, *((rule.text, rule.verdict, None) if rule.is_site else (None, rule.verdict, rule.text))

        for batch in batches:
            judged = zip(*map(verdict, batch.column(1).to_pylist()))
            columns = [pa.array(c, pa.string()) for c in judged] or [pa.array([], pa.string())] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return map_batches(pages.select(key, url), judge, schema)
