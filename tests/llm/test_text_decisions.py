"""Quality rules, the classifiers, decontamination and URL rules on made-up rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from areapulse.llm.decontamination import _item_blocks, drop_contaminated, find_contained_items
from areapulse.llm.language import UNKNOWN, identify_languages, learn_languages
from areapulse.llm.quality_classifier import learn_quality, score_quality
from areapulse.llm.quality_rules import SYMBOLS, Rule, passes, text_measures
from areapulse.llm.url_filter import RuleIndex, host_and_path, judge_urls, pattern_rule, read_filter_list, site_rule

SYLLABLES = {"aa": ["ka", "ro", "mi", "tu", "ne"], "bb": ["sch", "ung", "ver", "ein", "keit"]}


def sentences(language, n, words=30, seed=0):
    draw = random.Random(f"{language}{seed}")
    make = lambda: "".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 3)))
    return [" ".join(make() for _ in range(words)) for _ in range(n)]


def measures_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    symbols = sum(c in SYMBOLS for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_count_by_hand(odd_docs, no_docs, odd_texts):
    columns = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    rows = text_measures(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        text = odd_texts[10 if row["doc_id"] is None else row["doc_id"]]
        assert tuple(row[c] for c in columns) == measures_by_hand(text)
    assert text_measures(no_docs).count() == 0


def test_rules_hold_at_their_bounds(spark):
    rules = [Rule("a", "b", 0.5, 2.0)]
    rows = spark.createDataFrame([(1, 2), (4, 2), (0, 2), (5, 2), (0, 0)], "a long, b long")
    assert [r[0] for r in rows.select(passes(rules)).collect()] == [True, True, False, False, True]
    assert rows.where(passes([])).count() == 5


def test_languages_are_told_apart(make_docs, spark):
    docs = make_docs(sentences("aa", 40) + sentences("bb", 40)).withColumn(
        "lang", F.when(F.col("doc_id") < 40, "aa").when(F.col("doc_id") < 75, "bb")
    )
    known = learn_languages(docs, F.col("doc_id") % 2 == 0, texts_per_language=10)
    assert known.languages == ["aa", "bb"]
    new = sentences("aa", 20, 8, seed=1) + sentences("bb", 20, 8, seed=1)
    rows = identify_languages(make_docs(new), known).collect()
    assert sum(r["lang_pred"] == ("aa" if r["doc_id"] < 20 else "bb") for r in rows) >= 39
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_of_odd_documents(odd_docs, no_docs, odd_texts):
    known = learn_languages(odd_docs, F.lit(True))
    rows = identify_languages(odd_docs, known).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        text = odd_texts[10 if row["doc_id"] is None else row["doc_id"]]
        assert row["lang_pred"] == ("en" if any(map(str.isalpha, text or "")) else UNKNOWN)
    nothing = learn_languages(no_docs, F.lit(True))
    assert {r["lang_pred"] for r in identify_languages(odd_docs, nothing).collect()} == {UNKNOWN}
    assert identify_languages(no_docs, known).count() == 0


def test_quality_is_learned(make_docs, spark):
    clean = sentences("aa", 120)
    noisy = [" ".join(w + "***" for w in t.split()) for t in sentences("aa", 60, seed=1)] + [
        " ".join([t.split()[0]] * 30) for t in sentences("aa", 60, seed=2)
    ]
    docs = make_docs(clean + noisy)
    labels = docs.select("doc_id", (F.col("doc_id") < 120).cast("int").alias("quality"))
    model = learn_quality(docs, labels.where("doc_id % 3 > 0"), "quality")
    rows = score_quality(docs.where("doc_id % 3 = 0"), model).collect()
    assert sum((r["score"] >= 0.7) == (r["doc_id"] < 120) for r in rows) >= 0.95 * len(rows)


def test_quality_of_odd_documents(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(3, 1), (None, 1), (61, None)], "doc_id long, quality int")
    for model in (learn_quality(odd_docs, labels, "quality"), learn_quality(odd_docs, labels.where("quality = 1"), "quality"),
                  learn_quality(no_docs, labels, "quality")):
        rows = score_quality(odd_docs, model).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
        assert score_quality(no_docs, model).count() == 0


def contained_by_hand(docs, items, least):
    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    wanted = {i: shingles(t) for i, t in items.items()}
    shares = {(d, i): len(shingles(t) & w) / len(w) for d, t in docs.items() for i, w in wanted.items() if w}
    return {pair: share for pair, share in shares.items() if share >= least}


def test_items_are_found_in_long_documents(spark, make_docs, monkeypatch):
    monkeypatch.setattr("areapulse.llm.decontamination.BLOCK_BYTES", 500)  # takes several passes
    draw = random.Random(8)
    items = dict(enumerate(t for n in (5, 9, 20, 60) for t in sentences("aa", 6, n, seed=n)))
    docs = {}
    for i in range(150):
        words = sentences("aa", 1, draw.choice([3, 40, 2_000]), seed=i + 100)[0].split()
        passage = items[draw.randrange(len(items))].split()
        passage = passage[: max(1, int(len(passage) * draw.choice([0.5, 0.8, 0.9, 1])))]
        at = draw.randrange(len(words))
        docs[i] = " ".join(words[:at] + passage + words[at:]).upper().replace(" ", ", ")
    table = make_docs(list(docs.values()))
    bench = spark.createDataFrame([*items.items(), (90, items[3]), (91, None), (92, "...")], "item_id int, text string")
    rows = find_contained_items(table, bench, 0.8).collect()
    want = contained_by_hand(docs, items | {90: items[3]}, 0.8)  # items with equal texts are each found
    assert {(r["doc_id"], r["item_id"]): pytest.approx(r["containment"]) for r in rows} == want and len(rows) == len(want) > 50
    kept = drop_contaminated(table, bench, 0.8)
    assert kept.columns == table.columns
    assert {r["doc_id"] for r in kept.collect()} == set(docs) - {d for d, _ in want}


def test_item_blocks_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr("areapulse.llm.decontamination.BLOCK_BYTES", 100_000)
    texts = sentences("aa", 100, words=2_000)
    items = spark.createDataFrame([*enumerate(texts)], "item_id int, text string")
    blocks = [block.value.texts.to_pylist() for block in _item_blocks(items, 0.8, "text")]
    assert sorted(t for block in blocks for t in block) == sorted(texts)
    assert max(sum(map(len, block)) for block in blocks) < 300_000 < sum(map(len, texts))


def test_contained_items_of_odd_documents(spark, odd_docs, no_docs, odd_texts):
    items = spark.createDataFrame([(1, odd_texts[9]), (2, "Two words!"), (3, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_contained_items(odd_docs, items).collect()}
    assert {(9, 1), (4, 2)} <= found
    assert find_contained_items(no_docs, items).count() == 0
    assert find_contained_items(odd_docs, items.limit(0)).count() == 0
    assert drop_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()


def test_url_rules(spark):
    rules = [site_rule("org/", "allow"), site_rule("x.org/a/1", "block"), pattern_rule("^casino^", "block"),
             pattern_rule("c*no-w", "allow"), pattern_rule("*", "allow")]
    want = {
        "http://x.org/a/12?q": ("x.org", "/a/12", "x.org/a/1", "block", None),
        "https://M.X.ORG/A/12": ("m.x.org", "/A/12", "org/", "allow", None),
        "https://nox.org/a/1#x": ("nox.org", "/a/1", "org/", "allow", None),
        "http://x.org": ("x.org", "", None, "allow", "*"),
        "ftp://my-casino.com/": ("my-casino.com", "/", None, "block", "^casino^"),
        "http://casino-w.com": ("casino-w.com", "", None, "block", "^casino^"),
        "http://casinos.com/org/": ("casinos.com", "/org/", None, "allow", "*"),
        "no address": ("", "", None, "allow", "*"),
        None: ("", "", None, "allow", "*"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*want, *want])], "page_id long, url string, host string")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(want)
    for row in rows:
        assert tuple(row)[1:] == [*want.values()][row["page_id"] % len(want)]
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, [], default="block").collect()} == {"block"}
    assert host_and_path("a://É.B?x") == ("É.b", "")


def test_filter_lists():
    rules = read_filter_list("""[Filter list]
        ! comment
        ||shop.example^
        @@||shop.example/help^
        |m.
        .gif|
        ads*.js
        ||x.example^$third-party
        example.com##.banner
    """)
    assert [(r.text, r.verdict) for r in rules] == [
        ("||shop.example^", "block"), ("||shop.example/help^", "allow"), ("|m.", "block"), (".gif|", "block"), ("ads*.js", "block")]
    index = RuleIndex(rules, {})
    fits = lambda where: getattr(index.best(where), "text", None)
    assert fits("shop.example/a") == fits("www.shop.example") == "||shop.example^"
    assert fits("shop.example/help/1") == "||shop.example/help^" and fits("workshop.example") is None and fits("shop.examples") is None
    assert fits("m.x/") == "|m." and fits("www.m.x/") is None
    assert fits("x/a.gif") == ".gif|" and fits("x/a.gif/b") is None and fits("x/ads/1.js") == "ads*.js"


def test_few_of_many_rules_run_and_none_is_missed():
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdef", k=draw.randint(1, 3))) for _ in range(300)]
    word = lambda: draw.choice(words)
    forms = [lambda: f"^{word()}^", lambda: f"||{word()}.{word()}^", lambda: f"/{word()}/*{word()}", lambda: f".{word()}|",
             lambda: f"^{word()}-{word()}^", lambda: f"|{word()}.{word()}/{word()}"]
    rules = [pattern_rule(draw.choice(forms)(), draw.choice(["allow", "block"])) for _ in range(4_000)]
    rules += [site_rule(f"{word()}.{word()}/{word()}", "block") for _ in range(1_000)]
    places = [f"{word()}.{word()}.{word()}/{word()}/{word()}-{word()}.{word()}" for _ in range(300)]
    counts = Counter(token for place in places for token in set(re.findall("[a-z]+", place)))
    index, tried, decided = RuleIndex(rules, counts), 0, 0
    matches = [re.compile(r.regex).match for r in rules]
    for place in places:
        fitting = [r for r, match in zip(rules, matches) if match(place)]
        want = min(fitting, key=lambda r: (not r.is_site, -len(r.text), r.text), default=None)
        found = index.best(place)
        assert (found and found.text) == (want and want.text)
        tried += len(index.candidates(place))
        decided += want is not None
    assert decided > 100 and tried < 0.15 * len(rules) * len(places)
