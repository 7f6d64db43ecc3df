"""URL rules, quality rules and source mixing against plain Python versions on small rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from wagelake.llm import mixing, quality_rules, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_quality_measures_match_plain_python(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a", "a b c d e", "a b c d e a b c d e", "x " * 40, "é b\x0bc\x1cd\n\nq\rq",
             "𝒳 yz\n𝒳 yz\n \n \n", "#*$% &|<> <a>", "A" * 50_000, "lorem ipsum " * 5_000]
    texts += ["".join(rng.choice("ab \n\t#") for _ in range(rng.randint(1, 200))) for _ in range(200)]
    # Columns named like results or steps must not disturb the measures.
    rows = [(i, t, "old", i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, measures string, words long")
    got = {r.doc_id: r for r in quality_rules.judge(df).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        m = got[i].measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == _plain_measures(t), t
        assert got[i].words == i
    assert not any(got[i].kept for i in range(8))


def test_quality_rules_keep_prose_and_reject_noise(spark):
    prose = "The river runs to the sea and the boats of the town lie in its mouth, waiting for the morning wind."
    noise = ["GO TO THE SHOP!! " * 3 + "NOW BUY ONE AND GET IT ALL IN THE NEW STORE TODAY OR NEVER AGAIN FRIENDS",
             "a*** b### c$$$ d%%% e&&& f*** g### h$$$ i%%% j&&& k***", "of the " * 30]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([prose, *noise])], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality_rules.judge(df).collect()} == {0: True, 1: False, 2: False, 3: False}
    assert quality_rules.judge(df.limit(0)).count() == 0


SITES = [url_rules.site_rule("net/", "block"), url_rules.site_rule("example.net/en/", "allow"),
         url_rules.site_rule("example.com/de/", "block"), url_rules.site_rule("org/fr/", "allow")]


def test_url_rules(spark):
    want = {
        None: ("", "", None, "allow"),
        "no scheme/x": ("", "", None, "allow"),
        "http://EXAMPLE.net/en/1?x=/de/": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/EN/1": ("a.example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://x.net?y=/": ("x.net", "", None, "allow"),
        "https://a.b.example.com/de/7.html#top": ("a.b.example.com", "/de/7.html", "example.com/de/", "block"),
        "https://cheap-pills.org/fr/": ("cheap-pills.org", "/fr/", "org/fr/", "allow"),
        "https://cheap-pills.org/en/": ("cheap-pills.org", "/en/", "pills", "block"),
        "https://pillsbury.org/en/": ("pillsbury.org", "/en/", None, "allow"),
        "http://http://x.org/": ("http:", "//x.org/", None, "allow"),
        "://": ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(want)], "page_id long, url string, host string")
    got = url_rules.judge_urls(df, [*SITES, *url_rules.DEFAULT_PATTERNS])
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == want
    assert url_rules.judge_urls(df.limit(0), SITES).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(df, []).collect()} == {"allow"}


def test_spam_is_found_in_any_form_and_case(spark):
    # Made-up addresses.
    blocked = ["http://free-bets.a.com/en/1", "http://m.ads-track.a.com/", "http://a.com/Casino/1", "http://a.com/best-CASINOS",
               "http://escorts.a.com", "http://x.adult-x.a.com/1", "http://a.com/x/ADS/1", "http://a.com/tracking", "http://a-bet.com"]
    allowed = ["http://a.com/adult-education/", "http://a.com/order-tracking/1", "http://alphabets.com/Beta", "http://loads.com/adsorb",
               "http://a.com/Better", "http://a.com/uploads/1"]
    df = spark.createDataFrame([(u,) for u in blocked + allowed], "url string")
    got = {r.url: r.verdict for r in url_rules.judge_urls(df, url_rules.DEFAULT_PATTERNS).collect()}
    assert got == dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")


def test_rule_is_filed_under_its_rarest_word(spark):
    urls = ["http://example.com/de/", "http://a.example.com/en/", "http://example.com/fr/", "http://q.com/de/"]
    df = url_rules.with_host_and_path(spark.createDataFrame([(u,) for u in urls], "url string"))
    assert list(url_rules.index_by_rarest(df, [SITES[2]])) == ["de"]


def test_mix_keeps_every_document_and_the_repetition_limit(spark):
    # Four made-up sources, one far larger than the rest, and documents without a source.
    rows = [(i, "w " * (1 + i % 9), "big" if i % 10 else ["a", "b", None][i // 10 % 3], "x") for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, weight string").selectExpr(
        "*", "doc_id AS mixed", "doc_id AS block", "doc_id AS `row`", "doc_id AS `a.b`")
    mixed = mixing.mix_sources(df, max_repeats=2.5).cache()
    assert mixed.where("mixed != doc_id OR block != doc_id OR `row` != doc_id OR `a.b` != doc_id").count() == 0
    copies = Counter(r.doc_id for r in mixed.select("doc_id").collect())
    assert set(copies) == set(range(6000)) and max(copies.values()) <= 3
    tokens, out = Counter(), Counter()
    for i, t, s, _ in rows:
        tokens[s] += len(t.split()) + 1
    for r in mixed.select("source", "n_tokens").collect():
        out[r.source] += r.n_tokens
    assert out["big"] == tokens["big"]
    least = min(("a", "b", None), key=tokens.get)
    assert math.isclose(out[least] / tokens[least], 2.5, rel_tol=0.03)
    weights = {r.source: r.weight for r in mixed.select("source", "weight").distinct().collect()}
    assert math.isclose(sum(weights.values()), 1)
    for s, w in weights.items():
        assert math.isclose(out[s] / sum(out.values()), w, rel_tol=0.03)
    assert mixed.select("epoch", "place").distinct().count() > 1000


def test_mix_meets_entropy_and_budget(spark):
    rows = [(i, "w", "big" if i % 8 else "small") for i in range(8000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df, target_entropy=0.6, budget=4000)
    w = [r.weight for r in mixed.select("source", "weight").distinct().collect()]
    assert math.isclose(-sum(x * math.log(x) for x in w), 0.6, rel_tol=1e-4)
    assert math.isclose(mixed.agg({"n_tokens": "sum"}).first()[0], 4000, rel_tol=0.02)


@pytest.mark.parametrize("rows", [[], [(None, None, None)], [(1, "a", "s"), (1, "a", "s")]])
def test_mix_of_few_rows(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixing.mix_sources(df).count() == len(rows)
