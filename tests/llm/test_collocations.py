"""Phrase mining against counting every phrase in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wagelake.llm import collocations, queries
from wagelake.llm.phrase_trie import build_trie
from wagelake.llm.word_hashes import mix


def _plain(rows, least, longest=5, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in found.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def _rows():
    rng = random.Random(3)
    words = ["the", "The", "é", "É", "x y", "und", "A-b", *"abcdefg"]
    fixed = ["new york city hall", "a b c d e f", "é É the", "d, e. f"]
    rows = [(None, "en"), ("", None), (" ., ", "en"), ("a b " * 2000, "de"), ("a\tb\x0bc\x0cd  e", "")]
    for _ in range(300):
        parts = [rng.choice(fixed) if rng.random() < .3 else rng.choice(words) for _ in range(rng.randint(0, 30))]
        rows.append((rng.choice([" ", "  ", "\t"]).join(parts), rng.choice(["en", "en", "en", "de", None])))
    return rows + rows[10:40]


@pytest.mark.parametrize("trie_phrases", [1 << 20, 7])
def test_phrases_equal_plain_counts(spark, monkeypatch, trie_phrases):
    monkeypatch.setattr(collocations, "BLOCK", 500)
    rows = _rows()
    docs = spark.createDataFrame([(t, x, 1) for t, x in rows], "text string, lang string, n int").repartition(3)
    for least, top in ((12, 2000), (30, 4)):
        got = collocations.mine_collocations(docs, least=least, top=top, trie_phrases=trie_phrases)
        assert sorted(tuple(r) for r in got.collect()) == _plain(rows, least, top=top)


def test_query_columns_and_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.phrase_collocations(spark, str(tmp_path))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and got.count() == 0


def test_products_beyond_64_bits(spark):
    phrases = spark.createDataFrame([("en", "a b", 2, 3 * 10**12), ("en", "a", 1, 4 * 10**12), ("en", "b", 1, 5 * 10**12)],
                                    "lang string, phrase string, size int, n long")
    totals = spark.createDataFrame([("en", 7 * 10**14)], "lang string, n long")
    assert collocations._weakest_cut(phrases, totals).first()["score"] == 1000 * 3 * 7 * 10**26 // (20 * 10**24)


@pytest.mark.parametrize("length, size", [(1, 1), (1, 900), (2, 40), (3, 60), (2, 900)])
def test_trie_finds_every_phrase(length, size):
    rng = np.random.default_rng(size)
    words = mix(np.arange(1, 30 + size, dtype=np.uint64))
    phrases = np.unique(words[np.minimum(rng.zipf(1.3, (size, length)), len(words)) - 1], axis=0)
    text, joined = words[np.minimum(rng.zipf(1.3, 5000), len(words)) - 1], rng.random(5000) > .1
    trie = build_trie(phrases)
    known, plain = {tuple(p): i for i, p in enumerate(phrases.tolist())}, text.tolist()
    want = [known.get(tuple(plain[i:i + length]), -1) if joined[i + 1:i + length].all() else -1 for i in range(len(plain))]
    assert trie.advance(trie.index.find(text), joined).tolist() == want
