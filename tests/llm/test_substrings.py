"""Passage removal against a plain search over all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from wagelake.llm import substrings
from wagelake.llm.word_hashes import grams, hash_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@given(st.lists(st.text(alphabet="aAbé \t\n\x0b\x1c𝒳Z", max_size=40), max_size=6))
def test_word_hashes_tell_words_apart(texts):
    by_hash = {}
    for t in texts:
        hashes, starts, ends = hash_words(t.encode())
        words = [t.encode()[a:b].decode() for a, b in zip(starts, ends)]
        assert words == WORD.findall(t)
        for h, w in zip(hashes.tolist(), words):
            assert by_hash.setdefault(h, w) == w
        assert (hash_words(t.encode(), lower=True)[0] == hash_words(t.encode().lower())[0]).all()
    assert len(set(by_hash.values())) == len(by_hash)


def test_long_text_hashes_like_its_parts():
    text = ("word " * 300_000 + "y" * 2_000_000 + " word").encode()
    hashes, starts, ends = hash_words(text)
    assert len(hashes) == 300_002 and len(np.unique(hashes)) == 2 and ends[-1] == len(text)


@given(st.lists(st.lists(st.integers(0, 2), max_size=14), max_size=5), st.lists(st.integers(0, 3), max_size=20))
def test_matching_statistics(sequences, query):
    automaton = substrings.SuffixAutomaton()
    for s in sequences:
        automaton.add(s)
    known = {tuple(s[a:b]) for s in sequences for a in range(len(s)) for b in range(a + 1, len(s) + 1)}
    want = [max([n for n in range(1, i + 2) if tuple(query[i + 1 - n:i + 1]) in known], default=0) for i in range(len(query))]
    assert automaton.matches(query) == want


def _plain(rows, window=13):
    first = {}
    for i, t in rows:
        w = WORD.findall(t or "")
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, t in rows:
        w = WORD.findall(t or "")
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(window)}
        out.append((i, len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("shift", [0, -90])
@pytest.mark.parametrize("shared", [200, 3])
def test_repeated_passages_are_removed(spark, monkeypatch, shared, shift):
    monkeypatch.setattr(substrings, "SHARED", shared)
    if shared == 3:
        monkeypatch.setattr(substrings, "PART", 16)
        monkeypatch.setattr(substrings, "SEEN", 50)
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(4)) for _ in range(60)]
    passages = [rng.choices(vocabulary, k=rng.randint(10, 90)) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "a b"), (4, "z " * 30), (5, "z " * 13), (6, "q " * 60_000)]
    for i in range(7, 160):
        words = []
        for _ in range(rng.randint(1, 4)):
            words += rng.choices(vocabulary, k=rng.randint(0, 30)) + rng.choice(passages)[rng.randint(0, 5):]
        rows.append((rng.randint(7, 170), rng.choice([" ", "\n", "\t \n"]).join(words)))
    rows += rows[20:25]
    rows = [(i + shift, t) for i, t in rows]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, rank int")
    got = substrings.remove_repeated_passages(df.repartition(5)).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in got), key=repr) == _plain(rows)


def test_no_shard_gathers_a_common_phrase_or_a_long_document(spark, monkeypatch):
    phrases = [f"a{i} b c d e" for i in range(3000)]
    phrase = min(phrases, key=lambda p: grams(hash_words(p.encode())[0], substrings.ANCHOR)[0])  # the anchor of its windows
    rows = [(i, " ".join([*(f"x{i}y{k}" for k in range(12)), phrase, *(f"y{i}x{k}" for k in range(12))])) for i in range(600)]
    rows += [(1000 + i, " ".join(f"z{k}" for k in range(5000))) for i in range(5)]
    df, dealt = spark.createDataFrame(rows, "doc_id long, text string"), []
    deal = type(df).repartition
    monkeypatch.setattr(type(df), "repartition", lambda self, *by: dealt.append((self, by)) or deal(self, *by))
    removed = {r.doc_id: r.n_removed for r in substrings.remove_repeated_passages(df).collect()}
    assert removed == {i: 5000 if i > 1000 else 0 for i, _ in rows}
    (passages, by), = dealt
    sizes = passages.selectExpr(*by, "length(words) AS size").groupBy(*by).sum("size").collect()
    assert max(r["sum(size)"] or 0 for r in sizes) < 40_000


def test_white_space_of_kept_words_stays():
    assert substrings.cut_text(" a\n\nb  c\td e\n", [(1, 3), (2, 4)]) == (" a\n\ne\n", 3)


def test_no_documents(spark):
    assert substrings.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_both_joins_read_one_shuffle_of_the_texts(spark, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [(i, f"w{i % 9} " * 20, "x") for i in range(50)]
        spark.createDataFrame(rows, "doc_id long, text string, cut string").write.parquet(f"{tmp_path}/docs")
        cut = substrings.remove_repeated_passages(spark.read.parquet(f"{tmp_path}/docs"))
        assert len(cut.collect()) == 50
        assert "ReusedExchange" in cut._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_other_columns_keep_their_names_and_values(spark):
    df = spark.createDataFrame([(1, "a b", 5, "x", 2.0, "s"), (2, "c", 6, "y", 3.0, "t")],
                               "doc_id long, text string, rank int, cut string, body double, spans string")
    assert sorted(tuple(r)[:6] for r in substrings.remove_repeated_passages(df).collect()) == sorted(tuple(r) for r in df.collect())
