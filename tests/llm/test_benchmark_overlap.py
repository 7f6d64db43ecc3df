"""Benchmark passages in documents against a plain search at every place."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from wagelake.llm import benchmark_overlap, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _plain(docs, items, size=10):
    out = []
    for doc_id, text in docs:
        words, hit, named = _words(text), set(), set()
        for item_id, item in items:
            asked = _words(item)
            width = min(size, len(asked))
            for k in range(len(asked) - width + 1 if asked else 0):
                for at in range(len(words) - width + 1):
                    if words[at:at + width] == asked[k:k + width]:
                        hit.update(range(at, at + width))
                        named.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        out.append((doc_id, len(words), len(hit), len(named), digest, bool(hit)))
    return sorted(out, key=repr)


def _rows():
    rng = random.Random(5)
    vocabulary = ["the", "of", "a", "É", "é", "Σας", "x9", *("".join(rng.choice("abcñ") for _ in range(3)) for _ in range(40))]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(10, 30)))) for i in range(12)]
    items += [(20, "The the"), (21, ""), (22, None), (23, " ".join(["the"] * 14)), (24, "Never seen here at all"), items[3]]
    docs = [(0, None), (1, ""), (2, "--"), (3, "the " * 300), (4, ".the the")]
    for i in range(5, 90):
        words = rng.choices(vocabulary, k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 2)):
            part = (rng.choice(items[:12])[1]).split()
            a = rng.randint(0, 8)
            words += part[a:a + rng.randint(8, 30)]
        docs.append((rng.choice([i, i, None, 7]), rng.choice([" ", ", ", "\n"]).join(w.upper() if w.isascii() and rng.random() < .2 else w for w in words)))
    return docs + docs[10:13], items


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    docs, items = _rows()
    spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, key string").repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), docs, items


def test_contamination_equals_a_plain_search(spark, tables):
    folder, docs, items = tables
    got = queries.benchmark_contamination(spark, folder)
    assert got.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _plain(docs, items)


def test_words_may_stand_a_little_off(spark):
    item = [("q", "one two three four five six seven eight nine ten")]
    docs = [(1, "one two three and four five six seven eight nine ten"), (2, "one two three four five six seven eight nine"),
            (3, "zero one two three four five six seven eight nine ten")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(item, "item_id string, text string")
    exact = benchmark_overlap.find_passages(docs, items)
    assert [(r.id, r.start, r.windows) for r in exact.collect()] == [(3, 1, [0])]
    near = benchmark_overlap.find_passages(docs, items, slack=1)
    assert {r.id for r in near.collect()} == {1, 3}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert benchmark_overlap.find_passages(none, some, item_id="doc_id").count() == 0
    assert benchmark_overlap.find_passages(some, none, item_id="doc_id").count() == 0
