"""SimHash and vector near-duplicates against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wagelake.llm import embeddings, range_join, simhash


def _groups(n, linked):
    """Least member of each one's component, by plain union-find."""
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


def _plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_texts(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdefgÉ\x1c") for _ in range(5)) for _ in range(400)]
    texts = [None, "", " \n\x0b", "One", "one", "ONE TWO", "one\ttwo", "a\x85b c d", "x " * 40_000]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(100, 400))
        texts.append(" ".join(words))
        for _ in range(5):
            edited = words[:]
            edited[rng.randrange(len(words))] = "edit"
            texts.append("\n".join(edited))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    prints = [_plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    linked = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = _groups(len(texts), linked)
    assert [got[i].component_id for i in range(len(texts))] == want
    kept = simhash.drop_near_duplicates(df.union(df)).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept)) == [(i, texts[i]) for i in range(len(texts)) if want[i] == i]


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(6)]
    ids = [None, None, None, 7, 7, 3]
    rows = [(d, t, "x") for d, t in zip(ids, texts)]
    # Copies of the first text under an id, and of the fourth without one.
    rows += [(9, texts[0], "x"), (8, texts[0], "x"), (None, texts[3], "x"), (None, texts[1], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, number string")
    kept = simhash.drop_near_duplicates(df.repartition(3))
    assert kept.columns == df.columns
    want = [(8, texts[0], "x"), *rows[1:6]]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(want, key=repr)


def test_tree_shards_lose_no_link(spark, monkeypatch):
    """Small blocks force many shards, visits between them and split dense ones."""
    monkeypatch.setattr(simhash, "BLOCK", 64)
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 1500, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (1500, 2), dtype=np.uint64), axis=1)
    dense = centres[0] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (900, 4), dtype=np.uint64), axis=1)
    values = np.unique(np.concatenate([centres, centres ^ flips, dense]))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    want = _groups(len(values), np.argwhere(np.triu(near, 1)).tolist())
    df = spark.createDataFrame([(v,) for v in values.view(np.int64).tolist()], "print long").cache()
    links = simhash.link_fingerprints(df)
    place = {v: i for i, v in enumerate(values.view(np.int64).tolist())}
    rows = links.collect()
    assert _groups(len(values), [(place[r.src], place[r.dst]) for r in rows]) == want
    counts = {r.src: r.n for r in links.groupBy("src").agg(F.sum("n_links").alias("n")).collect()}
    assert [counts.get(v, 0) for v in values.view(np.int64).tolist()] == (near.sum(1) - 1).tolist()


def test_copies_of_a_fingerprint_grow_slower_than_their_number(monkeypatch):
    """Random fingerprints, which no tree separates well, are the worst case."""
    monkeypatch.setattr(simhash, "BLOCK", 16)

    def copies(n):
        values = np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64)
        tree, shares = simhash.build_tree(values[:4096], n, 3)
        blocks = range_join.Blocks(shares, range_join.block_size(n, simhash.BLOCK, simhash.MOST))
        keys = np.arange(n, dtype=np.uint64)
        return sum(len(rows) for cell, own, home in simhash.shards_of(tree, values, 3)
                   for _, rows, _ in blocks.spread(cell, own, home, keys)) / n

    few, many = copies(2000), copies(20_000)
    assert many <= 3 * few


@pytest.mark.parametrize("block", [8192, 50])
def test_near_duplicate_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 500)] + rng.normal(size=(500, 16)) * 0.18).astype(np.float32).tolist()
    vectors += [vectors[0]] * 30 + [[0.5 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] + [0.0] * 15]
    rows = [(i, v, 1) for i, v in enumerate(vectors + odd + [[1.0, 2.0], [2.0, 4.0]])]
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, kept int")).collect()}
    v = np.array(vectors, np.float64)
    n = np.linalg.norm(v, axis=1)
    near = (v @ v.T) / np.outer(n, n) >= 0.95
    want = _groups(len(v), np.argwhere(np.triu(near, 1)).tolist())
    assert [got[i].n_links for i in range(len(v))] == (near.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(len(v))] == want
    first_odd = len(v)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(first_odd, first_odd + 6))
    assert (got[first_odd + 7].n_links, got[first_odd + 7].component_id, got[first_odd + 7].kept) == (1, first_odd + 6, False)


def test_empty_tables(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert simhash.drop_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
