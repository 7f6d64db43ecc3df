"""The stored model against one computed in plain Python, and its gain over word counts on texts held out."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from wagelake.llm import language_model, queries


def _tokens(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", text) + [None]


def _discounts(counts):
    n = [0, *[sum(c == k for c in counts) for k in range(1, 5)]]
    y = n[1] / (n[1] + 2 * n[2])
    return [0, *[k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]]


@pytest.mark.parametrize("shard_bytes", [24_000_000, 3000])
def test_probabilities_match_plain_python(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(language_model, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(language_model, "GROUP_TOKENS", 500)
    monkeypatch.setattr(language_model, "FAN", 2)
    rng = random.Random(6)
    vocabulary = [f"W{int(rng.paretovariate(0.6))}é" for _ in range(900)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(150)] + [None, "", "w1é", "w1é"]
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    model = language_model.learn(train)
    pairs, words = Counter(), Counter()
    for t in texts:
        tokens = _tokens(t)
        words.update(tokens)
        pairs.update(zip([None, *tokens], tokens))
    follows = Counter(w for _, w in pairs)
    starts = {}
    for (u, _), c in pairs.items():
        starts.setdefault(u, []).append(c)
    d, e = _discounts(pairs.values()), _discounts(follows.values())

    def p(u, w):
        m = follows[w]
        general = (m - e[min(m, 3)]) / len(pairs) + sum(e[min(x, 3)] for x in follows.values()) / len(pairs) / (len(words) + 1)
        if u not in starts:
            return general
        c = pairs[u, w]
        return (c - d[min(c, 3)]) / words[u] + sum(d[min(x, 3)] for x in starts[u]) / words[u] * general

    assert math.isclose(sum(p(None, w) for w in [*words, "unknown"]), 1)
    rows = [*texts[:40], None, "", "never seen W1É words", "w1é " * 3000]
    got = {r.doc_id: r for r in language_model.score(
        spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, score int"), model).collect()}
    n, v = sum(words.values()), len(words)
    for i, t in enumerate(rows):
        tokens = _tokens(t)
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(w in words for w in tokens))
        assert math.isclose(got[i].score, sum(math.log10(p(u, w)) for u, w in zip([None, *tokens], tokens)), rel_tol=1e-9)
        assert math.isclose(got[i].base_score, sum(math.log10((words[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens), rel_tol=1e-9)


def test_model_beats_word_counts_on_held_out_texts(spark):
    scores = queries.language_model_scores(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1").where("held_out").toPandas()
    assert scores["score"].sum() > scores["base_score"].sum()
    assert np.isfinite(scores["score"]).all()


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.learn(none)
    assert language_model.score(none, model).count() == 0
    assert language_model.score(spark.createDataFrame([(1, "a")], "doc_id long, text string"), model).first().score == 0
