"""The factorization machine against its definition, and its accuracy on texts held out."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np

from wagelake.llm import quality_model, queries


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(0)
    model = quality_model.FactorizationMachine(0.2, rng.normal(size=quality_model.SIZE), rng.normal(size=(quality_model.SIZE, 3)) / 9)
    slots, values = quality_model.features("one two two three | !")
    total = 0.2 + model.weights[slots] @ values + sum(
        model.vectors[slots[i]] @ model.vectors[slots[j]] * values[i] * values[j] for i, j in combinations(range(len(slots)), 2))
    assert np.isclose(model.score(slots, values), 1 / (1 + np.exp(-total)))


def test_held_out_accuracy(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored = queries.classified_quality(spark, folder)
    assert scored.count() == queries.read(spark, folder, "documents").count()
    held = scored.where("held_out").join(queries.read(spark, folder, "labels"), "doc_id").select("quality", "predicted").collect()
    good = [r.predicted for r in held if r.quality == 1]
    bad = [r.predicted for r in held if r.quality == 0]
    assert len(bad) > 50 and np.mean(good) > 0.98 and np.mean(bad) < 0.1, (np.mean(good), np.mean(bad), len(bad))


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 9), (None, "", 9), (2, "word " * 200_000, 9), (2, " ", 9)], "doc_id long, text string, score int")
    model = quality_model.learn_quality(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    rows = quality_model.score_quality(docs, model).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert quality_model.score_quality(docs.limit(0), model).count() == 0
