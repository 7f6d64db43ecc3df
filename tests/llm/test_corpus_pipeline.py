"""The stages together on small made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_copies(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    good = [" ".join(rng.choices(vocabulary, k=80)) + "." for _ in range(300)]
    bad = ["BUY!! " * 10 + " ".join(w.upper() + "!!" for w in rng.choices(vocabulary, k=60)) for _ in range(100)]
    texts = good + bad + good[:40]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300)) for i in range(400)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed["doc_id"]) == set(range(300))
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
    assert all(len(np.frombuffer(x, "<u4")) == n for x, n in zip(packed["ids"], packed["length"]))


@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_extra_columns_and_odd_rows(spark, tmp_path, empty):
    """Every stage returns columns named like working columns as they came, and takes nulls and repeated rows."""
    names = ["score", "mixed", "weight", "n_tokens", "place", "rank", "body", "cut", "spans", "row", "rest", "n_removed", "number"]
    passage = " ".join(f"p{k}" for k in range(60))
    texts = [f"{passage} {' '.join(f'w{i}x{k}' for k in range(80))}" for i in range(6)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    rows += [(None, None, None, None, None), (7, "", "en", None, 0), (7, "", "en", None, 0), (None, "one two", "en", "s", 7)]
    docs = spark.createDataFrame([] if empty else rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.selectExpr("*", *[f"concat('{n}', doc_id) AS `{n}`" for n in names])
    spark.createDataFrame([] if empty else [(0, 1), (1, 1), (None, 1), (3, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, str(tmp_path))
        assert done.columns == docs.columns, name
        found = done.collect()
        assert all(r[n] == (None if r.doc_id is None else f"{n}{r.doc_id}") for r in found for n in names), name
        if name != "quality classifier":
            assert {r.doc_id for r in found} >= ({0, 5} if not empty else set()), name
        if name == "repeated passages" and not empty:
            assert [r.text.startswith("p0 ") for r in sorted((r for r in found if r.doc_id in range(6)), key=lambda r: r.doc_id)] == [True] + 5 * [False]
            assert all(r.n_chars == len(r.text) for r in found if r.text is not None)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert (packed.count() == 0) == empty
