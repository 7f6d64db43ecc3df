"""A learned quality score: a factorization machine over the words and the structure of a text.

Every feature has a weight and a short vector; the product of two features'
vectors weighs their joint appearance.  The sum over all pairs is half the
square of the summed vectors less the summed squares, so scoring a text takes
time in proportion to its distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.llm.frames import without
from wagelake.llm.word_hashes import hash_words

#: Labelled texts that the model learns from at most, drawn by the hash of their id.
SAMPLE = 8000
WORD_SLOTS = 1 << 15
LEVELS = 12
#: Byte classes whose share of a text is a feature: symbols, exclamation, capitals, digits, marks, table bars, line ends.
CLASSES = [b"#*$%&<>@^~_=+\\", b"!?", bytes(range(65, 91)), b"0123456789", b".,;:", b"|", b"\n"]
_MEMBERS = np.array([[b in c for b in range(256)] for c in CLASSES], float)
N_STATS = len(CLASSES) + 5
SIZE = WORD_SLOTS + N_STATS * LEVELS


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values: the distinct words, of unit length together, and one level for each statistic."""
    data = (text or "").encode()
    words, starts, ends = hash_words(data, lower=True)
    n = max(1, len(words))
    slots, counts = np.unique(words & np.uint64(WORD_SLOTS - 1), return_counts=True)
    values = np.log1p(counts)
    shares = _MEMBERS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, len(data))
    stats = np.concatenate([np.sqrt(shares), [
        len(slots) / n, (words[1:] == words[:-1]).sum() / n, counts.max(initial=0) / n,
        min(1, (ends - starts).sum() / n / 24), min(1, np.log2(n) / 20),
    ]])
    levels = np.minimum((stats * LEVELS).astype(np.int64), LEVELS - 1) + np.arange(N_STATS) * LEVELS + WORD_SLOTS
    return (np.concatenate([slots.astype(np.int64), levels]).astype(np.int32),
            np.concatenate([values / max(1e-9, np.sqrt((values ** 2).sum())), np.full(N_STATS, 0.5)]).astype(np.float32))


@dataclass(frozen=True)
class FactorizationMachine:
    """``bias``, a weight per slot and a vector per slot."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, slots: np.ndarray, values: np.ndarray) -> float:
        """Probability of good quality, between 0 and 1."""
        parts = self.vectors[slots] * values[:, None]
        pairs = 0.5 * float((parts.sum(0) ** 2).sum() - (parts ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + float(self.weights[slots] @ values) + pairs, -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], rank: int = 8, passes: int = 12, rate: float = 0.1,
        shrink: float = 1e-5, seed: int = 3) -> FactorizationMachine:
    """Learn from (slots, values, label) by AdaGrad on the log loss; without rows every score is one half."""
    rng = np.random.default_rng(seed)
    table = np.concatenate([np.zeros((SIZE, 1)), rng.normal(scale=0.02, size=(SIZE, rank))], axis=1).astype(np.float32)
    bias, seen, seen_bias = 0.0, np.full_like(table, 1e-2), 1.0
    for _ in range(passes if rows else 0):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), 64):
            batch = [rows[i] for i in order[at:at + 64]]
            slots, values = (np.concatenate([r[k] for r in batch]) for k in (0, 1))
            starts = np.cumsum([0, *[len(r[0]) for r in batch[:-1]]])
            doc = np.repeat(np.arange(len(batch)), [len(r[0]) for r in batch])
            own = table[slots] * values[:, None]
            sums = np.add.reduceat(own, starts)
            pairs = 0.5 * ((sums[:, 1:] ** 2).sum(1) - np.add.reduceat((own[:, 1:] ** 2).sum(1), starts))
            error = 1 / (1 + np.exp(-np.clip(bias + sums[:, 0] + pairs, -30, 30))) - np.array([r[2] for r in batch])
            step = sums[doc] - own
            step[:, 0] = 1
            step *= (error[doc] * values)[:, None]
            touched, place = np.unique(slots, return_inverse=True)
            slope = shrink * table[touched]
            for k in range(rank + 1):
                slope[:, k] += np.bincount(place, step[:, k], len(touched)) / len(batch)
            seen[touched] += slope ** 2
            table[touched] -= rate * slope / np.sqrt(seen[touched])
            seen_bias += error.mean() ** 2
            bias -= rate * error.mean() / np.sqrt(seen_bias)
    return FactorizationMachine(float(bias), table[:, 0].copy(), table[:, 1:].copy())


def learn_quality(docs: DataFrame, labels: DataFrame, use: Column | None = None, id: str = "doc_id", text: str = "text",
                  label: str = "quality", sample: int = SAMPLE) -> FactorizationMachine:
    """Fit the model on labelled documents; ``use`` selects the rows of ``labels`` to learn from.

    About ``sample`` labelled ids are drawn by hash; only their features reach
    the driver.  Null labels are no labels.
    """
    known = labels.where(F.col(label).isNotNull() & (F.lit(True) if use is None else use)).select(
        F.col(id).alias("labelled"), F.col(label).cast("int").alias("label"))
    every = max(1, -(-known.count() // sample))
    drawn = known.where(F.pmod(F.xxhash64("labelled"), F.lit(every)) == 0)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([f[0] for f in found], pa.list_(pa.int32())),
                pa.array([f[1] for f in found], pa.list_(pa.float32())),
            ], names=["id", "label", "slots", "values"])

    rows = docs.select(F.col(id).alias("labelled"), F.col(text).alias("text")).join(drawn, "labelled").select(
        "labelled", "label", "text").mapInArrow(extract, "id long, label int, slots array<int>, values array<float>").toArrow()
    order = np.argsort(rows["id"].to_numpy(), kind="stable")
    slots, values = (rows[c].combine_chunks() for c in ("slots", "values"))
    labelled = rows["label"].to_numpy()
    return fit([(slots[i].values.to_numpy(), values[i].values.to_numpy(), int(labelled[i])) for i in order.tolist()])


def score_quality(docs: DataFrame, model: FactorizationMachine, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is good; null, empty and very long texts get one too.

    An existing ``score`` column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size, about 1 MB

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(*features(t)) for t in texts], dtype=float)

    return without(docs, "score").withColumn("score", F.pandas_udf(scores, "double")(F.col(f"`{text}`")))
