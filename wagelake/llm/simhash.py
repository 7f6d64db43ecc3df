"""Near-duplicate texts by SimHash fingerprints and a vantage-point tree.

A text's fingerprint has the majority of each bit over the hashes of its word
shingles, so texts that share most shingles differ in few bits.  Distinct
fingerprints are partitioned by their Hamming distance from vantage points.  By
the triangle inequality a fingerprint can only have a partner on the far side of
a boundary if its own distance lies within the search radius of it; only then
does it visit the shard there, where the pairs are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.llm.range_join import Blocks, block_size, links_within
from wagelake.operators.components import connected_components
from wagelake.sources.tables import land

#: Fingerprints that shape the tree; the driver never sees more.
TREE_SAMPLE = 16_384
#: Fingerprints that a task keeps at a time: so many if there are few, and never more than the second number.
BLOCK, MOST = 4096, 1 << 20


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The signed 64-bit SimHash of a text: A-Z in lower case, words split at white space.

    Shingles are joined by one space and count as often as they occur.  Fewer
    words make one shingle, and no words the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b - 1], seed) for a, b in zip(starts, ends[shingle - 1:])] or [digest(joined, seed)], "<u8"
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@dataclass(frozen=True)
class Split:
    """An inner node: fingerprints within ``radius`` of ``vantage`` go ``inside``."""

    vantage: np.uint64
    radius: int
    inside: Split | int
    outside: Split | int


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def build_tree(sample: np.ndarray, total: int, most_bits: int, seed: int = 7) -> tuple[Split | int, list[float]]:
    """A vantage-point tree and the number of fingerprints expected in each shard.

    Of a few vantage points the tree takes that and the radius which leave the
    fewest pairs to compare, and stops where shards are small or no split helps,
    as inside a dense group.
    """
    rng, shares, block = np.random.default_rng(seed), [], block_size(total, BLOCK, MOST)

    def grow(own: np.ndarray) -> Split | int:
        expected = len(own) * total / max(1, len(sample))
        best = (0.95, None, 0)
        if expected > block and len(own) >= 32:
            for vantage in rng.choice(own, 8):
                within = np.cumsum(np.bincount(distance(own, vantage), minlength=64 + most_bits + 1)) / len(own)
                cost = within[most_bits:] ** 2 + (1 - within[:len(within) - most_bits]) ** 2
                best = min(best, (float(cost.min()), vantage, int(cost.argmin())), key=lambda x: x[0])
        if best[1] is None:
            shares.append(expected)
            return len(shares) - 1
        inside = distance(own, best[1]) <= best[2]
        return Split(best[1], best[2], grow(own[inside]), grow(own[~inside]))

    return grow(sample), shares


def shards_of(tree: Split | int, values: np.ndarray, most_bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Where fingerprints live, and which shards they visit to meet each partner once.

    Of two partners on different sides of a boundary the outer one visits.
    """
    pending = [(tree, np.arange(len(values)), np.ones(len(values), bool))]
    while pending:
        node, rows, home = pending.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows, home
            continue
        d = distance(values[rows], node.vantage).astype(np.int64)
        inner = d <= node.radius
        goes_in = inner | (d <= node.radius + most_bits)
        goes_out = ~inner | (~home & (d > node.radius - most_bits))
        pending.append((node.inside, rows[goes_in], (home & inner)[goes_in]))
        pending.append((node.outside, rows[goes_out], home[goes_out]))


def _as_unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def link_fingerprints(distinct: DataFrame, most_bits: int = 3) -> DataFrame:
    """Links (src, dst) that connect the distinct fingerprints (column ``print``) at ``most_bits`` or fewer."""
    total = distinct.count()
    every = max(1, total // TREE_SAMPLE)
    sample = distinct.where(F.pmod(F.xxhash64("print"), F.lit(every)) == 0).orderBy("print").toPandas()["print"]
    tree, shares = build_tree(sample.to_numpy(np.int64).view(np.uint64), total, most_bits)
    return links_within(
        distinct.select(F.col("print").alias("id"), F.lit(1).alias("copies"), F.col("print").alias("value")),
        lambda values: shards_of(tree, values, most_bits), Blocks(shares, block_size(total, BLOCK, MOST)),
        lambda some, home: distance(some[:, None], home[None, :]) <= most_bits, _as_unsigned,
    )


def group_texts(texts: DataFrame, shingle: int, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of each row of ``texts`` (id, text), and the component of each fingerprint.

    The first result has ``id`` and ``print``, the second ``print``, its
    ``least`` id and the ``label`` that all fingerprints of a component share.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["id", "print"])

    kind = texts.schema["id"].dataType.simpleString()
    prints = land(texts.select("id", "text").mapInArrow(run, f"id {kind}, print long"), "simhash-prints")
    distinct = land(prints.groupBy("print").agg(F.min("id").alias("least")), "simhash-distinct")
    links = link_fingerprints(distinct, most_bits)
    groups = connected_components(distinct.select(F.col("print").alias("node")), links)
    return prints, distinct.join(groups, F.col("print") == F.col("node")).select("print", "least", "label")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts are linked if their fingerprints differ in at most ``most_bits`` bits;
    a component's id is the smallest document id in it.  Null, empty and blank
    texts have the fingerprint zero and are linked like any other.  Repeated
    rows stay; rows without an id take part, and name a component only alone.
    """
    prints, named = group_texts(
        docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text")), shingle, most_bits)
    least = named.groupBy("label").agg(F.min("least").alias("component_id"))
    return prints.join(named.join(least, "label").select("print", "component_id"), "print").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """One row of each group of near-duplicates: that of the smallest id, with all its columns.

    Only texts decide what is a duplicate: different texts stay even if they
    share an id or have none.  Rows without an id are kept only where no other
    row of their group has one.
    """
    # Written out, because row numbers may change whenever a table is computed again.
    rows = land(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "simhash-rows")
    own = F.col("row")[id]
    place = F.struct(own.isNull().alias("unnamed"), own.alias("id"), "number")
    _, named = group_texts(rows.select(place.alias("id"), F.col("row")[text].alias("text")), shingle, most_bits)
    first = named.groupBy("label").agg(F.min("least").alias("least")).select(F.col("least")["number"].alias("number"))
    return rows.join(first, "number", "left_semi").select("row.*")
