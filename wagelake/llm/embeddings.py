"""Near-duplicate vectors by an exact metric range join.

Cosine on vectors of length one is a distance: cosine of at least c means a
distance of at most sqrt(2 - 2c).  Pivots taken from the data partition the
vectors by the nearest pivot.  A vector can only have a partner in another cell
if the plane halfway between the two pivots is within that distance; this is the
triangle inequality, sharpened for straight lines.  Vectors visit just those
cells, and each cell is compared on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.llm.range_join import Blocks, block_size, links_within
from wagelake.operators.components import connected_components
from wagelake.sources.tables import land

#: Vectors that choose the pivots and say how full their cells are; the driver never sees more.
PIVOT_SAMPLE = 4096
#: Vectors that a task keeps at a time: so many if there are few, and never more than fill so many bytes.
BLOCK, MOST_BYTES = 8192, 1 << 27
MOST_PIVOTS = 512


def read_units(column: pa.Array) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def cells_of(pivots: np.ndarray, values: np.ndarray, radius: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The nearest pivot's cell is home; a vector visits the earlier cells that may hold a partner."""
    closeness = values @ pivots.T
    home = closeness.argmax(1)
    gaps = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))
    best = closeness[np.arange(len(values)), home]
    for cell in range(len(pivots)):
        to_plane = best - closeness[:, cell]
        own = home == cell
        rows = np.flatnonzero(own | ((home > cell) & (to_plane <= (radius + 1e-9) * gaps[home, cell])))
        yield cell, rows, own[rows]


def link_vectors(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """Links over ``vectors`` (unique long ``id``, ``copies``, ``value``), all finite, not zero and of one length."""
    total = vectors.count()
    every = max(1, total // PIVOT_SAMPLE)
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).orderBy("id").select("value").toArrow()
    units = read_units(sample.column(0).combine_chunks())
    block = block_size(total, BLOCK, max(BLOCK, MOST_BYTES // (8 * units.shape[1])))
    pivots = units[:min(MOST_PIVOTS, -(-total // block))]
    expected = np.bincount((units @ pivots.T).argmax(1), minlength=len(pivots)) * total / len(units)
    radius = np.sqrt(2 - 2 * least_cosine)
    return links_within(
        vectors, lambda values: cells_of(pivots, values, radius), Blocks(expected.tolist(), block),
        lambda some, home: some @ home.T >= least_cosine, read_units,
    )


def near_duplicate_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding",
                           least_cosine: float = 0.95) -> DataFrame:
    """Per row of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if the cosine of their vectors, in double precision, is at
    least ``least_cosine``; ``n_links`` counts the other rows linked directly.
    A component's id is the smallest id in it, and its row is the one kept.
    Vectors that are null, empty or zero, or hold a null or non-finite
    component, and vectors of different lengths, are not linked.  Equal vectors
    are compared once; repeated rows count as rows of their own.
    """
    value = F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double"))
    sound = F.size(value) > 0
    for bad in (lambda x: x.isNull(), F.isnan, lambda x: F.abs(x) == float("inf")):
        sound = sound & ~F.exists(value, bad)
    sound = F.coalesce(sound & F.exists(value, lambda x: x != 0), F.lit(False))
    own = vectors.select(F.col(f"`{id}`").alias("own_id"), F.when(sound, F.col(f"`{vector}`")).alias("value"))
    distinct = land(
        own.where("value IS NOT NULL").groupBy("value").agg(F.min("own_id").alias("least"), F.count("*").alias("copies"))
        .withColumn("id", F.monotonically_increasing_id()), "vectors-distinct",
    )
    lengths = [r[0] for r in distinct.select(F.size("value")).distinct().collect()]
    found = [link_vectors(distinct.where(F.size("value") == n), least_cosine) for n in lengths]
    none = vectors.sparkSession.createDataFrame([], "src long, dst long, n_links long")
    links = land(reduce(DataFrame.union, found, none), "vectors-links")
    groups = connected_components(distinct.select(F.col("id").alias("node")), links)
    counts = links.groupBy("src").agg(F.sum("n_links").alias("n_links"))
    named = distinct.join(groups, F.col("id") == F.col("node")).join(counts, F.col("id") == F.col("src"), "left")
    least = named.groupBy("label").agg(F.min("least").alias("component"))
    grouped = named.join(least, "label").select(
        "value", "component", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return own.join(grouped, "value", "left").select(
        F.col("own_id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("value").isNull(), F.col("own_id")).otherwise(F.col("component")).alias("component_id"),
    ).withColumn("kept", F.col(f"`{id}`").eqNullSafe(F.col("component_id")))
