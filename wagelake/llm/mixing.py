"""Mixing sources to target weights by temperature.

The weight of a source is its share of all tokens raised to an exponent
between 0 (all sources weigh the same) and 1 (as the corpus is).  The exponent
is found by bisection, so that the mix meets an entropy or keeps to a limit of
repetition.  Each source then gets its part of the token budget: whole passes
over its documents, and for the rest of the budget the first blocks of a random
permutation.  Blocks are hashed groups of a source's documents, so no task ever
sorts or counts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm.frames import text_or_empty, without, words
from wagelake.sources.tables import land

#: Exponents tried in one pass over the source totals: four bisection steps at once.
GRID = 16
#: A partial pass meets its token budget to about one in this many parts of the source.
BLOCKS = 1024


def _entropy(a: float) -> Column:
    """Entropy in nats of the weights share^a, from the column ``share``."""
    total = F.sum(F.pow("share", F.lit(a)))
    return F.log(total) - a * F.sum(F.pow("share", F.lit(a)) * F.log("share")) / total


def _repetition(a: float) -> Column:
    """How often the most repeated source occurs while every source occurs at least once."""
    return F.max(F.pow("share", F.lit(a - 1))) / F.min(F.pow("share", F.lit(a - 1)))


def find_exponent(shares: DataFrame, max_repeats: float | None = 2.0, target_entropy: float | None = None) -> float:
    """The least exponent in [0, 1] whose mix repeats no source more than ``max_repeats`` times,
    or whose entropy (nats) has come down to ``target_entropy`` if that is given.

    Both fall as the exponent grows.  Where even 0 meets the limit the result
    is 0, and where not even 1 does it is 1.
    """
    limit, measure = (target_entropy, _entropy) if target_entropy is not None else (max_repeats, _repetition)
    low, high = 0.0, 1.0
    for turn in range(6):
        tried = [low + (high - low) * k / GRID for k in range(GRID)]
        found = shares.agg(*[measure(a).alias(f"at_{k}") for k, a in enumerate(tried)]).first()
        met = [k for k, value in enumerate(found) if value is not None and value <= limit * (1 + 1e-9)]
        if turn == 0 and met[:1] == [0]:
            return 0.0
        first = met[0] if met else GRID
        low, high = tried[first - 1], (tried[first] if first < GRID else high)
    return high


def _weights(totals: DataFrame, exponent: float, budget: float | None) -> DataFrame:
    """Add ``weight`` and ``repeats``, the number of passes over a source that its budget pays for."""
    whole = Window.partitionBy()
    weight = F.pow("share", F.lit(exponent))
    paid = F.lit(budget) / F.sum("tokens").over(whole) if budget is not None else None
    relative = F.pow("share", F.lit(exponent - 1))
    return totals.withColumns({
        "weight": weight / F.sum(weight).over(whole),
        "repeats": relative / F.min(relative).over(whole) if paid is None
        else paid * relative / F.sum(weight).over(whole),
    })


def mix_sources(docs: DataFrame, source: str = "source", id: str = "doc_id", text: str = "text",
                max_repeats: float | None = 2.0, target_entropy: float | None = None,
                budget: int | None = None, seed: int = 17) -> DataFrame:
    """The documents of the mix: every column of ``docs``, one row per pass that holds the document.

    Adds ``epoch`` (the pass, from 0), ``n_tokens`` (words and one end mark),
    ``weight`` (of the source) and ``place``, by which an epoch's rows sort into
    its random order, block by block.  Columns of these names are replaced.
    Without ``budget`` (in tokens) the mix is the smallest that keeps every
    document at least once.  A null source is a source of its own; an empty
    table gives an empty mix.  Equal rows are mixed alike.
    """
    # The struct keeps the columns of ``docs`` out of the way of the working columns.
    sized = docs.select(
        F.struct(*[f"`{c}`" for c in without(docs, "epoch", "n_tokens", "weight", "place").columns]).alias("row"),
        F.col(f"`{source}`").alias("of"), (F.size(words(text_or_empty(text))) + 1).cast("long").alias("n_tokens"),
        F.pmod(F.xxhash64(F.col(f"`{id}`"), F.lit(seed)), F.lit(BLOCKS)).alias("place"),
    )
    blocks = land(
        sized.groupBy(F.col("of").alias("mixed"), F.col("place").alias("block"))
        .agg(F.sum("n_tokens").alias("tokens")), "mix-blocks",
    )
    totals = blocks.groupBy("mixed").agg(F.sum("tokens").alias("tokens"))
    every = blocks.agg(F.sum("tokens")).first()[0] or 1
    shares = land(totals.withColumn("share", F.col("tokens") / F.lit(every)), "mix-shares")
    exponent = find_exponent(shares, max_repeats, target_entropy)
    weighted = _weights(shares, exponent, budget)

    # Of the last, partial pass a source takes the permuted blocks whose middle lies within its budget.
    permuted = Window.partitionBy("mixed").orderBy(F.xxhash64("mixed", "block", F.lit(seed)), "block")
    before = F.sum("tokens").over(permuted) - F.col("tokens") / 2
    paid = weighted.withColumnsRenamed({"mixed": "of", "tokens": "whole"})
    plan = land(
        blocks.join(paid, F.col("mixed").eqNullSafe(F.col("of")))
        .select("mixed", "block", "weight", (
            F.floor("repeats") + (before <= (F.col("repeats") - F.floor("repeats")) * F.col("whole")).cast("long")
        ).alias("copies"))
        .groupBy("mixed").agg(
            F.first("weight").alias("weight"),
            F.map_from_entries(F.collect_list(F.struct("block", "copies"))).alias("block_copies"),
        ), "mix-plan",
    )
    taken = sized.join(plan, F.col("of").eqNullSafe(F.col("mixed")))
    copies = F.element_at("block_copies", F.col("place"))
    epochs = F.when(copies > 0, F.sequence(F.lit(0).cast("long"), copies - 1)).otherwise(F.array().cast("array<long>"))
    return taken.withColumn("epoch", F.explode(epochs)).withColumn(
        "place", F.xxhash64(F.col("mixed"), "place", "epoch", F.lit(seed))
    ).select("row.*", "epoch", "n_tokens", "weight", "place")
