"""Grouping of linked names into connected components.

Employer names are linked when listings carrying them share a URL, or when
they are the same after Unicode NFKC normalization, case folding and white
space collapsing.  Links are built as stars (every name of a URL or of a
normalized key links to that set's least name), never as all pairs, so a URL
seen under thousands of names adds thousands of links, not millions.

Components are found by contraction.  In each round every linked node picks,
among itself and its neighbours, the one that comes first in an order that the
round draws by hashing, and the links move to the picked nodes.  A random order
removes a constant share of the remaining nodes per round whatever the shape of
the graph, so a long chain takes a logarithmic number of rounds, and each round
works on a smaller table than the one before.  The picks of all rounds are then
followed back from the last to the first.  Every round's tables are written to
the shared folder, so a lost executor costs one round at most; the driver only
learns whether links remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.functions.text import normalize_text
from wagelake.sources.tables import land


def star_links(pairs: DataFrame, node: str, group: str) -> DataFrame:
    """Links (src, dst) from each node of a group to the group's least node."""
    members = pairs.select(F.col(node).alias("src"), F.col(group).alias("_g")).distinct()
    least = members.groupBy("_g").agg(F.min("src").alias("dst"))
    return members.join(least, "_g").select("src", "dst").where(F.col("src") != F.col("dst"))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the least node of its component: (node, label).

    ``nodes`` has a column ``node``; ``links`` has ``src`` and ``dst``, in any
    direction, with repeats or self-links.  Runs until no link is left.
    """
    def draw(node: str, turn: int):
        """A node with its place in the order of round ``turn``."""
        return F.struct(F.xxhash64(F.lit(turn), node).alias("place"), F.col(node).alias("node"))

    edges = land(links.select("src", "dst").where("src <> dst").distinct(), "links")
    picks: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(picks)
        both = edges.union(edges.select("dst", "src"))
        pick = land(
            both.groupBy("src").agg(F.min(draw("dst", turn)).alias("near"))
            .select(F.col("src").alias("node"), F.least("near", draw("src", turn))["node"].alias("root")),
            "picks",
        )
        picks.append(pick)
        edges = land(
            edges.join(pick.toDF("src", "a"), "src").join(pick.toDF("dst", "b"), "dst")
            .where("a <> b").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(),
            "links",
        )
    if not picks:
        return nodes.select("node", F.col("node").alias("label")).distinct()
    roots = picks.pop()
    while picks:
        later = roots.toDF("root", "later")
        roots = picks.pop().join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    roots = land(roots, "roots")
    least = roots.groupBy("root").agg(F.min("node").alias("label"))
    linked = roots.join(least, "root").select("node", "label")
    return nodes.select("node").distinct().join(linked, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")
    )


def company_alias_groups(listings: DataFrame) -> DataFrame:
    """Per employer name: its group's least name and the number of names in the group."""
    named = listings.where(F.col("company_name").isNotNull())
    names = named.select(F.col("company_name").alias("node")).distinct()
    by_url = star_links(named.where(F.col("url").isNotNull()), "company_name", "url")
    keyed = names.select(F.col("node").alias("company_name"), normalize_text(F.col("node")).alias("_key"))
    by_key = star_links(keyed, "company_name", "_key")
    labels = connected_components(names, by_url.unionByName(by_key))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("company_name"), F.col("label").alias("group_name"), "group_size"
    )
