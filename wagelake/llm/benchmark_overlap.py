"""Finding benchmark passages in training documents with a positional inverted index.

Only the places of rare words need to be looked up.  Spark first counts how
often each word of the benchmark occurs in the documents.  Each window of a
benchmark item then names its rarest words, and the index stores where those
stand: one posting for each occurrence, with its document.  A posting at place p
of an item's word i says that the item would start at p - i.  Grouping the
postings by document, item and that start intersects the lists of all words at
once: a window can stand there only if each of its rarest words has a posting.
The few starts that are left are compared word by word with the text.

With ``slack`` each word may stand up to that many places away from where the
phrase has it, which finds passages that were lightly edited.

No document meets all others: the index is dealt by document and place, and the
tables of the benchmark are joined as the optimizer sees fit for their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm.frames import text_or_empty
from wagelake.sources.tables import land

WINDOW = 10
#: How many of a window's rarest words must have postings before its text is compared.
RAREST = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters other than letters and digits separate words; all others belong to words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def plain_words(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case."""
    return split_words(F.translate(text, UPPER, LOWER))


def text_key(id: str = "doc_id", text: str = "text") -> Column:
    """``key``: rows of equal id and text share it, and so their result; the id may be null or repeat."""
    body = text_or_empty(text)
    return F.struct(F.xxhash64(body).alias("text"), F.xxhash64(F.col(f"`{id}`"), F.length(body)).alias("id")).alias("key")


def item_windows(items: DataFrame, term_counts: DataFrame, window: int = WINDOW, rarest: int = RAREST) -> DataFrame:
    """Per window of the items (item, words): its rarest words ``asks`` (place, term), ties to the first place.

    A window with a word that no document holds is left out.
    """
    placed = items.select("item", F.size("words").alias("size"), F.posexplode("words").alias("place", "term"))
    counted = placed.withColumn("term", F.lower("term")).join(term_counts, "term", "left")
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    seen = F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "term")).over(ahead)
    full = counted.select("item", "size", F.array_sort(seen).alias("seen"))
    return full.where(
        (F.size("seen") == F.least(F.lit(window), "size")) & (F.col("seen")[0]["count"] > 0)
    ).select("item", F.transform(F.slice("seen", 1, rarest), lambda s: F.struct(s["place"].alias("place"), s["term"].alias("term"))).alias("asks"))


def _matching_windows(window: int, slack: int) -> Column:
    """Windows of the item's ``words``, by their first place, that stand in the text ``has`` if the item starts at ``start``."""
    def stands(i: Column) -> Column:
        places = [F.get("has", F.col("start") + i + d) == F.get("words", i) for d in range(-slack, slack + 1)]
        return F.coalesce(*places, F.lit(False)) if not slack else F.exists(F.array(*places), lambda same: F.coalesce(same, F.lit(False)))

    size = F.size("words")
    width = F.least(F.lit(window), size)
    return F.filter(F.sequence(F.lit(0), size - width), lambda k: F.forall(F.sequence(k, k + width - 1), stands))


def find_passages(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, rarest: int = RAREST, slack: int = 0) -> DataFrame:
    """Where windows of ``window`` words of the items stand in the documents.

    One row per document, item and place: the document's ``id`` and ``key`` (see
    ``text_key``), ``item_id`` and the item's key ``item``, ``start``, the word of the document where the
    item's first word would stand, and ``windows``, the first words of the
    item's windows found there, each ``width`` words long.  Words count from 0.

    An item of fewer words is one window.  Null and empty texts hold no words
    and match nothing; equal rows are found once.  Texts of any length are
    searched whole.  Other columns are left out, so their names may clash.
    With ``slack`` a passage can be found at several neighbouring starts.
    """
    own = docs.select(text_key(id, text), F.col(f"`{id}`").alias("id"), text_or_empty(text).alias("text"))
    # Lower-casing whole alphabets word by word is fast and only lets more words meet; the comparison in the end is exact.
    term, words = F.lower("term").alias("term"), split_words(F.col("text"))
    asked = land(items.select(text_key(item_id, item_text).alias("item"), F.col(f"`{item_id}`").alias("item_id"), plain_words(
        text_or_empty(item_text)).alias("words")).where(F.size("words") > 0).dropDuplicates(["item"]), "benchmark-items")
    terms = land(asked.select(F.explode("words").alias("term")).select(term).distinct(), "benchmark-terms")
    counts = own.select(F.explode(words).alias("term")).select(term).join(terms, "term").groupBy("term").count()
    windows = land(item_windows(asked, land(counts, "benchmark-term-counts"), window, rarest), "benchmark-windows")

    # The index holds the words that some window asks for, each with the item places that ask.
    lookups = land(windows.select("item", F.explode("asks").alias("ask")).distinct().groupBy("ask.term").agg(
        F.collect_list(F.struct("item", "ask.place")).alias("places")), "benchmark-lookups")
    index = own.select("key", F.posexplode(words).alias("at", "term")).select("key", "at", term).join(lookups, "term")
    starts = index.select("key", "at", F.explode("places").alias("ask")).select(
        "key", "ask.item", "ask.place", (F.col("at") - F.col("ask.place")).alias("start"))
    if slack:
        starts = starts.withColumn("start", F.explode(F.sequence(F.col("start") - slack, F.col("start") + slack)))
    together = starts.groupBy("key", "item", "start").agg(F.collect_set("place").alias("places"))
    asks = land(windows.groupBy("item").agg(
        F.collect_list(F.col("asks")["place"]).alias("asks"), F.min(F.size("asks")).alias("fewest")), "benchmark-asks")
    # Most starts have a single posting, too few for any window.
    possible = together.join(asks, "item").where(F.size("places") >= F.col("fewest")).where(
        F.exists("asks", lambda a: F.size(F.array_except(a, "places")) == 0))
    candidates = land(possible.groupBy("key").agg(F.collect_list(F.struct("item", "start")).alias("starts")), "benchmark-candidates")

    read = candidates.join(own, "key").select("key", "id", plain_words(F.col("text")).alias("has"), F.explode("starts").alias("at"))
    compared = read.select("key", "id", "has", "at.*").join(asked, "item").select(
        "id", "key", "item", "item_id", "start", _matching_windows(window, slack).alias("windows"),
        F.least(F.lit(window), F.size("words")).alias("width"))
    return compared.where(F.size("windows") > 0).dropDuplicates(["key", "item", "start"])
