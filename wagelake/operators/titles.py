"""Mapping free-text listing titles to the canonical titles of the salary dataset.

Titles are matched in stages, each an equality of keys, from the strictest
to the loosest: the exact text; the normalized text (Unicode NFKC, case
folding, collapsed white space); the normalized text without decorations
such as ``(m/w/d)`` or a trailing `` – Remote``; and that without seniority
words.  A stage only applies to titles no earlier stage matched.  Of the
dataset's spellings of one normalized title only the most frequent is
canonical.  Each key of a looser stage keeps the canonical title most rows
carry, so every join meets one row per key.  Both sides are
reduced to distinct titles first; the Unicode normalization runs once per
distinct title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.functions.text import normalize_text
from wagelake.sources.tables import land, shared_root

# Seniority words dropped by the loosest stage.
SENIORITY_WORDS = ["senior", "sr", "junior", "jr", "lead", "principal", "staff", "head of", "chief"]


def _strip_decorations(key: Column) -> Column:
    no_parens = F.regexp_replace(key, r"\s*\([^)]*\)", "")
    no_tail = F.regexp_replace(no_parens, r"\s+[–—|-]\s+(remote|hybrid|onsite|on-site|vollzeit|teilzeit)$", "")
    return F.trim(F.regexp_replace(no_tail, r"\s+", " "))


def _strip_seniority(key: Column) -> Column:
    words = "|".join(w.replace(" ", r"\s+") for w in SENIORITY_WORDS)
    return F.trim(F.regexp_replace(key, rf"^(({words})\.?\s+)+", ""))


def title_keys(titles: DataFrame) -> DataFrame:
    """Add the matching keys of each stage to a table of distinct ``job_title`` values."""
    return (
        titles.withColumn("k_exact", F.col("job_title"))
        .withColumn("k_norm", normalize_text(F.col("job_title")))
        .withColumn("k_bare", _strip_decorations(F.col("k_norm")))
        .withColumn("k_base", _strip_seniority(F.col("k_bare")))
    )


def title_words(title: Column) -> Column:
    """The words of a normalized title, joined by single spaces; signs other than ``+`` and ``#`` separate words."""
    return F.array_join(F.array_remove(F.split(title, r"[^\p{L}\p{N}+#]+"), ""), " ")


def worded(rows: DataFrame) -> DataFrame:
    """Distinct titles (job_title, words, weight) with their number of rows; titles without words are left out."""
    counted = rows.where(F.col("job_title").isNotNull()).groupBy("job_title").agg(F.count(F.lit(1)).alias("weight"))
    return land(counted.withColumn("words", title_words(normalize_text("job_title"))), "title-words").where("words <> ''")


def contained_titles(listed: DataFrame, known: DataFrame) -> DataFrame:
    """Per listed title the known title that it contains: (job_title, contained_title, contained_words).

    Both sides are what ``worded`` returns.  A title contains another if the
    other's words stand in it side by side, in order: ``Senior Data Engineer
    (Berlin)`` contains ``data engineer``.  The one of most words counts, then the most
    frequent.  Each known title is looked up by its rarest word only, so common
    words such as ``engineer`` do not bring all titles together.
    """
    spelled = known.groupBy("words").agg(F.max_by("job_title", F.struct("weight", "job_title")).alias("contained_title"),
                                         F.sum("weight").alias("_weight"))
    each = spelled.select("*", F.explode(F.array_distinct(F.split("words", " "))).alias("_word"))
    usual = each.groupBy("_word").agg(F.count("*").alias("_titles"))
    index = each.join(usual, "_word").groupBy("words", "contained_title", "_weight").agg(
        F.min(F.struct("_titles", "_word"))["_word"].alias("_word")).withColumnRenamed("words", "contained_words")
    asked = listed.select("job_title", "words", F.explode(F.array_distinct(F.split("words", " "))).alias("_word"))
    inside = F.contains(F.concat(F.lit(" "), "words", F.lit(" ")), F.concat(F.lit(" "), "contained_words", F.lit(" ")))
    found = asked.join(index, "_word").where(inside)
    order = F.struct(F.size(F.split("contained_words", " ")), "_weight", "contained_words")
    best = F.max_by(F.struct("contained_title", "contained_words"), order).alias("best")
    return found.groupBy("job_title").agg(best).select("job_title", "best.*")


STAGES = ["k_exact", "k_norm", "k_bare", "k_base"]


def match_titles(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Per distinct listing title: its canonical title (NULL if none), the stage that matched, rows, contained_title.

    ``contained_title`` is the longest title of the dataset whose words the
    listing title holds side by side (see ``contained_titles``), NULL if none.
    """
    listed = listings.where(F.col("job_title").isNotNull()).groupBy("job_title").agg(
        F.count(F.lit(1)).alias("rows")
    )
    canon = history.where(F.col("job_title").isNotNull()).groupBy("job_title").agg(
        F.count(F.lit(1)).alias("_weight")
    )
    spellings = canon.withColumn("_norm", normalize_text(F.col("job_title"))).groupBy("_norm")
    canon = spellings.agg(F.max_by("job_title", F.struct("_weight", "job_title")).alias("job_title"),
                          F.sum("_weight").alias("_weight"))
    # Each side's keys feed four joins; checkpointing them runs the Unicode
    # normalization once per distinct title instead of once per join.
    shared_root(listings.sparkSession)
    canon_keys = title_keys(canon.select("job_title", "_weight")).checkpoint()
    out = title_keys(listed).checkpoint()
    for i, stage in enumerate(STAGES):
        best = canon_keys.where(F.col(stage).isNotNull() & (F.col(stage) != "")).groupBy(stage).agg(
            F.max(F.struct("_weight", F.col("job_title"))).alias("_best")
        ).select(F.col(stage).alias(f"_key{i}"), F.col("_best.job_title").alias(f"_canon{i}"))
        out = out.join(best, out[stage] == best[f"_key{i}"], "left").drop(f"_key{i}")
    canonical = F.coalesce(*[F.col(f"_canon{i}") for i in range(len(STAGES))])
    rule = F.coalesce(*[F.when(F.col(f"_canon{i}").isNotNull(), F.lit(s[2:])) for i, s in enumerate(STAGES)])
    matched = out.select("job_title", canonical.alias("canonical_title"), rule.alias("match_rule"), "rows")
    contained = contained_titles(worded(listings), worded(history)).drop("contained_words")
    return matched.join(contained, "job_title", "left")
