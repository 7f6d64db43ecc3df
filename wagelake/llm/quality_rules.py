"""Rule-based text quality: one table of thresholds compiled into a Spark projection.

Each rule bounds one measure of a text.  The measures are ratios of lengths,
symbols, stop words and lines, built from Spark functions alone, so a verdict
costs one pass over the text and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.llm.frames import text_or_empty, without, words

SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "on", "by",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "dans",
    "der", "die", "das", "und", "den", "von", "zu", "ist", "mit", "ein", "nicht", "sich",
    "el", "los", "las", "y", "en", "por", "con", "una", "se", "no", "del", "para",
]


@dataclass(frozen=True)
class Threshold:
    """Keep a text only while ``measure`` lies between ``least`` and ``most``, both included."""

    measure: str
    least: float | None = None
    most: float | None = None
    #: Texts of fewer words are not judged by this rule: their ratios say little.
    from_words: int = 0


#: Bounds that running prose keeps to; repeated words, tables, shouting and symbol noise leave them.
DEFAULT_THRESHOLDS = (
    Threshold("n_words", least=10),
    Threshold("repeat_word_ratio", most=0.2),
    Threshold("mean_word_chars", least=2, most=15),
    Threshold("symbol_ratio", most=0.1),
    Threshold("stop_word_ratio", least=0.02, from_words=50),
    Threshold("dup_line_ratio", most=0.5),
    Threshold("upper_ratio", most=0.5, from_words=20),
)


def _repeat_positions(hashes: Column) -> Column:
    """Starts, in order, of the windows whose hash occurs more than once in the sorted (hash, start) array."""
    def twin(x: Column, i: Column) -> Column:
        return F.coalesce(F.get(hashes, i)["hash"] == x["hash"], F.lit(False))

    return F.sort_array(F.transform(
        F.filter(hashes, lambda x, i: twin(x, i - 1) | twin(x, i + 1)), lambda x: x["start"]
    ))


def _covered(starts: Column, width: int) -> Column:
    """Number of positions that windows of ``width`` at the sorted ``starts`` cover together."""
    steps = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(width)), F.lit(width)))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)


def _count_of(text: Column, characters: str) -> Column:
    """How many characters of the class ``characters`` the text holds."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _ratio(a: str, b: str) -> Column:
    return F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))


def measure(docs: DataFrame, text: str = "text", repeat_window: int = 5) -> DataFrame:
    """Add the struct column ``measures``: counts and ratios of every whole text.

    ``n_repeat_words`` counts the words inside windows of ``repeat_window``
    words that occur at least twice in the text, the first occurrence included;
    ``n_dup_lines`` the lines holding a word that equal an earlier line.  A
    null or empty text has no words and ratios of 0.  Other columns pass
    through; one named ``measures`` is replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in without(docs, "measures").columns]).alias("row")
    split = docs.select(row, text_or_empty(text).alias("body")).withColumn("words", words(F.col("body")))
    last = F.size("words") - repeat_window
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    word_hashes = split.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    window_hashes = word_hashes.withColumn("windows", F.transform(
        starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(repeat_window)])))
    # Most texts repeat no window; only the others sort theirs to find which.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    hashed = window_hashes.withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^ \t\x0B\f\r]"))
    counted = hashed.withColumn("repeats", _repeat_positions(F.col("windows"))).withColumn("lines", lines).select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_of(F.col("body"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(F.col("repeats"), repeat_window), F.lit(0)).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        _count_of(F.col("body"), "A-Z").alias("n_upper"),
        _count_of(F.col("body"), "A-Za-z").alias("n_letters"),
    )
    return counted.select("row.*", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        _ratio("n_repeat_words", "n_words").alias("repeat_word_ratio"),
        _ratio("word_chars", "n_words").alias("mean_word_chars"),
        _ratio("n_symbols", "word_chars").alias("symbol_ratio"),
        _ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
        _ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        _ratio("n_upper", "n_letters").alias("upper_ratio"),
    ).alias("measures"))


def passes(thresholds: Iterable[Threshold] = DEFAULT_THRESHOLDS) -> Column:
    """The table of thresholds as one boolean expression over ``measures``."""
    def holds(t: Threshold) -> Column:
        value = F.col("measures")[t.measure]
        ok = F.lit(True)
        if t.least is not None:
            ok = ok & (value >= t.least)
        if t.most is not None:
            ok = ok & (value <= t.most)
        return ok if not t.from_words else ok | (F.col("measures")["n_words"] < t.from_words)

    return reduce(Column.__and__, map(holds, thresholds), F.lit(True))


def judge(docs: DataFrame, thresholds: Iterable[Threshold] = DEFAULT_THRESHOLDS, text: str = "text") -> DataFrame:
    """Add ``measures`` and the verdict ``kept``; columns of these names are replaced."""
    return measure(without(docs, "kept"), text).withColumn("kept", passes(thresholds))
