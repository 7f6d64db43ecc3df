"""Mining phrases whose words stand together more often than chance has it.

A phrase can only be frequent if its first and its last words are, one fewer
each.  So phrases are counted by length: the frequent ones of one length are
broadcast as a double-array trie, and each task walks all places of its texts
through it at once.  Where a frequent phrase starts at a place and another at the
next, the two make a candidate.  Tasks count their candidates, Spark adds the
counts up, and those that reach the threshold make the next trie.

A trie holds a bounded number of phrases.  More of them are dealt out over several
tries, each with its own pass over the texts.  A trie then cannot tell whether a
candidate's last words are frequent too, so more candidates are counted; the
result is the same.

Words are told apart by 64-bit hashes of language and word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm.phrase_trie import build_trie
from wagelake.llm.word_hashes import byte_table, hash_words, mix
from wagelake.sources.tables import land

LEAST, LONGEST, TOP = 100, 5, 2000
#: Phrases in one broadcast trie; about 60 bytes each.
TRIE_PHRASES = 1 << 20
#: Bytes of text that a task counts at a time.
BLOCK = 16 << 20
NO_LANGUAGE = "und"
#: No phrase reaches across these.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK, _SPACE = byte_table(BREAKS), byte_table(BREAKS + b" \t")


@cache
def _language_hash(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


class Block:
    """The words of some texts: their hashes, where they lie, and whether each continues the piece of the one before."""

    def __init__(self, texts: list[bytes], langs: list[str]):
        self.text, self.langs = b"\n".join(texts), langs
        hashes, self.starts, self.ends = hash_words(self.text, lower=True, space=_SPACE)
        sizes = np.diff(np.searchsorted(self.starts, np.cumsum([0, *(len(t) + 1 for t in texts)])))
        self.owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        self.words = mix(hashes ^ np.repeat(np.array([_language_hash(x) for x in langs], np.uint64), sizes))
        breaks = np.cumsum(_BREAK[np.frombuffer(self.text, np.uint8)].astype(np.uint32), dtype=np.uint32)
        self.joined = np.zeros(len(self.words), bool)
        self.joined[1:] = breaks[self.starts[1:]] == breaks[self.starts[:-1]]


def _by_block(count: Callable[[Block], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, langs, held = [], [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts.append((text.as_py() or "").encode())
                langs.append(NO_LANGUAGE if lang is None else lang)
                held += len(texts[-1])
                if held >= BLOCK:
                    yield count(Block(texts, langs))
                    texts, langs, held = [], [], 0
        if texts:
            yield count(Block(texts, langs))
    return run


def _count_words(block: Block) -> pa.RecordBatch:
    words, first, n = np.unique(block.words, return_index=True, return_counts=True)
    spelled = [block.text[a:b].lower() for a, b in zip(block.starts[first].tolist(), block.ends[first].tolist())]
    langs = pa.array(block.langs, pa.string()).take(pa.array(block.owner[first]))
    return pa.RecordBatch.from_arrays([langs, pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(words.view(np.int64)), pa.array(n)],
                                      names=["lang", "phrase", "word", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each word by language, with its hash ``word``, for ``docs`` (lang, text)."""
    counted = docs.mapInArrow(_by_block(_count_words), "lang string, phrase string, word long, n long")
    return counted.groupBy("lang", "phrase", "word").agg(F.sum("n").alias("n"))


def _extensions(docs: DataFrame, phrases: DataFrame, whole: bool) -> DataFrame:
    """Occurrences ``n`` of each phrase ``head`` of one trie followed by ``word``; with ``whole`` the trie holds all phrases."""
    rows = phrases.select("id", "words").toArrow()
    if not len(rows):
        return docs.sparkSession.createDataFrame([], "head long, word long, n long")
    words = rows.column("words").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
    shared = docs.sparkSession.sparkContext.broadcast((build_trie(words), rows.column("id").to_numpy()))

    def count(block: Block) -> pa.RecordBatch:
        trie, ids = shared.value
        words = trie.index.find(block.words)
        found = trie.advance(words, block.joined)
        places = np.flatnonzero(found[:-trie.depth] >= 0)
        places = places[block.joined[places + trie.depth]]
        if whole:
            places = places[found[places + 1] >= 0]
            last, rank = trie.index.words, words[places + trie.depth]
        else:
            last, rank = np.unique(block.words[places + trie.depth], return_inverse=True)
        pairs, n = np.unique(found[places] * max(len(last), 1) + rank, return_counts=True)
        head, word = np.divmod(pairs, max(len(last), 1))
        return pa.RecordBatch.from_arrays([pa.array(ids[head]), pa.array(last[word].view(np.int64)), pa.array(n)],
                                          names=["head", "word", "n"])

    return docs.mapInArrow(_by_block(count), "head long, word long, n long")


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int = LEAST, longest: int = LONGEST,
                     trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """Every phrase (lang, phrase, size, n) of up to ``longest`` words that occurs at least ``least`` times.

    ``docs`` has lang and text; ``words`` is what ``count_words`` returns for them.
    """
    known = land(words.where(F.col("n") >= least).withColumns(
        {"id": F.monotonically_increasing_id(), "words": F.array("word")}), "phrases-1")
    levels = [known]
    for size in range(2, longest + 1):
        before = levels[-1]
        tries = -(-before.count() // trie_phrases)
        if not tries:
            break
        dealt = F.pmod(F.xxhash64("id"), F.lit(tries))
        counted = _extensions(docs, before.where(dealt == 0), tries == 1)
        for i in range(1, tries):
            counted = counted.unionAll(_extensions(docs, before.where(dealt == i), False))
        enough = land(counted.groupBy("head", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least), f"extensions-{size}")
        head = before.select(F.col("id").alias("head"), "lang", F.col("phrase").alias("start"), F.col("words").alias("first"))
        grown = enough.join(head, "head").join(known.select("word", F.col("phrase").alias("last")), "word")
        levels.append(land(grown.select(
            "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "word", "n", F.monotonically_increasing_id().alias("id"),
            F.concat("first", F.array("word")).alias("words")), f"phrases-{size}"))
    out = [x.select("lang", "phrase", F.size("words").alias("size"), "n") for x in levels]
    for x in out[1:]:
        out[0] = out[0].unionAll(x)
    return out[0]


def _weakest_cut(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase of two words or more with the cut into two parts that scores lowest."""
    parts, at = F.split("phrase", " "), F.col("cut")
    cuts = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(
        F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "*", F.array_join(F.slice(parts, F.lit(1), at), " ").alias("left"),
        F.array_join(F.slice(parts, at + 1, F.col("size") - at), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Products of counts pass 64 bits; decimals of 38 digits hold them exactly.
    scored = cuts.join(totals, "lang").withColumn("score", F.expr(
        "(CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(18, 0))) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(18, 0)))"))
    best = scored.groupBy("lang", "phrase", "size", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "size", "a", "n", "best.l", "best.r", "best.score")


def mine_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST,
                      top: int = TOP, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    A phrase is 2 to ``longest`` words without one of ``BREAKS`` between them,
    A-Z in lower case, that occur together ``a >= least`` times, overlaps
    included.  Cut into two parts that occur ``l`` and ``r`` times among ``n``
    words, it scores ``1000 a n / (l r)``, rounded down; its lowest-scoring cut
    counts, the earliest of equal ones.  A phrase that occurs only inside a
    longer one is left out.  Rank 1 is the highest score; ties go to the greater
    ``a``, then to the phrase first in byte order.

    A null language is ``und``; null and empty texts hold no words; repeated
    rows count each time; very long texts are counted whole.  Other columns are
    not read.  An empty table gives no phrases.
    """
    own = docs.select(F.col(f"`{lang}`").cast("string").alias("lang"), F.col(f"`{text}`").alias("text"))
    words = land(count_words(own), "word-counts")
    phrases = land(frequent_phrases(own, words, least, longest, trie_phrases), "phrases")
    scored = _weakest_cut(phrases, words.groupBy("lang").agg(F.sum("n").alias("n")))
    longer, parts = phrases.where("size > 2"), F.split("phrase", " ")
    inside = longer.select("lang", "n", F.explode(F.array(
        F.array_join(F.slice(parts, F.lit(1), F.col("size") - 1), " "), F.array_join(F.slice(parts, F.lit(2), F.col("size") - 1), " "),
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    own_right = scored.join(inside, ["lang", "phrase"], "left").where("within IS NULL OR within < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = own_right.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
