"""Removing passages that an earlier document already holds.

A window of consecutive words repeats if it also stands in a document of a
smaller id.  Every window has an anchor, the least hash among the short word
runs inside it, so equal windows have equal anchors.  Spark counts the anchors;
windows whose anchor stands in one document only are unique and go no further.

The rest are cut into passages by the first document that holds their anchor, and
by the part of it where the anchor stands, so that long documents spread too.
That part's passages are the reference shard of all later ones: a task builds
a suffix automaton of the shard, streams the passages through it in the order of
their documents, and takes the matching statistics, the length of the longest
match that ends at each word.  Where it reaches the window's length the
window repeats; passages that bring something new extend the automaton.

Shards travel with their passages instead of being broadcast, because together
they grow with the corpus.  An anchor that very many documents share, such as a
common phrase, would overfill a shard.  Its windows are dealt out one by one, by
the hash of all their words: equal windows still meet, and only the first
document of each needs to be known.  Before that each task drops most repeats
itself, like the partial sums of an aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm.frames import without
from wagelake.llm.word_hashes import grams, hash_words

WINDOW = 13
ANCHOR = 5
#: From this many documents on, the windows of a shared anchor are compared one by one.
SHARED = 200
#: Windows of a document whose anchors go to one shard.
PART = 512
#: Windows of shared anchors that a task remembers at a time.
SEEN = 1 << 18


class SuffixAutomaton:
    """All runs of words of the sequences added so far."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _target(self, state: int, word: int) -> int:
        """The state that ``word`` leads to, cut off to hold runs one word longer than ``state``'s."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        cut = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = cut
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = cut
            state = self.link[state]
        return cut

    def add(self, words: Iterable[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._target(last, word)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._target(state, word)
            last = new

    def matches(self, words: Iterable[int]) -> list[int]:
        """For each word the length of the longest known run that ends there."""
        state, length, found = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            found.append(length)
        return found


def runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).view(np.int8)))
    return zip(edges[::2].tolist(), edges[1::2].tolist())


class Shard:
    """Tells passages, given in the order of their documents, what earlier documents hold of them."""

    def __init__(self, window: int):
        self.window, self.known = window, SuffixAutomaton()
        self.document, self.new = None, []

    def take(self, document: int, words: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
        """Spans of words in repeated windows, and in windows new to the shard."""
        if document != self.document:
            for piece in self.new:
                self.known.add(piece)
            self.document, self.new = document, []
        repeats = np.array(self.known.matches(words)[self.window - 1:]) >= self.window
        old = [(a, b + self.window - 1) for a, b in runs(repeats)]
        new = [(a, b + self.window - 1) for a, b in runs(~repeats)]
        self.new += [words[a:b] for a, b in new]
        return old, new


def window_anchors(hashes: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """The anchor of every window: the least hash of its runs of ``anchor`` words."""
    runs_of = grams(hashes, anchor)
    count, width = len(hashes) - window + 1, window - anchor + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    least, have = runs_of, 1
    while have < width:
        step = min(have, width - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    return least


#: ``words`` holds the hashes of a passage, only the anchor for a single window, and null for a span known to repeat.
PASSAGE = "shard long, rank long, body long, start long, end long, words binary"


def _passages(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 5 + [pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(x), t) for x, t in zip(zip(*rows), types)], names=[c.split()[0] for c in PASSAGE.split(", ")])


def repeated_spans(docs: DataFrame, text: str = "text", window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Spans (rank, body, start, end), in words, that repeated windows cover in ``docs`` (rank, body, row).

    ``row`` is a struct that holds ``text``.  It is read whole, so that the
    caller's own join of ``docs`` on ``rank`` can use the same shuffle.
    """
    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(window_anchors(hash_words((t.as_py() or "").encode())[0], window, anchor), return_index=True)
                     for t in batch.column(1)]
            sizes = [len(x) for x, _ in found]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([x for x, _ in found]).view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), sizes)),
                pa.array(np.concatenate([at for _, at in found]) // PART, pa.int64()),
            ], names=["anchor", "rank", "part"])

    def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, int], int] = {}
        for batch in batches:
            rows = []
            texts = batch.column(2).field(text)
            for rank, body, own_text, known in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, batch.column(3)):
                hashes = hash_words((own_text.as_py() or "").encode())[0]
                anchors = window_anchors(hashes, window, anchor).view(np.int64)
                if not len(anchors):
                    continue
                fields = known.values
                keys, shards, many = (fields.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                order = np.argsort(keys)
                at = order[np.minimum(np.searchsorted(keys, anchors, sorter=order), len(keys) - 1)]
                held = keys[at] == anchors
                hot = many[at] & held
                shard = np.where(hot, grams(hashes, window).view(np.int64), np.where(held, shards[at], 0))
                cuts = np.flatnonzero((shard[1:] != shard[:-1]) | (hot[1:] != hot[:-1]) | (held[1:] != held[:-1])) + 1
                starts = np.concatenate([[0], cuts])
                ends, repeats = [*cuts.tolist(), len(shard)], np.zeros(len(shard), bool)
                for a, b, own, key, is_held, is_hot in zip(starts.tolist(), ends, *(x[starts].tolist() for x in (shard, anchors, held, hot))):
                    if is_hot:
                        if len(seen) >= SEEN:
                            seen.clear()
                        if seen.setdefault((key, own), rank) < rank:
                            repeats[a:b] = True
                        else:
                            rows.append((own, rank, body, a, b + window - 1, key.to_bytes(8, "little", signed=True)))
                    elif is_held:
                        rows.append((own, rank, body, a, b + window - 1, hashes[a:b + window - 1].tobytes()))
                rows += [(rank, rank, body, a, b + window - 1, None) for a, b in runs(repeats)]
            if rows:
                yield _passages(rows)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, shard, first = None, None, {}
        for batch in batches:
            rows = []
            for own, rank, body, start, end, words in zip(*(c.to_pylist() for c in batch.columns)):
                if own != current:
                    current, shard, first = own, Shard(window), {}
                if words is None:
                    rows.append((own, rank, body, start, end, None))
                elif len(words) == 8:
                    if first.setdefault(words, rank) < rank:
                        rows.append((own, rank, body, start, end, None))
                else:
                    old, _ = shard.take(rank, np.frombuffer(words, np.uint64).tolist())
                    rows += [(own, rank, body, start + s, start + e, None) for s, e in old]
            if rows:
                yield _passages(rows)

    anchors = docs.select("rank", F.col("row")[text].alias("text")).mapInArrow(find_anchors, "anchor long, rank long, part long")
    same = Window.partitionBy("anchor")
    held = anchors.withColumns({
        "first": F.min(F.struct("rank", "part")).over(same), "last": F.max("rank").over(same),
        "many": F.count("*").over(same) >= SHARED})
    # Shards that share a number by chance only know more earlier passages.
    shard = F.when(F.col("first.part") == 0, F.col("first.rank")).otherwise(F.xxhash64("first.rank", "first.part"))
    known = held.where("first.rank < last").groupBy("rank").agg(
        F.collect_list(F.struct("anchor", shard.alias("shard"), "many")).alias("known"))
    passages = docs.join(known, "rank").select("rank", "body", "row", "known").sortWithinPartitions("rank").mapInArrow(cut_passages, PASSAGE)
    return passages.repartition("shard").sortWithinPartitions("shard", "rank").mapInArrow(match, PASSAGE).select("rank", "body", "start", "end")


def cut_text(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the words in ``spans`` and the white space after them, and how many words went."""
    data = text.encode()
    _, starts, _ = hash_words(data)
    gone = np.zeros(len(starts), bool)
    for a, b in spans:
        gone[a:b] = True
    edges, parts, at = [*starts.tolist(), len(data)], [], 0
    for a, b in runs(gone):
        parts.append(data[at:edges[a]])
        at = edges[b]
    return b"".join([*parts, data[at:]]).decode(), int(gone.sum())


def _cut_texts(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for text, a, b in zip(texts, starts, ends):
        kept, removed = (text, 0) if a is None or not len(a) else cut_text(text, list(zip(a, b)))
        rows.append((kept, len((text or "").encode().split()), removed))
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with every word removed that lies in a window which an earlier document holds too.

    Windows are judged on the texts as given.  Adds ``n_words`` (before) and
    ``n_removed``; columns of these names are replaced.  A text that goes whole
    becomes empty, a null text stays null.  Rows of one id do not count as
    earlier than each other; rows without an id come last.
    """
    own = without(docs, "n_words", "n_removed")
    # The struct keeps every other column, whatever its name, out of the way of the working columns.
    ranked = own.select(
        F.coalesce(F.col(f"`{id}`").cast("long"), F.lit((1 << 63) - 1)).alias("rank"),
        F.xxhash64(F.col(f"`{text}`")).alias("body"), F.struct(*[F.col(f"`{c}`") for c in own.columns]).alias("row"))
    found = repeated_spans(ranked, text, window)
    spans = found.groupBy("rank").agg(F.collect_set(F.struct("body", "start", "end")).alias("spans"))
    here = F.filter("spans", lambda s: s["body"] == F.col("body"))
    done = F.pandas_udf(_cut_texts, "text string, n_words long, n_removed long")
    cut = ranked.join(spans, "rank", "left").select("row", done(
        F.col("row")[text], F.transform(here, lambda s: s["start"]), F.transform(here, lambda s: s["end"])).alias("cut"))
    return cut.select(
        *[(F.col("cut")["text"] if c == text else F.col("row")[c]).alias(c) for c in own.columns],
        F.col("cut")["n_words"].alias("n_words"), F.col("cut")["n_removed"].alias("n_removed"),
    )
