"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens.  Where a token of each ends at
the same byte, a group of tokens closes: inside it the two cut differently.

A part of a text is a ``Fragment``: the tokens of both kinds that end in one range
of its bytes, dealt into groups.  Its first group may have begun before the range
and its last may end behind it.  Joining two neighbours closes the group between
them.  Joining is associative, so parts of a very long text are tokenized by
different tasks and their fragments joined in pairs, pairs of pairs and so on.
Texts of ordinary length are one fragment, made where they are read.

How often two tokens overlap in the corpus is counted by blocks of documents.
Each block asks once for each pair of tokens that it holds, however many of its
documents hold it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.llm.packing import load_encoding, token_ids
from wagelake.sources.tables import land

#: Bytes of a text from which its parts are tokenized apart, and of each part.
PART = 64 << 10
#: Fragments joined by one task in a round.
FAN = 16
#: Tokens of the documents that one block holds.
BLOCK = 1 << 19
#: Texts that a task has as lists of words at a time.
SPLIT = 256
#: Words whose tokens a task remembers from one batch of texts to the next, and words tokenized together.
REMEMBERED, LEARNED = 1 << 19, 1 << 12
#: Both tokenizers begin a new token at a single space before a letter or digit.
WORD_START = re.compile(r"(?<=\S) (?=\w)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class Fragment(NamedTuple):
    """Token ids of both kinds, and how many of each every group has; the first and the last group are open."""

    a: np.ndarray
    b: np.ndarray
    in_a: np.ndarray
    in_b: np.ndarray

    def __add__(self, after: Fragment) -> Fragment:
        return Fragment(np.concatenate([self.a, after.a]), np.concatenate([self.b, after.b]),
                        _seam(self.in_a, after.in_a), _seam(self.in_b, after.in_b))


def _seam(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.concatenate([left[:-1], [left[-1] + right[0]], right[1:]])


NOTHING = Fragment(*[np.zeros(0, np.int32)] * 2, *[np.zeros(1, np.int32)] * 2)


def grouped(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """The fragment of tokens that end at these bytes."""
    if not len(a) or not len(b):
        return Fragment(a, b, np.array([len(a)], np.int32), np.array([len(b)], np.int32))
    ends = np.zeros(max(a_ends[-1], b_ends[-1]) + 1, bool)
    ends[a_ends] = True
    b_common = np.flatnonzero(ends[b_ends]) + 1
    a_common = np.searchsorted(a_ends, b_ends[b_common - 1]) + 1
    return Fragment(a, b, *(np.diff(x, prepend=0, append=len(y)).astype(np.int32) for x, y in ((a_common, a), (b_common, b))))


class Ragged:
    """Number lists of different lengths, one behind the other."""

    def __init__(self):
        self.values, self.starts, self.sizes = (np.zeros(0, np.int32) for _ in range(3))

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(sizes) - sizes])
        self.sizes, self.values = np.concatenate([self.sizes, sizes]), np.concatenate([self.values, values.astype(np.int32)])

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The lists of these rows joined."""
        sizes = self.sizes[rows]
        return self.values[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - self.starts[rows], sizes)]


class Tokenizers:
    """A byte-level BPE (A) and a piece model (B); each text is read with a space before it.

    Both begin a new token at each word that ``WORD_START`` finds, so a word has
    the same tokens wherever it stands, and is tokenized once while remembered.
    """

    def __init__(self, ranks_file: str, piece_file: str):
        self.ranks_file, bytes_bpe = ranks_file, load_encoding(ranks_file)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a_sizes = np.array([len(bytes_bpe.decode_single_token_bytes(i)) for i in range(bytes_bpe.n_vocab)])
        found = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in found]
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        self.spelled = [f"{i}{m}" for n, marks in ((len(self.a_sizes), ",|"), (len(found), ",;")) for i in range(n) for m in marks]
        self.b_spelled = 2 * len(self.a_sizes)
        self.forget()

    def forget(self) -> None:
        # A new word gets the next number when it is first looked up.
        self.known: dict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.table, self.lost, self.rows = [Ragged() for _ in Fragment._fields], np.zeros(0, bool), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        text = " ".join(words)
        data, b = b" " + text.encode(), np.array(self.pieces.encode(text), np.int32)
        lost = b"".join([self.b_bytes[i] for i in b.tolist()]) != data
        if lost and len(words) > 1:
            self._learn(words[:len(words) // 2])
            self._learn(words[len(words) // 2:])
            return
        a = (b[:0] if lost else token_ids(" " + text, self.ranks_file, special=False)).astype(np.int32)
        b = b[:0] if lost else b
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        found = grouped(a, a_ends, b, b_ends)
        in_a, in_b = found.in_a[:-1], found.in_b[:-1]
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        per_word = [np.diff(np.searchsorted(x, ends, side="right"), prepend=0) for x in (a_ends, b_ends, a_ends[np.cumsum(in_a) - 1])]
        for kept, values, sizes in zip(self.table, (a, b, in_a, in_b), (*per_word, per_word[2])):
            kept.add(values, sizes)
        self.lost = np.append(self.lost, [lost] * len(words))

    def fragments(self, texts: list[str | None]) -> list[Fragment | None]:
        """The whole of each text; None if it is empty or its pieces do not give it back."""
        split = [WORD_START.split(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.forget()
        numbers = [np.array([*map(self.known.__getitem__, words)], np.int64) for words in split]
        new = list(islice(self.known, len(self.rows), None))
        # A text's first and last word may begin or end in a way that would run into a neighbour.
        apart = np.array([not (w[0].isalnum() or w[0] == "_") or w[-1].isspace() for w in new], bool)
        together, alone = np.flatnonzero(~apart).tolist(), np.flatnonzero(apart).tolist()
        self.rows = np.append(self.rows, len(self.rows) + np.argsort(together + alone))
        for i in range(0, len(together), LEARNED):
            self._learn([new[k] for k in together[i:i + LEARNED]])
        for k in alone:
            self._learn([new[k]])
        out = []
        for rows in (self.rows[x] for x in numbers):
            if not len(rows) or self.lost[rows].any():
                out.append(None)
            else:
                a, b, in_a, in_b = (kept.take(rows) for kept in self.table)
                out.append(Fragment(a, b, np.append(in_a, np.int32(0)), np.append(in_b, np.int32(0))))
        return out

    def cut(self, f: Fragment | None, begin: int, end: int | None) -> Fragment | None:
        """The tokens of a text that end behind byte ``begin`` and up to ``end``."""
        if f is None:
            return None
        kept = []
        for ids, sizes in ((f.a, self.a_sizes), (f.b, self.b_sizes)):
            ends = np.cumsum(sizes[ids])
            inside = slice(*np.searchsorted(ends, [begin, ends[-1] if end is None else end], side="right"))
            kept += [ids[inside], ends[inside]]
        return grouped(*kept)


@cache
def load_tokenizers(ranks_file: str, piece_file: str) -> Tokenizers:
    return Tokenizers(ranks_file, piece_file)


def byte_ranges(words: list[str], part: int) -> list[tuple[int, int, int, int | None]]:
    """Parts of a text of about ``part`` bytes: first and last word to tokenize, and the bytes of these where the part begins and ends.

    A part may begin and end inside a word, which both neighbours then
    tokenize; a word longer than a part is cut once at most.
    """
    starts = np.cumsum([0, *(len(w.encode()) + 1 for w in words)])
    edges = np.arange(part, starts[-1], part)
    inside = np.searchsorted(starts, edges, side="right") - 1
    edges, inside = (x[np.unique(inside, return_index=True)[1]].tolist() for x in (edges, inside))
    out = []
    for begin, first, end, last in zip([0, *edges], [0, *inside], [*edges, None], [*inside, len(words) - 1]):
        out.append((first, last + 1, int(begin - starts[first]), None if end is None else int(end - starts[first])))
    return out


FRAGMENT = "a binary, b binary, in_a binary, in_b binary"


def _pack(f: Fragment | None) -> list[bytes | None]:
    return [None] * 4 if f is None else [x.astype(np.int32).tobytes() for x in f]


def _unpack(values: list[bytes | None]) -> Fragment | None:
    return None if values[0] is None else Fragment(*[np.frombuffer(x, np.int32) for x in values])


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names=names)


def long_fragments(docs: DataFrame, ranks_file: str, piece_file: str, part: int = PART) -> DataFrame | None:
    """One fragment per row of ``docs`` (id, text), tokenized in parts; null for texts that the pieces do not give back.

    None if ``docs`` has no rows.
    """
    kind = docs.schema["id"].dataType.simpleString()
    names = ["id", *[c.split()[0] for c in FRAGMENT.split(", ")]]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for i in range(len(batch)):
                words = WORD_START.split(batch.column(1)[i].as_py())
                parts = [(row, k, " ".join(words[a:b]), begin, end) for k, (a, b, begin, end) in enumerate(byte_ranges(words, part))]
                given = batch.column(0).slice(i, 1).take(pa.array([0] * len(parts)))
                rest = _batch(parts, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()], ["row", "part", "text", "begin", "end"])
                yield pa.RecordBatch.from_arrays([given, *rest.columns], names=["id", *rest.schema.names])
                row += 1

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(ranks_file, piece_file)
        for batch in (b.slice(i, SPLIT) for b in batches for i in range(0, len(b), SPLIT)):
            text, begin, end = (batch.column(c).to_pylist() for c in ("text", "begin", "end"))
            found = [_pack(tokenizers.cut(*f)) for f in zip(tokenizers.fragments(text), begin, end)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "row", "part")), *[pa.array(c, pa.binary()) for c in zip(*found)]],
                                             names=["id", "row", "part", *names[1:]])

    def join(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        found = [_unpack(list(v)) for v in zip(*(parts.column(c).to_pylist() for c in names[1:]))]
        joined = None if None in [None if f is None else 0 for f in found] else sum(found[1:], found[0])
        first = parts.slice(0, 1)
        return pa.table([first.column("id"), first.column("row"), pa.array([first.column("part")[0].as_py() // FAN]),
                         *[pa.array([x], pa.binary()) for x in _pack(joined)]], names=["id", "row", "part", *names[1:]])

    parts = land(docs.mapInArrow(cut, f"id {kind}, row long, part long, text string, begin long, end long"), "text-parts")
    most = parts.agg(F.max("part")).first()[0]
    if most is None:
        return None
    schema = f"id {kind}, row long, part long, {FRAGMENT}"
    long = parts.repartition("row", "part").mapInArrow(tokenize, schema)
    while most > 0:
        long = long.groupBy("row", F.floor(F.col("part") / FAN)).applyInArrow(join, schema)
        most //= FAN
    # Landed, so that later steps don't keep the workers of this one in memory beside their own.
    return land(long.select("id", *names[1:]), "long-texts")


class Block:
    """The closed groups of many documents, and which pairs of tokens overlap in each."""

    def __init__(self, found: list[Fragment | None], tokenizers: Tokenizers):
        kept = [f for f in found if f is not None]
        # The last group of a whole text is open but empty.
        self.groups = np.array([0 if f is None else len(f.in_a) - 1 for f in found])
        self.n_a, self.n_b = (np.array([0 if f is None else len(f[k]) for f in found]) for k in (0, 1))
        a, b = (np.concatenate([f[k] for f in kept] or [np.zeros(0, np.int32)]) for k in (0, 1))
        in_a, in_b = (np.concatenate([f[k][:-1] for f in kept] or [np.zeros(0, np.int32)]) for k in (2, 3))
        self.digests = self._digest(tokenizers, a, b, in_a, in_b)
        a_ends, b_ends = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
        # Between two neighbouring ends lies the overlap of exactly one pair.
        is_end = np.zeros((2, int(a_ends[-1]) + 1 if len(a) else 1), bool)
        is_end[0, a_ends] = is_end[1, b_ends] = True
        closed = is_end[:, is_end.any(0)]
        at_a, at_b = np.cumsum(closed, axis=1) - closed
        pairs = a[at_a].astype(np.int64) << 32 | b[at_b]
        owner = np.repeat(np.arange(len(found)), self.n_a)[at_a]
        self.n_links = np.bincount(owner, minlength=len(found))
        self.pairs, link = np.unique(pairs, return_inverse=True)
        held, self.times = np.unique(owner * max(len(self.pairs), 1) + link, return_counts=True)
        self.owner, self.link = np.divmod(held, max(len(self.pairs), 1))
        self.docs = np.bincount(self.link, minlength=len(self.pairs))

    def _digest(self, tokenizers: Tokenizers, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> list[str]:
        """Per document the hash of its groups, written ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        a_ends, b_ends = np.cumsum(in_a, dtype=np.int64), np.cumsum(in_b, dtype=np.int64)
        # Each id has two spellings: inside a group's list and at its end.
        a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
        a_last[a_ends - 1] = b_last[b_ends - 1] = True
        out = np.empty(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + np.repeat(b_ends - in_b, in_a)] = 2 * a + a_last
        out[np.arange(len(b)) + np.repeat(a_ends, in_b)] = 2 * b + b_last + tokenizers.b_spelled
        written = list(map(tokenizers.spelled.__getitem__, out.tolist()))
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return [hashlib.sha256("".join(written[s:e])[:-1].encode()).hexdigest() if e > s else "" for s, e in zip([0, *ends], ends)]


def align(docs: DataFrame, id: str = "doc_id", text: str = "text", ranks_file: str | None = None, piece_file: str | None = None,
          part: int = PART, block: int = BLOCK) -> DataFrame:
    """How the two tokenizations of every text lie against each other, and how usual its token pairs are.

    One row per document: its ``id``; the numbers of tokens, ``n_a`` and
    ``n_b``, of groups and of links, which are pairs of overlapping tokens;
    ``groups_sha256`` of the groups, written ``a1,a2|b1;a3|b2,b3``.  A pair counts
    the documents that hold it: ``count_sum`` adds that up over the links, and
    ``n_best`` counts the links whose pair is the most usual one of its A token.

    Null and empty texts, and texts that the piece model does not give back
    byte for byte, have no tokens: zeros and an empty hash.  Repeated rows count
    each time.  Special tokens' names in texts are ordinary text.  Other columns
    are left out.  The files default to those in the folder that the
    environment names in TOKENIZER_DIR.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    ranks_file = ranks_file or os.path.join(folder, "byte_bpe_50k.tiktoken")
    piece_file = piece_file or os.path.join(folder, "piece_bpe_32k.model")
    kind = docs.schema[id].dataType.simpleString()
    texts = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    is_long = F.coalesce(F.octet_length("text") > part, F.lit(False))
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    schema = (f"block long, ids array<{kind}>, {', '.join(f'{c} array<long>' for c in numbers)}, groups_sha256 array<string>, "
              "pairs array<long>, docs array<long>, owner binary, link binary, times binary")

    # One worker tokenizes texts and gathers them, so that no second one holds the tokenizers beside it.
    def gather_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return gather(batches, lambda batch: load_tokenizers(ranks_file, piece_file).fragments(batch.column(1).to_pylist()))

    def gather_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return gather(batches, lambda batch: [_unpack(list(v)) for v in zip(*(batch.column(c).to_pylist() for c in range(1, 5)))])

    def gather(batches: Iterator[pa.RecordBatch], read: Callable[[pa.RecordBatch], list[Fragment | None]]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(ranks_file, piece_file)
        number = TaskContext.get().partitionId() << 33
        ids, held, size = [], [], 0

        def row() -> pa.RecordBatch:
            b = Block(held, tokenizers)
            given = pa.concat_arrays(ids)
            lists = [given, *(pa.array(x, pa.int64()) for x in (b.n_a, b.n_b, b.groups, b.n_links)), pa.array(b.digests, pa.string()),
                     pa.array(b.pairs, pa.int64()), pa.array(b.docs, pa.int64())]
            blobs = [x.astype(np.int32).tobytes() for x in (b.owner, b.link, b.times)]
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), *[pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists],
                 *[pa.array([x], pa.binary()) for x in blobs]],
                names=["block", "ids", *numbers, "groups_sha256", "pairs", "docs", "owner", "link", "times"])

        for batch in (b.slice(i, SPLIT) for b in batches for i in range(0, len(b), SPLIT)):
            for i, fragment in enumerate(read(batch)):
                held.append(fragment)
                ids.append(batch.column(0).slice(i, 1))
                size += 1 if held[-1] is None else len(held[-1].a) + len(held[-1].b)
                if size >= block:
                    yield row()
                    ids, held, size, number = [], [], 0, number + 1
        if held:
            yield row()

    found = texts.where(~is_long).mapInArrow(gather_texts, schema)
    long = long_fragments(texts.where(is_long), ranks_file, piece_file, part)
    if long is not None:
        found = found.unionAll(long.mapInArrow(gather_fragments, schema))
    blocks = land(found, "aligned-blocks")
    asked = blocks.select("block", F.explode(F.arrays_zip("pairs", "docs")).alias("p")).select("block", F.col("p.pairs").alias("pair"), F.col("p.docs").alias("docs"))
    counts = land(asked.groupBy("pair").agg(F.sum("docs").alias("count")), "pair-counts")
    first = F.shiftright("pair", 32)
    best = counts.groupBy(first.alias("token")).agg(F.max("count").alias("most"))
    usual = counts.withColumn("token", first).join(best, "token").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = asked.join(usual, "pair").groupBy("block").agg(F.collect_list(F.struct("pair", "count", "best")).alias("answers"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids = batch.column("ids")[i].values
                answered = batch.column("answers")[i].values
                owner, link, times = (np.frombuffer(batch.column(c)[i].as_py(), np.int32) for c in ("owner", "link", "times"))
                sums, bests = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
                if len(link):
                    pair, count, is_best = (answered.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                    order = np.argsort(pair)
                    np.add.at(sums, owner, times * count[order][link])
                    np.add.at(bests, owner, times * is_best[order][link])
                yield pa.RecordBatch.from_arrays(
                    [ids, *(batch.column(c)[i].values for c in numbers), pa.array(bests), pa.array(sums), batch.column("groups_sha256")[i].values],
                    names=["id", *numbers, "n_best", "count_sum", "groups_sha256"])

    rows = blocks.drop("pairs", "docs").join(answers, "block", "left").mapInArrow(
        score, f"id {kind}, {', '.join(f'{c} long' for c in [*numbers, 'n_best', 'count_sum'])}, groups_sha256 string")
    return rows.withColumnRenamed("id", id)
