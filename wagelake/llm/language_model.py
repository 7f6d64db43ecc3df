"""Scoring texts with an interpolated modified Kneser-Ney model of word pairs.

Spark counts the pairs of a training corpus in shards by the hash of both words,
so that no frequent word fills a shard.  Each shard becomes a sorted array of
pair hashes with its counts in the shared folder, and so does each part of the
vocabulary, whose numbers are added up over the shards in steps of a bounded
fan-out.  Workers map these files into memory and look up
the sorted hashes of many tokens at once, so they hold only the pages they touch
and the model may exceed their memory.

A token follows the one before it; the first follows an end mark.  The model
backs off to the number of different words that a word follows, and from there
to a uniform share for each known word and one for all unknown ones.
"""

from __future__ import annotations

import io
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.llm.frames import store_of
from wagelake.llm.word_hashes import hash_words, mix
from wagelake.sources.tables import run_folder

#: Text per shard in bytes; one task merges one shard in memory.
SHARD_BYTES = 24_000_000
#: Tokens counted or scored together.
GROUP_TOKENS = 700_000
#: Rows that a shard sends on at most, however many parts the vocabulary has.
FAN = 64
MOST_TASKS = 10_000
#: Word hashes keep 48 bits, which is what is sent for each pair.
BITS = np.uint64(0xFFFFFFFFFFFF)
END = np.uint64(1)


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, A-Z in lower case, and the end mark."""
    return np.append(hash_words((text or "").encode(), lower=True)[0] & BITS, END)


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first) + second)


def pack(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack(data: list[bytes]) -> np.ndarray:
    short = np.frombuffer(b"".join(data), np.uint8).reshape(-1, 6)
    return np.pad(short, ((0, 0), (0, 2))).view("<u8").ravel()


def pack_numbers(numbers: np.ndarray) -> bytes:
    """In the fewest bytes that hold the largest of them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max()))).tobytes()


def unpack_numbers(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // size}").astype(np.int64)


def save_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array to the shared folder; a repeated task replaces the file in one step."""
    store, path = store_of(folder)
    store.create_dir(path)
    data = io.BytesIO()
    np.save(data, array)
    own = f"{path}/{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(own) as out:
        out.write(data.getbuffer())
    store.move(own, f"{path}/{name}.npy")


@lru_cache(maxsize=4096)
def map_array(folder: str, name: str) -> np.ndarray:
    """Map an array of the shared folder into memory; a shard that nothing fell into has no file and is empty.

    From a remote store it is first copied to a local file that goes once it is mapped.
    """
    store, path = store_of(folder)
    if store.get_file_info(f"{path}/{name}.npy").type == fs.FileType.NotFound:
        return np.zeros(0, np.uint64)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(f"{path}/{name}.npy", mmap_mode="r")
    with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(f"{path}/{name}.npy") as data:
        while block := data.read(1 << 22):
            copy.write(block)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


def totals_by(keys: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct keys in order with the sums of each column."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], [np.add.reduceat(c[order], starts) if len(keys) else c for c in columns]


def by_number(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each number that occurs, with its places in order."""
    order = np.argsort(numbers, kind="stable")
    found, starts = np.unique(numbers[order], return_index=True)
    return zip(found.tolist(), np.split(order, starts[1:]))


def count_pairs(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs ordered by first word, with their summed counts."""
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    starts = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])]))
    return first[starts], second[starts], np.add.reduceat(counts[order], starts)


def _groups(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[list[pa.Scalar], list[np.ndarray]]]:
    """Documents in groups of bounded size: their other column and their tokens."""
    ids, found, held = [], [], 0
    for batch in batches:
        for id, body in zip(batch.column(1 - text), batch.column(text)):
            ids.append(id)
            found.append(tokens(body.as_py()))
            held += len(found[-1])
            if held >= GROUP_TOKENS:
                yield ids, found
                ids, found, held = [], [], 0
    if ids:
        yield ids, found


def _before(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each token with the one before it."""
    every = np.concatenate(found)
    return np.concatenate([[END], every[:-1]]), every


def discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = np.maximum(counts.astype(float), 0)
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    above = [(n1, n2), (n2, n3), (n3, n4)]
    return np.array([0, *[np.clip(k + 1 - (k + 2) * y * b / a if a else (k + 1) / 2, 0.05, k + 1) for k, (a, b) in enumerate(above)]])


@dataclass(frozen=True)
class LanguageModel:
    """The files of a model and the totals that its probabilities need."""

    folder: str
    shards: int
    n_tokens: int
    n_words: int
    n_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_levels: np.ndarray

    def _find(self, kind: str, shard: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
        """The stored numbers of each key, zeros if it is unknown."""
        out = np.zeros((len(keys), width))
        order = np.lexsort((keys, shard))
        cuts = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for s in np.unique(shard).tolist():
            own = order[cuts[s]:cuts[s + 1]]
            known = map_array(self.folder, f"{kind}-keys-{s}")
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
                hit = known[at] == keys[own]
                out[own[hit]] = map_array(self.folder, f"{kind}-counts-{s}")[at[hit]].reshape(-1, width)
        return out

    def log10(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log probability of each second word after the first, that of the plain word, and whether it is known."""
        words, place = np.unique(np.concatenate([first, second]), return_inverse=True)
        stats = self._find("words", part_of(words, self.shards), words, 5)
        before, after = stats[place[:len(first)]], stats[place[len(first):]]
        both = pair_hash(first, second)
        pairs = self._find("pairs", part_of(both, self.shards), both, 1)[:, 0]
        spare = self.word_discounts @ self.word_levels / self.n_pairs if self.n_pairs else 1.0
        follows = after[:, 4]
        general = (follows - self.word_discounts[np.minimum(follows, 3).astype(int)]) / max(1, self.n_pairs) + spare / (self.n_words + 1)
        seen = np.maximum(before[:, 0], 1)
        left = np.where(before[:, 0] > 0, before[:, 1:4] @ self.pair_discounts[1:] / seen, 1)
        p = (pairs - self.pair_discounts[np.minimum(pairs, 3).astype(int)]) / seen + left * general
        base = np.log10((after[:, 0] + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1)))
        return np.log10(p), base, after[:, 0] > 0


def part_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (mix(hashes) % np.uint64(shards)).astype(np.int64)


PAIR_BLOCK = "shard int, firsts binary, sizes binary, seconds binary, counts binary"
WORD_BLOCK = "part int, origin int, words binary, numbers binary, levels array<long>"
TOTALS = ["n_tokens", "n_words", "n_pairs", *[f"pairs_{k}" for k in range(1, 5)], *[f"words_{k}" for k in range(1, 5)]]


def learn(docs: DataFrame, text: str = "text", folder: str | None = None) -> LanguageModel:
    """Train on every text of ``docs`` (null: empty) and store the model in ``folder`` or a new shared one."""
    folder = folder or run_folder(docs.sparkSession, "language-model")
    own = docs.select(F.lit(0).alias("none"), F.col(f"`{text}`").alias("text"))
    shards = max(1, -(-(own.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _groups(batches, 1):
            first, second, counts = count_pairs(*_before(found), np.ones(sum(map(len, found)), np.int64))
            for shard, mine in by_number(part_of(pair_hash(first, second), shards)):
                words, sizes = np.unique(first[mine], return_counts=True)
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "firsts": pack(words), "sizes": pack_numbers(sizes),
                    "seconds": pack(second[mine]), "counts": pack_numbers(counts[mine]),
                }], pa.schema([("shard", pa.int32()), *[(c, pa.binary()) for c in ("firsts", "sizes", "seconds", "counts")]]))

    def deal_words(words: np.ndarray, numbers: np.ndarray, levels: list[int], origin: int, width: int) -> pa.Table:
        """One row for every ``width`` parts of the vocabulary that hold any of the words."""
        rows = [{"part": part, "origin": origin, "words": pack(words[mine]), "numbers": pack_numbers(numbers[mine]),
                 "levels": [0] * 4} for part, mine in by_number(part_of(words, shards) // width)]
        rows[0]["levels"] = levels
        return pa.Table.from_pylist(rows, pa.schema([
            ("part", pa.int32()), ("origin", pa.int32()), ("words", pa.binary()), ("numbers", pa.binary()),
            ("levels", pa.list_(pa.int64()))]))

    def add_up(group: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """The words of all rows with the sums of their numbers."""
        words = group["words"].to_pylist()
        numbers = [unpack_numbers(x, 5 * len(w) // 6).reshape(-1, 5) for x, w in zip(group["numbers"].to_pylist(), words)]
        words, sums = totals_by(unpack(words), list(np.concatenate(numbers).T))
        return words, np.stack(sums, axis=1), np.array(group["levels"].to_pylist()).sum(0).tolist()

    def merge_pairs(group: pa.Table) -> pa.Table:
        def read(column: str, of: str) -> np.ndarray:
            return np.concatenate([unpack_numbers(x, len(w) // 6) for x, w in zip(group[column].to_pylist(), group[of].to_pylist())])

        first = np.repeat(unpack(group["firsts"].to_pylist()), read("sizes", "firsts"))
        first, second, counts = count_pairs(first, unpack(group["seconds"].to_pylist()), read("counts", "seconds"))
        shard, keys = group["shard"][0].as_py(), pair_hash(first, second)
        order = np.argsort(keys)
        save_array(folder, f"pairs-keys-{shard}", keys[order])
        save_array(folder, f"pairs-counts-{shard}", counts[order].astype(np.min_scalar_type(int(counts.max()))))
        one, none = np.ones(len(first), np.int64), np.zeros(len(first), np.int64)
        words, numbers = totals_by(np.concatenate([first, second]), [np.concatenate(x) for x in (
            (counts, none), (counts == 1, none), (counts == 2, none), (counts > 2, none), (none, one))])
        levels = [int((counts == k).sum()) for k in range(1, 5)]
        return deal_words(words, np.stack(numbers, axis=1), levels, shard // FAN, widths[0])

    def split_into(width: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: deal_words(*add_up(group), group["origin"][0].as_py() // FAN, width)

    def merge_words(group: pa.Table) -> pa.Table:
        words, table, levels = add_up(group)
        part = group["part"][0].as_py()
        save_array(folder, f"words-keys-{part}", words)
        save_array(folder, f"words-counts-{part}", table.astype("<u4" if table.max(initial=0) < 1 << 32 else "<u8"))
        follows = table[:, 4]
        values = [int(table[:, 0].sum()), len(words), int(follows.sum()), *levels, *[int((follows == k).sum()) for k in range(1, 5)]]
        return pa.table({name: pa.array([v]) for name, v in zip(TOTALS, values)})

    widths = [1]
    while widths[0] * FAN < shards:
        widths.insert(0, widths[0] * FAN)
    tasks = min(shards, MOST_TASKS)  # Each merges its own shards; by hash some would get several and others none.
    stats = own.mapInArrow(count, PAIR_BLOCK).repartitionById(tasks, "shard").groupBy("shard").applyInArrow(merge_pairs, WORD_BLOCK)
    for width in widths[1:]:
        stats = stats.groupBy("part", "origin").applyInArrow(split_into(width), WORD_BLOCK)
    totals = stats.repartitionById(tasks, "part").groupBy("part").applyInArrow(merge_words, ", ".join(f"{c} long" for c in TOTALS))
    found = np.array([x or 0 for x in totals.agg(*[F.sum(c) for c in TOTALS]).first()], np.int64)
    n_tokens, n_words, n_pairs = found[:3].tolist()
    words = found[7:]
    levels = np.array([0, words[0], words[1], n_words - words[0] - words[1]])
    return LanguageModel(folder, shards, n_tokens, n_words, n_pairs, discounts(found[3:7]), discounts(words), levels)


def score(docs: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_tokens``, ``n_known`` and the log10 probability of the whole text.

    ``score`` is the model's and ``base_score`` that of smoothed word counts
    alone.  A null or empty text is the end mark alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _groups(batches, 1):
            starts = np.cumsum([0, *[len(t) for t in found[:-1]]])
            p, base, known = model.log10(*_before(found))
            yield pa.RecordBatch.from_arrays([
                pa.array([i.as_py() for i in ids], kind), pa.array([len(t) for t in found]),
                pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(p, starts)),
            ], names=["id", "n_tokens", "n_known", "base_score", "score"])

    own = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    kind = own.limit(0).toArrow().schema.field("id").type
    return own.mapInArrow(
        run, f"id {docs.schema[id].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double"
    ).withColumnRenamed("id", id)
