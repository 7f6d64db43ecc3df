"""Packing token sequences into training windows by best-fit decreasing.

Documents are tokenized and packed where they are read: a task gathers a group
of documents, cuts those longer than a window into full windows and a rest, and
places the rests, longest first, each into the tightest open window that still
holds it.  No rows are shuffled, a task holds one group at a time, and a lost
task is simply run again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

WINDOW = 2048
END_ID = 1
#: Tokens that a task packs together; a few thousand windows, so that nearly every rest finds its fit.
GROUP_TOKENS = 8_000_000
#: Stands for one token wherever a text holds it; its id follows those of the vocabulary.
TEXT_END = "<|endoftext|>"
#: How the byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """A byte-level BPE from a file of lines ``base64-token rank``, and the end-of-text token."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={TEXT_END: max(ranks.values()) + 1})


@cache
def _patient_tokenizer(ranks_file: str) -> Tokenizer:
    """The same vocabulary for the slower library, from the ``.json`` file beside the ranks."""
    return Tokenizer.from_file(f"{os.path.splitext(ranks_file)[0]}.json")


def token_ids(text: str, ranks_file: str, special: bool = True) -> np.ndarray:
    """The ids of a text; without ``special``, ``TEXT_END`` is ordinary text."""
    try:
        return load_encoding(ranks_file).encode_to_numpy(text, allowed_special={TEXT_END} if special else set(), disallowed_special=())
    except ValueError:
        # The fast library gives up on white space of about a million characters.
        patient = _patient_tokenizer(ranks_file)
        patient.encode_special_tokens = not special
        return np.array(patient.encode(text, add_special_tokens=False).ids, np.uint32)


class OpenWindows:
    """Windows with room left: a segment tree over remaining capacities says where one is open."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.open = bytearray(2 * self.size)
        self.by_room: list[list[int]] = [[] for _ in range(self.size)]

    def put(self, number: int, room: int) -> None:
        self.by_room[room].append(number)
        i = self.size + room
        while i and not self.open[i]:
            self.open[i] = 1
            i >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) of the least room that holds ``length``; None if there is none."""
        i = self.size + length
        if not self.open[i]:
            while i & 1 or not self.open[i + 1]:
                i >>= 1
                if i <= 1:
                    return None
            i += 1
        while i < self.size:
            i = 2 * i if self.open[2 * i] else 2 * i + 1
        room = i - self.size
        number = self.by_room[room].pop()
        while i and not (self.by_room[room] if i >= self.size else self.open[2 * i] or self.open[2 * i + 1]):
            self.open[i] = 0
            i >>= 1
        return number, room


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; no piece is longer than ``window``."""
    numbers, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_windows, used = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        number, room = open_windows.take_tightest(length) or (used, window)
        used = max(used, number + 1)
        numbers[i], offsets[i] = number, window - room
        if room > length:
            open_windows.put(number, room - length)
    return numbers, offsets


def padded_length(filled: np.ndarray, window: int) -> np.ndarray:
    """Stored length of sequences: the whole window, but a power of two is left as it is."""
    return np.where(filled & (filled - 1) == 0, filled, window)


def _pack(ids: list, tokens: list[np.ndarray], id_type: pa.DataType, window: int, first_number: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of a group of documents as rows, and the number of windows used."""
    sizes = np.array([len(t) for t in tokens])
    pieces = -(-sizes // window)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
    length = np.minimum(sizes[doc] - start, window)
    number, offset = best_fit_decreasing(length, window)
    padded = padded_length(np.bincount(number, weights=length).astype(np.int64), window)
    cut = [tokens[d][s:s + n].tobytes() for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
    return pa.RecordBatch.from_arrays([
        pa.array(ids, id_type).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(cut, pa.binary()),
        pa.array(sizes[doc]), pa.array(number + first_number), pa.array(offset), pa.array(padded[number]),
    ], names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_length"]), len(padded)


def pack_documents(docs: DataFrame, ranks_file: str | None = None, id: str = "doc_id", text: str = "text",
                   window: int = WINDOW, end_id: int = END_ID, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Cut every document into pieces and place them in sequences of at most ``window`` tokens.

    One row per piece: the document's ``id``, ``start`` and ``length`` in its
    tokens, the token ``ids`` (unsigned 32-bit, little-endian), ``doc_tokens``
    with the end mark, ``sequence_id`` and ``offset`` of the piece there, and
    ``sequence_length``, to which the sequence is padded.  A null or empty text
    is the end mark alone; equal rows are packed one by one; other columns are
    left out.  ``ranks_file`` defaults to the byte-level vocabulary in the
    folder that the environment names in TOKENIZER_DIR.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0
        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for doc_id, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                encoded = token_ids(body.as_py() or "", ranks_file)
                ids.append(doc_id)
                tokens.append(np.append(encoded, np.uint32(end_id)).astype("<u4"))
                held += len(tokens[-1])
                if held >= group_tokens:
                    rows, used = _pack(ids, tokens, kind, window, number)
                    number += used
                    ids, tokens, held = [], [], 0
                    yield rows
        if ids:
            yield _pack(ids, tokens, kind, window, number)[0]

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(f"`{id}`", f"`{text}`").mapInArrow(run, (
        f"id {kind}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long, sequence_length long"
    )).withColumnRenamed("id", id)
