"""Links between all values within a distance, found cell by cell.

A partition of the space gives every value one home cell and lets it visit the
other cells that hold values within the distance.  Cells with many values are
split into blocks.  A task keeps the home values of one block and streams the
visitors past them, so its memory is bounded whatever the number of visitors,
and it reports sums and a spanning set of links, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs that are compared in one array operation.
TILE = 1 << 21

#: Gives, for values in an array, parts (cell, positions, whether the cell is their home).
Placer = Callable[[np.ndarray], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def block_size(total: int, least: int, most: int) -> int:
    """Home values to a block: ``least`` for few values, and from there growing with their number up to ``most``.

    A value visits most blocks of its cell, so blocks of a fixed size would
    let the copies of each value grow as fast as the number of values.  Here
    ten times the values make two and a half times the copies, and the blocks
    still grow in number, so that more tasks share the work.
    """
    return int(min(most, least * max(1.0, total / (64 * least)) ** 0.6))


class Blocks:
    """Numbers the blocks of cells, given how many home values each cell expects."""

    def __init__(self, expected: list[float], most: int):
        self.parts = [max(1, int(-(-n // most))) for n in expected]
        self.first = np.concatenate([[0], np.cumsum(self.parts)]).tolist()

    @property
    def number(self) -> int:
        return self.first[-1]

    def spread(self, cell: int, rows: np.ndarray, home: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, bool]]:
        """Home values go to the block that their key names, and visit those before it; visitors see every block."""
        parts = self.parts[cell]
        own = keys[rows] % np.uint64(parts)
        for part in range(parts):
            block = self.first[cell] + part
            yield block, rows[home & (own == part)], False
            yield block, rows[~home | (own > part)], True


def _join(root: np.ndarray, members: np.ndarray) -> None:
    """Put the members of one group under their least root."""
    roots = root[members]
    while (above := root[roots]).tolist() != roots.tolist():
        roots = above
    root[roots] = root[members] = roots.min()


def _links(ids: np.ndarray, others: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(others), pa.array(counts.astype(np.int64))],
                                      names=["src", "dst", "n_links"])


class _Block:
    """Home values of one block with their links so far."""

    def __init__(self, held: list[tuple[np.ndarray, ...]], near: Callable):
        self.ids, self.copies, self.values = (np.concatenate(x) for x in zip(*held))
        self.near = near
        self.root = np.arange(len(self.ids))
        self.counts = np.zeros(len(self.ids))
        for at, near_home in self._tiles(self.values):
            near_home[np.arange(len(near_home)), np.arange(at, at + len(near_home))] = False
            rows = np.flatnonzero(near_home.any(1))
            found = near_home[rows]
            self.counts[at + rows] = found @ self.copies
            for i, own in zip(rows.tolist(), found):
                _join(self.root, np.append(np.flatnonzero(own), at + i))

    def _tiles(self, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        step = max(1, TILE // len(self.ids))
        for at in range(0, len(values), step):
            yield at, self.near(values[at:at + step], self.values)

    def meet(self, ids: np.ndarray, copies: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at, near in self._tiles(values):
            rows = np.flatnonzero(near.any(1))
            if len(rows):
                found = near[rows]
                self.counts += copies[at + rows] @ found
                for own in found:
                    _join(self.root, np.flatnonzero(own))
                yield _links(ids[at + rows], self.ids[found.argmax(1)], found @ self.copies)

    def end(self) -> pa.RecordBatch:
        linked = np.flatnonzero(self.counts)
        root = self.root[linked]
        while (above := self.root[root]).tolist() != root.tolist():
            root = above
        return _links(self.ids[linked], self.ids[root], self.counts[linked])


def links_within(values: DataFrame, place: Placer, blocks: Blocks, near: Callable[[np.ndarray, np.ndarray], np.ndarray],
                 read: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Rows (src, dst, n_links) over ``values`` (id, copies, value), where ``id`` is a unique long.

    ``near`` tells for two arrays of values which pairs are linked, ``read``
    turns an Arrow column of values into such an array.  The ``n_links`` of an
    id sum to the copies of all values linked with it, and the rows connect
    what the links connect.
    """
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            array, keys = read(batch.column(2)), batch.column(0).to_numpy().view(np.uint64)
            keys = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            for cell, rows, home in place(array):
                for block, chosen, visits in blocks.spread(cell, rows, home, keys):
                    if n := len(chosen):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(n, block)), pa.array(np.full(n, visits)), *batch.take(pa.array(chosen)).columns],
                            names=["block", "visits", "id", "copies", "value"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, block = None, [], None
        for batch in batches:
            numbers, visits = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((numbers[1:] != numbers[:-1]) | (visits[1:] != visits[:-1])) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(numbers)]):
                if numbers[start] != at:
                    if held:
                        yield (block or _Block(held, near)).end()
                    at, held, block = numbers[start], [], None
                part = batch.slice(start, end - start)
                own = part.column(2).to_numpy(), part.column(3).to_numpy().astype(np.float64), read(part.column(4))
                if not visits[start]:
                    held.append(own)
                elif held:
                    block = block or _Block(held, near)
                    yield from block.meet(*own)
        if held:
            yield (block or _Block(held, near)).end()

    kind = values.schema["value"].dataType.simpleString()
    routed = values.select("id", F.col("copies").cast("long"), "value").mapInArrow(
        route, f"block long, visits boolean, id long, copies long, value {kind}")
    dealt = routed.repartition(min(2 * blocks.number, 10_000), "block").sortWithinPartitions("block", "visits")
    return dealt.mapInArrow(compare, "src long, dst long, n_links long")
