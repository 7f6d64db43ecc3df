"""A double-array trie of word sequences that numpy walks from all places of a text at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Places tried at once for the children of a node.
TRIES = 512


class WordIndex(NamedTuple):
    """The places of word hashes in an ascending array of them.

    Hashes are spread evenly, so their leading bits say nearly where they are:
    ``first`` has for each value of the leading bits the first place to look at.
    """

    words: np.ndarray
    first: np.ndarray
    shift: np.uint64

    def find(self, words: np.ndarray) -> np.ndarray:
        """The place of each of these, or -1."""
        at = self.first[words >> self.shift]
        found = np.where(self.words[at] == words, at, -1)
        behind = np.flatnonzero(self.words[at] < words)
        while len(behind):
            at, sought = at[behind] + 1 if len(at) == len(words) else at + 1, words[behind]
            same = self.words[at] == sought
            found[behind[same]] = at[same]
            left = self.words[at] < sought
            behind, at = behind[left], at[left]
        return found


def index_words(words: np.ndarray) -> WordIndex:
    """The index of ascending distinct hashes; at least one."""
    bits = len(words).bit_length() + 2
    shift = np.uint64(64 - bits)
    first = np.searchsorted(words, np.arange(1 << bits, dtype=np.uint64) << shift)
    # The last hash stands for all places behind the end; nothing is greater than the greatest number.
    return WordIndex(np.append(words, np.uint64((1 << 64) - 1)), first, shift)


class PhraseTrie(NamedTuple):
    """From ``state`` the word of code ``c`` leads to ``base[state] + c``, if ``check`` says that this belongs to ``state``.

    ``codes`` has the code of each word of the index; ``phrase`` is the number
    of the phrase that a state completes, or -1.
    """

    index: WordIndex
    codes: np.ndarray
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray
    depth: int

    def advance(self, words: np.ndarray, joined: np.ndarray) -> np.ndarray:
        """The number of the phrase that starts at each place of a text, or -1.

        ``words`` are places in the index.  ``joined`` says for each word
        whether it continues the piece of the word before.
        """
        codes = self.codes[words]
        places = np.flatnonzero(words >= 0)
        states = np.zeros(len(places), np.int64)
        for step in range(self.depth):
            if step:
                inside = places + step < len(words)
                places, states = places[inside], states[inside]
                known = joined[places + step] & (words[places + step] >= 0)
                places, states = places[known], states[known]
            following = self.base[states] + codes[places + step]
            right = self.check[following] == states
            places, states = places[right], following[right]
        found = np.full(len(words), -1, np.int64)
        found[places] = self.phrase[states]
        return found


class _Slots:
    """Free slots of the arrays under construction; they grow as needed."""

    def __init__(self, size: int):
        self.free, self.first = np.ones(size, bool), 1
        self.free[0] = False

    def place(self, codes: np.ndarray) -> int:
        """The least base, from the first free slot on, at which all of these ascending codes are free; takes them."""
        while not self.free[self.first]:
            self.first += 1
        base = max(self.first - int(codes[0]), 0)
        while True:
            if base + TRIES + int(codes[-1]) >= len(self.free) - 1:
                self.free = np.concatenate([self.free, np.ones(len(self.free) + int(codes[-1]) + TRIES, bool)])
            starts = base + np.flatnonzero(self.free[base + codes[0]:base + codes[0] + TRIES])
            for code in codes[1:]:
                starts = starts[self.free[starts + code]]
                if not len(starts):
                    break
            if len(starts):
                self.free[starts[0] + codes] = False
                return int(starts[0])
            base += TRIES


def build_trie(phrases: np.ndarray) -> PhraseTrie:
    """The trie of distinct phrases, one row of word hashes each, all of one length; at least one phrase."""
    words, inverse, uses = np.unique(phrases, return_inverse=True, return_counts=True)
    # Frequent words get small codes, so the children of large nodes lie close together.
    codes = np.empty(len(words), np.int64)
    codes[np.argsort(-uses, kind="stable")] = np.arange(len(words))
    rows = codes[inverse.reshape(phrases.shape)]
    order = np.lexsort(rows.T[::-1])
    rows, slots = rows[order], _Slots(4 * len(phrases) + len(words) + 2 * TRIES + 2)
    states = np.zeros(len(rows), np.int64)
    nodes: list[tuple[int, int]] = []
    links: list[tuple[np.ndarray, int]] = []
    for depth in range(rows.shape[1]):
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:, :depth + 1] != rows[:-1, :depth + 1]).any(1)
        heads = np.flatnonzero(new)
        parents = states[heads]
        edges = np.concatenate([[0], np.flatnonzero(np.diff(parents)) + 1, [len(heads)]])
        reached = np.empty(len(heads), np.int64)
        # Large nodes first: the small ones fill the gaps.
        for i in np.argsort(edges[:-1] - edges[1:], kind="stable").tolist():
            children = rows[heads[edges[i]:edges[i + 1]], depth]
            base, parent = slots.place(children), int(parents[edges[i]])
            reached[edges[i]:edges[i + 1]] = base + children
            nodes.append((parent, base))
            links.append((base + children, parent))
        states = reached[np.cumsum(new) - 1]
    size = len(slots.free) + len(words)
    base, check, phrase = np.zeros(len(slots.free), np.int64), np.full(size, -1, np.int64), np.full(size, -1, np.int64)
    for parent, at in nodes:
        base[parent] = at
    for children, parent in links:
        check[children] = parent
    phrase[states] = order
    return PhraseTrie(index_words(words), codes, base, check, phrase, rows.shape[1])
