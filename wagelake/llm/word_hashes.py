"""64-bit hashes of all words of a text, made by array operations."""

from __future__ import annotations

import numpy as np

#: Bytes hashed at once; longer texts are cut at white space.
CHUNK = 1 << 20
_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def byte_table(characters: bytes) -> np.ndarray:
    """For each byte value whether it is one of these ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SPACE = byte_table(b" \t\n\x0b\x0c\r")
_BASE = 0x9E3779B97F4A7C15
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def _power(inverse: bool, size: int) -> np.ndarray:
    """The first ``size`` powers of the base, or of its inverse modulo 2^64."""
    if len(_powers[inverse]) < size:
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        steps = np.full(max(size, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[inverse] = np.cumprod(steps)
    return _powers[inverse][:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_chunk(data: np.ndarray, lower: bool, space: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space[data], [True]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    values = (_BYTE[_LOWER] if lower else _BYTE)[data] * _power(False, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    hashes = (sums[ends] - sums[starts]) * _power(True, len(data) + 1)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), starts, ends


def hash_words(text: bytes, lower: bool = False, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word of a UTF-8 text; words are what white space separates.

    With ``lower`` the letters A-Z count as a-z.  ``space`` names other
    separating characters, see ``byte_table``.
    """
    data, parts, at = np.frombuffer(text, np.uint8), [], 0
    while at < len(data) or not parts:
        end = at + CHUNK
        while end < len(data) and not space[data[end]]:
            end += 1
        hashes, starts, ends = _hash_chunk(data[at:end], lower, space)
        parts.append((hashes, starts + at, ends + at))
        at = end
    return parts[0] if len(parts) == 1 else tuple(np.concatenate(x) for x in zip(*parts))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k:len(total) + k]
    return mix(total)
