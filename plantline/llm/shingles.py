"""Hashed word shingles of texts, computed on whole Arrow columns with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; longer texts are read in several parts cut at white space.
SEGMENT = 1 << 21

_MULTIPLIER = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)




@cache
def hash_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, for hashes that don't depend on the position."""
    return _powers(_MULTIPLIER, SEGMENT + 1), _powers(pow(_MULTIPLIER, -1, 2**64), SEGMENT + 1)


# White space separates words; A-Z count as a-z.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_lower = np.arange(256, dtype=np.uint64)
_lower[ord("A") : ord("Z") + 1] += 32
_VALUE = mix(_lower + np.uint64(1))


def _segment_words(data: np.ndarray, starts_document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and 64-bit hashes of the words in at most SEGMENT bytes."""
    inside = ~_SPACE[data]
    before = np.concatenate(([False], inside[:-1])) & ~starts_document
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:] & ~starts_document[1:], [False]))
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = hash_powers()
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_VALUE[data] * up[: len(data)], dtype=np.uint64)))
    hashes = (sums[ends] - sums[starts]) * down[starts]
    return starts, mix(hashes + (ends - starts).astype(np.uint64))


def _long_word(data: np.ndarray) -> np.uint64:
    """Hash of one word longer than a segment, from the hashes of its parts."""
    total = np.uint64(len(data))
    for i in range(0, len(data), SEGMENT):
        part = data[i : i + SEGMENT]
        total = mix(np.array([total * np.uint64(_MULTIPLIER) + np.sum(_VALUE[part] * hash_powers()[0][: len(part)], dtype=np.uint64)]))[0]
    return total


def words(texts: list[bytes]) -> list[np.ndarray]:
    """Word hashes of each text, in order."""
    out: list[np.ndarray] = []
    i = 0
    with np.errstate(over="ignore"):
        while i < len(texts):
            group, size = [], 0
            while i < len(texts) and (not group or size + len(texts[i]) <= SEGMENT):
                group.append(texts[i])
                size += len(texts[i])
                i += 1
            if size > SEGMENT:
                out.append(_long_text(np.frombuffer(group[0], np.uint8)))
                continue
            borders = np.cumsum([0, *map(len, group)])
            if size == 0:
                out += [np.empty(0, np.uint64)] * len(group)
                continue
            first = np.zeros(size + 1, bool)
            first[borders] = True
            starts, hashes = _segment_words(np.frombuffer(b"".join(group), np.uint8), first[:size])
            cuts = np.searchsorted(starts, borders)
            out += [hashes[a:b] for a, b in zip(cuts, cuts[1:])]
    return out


def _long_text(data: np.ndarray) -> np.ndarray:
    parts, at = [], 0
    while at < len(data):
        end = min(len(data), at + SEGMENT)
        if end < len(data):
            spaces = np.flatnonzero(_SPACE[data[at:end]])
            if len(spaces):
                end = at + int(spaces[-1]) + 1
            else:  # one word fills the segment
                while end < len(data) and not _SPACE[data[end]]:
                    rest = np.flatnonzero(_SPACE[data[end : end + SEGMENT]])
                    end = end + int(rest[0]) if len(rest) else min(len(data), end + SEGMENT)
                if end - at > SEGMENT:
                    parts.append(np.array([_long_word(data[at:end])], np.uint64))
                    at = end
                    continue
        segment = data[at:end]
        parts.append(_segment_words(segment, np.zeros(len(segment), bool))[1])
        at = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of all words if there are fewer."""
    if len(hashes) == 0:
        return hashes
    width = min(width, len(hashes))
    n = len(hashes) - width + 1
    with np.errstate(over="ignore"):
        run = np.full(n, width, np.uint64)
        for k in range(width):
            run = mix(run * np.uint64(_MULTIPLIER) + hashes[k : k + n])
    return np.unique(run)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle set of each text of an Arrow string column without nulls."""
    for i in range(0, len(column), 256):
        for hashes in words(column.slice(i, 256).cast(pa.binary()).to_pylist()):
            yield shingle_set(hashes, width)
