"""Texts as stretches that a byte-level BPE tokenizer treats independently.

The tokenizer's split pattern always ends a piece before a space that a
non-space follows.  Text between two such places can be tokenized on its own,
and most stretches are single words that recur, so their results are kept.
"""

from __future__ import annotations

import ctypes
import gc
import re
from collections.abc import Callable
from weakref import WeakSet

import pyarrow as pa

#: Results kept per generation; two generations live at a time.
KEPT_STRETCHES = 300_000
#: Longer stretches are not kept.
LONGEST_KEPT = 64

_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace()]
_CUT = re.compile(r" (?=\S)")


def stretches(text: str) -> list[str]:
    """The stretches of ``text``; each but the first has lost its leading space."""
    if text.endswith(" ") or any(" " + c in text for c in _SPACES):
        return _CUT.split(text)
    return text.split(" ")


class Kept(dict):
    """Results by stretch, computed on first use; rarely used ones fall out."""

    __hash__ = object.__hash__
    living: WeakSet[Kept] = WeakSet()

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self.compute, self.older = compute, {}
        Kept.living.add(self)

    def __missing__(self, stretch: str):
        value = self.older.get(stretch)
        if value is None:
            value = self.compute(" " + stretch)
        if len(stretch) <= LONGEST_KEPT:
            if len(self) >= KEPT_STRETCHES:
                self.older = dict(self)
                self.clear()
            self[stretch] = value
        return value


def release_memory() -> None:
    """Drop all kept results of this Python worker and hand its free memory back to the system.

    Spark reuses workers for other work, and what one job leaves in them adds to
    what the next one needs.
    """
    for kept in Kept.living:
        kept.clear()
        kept.older = {}
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)
