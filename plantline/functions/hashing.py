"""Seeded, partition-independent pseudo-random draws.

Spark's ``rand(seed)`` depends on how rows are split into partitions, so a
rerun on a different cluster would draw differently.  These helpers derive the
draw from a seed and row content only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) from the seed and the given columns."""
    h = F.pmod(seeded_hash(seed, *cols), F.lit(1 << 53))
    return h.cast("double") / F.lit(float(1 << 53))


def seeded_choice(seed: int, n: Column | int, *cols: Column | str) -> Column:
    """A uniform integer in [0, n) from the seed and the given columns."""
    n_col = F.lit(n) if isinstance(n, int) else n
    return F.pmod(seeded_hash(seed, *cols), n_col.cast("long"))
