"""Seeded random draws that depend only on (seed, key), never on partitioning.

``rand(seed)`` changes with the number and order of partitions, so a run could
not be repeated on another cluster.  A 64-bit hash of the seed and the key is
the same wherever the row lands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """A 64-bit hash of the seed and the keys (xxHash64, built into Spark)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), *cols)


def seeded_uniform_int(seed: int, n: int, *keys: Column | str) -> Column:
    """An integer in ``[0, n)``, uniform across keys, fixed by (seed, keys)."""
    if n <= 0:
        raise ValueError("n must be positive")
    return F.pmod(seeded_hash(seed, *keys), F.lit(int(n)).cast("bigint")).cast("int")
