"""Seeded hashes that give reproducible draws independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """A value in [0, 1) fixed by the seed and the keys of the row.

    Unlike ``rand``, it does not depend on partitioning or row order, and a
    row keeps its draw when other rows are added.
    """
    h = F.xxhash64(F.lit(int(seed)), *keys)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def seeded_order(seed: int, *keys: Column | str) -> Column:
    """A 64-bit sort key fixed by the seed and the keys of the row."""
    return F.xxhash64(F.lit(int(seed)), F.lit("order"), *keys)
