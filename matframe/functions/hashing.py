"""Seeded, partition-independent pseudo-random ordering of keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_order(key: Column, seed: int = 42) -> Column:
    """A 60-bit number from md5(seed:key); the same key and seed give the same number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
