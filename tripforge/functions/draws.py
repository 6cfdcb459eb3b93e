"""Deterministic pseudorandom values derived from a seed and a row's key.

``rand(seed)`` depends on partitioning, so a retried task may produce different values than the
original attempt. Hashing the seed, salt and key gives the same value in any partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform double in [0, 1). Different salts give independent samples."""
    hash_value = F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)
    return F.shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def uniform_int(sample: Column, low: int, high: int) -> Column:
    """Map a uniform sample to an integer from ``low`` to ``high``, inclusive."""
    return (F.floor(sample * (high - low + 1)) + low).cast("int")


def uniform_choice(sample: Column, choices: Sequence[str]) -> Column:
    """Map a uniform sample to one of ``choices`` with equal probability."""
    return F.get(F.lit(list(choices)), uniform_int(sample, 0, len(choices) - 1))
