"""Deterministic pseudo-random values derived by hashing a row's key.

A row gets the same value across runs, partitionings and task retries. Values generated with a
different `salt` or `seed` are independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_sort_key(salt: str, seed: int | Column, *keys: Column | str) -> Column:
    """Return a bigint that sorts rows in random order. Distinct integer keys never collide."""
    return F.xxhash64(F.lit(salt), F.lit(seed), *keys)


def uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a double sampled uniformly from [0, 1)."""
    return F.shiftrightunsigned(random_sort_key(salt, seed, *keys), 11) / float(2**53)


def uniform_index(
    size: int | Column, salt: str, seed: int, *keys: Column | str
) -> Column:
    """Return an integer sampled uniformly from [0, `size`)."""
    return F.pmod(random_sort_key(salt, seed, *keys), F.lit(size))
