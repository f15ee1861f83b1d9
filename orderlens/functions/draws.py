"""Deterministic random numbers generated by hashing row keys.

Values depend only on the seed and the row, so they are stable across task retries and repartitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from orderlens.functions.columns import ColumnOrName

DEFAULT_SEED = 42


def seeded_hash(seed: int, salt: str, *key_columns: ColumnOrName) -> Column:
    """Return a uniformly distributed 64-bit hash. Different salts give independent values.

    For a single integer key the hash is a permutation, so distinct keys never collide.
    """
    return xxhash64(lit(seed), lit(salt), *key_columns)


def uniform(seed: int, salt: str, *key_columns: ColumnOrName) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, salt, *key_columns), 11) / 2.0**53
