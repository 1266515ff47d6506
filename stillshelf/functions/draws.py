"""Deterministic pseudorandom values derived only from row content and a seed.

Unlike ``rand()``, they are stable across repartitioning, task retries and executor loss.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, pmod, xxhash64

DEFAULT_SEED = 2019


def seeded_hash(key: Sequence[str], seed: int, salt: str) -> Column:
    """Hash the ``key`` columns to a uniform bigint. Different salts give independent values."""
    # xxhash64 skips nulls, so (null, 1) and (1, null) would collide without the null flags.
    null_flags = [isnull(name) for name in key]
    return xxhash64(lit(f"{salt}:{seed}"), *key, *null_flags)


def random_fold(
    key: Sequence[str], num_folds: int = 5, seed: int = DEFAULT_SEED
) -> Column:
    """Assign a uniformly distributed cross-validation fold from 0 to ``num_folds - 1``."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")
    return pmod(seeded_hash(key, seed, "fold"), lit(num_folds)).cast("int")
