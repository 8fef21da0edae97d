"""Dataset splits based on key hashes. Unlike `randomSplit`, they are independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

TEST_FRACTION = 0.2
SEED = 42

# Column holding a hash of each training row's keys, used by estimators that sample rows randomly.
ROW_HASH = "row_hash"


def is_held_out(
    keys: Sequence[str], fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return a boolean column that is true for approximately `fraction` of all keys."""
    return _hash_to_unit_interval(keys, seed) < fraction


def assign_fold(keys: Sequence[str], num_folds: int, seed: int = SEED) -> Column:
    """Return a fold index in [0, `num_folds`), distributing keys approximately evenly."""
    return floor(_hash_to_unit_interval(keys, seed) * num_folds).cast("int")


def _hash_to_unit_interval(keys: Sequence[str], seed: int) -> Column:
    """Hash the keys to a uniform value in [0, 1), using the top 53 bits to match a double's precision."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / 2.0**53
