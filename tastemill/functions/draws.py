"""Deterministic sampling based on a hash of a seed and an id, so results don't depend on retries or input order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def shuffle_key(identifier: Column, seed: int | str) -> Column:
    """Return the MD5 hex digest of ``<seed>:<id>``. Sorting by it gives the same pseudorandom order in any engine."""
    return F.md5(F.concat(F.lit(f"{seed}:"), identifier.cast("string")))


def uniform_hash(identifier: Column, seed: int, salt: str) -> Column:
    """Hash an id to a uniform value in [0, 1). Different salts give independent values, even with the same seed."""
    hex_digits = F.substring(shuffle_key(identifier, f"{salt}:{seed}"), 1, 12)
    return F.conv(hex_digits, 16, 10).cast("long") / float(16**12)


def random_choice(choices: Column, random_value: Column) -> Column:
    """Select an element of ``choices`` using a ``uniform_hash`` value. Returns null if there are no elements."""
    return F.get(choices, F.floor(random_value * F.size(choices)).cast("int"))


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Distribute rows evenly over ``n_buckets`` zero-based buckets by hashing ``columns``."""
    return F.pmod(F.xxhash64(*columns), n_buckets).cast("int")
