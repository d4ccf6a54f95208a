"""Hash bucketing that is reproducible outside Spark, and salting that is deterministic across task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's XXH64 starts from seed 42 and seeds each argument with the hash of the previous one.
# This value hashes to 0, so the next argument is hashed with the standard seed.
_ZERO_HASH_PREIMAGE = -365884300664092260


def hash_bucket(column: str, num_buckets: int) -> Column:
    """Return the standard unsigned XXH64 of an id's eight little-endian bytes, modulo ``num_buckets``."""
    if num_buckets < 1:
        raise ValueError("there must be at least one bucket")
    signed_hash = F.xxhash64(F.lit(_ZERO_HASH_PREIMAGE), F.col(column).cast("long"))
    sign_correction = F.when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    return (
        (F.pmod(signed_hash, F.lit(num_buckets)) + sign_correction) % num_buckets
    ).cast("int")


def row_salt(columns: Sequence[str]) -> Column:
    """Hash the partition id and ``columns`` into a salt, so identical rows in different partitions get different salts.

    Unlike a random salt, it is deterministic across task retries, so no rows are lost or duplicated.
    """
    return F.xxhash64(F.spark_partition_id(), *columns)
