"""Join helpers that handle key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.hashing import row_salt
from feedpulse.scratch import materialize

# Session config key and default for the maximum size of a broadcast lookup table.
BROADCAST_THRESHOLD_KEY = "spark.feedpulse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 2**20

# A salted join divides skewed keys into splits this many times smaller than an average partition.
_SPLITS_PER_PARTITION = 8

# Size of a row holding one 64-bit Bloom filter word and its index.
_BLOOM_FILTER_ROW_BYTES = 24


class Lookup:
    """A materialized lookup table with few rows per key and an estimated size, for joining to much larger tables.

    Uses a broadcast join if it fits the threshold, and otherwise a shuffle join with skewed keys salted.
    Columns must be numeric, date, timestamp, string, binary or numeric array types.
    """

    def __init__(self, table: DataFrame) -> None:
        self.table = materialize(table)
        size_exprs = [
            f"octet_length(`{name}`)"
            for name, dtype in table.dtypes
            if dtype in ("string", "binary")
        ]
        size_exprs += [
            f"8L * array_size(`{name}`)"
            for name, dtype in table.dtypes
            if dtype.startswith("array")
        ]
        row_bytes = " + ".join(
            [
                f"{8 * (len(table.columns) + 1)}L",
                *(f"coalesce({size}, 0)" for size in size_exprs),
            ]
        )
        self.bytes = self.table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]

    def is_small(self) -> bool:
        """Return whether the table fits within the broadcast threshold."""
        return self.bytes <= _get_broadcast_threshold(self.table)

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` (left side) to this table. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti``."""
        if self.is_small():
            return df.join(F.broadcast(self.table), list(on), how)
        return salted_join(df, self.table, on, how)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup`` through a single-use :class:`Lookup`."""
    return Lookup(lookup).join(df, on, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each skewed key of ``df`` in proportion to its row count.

    An initial pass over the join keys detects the skewed ones, and only their lookup rows are replicated.
    """
    on = list(on)
    num_splits = _SPLITS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = df.groupBy(on).agg(F.count("*").alias("_rows"))
    required_salts = F.ceil(
        F.col("_rows") / key_counts.select(F.sum("_rows")).scalar() * num_splits
    )
    # Safe to broadcast: each skewed key has over 1 / num_splits of the rows, so there are fewer than num_splits.
    skewed_keys = F.broadcast(
        materialize(
            key_counts.select(*on, required_salts.alias("_salts")).filter("_salts > 1")
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted_df = (
        df.withColumn("_salt", row_salt(hashable_cols))
        .join(skewed_keys, on, "left")
        .withColumn("_salt", F.pmod("_salt", num_salts))
    )
    replicated_lookup = lookup.join(skewed_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_lookup.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def apply_bloom_filter(
    df: DataFrame, row_hash: Column, target_hashes: DataFrame
) -> DataFrame:
    """Keep rows whose 64-bit ``row_hash`` is in the single-column ``target_hashes``, plus some false positives.

    ``df`` is never shuffled: it is joined to a Bloom filter that always fits the broadcast threshold.
    The false positive rate grows with the number of hashes, so an exact comparison must follow.
    """
    num_words = max(1, _get_broadcast_threshold(df) // _BLOOM_FILTER_ROW_BYTES)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_cols = {
        "_word": F.pmod("_digest", F.lit(num_words)),
        "_bits": F.expr(bitmask),
    }
    bloom_filter = (
        target_hashes.toDF("_digest")
        .withColumns(bloom_cols)
        .groupBy("_word")
        .agg(F.bit_or("_bits"))
        .toDF("_position", "_set")
    )
    hashed_df = df.withColumn("_digest", row_hash).withColumns(bloom_cols)
    might_contain = F.expr("_word = _position AND (_bits & _set) = _bits")
    return hashed_df.join(
        F.broadcast(materialize(bloom_filter)), might_contain, "left_semi"
    ).drop("_digest", *bloom_cols)


def fill_missing_keys(
    results: DataFrame, keys: DataFrame, zero_fill_cols: Sequence[str] = ()
) -> DataFrame:
    """Left join ``keys`` to ``results``. Missing keys get 0 in ``zero_fill_cols`` and null in the other columns."""
    return keys.join(results, keys.columns, "left").fillna(0, list(zero_fill_cols))


def cross_join_values(
    df: DataFrame, column: str, values: Sequence[object]
) -> DataFrame:
    """Replicate every row once for each item in a small list of literal ``values``."""
    return df.withColumn(column, F.explode(F.lit(list(values))))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
