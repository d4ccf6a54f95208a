"""Sampling, repeated subsampling and the Poisson bootstrap.

Random draws depend only on the seed and the key being sampled, never on row order or partitioning.
Task retries are therefore deterministic, and a seed gives the same result on any cluster that has
the same version of NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators.joins import join_lookup
from feedpulse.operators.ordering import get_top_n_per_group, with_running_total
from feedpulse.operators.significance import moment_aggs, with_welch_test
from feedpulse.operators.units import ARMS, CONTROL, arm_ctr_aggs, in_arm
from feedpulse.scratch import materialize
from feedpulse.sources.schemas import to_ddl

_DRAWS_PER_BATCH = 2**20
_MIN_BLOCKS = 10_000


def sample_groups(
    units: DataFrame, by: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` units from each group without replacement, capped at half the group size."""
    units = materialize(units)
    sampled = get_top_n_per_group(
        units, by, [_seeded_hash(seed, *by, "user_id"), "user_id"], size
    )
    with_group_size = sampled.join(
        units.groupBy(*by).agg(F.count("*").alias("group_size")), list(by)
    )
    return with_group_size.filter("2L * place <= group_size").drop("place")


def run_subsample_tests(
    values: DataFrame, size: int, replicates: int, seed: int
) -> DataFrame:
    """Run Welch's t-test on ``replicates`` independent pairs of subsamples from the arms of one comparison.

    Each subsample draws ``k`` of its arm's ``units_<arm>`` units without replacement, where ``k`` is ``size``
    capped at half the smaller arm. Units are sorted by value and each replicate samples positions in that
    order, so the cost scales with distinct values plus draws rather than units times replicates.
    """
    counts = materialize(
        values.filter("value IS NOT NULL")
        .groupBy("arm", "value")
        .agg(F.count("*").alias("copies"))
    )
    arm_size_aggs = (F.coalesce(F.sum(in_arm(arm, "copies")), F.lit(0)) for arm in ARMS)
    n_control, n_treatment, n_distinct = counts.agg(
        *arm_size_aggs, F.count("*")
    ).first()
    k = min(size, n_control // 2, n_treatment // 2)
    # Each value covers a range of positions. Bin the range join into blocks of about the average range length.
    block_size = 1 + (n_control + n_treatment) // max(n_distinct, _MIN_BLOCKS)
    ranges = (
        with_running_total(counts, ["arm"], ["value"], F.col("copies"))
        .withColumn(
            "first",
            F.col("preceding")
            + F.when(F.col("arm") == CONTROL, 0).otherwise(n_control),
        )
        .selectExpr("arm", "value", "first", "first + copies - 1 AS last")
        .selectExpr(
            "*",
            f"explode(sequence(first DIV {block_size}, last DIV {block_size})) AS block",
        )
    )
    draws = _sample_indices(
        values.sparkSession, (n_control, n_treatment), k, replicates, seed
    )
    candidates = join_lookup(
        draws.selectExpr("*", f"position DIV {block_size} AS block"),
        ranges,
        ["block"],
        "left",
    )
    sampled = candidates.filter(
        "position IS NULL OR (position >= first AND position <= last)"
    )
    size_cols = {
        "k": F.lit(k),
        "units_control": F.expr(f"{n_control}L"),
        "units_treatment": F.expr(f"{n_treatment}L"),
    }
    return with_welch_test(
        sampled.groupBy("replicate").agg(*moment_aggs())
    ).withColumns(size_cols)


def bootstrap_ctrs(
    units: DataFrame, by: Sequence[str], replicates: int, seed: int
) -> DataFrame:
    """Compute both arms' pooled CTR and their ``diff`` per replicate, using independent Poisson(1) unit weights.

    Units with the same likes and views are interchangeable, and the weights of ``n`` of them sum to one
    Poisson(n) draw. The cost therefore scales with distinct (likes, views) pairs rather than with users.
    """
    keys = [*by, "arm"]
    unit_groups = (
        units.groupBy(*keys, "likes", "views")
        .agg(F.count("*").alias("units"))
        .withColumn("seed", _seeded_hash(seed, *keys, "likes", "views"))
        .repartitionByRange(
            units.sparkSession.sparkContext.defaultParallelism, *keys, "seed"
        )
        .sortWithinPartitions(*keys)
    )

    def compute_weighted_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield Poisson-weighted sums of likes and views per replicate for each arm in a batch."""
        for batch in batches:
            for _, indexed_rows in groupby(
                enumerate(batch.to_pylist()),
                lambda item: [item[1][name] for name in keys],
            ):
                indices, arm_rows = zip(*indexed_rows)
                sums = np.zeros((2, replicates), dtype=np.int64)
                for row in arm_rows:
                    weights = np.random.default_rng(row["seed"] % 2**64).poisson(
                        row["units"], replicates
                    )
                    sums += np.outer([row["likes"], row["views"]], weights)
                key_batch = batch.select(keys).take(np.full(replicates, indices[0]))
                columns = [
                    *key_batch.columns,
                    np.arange(replicates, dtype=np.int32),
                    *sums,
                ]
                yield pa.record_batch(columns, [*keys, "replicate", "likes", "views"])

    schema = dict(units.select(keys).dtypes) | {
        "replicate": "int",
        "likes": "bigint",
        "views": "bigint",
    }
    ctrs = (
        unit_groups.mapInArrow(compute_weighted_sums, to_ddl(schema))
        .groupBy(*by, "replicate")
        .agg(*arm_ctr_aggs())
    )
    return ctrs.withColumn("diff", F.col("ctr_treatment") - F.col("ctr_control"))


def compute_percentile_interval(
    replicates: DataFrame, by: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Summarize the non-null differences from :func:`bootstrap_ctrs`: mean, percentile interval and share positive."""
    tail_prob = (1 - confidence) / 2
    bounds = F.percentile("diff", [tail_prob, 1 - tail_prob])
    return replicates.groupBy(*by).agg(
        F.avg("diff").alias("mean_diff"),
        bounds[0].alias("ci_low"),
        bounds[1].alias("ci_high"),
        F.avg((F.col("diff") > 0).cast("double")).alias("share_positive"),
    )


def _seeded_hash(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed).cast("long"), *columns)


def _sample_indices(
    spark: SparkSession, arm_sizes: tuple[int, int], k: int, replicates: int, seed: int
) -> DataFrame:
    """Sample ``k`` distinct positions per arm and replicate. Treatment positions are offset by the control size.

    If ``k`` is 0, each replicate keeps one row with a null position.
    """
    n_control, n_treatment = arm_sizes
    rows_per_batch = max(1, _DRAWS_PER_BATCH // max(2 * k, 1))

    def sample_replicate(replicate: int) -> np.ndarray:
        choice = np.random.default_rng([seed % 2**64, replicate]).choice
        return np.concatenate(
            [
                choice(n_control, k, replace=False),
                n_control + choice(n_treatment, k, replace=False),
            ]
        )

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), rows_per_batch):
                chunk = batch.slice(offset, rows_per_batch)
                samples = [
                    sample_replicate(replicate)
                    for replicate in chunk["replicate"].to_pylist()
                ]
                yield chunk.append_column(
                    "positions", pa.array(samples, pa.list_(pa.int64()))
                )

    replicate_ids = spark.range(replicates).selectExpr("int(id) AS replicate")
    sampled = replicate_ids.mapInArrow(
        sample_batches, "replicate int, positions array<bigint>"
    )
    return sampled.select("replicate", F.explode_outer("positions").alias("position"))
