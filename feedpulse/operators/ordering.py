"""Running totals, quantiles and top-N rankings for groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.scratch import materialize


def with_running_total(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``preceding``, the cumulative weight of the group's earlier rows, and ``total``, the group's total weight.

    Rows are range-partitioned evenly. Each partition's running sum is offset by the totals of earlier
    partitions, so no task has to process a whole group. ``order_by`` must uniquely identify rows
    within a group, and the ``by`` columns must not be null.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*by)
    offsets = (
        partitioned_df.groupBy(*by, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *by,
            "_range",
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
            ).alias("_shift"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn(
            "_within", F.sum(weight).over(running_window) - weight
        )
        .join(offsets, [*by, "_range"])
        .select(
            *df.columns,
            (F.col("_shift") + F.col("_within")).alias("preceding"),
            "total",
        )
    )


def compute_exact_quantiles(
    df: DataFrame, by: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute the non-null count ``n`` and linearly interpolated quantiles of ``value`` per group.

    ``levels`` maps each output column to a quantile level between 0 and 1.
    """
    counts = (
        df.filter("value IS NOT NULL")
        .groupBy(*by, "value")
        .agg(F.count("*").alias("copies"))
    )
    cumulative_counts = with_running_total(counts, by, ["value"], F.col("copies"))

    def quantile(level: float) -> Column:
        position = (F.col("total") - 1) * level
        lower, upper = (
            F.max(F.when(F.col("preceding") <= round_fn(position), F.col("value")))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + F.max(position % 1) * (upper - lower)

    return cumulative_counts.groupBy(*by).agg(
        F.max("total").alias("n"),
        *(quantile(level).alias(name) for name, level in levels.items()),
    )


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, sorted by ``order_by``, with a 1-based rank in ``place``.

    Each task keeps only its local top rows before a group is shuffled to one partition. Spark does this
    automatically up to its window group limit threshold; a larger ``n`` needs an explicit first pass.
    """

    def take_top_n(input_df: DataFrame, *keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("place", rank).filter(F.col("place") <= n)

    conf = df.sparkSession.conf
    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        salted_df = df.withColumn(
            "_share", F.pmod(F.xxhash64(*df.columns), F.lit(num_partitions))
        )
        df = take_top_n(salted_df, *by, "_share").select(*df.columns)
    return take_top_n(df, *by)
