"""Equal-width histograms for distribution charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.joins import fill_missing_keys, join_lookup
from feedpulse.operators.ordering import compute_exact_quantiles
from feedpulse.scratch import materialize

# Prevents floating-point error from assigning a value on a bin edge to the previous bin.
_BIN_EPSILON = 1e-9


def compute_histogram(
    df: DataFrame,
    by: Sequence[str],
    series: Sequence[str] = (),
    bins: int | Column | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Bucket ``value`` into ``bins`` equal-width bins, returning ``bin``, edges ``lo`` and ``hi``, and count ``n``.

    Each ``by`` group is one histogram whose ``series`` share the same edges. The last bin includes
    the maximum, and a constant-valued group falls in bin 0. Empty bins are omitted unless
    ``keep_empty`` is set. If ``bins`` is None, the bin count is estimated from the data.
    """
    df = materialize(df.filter("value IS NOT NULL").select(*by, *series, "value"))
    if bins is None:
        bin_specs = _compute_auto_bins(df, by)
    else:
        bounds = df.groupBy(*by).agg(
            F.min("value").alias("least"), F.max("value").alias("greatest")
        )
        bin_specs = bounds.select(
            *by, "least", F.expr("greatest - least AS span"), F.lit(bins).alias("bins")
        )
    bin_index = F.expr(
        f"int(least(coalesce(floor(try_divide(bins * (value - least), span) + {_BIN_EPSILON}), 0), bins - 1))"
    )
    keys = [*by, *series, "least", "span", "bins"]
    counts = (
        join_lookup(df, bin_specs, by)
        .groupBy(*keys, bin_index.alias("bin"))
        .agg(F.count("*").alias("n"))
    )
    if keep_empty:
        all_bins = F.explode(F.sequence(F.lit(0), F.col("bins").cast("int") - 1))
        counts = fill_missing_keys(
            counts, counts.select(keys).distinct().withColumn("bin", all_bins), ["n"]
        )
    edges = ["least + bin * span / bins AS lo", "least + (bin + 1) * span / bins AS hi"]
    return counts.selectExpr(*by, *series, "bin", *edges, "n")


def _compute_auto_bins(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Choose each group's bins using the smaller of the Sturges and Freedman-Diaconis bin widths."""
    quantiles = compute_exact_quantiles(
        df, by, {"least": 0.0, "q25": 0.25, "q75": 0.75, "greatest": 1.0}
    )
    width = "least(span / (log2(n) + 1), 2 * nullif(q75 - q25, 0) / cbrt(n))"
    stats = quantiles.selectExpr("*", "greatest - least AS span")
    return stats.selectExpr(
        *by,
        "least",
        "span",
        f"coalesce(ceil(try_divide(span, {width}) - {_BIN_EPSILON}), 1) AS bins",
    )
