"""Source mixing to target weights by Poisson resampling, using only DataFrame operations."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.hashing import row_salt
from feedpulse.operators.joins import Lookup

# A sum of Poisson counts is Poisson, so higher rates are split into several draws of at most this rate.
_MAX_RATE_PER_DRAW = 32


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    numbered: bool = False,
) -> DataFrame:
    """Upsample or downsample documents so that each ``source`` gets its target share, then shuffle the result.

    Each document's copy count is Poisson distributed, with its source's rate from :func:`compute_sampling_rates` as
    the mean. The result has the columns of ``docs``. Setting ``numbered`` adds or replaces ``copy_number``, which
    distinguishes a document's copies, and ``shuffle_key``, the sort key. Counts and order depend only on ``seed``,
    ``doc_id``, ``source`` and ``text``, not on partitioning or retries. Any of these columns may be null, duplicate
    rows get equal counts, and the result is empty if no source in the input has a weight.
    """
    rates = Lookup(
        compute_sampling_rates(
            docs, weights, temperature=temperature, epochs=epochs, size=size
        )
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "source", "text")
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        _source_key().alias("source_key"),
        doc_hash.alias("identity"),
    )
    draws = (
        rates.join(keyed_docs, ["source_key"])
        .filter("rate > 0")
        .withColumn("lots", F.ceil(F.col("rate") / _MAX_RATE_PER_DRAW))
        .selectExpr(
            "row",
            "identity",
            "lots",
            "rate / lots AS rate",
            "explode(sequence(0, lots - 1)) AS lot",
        )
    )
    if not rates.table.filter(F.col("rate") > _MAX_RATE_PER_DRAW).isEmpty():
        # Salt to avoid skew: otherwise the few tasks reading a tiny, heavily weighted source generate all its copies.
        draws = draws.withColumn("salt", row_salt(["identity", "lot"])).repartition(
            "salt"
        )
    uniform = F.shiftrightunsigned(F.xxhash64("identity", "lot"), 11) / 2.0**53
    sampled = (
        draws.select(
            "*",
            F.posexplode(
                F.array_repeat("lot", poisson_quantile(uniform, F.col("rate")))
            ),
        )
        .selectExpr("row", "identity", "pos * lots + lot AS copy_number")
        .withColumn(
            "shuffle_key", F.xxhash64("identity", "copy_number", F.lit("order"))
        )
        # Duplicate rows share a sort key. Salting lets the sort split a hot key across range partitions.
        .withColumn("salt", row_salt([]))
        .orderBy("shuffle_key", "salt")
    )
    if not numbered:
        return sampled.select("row.*")
    added_cols = ["copy_number", "shuffle_key"]
    return sampled.withColumn("row", F.col("row").dropFields(*added_cols)).select(
        "row.*", *added_cols
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, target ``share`` of the mix and required sampling ``rate`` for each ``source``.

    Shares are proportional to ``weights``, where unlisted sources have weight 0 and ``None`` is the key for the null
    source. By default, a source's weight is its size to the power ``1 / temperature``. The mix is ``epochs`` times as
    large as the corpus. Size is measured in documents, or by the ``size`` column (e.g. tokens), with null treated as 0.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    doc_size = F.lit(1) if size is None else F.greatest(size, F.lit(0))
    source_sizes = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(doc_size).alias("size")
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    weighted_sources = source_sizes.filter("size > 0").withColumn("weight", weight)
    share = F.try_divide("weight", weighted_sources.select(F.sum("weight")).scalar())
    rate = epochs * share * source_sizes.select(F.sum("size")).scalar() / F.col("size")
    return weighted_sources.withColumns(
        {"share": share, "rate": rate, "source_key": _source_key()}
    ).drop("weight")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``, for a ``mean`` of up to a few hundred."""
    # Beyond this count, the CDF is indistinguishable from 1 in double precision.
    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 9).cast("int"))

    def make_state(count: Column, pmf: Column, remaining: Column) -> Column:
        return F.struct(
            count.alias("count"), pmf.alias("mass"), (remaining - pmf).alias("rest")
        )

    def update_state(acc: Column, count: Column) -> Column:
        return F.when(acc["rest"] < 0, acc).otherwise(
            make_state(count, acc["mass"] * mean / count, acc["rest"])
        )

    return F.aggregate(
        counts, make_state(F.lit(0), F.exp(-mean), probability), update_state
    )["count"]


def _source_key() -> Column:
    """Encode the source as JSON to get a null-safe join key."""
    return F.to_json(F.array(F.col("source").cast("string")))


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)), F.lit(list(named_weights.values()))
    ).cast("map<string, double>")
    source_weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )
