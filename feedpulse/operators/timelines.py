"""Skew-aware lag, lead and row numbering over each key's ordered events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from feedpulse.functions.labels import any_null
from feedpulse.operators.joins import Lookup, join_lookup
from feedpulse.scratch import materialize_to_parquet

# Skew threshold: an account or timeline with more rows than this is split into hourly buckets.
BUSY_ROWS = 10_000

# Null timestamps sort before every hourly bucket, matching their position in an unsplit timeline.
_EPOCH_HOUR_SQL = f"coalesce(24L * unix_date(to_date(ts)) + hour(ts), {-(2**63)}L)"


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], size: str = "count(*)"
) -> Lookup:
    """Find keys with too many rows to sort in one task. ``size`` is the SQL aggregate that counts a key's rows."""
    return Lookup(
        df.groupBy(*keys)
        .agg(F.expr(size).alias("_rows"))
        .filter(F.col("_rows") > BUSY_ROWS)
    )


def find_skewed_timelines(df: DataFrame, by: Sequence[str]) -> Lookup:
    """Apply :func:`find_skewed_keys` to whole timelines.

    Timelines are identified by a hash, since a single numeric join key uses far less memory than a composite one.
    On a hash collision, a non-skewed timeline is also split into hourly buckets, which does not affect the result.
    """
    return find_skewed_keys(_with_timeline_hash(df, by), ["_timeline"])


def with_neighbours(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    earlier: Sequence[str] = (),
    later: Sequence[str] = (),
    busy: Lookup | None = None,
    keep: Column | bool = True,
) -> DataFrame:
    """Add a 1-based row ``number`` and the nearest non-null values as ``earlier_<column>`` and ``later_<column>``.

    A timeline is the set of rows sharing the ``by`` keys. These must be non-null, and the first must identify an
    account. ``order_by`` must start with ``ts`` and be unique within a timeline. Skewed accounts are split into
    hourly buckets that are sorted separately; a second window then propagates boundary values between buckets.

    The result is filtered by ``keep``, which may reference the added columns. If that filter is selective, pass as
    ``busy`` the accounts from :func:`find_skewed_keys` or the timelines from :func:`find_skewed_timelines`, computed
    on the source events of ``df``. Only matching and skewed rows are then materialized and read back, whereas
    detecting skewed accounts here requires materializing the entire input.
    """
    keep = F.lit(keep)
    materialize_input = busy is None
    if materialize_input:
        df = materialize_to_parquet(df, "timelines")
        busy = find_skewed_keys(df, by[:1])
    source_columns = {f"earlier_{name}": name for name in earlier} | {
        f"later_{name}": name for name in later
    }

    def with_lag_lead(
        input_df: DataFrame, window: WindowSpec, columns: dict[str, str]
    ) -> DataFrame:
        offset_exprs = {
            name: f"{'lead' if name.startswith('later_') else 'lag'}(`{source}`)"
            for name, source in columns.items()
        }
        return input_df.withColumns(
            {
                name: F.expr(f"{sql} IGNORE NULLS").over(window)
                for name, sql in offset_exprs.items()
            }
        )

    def with_window_columns(input_df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return with_lag_lead(input_df, window, source_columns).withColumn(
            "number", F.row_number().over(window).cast("bigint")
        )

    if not busy.bytes:
        return with_window_columns(df, *by).filter(keep)
    hour_bucket = F.expr(f"if(_rows IS NULL, NULL, {_EPOCH_HOUR_SQL})")
    skew_flagged = busy.join(
        _with_timeline_hash(df, by), busy.table.drop("_rows").columns, "left"
    )
    bucketed = skew_flagged.withColumn("_hour", hour_bucket).drop("_timeline", "_rows")
    is_skewed = F.col("_hour").isNotNull()
    windowed = with_window_columns(bucketed, *by, "_hour")
    if not materialize_input:
        bucketed = windowed = materialize_to_parquet(
            windowed.filter(is_skewed | keep), "timelines"
        )
    boundary_aggs = (
        (F.min_by if name.startswith("later_") else F.max_by)(
            source, F.when(F.col(source).isNotNull(), F.struct(*order_by))
        )
        for name, source in source_columns.items()
    )
    bucket_summaries = (
        bucketed.filter(is_skewed)
        .groupBy(*by, "_hour")
        .agg(F.count("*"), *boundary_aggs)
    )
    bucket_window = Window.partitionBy(*by).orderBy("_hour")
    bucket_lookup = (
        with_lag_lead(
            bucket_summaries.toDF(*by, "_hour", "_rows", *source_columns),
            bucket_window,
            {name: name for name in source_columns},
        )
        .withColumn("_before", F.sum("_rows").over(bucket_window) - F.col("_rows"))
        .select(
            *by,
            "_hour",
            "_before",
            *(F.col(name).alias(f"_{name}") for name in source_columns),
        )
    )
    result = join_lookup(windowed, bucket_lookup, [*by, "_hour"], "left").select(
        *df.columns,
        *(F.coalesce(name, f"_{name}").alias(name) for name in source_columns),
        F.expr("number + coalesce(_before, 0) AS number"),
    )
    return result.filter(keep)


def _with_timeline_hash(df: DataFrame, by: Sequence[str]) -> DataFrame:
    # Null keys get a null hash so they are never split: their hourly buckets could not be joined back.
    return df.withColumn("_timeline", F.when(~any_null(by), F.hash(*by)))
