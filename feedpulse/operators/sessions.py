"""Sessionization of feed events."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.measures import LIKE, VIEW, sum_if, totals
from feedpulse.functions.periods import slot_start
from feedpulse.operators.joins import Lookup, join_lookup
from feedpulse.scratch import materialize_to_parquet

SESSION_GAP = timedelta(minutes=30)

# Skew threshold: users with more rows than this are split across tasks.
BUSY_ROWS = 10_000

# Number of Arrow batches aggregated at a time: half a million narrow rows at Spark's default batch size.
_BATCHES_PER_CHUNK = 50

_COUNT_COLUMNS = ("row_count", "views", "likes")
_PARTIAL_SESSION_SCHEMA = """user_id bigint, span timestamp_ntz, first_ts timestamp_ntz, last_ts timestamp_ntz,
    row_count bigint, views bigint, likes bigint, posts array<bigint>"""


def sessionize(
    feed: DataFrame, gap: timedelta = SESSION_GAP, busy_rows: int = BUSY_ROWS
) -> DataFrame:
    """Return one row per session. Inactivity longer than ``gap`` starts a new session.

    Time is bucketed into spans of length ``gap``, so a user's rows within a span share a session. One scan
    pre-aggregates the feed into partial sessions by user and span, and only those are shuffled. For skewed
    users, only the first and last timestamp of each span go to a single task, never the partial sessions.
    """
    partials = materialize_to_parquet(_build_partial_sessions(feed, gap), "bursts")
    row_counts = partials.groupBy("user_id").agg(*totals("row_count"))
    skewed_users = Lookup(
        row_counts.filter(F.col("row_count") > busy_rows).select("user_id")
    )
    if not skewed_users.bytes:
        return _sessionize_regular_users(partials, gap)
    regular = _sessionize_regular_users(
        skewed_users.join(partials, ["user_id"], "left_anti"), gap
    )
    return regular.unionByName(
        _sessionize_skewed_users(
            skewed_users.join(partials, ["user_id"], "left_semi"), gap
        )
    )


def _build_partial_sessions(feed: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each input chunk by user and span. Spark's ``collect_set`` would require a sort and a shuffle."""
    aggs = [
        ("ts", "min"),
        ("ts", "max"),
        ("ts", "count"),
        (VIEW, "sum"),
        (LIKE, "sum"),
        ("post", "distinct"),
    ]
    output_cols = ["user_id", "span", "first_ts", "last_ts", *_COUNT_COLUMNS, "posts"]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            grouped = pa.Table.from_batches(chunk).group_by(
                ["user_id", "span"], use_threads=False
            )
            yield from grouped.aggregate(aggs).rename_columns(output_cols).to_batches()

    return feed.select(
        "user_id",
        slot_start("ts", gap).alias("span"),
        "ts",
        F.col("post_id").alias("post"),
        *(
            F.col("action").eqNullSafe(action).cast("tinyint").alias(action)
            for action in (VIEW, LIKE)
        ),
    ).mapInArrow(aggregate_batches, _PARTIAL_SESSION_SCHEMA)


def _sessionize_regular_users(partials: DataFrame, gap: timedelta) -> DataFrame:
    post_count = F.size(F.array_distinct(F.flatten(F.collect_list("posts")))).cast(
        "bigint"
    )
    return (
        _with_session_start(partials, gap)
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_ts").alias("session_end"),
            *totals(*_COUNT_COLUMNS),
            post_count.alias("posts"),
        )
    )


def _sessionize_skewed_users(partials: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize skewed users. A shared account's session can be unbounded, so posts are exploded, not collected."""
    bounds_aggs = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    spans = partials.groupBy("user_id", "span").agg(*bounds_aggs)
    session_starts = _with_session_start(spans, gap).select(
        "user_id", "span", "session_start"
    )
    count_aggs = (
        sum_if(F.expr("nvl(place, 0) = 0"), name).alias(name) for name in _COUNT_COLUMNS
    )
    return (
        join_lookup(partials, session_starts, ["user_id", "span"])
        .select("*", F.posexplode_outer("posts").alias("place", "post"))
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_ts").alias("session_end"),
            *count_aggs,
            F.count_distinct("post").alias("posts"),
        )
    )


def _with_session_start(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``session_start`` to each activity interval (``first_ts`` to ``last_ts``). Intervals may overlap."""
    window = Window.partitionBy("user_id").orderBy("first_ts")
    last_seen = F.max("last_ts").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_same_session = F.col("first_ts") <= last_seen + F.lit(gap)
    with_boundaries = intervals.withColumn(
        "opening", F.when(is_same_session, None).otherwise(F.col("first_ts"))
    )
    return with_boundaries.withColumn("session_start", F.max("opening").over(window))
