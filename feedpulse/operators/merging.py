"""Deduplicate incoming events against an existing log. Events have no ID, so they are compared on all columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.joins import apply_bloom_filter


def match_events(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each distinct incoming event with its occurrence count ``offered`` and an ``is_new`` flag.

    A Bloom filter first drops most existing rows with no matching hash. The rest are compared by aggregation
    instead of a join, which is null-safe and collapses any number of duplicates before the shuffle.
    """
    columns = incoming.columns
    row_hash = F.xxhash64(*columns)
    candidates = apply_bloom_filter(
        existing.select(*columns), row_hash, incoming.select(row_hash)
    )
    tagged_events = incoming.selectExpr(*columns, "true AS is_offered").union(
        candidates.selectExpr(*columns, "false")
    )
    event_counts = tagged_events.groupBy(*columns).agg(
        F.count_if("is_offered").alias("offered"),
        F.bool_and("is_offered").alias("is_new"),
    )
    return event_counts.filter("offered > 0")


def compute_merge_counts(merged: DataFrame, matched: DataFrame) -> DataFrame:
    """Count rows per date in the ``merged`` log before and after inserting the new events from ``matched``."""
    merged_counts = merged.groupBy("event_date").agg(F.count("*").alias("rows_after"))
    incoming_counts = matched.groupBy("event_date").agg(
        F.sum("offered").alias("offered"), F.count_if("is_new").alias("inserted")
    )
    return (
        merged_counts.join(incoming_counts, "event_date", "left")
        .fillna(0)
        .selectExpr(
            "event_date",
            "rows_after - inserted AS rows_before",
            "offered",
            "inserted",
            "rows_after",
        )
    )
