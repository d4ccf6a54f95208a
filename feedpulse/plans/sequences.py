"""Jobs that analyze time-ordered event sequences per user or conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators.sequences import (
    attribute_likes,
    compute_daily_reply_stats,
    build_profile_versions,
)
from feedpulse.scratch import new_scratch_path
from feedpulse.sources.logs import read_events, read_feed, read_messages
from feedpulse.sources.outputs import write_table


def like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each like to its preceding view, to measure time to like and find likes that inflate CTR."""
    return attribute_likes(read_feed(spark, data_dir))


def message_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily conversation turn counts, reply rates and reply times in seconds."""
    return compute_daily_reply_stats(read_messages(spark, data_dir))


def profile_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``<output>/profile_history`` with the SCD Type 2 history of user attributes and return it.

    Each event matches exactly one version for its log and user: ``valid_from <= ts < valid_to``,
    where a null ``valid_to`` means there is no upper bound.
    """
    versions = build_profile_versions(read_events(spark, data_dir))
    table_path = f"{output or new_scratch_path(spark, 'profiles')}/profile_history"
    write_table(versions, table_path)
    return spark.read.schema(versions.schema).parquet(table_path)
