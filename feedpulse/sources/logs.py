"""Readers for the input tables in a data directory: two event logs, the experiment registry and the stored cube.

A table ``name`` is stored as the Parquet file or directory ``name.parquet``. Large logs should be partitioned by
``event_date``, as the ingest jobs write them, to enable partition pruning. Otherwise that column is derived
from ``ts``. Files may use the source system's column names instead of, or alongside, the declared ones.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.sources import files, schemas
from feedpulse.sources.schemas import Schema
from feedpulse.sources.tables import EventTable


@dataclass(frozen=True)
class Log:
    """One of the app's event logs."""

    name: str
    table: str
    event_schema: Schema

    @staticmethod
    def named(name: str) -> Log:
        for log in LOGS:
            if log.name == name:
                return log
        raise ValueError(f"there is no log {name!r}")

    @property
    def schema(self) -> Schema:
        """The event schema plus the ingestion timestamp, ``loaded_at``."""
        return {**self.event_schema, "loaded_at": "timestamp_ntz"}

    @property
    def other_spellings(self) -> Schema:
        """The source system's aliases for this log's columns, mapped to their types."""
        return {
            alias: self.schema[name]
            for alias, name in schemas.COLUMN_ALIASES.items()
            if name in self.schema
        }


FEED = Log("feed", "feed_actions", schemas.FEED_EVENT)
MESSAGES = Log("messages", "message_actions", schemas.MESSAGE_EVENT)
LOGS = (FEED, MESSAGES)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def log_table(spark: SparkSession, data_dir: str, log: Log) -> EventTable:
    """Return the log as a writable, date-partitioned table that any job can read from ``data_dir``."""
    return EventTable(
        spark, table_path(data_dir, log.table), {**log.schema, "event_date": "date"}
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: Schema
) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schema)).parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str, log: Log) -> DataFrame:
    """Read a log with its declared columns and ``event_date``."""
    return _conform_to_schema(
        read_table(spark, data_dir, log.table, _file_schema(spark, data_dir, log)), log
    )


def read_log_files(spark: SparkSession, paths: Sequence[str], log: Log) -> DataFrame:
    """Read exactly the given files, returning the same columns as :func:`read_log`."""
    escaped = (re.sub(r"[][*?{}\\]", r"\\\g<0>", path) for path in paths)
    return _conform_to_schema(
        spark.read.schema(
            schemas.to_ddl({**log.schema, **log.other_spellings})
        ).parquet(*escaped),
        log,
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log: one row per view, like or other action on a post."""
    return read_log(spark, data_dir, FEED)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log: one row per message, with the sender's attributes."""
    return read_log(spark, data_dir, MESSAGES)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both logs into one DataFrame; see :func:`combine_logs`."""
    return combine_logs(read_feed(spark, data_dir), read_messages(spark, data_dir))


def read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiments", schemas.EXPERIMENTS)


def read_cube_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cube_history", schemas.CUBE).select(
        *schemas.CUBE
    )


def stream_log(
    spark: SparkSession, data_dir: str, log: Log, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a log's files, oldest first, with the same columns as :func:`read_log`."""
    # Disable partition discovery, or the schema would change when an empty log gets its first date partition.
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, log.table)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = table_path(data_dir, f"{{{log.table}}}")
    return _conform_to_schema(
        reader.schema(schemas.to_ddl(_file_schema(spark, data_dir, log))).parquet(path),
        log,
    )


def stream_events(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    return combine_logs(
        *(stream_log(spark, data_dir, log, files_per_batch) for log in LOGS)
    )


def combine_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs, tagging each row with ``log_name`` and filling missing columns with null.

    A single aggregation over the union avoids aggregating each log separately and joining the results.
    """
    return feed.withColumn("log_name", F.lit(FEED.name)).unionByName(
        messages.withColumn("log_name", F.lit(MESSAGES.name)), allowMissingColumns=True
    )


def with_event_date(events: DataFrame) -> DataFrame:
    return (
        events
        if "event_date" in events.columns
        else events.withColumn("event_date", F.to_date("ts"))
    )


def _file_schema(spark: SparkSession, data_dir: str, log: Log) -> Schema:
    """Return the read schema for a log: its declared columns plus any aliases that its files may use."""
    aliases, path = log.other_spellings, table_path(data_dir, log.table)
    if files.is_file(spark, path):
        # Predicate pushdown only works if a column is read under one name, which is cheap to check for a single file.
        file_columns = {name.lower() for name in files.parquet_columns(spark, path)}
        if file_columns.isdisjoint({"ts", "time"}):
            raise ValueError(f"{path} has no event time: it needs a column ts or time")
        aliases = {
            alias: dtype for alias, dtype in aliases.items() if alias in file_columns
        }
    return {**log.schema, **aliases}


def _conform_to_schema(events: DataFrame, log: Log) -> DataFrame:
    column_exprs = {name: name for name in log.schema}
    if schemas.MISSPELLED_RECEIVER in events.columns:
        column_exprs["receiver_id"] = (
            f"coalesce(receiver_id, {schemas.MISSPELLED_RECEIVER})"
        )
    if "time" in events.columns:
        column_exprs["ts"] = (
            f"coalesce(ts, `time`, raise_error('a row of {log.table} has no event time in ts or time'))"
        )
    column_exprs["event_date"] = (
        "event_date"
        if "event_date" in events.columns
        else f"to_date({column_exprs['ts']})"
    )
    return events.selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
