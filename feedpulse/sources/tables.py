"""Parquet tables whose writes can be retried after a failure without losing or duplicating rows.

Each table assumes a single writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.sizing import for_unsorted_write
from feedpulse.sources import files
from feedpulse.sources.schemas import Schema, to_ddl

_DATE_PREFIX = "event_date="
_MAX_DATE_WRITERS = 64


@dataclass(frozen=True)
class DatedTable:
    """A table partitioned by ``event_date`` and registered in the catalog if it has a ``name``.

    Spark stages an overwrite and moves it into place on job commit, so a partition is never
    partially written. Partitions absent from the new data are left unchanged.
    """

    spark: SparkSession
    path: str
    schema: Schema
    name: str | None = None

    partitions = {"event_date": "date"}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        schema: Schema,
        path: str | None = None,
        name: str | None = None,
    ) -> Self:
        """Open a table by ``path``, catalog ``name`` or both, creating it if it does not exist."""
        if not (path or name):
            raise ValueError("a table needs a folder or a name")
        if path:
            path = files.qualify_path(spark, path)
            files.make_folder(spark, path)
        if not name:
            return cls(spark, path, schema)
        location_clause = f"LOCATION {quote_sql_string(path)}" if path else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl({**schema, **cls.partitions})}) USING parquet "
            f"PARTITIONED BY ({', '.join(cls.partitions)}) {location_clause}",
            {"name": name},
        )
        metadata_json = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
        ).first()[0]
        table = cls(
            spark,
            files.qualify_path(spark, json.loads(metadata_json)["location"]),
            schema,
            name,
        )
        if path and path != table.path:
            raise ValueError(f"the table {name} is in {table.path}, not in {path}")
        table._update_catalog()
        return table

    def dates(self) -> set[date]:
        return self._dates_matching(f"{_DATE_PREFIX}*")

    def files_of(self, day: date) -> list[str]:
        """List the file names in a date partition. Every write generates new file names."""
        return files.glob_paths(self.spark, self._folder(day), "*")

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the table. If ``dates`` is given, files in other partitions are neither listed nor read."""
        return self._scan(dates).select(*self.schema)

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._write(df, "overwrite")

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    @property
    def _stored_schema(self) -> Schema:
        return {**self.schema, **self.partitions}

    def _dates_matching(self, pattern: str) -> set[date]:
        folders = (
            path.partition("/")[0]
            for path in files.glob_paths(self.spark, self.path, pattern)
        )
        return {
            date.fromisoformat(folder.removeprefix(_DATE_PREFIX)) for folder in folders
        }

    def _folder(self, day: date) -> str:
        return f"{self.path}/{_DATE_PREFIX}{day}"

    def _scan(self, dates: Iterable[date] | None) -> DataFrame:
        stored_dates = self.dates()
        selected_dates = (
            stored_dates if dates is None else stored_dates.intersection(dates)
        )
        if not selected_dates:
            return empty_frame(self.spark, self._stored_schema)
        paths = (
            [self.path]
            if selected_dates == stored_dates
            else [self._folder(day) for day in sorted(selected_dates)]
        )
        return (
            self.spark.read.schema(to_ddl(self._stored_schema))
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by date, splitting large partitions across tasks and coalescing small ones."""
        return df.hint("rebalance", "event_date")

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = self._arrange(df.select(*self._stored_schema)).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode, list(self.partitions)
        )
        self._update_catalog()

    def _update_catalog(self) -> None:
        if self.name:
            self.spark.catalog.recoverPartitions(self.name)


class SummaryTable(DatedTable):
    """A date-partitioned table of aggregates, small enough to write as one file per date."""

    def _arrange(self, df: DataFrame) -> DataFrame:
        return repartition_by_date(df)


class BatchedTable(DatedTable):
    """A table partitioned by date and then by batch ID.

    Rewriting a batch overwrites its previous rows and leaves other batches unchanged.
    """

    partitions = {"event_date": "date", "batch": "string"}

    def write_batch(self, df: DataFrame, batch_id: str) -> None:
        self.replace(df.withColumn("batch", F.lit(batch_id)))

    def dates_of(self, batch_id: str) -> set[date]:
        """Return the dates for which a batch has rows."""
        return self._dates_matching(f"{_DATE_PREFIX}*/batch={batch_id}")

    def read_batch(self, batch_id: str, dates: Iterable[date]) -> DataFrame:
        return self._scan(dates).filter(F.col("batch") == batch_id).select(*self.schema)


class EventTable(BatchedTable):
    """A batched table of raw events. Events arrive roughly in time order, so writes need no shuffle or sort."""

    def _arrange(self, df: DataFrame) -> DataFrame:
        return for_unsorted_write(df)


@dataclass(frozen=True)
class SnapshotTable:
    """A table whose next snapshot is computed from the current one.

    Snapshots alternate between two directories, and a commit marker, written last, identifies the
    current one. An interrupted run therefore leaves the table unchanged. A DataFrame returned by
    :meth:`read` stays valid through the next commit, but not the one after.
    """

    spark: SparkSession
    path: str
    schema: Schema

    def last_batch(self) -> str | None:
        """Return the batch ID of the latest commit."""
        return self._latest()[1]

    def read(self) -> DataFrame:
        version, _ = self._latest()
        if version == 0:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            self._folder(version)
        )

    def commit(self, df: DataFrame, batch_id: str) -> None:
        """Commit ``df`` as the new snapshot and record ``batch_id`` as the last batch applied."""
        version = self._latest()[0] + 1
        df.select(*self.schema).write.parquet(self._folder(version), "overwrite")
        files.put_marker(
            self.spark, f"{self._folder(version)}/_commit_{version}_{batch_id}"
        )

    def _latest(self) -> tuple[int, str | None]:
        markers = (
            path.split("_", 3)
            for path in files.glob_paths(self.spark, self.path, "content-?/_commit_*")
        )
        return max(
            ((int(version), batch_id) for _, _, version, batch_id in markers),
            default=(0, None),
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/content-{version % 2}"


def repartition_by_date(df: DataFrame) -> DataFrame:
    """Repartition by ``event_date``, spreading dates across tasks so that their files are written in parallel."""
    return df.repartition(
        min(df.sparkSession.sparkContext.defaultParallelism, _MAX_DATE_WRITERS),
        "event_date",
    )


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
        )
        .limit(0)
    )


def collect_distinct_dates(df: DataFrame, column: str = "event_date") -> set[date]:
    """Collect a column's distinct dates. The result size is bounded by the date range, not the row count."""
    return {row[0] for row in df.select(column).distinct().collect()}


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, for clauses that do not support parameter binding."""
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"
