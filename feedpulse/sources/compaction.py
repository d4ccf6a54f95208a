"""Compact a log's many incoming Parquet files into a few files per event date."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.periods import on_dates
from feedpulse.scratch import materialize, new_scratch_path
from feedpulse.sizing import footer_session, for_unsorted_write
from feedpulse.sources import files
from feedpulse.sources.logs import Log, log_table, read_log_files
from feedpulse.sources.outputs import write_table
from feedpulse.sources.tables import SnapshotTable, collect_distinct_dates

TARGET_FILE_BYTES = 256 * 2**20

# Limit the input files per pass to bound the list of paths collected on the driver.
_FILES_PER_PASS = 20_000
# Each date in a write adds a scan, so this limit bounds the size of the query plan.
_DATES_PER_WRITE = 64
_BATCH_NAME = "compacted"


class Compactor:
    """Ingests each incoming file exactly once into a log in the data directory ``target``.

    Each pass reads its input files once and stages them in the scratch directory, partitioned by date. It backs up
    the existing rows for those dates, records the input files in a manifest, and only then rewrites the partitions
    from the staged and backed-up rows. After an interruption, the next run repeats only the staging and the rewrite.
    Input files are identified by path and may be deleted once a run has completed.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        log: Log,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        self.spark = spark
        self.log = log
        self.file_bytes = file_bytes
        self.table = log_table(spark, target, log)
        self._saved = f"{target}/compaction/{log.name}/saved"
        manifest_schema = {"path": "string", "length": "bigint", "number": "int"}
        self._taken = SnapshotTable(
            spark, f"{target}/compaction/{log.name}/taken", manifest_schema
        )

    def take_in(self, input_dir: str) -> None:
        """Ingest new files under ``input_dir``. A file without event times fails the pass before any change."""
        pass_id = int(self._taken.last_batch() or 0)
        if pass_id and not files.glob_paths(
            self.spark, self._taken.path, f"_written_{pass_id}"
        ):
            self._write(
                pass_id, new_scratch_path(self.spark, f"{self.log.name}-by-date")
            )
        input_files = materialize(
            files.list_data_files(self.spark, input_dir).select("path", "length")
        )
        while True:
            new_files = materialize(
                input_files.join(self._taken.read(), "path", "left_anti").limit(
                    _FILES_PER_PASS
                )
            )
            if not (paths := [row.path for row in new_files.collect()]):
                return
            pass_id += 1
            staging_dir = new_scratch_path(self.spark, f"{self.log.name}-by-date")
            affected_dates = collect_distinct_dates(self._split(paths, staging_dir))
            write_table(self.table.read_batch(_BATCH_NAME, affected_dates), self._saved)
            self._taken.commit(
                self._taken.read().union(
                    new_files.withColumn("number", F.lit(pass_id))
                ),
                str(pass_id),
            )
            self._write(pass_id, staging_dir, already_split=paths)

    def _write(
        self, pass_id: int, staging_dir: str, already_split: Sequence[str] = ()
    ) -> None:
        """Stage the pass's remaining files in ``staging_dir``, then compact each date partition without a shuffle."""
        remaining_paths = {
            row.path for row in self._sources(pass_id).collect()
        }.difference(already_split)
        staged_df = self._split(sorted(remaining_paths), staging_dir)
        self._gather(staged_df, files.size(self.spark, staging_dir))
        files.put_marker(self.spark, f"{self._taken.path}/_written_{pass_id}")

    def _split(self, paths: Sequence[str], staging_dir: str) -> DataFrame:
        """Append the files' rows to ``staging_dir``, partitioned by date, and return all staged rows.

        The dates and row counts of the result are available from metadata, without a data scan.
        """
        events = read_log_files(self.spark, paths, self.log)
        for_unsorted_write(events).write.parquet(staging_dir, "append", "event_date")
        return (
            footer_session(self.spark).read.schema(events.schema).parquet(staging_dir)
        )

    def _gather(self, staged_df: DataFrame, staged_bytes: int) -> None:
        counts = dict(staged_df.groupBy("event_date").count().collect())
        rows_per_file = math.ceil(
            self.file_bytes * sum(counts.values()) / max(1, staged_bytes)
        )
        for days in batched(
            sorted(counts, key=counts.get, reverse=True), _DATES_PER_WRITE
        ):
            coalesced = (
                staged_df.filter(on_dates([day])).coalesce(
                    math.ceil(counts[day] / rows_per_file)
                )
                for day in days
            )
            self.table.write_batch(
                for_unsorted_write(reduce(DataFrame.union, coalesced), rows_per_file),
                _BATCH_NAME,
            )

    def _sources(self, pass_id: int) -> DataFrame:
        input_files = (
            self._taken.read().filter(F.col("number") == pass_id).drop("number")
        )
        return input_files.union(
            files.list_data_files(self.spark, self._saved).select(input_files.columns)
        )
