"""Detect log partitions that a derived table has not yet processed, including late-arriving data."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.periods import on_dates
from feedpulse.sources import files
from feedpulse.sources.logs import LOGS, table_path
from feedpulse.sources.tables import SnapshotTable, empty_frame

_FINGERPRINT_SCHEMA = {"event_date": "date", "fingerprint": "bigint"}


@dataclass(frozen=True)
class LogState:
    """Per-date fingerprints of file paths, sizes and modification times. Unpartitioned files are keyed by None."""

    fingerprints: dict[date | None, int]

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> LogState:
        """Fingerprint both logs from file metadata. Call before reading them so concurrent writes are not missed."""
        files_df = files.list_data_files(
            spark, *(table_path(data_dir, log.table) for log in LOGS)
        )
        day = F.regexp_extract("path", r"/event_date=([\d-]+)/", 1).try_cast("date")
        return cls(
            dict(
                files_df.groupBy(day)
                .agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
                .collect()
            )
        )

    @property
    def name(self) -> str:
        return hashlib.sha256(
            repr(sorted(self.fingerprints.values())).encode()
        ).hexdigest()[:16]


class ChangeTracker:
    """Tracks the log state last processed by the table in ``folder``.

    A changed date is reprocessed in full, so updates to the table must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = SnapshotTable(spark, f"{folder}/ledger", _FINGERPRINT_SCHEMA)

    def unseen(self, state: LogState) -> Column:
        """Return a filter for the dates whose files changed. It matches every row if an unpartitioned file changed."""
        processed = dict(self._table.read().collect())
        changed_dates = {
            day
            for day, fingerprint in state.fingerprints.items()
            if processed.get(day) != fingerprint
        }
        return F.lit(True) if None in changed_dates else on_dates(changed_dates)

    def record(self, state: LogState) -> None:
        """Mark ``state`` as processed. Call only after the derived table has been committed."""
        spark = self._table.spark
        values_sql = ", ".join(
            f"(try_cast('{day}' AS date), {fingerprint}L)"
            for day, fingerprint in state.fingerprints.items()
        )
        state_df = (
            spark.sql(f"VALUES {values_sql}").toDF(*_FINGERPRINT_SCHEMA)
            if values_sql
            else empty_frame(spark, _FINGERPRINT_SCHEMA)
        )
        self._table.commit(state_df, state.name)
