"""Streaming state stored as partial aggregates, which each micro-batch adds to without rewriting existing state."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.periods import date_literal
from feedpulse.operators.joins import join_lookup
from feedpulse.scratch import materialize
from feedpulse.sources import files
from feedpulse.sources.schemas import to_ddl
from feedpulse.sources.tables import DatedTable, SnapshotTable, empty_frame

Transform = Callable[[DataFrame], DataFrame]

# Number of batches stored separately before they are compacted into one row per key.
RECENT_BATCHES = 8

# Partition value for rows that have no event_date column.
_PLACEHOLDER_DATE = date(1970, 1, 1)


class Tally:
    """Partial aggregates with the schema of ``template_df``, which ``merge_fn`` reduces to one row per key.

    If there is an ``event_date`` column, it must be part of the key.

    Each batch is written to the next slot of a ring buffer. When the buffer is full, it is compacted into the
    affected date partitions. Each compacted partition alternates between two tables, and an index committed last
    records which is current. This bounds the file count and keeps the state consistent after a failure at any point.
    """

    def __init__(
        self, template_df: DataFrame, merge_fn: Transform, folder: str
    ) -> None:
        self._spark = template_df.sparkSession
        self._merge = merge_fn
        self._folder = folder
        self._columns = template_df.columns
        self._schema = {**dict(template_df.dtypes), "event_date": "date"}
        self._settled = [
            DatedTable(self._spark, f"{folder}/settled-{side}", self._schema)
            for side in (0, 1)
        ]
        self._index = SnapshotTable(
            self._spark, f"{folder}/index", {"event_date": "date", "side": "int"}
        )
        last_compaction_batch = self._index.last_batch()
        self._first_recent = int(last_compaction_batch or 0)
        self._sides: dict[date, int] = (
            dict(self._index.read().collect()) if last_compaction_batch else {}
        )

    def add(self, df: DataFrame, batch: int) -> None:
        """Write a batch's rows, overwriting any earlier attempt. Batches must arrive in order, starting from 0."""
        if batch - self._first_recent >= RECENT_BATCHES:
            self._settle(batch)
        slot_path = self._slot(batch).path
        writer = (
            self._dated(df)
            .hint("rebalance", "event_date")
            .write.option("partitionOverwriteMode", "static")
        )
        writer.parquet(slot_path, "overwrite", "event_date")
        files.put_marker(self._spark, f"{slot_path}/_batch_{batch}")

    def added(self, batch: int) -> DataFrame:
        """Return the rows written by the latest batch."""
        return self._slot(batch).read().select(self._columns)

    def dates_of(self, batch: int) -> set[date]:
        """Return the partition dates written by the latest batch."""
        return self._slot(batch).dates()

    def dates(self) -> set[date]:
        return set(self._sides).union(*map(self.dates_of, self._recent()))

    def parts(
        self, dates: Iterable[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the unmerged partial aggregates, optionally limited to ``dates`` and batch IDs below ``before``."""
        requested_dates = self.dates() if dates is None else set(dates)
        sources = [
            (self._slot(batch), requested_dates)
            for batch in self._recent()
            if before is None or batch < before
        ]
        for side, table in enumerate(self._settled):
            sources.append(
                (
                    table,
                    {day for day in requested_dates if self._sides.get(day) == side},
                )
            )
        dfs = [
            table.read(partition_dates)
            for table, partition_dates in sources
            if partition_dates and partition_dates & table.dates()
        ]
        return reduce(
            DataFrame.union, dfs or [empty_frame(self._spark, self._schema)]
        ).select(self._columns)

    def merged(self, dates: Iterable[date] | None = None) -> DataFrame:
        return self._merge(self.parts(dates))

    def earlier(
        self, batch: int, keys: DataFrame, dates: Iterable[date] | None = None
    ) -> DataFrame:
        """Return the partial aggregates stored for ``keys`` before ``batch``, filtering out other rows on read."""
        partials = self.parts(dates, before=batch)
        return (
            join_lookup(partials, keys.distinct(), keys.columns, "left_semi").select(
                self._columns
            )
            if batch
            else partials
        )

    def revision(
        self, batch: int, keys: Sequence[str] | DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the merged rows for the latest batch's keys, before and after that batch.

        ``keys`` is either the key column names or a DataFrame of keys to look up, which must include the batch's keys.
        """
        batch_df = self.added(batch)
        dates = self.dates_of(batch) if "event_date" in self._columns else None
        old_state = self._merge(
            self.earlier(
                batch,
                keys if isinstance(keys, DataFrame) else batch_df.select(*keys),
                dates,
            )
        )
        old_state = materialize(old_state) if batch else old_state
        return old_state, self._merge(old_state.unionByName(batch_df))

    def _settle(self, batch: int) -> None:
        affected_dates = set().union(
            *(
                self.dates_of(recent_batch)
                for recent_batch in self._recent()
                if recent_batch < batch
            )
        )
        side_by_date = self._sides | {
            day: 1 - self._sides.get(day, 1) for day in affected_dates
        }
        for side, table in enumerate(self._settled):
            if dates_to_compact := {
                day for day in affected_dates if side_by_date[day] == side
            }:
                stale_files = {day: table.files_of(day) for day in dates_to_compact}
                table.replace(
                    self._dated(self._merge(self.parts(dates_to_compact, before=batch)))
                )
                # If a date's rows cancel out, its files from two compactions ago remain, so drop it from the index.
                side_by_date = {
                    day: active_side
                    for day, active_side in side_by_date.items()
                    if day not in dates_to_compact
                    or table.files_of(day) != stale_files[day]
                }
        self._index.commit(
            self._spark.createDataFrame(
                side_by_date.items(), to_ddl(self._index.schema)
            ).coalesce(1),
            str(batch),
        )
        self._sides, self._first_recent = side_by_date, batch

    def _recent(self) -> list[int]:
        stored_batches = (
            int(marker.rpartition("_")[2])
            for marker in files.glob_paths(self._spark, self._folder, "*/_batch_*")
        )
        return sorted(batch for batch in stored_batches if batch >= self._first_recent)

    def _slot(self, batch: int) -> DatedTable:
        return DatedTable(
            self._spark, f"{self._folder}/recent-{batch % RECENT_BATCHES}", self._schema
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        dated_df = (
            df
            if "event_date" in self._columns
            else df.withColumn("event_date", date_literal(_PLACEHOLDER_DATE))
        )
        return dated_df.select(
            *(F.col(name).cast(dtype) for name, dtype in self._schema.items())
        )


def difference(new: DataFrame, old: DataFrame, *keys: str) -> DataFrame:
    """Return delta rows that sum to ``new`` minus ``old`` when grouped by ``keys``."""
    return new.unionByName(
        old.select(
            *(
                name if name in keys else (-old[name]).alias(name)
                for name in old.columns
            )
        )
    )
