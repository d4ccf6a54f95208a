"""Streaming jobs for the dashboard tables: daily KPIs, top posts and 15-minute metrics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.measures import ctr
from feedpulse.operators import posts, slots
from feedpulse.operators.activity import (
    merge_counts,
    feed_activity,
    feed_kpis,
    user_activity,
)
from feedpulse.scratch import new_scratch_path
from feedpulse.sources.logs import FEED, stream_events, stream_log
from feedpulse.sources.tables import SummaryTable
from feedpulse.streaming.batches import for_each_batch, empty_batch
from feedpulse.streaming.tally import Transform, Tally, difference


def stream_feed_kpis(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Incrementally update exact daily active users, views, likes and CTR, and return the stored table."""
    feed = stream_log(spark, data_dir, FEED, files_per_batch).select(
        "event_date", "user_id", "action"
    )
    return _IncrementalSummary(
        keys=("event_date", "user_id"),
        count=lambda df: feed_activity(df, "event_date"),
        effect=lambda old, new: difference(
            feed_kpis(new), feed_kpis(old), "event_date"
        ).drop("ctr"),
        combine=lambda deltas: merge_counts(deltas, "event_date"),
        present=lambda daily_kpis: daily_kpis.withColumn("ctr", ctr()),
    ).follow(feed, folder or new_scratch_path(spark, "feed-kpis"), every)


def stream_top_posts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
    size: int = posts.TOP_POSTS_LIMIT,
) -> DataFrame:
    """Incrementally update each day's most viewed posts. All posts are counted, so any can reach the top N later.

    Counts never decrease, so a day's top N always comes from its previous top N and the top posts updated by the
    batch. Only those candidates are ranked, so increasing ``size`` requires a new ``folder``.
    """

    def select_top_posts(post_counts: DataFrame) -> DataFrame:
        latest_counts = post_counts.groupBy("event_date", "post_id").agg(
            *(F.max(name).alias(name) for name in ("views", "likes"))
        )
        return posts.get_most_viewed_posts(latest_counts, size)

    feed = stream_log(spark, data_dir, FEED, files_per_batch).select(
        "event_date", "post_id", "action"
    )
    return _IncrementalSummary(
        keys=("event_date", "post_id"),
        count=posts.post_days,
        effect=lambda _, new: select_top_posts(new),
        combine=select_top_posts,
    ).follow(feed, folder or new_scratch_path(spark, "top-posts"), every)


def stream_slot_metrics(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Incrementally update the six metrics per 15-minute slot. Late rows update their slot, with no lateness limit."""

    def compute_slot_deltas(old: DataFrame, new: DataFrame) -> DataFrame:
        deltas = difference(
            slots.aggregate_slot_counts(new), slots.aggregate_slot_counts(old), "period"
        )
        return deltas.withColumn("event_date", F.to_date("period"))

    events = stream_events(spark, data_dir, files_per_batch).select(
        "event_date", "ts", "user_id", "action", "log_name"
    )
    slot_metrics = _IncrementalSummary(
        keys=("event_date", "period", "user_id"),
        count=lambda df: user_activity(df, "event_date", slots.period()),
        effect=compute_slot_deltas,
        combine=lambda deltas: merge_counts(deltas, "event_date", "period"),
        present=lambda counts: slots.with_slot_ctr(
            slots.filter_slots_in_both_logs(counts)
        ),
    ).follow(events, folder or new_scratch_path(spark, "slot-metrics"), every)
    return slot_metrics.drop("event_date")


@dataclass(frozen=True)
class _IncrementalSummary:
    """An incrementally updated per-date summary of state that is too large to re-aggregate on every batch.

    ``count`` aggregates a batch into additive counts by ``keys``. ``effect`` computes the summary update from those
    keys' counts before and after the batch. ``combine`` merges the updates, and ``present`` builds the final output.
    """

    keys: tuple[str, ...]
    count: Transform
    effect: Callable[[DataFrame, DataFrame], DataFrame]
    combine: Transform
    present: Transform = lambda df: df

    def follow(
        self, stream: DataFrame, folder: str, every: timedelta | None
    ) -> DataFrame:
        """Update ``<folder>/table`` from the stream and return it."""
        template_df = self.count(empty_batch(stream))
        detail_state = Tally(
            template_df, lambda df: merge_counts(df, *self.keys), f"{folder}/details"
        )
        summary_state = Tally(
            self.effect(template_df, template_df), self.combine, f"{folder}/effects"
        )
        table = SummaryTable(
            stream.sparkSession,
            f"{folder}/table",
            dict(self.present(summary_state.merged(())).dtypes),
        )

        def process_batch(batch_df: DataFrame, batch: int) -> None:
            detail_state.add(self.count(batch_df), batch)
            summary_state.add(
                self.effect(*detail_state.revision(batch, self.keys)), batch
            )
            table.replace(
                self.present(summary_state.merged(summary_state.dates_of(batch)))
            )

        for_each_batch(stream, process_batch, folder, every)
        return table.read()
