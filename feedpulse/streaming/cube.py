"""Streaming job that maintains the daily activity cube."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.concurrency import run_concurrently
from feedpulse.functions.labels import any_null
from feedpulse.functions.measures import action_counts, totals
from feedpulse.operators import cube, profiles
from feedpulse.operators.activity import merge_counts, is_feed_event, is_message_event
from feedpulse.operators.cube import USER_DAY_KEYS
from feedpulse.operators.segments import aggregate_by_segment
from feedpulse.plans.cube import get_or_create_cube_table
from feedpulse.scratch import materialize, new_scratch_path
from feedpulse.sources.logs import stream_events
from feedpulse.sources.schemas import COUNTERS, CUBE_KEY, PROFILE
from feedpulse.sources.tables import DatedTable
from feedpulse.streaming.batches import for_each_batch, empty_batch
from feedpulse.streaming.tally import Tally, difference

_PAIR_KEY = ["event_date", "user_id", "receiver_id"]

# The counters plus the number of contributing user-days, which drops to zero when a key no longer occurs.
_MEASURES = [*COUNTERS, "user_days"]


def stream_daily_cube(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
    table: str | None = None,
) -> DataFrame:
    """Incrementally update the cube in ``<folder>/table`` and return it.

    Each micro-batch applies deltas for the user-days it affects. If it changes the profile under which a user
    was counted on other dates, only that user's counts on those dates are reassigned to the new profile.
    """
    folder = folder or new_scratch_path(spark, "cube")
    events = stream_events(spark, data_dir, files_per_batch).select(
        "log_name", *_PAIR_KEY, *PROFILE, "ts", "action"
    )
    streaming_cube = _StreamingCube(
        empty_batch(events),
        folder,
        get_or_create_cube_table(spark, f"{folder}/table", table),
    )
    for_each_batch(events, streaming_cube.apply, folder, every)
    return streaming_cube.published.read()


class _StreamingCube:
    """Maintains the published cube and the state tables it is derived from."""

    def __init__(
        self, template_df: DataFrame, folder: str, output_table: DatedTable
    ) -> None:
        counts = _count(template_df)
        observed_profiles = profiles.get_observed_profiles(counts)
        user_days = _compute_user_day_deltas(
            counts, _count_messages_per_pair(counts), _count_messages_per_pair(counts)
        )
        self.published = output_table
        self.pairs = Tally(
            _count_messages_per_pair(counts),
            lambda df: merge_counts(df, *_PAIR_KEY),
            f"{folder}/pairs",
        )
        self.days = Tally(
            user_days,
            lambda df: profiles.get_latest_attributes(df, USER_DAY_KEYS, PROFILE),
            f"{folder}/user-days",
        )
        self.shown = Tally(
            observed_profiles, profiles.merge_shown_profiles, f"{folder}/profiles"
        )
        # User-days with null attributes filled from the profile. Looked up by user, so not partitioned by their date.
        self.borrowing = Tally(
            _filter_incomplete_profiles(_select_facts(user_days)),
            lambda df: _merge_deltas(df, "user_id", "day", *PROFILE),
            f"{folder}/borrowing",
        )
        segment_totals = _aggregate_by_segment(
            _select_facts(user_days), profiles.resolve_profiles(observed_profiles)
        )
        self.totals = Tally(
            segment_totals, lambda df: _merge_deltas(df, *CUBE_KEY), f"{folder}/totals"
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        spark = self.published.spark
        counts = materialize(_count(batch_df))
        run_concurrently(
            spark,
            lambda: self.pairs.add(_count_messages_per_pair(counts), batch),
            lambda: self.shown.add(profiles.get_observed_profiles(counts), batch),
        )
        self.days.add(
            _compute_user_day_deltas(counts, *self.pairs.revision(batch, _PAIR_KEY)),
            batch,
        )
        old_user_days, new_user_days = self.days.revision(batch, USER_DAY_KEYS)
        fact_deltas = materialize(
            difference(
                _select_facts(new_user_days),
                _select_facts(old_user_days),
                *USER_DAY_KEYS,
                *PROFILE,
            )
        )
        old_profiles, new_profiles = map(
            profiles.resolve_profiles,
            self.shown.revision(batch, fact_deltas.select("user_id")),
        )
        facts_to_reassign = self.borrowing.earlier(
            batch, new_profiles.subtract(old_profiles).select("user_id")
        )
        facts_to_reassign = (
            materialize(facts_to_reassign) if batch else facts_to_reassign
        ).withColumnRenamed("day", "event_date")
        cube_deltas = difference(
            _aggregate_by_segment(
                fact_deltas.unionByName(facts_to_reassign), new_profiles
            ),
            _aggregate_by_segment(facts_to_reassign, old_profiles),
            *CUBE_KEY,
        )
        run_concurrently(
            spark,
            lambda: self.borrowing.add(_filter_incomplete_profiles(fact_deltas), batch),
            lambda: self.totals.add(cube_deltas, batch),
        )
        self.published.replace(self.totals.merged(self.totals.dates_of(batch)))


def _count(events: DataFrame) -> DataFrame:
    message_count = F.count("receiver_id").alias("messages")
    return profiles.aggregate_observations(
        events, ["log_name", *_PAIR_KEY], PROFILE, *action_counts(), message_count
    )


def _count_messages_per_pair(counts: DataFrame) -> DataFrame:
    return merge_counts(
        counts.filter(is_message_event()).select(*_PAIR_KEY, "messages"), *_PAIR_KEY
    )


def _compute_user_day_deltas(
    counts: DataFrame, old_pairs: DataFrame, new_pairs: DataFrame
) -> DataFrame:
    """Return a batch's counter deltas per user-day, with the attributes of that user-day's latest feed row."""
    feed_counts = counts.filter(is_feed_event()).select(
        *USER_DAY_KEYS, *PROFILE, "ts", "views", "likes"
    )
    message_deltas = difference(
        cube.message_user_days(new_pairs),
        cube.message_user_days(old_pairs),
        *USER_DAY_KEYS,
    )
    return profiles.get_latest_attributes(
        feed_counts.unionByName(message_deltas, True).fillna(0, list(COUNTERS)),
        USER_DAY_KEYS,
        PROFILE,
    )


def _select_facts(days: DataFrame) -> DataFrame:
    return days.selectExpr(*USER_DAY_KEYS, *PROFILE, *COUNTERS, "1L AS user_days")


def _filter_incomplete_profiles(facts: DataFrame) -> DataFrame:
    return facts.filter(any_null(PROFILE)).withColumnRenamed("event_date", "day")


def _aggregate_by_segment(facts: DataFrame, user_profiles: DataFrame) -> DataFrame:
    return aggregate_by_segment(
        cube.fill_profiles(facts, user_profiles),
        ["event_date"],
        PROFILE,
        totals(*_MEASURES),
    )


def _merge_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    return merge_counts(deltas, *keys).filter("user_days != 0")
