"""Exact audience counts by period, trailing window and segment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedpulse.functions.labels import UNKNOWN, label_sql
from feedpulse.functions.measures import ctr, sum_if, totals
from feedpulse.functions.periods import (
    DAY,
    DateRange,
    date_literal,
    explode_grains,
    period_start,
)
from feedpulse.operators.activity import merge_counts, feed_activity
from feedpulse.operators.joins import cross_join_values, join_lookup
from feedpulse.operators.ordering import get_top_n_per_group
from feedpulse.operators.segments import (
    OVERALL_SEGMENT,
    SEGMENT_KEYS,
    aggregate_by_segment,
)
from feedpulse.scratch import materialize, materialize_to_parquet

GRAINS = ("day", "week", "month")

# Maximum values per attribute that get their own bit in a 64-bit mask. Bit 0 represents all other values.
MAX_COMMON_VALUES = 63


def build_dashboard(feed: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute distinct users and posts, views, likes and CTR per day, week and month, overall and per segment."""
    keys = ["grain", "period_start", *SEGMENT_KEYS]
    user_days = materialize_to_parquet(
        feed_activity(feed, "event_date", *attributes), "user-days"
    )
    daily_totals = materialize(
        aggregate_by_segment(
            user_days,
            ["event_date"],
            attributes,
            totals("views", "likes"),
            overall=True,
        )
    )
    common_values = _most_viewed_values(daily_totals, attributes)
    return (
        merge_counts(
            daily_totals.select(
                explode_grains(*GRAINS), *SEGMENT_KEYS, "views", "likes"
            ),
            *keys,
        )
        .join(
            count_distinct_per_period(user_days, "user_id", common_values, "users"),
            keys,
        )
        .join(
            count_distinct_per_period(feed, "post_id", common_values, "posts"),
            keys,
            "left",
        )
        .fillna(0, "posts")
        .select(*keys, "users", "posts", "views", "likes", ctr().alias("ctr"))
    )


def count_distinct_per_period(
    df: DataFrame,
    id_col: str,
    common_values: Mapping[str, Sequence[str]],
    output_col: str,
) -> DataFrame:
    """Compute the exact distinct count of ``id_col`` per segment and per day, week and month.

    ``common_values`` maps each attribute to at most :data:`MAX_COMMON_VALUES` value labels. The common values an id
    occurs with are stored in a bitmask, so the shuffle has one row per id and period rather than per id, period and
    segment. Every other value needs an extra row, so the choice of values affects performance but never the result.
    """
    if any(len(labels) > MAX_COMMON_VALUES for labels in common_values.values()):
        raise ValueError(f"an attribute has room for {MAX_COMMON_VALUES} common values")
    bitmasks = (
        _with_segment_bits(df.filter(F.col(id_col).isNotNull()), common_values)
        .select(
            "*",
            F.posexplode(F.array(*map(period_start, GRAINS))).alias(
                "grain", "period_start"
            ),
        )
        .groupBy(id_col, "grain", "period_start", "place", "rare_value")
        .agg(
            F.array(
                *(F.bit_or(f"bits_{index}") for index in range(len(common_values) + 1))
            ).alias("bits")
        )
    )
    # Segment number = 64 * attribute index + bit. Number 0 is the row's own segment (overall or a rare value).
    labels = {0: OVERALL_SEGMENT}
    for index, values in enumerate(common_values.values(), 1):
        labels |= {64 * index + bit: label for bit, label in enumerate(values, 1)}
    common_label = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))[
        F.col("number")
    ]
    return (
        cross_join_values(bitmasks, "number", labels)
        .filter("getbit(bits[shiftright(number, 6)], number & 63) = 1")
        .groupBy("grain", "period_start", "place", "rare_value", "number")
        .agg(F.count("*").alias(output_col))
        .select(
            F.lit(list(GRAINS))[F.col("grain")].alias("grain"),
            "period_start",
            F.lit([OVERALL_SEGMENT, *common_values])[
                F.expr("place + shiftright(number, 6)")
            ].alias("dimension"),
            F.when(F.col("place") == 0, common_label)
            .otherwise(F.col("rare_value"))
            .alias("dimension_value"),
            output_col,
        )
    )


def trailing_audiences(events: DataFrame, window_days: Mapping[str, int]) -> DataFrame:
    """Count exact distinct users per active date and trailing window. ``window_days`` maps names to lengths in days.

    Each user is counted only through their latest visit. Visits are pre-aggregated by date and by days
    until the user's next visit, and only those aggregates are exploded over the dates they cover.
    """
    max_days = max(window_days.values())
    next_visit = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    days_ago = F.col("days_ago")
    return (
        events.select("user_id", "event_date")
        .distinct()
        .select(
            "event_date",
            F.least(F.datediff(next_visit, "event_date"), F.lit(max_days)).alias(
                "latest_for"
            ),
        )
        .groupBy("event_date", "latest_for")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.col("latest_for") - 1))
        )
        .groupBy(F.date_add("event_date", days_ago).alias("event_date"))
        .agg(
            F.bool_or(days_ago == 0).alias("is_active"),
            *(
                sum_if(days_ago < days, "users").alias(name)
                for name, days in window_days.items()
            ),
        )
        .filter("is_active")
        .drop("is_active")
    )


def segment_shortfall(
    feed: DataFrame,
    target_date: date,
    attributes: Sequence[str],
    baseline_days: int = 7,
) -> DataFrame:
    """Compare each segment's users on ``target_date`` with its trailing mean. ``place`` 1 is the largest drop."""
    is_target_date = F.col("event_date") == date_literal(target_date)
    recent_feed = feed.filter(
        DateRange(target_date - baseline_days * DAY, target_date).covers()
    )
    visits = recent_feed.select("event_date", "user_id", *attributes).distinct()
    segments = materialize(
        aggregate_by_segment(visits, ["event_date", "user_id"], attributes, [])
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.count_if(is_target_date).alias("users"),
            F.count_if(~is_target_date).alias("earlier"),
        )
        # Scaling by the number of baseline days keeps the change an integer, so ties are exact.
        .withColumn("scaled_change", F.col("users") * baseline_days - F.col("earlier"))
    )
    # Free-text attributes have unbounded cardinality, so rank the distinct changes instead of the segments.
    running_count = F.sum("ties").over(
        Window.partitionBy("dimension").orderBy("scaled_change")
    )
    ranks = (
        segments.groupBy("dimension", "scaled_change")
        .agg(F.count("*").alias("ties"))
        .select(
            "dimension",
            "scaled_change",
            (running_count - F.col("ties") + 1).cast("int").alias("place"),
        )
    )
    return join_lookup(segments, ranks, ["dimension", "scaled_change"]).select(
        *SEGMENT_KEYS,
        "users",
        (F.col("earlier") / baseline_days).alias("baseline"),
        (F.col("scaled_change") / baseline_days).alias("change"),
        F.try_divide(F.col("scaled_change") * 100, "earlier").alias("change_pct"),
        "place",
    )


def _most_viewed_values(
    daily_totals: DataFrame, attributes: Sequence[str]
) -> dict[str, list[str]]:
    """Return the labels of each attribute's top :data:`MAX_COMMON_VALUES` values, in descending order of views."""
    segment_views = daily_totals.groupBy(*SEGMENT_KEYS).agg(*totals("views"))
    top_values = get_top_n_per_group(
        segment_views,
        ["dimension"],
        [F.desc("views"), "dimension_value"],
        MAX_COMMON_VALUES,
    )
    ranked_rows = sorted(top_values.select("place", *SEGMENT_KEYS).collect())
    return {
        name: [row.dimension_value for row in ranked_rows if row.dimension == name]
        for name in attributes
    }


def _with_segment_bits(
    df: DataFrame, common_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ``place`` 0 and a bitmask ``bits_<n>`` encoding the nth attribute's value. ``bits_0`` is always 1.

    Each value outside ``common_values`` produces an extra copy of the row, with the attribute's 1-based
    index as ``place``, the value's label as ``rare_value``, and all attribute bitmasks set to zero.
    """

    def get_bit_position(attribute: str, labels: Sequence[str]) -> Column:
        values = F.lit(list(labels)).try_cast(ArrayType(df.schema[attribute].dataType))
        null_position = F.lit(labels.index(UNKNOWN) + 1 if UNKNOWN in labels else 0)
        return F.coalesce(
            F.array_position(values, F.col(attribute)).cast("int"), null_position
        )

    attributes_by_index = dict(enumerate(common_values, 1))
    with_positions = df.withColumns(
        {
            f"bit_{index}": get_bit_position(name, common_values[name])
            for index, name in attributes_by_index.items()
        }
    )
    rare_conditions = [
        f"(place = {index} AND bit_{index} = 0)" for index in attributes_by_index
    ]
    rare_value_cases = " ".join(
        f"WHEN {index} THEN {label_sql(name)}"
        for index, name in attributes_by_index.items()
    )
    return (
        cross_join_values(with_positions, "place", [0, *attributes_by_index])
        .filter(" OR ".join(["place = 0", *rare_conditions]))
        .selectExpr(
            "*",
            f"CASE place WHEN 0 THEN '' {rare_value_cases} END AS rare_value",
            "1L AS bits_0",
            *(
                f"if(place = 0, shiftleft(1L, bit_{index}), 0L) AS bits_{index}"
                for index in attributes_by_index
            ),
        )
    )
