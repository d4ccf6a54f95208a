"""Guardrail metrics that an experiment must not degrade, regardless of its effect on CTR."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.measures import sum_if
from feedpulse.functions.periods import on_or_after
from feedpulse.operators.activity import user_activity
from feedpulse.operators.joins import join_lookup
from feedpulse.operators.series import unpivot_metrics
from feedpulse.operators.units import (
    EXPERIMENT_KEYS,
    get_experiment_date_range,
    is_during_experiment,
)
from feedpulse.scratch import materialize

GUARDRAIL_METRICS = ("active_days", "messages", "returned")
RETURN_WINDOW_DAYS = 7


def compute_guardrail_metrics(
    units: DataFrame, events: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Compute a ``value`` per unit and ``metric``: active days and messages sent during the experiment, and return after it.

    ``returned`` is null until the logs extend :data:`RETURN_WINDOW_DAYS` days past the experiment's end date.
    """
    date_range = get_experiment_date_range(experiments)
    recent_events = events.filter(
        on_or_after(date_range.first) if date_range else F.lit(False)
    )
    user_days = materialize(
        user_activity(recent_events, "event_date").select(
            "user_id", "event_date", "messages"
        )
    )
    window_end = F.date_add("end_date", RETURN_WINDOW_DAYS)
    is_observed = (window_end <= user_days.select(F.max("event_date")).scalar()).alias(
        "is_observed"
    )
    schedule = experiments.select(
        *EXPERIMENT_KEYS, "start_date", "end_date", is_observed
    )
    in_return_window = (F.col("event_date") > F.col("end_date")) & (
        F.col("event_date") <= window_end
    )
    unit_metrics = (
        join_lookup(
            units.select(*EXPERIMENT_KEYS, "arm", "user_id"), schedule, EXPERIMENT_KEYS
        )
        .join(user_days, "user_id")
        .groupBy("user_id", *EXPERIMENT_KEYS, "arm")
        .agg(
            F.count_if(is_during_experiment()).alias("active_days"),
            sum_if(is_during_experiment(), "messages").alias("messages"),
            F.max(F.when(F.col("is_observed"), in_return_window.cast("int"))).alias(
                "returned"
            ),
        )
    )
    return unpivot_metrics(unit_metrics, [*EXPERIMENT_KEYS, "arm"], GUARDRAIL_METRICS)
