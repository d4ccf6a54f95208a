"""Aggregation by multiple user attributes in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.labels import label_sql, segment_label

SEGMENT_KEYS = ["dimension", "dimension_value"]
OVERALL_SEGMENT = "all"


def aggregate_by_segment(
    df: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    aggs: Sequence[Column],
    overall: bool = False,
) -> DataFrame:
    """Aggregate by key and by each attribute's values, identified by ``dimension`` and ``dimension_value``.

    Uses a single grouping-sets aggregation, so it needs only one shuffle. ``overall`` adds the segment ``all``.
    """
    # Nulls must merge with the string "unknown" before grouping. Numbers are labelled afterwards, which is cheaper.
    string_labels = {
        name: segment_label(name)
        for name, dtype in df.dtypes
        if name in attributes and dtype == "string"
    }
    grouping_sets = [[*keys, name] for name in attributes] + (
        [list(keys)] if overall else []
    )
    dimension_cases = " ".join(
        f"WHEN grouping(`{name}`) = 0 THEN '{name}'" for name in attributes
    )
    value_cases = " ".join(
        f"WHEN grouping(`{name}`) = 0 THEN {label_sql(name)}" for name in attributes
    )
    return (
        df.withColumns(string_labels)
        .groupingSets(grouping_sets, *keys, *attributes)
        .agg(
            F.expr(f"CASE {dimension_cases} ELSE '{OVERALL_SEGMENT}' END AS dimension"),
            F.expr(
                f"CASE {value_cases} ELSE '{OVERALL_SEGMENT}' END AS dimension_value"
            ),
            *aggs,
        )
        .drop(*attributes)
    )
