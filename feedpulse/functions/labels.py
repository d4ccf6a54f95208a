"""Column expressions for segment labels and number formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedpulse.functions.measures import round_half_even

UNKNOWN = "unknown"
NOT_AVAILABLE = "n/a"


def any_null(attributes: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in attributes))


def label_sql(attribute: str, keep_null: bool = False) -> str:
    """Return SQL that casts an attribute to string, coalescing null to ``unknown`` unless ``keep_null`` is set."""
    cast_sql = f"CAST(`{attribute}` AS string)"
    return cast_sql if keep_null else f"coalesce({cast_sql}, '{UNKNOWN}')"


def segment_label(attribute: str) -> Column:
    return F.expr(label_sql(attribute))


def explode_segments(attributes: Sequence[str], keep_null: bool = False) -> Column:
    """Explode each row into one row per attribute, adding ``dimension`` and ``dimension_value``."""
    segments = (
        f"struct('{name}' AS dimension, {label_sql(name, keep_null)} AS dimension_value)"
        for name in attributes
    )
    return F.expr(f"inline(array({', '.join(segments)}))")


def format_number_label(column: str) -> Column:
    """Format a number in fixed-point notation, with no decimals for integers and three otherwise."""
    value = F.col(column).cast("double")
    return (
        F.when(value.isNull(), NOT_AVAILABLE)
        .when(value == F.rint(value), F.format_string("%.0f", value))
        .otherwise(F.format_string("%.3f", value))
    )


def format_decimal_label(column: str, unit: str = "%") -> Column:
    """Format a number with two decimals and a unit suffix, such as ``21.50%``."""
    value = F.col(column)
    formatted = F.format_string("%.2f%s", round_half_even(value, 2), F.lit(unit))
    return F.when(value.isNull(), NOT_AVAILABLE).otherwise(formatted)
