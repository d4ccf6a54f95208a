"""Count and ratio metrics. All jobs use this module to compute views, likes and their ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two counted feed actions. Any other value counts as activity, but not as a view or a like.
VIEW = "view"
LIKE = "like"

# Relative tolerance for treating two computed floating-point values as equal.
FLOAT_TOLERANCE = 1e-12


def action_counts() -> list[Column]:
    """Return the ``views`` and ``likes`` aggregate expressions for feed rows."""
    return [
        F.expr(f"count_if(action = '{VIEW}') AS views"),
        F.expr(f"count_if(action = '{LIKE}') AS likes"),
    ]


def totals(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.expr(f"sum(`{column}`) AS `{column}`") for column in columns]


def sum_if(condition: Column, value: str | Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(
        F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(
            0
        )
    )


def ctr() -> Column:
    """Return the row-level CTR (likes / views), or null if there are no views."""
    return F.try_divide("likes", "views")


def pooled_ctr() -> Column:
    """Return a group's total likes divided by its total views. This is not the mean of the row-level CTRs."""
    return F.try_divide(F.sum("likes"), F.sum("views"))


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return a ratio of counts rounded half to even, or null if the denominator is 0.

    Scaling before dividing avoids floating-point error on exact ties, so they round to the even neighbour.
    """
    scale = 10.0**digits
    return F.rint(F.try_divide(numerator * scale, denominator)) / scale


def percent(numerator: str, denominator: str, digits: int | None = None) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded half to even if ``digits`` is given."""
    if digits is None:
        return F.try_divide(F.col(numerator) * 100.0, denominator)
    return rounded_ratio(F.col(numerator) * 100.0, F.col(denominator), digits)


def subtract_with_tolerance(left: Column, right: Column) -> Column:
    """Return ``left - right``, or exactly 0 if the difference is within floating-point tolerance."""
    difference = left - right
    return F.when(F.abs(difference) <= FLOAT_TOLERANCE * F.abs(left), 0.0).otherwise(
        difference
    )


def round_half_even(value: Column, digits: int) -> Column:
    scale = 10.0**digits
    return F.rint(value * scale) / scale
