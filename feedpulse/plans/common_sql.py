"""DuckDB SQL fragments shared by the ``_sql`` modules.

Those modules favour simplicity over performance. They provide independent reference implementations
that the tests compare each job against.
"""

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"

FEED = "feed AS (SELECT *, ts::DATE AS event_date FROM feed_actions)"
MESSAGES = "sent AS (SELECT *, ts::DATE AS event_date FROM message_actions)"
LOGS = f"{FEED}, {MESSAGES}"

ACTIVE_DAYS = "active AS (SELECT user_id, event_date FROM feed UNION SELECT user_id, event_date FROM sent)"
NEW_USERS = """starts AS (
    SELECT user_id, min(event_date) AS start_date FROM feed GROUP BY user_id
    UNION SELECT user_id, min(event_date) FROM sent GROUP BY user_id)"""

SLOT = "time_bucket(INTERVAL 15 MINUTE, ts)"


def round_ratio_half_even(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL that rounds a ratio of counts half to even, using integer arithmetic."""
    scaled = f"({10**digits} * {numerator})"
    divisor = f"nullif({denominator}, 0)"
    quotient = f"({scaled} // {divisor})"
    twice_remainder = f"(2 * ({scaled} % {divisor}))"
    should_round_up = f"{twice_remainder} > {divisor} OR ({twice_remainder} = {divisor} AND {quotient} % 2 = 1)"
    return f"({quotient} + ({should_round_up})::INT) / {10**digits}"


def unpivot_segments(
    table: str, attributes: tuple[str, ...], missing: str = "'unknown'"
) -> str:
    """Build SQL that repeats each row of ``table`` per attribute, adding ``dimension`` and ``dimension_value``."""
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS dimension, coalesce({name}::VARCHAR, {missing}) AS dimension_value FROM {table}"
        for name in attributes
    )


def order_by_latest(*columns: str) -> str:
    return "ORDER BY " + ", ".join(
        f"{name} DESC NULLS LAST" for name in ("ts", *columns)
    )
