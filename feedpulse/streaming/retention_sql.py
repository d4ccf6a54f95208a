"""DuckDB SQL equivalent of the streaming cohort retention table."""

from feedpulse.plans.common_sql import ACTIVE_DAYS, LOGS, NEW_USERS

COHORT_RETENTION = f"""
WITH {LOGS}, {ACTIVE_DAYS}, {NEW_USERS}
SELECT start_date, count(*) AS new_users, count(event_date) AS returned, returned / new_users AS rate
FROM starts LEFT JOIN active ON active.user_id = starts.user_id AND event_date = start_date + 1
GROUP BY start_date"""
