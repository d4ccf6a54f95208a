"""The log inspection jobs in DuckDB SQL."""

from feedpulse.plans.common_sql import LIKES, LOGS, VIEWS

_PAST_WEEK_FILTER = "event_date BETWEEN DATE '2022-06-20' AND DATE '2022-06-26'"

COUNTRY_ACTIVITY = f"""
WITH {LOGS},
reading AS (
    SELECT coalesce(country, 'unknown') AS country, count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes
    FROM feed WHERE {_PAST_WEEK_FILTER} GROUP BY 1),
writing AS (
    SELECT coalesce(country, 'unknown') AS country, count(DISTINCT user_id) AS senders, count(*) AS messages
    FROM sent WHERE {_PAST_WEEK_FILTER} GROUP BY 1)
SELECT country, coalesce(users, 0) AS feed_users, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
       coalesce(senders, 0) AS senders, coalesce(messages, 0) AS messages
FROM reading FULL JOIN writing USING (country)"""


def _build_audit_sql(
    log_name: str, table: str, target_column: str, unknown_action_filter: str
) -> str:
    return f"""
    SELECT '{log_name}' AS log_name, event_date, count(*) AS row_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM {table}) d
                       WHERE d.event_date = e.event_date) AS repeated_rows,
           count(*) FILTER (loaded_at - ts > INTERVAL 15 MINUTE) AS late_rows,
           count(*) FILTER ({target_column} IS NULL) AS missing_target,
           count(*) FILTER (os || gender || age || country || source IS NULL) AS missing_profile,
           count(*) FILTER ({unknown_action_filter}) AS unknown_actions,
           (SELECT count(*) FROM (SELECT event_date FROM {table} GROUP BY event_date, user_id
                                  HAVING count(DISTINCT (os, gender, age)) > 1) c
            WHERE c.event_date = e.event_date) AS conflicted_users
    FROM {table} e GROUP BY event_date"""


LOG_QUALITY = f"""
WITH {LOGS}
{_build_audit_sql("feed", "feed", "post_id", "action IS NULL OR action NOT IN ('view', 'like')")}
UNION ALL {_build_audit_sql("messages", "sent", "receiver_id", "false")}"""
