"""DuckDB SQL equivalents of the retention jobs."""

from feedpulse.plans.common_sql import ACTIVE_DAYS, FEED, LOGS, NEW_USERS
from feedpulse.plans.monitoring_sql import build_detector_ctes

DAY1_RETENTION = f"""
WITH {LOGS}, {ACTIVE_DAYS}, {NEW_USERS},
members AS (
    SELECT 'per_log' AS basis, * FROM starts
    UNION ALL SELECT 'global', user_id, min(event_date) FROM active GROUP BY ALL),
days AS (SELECT basis, start_date AS event_date FROM members UNION SELECT basis, start_date + 1 FROM members),
counts AS (
    SELECT basis, event_date,
           (SELECT count(*) FROM members m WHERE m.basis = d.basis AND start_date = d.event_date) AS new_users,
           (SELECT count(*) FROM members m JOIN active a USING (user_id)
            WHERE m.basis = d.basis AND start_date = d.event_date - 1 AND a.event_date = d.event_date) AS retention,
           (SELECT count(*) FROM members m WHERE m.basis = d.basis AND start_date = d.event_date - 1) AS cohort
    FROM days d WHERE event_date <= (SELECT max(event_date) FROM active))
SELECT basis, event_date, new_users, retention, retention / nullif(cohort, 0) AS percent_retention FROM counts"""

RETENTION_BY_SOURCE = f"""
WITH {FEED},
first_rows AS (SELECT * FROM feed QUALIFY ts = min(ts) OVER (PARTITION BY user_id)),
starts AS (
    SELECT user_id, coalesce(min(source), 'unknown') AS source, min(event_date) AS start_date
    FROM first_rows GROUP BY user_id),
members AS (SELECT *, count(*) OVER (PARTITION BY source, start_date) AS cohort_size FROM starts)
SELECT members.source, start_date, (event_date - start_date)::INT AS day_n, cohort_size,
       count(DISTINCT user_id) AS users, users / cohort_size AS rate
FROM members JOIN feed USING (user_id) GROUP BY 1, 2, 3, 4"""

_RETURN_RATES = ", ".join(
    f"""CASE WHEN start_date + {days} <= (SELECT max(event_date) FROM feed)
             THEN count(DISTINCT user_id) FILTER (event_date = start_date + {days}) / count(DISTINCT user_id)
        END AS day{days}_rate""" for days in (1, 7)
)

NEW_USER_ANOMALY = f"""
WITH {FEED},
series AS (
    SELECT 'new_users' AS metric, start_date AS period, count(DISTINCT user_id)::DOUBLE AS value, {_RETURN_RATES}
    FROM (SELECT *, min(event_date) OVER (PARTITION BY user_id) AS start_date FROM feed) GROUP BY start_date),
{build_detector_ctes("series", "metric")}
SELECT period AS start_date, value::BIGINT AS new_users, iqr_low AS low, iqr_up AS up,
       iqr_fires AND value > iqr_up AS is_anomaly, day1_rate, day7_rate
FROM judged"""

WEEKLY_LIFECYCLE = """
WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', ts)::DATE AS week_start FROM feed_actions),
states AS (
    SELECT week_start,
           CASE WHEN now.user_id IS NULL THEN 'lost'
                WHEN previous.user_id IS NOT NULL THEN 'retained'
                WHEN week_start = (SELECT min(week_start) FROM weeks w WHERE w.user_id = now.user_id) THEN 'new'
                ELSE 'returning' END AS status
    FROM (SELECT *, user_id AS id FROM weeks) now
    FULL JOIN (SELECT user_id, week_start + 7 AS week_start, user_id AS id FROM weeks) previous USING (id, week_start))
SELECT week_start, status, count(*) AS users FROM states
WHERE week_start <= (SELECT max(week_start) FROM weeks) GROUP BY ALL"""

WEEKLY_RETENTION = f"""
WITH {LOGS}, {ACTIVE_DAYS},
weeks AS (SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week_start FROM active),
starts AS (SELECT user_id, min(week_start) AS start_week FROM weeks GROUP BY ALL),
aged AS (
    SELECT *, ((week_start - start_week) // 7)::INT AS week_n,
           (SELECT count(*) FROM starts s WHERE s.start_week = starts.start_week) AS cohort_size,
           (SELECT count(*) FROM weeks w WHERE w.user_id = weeks.user_id AND w.week_start <= weeks.week_start) AS so_far
    FROM weeks JOIN starts USING (user_id))
SELECT start_week, week_n, cohort_size, count(*) AS users, count(*) FILTER (so_far = week_n + 1) AS unbroken_users,
       users / cohort_size AS rate
FROM aged GROUP BY 1, 2, 3"""

MESSENGER_ADOPTION = f"""
WITH {LOGS},
waits AS (
    SELECT min(event_date) AS start_date,
           (SELECT min(event_date) FROM sent WHERE sent.user_id = feed.user_id) - min(event_date) AS wait
    FROM feed GROUP BY user_id)
SELECT date_trunc('week', start_date)::DATE AS start_week, count(*) AS users,
       count(*) FILTER (wait < 0) AS messaged_before, count(*) FILTER (wait = 0) AS messaged_same_day,
       count(*) FILTER (wait > 0) AS messaged_later, count(*) FILTER (wait IS NULL) AS never_messaged,
       median(wait::DOUBLE) FILTER (wait > 0) AS median_days
FROM waits GROUP BY 1"""
