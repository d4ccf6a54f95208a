"""The stages of the daily reports in DuckDB SQL."""

from feedpulse.plans.common_sql import (
    ACTIVE_DAYS,
    FEED,
    LIKES,
    LOGS,
    NEW_USERS,
    VIEWS,
    round_ratio_half_even,
)
from feedpulse.plans.reports_sql import (
    APP_DAILY_KPIS,
    APP_LINES,
    CTR_PCT,
    DAILY_TOP_POSTS,
    FEED_KPIS,
    FEED_MESSAGE,
    build_unpivot_sql,
)
from feedpulse.plans.users_sql import USER_DAY_SEGMENTS

_COHORT_DATE_RANGE = "BETWEEN DATE '2022-06-19' AND DATE '2022-06-26'"
_REPORT_WEEK_FILTER = "event_date > DATE '2022-06-19'"
_COHORTS = f"{LOGS}, {ACTIVE_DAYS}, {NEW_USERS}"

REPORTED_FEED = f"WITH {FEED} SELECT * FROM feed WHERE event_date {_COHORT_DATE_RANGE}"

REPORT_CALENDAR = f"""
WITH {LOGS}
SELECT event_date, count(*) AS row_count, (DATE '2022-06-27' - event_date)::INT AS days_ago,
       event_date + 1 AS first_reported_on, date_trunc('week', event_date)::DATE AS week_start,
       date_trunc('month', event_date)::DATE AS month_start
FROM (SELECT event_date FROM feed UNION ALL SELECT event_date FROM sent) GROUP BY event_date"""

FEED_KPI_SERIES = f"WITH {FEED}, {FEED_KPIS} {build_unpivot_sql('feed_kpis', 'event_date', ('dau', 'views', 'likes', 'ctr'))}"

LATEST_KPIS = f"""
SELECT *, row_number() OVER (PARTITION BY metric ORDER BY event_date DESC)::INT AS place
FROM ({FEED_KPI_SERIES}) QUALIFY place <= 2"""

DISPLAYED_CTR = f"""
WITH {FEED}, {FEED_KPIS}
SELECT event_date, views, likes, {round_ratio_half_even("likes", "views", 3)} AS ctr, {CTR_PCT} AS ctr_pct FROM feed_kpis"""

FEED_DIGESTS = f"WITH {FEED}, {FEED_KPIS} SELECT event_date, {FEED_MESSAGE} AS digest FROM feed_kpis"

REPORTED_USER_DAYS = f"SELECT * FROM ({USER_DAY_SEGMENTS}) WHERE {_REPORT_WEEK_FILTER} AND event_date < DATE '2022-06-27'"

LAST_APP_DAYS = f"{APP_DAILY_KPIS} ORDER BY event_date DESC LIMIT 7 OFFSET 1"

FIRST_DATES = f"""
WITH {LOGS}
SELECT 'feed' AS log_name, user_id, min(event_date) AS start_date FROM feed GROUP BY user_id
UNION ALL SELECT 'messages', user_id, min(event_date) FROM sent GROUP BY user_id"""

RECENT_FIRST_DATES = (
    f"SELECT * FROM ({FIRST_DATES}) WHERE start_date {_COHORT_DATE_RANGE}"
)

COHORT_MEMBERS = f"WITH {_COHORTS} SELECT * FROM starts"

ACTIVE_USER_DAYS = f"WITH {_COHORTS} SELECT * FROM active"

COHORT_ACTIVITY = (
    f"WITH {_COHORTS} SELECT * FROM starts LEFT JOIN active USING (user_id)"
)

COHORT_COUNTS = f"""
SELECT start_date, count(DISTINCT user_id) AS new_users, count(*) FILTER (event_date = start_date + 1) AS returned
FROM ({COHORT_ACTIVITY}) GROUP BY start_date"""

LATER_COHORTS = f"{COHORT_COUNTS} ORDER BY start_date OFFSET 1"

COUNT_CHANGES = f"WITH {APP_LINES} SELECT * EXCLUDE (line) FROM app_lines WHERE {_REPORT_WEEK_FILTER} AND metric != 'retention'"

RETENTION_CHANGES = f"""
WITH {APP_LINES}
SELECT event_date, value AS rate_pct, abs_diff AS point_diff, direction
FROM app_lines WHERE {_REPORT_WEEK_FILTER} AND metric = 'retention'"""

APP_REPORT_LINES = f"WITH {APP_LINES} SELECT event_date, metric, line FROM app_lines WHERE {_REPORT_WEEK_FILTER}"

APP_DIGESTS = f"""
SELECT event_date,
       concat_ws(chr(10), 'App report for ' || strftime(event_date, '%d.%m'),
                 '', 'Audience', lines['dau'], lines['new_users'], lines['retention'],
                 '', 'Events', lines['views'], lines['likes'], lines['messages']) AS digest
FROM (SELECT event_date, map(list(metric), list(line)) AS lines FROM ({APP_REPORT_LINES}) GROUP BY event_date)"""

POST_CTRS = f"""
SELECT post_id, {VIEWS} AS views, {LIKES} AS likes, likes / nullif(views, 0) AS ctr
FROM feed_actions WHERE post_id IS NOT NULL GROUP BY post_id"""

TOP_POSTS = f"SELECT * EXCLUDE (event_date) FROM ({DAILY_TOP_POSTS}) WHERE event_date = DATE '2022-06-26'"

EXPORTED_TOP_POSTS = f"SELECT post_id, views, likes FROM ({TOP_POSTS})"
