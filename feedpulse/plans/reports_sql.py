"""DuckDB SQL equivalents of the report jobs."""

from feedpulse.plans.common_sql import (
    ACTIVE_DAYS,
    FEED,
    LIKES,
    LOGS,
    NEW_USERS,
    VIEWS,
    round_ratio_half_even,
)

FEED_KPIS = f"""
feed_kpis AS (
    SELECT event_date, count(DISTINCT user_id) AS dau, {VIEWS} AS views, {LIKES} AS likes,
           likes / nullif(views, 0) AS ctr
    FROM feed GROUP BY event_date)"""

CTR_PCT = round_ratio_half_even("100 * likes", "views", 2)

APP_KPIS = f"""{LOGS}, {ACTIVE_DAYS}, {FEED_KPIS},
app_kpis AS (
    SELECT event_date, coalesce(dau, 0) AS dau, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes, ctr,
           (SELECT count(*) FROM sent SEMI JOIN feed USING (user_id, event_date)
            WHERE sent.event_date = days.event_date) AS messages,
           dau_all,
           (SELECT count(*) FROM sent WHERE sent.event_date = days.event_date) AS messages_all
    FROM (SELECT event_date, count(*) AS dau_all FROM active GROUP BY ALL) days
    LEFT JOIN feed_kpis USING (event_date))"""

_REPORT_DAYS = f"""{APP_KPIS}, {NEW_USERS},
counted_days AS (
    SELECT event_date, coalesce(dau, 0) AS dau, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
           coalesce(messages, 0) AS messages, {CTR_PCT} AS ctr_pct,
           (SELECT count(*) FROM starts WHERE start_date = calendar.event_date) AS new_users,
           (SELECT count(*) FROM starts JOIN active USING (user_id)
            WHERE start_date = calendar.event_date - 1 AND active.event_date = calendar.event_date) AS retained,
           (SELECT count(*) FROM starts WHERE start_date = calendar.event_date - 1) AS cohort
    FROM (SELECT DATE '2022-06-19' + n::INT AS event_date FROM range(8) t(n)) calendar
    LEFT JOIN app_kpis USING (event_date)),
report_days AS (SELECT *, 100 * (retained / nullif(cohort, 0)) AS retention FROM counted_days)"""


def build_unpivot_sql(table: str, keys: str, metrics: tuple[str, ...]) -> str:
    """Build a query that unpivots metric columns into ``(metric, value)`` rows."""
    return " UNION ALL ".join(
        f"SELECT {keys}, '{metric}' AS metric, {metric}::DOUBLE AS value FROM {table}"
        for metric in metrics
    )


def format_two_decimals(value: str, unit: str = "%") -> str:
    return f"coalesce(printf('%.2f', round_even(100 * {value}, 0) / 100) || '{unit}', 'n/a')"


def _changes(rate_metric: str) -> str:
    return f"""
    SELECT *, abs(value - previous) AS abs_diff,
           CASE WHEN metric != '{rate_metric}' THEN 100 * abs(value - previous) / nullif(previous, 0) END AS pct_diff,
           CASE WHEN value >= previous THEN 'up' WHEN value < previous THEN 'down' END AS direction
    FROM (SELECT today.*, coalesce(earlier.value, CASE WHEN today.metric != '{rate_metric}' THEN 0 END) AS previous
          FROM series today
          LEFT JOIN series earlier ON earlier.metric = today.metric AND earlier.event_date = today.event_date - 1)"""


FEED_MESSAGE = f"""concat_ws(chr(10), 'Feed report for ' || strftime(event_date, '%d.%m'), 'Active users: ' || dau,
    'Views: ' || views, 'Likes: ' || likes, 'CTR: ' || {format_two_decimals(f"({CTR_PCT})")})"""

FEED_REPORT = f"""
WITH {FEED}, {FEED_KPIS}
SELECT event_date, strftime(event_date, '%d.%m') AS label, dau, views, likes, ctr, {CTR_PCT} AS ctr_pct,
       CASE WHEN event_date = DATE '2022-06-26' THEN {FEED_MESSAGE} END AS digest
FROM feed_kpis WHERE event_date BETWEEN DATE '2022-06-19' AND DATE '2022-06-26'"""

_APP_METRICS = ("dau", "new_users", "retention", "views", "likes", "messages")

APP_LINES = f"""{_REPORT_DAYS},
series AS ({build_unpivot_sql("report_days", "event_date, retained", _APP_METRICS)}),
app_lines AS (
    SELECT * EXCLUDE (retained),
           MAP {{'dau': 'Active users', 'new_users': 'New users', 'retention': 'Day-1 retention', 'views': 'Views',
                'likes': 'Likes', 'messages': 'Messages'}}[metric] || ': '
           || CASE WHEN metric = 'retention' THEN {format_two_decimals("value")} || ' (' || retained || ' retained)'
                   ELSE value::BIGINT::VARCHAR END || '; '
           || coalesce(direction || ' ' || CASE WHEN metric = 'retention' THEN {format_two_decimals("abs_diff", " points")}
                                                ELSE abs_diff::BIGINT || ' (' || {format_two_decimals("pct_diff")} || ')' END
                       || ' from the day before', 'no comparison with the day before') AS line
    FROM ({_changes("retention")}))"""

APP_REPORT = f"WITH {APP_LINES} SELECT * EXCLUDE (event_date) FROM app_lines WHERE event_date = DATE '2022-06-26'"

REPORT_SERIES = f"""
WITH {_REPORT_DAYS}, app_days AS (SELECT * FROM report_days WHERE event_date > DATE '2022-06-19')
SELECT report, replace(metric, 'retention', 'retention_pct') AS metric, event_date,
       strftime(event_date, '%d.%m') AS label, value
FROM ({build_unpivot_sql("report_days", "'feed' AS report, event_date", ("dau", "views", "likes", "ctr_pct"))}
      UNION ALL {build_unpivot_sql("app_days", "'app', event_date", _APP_METRICS)})"""

APP_DAILY_KPIS = f"WITH {APP_KPIS} SELECT * FROM app_kpis"

FEED_DAILY_KPIS = f"WITH {FEED}, {FEED_KPIS} SELECT * FROM feed_kpis"

KPI_DAY_OVER_DAY = f"""
WITH {FEED}, {FEED_KPIS},
days AS (SELECT *, 100 * likes / nullif(views, 0) AS ctr_pct FROM feed_kpis),
series AS ({build_unpivot_sql("days", "event_date", ("dau", "views", "likes", "ctr_pct"))})
{_changes("ctr_pct")}"""

POST_ENGAGEMENT = f"""
WITH {FEED},
marked AS (
    SELECT *, min(event_date) FILTER (action = 'view') OVER (PARTITION BY post_id, user_id) AS first_view
    FROM feed WHERE post_id IS NOT NULL)
SELECT event_date, post_id, {VIEWS} AS views, {LIKES} AS likes, likes / nullif(views, 0) AS ctr,
       count(DISTINCT user_id) FILTER (action = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (first_view = event_date) AS new_viewers
FROM marked GROUP BY event_date, post_id"""

DAILY_TOP_POSTS = f"""
WITH {FEED},
posts AS (
    SELECT event_date, post_id, {VIEWS} AS views, {LIKES} AS likes FROM feed WHERE post_id IS NOT NULL GROUP BY ALL)
SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY views DESC, post_id)::INT AS place,
       post_id, views, likes
FROM posts QUALIFY place <= 50"""
