"""DuckDB reference queries for the audience jobs. The last two give exact counts for validating the estimates."""

from feedpulse.plans.common_sql import FEED, LIKES, LOGS, SLOT, VIEWS, unpivot_segments
from feedpulse.sources.schemas import ATTRIBUTES

_EVENTS = f"""{LOGS},
logged AS (SELECT 'feed' AS log_name, * FROM feed UNION ALL BY NAME SELECT 'messages' AS log_name, * FROM sent)"""

FEED_DASHBOARD = f"""
WITH {FEED}, segmented AS ({unpivot_segments("feed", ATTRIBUTES)} UNION ALL SELECT *, 'all', 'all' FROM feed)
SELECT grain, date_trunc(grain, ts)::DATE AS period_start, dimension, dimension_value,
       count(DISTINCT user_id) AS users, count(DISTINCT post_id) AS posts, {VIEWS} AS views, {LIKES} AS likes,
       likes / nullif(views, 0) AS ctr
FROM segmented, unnest(['day', 'week', 'month']) g(grain) GROUP BY 1, 2, 3, 4"""

PRODUCT_OVERLAP = f"""
WITH {_EVENTS},
periods AS (SELECT *, date_trunc(grain, ts)::DATE AS period_start FROM logged, unnest(['day', 'week']) g(grain)),
marked AS (
    SELECT *, CASE WHEN min(log_name) OVER own != max(log_name) OVER own THEN 'both'
                   WHEN log_name = 'feed' THEN 'feed_only' ELSE 'messenger_only' END AS usage
    FROM periods WINDOW own AS (PARTITION BY grain, period_start, user_id))
SELECT grain, period_start, usage, count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes,
       count(*) FILTER (log_name = 'messages') AS messages
FROM marked GROUP BY 1, 2, 3"""

_ROLLING_USER_COUNTS = ", ".join(
    f"""(SELECT count(DISTINCT user_id) FROM visits v
         WHERE v.event_date BETWEEN d.event_date - {days - 1} AND d.event_date) AS {name}"""
    for name, days in (("dau", 1), ("wau", 7), ("mau", 30))
)

ROLLING_ACTIVE_USERS = f"""
WITH {FEED}, visits AS (SELECT DISTINCT user_id, event_date FROM feed)
SELECT *, dau / mau AS stickiness
FROM (SELECT event_date, {_ROLLING_USER_COUNTS} FROM (SELECT DISTINCT event_date FROM visits) d)"""

AUDIENCE_DROP = f"""
WITH {FEED},
daily AS (
    SELECT dimension, dimension_value, event_date, count(DISTINCT user_id) AS n FROM ({unpivot_segments("feed", ATTRIBUTES)})
    WHERE event_date BETWEEN DATE '2022-06-16' AND DATE '2022-06-23' GROUP BY ALL),
sums AS (
    SELECT dimension, dimension_value, sum(if(event_date = DATE '2022-06-23', n, 0))::BIGINT AS users,
           sum(if(event_date < DATE '2022-06-23', n, 0))::BIGINT AS earlier
    FROM daily GROUP BY ALL)
SELECT dimension, dimension_value, users, earlier / 7 AS baseline, users - baseline AS change,
       100 * change / nullif(baseline, 0) AS change_pct,
       rank() OVER (PARTITION BY dimension ORDER BY 7 * users - earlier)::INT AS place
FROM sums"""

EXACT_ACTIVE_USERS = f"""
WITH {_EVENTS}
SELECT log_name, grain, if(grain = 'slot', {SLOT}, event_date::TIMESTAMP) AS period, count(*) AS row_count,
       count(DISTINCT user_id) AS users
FROM logged, unnest(['slot', 'day']) g(grain) GROUP BY 1, 2, 3"""

EXACT_AUDIENCE_ROLLUP = f"""
WITH {_EVENTS}
SELECT product, coalesce(source, 'unknown') AS source, grain, date_trunc(grain, ts)::DATE AS period_start,
       count(DISTINCT event_date) AS active_days, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([log_name, 'app']) AS product FROM logged), unnest(['week', 'month']) g(grain)
GROUP BY 1, 2, 3, 4"""
