"""The per-user tables in DuckDB SQL."""

from feedpulse.plans.common_sql import ACTIVE_DAYS, LIKES, LOGS, VIEWS, order_by_latest

_LATEST_FIRST_ORDER = order_by_latest("os", "gender", "age")

LATEST_ROWS = f"""
last_feed AS (SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY user_id {_LATEST_FIRST_ORDER}) = 1),
last_sent AS (SELECT * FROM sent QUALIFY row_number() OVER (PARTITION BY user_id {_LATEST_FIRST_ORDER}) = 1)"""

MESSAGE_DAYS = """
outgoing AS (
    SELECT event_date, user_id, count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM sent GROUP BY ALL),
incoming AS (
    SELECT event_date, receiver_id AS user_id, count(*) AS messages_received,
           count(DISTINCT sent.user_id) AS users_received
    FROM sent WHERE receiver_id IS NOT NULL GROUP BY event_date, receiver_id),
message_days AS (
    SELECT event_date, user_id,
           coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
           coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
    FROM outgoing FULL JOIN incoming USING (event_date, user_id))"""

FEED_DAYS = f"""
feed_days AS (
    SELECT event_date, user_id, os, gender, age, {VIEWS} OVER user_day AS views, {LIKES} OVER user_day AS likes
    FROM feed WINDOW user_day AS (PARTITION BY event_date, user_id)
    QUALIFY row_number() OVER (PARTITION BY event_date, user_id {_LATEST_FIRST_ORDER}) = 1)"""

FACTS = f"""{LOGS}, {LATEST_ROWS}, {MESSAGE_DAYS}, {FEED_DAYS},
facts AS (
    SELECT d.event_date, d.user_id,
           coalesce(d.os, f.os, s.os) AS os, coalesce(d.gender, f.gender, s.gender) AS gender,
           coalesce(d.age, f.age, s.age) AS age,
           coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
           coalesce(messages_received, 0) AS messages_received, coalesce(messages_sent, 0) AS messages_sent,
           coalesce(users_received, 0) AS users_received, coalesce(users_sent, 0) AS users_sent
    FROM (SELECT * FROM feed_days FULL JOIN message_days USING (event_date, user_id)) d
    LEFT JOIN last_feed f ON f.user_id = d.user_id
    LEFT JOIN last_sent s ON s.user_id = d.user_id)"""

USER_DAY_FACTS = f"WITH {FACTS} SELECT * FROM facts"

MESSAGE_USER_DAILY = f"WITH {LOGS}, {MESSAGE_DAYS} SELECT * FROM message_days"

USER_PROFILES = f"""
WITH {LOGS}, {LATEST_ROWS},
shown AS (SELECT user_id, os, gender, age FROM feed UNION SELECT user_id, os, gender, age FROM sent),
ids AS (SELECT user_id FROM shown UNION SELECT receiver_id FROM sent WHERE receiver_id IS NOT NULL)
SELECT ids.user_id, coalesce(f.os, s.os) AS os, coalesce(f.gender, s.gender) AS gender, coalesce(f.age, s.age) AS age,
       (SELECT count(*) FROM shown WHERE shown.user_id = ids.user_id) AS variants
FROM ids LEFT JOIN last_feed f ON f.user_id = ids.user_id LEFT JOIN last_sent s ON s.user_id = ids.user_id"""

USER_DAY_SEGMENTS = f"""
WITH {LOGS},
days AS (
    SELECT event_date, user_id, os, gender, country, source,
           {VIEWS} OVER user_day AS views, {LIKES} OVER user_day AS likes
    FROM feed WINDOW user_day AS (PARTITION BY event_date, user_id)
    QUALIFY row_number() OVER (user_day {order_by_latest("os", "gender", "country", "source")}) = 1)
SELECT *, (SELECT count(*) FROM sent s WHERE s.user_id = d.user_id AND s.event_date = d.event_date) AS messages
FROM days d"""

FIRST_AND_LAST_DATES = f"""
WITH {LOGS}, {ACTIVE_DAYS}
SELECT user_id,
       (SELECT min(event_date) FROM feed WHERE feed.user_id = active.user_id) AS first_feed_date,
       (SELECT min(event_date) FROM sent WHERE sent.user_id = active.user_id) AS first_message_date,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM active GROUP BY user_id"""

FEED_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM feed_actions),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS row_count,
       {VIEWS} AS views, {LIKES} AS likes, count(DISTINCT post_id) AS posts
FROM numbered GROUP BY user_id, visit"""
