"""DuckDB SQL equivalents of the event sequence jobs."""

from feedpulse.sources.schemas import ATTRIBUTES

ATTRIBUTED_LIKES = """
WITH likes AS (
    SELECT user_id, post_id, ts AS like_ts, count(*) AS copies
    FROM feed_actions WHERE action = 'like' AND post_id IS NOT NULL GROUP BY ALL)
SELECT user_id, post_id, like_ts, copies, max(ts) FILTER (ts <= like_ts) AS view_ts,
       (epoch_us(like_ts) - epoch_us(view_ts)) // 1000000 AS delay_seconds,
       CASE WHEN view_ts IS NOT NULL THEN 'matched' WHEN count(ts) > 0 THEN 'viewed_later' ELSE 'never_viewed'
       END AS status
FROM likes LEFT JOIN (SELECT user_id, post_id, ts FROM feed_actions WHERE action = 'view') USING (user_id, post_id)
GROUP BY 1, 2, 3, 4"""

DAILY_REPLY_TIMES = """
WITH sent AS (
    SELECT list_sort([user_id, receiver_id]) AS pair, ts, user_id FROM message_actions WHERE user_id != receiver_id
    QUALIFY user_id IS DISTINCT FROM lag(user_id) OVER (PARTITION BY pair ORDER BY ts, user_id)),
waits AS (
    SELECT ts::DATE AS event_date,
           (epoch_us(lead(ts) OVER (PARTITION BY pair ORDER BY ts, user_id)) - epoch_us(ts)) // 1000000 AS wait
    FROM sent)
SELECT event_date, count(*) AS turns, count(wait) AS answered, answered / turns AS reply_rate,
       quantile_cont(wait::DOUBLE, 0.5) AS median_wait, quantile_cont(wait::DOUBLE, 0.9) AS p90_wait
FROM waits GROUP BY 1"""

_ATTRIBUTE_COLUMNS = ", ".join(ATTRIBUTES)

PROFILE_VERSIONS = f"""
WITH moments AS (
    SELECT log_name, user_id, ts, {", ".join(f"max({name}) AS {name}" for name in ATTRIBUTES)}
    FROM (SELECT *, 'feed' AS log_name FROM feed_actions
          UNION ALL BY NAME SELECT *, 'messages' AS log_name FROM message_actions)
    GROUP BY 1, 2, 3),
filled AS (
    SELECT log_name, user_id, ts,
           {", ".join(f"last_value({name} IGNORE NULLS) OVER history AS {name}" for name in ATTRIBUTES)}
    FROM moments WINDOW history AS (PARTITION BY log_name, user_id ORDER BY ts)),
changes AS (
    SELECT * FROM filled
    QUALIFY row({_ATTRIBUTE_COLUMNS}) IS DISTINCT FROM lag(row({_ATTRIBUTE_COLUMNS})) OVER (PARTITION BY log_name, user_id ORDER BY ts))
SELECT log_name, user_id, row_number() OVER history AS version, ts AS valid_from, lead(ts) OVER history AS valid_to,
       {_ATTRIBUTE_COLUMNS}
FROM changes WINDOW history AS (PARTITION BY log_name, user_id ORDER BY ts)"""
