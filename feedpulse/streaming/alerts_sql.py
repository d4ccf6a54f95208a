"""DuckDB reference query for the streaming alerts. It reruns the monitor from scratch at the close of every slot."""

from feedpulse.plans.common_sql import LIKES, SLOT, VIEWS
from feedpulse.plans.monitoring_sql import METRICS, SLOT_CTR, build_detector_ctes
from feedpulse.plans.reports_sql import build_unpivot_sql

_VISIBLE_ROWS_FILTER = "ts < run AND ts >= run - INTERVAL 24 HOUR AND loaded_at <= run"

ALERTS_AT_CLOSE = f"""
WITH closes AS (SELECT DISTINCT {SLOT} + INTERVAL 15 MINUTE AS run FROM feed_actions),
feed_slots AS (
    SELECT run, {SLOT} AS period, count(DISTINCT user_id) AS users_feed, {VIEWS} AS views, {LIKES} AS likes,
           {SLOT_CTR} AS ctr
    FROM closes JOIN feed_actions ON {_VISIBLE_ROWS_FILTER} GROUP BY 1, 2),
message_slots AS (
    SELECT run, {SLOT} AS period, count(DISTINCT user_id) AS users_messages, count(*) AS messages
    FROM closes JOIN message_actions ON {_VISIBLE_ROWS_FILTER} GROUP BY 1, 2),
slots AS MATERIALIZED (SELECT * FROM feed_slots JOIN message_slots USING (run, period)),
series AS ({build_unpivot_sql("slots", "run, period", METRICS)}),
{build_detector_ctes("series", "run, metric")}
SELECT metric, period, value, iqr_low AS low, iqr_up AS up
FROM judged WHERE is_alert AND period + INTERVAL 15 MINUTE = run"""
