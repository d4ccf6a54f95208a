"""DuckDB SQL equivalents of the monitoring jobs."""

from feedpulse.plans.common_sql import (
    LIKES,
    SLOT,
    VIEWS,
    round_ratio_half_even,
    unpivot_segments,
)
from feedpulse.plans.reports_sql import build_unpivot_sql
from feedpulse.sources.schemas import ATTRIBUTES

METRICS = ("users_feed", "views", "likes", "ctr", "users_messages", "messages")
SLOT_CTR = round_ratio_half_even("likes", "views", 3)
LAST_DAY_FILTER = (
    "ts >= TIMESTAMP '2022-06-26 19:00:00' AND ts < TIMESTAMP '2022-06-27 19:00:00'"
)


def build_slot_ctes(condition: str = "true") -> str:
    """Build the ``feed_slots`` and ``message_slots`` CTEs, joined as ``slots`` and unpivoted as ``series``."""
    return f"""
    feed_slots AS (
        SELECT {SLOT} AS period, count(DISTINCT user_id) AS users_feed, {VIEWS} AS views, {LIKES} AS likes,
               {SLOT_CTR} AS ctr
        FROM feed_actions WHERE {condition} GROUP BY 1),
    message_slots AS (
        SELECT {SLOT} AS period, count(DISTINCT user_id) AS users_messages, count(*) AS messages
        FROM message_actions WHERE {condition} GROUP BY 1),
    slots AS (SELECT * FROM feed_slots JOIN message_slots USING (period)),
    series AS ({build_unpivot_sql("slots", "period", METRICS)})"""


def build_detector_ctes(table: str, keys: str, width: str = "3") -> str:
    """Build the ``raw_bands`` and ``judged`` CTEs, which apply the sigma and IQR detectors to each series."""
    window_spec = f"PARTITION BY {keys} ORDER BY period"
    return f"""
    raw_bands AS (
        SELECT *, mean - {width} * std AS raw_sigma_low, mean + {width} * std AS raw_sigma_up,
               q25 - {width} * (q75 - q25) AS raw_iqr_low, q75 + {width} * (q75 - q25) AS raw_iqr_up
        FROM (SELECT *, lag(value) OVER ({window_spec}) AS previous,
                     CASE WHEN count(value) OVER five = 5 THEN avg(value) OVER five END AS mean,
                     CASE WHEN count(value) OVER five = 5 THEN stddev_samp(value) OVER five END AS std,
                     CASE WHEN count(value) OVER seven = 7 THEN quantile_cont(value, 0.25) OVER seven END AS q25,
                     CASE WHEN count(value) OVER seven = 7 THEN quantile_cont(value, 0.75) OVER seven END AS q75
              FROM {table}
              WINDOW five AS ({window_spec} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
                     seven AS ({window_spec} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))),
    judged AS (
        SELECT *, 100 * abs((value - previous) / nullif(previous, 0)) AS deviation_pct,
               coalesce(value < sigma_low - 1e-9 OR value > sigma_up + 1e-9, false) AS sigma_fires,
               coalesce(value < iqr_low - 1e-9 OR value > iqr_up + 1e-9, false) AS iqr_fires,
               sigma_fires AND iqr_fires AS is_alert
        FROM (SELECT *, avg(raw_sigma_low) OVER three AS sigma_low, avg(raw_sigma_up) OVER three AS sigma_up,
                     avg(raw_iqr_low) OVER four AS iqr_low, avg(raw_iqr_up) OVER four AS iqr_up
              FROM raw_bands
              WINDOW three AS ({window_spec} ROWS 2 PRECEDING), four AS ({window_spec} ROWS 3 PRECEDING)))"""


HISTORY = f"{build_slot_ctes()}, {build_detector_ctes('series', 'metric')}"

SLOT_METRICS = f"WITH {build_slot_ctes()} SELECT * FROM slots"

LATEST_ANOMALY_CHECKS = f"""
WITH {build_slot_ctes(LAST_DAY_FILTER)}, {build_detector_ctes("series", "metric")}
SELECT metric, period, value, sigma_low, sigma_up, iqr_low, iqr_up, deviation_pct, is_alert
FROM judged WHERE period = (SELECT max(period) FROM slots)"""

CHART_BANDS = f"""
WITH {build_slot_ctes(LAST_DAY_FILTER)}, {build_detector_ctes("series", "metric")}
SELECT metric, period, value, avg(raw_iqr_low) OVER around AS low, avg(raw_iqr_up) OVER around AS up
FROM raw_bands WINDOW around AS (PARTITION BY metric ORDER BY period ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)"""

SIGMA_BAND = f"""
WITH {HISTORY}
SELECT metric, period, value, mean AS rolling_mean, std AS rolling_std, sigma_low AS low, sigma_up AS up,
       sigma_fires AS is_anomaly
FROM judged"""

IQR_BAND = f"""
WITH {HISTORY}
SELECT metric, period, value, q25, q75, iqr_low AS low, iqr_up AS up, iqr_fires AS is_anomaly FROM judged"""

# ``verdicts`` evaluates each slot as the latest row of a monitor run with a 24-hour lookback window.
MONITOR_RUNS = f"""
{build_slot_ctes()},
runs AS (
    SELECT slots.period AS run, series.* FROM slots
    JOIN series ON series.period <= slots.period AND series.period > slots.period - INTERVAL 24 HOUR),
{build_detector_ctes("runs", "run, metric")},
verdicts AS (SELECT * FROM judged WHERE period = run)"""

ALERT_BACKTEST = f"""
WITH {MONITOR_RUNS}
SELECT metric, period, value, iqr_low AS low, iqr_up AS up, deviation_pct FROM verdicts WHERE is_alert"""

ALERT_ATTRIBUTION = f"""
WITH {MONITOR_RUNS},
alerts AS (
    SELECT *, lag(period) OVER (PARTITION BY metric ORDER BY period) AS earlier FROM verdicts
    QUALIFY is_alert AND value != previous),
counted AS (
    SELECT *, {SLOT} AS slot, action || 's' AS metric FROM feed_actions WHERE action IN ('view', 'like')
    UNION ALL BY NAME SELECT *, {SLOT} AS slot, 'messages' AS metric FROM message_actions),
changes AS (
    SELECT metric, period, dimension, dimension_value,
           count(*) FILTER (slot = period) - count(*) FILTER (slot = earlier) AS change,
           change / any_value(value - previous) AS share
    FROM (SELECT *, unnest([period, earlier]) AS slot FROM alerts)
    JOIN ({unpivot_segments("counted", ATTRIBUTES)}) USING (metric, slot)
    GROUP BY 1, 2, 3, 4)
SELECT * FROM changes
QUALIFY row_number() OVER (PARTITION BY metric, period, dimension ORDER BY share DESC, dimension_value) = 1"""

GAP_FILLED_ALERTS = f"""
WITH {build_slot_ctes()},
calendar AS (
    SELECT day + n * INTERVAL 15 MINUTE AS period
    FROM (SELECT ts::DATE AS day FROM feed_actions UNION SELECT ts::DATE FROM message_actions), range(96) t(n)),
filled AS (
    SELECT period, ctr, coalesce(users_feed, 0) AS users_feed, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
           coalesce(users_messages, 0) AS users_messages, coalesce(messages, 0) AS messages
    FROM calendar LEFT JOIN feed_slots USING (period) LEFT JOIN message_slots USING (period)),
filled_series AS ({build_unpivot_sql("filled", "period", METRICS)}),
{build_detector_ctes("filled_series", "metric")}
SELECT metric, period, value, iqr_low AS low, iqr_up AS up, if(value < iqr_low, 'down', 'up') AS direction
FROM judged WHERE is_alert"""

SEGMENT_ALERTS = f"""
WITH slots AS (
    SELECT coalesce(country, 'unknown') AS country, coalesce(os, 'unknown') AS os, {SLOT} AS period,
           count(DISTINCT user_id) AS users_feed, {VIEWS} AS views, {LIKES} AS likes
    FROM feed_actions GROUP BY 1, 2, 3),
series AS ({build_unpivot_sql("slots", "country, os, period", METRICS[:3])}),
{build_detector_ctes("series", "country, os, metric")}
SELECT country, os, metric, period, value, iqr_low AS low, iqr_up AS up FROM judged WHERE is_alert"""

THRESHOLD_SWEEP = f"""
WITH {build_slot_ctes()},
settings AS (SELECT * FROM unnest({list(METRICS)}) m(metric), unnest([1.5, 2, 3, 4, 5]::DOUBLE[]) w(width)),
swept AS (SELECT * FROM series JOIN settings USING (metric)),
{build_detector_ctes("swept", "metric, width", "width")}
SELECT metric, width, count(period) AS judged, count(*) FILTER (sigma_fires) AS sigma_flags,
       count(*) FILTER (iqr_fires) AS iqr_flags, count(*) FILTER (is_alert) AS alerts
FROM settings LEFT JOIN (SELECT * FROM judged WHERE value + sigma_low + iqr_low IS NOT NULL) USING (metric, width)
GROUP BY metric, width"""

_LOGGED = f"""logged AS (
    SELECT 'feed' AS log_name, {SLOT} AS period, user_id, loaded_at FROM feed_actions
    UNION ALL SELECT 'messages', {SLOT}, user_id, loaded_at FROM message_actions)"""

SLOT_OUTAGES = f"""
WITH {_LOGGED},
calendar AS (SELECT unnest(generate_series(min(period), max(period), INTERVAL 15 MINUTE)) AS period FROM logged),
silent AS (
    SELECT scope, period, period - row_number() OVER (PARTITION BY scope ORDER BY period) * INTERVAL 15 MINUTE AS run
    FROM calendar, unnest(['feed', 'messages', 'both']) s(scope)
    WHERE NOT EXISTS (SELECT * FROM logged WHERE logged.period = calendar.period AND scope IN (log_name, 'both')))
SELECT scope, min(period) AS gap_start, max(period) + INTERVAL 15 MINUTE AS gap_end, count(*) AS slots
FROM silent GROUP BY scope, run"""

LATE_REVISIONS = f"""
WITH {_LOGGED}
SELECT log_name, period, count(*) FILTER (on_time) AS rows_at_close,
       count(DISTINCT user_id) FILTER (on_time) AS users_at_close,
       count(*) AS rows_final, count(DISTINCT user_id) AS users_final,
       (rows_final - rows_at_close) / rows_final AS late_share, max(loaded_at) AS settled_at
FROM (SELECT *, loaded_at <= period + INTERVAL 15 MINUTE AS on_time FROM logged) GROUP BY log_name, period"""
