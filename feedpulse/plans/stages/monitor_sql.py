"""The stages of the monitoring job in DuckDB SQL."""

from feedpulse.plans.common_sql import FEED, SLOT
from feedpulse.plans.monitoring_sql import (
    HISTORY,
    LAST_DAY_FILTER,
    MONITOR_RUNS,
    SLOT_METRICS,
    build_slot_ctes,
)
from feedpulse.plans.reports_sql import format_two_decimals

_TIME_LABEL = "strftime(period, '%d.%m.%Y %H:%M')"

MONITORED_FEED = f"WITH {FEED} SELECT * FROM feed WHERE {LAST_DAY_FILTER}"

SLOT_EXTENTS = f"""
SELECT {SLOT} AS period, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT ts FROM feed_actions UNION ALL SELECT ts FROM message_actions) GROUP BY 1"""

SLOT_LABELS = f"""
SELECT period, strftime(period, '%d.%m') AS day_label, {_TIME_LABEL} AS time_label FROM ({SLOT_EXTENTS})"""

FEED_SLOTS = f"WITH {build_slot_ctes()} SELECT * FROM feed_slots"

MESSAGE_SLOTS = f"WITH {build_slot_ctes()} SELECT * FROM message_slots"

MONITORED_DAY = f"WITH {build_slot_ctes(LAST_DAY_FILTER)} SELECT * FROM slots"

SLOT_TIMELINE = f"{SLOT_METRICS} ORDER BY period"

ROLLING_MEAN_STD = f"WITH {HISTORY} SELECT metric, period, value, mean AS rolling_mean, std AS rolling_std FROM judged"

ROLLING_QUARTILES = f"WITH {HISTORY} SELECT metric, period, value, q25, q75, q75 - q25 AS iqr FROM judged"

METRIC_TREND = f"""
WITH {build_slot_ctes()}
SELECT metric, period, value,
       avg(value) OVER (PARTITION BY metric ORDER BY period ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS trend
FROM series"""

PREVIOUS_VALUES = f"""
WITH {build_slot_ctes()}
SELECT now.metric, now.period, now.value, earlier.period AS previous_period, earlier.value AS previous_value
FROM series now ASOF LEFT JOIN series earlier ON now.metric = earlier.metric AND now.period > earlier.period"""

RELATIVE_DEVIATION = (
    f"WITH {HISTORY} SELECT metric, period, value, deviation_pct FROM judged"
)

DETECTOR_FLAGS = f"WITH {MONITOR_RUNS} SELECT metric, period, value, sigma_fires, iqr_fires, is_alert FROM verdicts"

ALERT_MESSAGES = f"""
WITH {MONITOR_RUNS}
SELECT metric, period, value, iqr_low AS low, iqr_up AS up, deviation_pct,
       concat_ws(chr(10), 'Time: ' || {_TIME_LABEL}, 'Metric: ' || metric,
                 'Value: ' || printf(if(value = floor(value), '%.0f', '%.3f'), value),
                 'Deviation from the previous slot: ' || {format_two_decimals("deviation_pct")}) AS message
FROM verdicts WHERE is_alert"""
