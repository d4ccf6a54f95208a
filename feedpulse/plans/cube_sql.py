"""The cube jobs in DuckDB SQL."""

from feedpulse.plans.common_sql import FEED, VIEWS, unpivot_segments
from feedpulse.plans.users_sql import FACTS
from feedpulse.sources.schemas import COUNTERS, PROFILE

_COUNTERS = ", ".join(COUNTERS)
COUNTER_SUMS = ", ".join(f"sum({name})::BIGINT AS {name}" for name in COUNTERS)

CUBE = f"""{FACTS},
activity_cube AS (
    SELECT event_date, dimension, dimension_value, {COUNTER_SUMS} FROM ({unpivot_segments("facts", PROFILE)}) GROUP BY ALL)"""

WHOLE_CUBE = f"WITH {CUBE} SELECT * FROM activity_cube"

YESTERDAYS_CUBE = f"{WHOLE_CUBE} WHERE event_date = DATE '2022-06-26'"

CUBE_AFTER_LATE_EVENTS = f"""
WITH {CUBE},
stale AS (
    SELECT event_date FROM (SELECT event_date, loaded_at FROM feed UNION ALL SELECT event_date, loaded_at FROM sent)
    WHERE loaded_at > (event_date + 1) + TIME '22:00:00')
SELECT * FROM cube_history WHERE event_date NOT IN (SELECT * FROM stale)
UNION ALL BY NAME SELECT * FROM activity_cube WHERE event_date IN (SELECT * FROM stale)"""

REPAIRED_CUBE = f"""
WITH relabelled AS (
    SELECT * REPLACE (
        CASE WHEN dimension IN ('gender', 'age') AND regexp_full_match(dimension_value, '-?[0-9]+[.]0')
             THEN left(dimension_value, -2) ELSE dimension_value END AS dimension_value)
    FROM cube_history)
SELECT event_date, dimension, dimension_value, {_COUNTERS}, count(*) OVER same_key AS copies
FROM relabelled WINDOW same_key AS (PARTITION BY event_date, dimension, dimension_value)
QUALIFY row_number() OVER (same_key ORDER BY ({_COUNTERS}) DESC) = 1"""

CUBE_RECONCILIATION = f"""
WITH {FEED},
slices AS (
    SELECT event_date, dimension, {COUNTER_SUMS} FROM cube_history
    WHERE dimension IN ('os', 'gender', 'age') GROUP BY ALL),
loads AS (
    SELECT event_date, count(*) AS stored_rows, count(DISTINCT (dimension, dimension_value)) AS stored_keys
    FROM cube_history GROUP BY ALL),
agreement AS (SELECT event_date, count(*) = 3 AND count(DISTINCT ({_COUNTERS})) = 1 AS agrees FROM slices GROUP BY ALL),
logged AS (SELECT event_date, {VIEWS} AS log_views FROM feed GROUP BY ALL)
SELECT event_date, coalesce(stored_rows, 0) AS stored_rows, coalesce(views, 0) AS stored_views,
       coalesce(log_views, 0) AS log_views,
       CASE WHEN stored_rows IS NULL THEN 'missing'
            WHEN stored_keys < stored_rows THEN 'repeated'
            WHEN agrees IS NOT TRUE THEN 'incomplete'
            WHEN messages_sent != messages_received OR users_sent != users_received THEN 'unbalanced'
            WHEN views != log_views THEN 'stale'
            ELSE 'ok' END AS status
FROM loads FULL JOIN logged USING (event_date)
LEFT JOIN agreement USING (event_date)
LEFT JOIN (SELECT * FROM slices WHERE dimension = 'os') USING (event_date)"""
