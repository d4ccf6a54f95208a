"""DuckDB SQL equivalents of the responder analyses that do not require model fitting."""

from feedpulse.plans.common_sql import LIKES, VIEWS, order_by_latest, unpivot_segments
from feedpulse.plans.comparisons_sql import (
    EXPERIMENT_WEEK_FILTER,
    UNTREATED_WEEK_FILTER,
)
from feedpulse.plans.statistics_sql import welch_test
from feedpulse.sources.schemas import ATTRIBUTES

SEGMENT_EFFECTS = f"""
WITH members AS (
    SELECT *, if(exp_group = 1, 'control', 'treatment') AS arm,
           {LIKES} OVER unit / nullif({VIEWS} OVER unit, 0) AS value
    FROM feed_actions WHERE exp_group IN (1, 2) AND {EXPERIMENT_WEEK_FILTER}
    WINDOW unit AS (PARTITION BY exp_group, user_id)
    QUALIFY value IS NOT NULL AND row_number() OVER (unit {order_by_latest(*ATTRIBUTES)}) = 1),
segmented AS ({unpivot_segments("members", ATTRIBUTES)})
SELECT dimension, dimension_value, n_control, n_treatment, effect, p
FROM {welch_test("segmented", "dimension, dimension_value")}"""

_WEEKS = ", ".join(
    f"""week_{name} AS (
        SELECT exp_group, user_id, {VIEWS} AS views_{name}, {LIKES} AS likes_{name}
        FROM feed_actions WHERE {week_filter} GROUP BY ALL HAVING views_{name} > 0)"""
    for name, week_filter in (
        ("before", UNTREATED_WEEK_FILTER),
        ("during", EXPERIMENT_WEEK_FILTER),
    )
)

USER_CTR_SHIFT = f"""
WITH {_WEEKS}
SELECT *, likes_during / views_during - likes_before / views_before AS ctr_shift,
       CASE sign(ctr_shift) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'same' END AS direction
FROM week_before JOIN week_during USING (exp_group, user_id)"""
