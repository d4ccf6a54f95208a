"""DuckDB SQL for the experiment analysis stages that do not use random sampling or hash bucketing."""

from feedpulse.plans.common_sql import FEED, LIKES, VIEWS
from feedpulse.plans.comparisons_sql import (
    EXPERIMENT_WEEK_FILTER,
    LINEARIZED_PAIRS,
    build_group_units_cte,
)
from feedpulse.plans.reports_sql import build_unpivot_sql
from feedpulse.plans.statistics_sql import histogram, mann_whitney, welch_test

_UNITS = build_group_units_cte(EXPERIMENT_WEEK_FILTER)
_PAIR_KEYS = "control_group, treatment_group"

EXPOSED_FEED = f"WITH {FEED} SELECT * FROM feed WHERE exp_group IN (1, 2) AND {EXPERIMENT_WEEK_FILTER}"

DAILY_GROUP_CTRS = f"""
SELECT ts::DATE AS event_date, exp_group, count(DISTINCT user_id) AS users, {LIKES} / nullif({VIEWS}, 0) AS ctr
FROM feed_actions WHERE exp_group IS NOT NULL AND {EXPERIMENT_WEEK_FILTER} GROUP BY 1, 2"""

USER_CTRS = f"WITH {_UNITS} SELECT * FROM units"

UNITS_PREVIEW = f"{USER_CTRS} ORDER BY exp_group, user_id LIMIT 5"

GROUP_SIZES = (
    f"WITH {_UNITS} SELECT exp_group, count(*) AS users FROM units GROUP BY exp_group"
)

GROUP_CTRS = f"""
WITH {_UNITS}
SELECT exp_group, sum(likes) / nullif(sum(views), 0) AS global_ctr, avg(ctr) AS mean_user_ctr FROM units GROUP BY 1"""

GROUP_HISTOGRAMS = f"""
WITH {_UNITS},
charts AS (
    SELECT *, min(value) OVER chart AS low_end, max(value) OVER chart - low_end AS span, 50 AS bins
    FROM ({build_unpivot_sql("units", "exp_group", ("views", "likes", "ctr"))}) WINDOW chart AS (PARTITION BY metric))
{histogram("charts", "metric, exp_group")}"""

SMOOTHED_UNITS = f"""
WITH {LINEARIZED_PAIRS}
SELECT {_PAIR_KEYS}, arm, user_id, ctr,
       (likes + 5 * (sum(likes) OVER own / nullif(sum(views) OVER own, 0))) / (views + 5) AS smoothed_ctr
FROM paired WINDOW own AS (PARTITION BY exp_group)"""

SMOOTHED_TESTS = f"""
WITH smoothed AS (SELECT *, smoothed_ctr AS value FROM ({SMOOTHED_UNITS}))
SELECT {_PAIR_KEYS}, w.n_control, w.n_treatment, effect, w.p AS welch_p, m.p AS mann_whitney_p
FROM {welch_test("smoothed", _PAIR_KEYS)} w LEFT JOIN {mann_whitney("smoothed", _PAIR_KEYS)} m USING ({_PAIR_KEYS})"""

LINEARIZED_UNITS = f"WITH {LINEARIZED_PAIRS} SELECT {_PAIR_KEYS}, arm, user_id, ctr, linearized_likes FROM paired"

LINEARIZATION_GAIN = f"""
WITH {LINEARIZED_PAIRS},
ctrs AS (SELECT *, ctr AS value FROM paired), linearized AS (SELECT *, linearized_likes AS value FROM paired)
SELECT {_PAIR_KEYS}, c.t AS ctr_t, c.p AS ctr_p, l.t AS linearized_likes_t, l.p AS linearized_likes_p,
       abs(l.t) > abs(c.t) AS is_more_sensitive
FROM {welch_test("ctrs", _PAIR_KEYS)} c JOIN {welch_test("linearized", _PAIR_KEYS)} l USING ({_PAIR_KEYS})"""
