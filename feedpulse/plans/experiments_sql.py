"""The analyses of registered experiments in DuckDB SQL."""

from feedpulse.plans.common_sql import (
    FEED,
    LIKES,
    VIEWS,
    order_by_latest,
    unpivot_segments,
)
from feedpulse.plans.reports_sql import build_unpivot_sql
from feedpulse.plans.statistics_sql import (
    histogram,
    chi_square_p_value,
    mann_whitney,
    welch_test,
)
from feedpulse.sources.schemas import ATTRIBUTES

UNITS = f"""{FEED},
arms AS (
    SELECT *, 'control' AS arm, control_group AS exp_group FROM experiments
    UNION ALL SELECT *, 'treatment', treatment_group FROM experiments),
exposures AS (
    SELECT * FROM feed JOIN arms USING (exp_group)
    WHERE event_date BETWEEN start_date AND coalesce(end_date, DATE 'infinity')),
units AS (
    SELECT experiment_id, arm, user_id, {LIKES} AS likes, {VIEWS} AS views, likes / nullif(views, 0) AS ctr
    FROM exposures GROUP BY 1, 2, 3),
pooled AS (
    SELECT *, sum(likes) OVER own_arm / nullif(sum(views) OVER own_arm, 0) AS arm_ctr,
           sum(likes) FILTER (arm = 'control') OVER experiment
               / nullif(sum(views) FILTER (arm = 'control') OVER experiment, 0) AS control_ctr,
           (likes + 5 * arm_ctr) / (views + 5) AS smoothed_ctr, likes - control_ctr * views AS linearized_likes
    FROM units WINDOW own_arm AS (PARTITION BY experiment_id, arm), experiment AS (PARTITION BY experiment_id))"""

_METRICS = f"""{UNITS},
metrics AS ({build_unpivot_sql("units", "experiment_id, arm", ("views", "likes", "ctr"))}),
listed AS (SELECT experiment_id, unnest(['views', 'likes', 'ctr']) AS metric FROM experiments)"""

ARM_SIZES = (
    "coalesce(n_control, 0) AS n_control, coalesce(n_treatment, 0) AS n_treatment"
)

ARM_TOTALS = ", ".join(
    [f"count(*) FILTER (arm = '{arm}') AS n_{arm}" for arm in ("control", "treatment")]
    + [
        f"sum(likes) FILTER (arm = '{arm}') / nullif(sum(views) FILTER (arm = '{arm}'), 0) AS ctr_{arm}"
        for arm in ("control", "treatment")
    ]
)

EXPERIMENT_UNITS = f"WITH {UNITS} SELECT * FROM units"

SMOOTHED_CTR = f"WITH {UNITS} SELECT experiment_id, arm, user_id, likes, views, arm_ctr, smoothed_ctr FROM pooled"

LINEARIZED_LIKES = f"""
WITH {UNITS} SELECT experiment_id, arm, user_id, likes, views, control_ctr, linearized_likes FROM pooled"""

ARM_BALANCE = f"""
WITH {UNITS}
SELECT *, {chi_square_p_value("chi2", "1")} AS p
FROM (SELECT experiment_id, {ARM_TOTALS}, (n_treatment - n_control) ** 2 / nullif(n_treatment + n_control, 0) AS chi2
      FROM experiments LEFT JOIN units USING (experiment_id) GROUP BY experiment_id)"""

ARM_ATTRIBUTE_BALANCE = f"""
WITH {UNITS},
members AS (
    SELECT * FROM exposures
    QUALIFY row_number() OVER (PARTITION BY experiment_id, arm, user_id {order_by_latest(*ATTRIBUTES)}) = 1),
cells AS (
    SELECT experiment_id, dimension, count(*) FILTER (arm = 'control') AS c, count(*) FILTER (arm = 'treatment') AS t
    FROM ({unpivot_segments("members", ATTRIBUTES, missing="NULL")}) GROUP BY experiment_id, dimension, dimension_value),
expected AS (
    SELECT *, (c + t) * sum(c) OVER test / sum(c + t) OVER test AS expected_c,
           (c + t) * sum(t) OVER test / sum(c + t) OVER test AS expected_t
    FROM cells WINDOW test AS (PARTITION BY experiment_id, dimension))
SELECT *, {chi_square_p_value("chi2", "nullif(levels - 1, 0)")} AS p
FROM (SELECT experiment_id, dimension, count(*) AS levels,
             sum((c - expected_c) ** 2 / expected_c + (t - expected_t) ** 2 / expected_t) AS chi2
      FROM expected WHERE expected_c > 0 AND expected_t > 0 GROUP BY ALL)"""

GROUP_CROSSOVERS = """
WITH ordered AS (
    SELECT user_id, ts, exp_group, exp_group != lag(exp_group) OVER history AS switched, row_number() OVER history AS n
    FROM feed_actions WHERE exp_group IS NOT NULL WINDOW history AS (PARTITION BY user_id ORDER BY ts, exp_group))
SELECT user_id, count(DISTINCT exp_group) AS group_count, arg_min(exp_group, n) AS first_group,
       arg_max(exp_group, n) AS last_group, count(*) FILTER (switched) AS switches,
       min(ts) FILTER (switched) AS first_switch_ts
FROM ordered GROUP BY user_id HAVING group_count > 1"""

ARM_SPILLOVER = f"""
WITH {UNITS},
marked AS (
    SELECT *, EXISTS (
        SELECT * FROM message_actions m JOIN units sender USING (user_id)
        WHERE m.receiver_id = u.user_id AND m.user_id != u.user_id
          AND sender.experiment_id = u.experiment_id AND sender.arm != u.arm
          AND m.ts::DATE BETWEEN start_date AND coalesce(end_date, DATE 'infinity')) AS is_reached
    FROM units u JOIN experiments USING (experiment_id))
SELECT experiment_id, arm, count(*) AS units, count(*) FILTER (is_reached) AS contacted,
       contacted / count(*) AS contacted_share
FROM marked GROUP BY 1, 2"""

CTR_DELTA_INTERVALS = f"""
WITH {UNITS},
errors AS (
    SELECT experiment_id, arm, arm_ctr,
           round(var_samp(likes - arm_ctr * views), 24) / count(*) / avg(views) ** 2 AS variance
    FROM pooled GROUP BY ALL),
effects AS (
    SELECT experiment_id, t.arm_ctr - c.arm_ctr AS effect, sqrt(t.variance + c.variance) AS standard_error
    FROM errors t JOIN errors c USING (experiment_id) WHERE t.arm = 'treatment' AND c.arm = 'control')
SELECT experiment_id, effect, standard_error,
       effect - 1.959963984540054 * standard_error AS ci_low, effect + 1.959963984540054 * standard_error AS ci_high,
       {chi_square_p_value("(effect / nullif(standard_error, 0)) ** 2", "1")} AS p,
       2.801585218112968 * standard_error AS detectable_effect
FROM experiments LEFT JOIN effects USING (experiment_id)"""

WELCH_TESTS = f"""
WITH {_METRICS}
SELECT experiment_id, metric, {ARM_SIZES}, mean_control, mean_treatment, t, dof, p
FROM listed LEFT JOIN {welch_test("metrics", "experiment_id, metric")} USING (experiment_id, metric)"""

MANN_WHITNEY_TESTS = f"""
WITH {_METRICS}
SELECT experiment_id, metric, {ARM_SIZES}, coalesce(u, 0) AS u, z, p
FROM listed LEFT JOIN {mann_whitney("metrics", "experiment_id, metric")} USING (experiment_id, metric)"""

EXPERIMENT_HISTOGRAMS = f"""
WITH {UNITS},
charts AS (
    SELECT *, min(value) OVER chart AS low_end, max(value) OVER chart - low_end AS span, 50 AS bins
    FROM ({build_unpivot_sql("pooled", "experiment_id, arm", ("ctr", "linearized_likes"))})
    WINDOW chart AS (PARTITION BY experiment_id, metric))
{histogram("charts", "experiment_id, metric, arm")}"""

DAILY_EXPERIMENT_TESTS = f"""
WITH {UNITS},
so_far AS (
    SELECT experiment_id, days.event_date, arm, user_id, {LIKES} AS likes, {VIEWS} AS views
    FROM (SELECT DISTINCT experiment_id, event_date FROM exposures) days JOIN exposures USING (experiment_id)
    WHERE exposures.event_date <= days.event_date GROUP BY 1, 2, 3, 4),
totals AS (SELECT experiment_id, event_date, {ARM_TOTALS} FROM so_far GROUP BY 1, 2),
linearized AS (
    SELECT experiment_id, event_date, arm, likes - ctr_control * views AS value
    FROM so_far JOIN totals USING (experiment_id, event_date))
SELECT totals.*, t, p
FROM totals JOIN {welch_test("linearized", "experiment_id, event_date")} USING (experiment_id, event_date)"""

GUARDRAIL_TESTS = f"""
WITH {UNITS},
activity AS (
    SELECT user_id, ts::DATE AS day, 0 AS sent FROM feed_actions
    UNION ALL SELECT user_id, ts::DATE, 1 FROM message_actions),
measured AS (
    SELECT experiment_id, arm, count(DISTINCT day) FILTER (running) AS active_days,
           sum(sent) FILTER (running) AS messages,
           max((day - end_date BETWEEN 1 AND 7)::INT) FILTER (end_date + 7 <= last_day) AS returned
    FROM (SELECT *, day BETWEEN start_date AND coalesce(end_date, day) AS running,
                 (SELECT max(day) FROM activity) AS last_day
          FROM units JOIN experiments USING (experiment_id) JOIN activity USING (user_id))
    GROUP BY experiment_id, arm, user_id),
metrics AS ({build_unpivot_sql("measured", "experiment_id, arm", ("active_days", "messages", "returned"))}),
tests AS (
    SELECT experiment_id, metric, {ARM_SIZES}, effect, p,
           p * count(p) OVER (PARTITION BY experiment_id ORDER BY p DESC NULLS LAST) AS scaled
    FROM (SELECT experiment_id, unnest(['active_days', 'messages', 'returned']) AS metric FROM experiments)
    LEFT JOIN {welch_test("metrics", "experiment_id, metric")} USING (experiment_id, metric))
SELECT * EXCLUDE (scaled),
       CASE WHEN p IS NOT NULL THEN least(1, max(scaled) OVER (PARTITION BY experiment_id ORDER BY p)) END AS p_holm
FROM tests"""
