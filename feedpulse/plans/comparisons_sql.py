"""DuckDB reference queries for the comparison jobs that use no random sampling or hash bucketing."""

from feedpulse.plans.common_sql import LIKES, VIEWS
from feedpulse.plans.experiments_sql import ARM_SIZES
from feedpulse.plans.reports_sql import build_unpivot_sql
from feedpulse.plans.statistics_sql import histogram, welch_test

UNTREATED_WEEK_FILTER = "ts::DATE BETWEEN DATE '2022-06-06' AND DATE '2022-06-12'"
EXPERIMENT_WEEK_FILTER = "ts::DATE BETWEEN DATE '2022-06-13' AND DATE '2022-06-19'"


def build_group_units_cte(condition: str) -> str:
    return f"""units AS (
    SELECT exp_group, user_id, {LIKES} AS likes, {VIEWS} AS views, likes / nullif(views, 0) AS ctr
    FROM feed_actions WHERE exp_group IS NOT NULL AND {condition} GROUP BY 1, 2)"""


_PAIR_KEYS = "control_group, treatment_group"

LINEARIZED_PAIRS = f"""{build_group_units_cte(EXPERIMENT_WEEK_FILTER)},
pairs AS (
    SELECT *, (SELECT sum(likes) / nullif(sum(views), 0) FROM units WHERE exp_group = control_group) AS control_ctr
    FROM (VALUES (0, 3), (1, 2)) p({_PAIR_KEYS})),
paired AS (
    SELECT *, if(exp_group = control_group, 'control', 'treatment') AS arm,
           likes - control_ctr * views AS linearized_likes
    FROM pairs JOIN units ON exp_group IN ({_PAIR_KEYS}))"""

LINEARIZED_REPORT = f"""
WITH {LINEARIZED_PAIRS}, metrics AS ({build_unpivot_sql("paired", f"{_PAIR_KEYS}, arm", ("ctr", "linearized_likes"))})
SELECT {_PAIR_KEYS}, metric, control_ctr, {ARM_SIZES}, effect, t, dof, p
FROM (SELECT *, unnest(['ctr', 'linearized_likes']) AS metric FROM pairs)
LEFT JOIN {welch_test("metrics", f"{_PAIR_KEYS}, metric")} USING ({_PAIR_KEYS}, metric)"""

HISTORY_ADJUSTED_TESTS = f"""
WITH {LINEARIZED_PAIRS},
habits AS (
    SELECT user_id, likes - views * sum(likes) OVER () / nullif(sum(views) OVER (), 0) AS excess
    FROM (SELECT user_id, {LIKES} AS likes, {VIEWS} AS views FROM feed_actions WHERE {UNTREATED_WEEK_FILTER} GROUP BY 1)),
fitted AS (
    SELECT {_PAIR_KEYS}, arm, linearized_likes AS plain, coalesce(excess, 0) AS habit,
           plain - (habit - avg(habit) OVER pair)
               * coalesce(covar_pop(plain, habit) OVER pair / nullif(var_pop(habit) OVER pair, 0), 0) AS adjusted
    FROM paired LEFT JOIN habits USING (user_id) WINDOW pair AS (PARTITION BY {_PAIR_KEYS})),
metrics AS ({build_unpivot_sql("fitted", f"{_PAIR_KEYS}, arm", ("plain", "adjusted"))})
SELECT {_PAIR_KEYS}, metric AS method, n_control, n_treatment, effect, sqrt(s_control + s_treatment) AS standard_error, p
FROM {welch_test("metrics", f"{_PAIR_KEYS}, metric")}"""

AUTO_BINNED_CTR = f"""
WITH {build_group_units_cte(f"exp_group IN (2, 3) AND {UNTREATED_WEEK_FILTER}")},
axis AS (
    SELECT min(ctr) AS low_end, max(ctr) - min(ctr) AS span, quantile_cont(ctr, 0.75) - quantile_cont(ctr, 0.25) AS iqr,
           least(span / (log2(count(*)) + 1), 2 * nullif(iqr, 0) / count(*) ** (1 / 3)) AS width,
           if(span = 0, 1, ceil(span / width - 1e-9)) AS bins
    FROM units WHERE views > 0 HAVING count(*) > 0),
chart AS (SELECT exp_group, ctr AS value, axis.* FROM units, axis)
{histogram("chart", "exp_group")}"""
