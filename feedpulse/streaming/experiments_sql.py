"""DuckDB SQL equivalent of the streaming experiment results."""

from feedpulse.plans.experiments_sql import ARM_SIZES, ARM_TOTALS, UNITS
from feedpulse.plans.statistics_sql import welch_test

EXPERIMENT_RESULTS = f"""
WITH {UNITS},
ctrs AS (SELECT experiment_id, arm, ctr AS value FROM units),
totals AS (SELECT experiment_id, {ARM_TOTALS} FROM units GROUP BY experiment_id)
SELECT experiment_id, {ARM_SIZES}, ctr_control, ctr_treatment, t, p
FROM experiments
LEFT JOIN (SELECT experiment_id, ctr_control, ctr_treatment FROM totals) USING (experiment_id)
LEFT JOIN {welch_test("ctrs", "experiment_id")} USING (experiment_id)"""
