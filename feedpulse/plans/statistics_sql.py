"""Two-sample tests and histograms in DuckDB SQL.

DuckDB has no distribution functions, so tail probabilities are integrated numerically using Simpson's rule.
"""

_INTEGRATION_STEPS = 4000


def _integral(integrand: str, upper: str) -> str:
    """Build SQL that integrates ``integrand``, an expression in ``{x}``, from 0 to ``upper``."""
    weight = f"CASE WHEN i IN (0, {_INTEGRATION_STEPS}) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    value_expr = integrand.format(x=f"(i * {upper} / {_INTEGRATION_STEPS})")
    return f"(list_sum(list_transform(range({_INTEGRATION_STEPS + 1}), lambda i: {weight} * {value_expr})) * {upper} / {3 * _INTEGRATION_STEPS})"


def student_p_value(t: str, dof: str) -> str:
    area = _integral(f"pow(cos({{x}}), {dof} - 1)", f"atan(abs({t}) / sqrt({dof}))")
    return f"abs(1 - 2 * exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt(pi()) * {area})"


def chi_square_p_value(statistic: str, dof: str) -> str:
    """Build SQL for the p-value, integrating the density of the statistic's square root, which is finite at 0."""
    log_density = f"({dof} - 1) * ln({{x}} + 1e-300) - {{x}} * {{x}} / 2 - ({dof} / 2 - 1) * ln(2) - lgamma({dof} / 2)"
    return f"abs(1 - {_integral(f'exp({log_density})', f'sqrt({statistic})')})"


def welch_test(table: str, keys: str) -> str:
    """Build SQL for Welch's t-test per key. ``table`` must have ``arm`` and ``value`` columns."""
    moments = ", ".join(
        f"""count(value) FILTER (arm = '{arm}') AS n_{arm}, avg(value) FILTER (arm = '{arm}') AS mean_{arm},
            round(var_samp(value) FILTER (arm = '{arm}'), 24) / n_{arm} AS s_{arm}"""
        for arm in ("control", "treatment")
    )
    return f"""(
    SELECT *, {student_p_value("t", "dof")} AS p
    FROM (SELECT *, mean_treatment - mean_control AS effect, nullif(s_control + s_treatment, 0) AS s,
                 effect / sqrt(s) AS t,
                 s * s / (s_control ** 2 / (n_control - 1) + s_treatment ** 2 / (n_treatment - 1)) AS dof
          FROM (SELECT {keys}, {moments} FROM {table} GROUP BY {keys})))"""


def mann_whitney(table: str, keys: str, rank_expr: str = "value") -> str:
    """Build SQL for the Mann-Whitney U test per key, using the treatment arm's sum of mid-ranks."""
    return f"""(
    SELECT *, CASE WHEN z <= 0 THEN 1 ELSE {chi_square_p_value("(z * z)", "1")} END AS p
    FROM (SELECT {keys}, count(*) FILTER (arm = 'control') AS n_control,
                 count(*) FILTER (arm = 'treatment') AS n_treatment, count(*) AS n,
                 coalesce(sum(mid_rank) FILTER (arm = 'treatment'), 0) - n_treatment * (n_treatment + 1) / 2 AS u,
                 (abs(u - n_control * n_treatment / 2) - 0.5) / nullif(sqrt(
                     n_control * n_treatment / 12 * (n + 1 - sum(tied * tied - 1) / nullif(n * (n - 1), 0))), 0) AS z
          FROM (SELECT *, count(*) OVER (PARTITION BY {keys}, {rank_expr}) AS tied,
                       rank() OVER (PARTITION BY {keys} ORDER BY {rank_expr}) + (tied - 1) / 2 AS mid_rank
                FROM {table} WHERE value IS NOT NULL)
          GROUP BY {keys}))"""


def histogram(table: str, keys: str) -> str:
    """Build SQL for bin counts per key. ``table`` must have ``value``, ``low_end``, ``span`` and ``bins`` columns."""
    return f"""
    SELECT {keys},
           CASE WHEN span = 0 THEN 0 ELSE least(floor(bins * (value - low_end) / span + 1e-9), bins - 1) END::INT
               AS bin,
           low_end + bin * span / bins AS lo, low_end + (bin + 1) * span / bins AS hi, count(*) AS n
    FROM {table} WHERE value IS NOT NULL GROUP BY ALL"""
