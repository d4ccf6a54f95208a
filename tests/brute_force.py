"""Simple, unoptimized Python reference implementations used to verify the Spark statistics."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from feedpulse.plans.comparisons_sql import build_group_units_cte
from tests.compare import run_sql


class Unit(NamedTuple):
    user_id: int
    likes: int
    views: int


def units_by_group(data_dir: str, condition: str) -> dict[int, list[Unit]]:
    groups = defaultdict(list)
    for row in run_sql(
        f"WITH {build_group_units_cte(condition)} SELECT * FROM units ORDER BY user_id",
        data_dir,
    ).to_pylist():
        groups[row["exp_group"]].append(
            Unit(row["user_id"], row["likes"], row["views"])
        )
    return groups


def pooled(units: Iterable[Unit]) -> float | None:
    likes, views = (
        sum(getattr(unit, name) for unit in units) for name in ("likes", "views")
    )
    return likes / views if views else None


def bucket_of(user_id: int, num_buckets: int = 50) -> int:
    return (
        xxhash.xxh64_intdigest(user_id.to_bytes(8, "little", signed=True)) % num_buckets
    )


def group_by_bucket(units: Iterable[Unit]) -> dict[int, list[Unit]]:
    buckets = defaultdict(list)
    for unit in units:
        buckets[bucket_of(unit.user_id)].append(unit)
    return buckets


def apply_transform(
    transform: str, arm: Sequence[Unit], control: Sequence[Unit]
) -> list[float]:
    arm_ctr = pooled(arm)
    control_ctr = pooled(control)
    if transform == "smoothed":
        return (
            []
            if arm_ctr is None
            else [(unit.likes + 5 * arm_ctr) / (unit.views + 5) for unit in arm]
        )
    if transform == "linearized":
        return (
            []
            if control_ctr is None
            else [unit.likes - control_ctr * unit.views for unit in arm]
        )
    groups = (
        group_by_bucket(arm).values()
        if transform == "bucket"
        else [[unit] for unit in arm]
    )
    return [ctr for ctr in map(pooled, groups) if ctr is not None]


def effect(control: Sequence[float], treatment: Sequence[float]) -> float | None:
    return (
        statistics.fmean(treatment) - statistics.fmean(control)
        if control and treatment
        else None
    )


def student_p_value(t: float, dof: float) -> float:
    nodes, weights = _GAUSS_LEGENDRE
    half_angle = math.atan(abs(t) / math.sqrt(dof)) / 2
    integral = half_angle * weights @ np.cos(half_angle * (nodes + 1)) ** (dof - 1)
    return (
        1
        - 2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
        * integral
    )


def welch_p_from_moments(
    mean_difference: float, variances: Sequence[float], sizes: Sequence[int]
) -> float | None:
    squared_std_errors = [variance / size for variance, size in zip(variances, sizes)]
    if not any(squared_std_errors):
        return None
    dof = sum(squared_std_errors) ** 2 / sum(
        squared_std_error**2 / (size - 1)
        for squared_std_error, size in zip(squared_std_errors, sizes)
    )
    return student_p_value(mean_difference / math.sqrt(sum(squared_std_errors)), dof)


def welch_p(control: Sequence[float], treatment: Sequence[float]) -> float | None:
    arms = (control, treatment)
    if min(map(len, arms)) < 2:
        return None
    return welch_p_from_moments(
        effect(*arms),
        [statistics.variance(arm) for arm in arms],
        [len(arm) for arm in arms],
    )


def mann_whitney_u(control: Sequence[float], treatment: Sequence[float]) -> float:
    return sum((x > y) + (x == y) / 2 for x in treatment for y in control)


def mann_whitney_p(
    control: Sequence[float], treatment: Sequence[float]
) -> float | None:
    tie_counts = Counter([*control, *treatment])
    if not control or not treatment or len(tie_counts) == 1:
        return None
    num_pairs = len(control) * len(treatment)
    total_size = len(control) + len(treatment)
    variance = (
        num_pairs
        / 12
        * (
            total_size
            + 1
            - sum(n**3 - n for n in tie_counts.values())
            / (total_size * (total_size - 1))
        )
    )
    z = (abs(mann_whitney_u(control, treatment) - num_pairs / 2) - 0.5) / math.sqrt(
        variance
    )
    return min(1.0, math.erfc(z / math.sqrt(2)))


def ks_statistic(sample_a: Sequence[float], sample_b: Sequence[float]) -> float:
    """Return the Kolmogorov-Smirnov statistic: the maximum distance between two samples' empirical CDFs."""
    sample_a, sample_b = np.sort(sample_a), np.sort(sample_b)
    points = np.concatenate([sample_a, sample_b])
    ecdfs = [
        np.searchsorted(sample, points, side="right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return float(np.abs(ecdfs[0] - ecdfs[1]).max())


_GAUSS_LEGENDRE = np.polynomial.legendre.leggauss(200)
