"""Check that every batch job expressible in SQL matches its reference query."""

import random

import pytest

from feedpulse.plans import (
    audience,
    comparisons,
    cube_sql,
    experiments,
    monitoring,
    reports,
    reports_sql,
    retention,
    users,
)
from feedpulse.plans.stages import (
    experiment,
    experiment_sql,
    load,
    load_sql,
    monitor,
    monitor_sql,
    report,
    report_sql,
)
from feedpulse.sources import logs
from tests.compare import assert_matches_sql

STAGES = {
    logs.read_feed: load_sql.FEED_LOG,
    logs.read_messages: load_sql.MESSAGE_LOG,
    load.yesterdays_feed: load_sql.YESTERDAYS_FEED,
    load.feed_user_daily: load_sql.FEED_USER_DAILY,
    load.messages_sent: load_sql.MESSAGES_SENT,
    load.messages_received: load_sql.MESSAGES_RECEIVED,
    load.message_participants: load_sql.MESSAGE_PARTICIPANTS,
    load.yesterdays_message_counts: load_sql.YESTERDAYS_MESSAGE_COUNTS,
    load.profile_variants: load_sql.PROFILE_VARIANTS,
    load.participant_profiles: load_sql.PARTICIPANT_PROFILES,
    load.filled_profiles: load_sql.FILLED_PROFILES,
    load.yesterdays_facts: load_sql.YESTERDAYS_FACTS,
    load.attribute_totals: load_sql.OS_TOTALS,
    load.cube_dimension: load_sql.AGE_DIMENSION,
    load.whole_cube: cube_sql.WHOLE_CUBE,
    load.yesterdays_cube: cube_sql.YESTERDAYS_CUBE,
    load.trial_catalog_load: cube_sql.YESTERDAYS_CUBE,
    load.trial_append: load_sql.LAST_TWO_LOADS,
    report.reported_feed: report_sql.REPORTED_FEED,
    report.report_calendar: report_sql.REPORT_CALENDAR,
    report.feed_daily_kpis: reports_sql.FEED_DAILY_KPIS,
    report.feed_kpi_series: report_sql.FEED_KPI_SERIES,
    report.latest_kpis: report_sql.LATEST_KPIS,
    report.displayed_ctr: report_sql.DISPLAYED_CTR,
    report.feed_digests: report_sql.FEED_DIGESTS,
    report.reported_user_days: report_sql.REPORTED_USER_DAYS,
    report.last_app_days: report_sql.LAST_APP_DAYS,
    report.first_dates: report_sql.FIRST_DATES,
    report.recent_first_dates: report_sql.RECENT_FIRST_DATES,
    report.new_users: report_sql.COHORT_MEMBERS,
    report.active_user_days: report_sql.ACTIVE_USER_DAYS,
    report.cohort_activity: report_sql.COHORT_ACTIVITY,
    report.cohort_counts: report_sql.COHORT_COUNTS,
    report.later_cohorts: report_sql.LATER_COHORTS,
    report.count_changes: report_sql.COUNT_CHANGES,
    report.retention_changes: report_sql.RETENTION_CHANGES,
    report.app_lines: report_sql.APP_REPORT_LINES,
    report.app_digests: report_sql.APP_DIGESTS,
    report.post_ctrs: report_sql.POST_CTRS,
    report.top_posts: report_sql.TOP_POSTS,
    report.exported_top_posts: report_sql.EXPORTED_TOP_POSTS,
    monitor.monitored_feed: monitor_sql.MONITORED_FEED,
    monitor.slot_extents: monitor_sql.SLOT_EXTENTS,
    monitor.slot_labels: monitor_sql.SLOT_LABELS,
    monitor.feed_slot_metrics: monitor_sql.FEED_SLOTS,
    monitor.message_slot_metrics: monitor_sql.MESSAGE_SLOTS,
    monitor.monitored_day: monitor_sql.MONITORED_DAY,
    monitor.slot_timeline: monitor_sql.SLOT_TIMELINE,
    monitor.rolling_mean_std: monitor_sql.ROLLING_MEAN_STD,
    monitor.rolling_quartiles: monitor_sql.ROLLING_QUARTILES,
    monitor.metric_trend: monitor_sql.METRIC_TREND,
    monitor.previous_values: monitor_sql.PREVIOUS_VALUES,
    monitor.relative_deviation: monitor_sql.RELATIVE_DEVIATION,
    monitor.detector_votes: monitor_sql.DETECTOR_FLAGS,
    monitor.alert_messages: monitor_sql.ALERT_MESSAGES,
    experiment.exposed_feed: experiment_sql.EXPOSED_FEED,
    experiment.group_ctr_by_day: experiment_sql.DAILY_GROUP_CTRS,
    experiment.user_ctrs: experiment_sql.USER_CTRS,
    experiment.units_preview: experiment_sql.UNITS_PREVIEW,
    experiment.group_sizes: experiment_sql.GROUP_SIZES,
    experiment.group_ctrs: experiment_sql.GROUP_CTRS,
    experiment.group_histograms: experiment_sql.GROUP_HISTOGRAMS,
    experiment.smoothed_units: experiment_sql.SMOOTHED_UNITS,
    experiment.smoothed_tests: experiment_sql.SMOOTHED_TESTS,
    experiment.linearized_units: experiment_sql.LINEARIZED_UNITS,
    experiment.linearization_gain: experiment_sql.LINEARIZATION_GAIN,
}
# Jobs that execute differently when a lookup table is too large to broadcast or a group spans many tasks.
SIZE_DEPENDENT = (
    users.feed_sessions,
    audience.audience_drop,
    experiments.arm_attribute_balance,
    experiments.arm_crossover_audit,
    experiments.arm_spillover,
    experiments.mann_whitney_u,
    experiments.experiment_histograms,
    comparisons.ctr_histogram_auto,
)
# Jobs that aggregate by week, by month or over a trailing window of days.
CALENDAR_DEPENDENT = (
    audience.feed_dashboard_metrics,
    audience.rolling_active_users,
    audience.product_overlap,
    retention.weekly_lifecycle,
    retention.weekly_retention,
    retention.new_user_anomaly,
    reports.kpi_day_over_day,
    monitoring.slot_late_revisions,
)


def name_of(job):
    return job.__name__


@pytest.mark.parametrize("stage", STAGES, ids=name_of)
def test_stage_matches_sql(spark, awkward_dir, stage):
    assert_matches_sql(stage(spark, awkward_dir), STAGES[stage], awkward_dir)
