"""Log inspection jobs: ad-hoc SQL queries and a data quality audit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedpulse.functions.periods import DAY
from feedpulse.operators.quality import audit_log_quality
from feedpulse.plans.defaults import RUN_DATE
from feedpulse.scratch import materialize
from feedpulse.sizing import moved_to, sized_session
from feedpulse.sources.logs import LOGS, read_events, table_path
from feedpulse.sources.statements import query_logs

DATABASE = "feedpulse_logs"

ACTIVITY_BY_COUNTRY = """
WITH events AS (
    SELECT event_date, country, user_id, action, true AS in_feed FROM {db}.feed_actions
    UNION ALL
    SELECT event_date, country, user_id, NULL, false FROM {db}.message_actions
),
users AS (
    SELECT coalesce(country, 'unknown') AS country, user_id,
           count_if(in_feed) AS feed_rows, count_if(NOT in_feed) AS messages,
           count_if(action = 'view') AS views, count_if(action = 'like') AS likes
    FROM events
    WHERE event_date >= :first_date AND event_date <= :last_date
    GROUP BY 1, 2
)
SELECT country, count_if(feed_rows > 0) AS feed_users, sum(views) AS views, sum(likes) AS likes,
       count_if(messages > 0) AS senders, sum(messages) AS messages
FROM users
GROUP BY country
"""
PAST_WEEK = {"first_date": RUN_DATE - 7 * DAY, "last_date": RUN_DATE - DAY}


def log_sql_query(
    spark: SparkSession,
    data_dir: str,
    statement: str = ACTIVITY_BY_COUNTRY,
    database: str = DATABASE,
    parameters: Mapping[str, object] = PAST_WEEK,
) -> DataFrame:
    """Run Spark SQL over ``{db}.feed_actions`` and ``{db}.message_actions``, binding ``:name`` parameters.

    The default statement returns one week of activity per country.
    """
    return query_logs(spark, data_dir, statement, database, parameters)


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, late, incomplete and conflicting rows that distort reports, per log and date."""
    sized_spark = sized_session(
        spark, *(table_path(data_dir, log.table) for log in LOGS)
    )
    return moved_to(
        spark, materialize(audit_log_quality(read_events(sized_spark, data_dir)))
    )
