"""Run ad hoc Spark SQL queries against the logs."""

from __future__ import annotations

import re
import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedpulse.sources.logs import LOGS, read_log

DATABASE_PLACEHOLDER = "{db}"

_DATABASE_PREFIX_PATTERN = re.compile(
    rf"{re.escape(DATABASE_PLACEHOLDER)}\s*\.\s*(?=`?(?:{'|'.join(log.table for log in LOGS)})\b)",
    re.IGNORECASE,
)

# Prevents another thread from replacing the temp views before a statement has been resolved.
_TEMP_VIEW_LOCK = threading.Lock()


def query_logs(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    database: str,
    parameters: Mapping[str, object],
) -> DataFrame:
    """Run a SQL statement against ``{db}.feed_actions`` and ``{db}.message_actions``, with ``:name`` parameters.

    The logs are registered as session-scoped temp views with their declared columns and ``event_date``, replacing
    any views of the same name. For all other tables, ``{db}`` resolves to ``database``. Spark binds the parameters
    as values, so they cannot be used for SQL injection.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a database name")
    resolved_sql = _DATABASE_PREFIX_PATTERN.sub("", statement).replace(
        DATABASE_PLACEHOLDER, f"`{database}`"
    )
    with _TEMP_VIEW_LOCK:
        for log in LOGS:
            read_log(spark, data_dir, log).createOrReplaceTempView(log.table)
        return spark.sql(resolved_sql, dict(parameters))
