r"""Read and parse raw text exports of the logs: one event per line, tab-separated, unquoted, with ``\N`` for null.

Fields are mapped by position, so the column names in a header do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators.joins import join_lookup
from feedpulse.operators.ordering import with_running_total
from feedpulse.scratch import materialize
from feedpulse.sources.logs import Log, with_event_date

STATUS_OK = "ok"

# Export format: delimiter, null marker, first header field, and the timestamp and integer patterns.
SEPARATOR = "\t"
NULL_FIELD = r"\N"
HEADER_PREFIX = "time"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def read_lines(
    spark: SparkSession,
    path: str,
    has_line_ids: bool = False,
    line_sep: str | None = None,
) -> DataFrame:
    """Read the text files under ``path`` into ``line_id`` and ``line`` columns.

    If ``has_line_ids`` is set, each line starts with its ID and a tab. Otherwise lines are numbered
    from 1 across all files, in file name order.
    """
    text_df = spark.read.text(path, lineSep=line_sep)
    if has_line_ids:
        parts = F.split("value", SEPARATOR, 2)
        return text_df.select(
            parts[0].try_cast("bigint").alias("line_id"), F.get(parts, 1).alias("line")
        )
    split_key = ["file_path", "file_block_start"]
    indexed_df = materialize(
        text_df.select(
            "value",
            *(f"_metadata.{name}" for name in split_key),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    split_stats = indexed_df.groupBy(*split_key).agg(
        F.min("row").alias("first_row"), F.count("*").alias("lines")
    )
    with_offsets = join_lookup(
        indexed_df,
        with_running_total(split_stats, [], split_key, F.col("lines")),
        split_key,
    )
    return with_offsets.selectExpr(
        "preceding + row - first_row + 1 AS line_id", "value AS line"
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Stream the text files arriving in ``folder`` as a single ``line`` column."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    return reader.text(folder, lineSep=line_sep).selectExpr("value AS line")


def parse_lines(lines: DataFrame, log: Log) -> DataFrame:
    """Add a parse ``status`` to each line, and typed fields if it is ``ok``. Malformed lines never raise an error.

    The other statuses, in order of precedence: ``blank``, ``header``, ``bad_shape`` (wrong number of
    fields), ``bad_time`` and ``bad_number`` (missing user ID, or a malformed or out-of-range integer).
    """
    fields = F.col("fields")
    raw_cols = {
        name: F.nullif(F.get(fields, index), F.lit(NULL_FIELD))
        for index, name in enumerate(log.event_schema)
    }
    typed_cols = {
        name: _try_cast_field(raw_cols[name], dtype)
        for name, dtype in log.event_schema.items()
    }
    has_bad_number = F.col("user_id").isNull()
    for name, dtype in log.event_schema.items():
        if dtype in ("int", "bigint"):
            has_bad_number |= raw_cols[name].isNotNull() & F.col(name).isNull()
    status = (
        F.when(F.col("line").isNull() | (F.col("line") == ""), "blank")
        .when(fields[0] == HEADER_PREFIX, "header")
        .when(F.size(fields) != len(raw_cols), "bad_shape")
        .when(F.col("ts").isNull(), "bad_time")
        .when(has_bad_number, "bad_number")
        .otherwise(STATUS_OK)
    )
    return (
        lines.withColumn("fields", F.split("line", SEPARATOR))
        .withColumns(typed_cols)
        .withColumn("status", status)
        .selectExpr(
            *lines.columns,
            "status",
            *(
                f"if(status = '{STATUS_OK}', {name}, NULL) AS {name}"
                for name in typed_cols
            ),
        )
    )


def valid_events(parsed_df: DataFrame, log: Log) -> DataFrame:
    """Return the events that :func:`parse_lines` parsed successfully, with ``event_date`` added."""
    return with_event_date(
        parsed_df.filter(F.col("status") == STATUS_OK).select(*log.event_schema)
    )


def rejected_lines(parsed_df: DataFrame, log: Log) -> DataFrame:
    """Return the lines that :func:`parse_lines` rejected, with their raw text and status."""
    return parsed_df.filter(F.col("status") != STATUS_OK).drop(*log.event_schema)


def _try_cast_field(raw_col: Column, dtype: str) -> Column:
    if dtype == "string":
        return raw_col
    return F.when(
        raw_col.rlike(TIME_PATTERN if dtype == "timestamp_ntz" else INTEGER_PATTERN),
        raw_col.try_cast(dtype),
    )
