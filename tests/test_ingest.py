"""Tests for exports, merges, database extraction and ad-hoc SQL. All lines are synthetic, some deliberately malformed."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from feedpulse.plans import inspection
from feedpulse.plans.cube import daily_cube_load
from feedpulse.plans.ingest_sql import build_parse_export_sql
from feedpulse.sources import exports, schemas
from feedpulse.sources.logs import (
    FEED,
    LOGS,
    MESSAGES,
    log_table,
    read_feed,
    read_log,
    read_messages,
    read_table,
)
from tests.builders import edge_case_tables, export_line, feed_row, write_tables
from tests.compare import assert_matches_sql, rows_of
from tests.work import measured_work

GOOD_LINE = export_line(
    feed_row("2022-06-26 10:00", 5, os="", age=None), schemas.FEED_EVENT
)


def write_export(path: Path, *lines: str) -> str:
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def test_parser_assigns_status_for_each_error_type(spark):
    # Synthetic lines with deliberately introduced errors.
    expected_statuses = {
        GOOD_LINE: "ok",
        GOOD_LINE.replace("\t5\t", "\t-005\t"): "ok",
        "": "blank",
        "time\tanything": "header",
        GOOD_LINE + "\t": "bad_shape",
        GOOD_LINE.replace("06-26", "06-31"): "bad_time",
        GOOD_LINE.replace("10:00:00", "10:00:60"): "bad_time",
        GOOD_LINE.replace("2022", "0000"): "bad_time",
        GOOD_LINE.replace("\t5\t", "\t\\N\t"): "bad_number",
        GOOD_LINE.replace("\t5\t", "\t 5\t"): "bad_number",
        GOOD_LINE + "2147483648": "bad_number",
    }
    parsed_rows = exports.parse_lines(
        spark.createDataFrame([(line,) for line in expected_statuses], "line string"),
        FEED,
    ).collect()
    assert {row.line: row.status for row in parsed_rows} == expected_statuses
    assert parsed_rows[0][2:] == (
        datetime(2022, 6, 26, 10),
        5,
        1,
        "view",
        "",
        1,
        None,
        "Northland",
        "organic",
        0,
    )


@pytest.mark.parametrize(
    "log, table",
    [(FEED, "feed_export"), (MESSAGES, "message_export")],
    ids=["feed", "messages"],
)
def test_parsing_matches_sql(spark, awkward_dir, log, table):
    parsed_df = exports.parse_lines(
        read_table(spark, awkward_dir, table, schemas.EXPORT_LINES), log
    )
    assert_matches_sql(
        parsed_df.drop("line"),
        build_parse_export_sql(table, log.event_schema),
        awkward_dir,
    )


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 200)
    lines = [
        "" if line_number % 7 == 0 else f"line {line_number}"
        for line_number in range(1, 201)
    ]
    write_export(tmp_path / "b.tsv", *lines[50:])
    write_export(tmp_path / "a.tsv", *lines[:50])
    assert rows_of(exports.read_lines(spark, str(tmp_path))) == list(
        enumerate(lines, 1)
    )


def test_log_write_avoids_in_memory_sort(spark, tmp_path):
    rows = [
        feed_row(f"2022-06-{user_id % 30 + 1:02}", user_id) for user_id in range(300)
    ]
    feed_df = read_feed(spark, write_tables(tmp_path / "data", feed_actions=rows))
    with measured_work(spark, tmp_path) as metrics:
        log_table(spark, f"{tmp_path}/logs", FEED).write_batch(feed_df, "copy")
    assert (metrics["read"], metrics["shuffled"], metrics["task_bytes"]) == (300, 0, 0)
    assert rows_of(read_feed(spark, f"{tmp_path}/logs")) == rows_of(feed_df)


@pytest.fixture(scope="module")
def source_database(spark, tmp_path_factory):
    """Load both logs into Spark's embedded Derby database; return its URL and a data directory with the same rows."""
    tables = {
        name: rows[::20]
        for name, rows in edge_case_tables().items()
        if name.endswith("_actions")
    }
    derby_types = {
        "timestamp_ntz": "TIMESTAMP",
        "bigint": "BIGINT",
        "int": "INT",
        "string": "VARCHAR(400)",
    }
    source_names = {
        canonical: alias for alias, canonical in schemas.COLUMN_ALIASES.items()
    }
    spark._jvm.java.lang.Class.forName("org.apache.derby.jdbc.EmbeddedDriver")
    url = "jdbc:derby:memory:logs"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    statement = connection.createStatement()
    for log in LOGS:
        columns_ddl = ", ".join(
            f'"{source_names.get(name, name).upper()}" {derby_types[dtype]}'
            for name, dtype in log.schema.items()
        )
        statement.execute(f"CREATE TABLE {log.table} ({columns_ddl})")
        insert = connection.prepareStatement(
            f"INSERT INTO {log.table} VALUES ({', '.join('?' * len(log.schema))})"
        )
        for row in tables[log.table]:
            for position, name in enumerate(log.schema, 1):
                insert.setString(
                    position, None if row[name] is None else str(row[name])
                )
            insert.execute()
    connection.close()
    return url, write_tables(tmp_path_factory.mktemp("source"), **tables)


def test_query_parameters_prevent_sql_injection(spark, awkward_dir):
    statement = "SELECT count(*) AS n, :text AS echo FROM {db}.feed_actions WHERE country = :text"
    # Synthetic SQL injection attempt.
    payload = "x' OR '1' = '1 {db} ${env:HOME} :text"
    result_df = inspection.log_sql_query(
        spark, awkward_dir, statement, "analysts", {"text": payload}
    )
    assert rows_of(result_df) == [(0, payload)]
    with pytest.raises(ValueError, match="not a database name"):
        inspection.log_sql_query(
            spark, awkward_dir, statement, "a`; --", {"text": payload}
        )


def test_registering_views_does_not_replace_existing_tables(spark, awkward_dir):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.feed_actions")
    spark.range(1, 2).write.saveAsTable("occupied.watched")
    statement = "SELECT DISTINCT user_id FROM {db}.feed_actions JOIN {db}.watched ON user_id = id"
    assert rows_of(
        inspection.log_sql_query(spark, awkward_dir, statement, "occupied")
    ) == [(1,)]
    assert spark.table("occupied.feed_actions").count() == 3
    assert not spark.newSession().catalog.tableExists("message_actions")


def test_source_column_aliases_produce_same_results(spark, awkward_dir, tmp_path):
    feed, messages = (
        pq.read_table(f"{awkward_dir}/{log.table}.parquet") for log in LOGS
    )
    pq.write_table(
        feed.rename_columns({"ts": "time"}), tmp_path / "feed_actions.parquet"
    )
    (mixed_schema_dir := tmp_path / "message_actions.parquet").mkdir()
    pq.write_table(messages[:-200], mixed_schema_dir / "declared.parquet")
    aliased_messages = messages[-200:].rename_columns(
        {"ts": "time", "receiver_id": "reciever_id"}
    )
    pq.write_table(aliased_messages, mixed_schema_dir / "other.parquet")
    for log in LOGS:
        result_df = inspection.log_sql_query(
            spark, str(tmp_path), f"SELECT {log.table}.* FROM {{db}}.{log.table}"
        )
        assert rows_of(result_df) == rows_of(read_log(spark, awkward_dir, log))

    pq.write_table(messages.drop_columns("ts"), mixed_schema_dir / "timeless.parquet")
    with pytest.raises(Exception, match="has no event time"):
        read_messages(spark, str(tmp_path)).collect()


def test_daily_jdbc_load_is_idempotent(spark, awkward_dir):
    url = "jdbc:derby:memory:cube;create=true"
    for _ in range(2):
        loaded_df = daily_cube_load(spark, awkward_dir, database_url=url)
    assert rows_of(spark.read.jdbc(url, "activity_cube")) == rows_of(loaded_df) != []
