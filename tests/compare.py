"""Helpers for comparing Spark results with DuckDB SQL results over the same tables."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedpulse.concurrency import run_concurrently


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                file_pattern = f"{path}/**/*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}', hive_partitioning = false)"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order and within floating-point tolerance."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_job_matches_sql(
    spark: SparkSession, job: Callable[..., DataFrame], sql: str, *data_dirs: str
) -> None:
    """Assert that a job matches the SQL on each data directory. Checks run concurrently, as small jobs mostly wait."""

    def check_data_dir(data_dir: str) -> None:
        try:
            assert_matches_sql(job(spark, data_dir), sql, data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(
        spark, *(partial(check_data_dir, data_dir) for data_dir in data_dirs)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row}\n!=\n{expected_row}"


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return _sorted_rows(df.toArrow())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
