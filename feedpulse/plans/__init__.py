"""Batch jobs. Each takes a SparkSession and the directory of input tables, and returns its result.

Each ``x_sql`` module is the DuckDB SQL reference implementation of module ``x``, used by the tests.
"""
