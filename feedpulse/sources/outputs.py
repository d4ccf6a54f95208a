"""Write output files for users and downstream tools. Writing to the same path overwrites the previous output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedpulse.sources.tables import repartition_by_date

CSV_FORMAT = {"sep": "|", "header": True}


def write_table(df: DataFrame, folder: str) -> None:
    """Write a DataFrame of any size as Parquet."""
    df.write.parquet(folder, "overwrite")


def write_message(message_df: DataFrame, folder: str) -> None:
    """Write a single-row, single-column DataFrame as a text file."""
    message_df.coalesce(1).write.mode("overwrite").text(folder)


def write_csv(
    df: DataFrame,
    folder: str,
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> None:
    """Write a small report, such as a top-N list, as one pipe-delimited file sorted by ``order_by``."""
    sorted_df = (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .select(*(columns or df.columns))
    )
    sorted_df.write.csv(folder, "overwrite", **CSV_FORMAT)


def write_csv_per_date(
    df: DataFrame, folder: str, order_by: Sequence[str], columns: Sequence[str]
) -> None:
    """Write a small report as one file per ``event_date``, leaving other date partitions unchanged."""
    sorted_df = (
        repartition_by_date(df)
        .sortWithinPartitions("event_date", *order_by)
        .select("event_date", *columns)
    )
    writer = sorted_df.write.partitionBy("event_date").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.csv(folder, "overwrite", **CSV_FORMAT)
