"""Read corpus tables from a data directory and locate tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.sources.files import is_file

# Tokenizer files used by the queries and the pipeline.
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    path = f"{data_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    # A single-file corpus often has only one row group, so repartition it to avoid running in a single task.
    return (
        docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
        if is_file(spark, path)
        else docs
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read the ``quality`` or ``toxic`` annotations as ``doc_id`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col(label_col).alias("label")
    )


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, other values and ids with conflicting labels."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    return mean_labels.filter(F.col("label").isin(0, 1)).withColumn(
        "label", F.col("label").cast("int")
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename
