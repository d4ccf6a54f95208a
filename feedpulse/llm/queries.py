"""Queries that run each corpus operator on a data directory and return a compact report to audit or compare."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.jaccard import jaccard_join
from feedpulse.llm.mixing import mix_sources
from feedpulse.llm.pieces import PieceTokenizer
from feedpulse.llm.quality_classifier import quality_scores
from feedpulse.llm.quality_rules import quality_verdicts
from feedpulse.llm.search import top_k_search
from feedpulse.llm.secret_scan import BASE_KINDS, find_secrets
from feedpulse.llm.shingles import SimilarityConfig
from feedpulse.llm.tables import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_documents,
    read_embeddings,
    read_labels,
    get_tokenizer_path,
)
from feedpulse.llm.token_files import TextEncoder, read_token_files, write_token_files
from feedpulse.llm.toxicity import toxicity_scores
from feedpulse.scratch import new_scratch_path, materialize_to_parquet

# Decision threshold: classifier scores at or above this value predict label 1.
DECISION_SCORE = 0.7


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics and whether it passes the rules, calibrated per language."""
    verdicts = quality_verdicts(
        read_documents(spark, data_dir), read_labels(spark, data_dir, "quality")
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *stat_cols, "base_failed", "kept", "broken_rules")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_join(
        read_documents(spark, data_dir), SimilarityConfig(width=4, percent=85)
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, including EOS, with digests of the ids and decoded text."""
    tokenizer = PieceTokenizer(spark, get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = read_documents(spark, data_dir).select(
        "doc_id", tokenizer.encode("text", end=True).alias("ids")
    )
    # In a single stage, each task would run two Python workers, and one reused for decoding would lose its word cache.
    return materialize_to_parquet(encoded, "piece-ids").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, with one of four folds ``held_out`` from training."""
    return _classify_documents(
        spark, data_dir, quality_scores, "quality", _in_fold(2, folds=4)
    )


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with one of three folds ``held_out`` from training."""
    return _classify_documents(
        spark, data_dir, toxicity_scores, "toxic", _in_fold(1, folds=3)
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back to report each document's offset, length and checksum."""
    encoder = TextEncoder(
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=1, by_word=True
    )
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), encoder, output_dir)
    tokenized_docs = read_token_files(spark, output_dir, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of the corpus, weighting each source by the square root of its size."""
    return mix_sources(read_documents(spark, data_dir), numbered=True)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten other embeddings with the highest inner product for each id divisible by 100."""
    vectors = read_embeddings(spark, data_dir)
    return top_k_search(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _classify_documents(
    spark: SparkSession,
    data_dir: str,
    score_fn: Callable[[DataFrame, DataFrame], DataFrame],
    label_type: str,
    held_out: Column,
) -> DataFrame:
    scores = score_fn(
        read_documents(spark, data_dir),
        read_labels(spark, data_dir, label_type).filter(~held_out),
    )
    predicted = (F.col("score") >= DECISION_SCORE).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
