"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import queries
from feedpulse.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.corpora import documents, edge_case_documents


def corpus(spark):
    """Build a corpus of 20,000 ``web``, 2,000 ``books``, 500 null-source and 2 ``rare`` documents."""
    source_expr = "CASE WHEN id < 20000 THEN 'web' WHEN id < 22000 THEN 'books' WHEN id >= 22500 THEN 'rare' END AS source"
    return spark.range(22_502).selectExpr(
        "id AS doc_id", "string(id) AS text", source_expr
    )


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (level, mean)
        for level in (0.0, 1e-9, 0.1, 0.37, 0.5, 0.99, 1 - 1e-9)
        for mean in (1e-6, 0.3, 1.0, 32.0)
    ]
    cases_df = spark.createDataFrame(cases, "level double, mean double")
    for level, mean, actual in cases_df.select(
        "*", poisson_quantile(F.col("level"), F.col("mean"))
    ).collect():
        pmf = (
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            for count in range(200)
        )
        assert actual == next(
            count for count, cdf in enumerate(accumulate(pmf)) if cdf > level
        )


def test_poisson_resampling_matches_source_weights(spark):
    rows = mix_sources(
        corpus(spark),
        {"books": 2, "rare": 1, None: 1, "absent": 9},
        epochs=2,
        numbered=True,
    ).collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"books": 22_502, "rare": 11_251, None: 11_251}, rel=0.04
    )
    copy_counts = list(
        Counter(row.doc_id for row in rows if row.source == "books").values()
    )
    assert np.var(copy_counts) == pytest.approx(np.mean(copy_counts), rel=0.15)
    assert len({(row.doc_id, row.copy_number) for row in rows}) == len(rows)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert Counter(row.source for row in rows[:2000])["books"] == pytest.approx(
        1000, rel=0.1
    )


def test_sampling_rates_use_temperature_and_size_column(spark):
    docs = spark.createDataFrame(
        [("a", 9), ("a", None), ("b", 1), ("c", 0)], "source string, tokens int"
    )
    rates = compute_sampling_rates(docs, size=F.col("tokens")).collect()
    assert {row.source: row.rate for row in rates} == pytest.approx(
        {"a": 0.75 * 10 / 9, "b": 0.25 * 10}
    )


def test_mix_depends_on_seed_but_not_on_partitioning(spark, as_if_huge):
    def collect_mixed_ids(docs, seed):
        return [row.doc_id for row in mix_sources(docs, seed=seed).collect()]

    assert (
        collect_mixed_ids(corpus(spark), 1)
        == collect_mixed_ids(corpus(spark).repartition(5), 1)
        != collect_mixed_ids(corpus(spark), 2)
    )


def test_preserves_columns_of_edge_case_rows(spark):
    docs = edge_case_documents(spark).withColumn("copy_number", F.lit("extra"))
    assert set(mix_sources(docs, epochs=30).collect()) == set(docs.collect())
    numbered_df = mix_sources(docs, numbered=True)
    assert numbered_df.dtypes[-3:] == [
        ("a.b", "string"),
        ("copy_number", "bigint"),
        ("shuffle_key", "bigint"),
    ]
    assert mix_sources(docs, {}).isEmpty()
    assert mix_sources(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        mix_sources(docs, {"web": -1})


def test_query_samples_about_one_epoch_without_python_udfs(spark, sample_dir):
    mixed_df = queries.source_mix(spark, sample_dir)
    assert mixed_df.count() == pytest.approx(1000, rel=0.12)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("epochs", [8, 40])
def test_heavily_duplicated_row_does_not_skew_partitions(spark, configure, epochs):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = spark.range(1200, numPartitions=24).selectExpr(
        "if(id % 4 = 0, id, 1) AS doc_id", "'a' text", "'s' source"
    )
    partition_ids = (
        mix_sources(docs, epochs=epochs)
        .selectExpr("spark_partition_id() AS task")
        .collect()
    )
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 3
