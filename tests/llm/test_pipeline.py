"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import pytest
import sentencepiece

import corpus_pipeline
from feedpulse.llm.tables import PIECE_MODEL, read_documents, get_tokenizer_path
from feedpulse.scratch import materialize_to_parquet
from tests.llm.corpora import (
    documents,
    make_near_duplicate,
    junk,
    make_labels,
    edge_case_documents,
    prose,
)

REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    model_file=str(get_tokenizer_path(PIECE_MODEL))
)


def write_data_folder(spark, data_dir, docs, labels):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_labels(spark, labels).toDF("doc_id", "quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def stage_results(spark, data_dir):
    docs = read_documents(spark, data_dir)
    results = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_to_parquet(stage(spark, docs, data_dir), name)
        results.append(docs.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    generator = random.Random(12)
    # The password is a dummy test value.
    good_texts = [
        prose(generator, 200) + " password=opens-nothing" * (i < 30) for i in range(300)
    ]
    texts = [
        *good_texts,
        *(junk(generator, 200) for _ in range(100)),
        *(make_near_duplicate(generator, text, 1) for text in good_texts[:50]),
    ]
    data_dir = write_data_folder(
        spark, tmp_path, documents(spark, texts), [1] * 300 + [0] * 100
    )
    filtered, deduplicated, redacted, mixed, encoded = stage_results(spark, data_dir)

    passed_ids = {row.doc_id for row in filtered}
    assert len(passed_ids) >= 345 and passed_ids.isdisjoint(range(300, 400))
    assert {row.doc_id for row in deduplicated} == {
        doc_id for doc_id in passed_ids if doc_id - 400 not in passed_ids
    }
    expected_texts = {
        row.doc_id: row.text.replace("password=opens-nothing", "[SECRET]")
        for row in deduplicated
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in redacted} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    assert set(mixed) < set(redacted) and len(mixed) == pytest.approx(
        len(redacted), rel=0.2
    )
    expected_tokens = [
        (row.doc_id, REFERENCE_TOKENIZER.encode(row.text, add_eos=True))
        for row in mixed
    ]
    assert sorted((row.doc_id, row.ids) for row in encoded) == sorted(expected_tokens)


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    filtered, deduplicated, *_ = stage_results(
        spark, write_data_folder(spark, tmp_path, edge_case_documents(spark), [0, None])
    )
    assert (len(filtered), len(deduplicated)) == (5, 4)


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, documents(spark, []), [])
        ).collect()
        == []
    )
