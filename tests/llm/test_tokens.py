"""Test SentencePiece encoding against the sentencepiece library, and token files against the tokenizers library."""

import gc
import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from feedpulse.llm import queries
from feedpulse.llm.backtracking import Segmenter
from feedpulse.llm.direct_codes import Segment, encode_segment
from feedpulse.llm.piece_model import PieceModel
from feedpulse.llm.pieces import PieceDecoder, PieceEncoder, PieceTokenizer
from feedpulse.llm.tables import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_documents,
    get_tokenizer_path,
)
from feedpulse.llm.token_files import (
    TextEncoder,
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from feedpulse.llm.words import WordEncoder, TokenizedTexts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    edge_case_rows,
)

REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    model_file=str(get_tokenizer_path(PIECE_MODEL))
)
MODEL = PieceModel.load(get_tokenizer_path(PIECE_MODEL))
ENCODER = PieceEncoder(MODEL)
DECODER = PieceDecoder(MODEL)
REFERENCE_WORD_TOKENIZER = Tokenizer.from_file(str(get_tokenizer_path(WORD_TOKENIZER)))
WORD_ENCODER = TextEncoder(get_tokenizer_path(WORD_TOKENIZER), end_id=1, by_word=True)

FRAGMENTS = [
    " ",
    "   ",
    " " * 17,
    "▁",
    "\n",
    "\r\n",
    "\t",
    "the",
    "ing",
    "====",
    "́",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join), min_size=1
)


def word_ids(text):
    return [
        *REFERENCE_WORD_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
        1,
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_encoding_matches_sentencepiece(texts):
    assert ENCODER(pa.array(texts)).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text) for text in texts
    ]


def test_repeated_spaces_and_concatenated_pieces_match_sentencepiece():
    rng = random.Random(6)
    texts = [f"a{' ' * length}b{' ' * length}" for length in range(70)]
    texts += [
        "".join(piece.text for piece in rng.choices(MODEL.pieces, k=4))
        for _ in range(5000)
    ]
    assert ENCODER(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 300)
            | st.sampled_from([0, 1, 2, 198, 172, 229, 153, 132, 28705])
        ),
        min_size=1,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(sequences):
    assert DECODER(pa.array(sequences, pa.list_(pa.int32()))).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) for ids in sequences
    ]


def test_segmenter_backtracks_when_longest_match_violates_merge_order():
    # "cd" has the highest merge priority, so the initial longest match "abc" must be discarded.
    assert Segmenter({"cd": -1, "ab": -2, "abc": -3})("abcdabc?") == [
        "ab",
        "cd",
        "abc",
        "?",
    ]


def test_rejects_unsupported_model_type(tmp_path):
    # Append a synthetic trainer spec that overrides the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(
        get_tokenizer_path(PIECE_MODEL).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="not of the merge type"):
        PieceModel.load(tmp_path / "unigram.model")


def test_word_cache_eviction_does_not_change_results():
    encoder = WordEncoder(
        lambda words: [list(word.encode()) for word in words], capacity=2
    )
    for text in ["a b c d", "d e a", "", "f a b"]:
        assert encoder(TokenizedTexts.of(pa.array([text]))).to_pylist() == [
            list(text.replace(" ", "").encode())
        ]


def test_round_trip_query_matches_sentencepiece(spark, sample_dir):
    expected = []
    for doc_id, text in (
        read_documents(spark, sample_dir).select("doc_id", "text").collect()
    ):
        ids = REFERENCE_TOKENIZER.encode(text or "", add_eos=True)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(REFERENCE_TOKENIZER.decode(ids)),
            )
        )
    assert sorted(
        map(tuple, queries.piece_round_trip(spark, sample_dir).collect())
    ) == sorted(expected)


def test_round_trip_uses_one_python_worker_per_task(spark, tmp_path, capsys):
    edge_case_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    queries.piece_round_trip(spark, str(tmp_path)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_unreferenced_encoder_is_freed_without_cyclic_gc():
    def count_live_instances():
        return sum(
            type(obj) in (PieceEncoder, WordEncoder, Segmenter)
            for obj in gc.get_objects()
        )

    gc.disable()
    try:
        before = count_live_instances()
        PieceEncoder(MODEL)(pa.array(["some words to remember"]))
        assert count_live_instances() == before
    finally:
        gc.enable()


def test_piece_tokenizer_handles_edge_case_rows(spark):
    tokenizer = PieceTokenizer(spark, get_tokenizer_path(PIECE_MODEL))
    encoded_df = edge_case_documents(spark).withColumn(
        "ids", tokenizer.encode("text", begin=True, end=True)
    )
    rows = encoded_df.select("text", "ids", tokenizer.decode("ids")).collect()
    assert len(rows) == len(edge_case_rows())
    for text, ids, decoded in rows:
        assert ids == REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)
        assert decoded == REFERENCE_TOKENIZER.decode(ids)

    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, 272, 99_999],)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()] == [
        "",
        "",
        REFERENCE_TOKENIZER.decode([272, 0]),
    ]
    invalid_utf8_df = spark.sql("SELECT string(X'61FF') AS text")
    assert (
        invalid_utf8_df.select(tokenizer.decode(tokenizer.encode("text"))).first()[0]
        == "a�"
    )
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert WORD_ENCODER(pa.array(texts)).to_pylist() == list(map(word_ids, texts))


def test_per_word_encoding_handles_case_accents_and_punctuation():
    stems = [
        f"{prefix}{chr(code_point)}"
        for code_point in range(0x21, 0x180)
        for prefix in ("", "a", "Zu")
    ]
    stems += ["J\u030c", "<|ENDOFTEXT|>", "<|endoftext|>", "It's", "A" * 48, "A" * 49]
    texts = [
        " ".join(stem + suffix for suffix in ("", ".", ",", "?!", ".a", "'s"))
        for stem in stems
    ]
    assert WORD_ENCODER(pa.array(texts)).to_pylist() == list(map(word_ids, texts))


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: tokenizer.add_tokens(["etc."]),
    ],
    ids=["keeps capitals", "keeps marks attached", "has a word as an added token"],
)
def test_per_word_encoding_supports_tokenizers_that_distinguish_word_variants(
    tmp_path, change
):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(WORD_TOKENIZER)))
    change(tokenizer)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    text = "Café, café, CAFÉ etc. Done!"
    ids = TextEncoder(tmp_path / "tokenizer.json", by_word=True)(pa.array([text]))
    assert ids.to_pylist() == [tokenizer.encode(text, add_special_tokens=False).ids]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = get_tokenizer_path("byte_bpe_50k.json")
    expected = Tokenizer.from_file(str(path)).encode_batch(
        EDGE_CASE_TEXTS[1:], add_special_tokens=False
    )
    assert TextEncoder(path)(pa.array(EDGE_CASE_TEXTS[1:])).to_pylist() == [
        encoding.ids for encoding in expected
    ]


class CountingFile:
    def __init__(self, content):
        self.content, self.bytes_read = content, 0

    def read_at(self, length, offset):
        self.bytes_read += length
        return self.content[offset : offset + length]


@pytest.mark.parametrize(
    "count, vocabulary",
    [(0, 1), (1, 1), (512, 200), (1024, 5000), (1025, 5000), (200_000, 10**6)],
)
def test_segment_random_access_reads_few_bytes(count, vocabulary):
    rng = np.random.default_rng(count)
    ids = rng.integers(vocabulary, size=count)
    file = CountingFile(
        b"skipped"
        + encode_segment(pa.array([None, 7]), np.array([0, count // 2, count]), ids)
    )
    segment = Segment(file, len(b"skipped"))
    assert (segment.doc_ids().to_pylist(), segment.starts().tolist()) == (
        [None, 7],
        [0, count // 2, count],
    )
    assert segment.ids(0, count).tolist() == ids.tolist()
    assert (
        segment.ids(count // 3, count // 2).tolist()
        == ids[count // 3 : count // 2].tolist()
    )
    for position in [*range(min(count, 1100)), *range(0, count, 997)]:
        file.bytes_read = 0
        assert segment.ids(position, position + 1).tolist() == [ids[position]]
        assert file.bytes_read <= 150
    with pytest.raises(IndexError):
        segment.ids(count, count + 1)


def test_token_files_query_matches_reference_tokenizer(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_documents(spark, sample_dir).select("doc_id", "text").collect()
    ):
        ids = word_ids(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_files(spark, sample_dir).collect())) == expected
    )


def test_edge_case_rows_round_trip_across_files_and_segments(
    spark, as_if_huge, tmp_path
):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        edge_case_documents(spark), WORD_ENCODER, output_dir, segment_bytes=100
    )
    (tmp_path / "token files" / "tokens-000000-lost.dac").write_bytes(
        b"left by a lost attempt"
    )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    tokens = [token for row in rows for token in row.ids]
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(row[0] for row in edge_case_rows() if row[0] is not None),
    ]
    stored = Counter(
        (row.doc_id, *tokens[row.start : row.start + row.n_tokens]) for row in rows
    )
    assert stored == Counter((row[0], *word_ids(row[1])) for row in edge_case_rows())

    valid_positions = [*range(0, len(tokens), 501), len(tokens) - 1]
    positions_df = spark.createDataFrame(
        [(pos,) for pos in [*valid_positions, 0, -1, None, len(tokens)]],
        "position bigint",
    )
    assert sorted(map(tuple, lookup_tokens(positions_df, output_dir).collect())) == [
        (pos, tokens[pos]) for pos in valid_positions
    ]
    with pytest.raises(FileExistsError):
        write_token_files(edge_case_documents(spark), WORD_ENCODER, output_dir)


def test_empty_input_produces_empty_token_files(spark, tmp_path):
    write_token_files(documents(spark, []), WORD_ENCODER, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
