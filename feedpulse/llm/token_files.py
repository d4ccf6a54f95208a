"""Store a corpus as a single sequence of token ids in binary files, with random access by position.

An output folder contains files of :mod:`~feedpulse.llm.direct_codes` segments and a Parquet ``manifest`` with one row
per segment. Each task attempt writes a uniquely named file. The manifest is written last and lists only files from
attempts that Spark accepted, so a lost executor may leave an orphaned file but cannot corrupt the data.
Executors open the files with PyArrow, which supports mounted file systems, HDFS, S3 and GCS.
"""

from __future__ import annotations

import os
import re
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedpulse.llm.arrays import to_list_array, lengths_to_offsets, pack
from feedpulse.llm.direct_codes import Segment, encode_segment
from feedpulse.llm.words import WordEncoder, TokenizedTexts, framed
from feedpulse.llm.workers import SLICE_BYTES, ship_package, slice_bounds, sanitize_text
from feedpulse.operators.joins import join_lookup
from feedpulse.operators.ordering import with_running_total
from feedpulse.scratch import materialize_to_parquet
from feedpulse.sources.files import make_folder, glob_paths, qualify_path

# The tokenizers library holds on the order of 100 bytes per token during a call, so limit the batch size.
_ENCODE_BATCH_CHARS = 2**17

# A plain word contains only ASCII and Latin-1 letters. In text, it often has one trailing punctuation mark.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"[{_LETTERS}]{{1,48}}")

# Uses about 150 MB per worker.
_WORD_CACHE_SIZE = 1_000_000

# Bin size, in tokens, for matching positions to segments with an equi-join.
_RANGE_TOKENS = 2**20

_SEGMENT_SCHEMA = (
    "part bigint, file string, offset bigint, documents bigint, tokens bigint"
)


class TextEncoder:
    """Encode texts using a ``tokenizers`` file, adding no special tokens except a trailing ``end_id``.

    Set ``by_word`` only if the tokenizer discards whitespace and never uses context across it. Each distinct word
    is then encoded once, which produces the same ids several times faster.
    """

    def __init__(
        self,
        tokenizer_path: str | Path,
        end_id: int | None = None,
        *,
        by_word: bool = False,
    ) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._end_id, self._by_word = end_id, by_word

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._by_word and self._spelling:
            words = TokenizedTexts.of(texts)
            ids = words.concatenate(
                self._word_encoder(
                    TokenizedTexts.of(_normalize_words(words.vocabulary))
                )
            )
        elif self._by_word:
            ids = self._word_encoder(TokenizedTexts.of(texts))
        else:
            ids = pa.array(
                [np.array(ids, np.int32) for ids in self._encode(texts.to_pylist())],
                pa.list_(pa.int32()),
            )
        return framed(ids, None, self._end_id)

    def _encode(self, texts: list[str]) -> Iterator[list[int]]:
        for start, stop in slice_bounds(
            np.fromiter(map(len, texts), np.int64, len(texts)), _ENCODE_BATCH_CHARS
        ):
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start:stop], add_special_tokens=False
            ):
                yield encoding.ids

    @cached_property
    def _word_encoder(self) -> WordEncoder:
        return WordEncoder(
            self._encode_words if self._spelling else self._encode, _WORD_CACHE_SIZE
        )

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Encode words, passing plain words directly to the model, which is 4x faster than the full pipeline."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        plain_mask = list(map(bool, map(_PLAIN_WORD.fullmatch, words)))
        fallback_ids = self._encode(
            [word for word, is_plain in zip(words, plain_mask) if not is_plain]
        )
        for word, is_plain in zip(words, plain_mask):
            yield (
                [token.id for token in tokenize(word.translate(translation_table))]
                if is_plain
                else next(fallback_ids)
            )

    @cached_property
    def _spelling(self) -> dict[int, str] | None:
        """Translation table that reproduces normalization and pre-tokenization for plain words.

        None unless those steps leave plain words unsplit, are case-insensitive and split off trailing punctuation.
        """
        tokenizer = self._tokenizer

        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if not tokenizer.pre_tokenizer or any(
            set(token.content) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens
        ):
            return None
        translation_table = {
            ord(letter): "".join(pre_tokenize(letter.lower())) for letter in _LETTERS
        }
        expected = _LETTERS.translate(translation_table)
        return (
            translation_table
            if all(
                pre_tokenize(_LETTERS + suffix) == [expected, *pre_tokenize(suffix)]
                for suffix in ["", *_PUNCTUATION]
            )
            else None
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def write_token_files(
    docs: DataFrame, encoder: TextEncoder, folder: str, segment_bytes: int = SLICE_BYTES
) -> None:
    """Encode each text without truncation and write the token ids to a new ``folder``, in ascending ``doc_id`` order.

    Each segment holds whole documents totalling about ``segment_bytes`` of text. Null text is treated as empty.
    Null ids sort first, ties are broken by text hash, and duplicate rows are preserved. Other columns are ignored,
    and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if glob_paths(spark, folder, "manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    make_folder(spark, folder)
    ship_package(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_file(
            folder, _encode_segments(batches, broadcast_encoder.value, segment_bytes)
        )

    # Texts are smaller than their token ids, so sort first and encode in the write tasks to shuffle less data.
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text"), sanitize_text("text")
    )
    sorted_texts = texts.toDF("doc_id", "tie", "text").orderBy("doc_id", "tie")
    segments = materialize_to_parquet(
        sorted_texts.mapInArrow(write_partition, _SEGMENT_SCHEMA), "token-segments"
    ).withColumn("all", F.lit(0))
    manifest = with_running_total(
        segments, ["all"], ["part", "offset"], F.col("tokens")
    )
    manifest.selectExpr(
        "file", "offset", "documents", "tokens", "preceding AS start"
    ).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    folder = qualify_path(spark, folder)
    ship_package(spark)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _iter_rows(batches):
            with _open_segment(folder, entry["file"], entry["offset"]) as segment:
                doc_ids, starts, ids = (
                    segment.doc_ids(),
                    segment.starts(),
                    segment.ids(0, segment.tokens),
                )
            ids_by_doc = (
                pack(ids, starts)
                if packed
                else to_list_array(ids.astype(np.int32), starts)
            )
            global_starts = entry["start"] + starts[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": global_starts,
                    "n_tokens": np.diff(starts),
                    "ids": ids_by_doc,
                }
            )

    # Each small manifest row expands to megabytes, so set the partition count explicitly rather than by input size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return (
        spark.read.parquet(f"{folder}/manifest")
        .repartition(num_partitions, "file", "offset")
        .mapInArrow(read_segments, schema)
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each distinct ``position``, reading a few bytes each. Drop out-of-range positions."""
    spark = positions.sparkSession
    folder = qualify_path(spark, folder)
    ship_package(spark)

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = []
            for location, requests in groupby(
                batch.to_pylist(), lambda row: (row["file"], row["offset"])
            ):
                with _open_segment(folder, *location) as segment:
                    ids += [
                        int(segment.ids(row["place"], row["place"] + 1)[0])
                        for row in requests
                    ]
            yield pa.record_batch(
                {"position": batch["position"], "token_id": pa.array(ids, pa.int32())}
            )

    range_expr = f"explode(sequence(start div {_RANGE_TOKENS}, (start + tokens) div {_RANGE_TOKENS})) AS range"
    segments = spark.read.parquet(f"{folder}/manifest").selectExpr("*", range_expr)
    binned_positions = positions.selectExpr(
        "bigint(position) AS position", f"position div {_RANGE_TOKENS} AS range"
    ).distinct()
    return (
        join_lookup(binned_positions, segments, ["range"])
        .filter("position >= start AND position < start + tokens")
        .selectExpr("position", "file", "offset", "position - start AS place")
        .repartition(F.expr(f"position div {_RANGE_TOKENS}"))
        .sortWithinPartitions("position")
        .mapInArrow(fetch_tokens, "position bigint, token_id int")
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize plain words, e.g. ``Word,`` to ``word ,``, so that variants share one cached encoding."""
    stripped = pc.ascii_rtrim(words, _PUNCTUATION)
    punctuation = pc.if_else(
        pc.equal(stripped, words), "", pc.utf8_slice_codeunits(words, -1)
    )
    is_plain = pc.match_substring_regex(
        words, f"^{_PLAIN_WORD.pattern}[{_PUNCTUATION}]?$"
    )
    return pc.if_else(
        is_plain,
        pc.binary_join_element_wise(pc.ascii_lower(stripped), punctuation, " "),
        words,
    )


def _encode_segments(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, segment_bytes: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the encoded bytes, document count and token count of each segment."""
    for batch in batches:
        texts = batch["text"].cast(pa.string())
        for start, stop in slice_bounds(
            pc.binary_length(texts).to_numpy(), segment_bytes
        ):
            ids = encoder(texts[start:stop])
            starts = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
            content = encode_segment(
                batch["doc_id"][start:stop], starts, ids.flatten().to_numpy()
            )
            yield content, stop - start, int(starts[-1])


def _write_file(
    folder: str, segments: Iterator[tuple[bytes, int, int]]
) -> Iterator[pa.RecordBatch]:
    """Write a task's segments, if any, and yield their manifest entries after closing the file."""
    if (first_segment := next(segments, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.dac"
    entries = []
    offset = 0
    fs, path = _resolve_file_system(folder)
    with fs.open_output_stream(f"{path}/{name}") as file:
        for content, num_documents, num_tokens in chain([first_segment], segments):
            file.write(content)
            entries.append(
                {
                    "part": partition_id,
                    "file": name,
                    "offset": offset,
                    "documents": num_documents,
                    "tokens": num_tokens,
                }
            )
            offset += len(content)
    yield pa.RecordBatch.from_pylist(entries)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


@contextmanager
def _open_segment(folder: str, name: str, offset: int) -> Iterator[Segment]:
    fs, path = _resolve_file_system(folder)
    with fs.open_input_file(f"{path}/{name}") as file:
        yield Segment(file, offset)


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    scheme, _, rest = folder.partition(":")
    if scheme == "file":
        return LocalFileSystem(), rest
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else folder)
