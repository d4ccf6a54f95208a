"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "row key score kept n_words count size rate ids spans stratum label chunk _salt is_first file a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\tthree",
    "  leading and trailing  ",
    "no break space \x1cand\x85controls \x00 too",
    "Été été İstanbul ΣΟΦΟΣ K \U0001f600\U0001f9ec 龘梦",
    "▁literal ▁▁ marks▁ <s> </s> <unk> <0x41> <|endoftext|>x it's",
    "line\n\nline\n \nline\r\nline",
    "x" * 30_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(generator: random.Random, length: int) -> str:
    """Generate sentences totalling ``length`` synthetic words, about 40% of them stop words."""
    syllables = "ba den ki lor mu nep o ras ti vul we zan".split()

    def generate_word() -> str:
        if generator.random() < 0.4:
            return generator.choice(["the", "of", "and", "to", "a", "in"])
        return "".join(generator.choices(syllables, k=generator.randint(2, 4)))

    separators = generator.choices([" ", ". ", ".\n"], [20, 1.5, 0.5], k=length)
    return "".join(generate_word() + separator for separator in separators).strip()


def junk(generator: random.Random, length: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(generator, length).split()
    return generator.choice(
        [
            " ".join(word + "###" for word in words),
            " | ".join(word for word in words if len(word) > 3),
            " ".join(word.upper() + "!!" for word in words),
            " ".join(word for word in words for _ in range(4)),
        ]
    )


def make_near_duplicate(generator: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with up to ``num_edits`` random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(num_edits):
        position = generator.randrange(len(words))
        words[position : position + generator.randint(0, 1)] = generator.choice(
            [[], ["new"], ["other"]]
        )
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    rows = [
        (doc_id, text, "en", f"source{doc_id % 3}", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def make_labels(spark: SparkSession, labels: list[int | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, label int")


def edge_case_rows() -> list[tuple]:
    """Return rows with edge-case and very long texts, nulls in every column, a duplicate row and a duplicate ID."""
    generator = random.Random(1)
    duplicate_row = (50, prose(generator, 60), "en", "web", 1)
    return [
        *(
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        duplicate_row,
        duplicate_row,
        (50, prose(generator, 60), "de", "", 1),
        (None, prose(generator, 60), "", "web", 1),
        (-7, prose(generator, 50_000), "en", "web", 1),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return the edge-case rows as a DataFrame, with extra columns whose names collide with the operators' own."""
    return spark.createDataFrame(edge_case_rows(), DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )
