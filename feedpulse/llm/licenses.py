"""Licence detection for each file in a directory tree, using only DataFrame operations.

Licence files, and headers and notices anywhere in other files, are matched against templates by cosine similarity
of sparse TF-IDF vectors. A file with no direct match inherits from the nearest ancestor directory that contains a
recognised licence file.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.license_templates import TEMPLATES
from feedpulse.operators.joins import join_lookup
from feedpulse.scratch import materialize_to_parquet

# Matches names like LICENSE, COPYING.txt and LICENCE-MIT.md, but not source files such as license.py.
_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_][^/.]+(\.\d+)?)?(\.(txt|md|rst|lesser))?$"

# A sentence or paragraph is a candidate notice if it contains one of these keywords.
_LICENSE_KEYWORDS = r"(?i)licen[cs]|copyright|rights reserved|redistribut|public domain|creative commons|cc[ -]by|cc0"

# Paragraphs end at a line with only whitespace or comment markers. Sentences also end at line breaks.
_PARAGRAPH_BREAK = r"\n[ \t\r#*/;%-]*+\n"
_SENTENCE_BREAK = r"\n|[.!?][ \t]++(?=\p{Lu})"

# A word, or a version number such as 2.0.
_TERM = r"[\p{L}\p{N}]++(?:\.\p{N}++)?"

# Maximum number of paragraphs in a header. BSD headers, for example, span several with their numbered conditions.
_HEADER_PARAGRAPHS = 5


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return the id, path, ``license`` and its provenance for each row of ``files`` (``doc_id``, ``path``, ``text``).

    ``origin`` is ``own`` or ``inherited``, ``stated_in`` is the path of the matched file, and ``similarity`` is the
    match's cosine similarity. All are null if no licence applies. When a file or directory has several matches, the
    highest evidence score is selected, with ties going to the licence name that sorts last. A file with null or empty
    text can only inherit, and one with a null path neither inherits nor propagates a licence. Rows with the same id
    and path share one result, and other columns are ignored.
    """
    path_segments = F.filter(
        F.split("path", "/"), lambda segment: ~segment.isin("", ".")
    )
    files = files.select(
        "doc_id",
        "path",
        "text",
        F.to_json(F.struct("doc_id", "path")).alias("file"),
        F.slice(
            path_segments, 1, F.greatest(F.array_size(path_segments) - 1, F.lit(0))
        ).alias("steps"),
    ).withColumn("directory", F.array_join("steps", "/"))
    matches = materialize_to_parquet(
        _find_best_matches(files, templates, min_similarity), "license-matches"
    )
    own_licenses = matches.select("file", _license_struct("own").alias("own"))
    resolved = join_lookup(
        files.drop("text", "steps"),
        _resolve_inherited_licenses(files, matches),
        ["directory"],
        "left",
    )
    inherited_license = F.when(
        F.col("license").isNotNull(), _license_struct("inherited")
    )
    effective_license = F.coalesce("own", inherited_license).alias("answer")
    return (
        resolved.join(own_licenses, "file", "left")
        .select("doc_id", "path", effective_license)
        .select("doc_id", "path", "answer.*")
    )


def _license_struct(origin: str) -> Column:
    return F.struct("license", F.lit(origin).alias("origin"), "stated_in", "similarity")


def _find_best_matches(
    files: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Match each passage to its most similar template, then keep the match with the highest ``evidence`` per file."""
    template_weights = _template_weights(files.sparkSession, templates)
    keys = ["file", "path", "directory", "passage"]
    # Shuffle once, before tokenizing. Every aggregation below groups by file and reuses this partitioning.
    passages = _extract_passages(files).repartition("file")
    vectors = join_lookup(
        _term_frequencies(passages, keys),
        template_weights.select("term", "idf").distinct(),
        ["term"],
        "left",
    )
    # Out-of-vocabulary terms get the maximum IDF.
    tf_idf = F.col("tf") * F.coalesce("idf", F.lit(math.log(len(templates))))
    vectors = vectors.select(*keys, "term", tf_idf.alias("weight")).withColumn(
        "norm", _l2_norm("weight", keys)
    )
    matches = (
        join_lookup(
            vectors,
            template_weights.filter("unit > 0").select(
                "term", "license", "template", "unit"
            ),
            ["term"],
        )
        .groupBy(*keys, "license", "template")
        .agg(
            F.round(F.sum(F.expr("weight * unit / norm")), 9).alias("similarity"),
            F.round(F.sum(F.expr("weight * unit")), 9).alias("evidence"),
        )
        .filter(F.col("similarity") >= min_similarity)
    )
    best_per_passage = _select_max_per_key(
        matches, keys, "similarity", "license", "evidence"
    )
    return _select_max_per_key(
        best_per_passage, keys[:-1], "evidence", "license", "similarity"
    ).withColumnRenamed("path", "stated_in")


def _extract_passages(files: DataFrame) -> DataFrame:
    """Extract the full text of licence files, plus sentences and paragraph spans with a keyword from all files."""
    sentences = F.filter(
        F.split("text", _SENTENCE_BREAK),
        lambda sentence: sentence.rlike(_LICENSE_KEYWORDS),
    )

    def build_header_candidates(paragraph: Column, index: Column) -> Column:
        lengths = F.sequence(
            F.lit(1), F.least(F.lit(_HEADER_PARAGRAPHS), F.size("paragraphs") - index)
        )
        spans = F.transform(
            lengths,
            lambda length: F.array_join(F.slice("paragraphs", index + 1, length), " "),
        )
        return F.when(paragraph.rlike(_LICENSE_KEYWORDS), spans)

    headers = F.flatten(
        F.array_compact(F.transform("paragraphs", build_header_candidates))
    )
    is_license_file = F.col("path").rlike(_LICENSE_FILE)
    full_text = F.array(F.when(is_license_file, F.col("text")))
    passages = F.array_distinct(
        F.array_compact(F.concat(sentences, headers, full_text))
    )
    return (
        files.filter(is_license_file | F.col("text").rlike(_LICENSE_KEYWORDS))
        .withColumn("paragraphs", F.split("text", _PARAGRAPH_BREAK))
        .select(
            "file", "path", "directory", F.posexplode(passages).alias("passage", "text")
        )
    )


def _template_weights(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each template's terms with their ``idf`` across licences and L2-normalised TF-IDF weight (``unit``)."""
    rows = [
        (license_id, text) for license_id, texts in templates.items() for text in texts
    ]
    if len(templates) < 2 or not rows:
        raise ValueError(
            "templates of at least two licences are needed to tell which words set them apart"
        )
    licenses, texts = (F.lit(list(column)) for column in zip(*rows))
    templates_df = spark.range(1, numPartitions=1).select(
        F.posexplode(texts).alias("template", "text")
    )
    frequencies = _term_frequencies(
        templates_df.withColumn("license", licenses[F.col("template")]),
        ["license", "template"],
    )
    doc_frequency = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    return (
        frequencies.withColumn("idf", F.log(len(templates) / doc_frequency))
        .withColumn("weight", F.col("tf") * F.col("idf"))
        .withColumn("unit", F.try_divide("weight", _l2_norm("weight", ["template"])))
    )


def _term_frequencies(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    terms = texts.select(
        *keys,
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), 0)).alias("term"),
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _l2_norm(weight_col: str, keys: Sequence[str]) -> Column:
    return F.sqrt(
        F.sum(F.col(weight_col) * F.col(weight_col)).over(Window.partitionBy(*keys))
    )


def _select_max_per_key(
    df: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_cols)).alias("best"))
        .select(*keys, "best.*")
    )


def _resolve_inherited_licenses(files: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the match from the nearest licence file in each directory or its ancestors. The root is the empty path."""
    license_files = matches.filter(
        F.col("stated_in").rlike(_LICENSE_FILE)
    ).withColumnRenamed("directory", "ancestor")
    directory_licenses = _select_max_per_key(
        license_files, ["ancestor"], "evidence", "license", "stated_in", "similarity"
    )
    ancestors = (
        files.select("directory", "steps")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.array_size("steps"))))
        .select(
            "directory",
            "depth",
            F.array_join(F.slice("steps", 1, F.col("depth")), "/").alias("ancestor"),
        )
    )
    ancestor_licenses = join_lookup(ancestors, directory_licenses, ["ancestor"])
    return _select_max_per_key(
        ancestor_licenses, ["directory"], "depth", "license", "stated_in", "similarity"
    ).drop("depth")
