"""Tests for license detection on small synthetic file trees."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedpulse.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from feedpulse.llm.licenses import scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, edge_case_documents, prose

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def scan(spark, files, **options):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    files_df = spark.createDataFrame(rows, "doc_id bigint, path string, text string")
    return sorted(scan_licenses(files_df, **options).collect())


def format_as_comment(text, prefix):
    return "\n".join(
        f"{prefix} {line}" for line in text.replace(". ", ".\n\n").split("\n")
    )


def test_detects_notices_at_any_position_and_ignores_incidental_mentions(spark):
    body = prose(random.Random(11), 3000)
    bsd_notice = f"Copyright (c) 2020 Nobody. All rights reserved.\n{TEMPLATES['BSD-3-Clause'][-1]}"
    cases = {
        f"{body}\n{MIT}\n{body}": "MIT",
        f"{body}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        f"{body}. This work is licensed under the GNU General Public License, version 3. Enjoy it.": "GPL-3.0",
        "// SPDX-License-Identifier: LGPL-2.1\nint main() {}": "LGPL-2.1",
        f"{format_as_comment(bsd_notice, ' *')}\n\n{body}": "BSD-3-Clause",
        f"{format_as_comment(TEMPLATES['BSD-2-Clause'][-1], '#')}\n\n{body}": "BSD-2-Clause",
        f"{body}\nAll rights reserved.": ALL_RIGHTS_RESERVED,
        "She studied at MIT and then lost her driving license.": None,
        "Renew your license today.\nLicense": None,
        body: None,
    } | {text: license_id for license_id, texts in TEMPLATES.items() for text in texts}
    assert [
        row.license for row in scan(spark, [("notes.txt", text) for text in cases])
    ] == list(cases.values())


@pytest.mark.parametrize("scale", ["spark", "as_if_huge"])
def test_file_inherits_from_nearest_recognised_license_file(spark, request, scale):
    request.getfixturevalue(scale)
    expected_by_file = {
        ("repo/LICENSE", MIT): ("MIT", "own", "repo/LICENSE"),
        ("repo/a/b/c/deep.py", "pass"): ("MIT", "inherited", "repo/LICENSE"),
        ("repo/vendor/COPYING.txt", APACHE): (
            "Apache-2.0",
            "own",
            "repo/vendor/COPYING.txt",
        ),
        ("/repo//vendor/./lib/x.c", None): (
            "Apache-2.0",
            "inherited",
            "repo/vendor/COPYING.txt",
        ),
        ("repo/vendors/x.c", ""): ("MIT", "inherited", "repo/LICENSE"),
        ("repo/a/license.py", APACHE): ("Apache-2.0", "own", "repo/a/license.py"),
        ("repo/a/LICENSE", "To be decided."): ("MIT", "inherited", "repo/LICENSE"),
        ("other/x.py", "pass"): (None, None, None),
        (None, MIT): ("MIT", "own", None),
        (None, "pass"): (None, None, None),
    }
    assert [
        (row.license, row.origin, row.stated_in)
        for row in scan(spark, expected_by_file)
    ] == list(expected_by_file.values())


def test_uses_tf_idf_cosine_similarity_and_breaks_ties_by_name(spark):
    templates = {
        "A": ["license alpha alpha shared"],
        "B": ["license beta beta shared"],
        "C": ["license gamma"],
    }
    files = [("x/y", "license alpha shared shared novel")]
    files += [("LICENSE", templates["A"][0]), ("COPYING", templates["B"][0])]
    rare_idf = math.log(3)
    common_idf = math.log(3 / 2)
    repeated_tf = 1 + math.log(2)
    text_vector = (rare_idf, repeated_tf * common_idf, rare_idf)
    template_vector = (repeated_tf * rare_idf, common_idf, 0)
    rows = scan(spark, [*files, ("", None)], templates=templates, min_similarity=0.5)
    assert rows[0].similarity == pytest.approx(
        math.sumprod(text_vector, template_vector)
        / math.hypot(*text_vector)
        / math.hypot(*template_vector)
    )
    assert [row.license for row in rows] == ["A", "A", "B", "B"]


def test_returns_one_result_per_edge_case_row(spark):
    files_df = edge_case_documents(spark).withColumn(
        "path", F.when(F.col("doc_id") < len(EDGE_CASE_TEXTS), "a/LICENSE")
    )
    actual = Counter(
        (row.doc_id, row.license) for row in scan_licenses(files_df).collect()
    )
    assert actual == Counter((row.doc_id, None) for row in files_df.collect())
    assert scan(spark, []) == []
