"""Tests for detecting licence texts and notices using the Dice coefficient over word bigrams."""

import textwrap
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose, read_parquet_rows, table
from tillwatch.llm import queries
from tillwatch.llm.licences.matching import TemplateIndex
from tillwatch.llm.licences.scan import scan_licences
from tillwatch.llm.licences.templates import (
    ALL_RIGHTS_RESERVED,
    LicenceTemplate,
    get_builtin_templates,
)
from tillwatch.llm.licences.wording import normalise_words

TEMPLATES = get_builtin_templates()
INDEX = TemplateIndex(TEMPLATES, 80)
FULL_TEXTS = dict(reversed(TEMPLATES))
TEXT_FRAGMENTS = ["b c d e", "e f g", "g h i j k", "b c d e f g h", "x", "y z"]


def find_licences(text, index=INDEX):
    return [
        (match.licence, match.dice)
        for match in index.matches(normalise_words(text.lower().encode()))
    ]


def test_each_template_in_embedded_comment_matches_only_its_own_licence():
    for licence, text in TEMPLATES:
        comment = textwrap.indent(
            textwrap.fill(text.upper(), 40, break_long_words=False), " * "
        )
        assert find_licences(f"{prose(1)}\n/*\n{comment}\n */ {prose(2)}") == [
            (licence, 1.0)
        ], text


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Released under the terms of the “MIT” licence.", ["MIT"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        ("Distributed under the GNU GPL v2", ["GPL-2.0"]),
        (
            "Licensed under the GNU General Public License.",
            ["LicenseRef-GPL-Unversioned"],
        ),
        (
            "Text available under CC BY‑SA 4.0; code licensed under the ISC license",
            ["CC-BY-SA-4.0", "ISC"],
        ),
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1"]),
        ("# SPDX-License-Identifier: LGPL-2.0-only", ["LGPL-2.0"]),
        ("SPDX-License-Identifier: LicenseRef-House", []),
        ("Name: parser\nLicense: Apache-2.0", ["Apache-2.0"]),
        (
            "See https://creativecommons.org/licenses/by-nc-sa/2.5/ for more.",
            ["CC-BY-NC-SA-2.5"],
        ),
        ("https://creativecommons.org/publicdomain/zero/1.0/", ["CC0-1.0"]),
        (
            "Text is available under the GNU Free Documentation License, version 1.3.",
            ["GFDL-1.3"],
        ),
        ("Driving licence: category B", []),
        ("The pub is licensed under the Licensing Act.", []),
        ("She got a driving license at MIT, with all rights and duties.", []),
    ],
)
def test_detects_notice_variants(text, expected):
    assert [licence for licence, _ in find_licences(text)] == expected


def test_edited_licence_has_expected_dice_score_and_truncated_licence_does_not_match():
    edited = (
        FULL_TEXTS["MIT"]
        .replace("THE AUTHORS OR\nCOPYRIGHT HOLDERS", "EXAMPLE LTD")
        .replace("merge, ", "")
    )
    template_bigrams, edited_bigrams = (
        set(pairwise(normalise_words(text.lower().encode())))
        for text in (FULL_TEXTS["MIT"], edited)
    )
    assert find_licences(edited) == [
        (
            "MIT",
            2
            * len(template_bigrams & edited_bigrams)
            / (len(template_bigrams) + len(edited_bigrams)),
        )
    ]
    assert find_licences(edited[: len(edited) // 2]) == []


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6, unique=True))
def test_size_bounds_do_not_prune_matches_with_distinct_bigrams(fragments):
    template = set(pairwise("bcdefghijk"))
    bigrams = list(pairwise(" ".join(fragments).split()))
    spans = [
        bigrams[start:end] for end in range(len(bigrams) + 1) for start in range(end)
    ]
    duplicate_free_spans = [set(span) for span in spans if len(set(span)) == len(span)]
    max_dice = max(
        (
            2 * len(span & template) / (len(span) + len(template))
            for span in duplicate_free_spans
        ),
        default=0,
    )
    matches = find_licences(
        " ".join(fragments),
        TemplateIndex([LicenceTemplate("T", "b c d e f g h i j k")], 80),
    )
    assert max_dice < 0.8 or matches[0][1] >= max_dice


def test_scan_handles_edge_case_rows_and_selects_primary_licence(spark):
    texts = [
        None,
        "",
        "All rights reserved.",
        "All rights reserved. Licensed under CC0.",
        prose(1, 100_000) + FULL_TEXTS["BSD-2-Clause"] * 300,
    ]
    docs = table(
        spark, [(text, "old") for text in texts], "text string, licence string"
    )
    actual = scan_licences(docs).collect()
    assert [(row.licence, row.dice, len(row.licences)) for row in actual] == [
        *[(None, None, 0)] * 2,
        (ALL_RIGHTS_RESERVED, 1.0, 1),
        ("CC0-1.0", 1.0, 2),
        ("BSD-2-Clause", 1.0, 1),
    ]
    assert scan_licences(docs.limit(0)).collect() == []


def test_custom_templates_replace_builtin_templates(spark):
    docs = table(
        spark,
        [("For use in this house only. All rights reserved.",)] * 2,
        "text string",
    )
    actual = scan_licences(
        docs,
        [
            LicenceTemplate("House", "for use in this house only"),
            LicenceTemplate("Blank", ""),
        ],
    ).collect()
    assert [row.licences for row in actual] == [[("House", 1.0)]] * 2


def test_scan_query_detects_sample_notices_without_false_positives(spark, sample_book):
    markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License",
        ALL_RIGHTS_RESERVED: "All rights reserved",
        "MIT": "MIT License",
    }
    expected = {
        row["doc_id"]: " AND ".join(
            licence for licence, marker in markers.items() if marker in row["text"]
        )
        or None
        for row in read_parquet_rows(sample_book, "documents")
    }
    assert {
        row.doc_id: row.all_licences
        for row in queries.licence_scan(spark, sample_book).collect()
    } == expected
