"""Tests for licence detection. All copyright holders are fictitious."""

import textwrap

from hazeline.llm.licence_texts import RIGHTS_RESERVED, TEXTS
from hazeline.llm.licences import document_licences, scan_licences
from tests.builders import create_df
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.texts import EDGE_CASE_TEXTS, documents, sha256


def format_as_comment(text: str, width: int) -> str:
    paragraphs = text.replace("\n2.", "\n\n2.").split("\n\n")
    lines = (
        line
        for paragraph in paragraphs
        for line in textwrap.wrap(paragraph, width, break_long_words=False)
    )
    return "\r\n".join(f" * {line}" for line in lines)


def test_detects_licences_regardless_of_formatting(spark):
    rows, expected = [], []
    for licence, text in TEXTS.items():
        respelled = (
            text.upper()
            .replace("LICENSE", "LICENCE")
            .replace(" AND ", " & ")
            .replace("\n1.", "\n(a)")
        )
        with_copyright = f"Copyright (c) 2024 Example Ltd.\nAll rights reserved.\n© Someone Else\n\n{text}"
        for variant in [
            text,
            respelled,
            with_copyright,
            *(format_as_comment(text, width) for width in range(30, 100, 3)),
        ]:
            expected.append((len(rows), licence))
            rows.append(variant)
    result_df = scan_licences(documents(spark, rows))
    assert_same_rows(result_df.select("doc_id", "text_licence"), expected)
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_detects_embedded_notices_but_not_modified_wording(spark):
    licences_by_text = {
        "Intro.\nReleased under the MIT licence!\nAll rights reserved.": [
            RIGHTS_RESERVED,
            "MIT",
        ],
        f"{'filler ' * 100_000}\n{TEXTS['MPL-2.0']}\nOutro.": ["MPL-2.0"],
        "// SPDX-License-Identifier: Apache-2.0\nint x;": ["Apache-2.0"],
        "Not released under the MIT License.": [],
        TEXTS["MIT"].replace("without restriction", "with restriction"): [],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    docs_df = documents(spark, [*licences_by_text, (None, "twice"), (None, "twice")])
    expected = [
        (doc_id, None, licences)
        for doc_id, licences in enumerate(licences_by_text.values())
    ] + [(None, None, [])]
    assert_same_rows(scan_licences(docs_df).drop("canonical_sha256"), expected)


def test_supports_custom_licence_catalogue(spark):
    catalogue_rows = [
        ("B", "Do as you like"),
        ("A", "DO AS YOU LIKE."),
        (None, "other"),
        ("Blank", "..."),
        ("Null", None),
    ]
    catalogue_df = create_df(spark, "licence string, text string", catalogue_rows)
    result_df = scan_licences(
        documents(spark, ["do as\nyou like", "other", None]), catalogue_df
    )
    expected = [
        (0, sha256("doasyoulike"), "A", ["A"]),
        (1, sha256("other"), None, []),
        (2, sha256(""), None, []),
    ]
    assert_same_rows(result_df, expected)
    assert scan_licences(documents(spark, []), catalogue_df).collect() == []


def test_detects_all_notices_in_sample_documents(spark, data_dir, sample):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
        RIGHTS_RESERVED: "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    expected = [
        (
            doc["doc_id"],
            [name for name in notices if notices[name] in doc["text"].split("\n")],
        )
        for doc in sample
    ]
    assert_same_rows(
        document_licences(spark, data_dir).select("doc_id", "licences"), expected
    )
