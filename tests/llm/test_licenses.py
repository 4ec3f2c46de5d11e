"""Tests for license scanning. Copyright holders and modified license texts are synthetic."""

from __future__ import annotations

import re
import textwrap
from importlib import metadata

import pytest

from tests.comparing import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from windfare.llm import duckdb_sql, queries
from windfare.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    SPDX_TAG,
    load_standard_templates,
)
from windfare.llm.licenses import LicenseScanner, get_license_names, scan_licenses

COPYRIGHT_HOLDER = "Example Works and its successors"
WRAP_OPTIONS = {"break_long_words": False, "break_on_hyphens": False}


def render_template(template: str, in_full: bool = True) -> str:
    """Fill placeholders with the copyright holder, including optional sections only if `in_full` is true."""
    text = re.sub(r"\[\[(.*?)\]\]", r"\1" if in_full else "", template, flags=re.DOTALL)
    return re.sub("<[^<>]*>", COPYRIGHT_HOLDER, text).strip()


TEMPLATES = [
    (name, text)
    for name, texts in load_standard_templates().items()
    for text in texts
    if name != SPDX_TAG
]
RENDERED_LICENSES = {name: render_template(text) for name, text in TEMPLATES}
HEADER = "Copyright (c) 2024 Example Works.\nAll rights reserved.\n\n"


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


@pytest.mark.parametrize(
    ("name", "template"), TEMPLATES, ids=[name for name, _ in TEMPLATES]
)
def test_detects_each_template_regardless_of_context_and_formatting(
    scanner, name, template
):
    for seed in range(20 if len(template) < 2000 else 4):
        plain = render_template(template, in_full=seed % 4 < 2)
        commented = textwrap.fill(
            plain.upper(),
            40,
            initial_indent=" * ",
            subsequent_indent=" * ",
            **WRAP_OPTIONS,
        )
        license_text = commented if seed % 2 else plain
        text = f"{generate_text(seed, seed * 9)}\n{license_text}\n{generate_text(-seed, seed)}"
        (notice,) = scanner.scan(text)
        assert (notice.license, notice.exact, notice.differences) == (name, True, [])
        trim_pattern = rf"(?i)\A\W*(the\W+)?|(\W+{r'\W+'.join(COPYRIGHT_HOLDER.split())}|\W+a)?[^\w+]*\Z"
        assert text[notice.start : notice.end] == re.sub(trim_pattern, "", license_text)


def test_detects_all_adjacent_notices(scanner):
    short_licenses = [
        (name, render_template(text)) for name, text in TEMPLATES if len(text) < 2000
    ] * 2
    notices = scanner.scan(" ".join(text for _, text in short_licenses))
    assert [(notice.license, notice.exact) for notice in notices] == [
        (name, True) for name, _ in short_licenses
    ]


@pytest.mark.parametrize(
    ("package", "name"),
    [
        ("pytest", "MIT"),
        ("xxhash", "BSD-2-Clause"),
        ("zstandard", "BSD-3-Clause"),
        ("hypothesis", "MPL-2.0"),
    ],
)
def test_identifies_licenses_of_installed_packages(scanner, package, name):
    texts = (
        path.read_text()
        for path in metadata.files(package)
        if path.name.startswith("LICENSE")
    )
    assert get_license_names(scanner.scan(next(texts))) == [name]


@pytest.mark.parametrize(
    ("text", "name"),
    [
        (HEADER + RENDERED_LICENSES["BSD-3-Clause"], "BSD-3-Clause"),
        (
            HEADER + re.sub(r"(?m)^\d\.", "*", RENDERED_LICENSES["BSD-2-Clause"]),
            "BSD-2-Clause",
        ),
        (RENDERED_LICENSES["MPL-1.1"], "MPL-1.1"),
        (HEADER, ALL_RIGHTS_RESERVED),
        (
            "This work is licensed under the GNU General Public License, version 2 or later.",
            "GPL-2.0-or-later",
        ),
        (
            "This work is licensed under the GNU General Public License, version 2.",
            "GPL-2.0-only",
        ),
        ("Licensed under the MIT License.", "MIT"),
        (
            "Example is distributed under the terms of the MIT licence; see the file for details.",
            "MIT",
        ),
        ("# It does not build\n# Released under the MIT License\nimport sys", "MIT"),
        ("SPDX-License-Identifier: MIT", "MIT"),
        (
            "/* SPDX-License-Identifier: (Apache-2.0 OR GPL-2.0+) */\nint x;",
            "(Apache-2.0 OR GPL-2.0+)",
        ),
    ],
    ids=lambda text: text[-30:],
)
def test_detects_common_notice_formats(scanner, text, name):
    notices = scanner.scan(text)
    assert get_license_names(notices) == [name] and all(
        notice.exact for notice in notices
    )


@pytest.mark.parametrize(
    ("text", "differences"),
    [
        ("This code is not released under the MIT License.", ["-> this code is not"]),
        ("THIS CODE IS NOT\nRELEASED UNDER THE MIT LICENSE.", ["-> this code is not"]),
        (
            "Released under the MIT License, except for the icons.",
            ["-> except for the icons"],
        ),
        (
            "Released under the MIT License. Have fun. Resale is prohibited.",
            ["-> resale is prohibited"],
        ),
        (
            RENDERED_LICENSES["MIT"]
            + "\n\nThe Software shall not be used for commercial purposes.",
            ["-> software shall not be used for commercial purposes"],
        ),
        (
            RENDERED_LICENSES["MIT"].replace(
                "THE SOFTWARE IS", "It shall be used for good. THE SOFTWARE IS"
            ),
            ["-> it shall be used for good"],
        ),
        (
            HEADER
            + RENDERED_LICENSES["MIT"]
            .replace("free of charge", "for a fee")
            .replace("sublicense, ", ""),
            ["free of charge -> for a fee", "sublicense ->"],
        ),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_modified_text_is_reported_as_inexact_match(scanner, text, differences):
    *_, notice = notices = scanner.scan(text)
    assert (
        notice.license,
        notice.exact,
        notice.differences,
        get_license_names(notices),
    ) == ("MIT", False, differences, [])


def test_modified_clause_does_not_match_shorter_license_variant(scanner):
    (notice,) = scanner.scan(
        RENDERED_LICENSES["BSD-3-Clause"].replace("written", "spoken")
    )
    assert (notice.license, notice.differences) == (
        "BSD-3-Clause",
        ["written -> spoken"],
    )


def test_template_ties_are_broken_by_name():
    scanner = LicenseScanner(
        {
            day: [f"Use this software as you please on {day}."]
            for day in ("weekdays", "holidays")
        }
    )
    assert [
        notice.license
        for notice in scanner.scan("Use this software as you please on Mondays.")
    ] == ["holidays"]


def test_ignores_incidental_mentions_and_rejects_templates_without_cues(scanner):
    assert (
        scanner.scan(
            "My driving license ran out under the bridge, and all my rights with it. Software!"
        )
        == []
    )
    assert scanner.scan("Give each file an SPDX-License-Identifier line.") == []
    with pytest.raises(ValueError, match="cues"):
        LicenseScanner({"Own": ["Do as you please."]})


def test_document_licenses_match_duckdb(spark, large_tables):
    actual_df = queries.document_licenses(spark, large_tables).select(
        "doc_id", "licenses"
    )
    assert_tables_equal(
        actual_df, run_duckdb_query(duckdb_sql.DOCUMENT_LICENSES, large_tables)
    )


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(1, 50_000) + " All rights reserved"] * 2,
        "Not released under the MIT License",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "licenses"
    )
    expected = (
        [([], False)] * len(EDGE_CASE_TEXTS)
        + [([ALL_RIGHTS_RESERVED], False)] * 2
        + [([], True)]
    )
    assert [
        (row.licenses, row.needs_review) for row in scan_licenses(docs_df).collect()
    ] == expected
    assert scan_licenses(docs_df.limit(0)).count() == 0
