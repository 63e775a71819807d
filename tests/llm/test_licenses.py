"""Tests for license detection in headers and license files, and for license inheritance.

The files and copyright holders are fictional.
"""

import textwrap

import pytest

from mentionmesh.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    standard_templates,
)
from mentionmesh.llm.licenses import (
    UNRECOGNIZED_LICENSE,
    match_templates,
    scan_licenses,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, rows

FILES_SCHEMA = "path STRING, text STRING"


def header(spdx, prefix="# "):
    wrapped = textwrap.fill(
        " ".join(LICENSE_TEXTS[spdx].split()),
        72,
        initial_indent=prefix,
        subsequent_indent=prefix,
    )
    return f"{prefix}Copyright (c) 2020 Example Works Ltd. All rights reserved.\n{prefix}\n{wrapped}\n"


def test_detects_license_headers_at_any_position(spark):
    cases = [
        (spdx, header(spdx) + generate_text(spdx, 300)) for spdx in LICENSE_TEXTS
    ] + [
        ("MIT", f"{generate_text(0, 200_000)}\nReleased under the MIT licence."),
        ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0\nint x;"),
        (
            "CC-BY-SA-4.0",
            f"{generate_text(1, 50)}. Text is licensed under CC BY-SA 4.0. {generate_text(2, 50)}",
        ),
        ("Apache-2.0", header("Apache-2.0", " * ").replace("\n", "\r\n")),
        (None, "She lost her driving license and asked for permission to stay."),
        (None, ""),
        (None, None),
    ]
    files_df = make_df(
        spark,
        [(f"{spdx}/{i}.c", text) for i, (spdx, text) in enumerate(cases)],
        FILES_SCHEMA,
    )
    assert_rows(
        scan_licenses(files_df).select("path", "license"),
        [(f"{s}/{i}.c", s) for i, (s, _) in enumerate(cases)],
    )


def test_detects_every_standard_template_in_surrounding_text(spark):
    notices = [
        *standard_templates(),
        ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ]
    notices += [
        (None, "Komm mit."),
        (None, "Divide by 4."),
        (None, "This work is hard."),
    ]
    files = [
        (f"{i}.c", f"{generate_text(i, 40)}\n{text}\n{generate_text(-i, 40)}")
        for i, (_, text) in enumerate(notices)
    ]
    result = scan_licenses(make_df(spark, files, FILES_SCHEMA))
    assert_rows(
        result.select("path", "license"),
        [(f"{i}.c", spdx) for i, (spdx, _) in enumerate(notices)],
    )


def test_custom_templates_match_without_license_keywords(spark):
    templates = [
        ("word", "Beerware"),
        ("terse", "Share it. Name us. Sell none. Keep this."),
        ("long", generate_text(0, 120)),
    ]
    wrapped = [
        (name, textwrap.indent(textwrap.fill(text, 30), "# "))
        for name, text in templates
    ]
    files = [
        (name, f"{generate_text(1, 40)}\n{text}\n{generate_text(2, 40)}")
        for name, text in [*wrapped, (None, "")]
    ]
    result = scan_licenses(make_df(spark, files, FILES_SCHEMA), templates)
    assert_rows(result.select("path", "license"), [(name, name) for name, _ in files])


def test_inherits_from_nearest_license_file(spark):
    title = "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n"
    cases = [
        ("LICENSE", header("MIT", ""), "MIT", False, "LICENSE"),
        ("top.c", None, "MIT", True, "LICENSE"),
        (
            "lib/COPYING.md",
            title + generate_text(0, 3000),
            "GPL-3.0",
            False,
            "lib/COPYING.md",
        ),
        ("lib/a/b/deep.c", "int x;", "GPL-3.0", True, "lib/COPYING.md"),
        ("lib/a/b/deep.c", "int x;", "GPL-3.0", True, "lib/COPYING.md"),
        ("/lib//./odd.c", "", "GPL-3.0", True, "lib/COPYING.md"),
        ("lib/own.c", header("ISC"), "ISC", False, "lib/own.c"),
        ("library/license.py", "x = 1", "MIT", True, "LICENSE"),
        ("vendor/LICENSE.txt", None, UNRECOGNIZED_LICENSE, False, "vendor/LICENSE.txt"),
        ("vendor/blob.c", "int y;", UNRECOGNIZED_LICENSE, True, "vendor/LICENSE.txt"),
        (None, "int z;", None, None, None),
        (None, header("ISC"), "ISC", False, None),
    ]
    result = scan_licenses(
        with_conflicting_columns(
            make_df(spark, [case[:2] for case in cases], FILES_SCHEMA)
        )
    )
    assert_rows(
        result.select("path", "text", "license", "is_inherited", "license_path"), cases
    )
    assert_conflicting_columns_preserved(result)


def test_detects_license_notices_in_sample_documents(spark, medium_dir):
    notices = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU General": "GPL-3.0",
        "MIT Lic": "MIT",
    }
    notices["All rights reserved"] = ALL_RIGHTS_RESERVED
    expected = [
        (
            str(doc_id),
            next((spdx for notice, spdx in notices.items() if notice in text), None),
        )
        for doc_id, text in stored(medium_dir, "documents", "doc_id", "text")
    ]
    files_df = spark.read.parquet(f"{medium_dir}/documents.parquet").selectExpr(
        "string(doc_id) AS path", "text"
    )
    assert_rows(scan_licenses(files_df).select("path", "license"), expected)
    assert scan_licenses(files_df.limit(0)).isEmpty()


def test_similarity_is_tfidf_cosine(spark):
    result = match_templates(
        make_df(spark, [("x y",)], "passage STRING"),
        [("same", "X, y."), ("half", "x"), ("no", "z")],
    )
    # Of the three templates, two contain "x" and one contains "y" and the bigram "x y".
    common_idf, rare_idf = 1.405465108, 2.098612289
    expected = {
        "same": 1,
        "half": common_idf / (common_idf**2 + 2 * rare_idf**2) ** 0.5,
    }
    assert dict(rows(result.drop("passage"))) == pytest.approx(expected)
