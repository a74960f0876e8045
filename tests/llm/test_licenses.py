"""Test license detection across equivalent formatting and spelling variants. All copyright holders are fictional."""

import hashlib
import textwrap
from pathlib import Path

import pytest

from tallywave.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    BSD_3_CLAUSE,
    MIT,
    built_in_catalog,
    read_catalog,
)
from tallywave.llm.licenses import scan_licenses
from tallywave.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, collect_row_counts, documents

INSTALLED_LICENSES = Path("/usr/share/common-licenses")


def test_equivalent_texts_match_and_altered_ones_do_not(spark):
    uppercase_mit = MIT.upper().replace("SUBLICENSE", "SUB-LICENCE")
    commented_mit = "\r\n".join(
        f" * {line}" for line in textwrap.wrap(uppercase_mit, 30)
    )
    bulleted_bsd = (
        BSD_3_CLAUSE.replace("1.", "*")
        .replace("2.", "(b)")
        .replace("HOLDER", "OWNER")
        .replace(" and ", " & ")
    )
    expected = {
        f"MIT License\n\nCopyright (c) 2021 Ann Other\n\n{MIT}\n": (
            ["MIT"],
            "MIT",
            "document",
        ),
        f"/* © 1999 Foo\n{commented_mit}\n */": (["MIT"], "MIT", "document"),
        f"Copyright 2001 Foo\nAll rights reserved.\n\n{bulleted_bsd}": (
            ["BSD-3-Clause"],
            "BSD-3-Clause",
            "document",
        ),
        f"import os\n\n{commented_mit}\n\nProse.\nLicensed under CC BY 4.0": (
            ["CC-BY-4.0", "MIT"],
            "MIT",
            "paragraph",
        ),
        "Prose.\nReleased under the MIT licence!\n# SPDX-License-Identifier: ISC": (
            ["ISC", "MIT"],
            "ISC",
            "line",
        ),
        "Prose.\nLicensed under the GNU General Public License, version 3.": (
            ["GPL-3.0"],
            "GPL-3.0",
            "line",
        ),
        "Prose.\nAll rights reserved.": (
            [ALL_RIGHTS_RESERVED],
            ALL_RIGHTS_RESERVED,
            "line",
        ),
        MIT.replace("is hereby", "is not"): ([], None, None),
        "This is not released under the MIT License.": ([], None, None),
    }
    matches_df = scan_licenses(
        documents(spark, list(enumerate(expected))), built_in_catalog(spark)
    )
    assert [row[2:] for row in matches_df.orderBy("doc_id").collect()] == list(
        expected.values()
    )


@pytest.mark.skipif(
    not INSTALLED_LICENSES.is_dir(), reason="The system has no folder of licence texts."
)
def test_detects_long_licenses_with_and_without_appendix(spark):
    expected = {}
    for name, license_id in {
        "Apache-2.0": "Apache-2.0",
        "GPL-3": "GPL-3.0",
        "MPL-2.0": "MPL-2.0",
    }.items():
        text = (INSTALLED_LICENSES / name).read_text()
        filled_template = text.replace(
            "[yyyy] [name of copyright owner]", "2020 Ann Other"
        )
        expected["".join(text.partition("END OF TERMS AND CONDITIONS")[:2])] = (
            license_id
        )
        expected[
            textwrap.indent(filled_template.upper().replace("LICENSE", "LICENCE"), "# ")
        ] = license_id
        expected[text.replace(" may ", " may not ", 1)] = None
    matches_df = scan_licenses(
        documents(spark, list(enumerate(expected))), built_in_catalog(spark)
    ).orderBy("doc_id")
    assert [
        row.license_id if row.scope == "document" else None
        for row in matches_df.collect()
    ] == list(expected.values())


def test_catalog_accepts_digest_instead_of_text(spark):
    entry = ("Own-1.0", hashlib.sha256(b"useitasyoulike").hexdigest().upper())
    catalog_df = create_small_dataframe(
        spark, [entry], "license_id string, canonical_sha256 string"
    )
    matches_df = scan_licenses(
        documents(spark, [(1, "USE IT, as you like"), (2, "Use it")]), catalog_df
    )
    assert set(collect_row_counts(matches_df, "doc_id", "license_id")) == {
        (1, "Own-1.0"),
        (2, None),
    }


def test_edge_case_rows_do_not_match_blank_or_null_catalog_entries(spark):
    catalog_df = create_small_dataframe(
        spark,
        [("Blank", " ."), ("Null", None), (None, "one")],
        "license_id string, text string",
    )
    matches_df = scan_licenses(documents(spark, EDGE_CASE_ROWS), catalog_df)
    assert collect_row_counts(matches_df, "doc_id") == collect_row_counts(
        documents(spark, set(EDGE_CASE_ROWS)), "doc_id"
    )
    assert all(row[2:] == ([], None, None) for row in matches_df.collect())
    assert scan_licenses(documents(spark, []), catalog_df.limit(0)).collect() == []


def test_reads_catalog_from_files(spark, tmp_path):
    for name in ("Own-1.0", "Alias-1.0"):
        (tmp_path / f"{name}.txt").write_text(
            "Copyright <year> <holder>\n\nUse it\n\nas you like."
        )
    [row] = scan_licenses(
        documents(spark, [(1, "USE IT, as you like")]),
        read_catalog(spark, str(tmp_path)),
    ).collect()
    assert row[2:] == (["Alias-1.0", "Own-1.0"], "Alias-1.0", "document")
