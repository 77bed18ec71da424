"""Tests for license detection based on sentence patterns and their order. The notices are synthetic."""

import pytest

from hashpulse.llm import licenses
from hashpulse.llm.license_rules import QUALIFIER_PATTERNS, RULES, SENTENCE_PATTERNS
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_long_text,
    with_conflicting_columns,
)

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:\n"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software without consent.\n"
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software, to use it.
#\n# The above copyright notice and this permission notice shall be included in all copies.\n"""

CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "no stop before it\nLICENCED UNDER THE APACHE LICENCE, VERSION 2.0": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "You can modify it under the terms of the GNU Lesser General Public License; either version 2.1 of the\n"
    "License, or (at your option) any later version.": (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0+\nint x = 3;": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "Distributed under GPLv3.": (["GPL-3.0-only"], "copyleft"),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Released under CC0 1.0.": (["CC0-1.0"], "public-domain"),
    "All rights reserved.": (["LicenseRef-All-Rights-Reserved"], "proprietary"),
    f"All rights reserved.\n{BSD_GRANT}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}": (
        ["BSD-2-Clause"],
        "permissive",
    ),
    f"{BSD_GRANT}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}{BSD_ENDORSEMENT_CLAUSE}": (
        ["BSD-3-Clause"],
        "permissive",
    ),
    f"{MIT}\nThe pictures are available under CC BY-ND 2.0.": (
        ["CC-BY-ND-2.0", "MIT"],
        "restricted",
    ),
    "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Apache License\nVersion 2.0, January 2004": (["Apache-2.0"], "permissive"),
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/ for more.": (
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "<https://www.gnu.org/licenses/old-licenses/lgpl-2.1.html>": (
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    '{"name": "x", "license": "MIT"}': (["MIT"], "permissive"),
    "Name: x\nLicense: EPL-2.0": (["EPL-2.0"], "copyleft"),
    "SPDX-License-Identifier: MIT OR Apache-2.0": (["Apache-2.0", "MIT"], "permissive"),
    "Dual licensed under the GPL and the Mozilla Public License 1.1.": (
        ["GPL", "MPL-1.1"],
        "copyleft",
    ),
    "Use of this code is governed by a BSD-style license.": (["BSD"], "permissive"),
    "You may modify this document under the terms of the GNU Free Documentation License, Version 1.3\n"
    "or any later version.": (["GFDL-1.3-or-later"], "copyleft"),
    "Distributed under the Boost Software License, Version 1.0.": (
        ["BSL-1.0"],
        "permissive",
    ),
    "All content is available under the Open Government Licence v3.0.": (
        ["OGL-UK-3.0"],
        "permissive",
    ),
    "Licensed under the Server Side Public License, version 1.": (
        ["SSPL-1.0"],
        "restricted",
    ),
    "1. The origin of this software must not be misrepresented.\n2. Altered source versions must be plainly\n"
    "marked as such, and not as the original software.": (["Zlib"], "permissive"),
    "Published by the MIT Press. Servers are provided by Apache. We use Linux and BSD.": (
        [],
        "none",
    ),
    "The GNU General Public License version 3 is long. It is covered by artistic licence.": (
        [],
        "none",
    ),
    "It is not released under the GPL or the MIT License.": ([], "none"),
    f"{BSD_GRANT}{BSD_BINARY_CLAUSE}{BSD_SOURCE_CLAUSE}": ([], "unclear"),
    f"{BSD_GRANT}{BSD_SOURCE_CLAUSE} One. Two. Three. {BSD_BINARY_CLAUSE}": (
        [],
        "unclear",
    ),
    "This is not licensed under the GPL. She studied at MIT, under a driving licence.": (
        [],
        "none",
    ),
    "": ([], "none"),
    None: ([], "none"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row
        for row in licenses.scan_licenses(documents(spark, CASES)).collect()
    }


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_licenses_and_category(scanned, text):
    assert (scanned[text].licenses, scanned[text].category) == CASES[text]


def test_rules_reference_exactly_the_defined_patterns():
    assert {name.removesuffix("?") for rule in RULES for name in rule.sentences} == {
        *SENTENCE_PATTERNS,
        *QUALIFIER_PATTERNS,
    }


def test_detects_license_from_spdx_identifier():
    for license_id in {
        rule.license
        for rule in RULES
        if rule.sentences[0].endswith("-notice") and len(rule.sentences) > 1
    }:
        mentions = list(
            licenses.find_mentions(f"# SPDX-License-Identifier: {license_id}")
        )
        assert [finding[0] for finding in licenses.match_rules(mentions)] == [
            license_id
        ]


def test_finds_evidence_at_end_of_long_text_with_duplicate_rows_and_conflicting_columns(
    spark,
):
    text = f"😀 {generate_long_text()}\nReleased under the\nMIT License. Bye."
    scanned_df = licenses.scan_licenses(
        with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, [(None, text)] * 2))
    )
    evidence = [
        text[finding.start : finding.end]
        for (findings,) in collect_sorted_rows(scanned_df, "findings")
        for finding in findings
    ]
    assert evidence == ["Released under the\nMIT License."] * 2


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan_licenses(documents(spark, [])).collect() == []


def test_scans_texts_once_without_shuffle(spark, sample_dir, capsys):
    licenses.scan_licenses(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("apply("), plan.count("Exchange")) == (1, 0)
