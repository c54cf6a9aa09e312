from footfall.llm.license_rules import LICENSE_RULES, SENTENCE_PATTERNS
from footfall.llm.licenses import scan_licenses
from footfall.llm.queries import license_findings
from tests.llm.support import collect_by_doc_id, make_documents_df, make_text
from tests.support.tables import load, collect_tuples

# The copyright holders in these notices are fictional.
BSD = """/* Copyright (c) 2001 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
ENDORSEMENT = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be
 *    used to endorse or promote products derived from this software.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of it. "
MIT_NOTICE = (
    "The copyright notice and this permission notice shall be included in all copies."
)
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version.
"""
CASES = {
    BSD: ["BSD-2-Clause"],
    BSD + ENDORSEMENT: ["BSD-3-Clause"],
    MIT_GRANT + MIT_NOTICE: ["MIT"],
    f"{MIT_NOTICE} {MIT_GRANT}": [],
    GPL.format("", "2"): ["GPL-2.0-or-later"],
    GPL.format("Lesser ", "2.1"): ["LGPL-2.1-or-later"],
    'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not': [
        "Apache-2.0"
    ],
    "This form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "name: thing\nLicense: GPLv3": ["GPL-3.0"],
    "no full stop\nRELEASED UNDER THE MIT LICENCE": ["MIT"],
    "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA"],
    "Available under the Creative Commons Attribution 4.0 licence.": ["CC-BY"],
    "Released under CC0 1.0.": ["CC0-1.0"],
    "This is not licensed under the MIT License.": [],
    "We compared the MIT License with the GPL, version 3, under stress.": [],
    "They studied at MIT under a professor.": [],
}


def test_detects_license_notices_and_ignores_mentions(spark):
    rows_by_id = collect_by_doc_id(scan_licenses(make_documents_df(spark, list(CASES))))
    assert {
        text: rows_by_id[doc_id]["licenses"] for doc_id, text in enumerate(CASES)
    } == CASES


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in LICENSE_RULES for name in rule.sentences.split()
    } == set(SENTENCE_PATTERNS)


def test_handles_edge_case_rows_and_modified_licenses_and_selects_most_restrictive(
    spark,
):
    mit = "Released under the MIT License."
    isc = "Released under the ISC License."
    rows = [
        (1, None),
        (2, ""),
        (3, f"{mit} {make_text(1, 200_000)}.\nAll rights reserved."),
        (4, f"{MIT_GRANT}It must be used for good. {MIT_NOTICE}"),
        (5, f"{mit} {isc} {mit}"),
        (5, f"{mit} {isc} {mit}"),
        (None, isc),
    ]
    assert collect_tuples(
        scan_licenses(make_documents_df(spark, rows)).drop("sentences")
    ) == [
        (None, "ISC", "permissive", ["ISC"], []),
        (1, None, None, [], []),
        (2, None, None, [], []),
        (3, "all-rights-reserved", "proprietary", ["MIT", "all-rights-reserved"], []),
        (4, None, None, [], ["mit-grant", "mit-notice"]),
        *[(5, "MIT", "permissive", ["ISC", "MIT"], [])] * 2,
    ]
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_query_detects_all_license_notices(spark, sample_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC": "Licensed under CC BY-NC",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
        "all-rights-reserved": "All rights reserved.",
    }
    expected = [
        (
            row["doc_id"],
            [name for name, notice in notices.items() if notice in row["text"]],
        )
        for row in load(sample_dir, "documents")
    ]
    assert collect_tuples(
        license_findings(spark, sample_dir), "doc_id", "licenses"
    ) == sorted(expected)
