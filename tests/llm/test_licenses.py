import pytest

from askmill.llm.licenses import LicenseScanner
from tests.llm.corpus import (
    documents,
    generate_prose,
    to_string_array,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Synthetic license notices and hard negatives. None appears verbatim in the training data.
HELD_OUT_CASES = {
    "This project is available under the MIT licence; see the file COPYING.": ["MIT"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "The code is distributed under the Apache License 2.0.": ["Apache"],
    "You may share it under the terms of the GNU General Public License v3 or later.": [
        "GPL"
    ],
    "This library is licensed under the GNU Lesser General Public License, version 3.": [
        "LGPL"
    ],
    "The server is released under the GNU Affero General Public License, version 3.": [
        "AGPL"
    ],
    "Photo licensed under CC BY 2.0": ["CC-BY"],
    "It is available under the Creative Commons Attribution-ShareAlike 3.0 License.": [
        "CC-BY-SA"
    ],
    "These notes are licensed under CC BY-NC-SA 3.0.": ["CC-BY-NC"],
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": ["proprietary"],
    "All rights reserved. Licensed under the MIT License.": ["MIT", "proprietary"],
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that these conditions are met:": ["BSD"],
    "This work is licensed under the Frobnitz Community License.": ["unknown"],
    "Released under the Eclipse Public License 1.0.": ["unknown"],
    "He left MIT to study the history of the Apache people.": [],
    "Wir fahren mit dem Rad.": [],
    "You need a fishing license, and the lake is open to the public.": [],
    "The rights of all workers were reserved for a later debate.": [],
    "The album was released under the name of the band.": [],
}


@pytest.fixture(scope="module")
def scanner(spark):
    rows = [
        (i, f"{generate_prose(i, 20)} of the {generate_prose(-i, 9)} and in a mit")
        for i in range(200)
    ]
    return LicenseScanner.fit(
        add_conflicting_columns(documents(spark, [*rows, (None, None)]))
    )


@pytest.mark.parametrize("text", HELD_OUT_CASES, ids=range(len(HELD_OUT_CASES)))
def test_classifies_unseen_notices_standalone_or_embedded_in_prose(scanner, text):
    for notices in scanner.notices(
        to_string_array(
            text, f"{generate_prose(1, 300)} {text} {generate_prose(2, 300)}"
        )
    ):
        assert (
            sorted(notice["family"] for notice in notices.as_py())
            == HELD_OUT_CASES[text]
        )


def test_prediction_without_template_match_is_unknown(scanner):
    strict_scanner = LicenseScanner(**vars(scanner) | {"min_match": 1.0})
    texts = to_string_array(
        "Permission is hereby granted, free of charge, to any person obtaining a copy"
    )
    [[notice]] = strict_scanner.notices(texts).to_pylist()
    assert (notice["family"], notice["match"]) == ("unknown", None)


def test_scan_handles_edge_case_rows_and_reports_notice_offsets(spark, scanner):
    notice = "Released under the MIT License."
    long_text = f"🙂 {generate_prose(1, 200_000)}\n\n{notice}\n{generate_prose(2, 10)}"
    rows = [
        (None, notice),
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, long_text),
        (4, long_text),
    ]
    result = scanner.scan(add_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_rows(result.select("doc_id", "licenses")) == [
        (doc_id, ["MIT"] if notice in (text or "") else []) for doc_id, text in rows
    ]
    [span] = result.where("doc_id = 4").first().notices
    assert long_text[span.start : span.end] == notice and span.match == 1.0
