"""Tests for license detection, including which text variations still count as a match."""

import re
from collections import Counter

from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tiffin.llm import queries
from tiffin.llm.known_licenses import FULL_TEXTS, RIGHTS_RESERVED, iter_license_texts
from tiffin.llm.licenses import scan_licenses

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]

# The copyright holders are fictional.
CASES = [
    (f"MIT License\n\nCopyright (c) 2021 Example Person\n\n{MIT}", ["MIT"], True),
    (
        f"© 1999 Nobody\r\n{MIT.upper().replace('SUBLICENSE', 'SUB-LICENCE').replace(' AND ', ' & ')}",
        ["MIT"],
        True,
    ),
    (
        re.sub("(?m)^", " * ", f"Copyright 2020 Nobody\n{MIT}".replace('"', "“")),
        ["MIT"],
        True,
    ),
    (
        "Copyright <YEAR> <NAME>\nAll rights reserved.\n\n" + re.sub(r"\d\.", "*", BSD),
        ["BSD-3-Clause"],
        True,
    ),
    (
        BSD.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR").replace("2.", "(b)"),
        ["BSD-3-Clause"],
        True,
    ),
    (MIT.replace("without restriction", "with restriction"), [], False),
    (f"{MIT} Use it for good only.", [], False),
    (
        f"{generate_text(1, 9000)}\n// SPDX-License-Identifier: GPL-2.0-or-later",
        ["GPL-2.0-or-later"],
        False,
    ),
    (
        f"{generate_text(2, 40)}\n\nThis project is distributed under\nthe terms of the MIT licence.\n\nBye",
        ["MIT"],
        False,
    ),
    (
        "Licensed under CC BY-SA 4.0\nReleased under GPLv3.",
        ["CC-BY-SA-4.0", "GPL-3.0"],
        False,
    ),
    ("This is not licensed under the MIT License.", [], False),
    ("Copyright 2020 Nobody", [], False),
]


def collect_license_counts(spark, rows, catalog=None):
    results = scan_licenses(create_df(spark, rows), catalog).collect()
    return Counter(
        (row.doc_id, tuple(row.licenses), row.is_license_text) for row in results
    )


def test_matches_license_variants_but_not_modified_terms(spark):
    rows = [
        *enumerate(text for text, _, _ in CASES),
        (None, MIT),
        (1051, MIT),
        (1051, MIT),
        *make_edge_case_rows(),
    ]
    expected = [
        (doc_id, tuple(license_ids), is_license_text)
        for doc_id, (_, license_ids, is_license_text) in enumerate(CASES)
    ]
    expected += [(doc_id, ("MIT",), True) for doc_id in (None, 1051, 1051)]
    assert collect_license_counts(spark, rows) == Counter(
        [*expected, *((doc_id, (), False) for doc_id, _ in make_edge_case_rows())]
    )


def test_each_known_license_text_matches_only_its_own_id(spark):
    known_licenses = list(enumerate(iter_license_texts()))
    actual = collect_license_counts(
        spark, [(doc_id, text) for doc_id, (_, text) in known_licenses]
    )
    assert actual == Counter(
        (doc_id, (license_id,), True) for doc_id, (license_id, _) in known_licenses
    )


def test_custom_catalog(spark):
    entries = [
        ("B", "Do as you like."),
        ("A", "do as you LIKE"),
        ("A", "do as you like"),
        ("C", None),
        ("D", ""),
    ]
    catalog = create_df(spark, entries, "license_id STRING, text STRING")
    actual = collect_license_counts(
        spark, [(1, "Do, as you like!"), (2, MIT), (3, "")], catalog
    )
    assert actual == Counter([(1, ("A", "B"), True), (2, (), False), (3, (), False)])


def test_query_matches_keyword_search_on_sample_data(spark, larger_dir):
    keywords = {
        "Apache-2.0": "Apache L",
        "CC-BY-NC-4.0": "BY-NC",
        "GPL-3.0": "GNU G",
        RIGHTS_RESERVED: "All rights r",
    }
    expected = {
        doc_id: [
            license_id
            for license_id, keyword in {**keywords, "MIT": "MIT License"}.items()
            if keyword in text
        ]
        for doc_id, text in read_sample_rows(larger_dir, "documents", "doc_id", "text")
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.license_scan(spark, larger_dir).collect()
    } == expected
