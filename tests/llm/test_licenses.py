import textwrap

import pytest

from laneledger.llm.license_catalog import known_licenses
from laneledger.llm.licenses import read_catalog, scan_licenses
from tests.llm.corpora import (
    make_edge_case_rows,
    collect_by_doc_id,
    documents,
    sort_rows,
    prose,
    runs_python,
    with_conflicting_columns,
)

FIRST_TEXT_BY_LICENSE = dict(reversed(list(known_licenses())))
MIT = FIRST_TEXT_BY_LICENSE["MIT"]
BSD = FIRST_TEXT_BY_LICENSE["BSD-3-Clause"]

# (text, expected scope, expected licenses). The documents and copyright holders are fictional.
CASES = [
    (f"MIT License\n\nCopyright (c) 2031 Nobody Ltd.\n\n{MIT}\n", "document", ["MIT"]),
    (textwrap.fill(MIT.upper(), 41).replace("\n", "\r\n * "), "document", ["MIT"]),
    (
        MIT.replace("sublicense", "sub-licence")
        .replace("NONINF", "NON-\nINF")
        .replace('"', "”"),
        "document",
        ["MIT"],
    ),
    (
        f"© Nobody\nAll rights reserved.\n{BSD}".replace("\n1.", "\n*"),
        "document",
        ["BSD-3-Clause"],
    ),
    (
        BSD.replace("COPYRIGHT\nHOLDER OR", "COPYRIGHT OWNER OR"),
        "document",
        ["BSD-3-Clause"],
    ),
    (MIT.replace("free of charge", "for a fee"), "none", []),
    (MIT + " No commercial use.", "none", []),
    (f"{prose(1)}\n\n{MIT.strip()}\n\n{prose(2)}", "notice", ["MIT"]),
    (f"{prose(1, 20_000)}\nReleased under the MIT Licence", "notice", ["MIT"]),
    ("Text.\nThis was never released under the MIT License.", "none", []),
    ("Text." + "\nLicensed under CC BY-NC 4.0." * 2, "notice", ["CC-BY-NC-4.0"]),
    (
        "// SPDX-License-Identifier: MPL-2.0\ncode()\n"
        "Licensed under the Apache License, Version 2.0.",
        "notice",
        ["Apache-2.0", "MPL-2.0"],
    ),
    (
        "Text.\nThis work is licensed under the GNU General Public License, version 3.",
        "notice",
        ["GPL-3.0-only"],
    ),
    ("Text.\nAll rights reserved.", "notice", ["LicenseRef-All-Rights-Reserved"]),
]


@pytest.mark.parametrize("broadcast_digests", [10**6, 0])
def test_matching_ignores_formatting_and_spelling_but_not_changed_terms(
    spark, broadcast_digests
):
    docs = documents(spark, [text for text, _, _ in CASES])
    results = collect_by_doc_id(
        scan_licenses(docs, broadcast_digests=broadcast_digests)
    )
    assert [(results[i].scope, results[i].licenses) for i in sorted(results)] == [
        c[1:] for c in CASES
    ]
    assert results[1].digest == results[2].digest != results[5].digest


def test_each_catalog_text_matches_only_its_own_license(spark):
    catalog = list(known_licenses())
    results = collect_by_doc_id(
        scan_licenses(documents(spark, [text for _, text in catalog]))
    )
    assert [results[i].licenses for i in range(len(catalog))] == [
        [name] for name, _ in catalog
    ]


def test_supports_custom_catalog(spark, tmp_path):
    custom_licenses = {
        "Own-1.0": "Do as you like.",
        "Alias": "do AS you like",
        "Blank": "--",
    }
    for name, text in custom_licenses.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs = documents(spark, ["Copyright 2031 Nobody\nDo, as you like!", ""])
    results = collect_by_doc_id(scan_licenses(docs, read_catalog(spark, str(tmp_path))))
    assert (results[0].licenses, results[1].licenses) == (["Alias", "Own-1.0"], [])


def test_handles_edge_case_rows_without_python_udfs(awkward_docs):
    null_id_df = awkward_docs.filter("doc_id IS NULL").selectExpr(
        "doc_id", "'Licensed under MIT'"
    )
    scanned_df = scan_licenses(
        with_conflicting_columns(awkward_docs.union(null_id_df), "key", "digest")
    )
    expected = [(doc_id, [], "none") for doc_id, _ in make_edge_case_rows()]
    expected += [(None, ["MIT"], "document")] * 2
    assert sort_rows(scanned_df.drop("digest").collect()) == sort_rows(expected)
    assert not runs_python(scanned_df)


def test_handles_empty_input(no_docs):
    assert scan_licenses(no_docs).collect() == []
