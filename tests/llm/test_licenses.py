"""Tests for the license classifier on synthetic notices that are not in its training data."""

from __future__ import annotations

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    index_by_id,
    make_document,
    generate_text,
    read_rows,
    table,
)
from tests.support import assert_rows
from tickloom.llm.license_texts import TEMPLATES
from tickloom.llm.licenses import fit_license_model, scan_licenses
from tickloom.llm.queries import license_scan

UNSEEN_NOTICES = {
    "Copyright 2031 Acme. This tool is made available under the MIT license.": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this "
    "software and associated\ndocumentation files, to deal in the Software without limits": "MIT",
    "(c) Acme. All rights reserved. Licensed under the Apache License, Version 2.0": "Apache",
    "# the widget is distributed under the GNU General Public License v2": "GPL",
    "You may use it under the GNU Lesser General Public License.": "LGPL",
    "Our server is under the GNU Affero General Public License.": "AGPL",
    "This package uses the BSD 3-Clause License.": "BSD",
    "Photo: CC BY-SA 3.0": "CC-BY-SA",
    "Images are CC BY-NC 2.0": "CC-BY-NC",
    "The data set is licensed under CC BY 4.0": "CC-BY",
    "Hereby released into the public domain by its author.": "public-domain",
    "© 2031 Acme Inc. ALL RIGHTS RESERVED": "proprietary",
    f"{generate_text(1)} Released under the MIT License. {generate_text(2)}": "MIT",
    "Released under the Acme Community License.": "unknown",
    "Licensed under the Academic Free License, Version 3.0.": "unknown",
    "Their driving license was released by the general.": "unknown",
    "All tables are reserved.": "unknown",
}

SAMPLE_NOTICES = {
    "GNU General Public License": "GPL",
    "All rights reserved": "proprietary",
    "CC BY-NC": "CC-BY-NC",
    "MIT License": "MIT",
    "Apache License": "Apache",
}


def test_classifies_unseen_notices_and_edge_case_rows(spark):
    dual_license_text = (
        f"Released under the MIT License.\n{LONG_TEXT}\n\nLicensed under CC BY-ND 4.0."
    )
    cases = [
        (make_document(i, text), family)
        for i, (text, family) in enumerate(UNSEEN_NOTICES.items())
    ]
    template_notices = [
        (text, family) for family, texts in TEMPLATES.items() for text in texts
    ]
    cases += [
        (make_document(i, text), family)
        for i, (text, family) in enumerate(template_notices, 100)
    ]
    cases += [
        (make_document(doc_id, "ISC License"), "ISC") for doc_id in (None, 906, 906)
    ]
    cases += [(row, "unknown") for row in EDGE_CASE_DOCUMENTS]
    documents = table(spark, "documents", [row for row, _ in cases])
    model = fit_license_model(table(spark, "documents", EDGE_CASE_DOCUMENTS))

    result = scan_licenses(documents, model).select("doc_id", "license")
    assert_rows(result, [(row[0], family) for row, family in cases])

    result = index_by_id(
        scan_licenses(
            table(spark, "documents", [make_document(1, dual_license_text)]), model
        )
    )[1]
    assert result["licenses"] == ["CC-BY-ND", "MIT"]
    assert [finding["paragraph_no"] for finding in result["findings"]] == [0, 2]
    assert all(0.8 < finding["probability"] <= 1 for finding in result["findings"])


def test_prediction_without_matching_template_is_unconfirmed(spark):
    model = fit_license_model(table(spark, "documents", []))
    documents = table(spark, "documents", [make_document(1, "agpl affero gnu")])
    result = index_by_id(scan_licenses(documents, model))[1]
    assert [
        (finding["family"], finding["confirmed"]) for finding in result["findings"]
    ] == [("AGPL", False)]
    assert (result["license"], result["licenses"]) == ("unknown", [])


def test_detected_licenses_match_sample_notices(spark, sample_dir):
    expected = [
        (
            row[0],
            sorted(
                family for notice, family in SAMPLE_NOTICES.items() if notice in row[1]
            ),
        )
        for row in read_rows(sample_dir, "documents")
    ]
    assert any(families for _, families in expected)
    assert_rows(license_scan(spark, sample_dir).select("doc_id", "licenses"), expected)
