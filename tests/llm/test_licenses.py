"""Test license detection on notices that are not in the training data."""

import random
import re
import textwrap

import pytest

from priceloupe.llm import queries
from priceloupe.llm.license_notices import TEMPLATES, generate_notice_examples
from priceloupe.llm.licenses import (
    labelled_paragraphs,
    scan_licenses,
    train_license_model,
)
from tests.llm.corpora import (
    WORDS,
    create_documents_df,
    preserves_conflicting_columns,
    get_physical_plan,
    generate_text,
)

# Synthetic license notices and hard negatives.
LICENSE_BY_NOTICE = {
    "This project is made available under the MIT license; see the file.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "Copyright 2009 Someone. All rights reserved. It is governed by a BSD-style license.": "BSD",
    "Our code is published under the GNU General Public License v2.": "GPL",
    "THE LIBRARY IS OFFERED UNDER THE GNU LESSER GENERAL PUBLIC LICENSE.": "LGPL",
    "The server comes under the GNU Affero General Public License.": "AGPL",
    "Photo by a friend, licensed under CC BY 2.0": "CC-BY",
    "Text is available under CC BY-SA 3.0; additional terms may apply.": "CC-BY-SA",
    "These slides are licensed under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "I have released this picture into the public domain.": "public-domain",
    "© 2024 Example Ltd. All Rights Reserved.": "proprietary",
    "He has a fishing license and a degree from MIT.": "unknown",
    "The rights of all passengers with reserved seats": "unknown",
    "Licensed under the Frobnicator Source License, Version 2.0.": "unknown",
    "Under the bridge the general met the public.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(labelled_paragraphs(spark, generate_notice_examples()))


def scan_texts(spark, model, texts, **options):
    return scan_licenses(
        create_documents_df(spark, enumerate(texts)), model, **options
    ).collect()


def test_classifies_unseen_notices_and_hard_negatives(spark, model):
    assert {
        row.text: row.license for row in scan_texts(spark, model, LICENSE_BY_NOTICE)
    } == LICENSE_BY_NOTICE


def test_accuracy_and_calibration_on_held_out_examples(spark, model):
    texts, families = zip(*generate_notice_examples(per_family=40, seed=1))
    actual = scan_texts(spark, model, texts)
    assert sum(
        row.license == family for row, family in zip(actual, families)
    ) >= 0.97 * len(texts)
    predictions = [
        (finding, family)
        for row, family in zip(actual, families)
        for finding in row.findings
    ]
    mean_confidence = sum(finding.probability for finding, _ in predictions) / len(
        predictions
    )
    accuracy = sum(finding.family == family for finding, family in predictions) / len(
        predictions
    )
    assert mean_confidence == pytest.approx(accuracy, abs=0.02)


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    (row,) = scan_texts(spark, model, ["Terms: GNU General Public License, version 3"])
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("GPL", False)
    ]
    assert (row.license, row.licenses) == ("unknown", [])


def test_detects_notices_wrapped_at_any_width(spark, model):
    expected = {
        textwrap.indent(
            textwrap.fill(texts[-1], width, break_long_words=False), "# "
        ): [family]
        for family, texts in TEMPLATES.items()
        for width in (1, 25, 40, 72)
    }
    expected["Text is available under CC BY-\nSA 3.0."] = ["CC-BY-SA"]
    expected["Licensed under CC BY 2.0\nText is under CC BY-SA 3.0."] = [
        "CC-BY",
        "CC-BY-SA",
    ]
    assert {
        row.text: row.licenses for row in scan_texts(spark, model, expected)
    } == expected


def test_detects_adjacent_wrapped_and_single_line_notices(spark, model):
    wrapped = textwrap.fill(TEMPLATES["BSD"][-1], 72)
    mixed = f"Released under the MIT License.\n{wrapped}\nLicensed under CC BY-NC 4.0."
    mixed_row, double_spaced_row = scan_texts(
        spark, model, [mixed, wrapped.replace("\n", "\n\n")]
    )
    confirmed = [
        (finding.paragraph, finding.family)
        for finding in mixed_row.findings
        if finding.confirmed
    ]
    assert confirmed == [(0, "MIT"), (1, "BSD"), (4, "CC-BY-NC")]
    assert double_spaced_row.licenses == []


def test_handles_edge_case_rows(spark, model):
    filler = generate_text(
        random.Random(0), 200_000, [*WORDS, *"the of and to in is a it for by".split()]
    )
    two_notices = "Released under the MIT License.\n\nLicensed under CC BY-NC 4.0."
    actual = scan_texts(
        spark,
        model,
        [None, "", "\n", two_notices, two_notices, f"{filler}. All rights reserved."],
    )
    both_licenses = ["CC-BY-NC", "MIT"]
    assert [row.licenses for row in actual] == [
        [],
        [],
        [],
        both_licenses,
        both_licenses,
        ["proprietary"],
    ]
    assert [finding.paragraph for finding in actual[3].findings] == [0, 2]
    assert preserves_conflicting_columns(actual)
    assert scan_texts(spark, model, []) == []


def test_model_without_training_examples_returns_no_findings(spark):
    empty_model = train_license_model(labelled_paragraphs(spark, [(None, "MIT")]))
    assert (
        scan_texts(spark, empty_model, ["Released under the MIT License."])[0].findings
        == []
    )


def test_document_licenses_query_on_sample_data(spark, larger_dir):
    keywords = {"MIT": "MIT L", "Apache": "Apache", "GPL": "GNU", "CC-BY-NC": "BY-NC"}
    keywords["proprietary"] = "All rights"
    rows = queries.read_table(spark, larger_dir, "documents").collect()
    expected = {
        row.doc_id: sorted(
            family for family in keywords if keywords[family] in row.text
        )
        for row in rows
    }
    licenses_df = queries.document_licenses(spark, larger_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(licenses_df))
    assert {row.doc_id: row.licenses for row in licenses_df.collect()} == expected
