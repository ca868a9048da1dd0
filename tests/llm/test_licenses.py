import pytest

from streetledger.llm import licenses, queries
from streetledger.llm.tables import Corpus
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support.comparing import assert_same_rows, collect_tuples

# Synthetic license notices and hard negatives, with wording absent from the scanner's training data.
UNSEEN_LICENSE_LINES = {
    "This library is licensed under the MIT license (see COPYING).": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "Distributed under the GNU Lesser General Public License v2.1": "LGPL",
    "IT IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE V2": "GPL",
    "Photo by A. Person, licensed under CC BY-SA 4.0.": "CC-BY-SA",
    "Figures are licensed under CC BY 4.0.": "CC-BY",
    "© 2031 Example Ltd. All Rights Reserved": "proprietary",
    f"{generate_text(1, 200)} Released under the ISC license. {generate_text(2, 200)}": "ISC",
    "Licensed under the Fictional Research License.": "unknown",
    "The suspect was released under the supervision of the court.": "unknown",
    "A general license for the public pool costs nothing at MIT.": "unknown",
}

SAMPLE_LINES = {
    "GNU General Public License": "GPL",
    "All rights reserved": "proprietary",
    "CC BY-NC 4.0": "CC-BY-NC",
    "the MIT License": "MIT",
    "Apache License, Version 2.0": "Apache",
}


@pytest.fixture(scope="module")
def scanner(spark, sample_dir):
    return licenses.train_scanner(Corpus(spark, sample_dir).documents)


def test_classifies_unseen_notices_and_labels_hard_negatives_unknown(
    documents, scanner
):
    scanned_df = licenses.with_licenses(
        documents(enumerate(UNSEEN_LICENSE_LINES)), scanner
    )
    assert (
        dict(collect_tuples(scanned_df.select("text", "license")))
        == UNSEEN_LICENSE_LINES
    )


def test_detects_all_sample_corpus_licenses_without_false_positives(
    spark, sample_dir, corpus
):
    licenses_by_doc = dict(
        collect_tuples(
            queries.scan_licenses(spark, sample_dir).select("doc_id", "licenses")
        )
    )
    for doc_id, text in collect_tuples(corpus.documents.select("doc_id", "text")):
        assert set(licenses_by_doc[doc_id]) == {
            family for line, family in SAMPLE_LINES.items() if line in text
        }


def test_prediction_requires_template_confirmation(documents, scanner):
    docs = documents(
        [(1, "Intro.\nIt is licensed under the MIT license.\nAll rights reserved.")]
    )
    [lenient], [strict] = (
        licenses.with_licenses(docs, scanner, min_share=threshold).collect()
        for threshold in (0.7, 1)
    )
    assert lenient.licenses == ["MIT", "proprietary"] and strict.licenses == [
        "proprietary"
    ]
    assert [
        (finding.paragraph, finding.template_share, finding.confirmed)
        for finding in strict.findings
    ] == [
        (1, 0.75, False),
        (2, 1, True),
    ]


def test_preserves_edge_case_rows_and_detects_notice_at_end_of_long_text(documents):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 30_000) + "\nAll rights reserved.")]
    scanned_df = licenses.with_licenses(
        documents(rows), licenses.train_scanner(documents(rows))
    )
    expected = [
        (doc_id, "proprietary" if doc_id == 1 else "unknown", "row")
        for doc_id, _ in rows
    ]
    assert_same_rows(scanned_df.select("doc_id", "license", "row"), expected)


def test_empty_input_returns_no_rows(documents):
    assert (
        licenses.with_licenses(
            documents([]), licenses.train_scanner(documents([]))
        ).collect()
        == []
    )
