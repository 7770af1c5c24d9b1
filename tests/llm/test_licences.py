import numpy as np
import pytest

from roomlake.llm.licence_notices import TEMPLATES
from roomlake.llm.licences import (
    classify_document_licences,
    find_licence_paragraphs,
    train_licence_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text
from tests.support import collect_sorted_rows

# Synthetic notices and hard negatives whose wording is not in the training data.
UNSEEN_NOTICES = {
    "This library is released under the MIT license, see the file for details.": "MIT",
    'Licensed under the Apache License,\nVersion 2.0 (the "License"); you may not use': "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "The plug-in is licensed under the GNU Lesser General Public License, version 2.1": "LGPL",
    "Our server code is licensed under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photos are licensed under CC BY-NC 4.0 by their authors.": "CC-BY-NC",
    "LICENSED!! UNDER!! CC!! BY-SA!! 4.0.!!": "CC-BY-SA",
    "Text licensed under CC BY 4.0": "CC-BY",
    "Copyright 2020 Example Press. All rights reserved.": "proprietary",
    "The bar was licensed under the old liquor act.": "unknown",
    "Prisoners were released under the terms of the treaty.": "unknown",
    "Human rights are reserved for nobody, all agree.": "unknown",
    "She left MIT in version 3 of the story, and the public cheered.": "unknown",
    "Licensed under the Example Corp Evaluation License.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    background_rows = [
        (n, f"{make_text(9, n)} of the {make_text(4, -n)} is in a\n\nand to the")
        for n in range(50)
    ]
    return train_licence_model(documents(spark, background_rows))


def test_classifies_unseen_notices_and_all_templates(spark, model):
    cases = UNSEEN_NOTICES | {
        text: family for family, texts in TEMPLATES.items() for text in texts
    }
    rows = [
        (n, f"{make_text(30, n)}.\n{text}\n\n{make_text(30, -n)}")
        for n, text in enumerate(cases)
    ]
    classified_df = classify_document_licences(documents(spark, rows), model)
    assert (
        dict(
            zip(
                cases,
                [
                    row[1]
                    for row in collect_sorted_rows(classified_df, "doc_id", "family")
                ],
            )
        )
        == cases
    )
    assert np.mean(model.weights == 0) > 0.5


def test_truncated_notice_has_lower_probability_and_is_not_confirmed(spark, model):
    template = TEMPLATES["BSD"][-1]
    docs_df = documents(spark, [(1, f"Heading\n\n{template}"), (2, template[:80])])
    full, truncated = (
        find_licence_paragraphs(docs_df, model).orderBy("doc_id").collect()
    )
    assert (full.paragraph, full.family, full.template_match, full.confirmed) == (
        1,
        "BSD",
        1,
        True,
    )
    assert (truncated.family, truncated.confirmed) == ("BSD", False)
    assert 0.5 < truncated.probability < full.probability <= 1


def test_confirms_all_notices_in_long_text_and_none_in_edge_case_rows(spark, model):
    long_text = f"All rights reserved.\n{make_text(30_000, 1)}.\nReleased under the MIT License."
    classified_df = classify_document_licences(
        documents(spark, [*EDGE_CASE_ROWS, (1, long_text), (1, long_text)]), model
    )
    confirmed_df = classified_df.selectExpr(
        "doc_id", "filter(notices, notice -> notice.confirmed).family"
    )
    assert collect_sorted_rows(confirmed_df) == [
        (1, ["proprietary", "MIT"]),
        *[(doc_id, []) for doc_id in (*range(901, 908), None)],
    ]


def test_trains_on_templates_when_corpus_is_empty(spark):
    empty_df = documents(spark, [])
    assert (
        classify_document_licences(empty_df, train_licence_model(empty_df)).count() == 0
    )
