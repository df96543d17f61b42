import pytest

from tabulens.llm import queries
from tabulens.llm.licence_scan import fit_licence_model, scan_licences
from tests.comparing import rows_by_key, physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

# Synthetic notices whose wording does not appear in the classifier's training data.
HELD_OUT_EXAMPLES = {
    "Our widget library is offered under the MIT license, see the repository.": "MIT",
    "Permission is hereby granted, free of charge, to any person\r\nobtaining a copy of this"
    " software and associated\r\ndocumentation files (the Software), to deal in it": "MIT",
    "// Copyright 2020 Somebody. Subject to the Apache License, Version 2.0": "Apache",
    "You can use the plugin under the GNU General Public License version 2 or later.": "GPL",
    "The bindings fall under the GNU Lesser General Public License.": "LGPL",
    "The server comes under the GNU Affero General Public License v3": "AGPL",
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted.": "BSD",
    "Photo shared under CC BY-SA 4.0 by its author": "CC-BY-SA",
    "These slides are licensed under CC BY-NC-SA 4.0!": "CC-BY-NC",
    "Figures are licensed under CC BY 4.0": "CC-BY",
    "Covered by the Mozilla Public License Version 2.0": "MPL",
    "© 1999 Acme Ltd. ALL RIGHTS RESERVED": "proprietary",
    "The author has released these tunes into the public domain.": "public-domain",
    "The pilot lost their license under the new rules.": "unknown",
    "Human rights are for all, and no table is reserved.": "unknown",
    "Er kommt mit dem Zug, und sie mit dem Rad.": "unknown",
    "The general told the public about version 3 of the plan.": "unknown",
}


@pytest.fixture(scope="module")
def model(documents):
    background_texts = [
        f"{generate_text(seed, 40)}.\nAll rights reserved." for seed in range(100)
    ]
    return fit_licence_model(
        documents(enumerate([*background_texts, *EDGE_CASE_TEXTS]))
    )


def test_classifies_held_out_notices_by_licence_family(documents, model):
    texts = [
        f"{generate_text(1, 50)}.\n{notice}\n\n{generate_text(2, 50)}."
        for notice in HELD_OUT_EXAMPLES
    ]
    results = scan_licences(documents(enumerate(texts)), model).collect()
    assert [row.licence for row in results] == list(HELD_OUT_EXAMPLES.values())
    assert {notice.paragraph for row in results for notice in row.notices} == {1}


def test_prediction_without_matching_template_is_not_confirmed(documents, model):
    (row,) = scan_licences(
        documents([(1, "Mozilla MPL source form subject v")]), model
    ).collect()
    assert row.licence == "unknown"
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("MPL", False)
    ]


def test_returns_one_row_per_edge_case_input(documents, model):
    long_text = (
        f"{generate_text(3, 30)}.\n" * 3_000
        + "All rights reserved.\nAll rights reserved."
    )
    results = scan_licences(
        documents([*enumerate(EDGE_CASE_TEXTS), *[(None, long_text)] * 2]), model
    ).collect()
    assert [row.licence for row in results] == ["unknown"] * len(EDGE_CASE_TEXTS) + [
        "proprietary"
    ] * 2
    assert [notice.paragraph for notice in results[-1].notices] == [3_000, 3_001]
    assert scan_licences(documents([]), model).count() == 0


def test_fits_custom_licence_families_with_empty_corpus(documents):
    model = fit_licence_model(
        documents([]), {"house": ["Shared under the Acme House Terms."]}
    )
    result_df = scan_licences(
        documents([(1, "This is shared under the Acme house terms")]), model
    )
    assert result_df.first().licence == "house"


def test_job_finds_notices_without_shuffle_or_python_udfs(spark, data_dir, corpus):
    family_by_keyword = {
        "MIT License": "MIT",
        "Apache": "Apache",
        "GNU": "GPL",
        "BY-NC": "CC-BY-NC",
    }
    family_by_keyword["rights reserved"] = "proprietary"
    result_df = queries.licence_scan(spark, data_dir)
    assert not any(
        node in physical_plan(result_df) for node in ("Exchange", "Python", "Arrow")
    )
    results = rows_by_key(result_df, "doc_id")
    for doc_id, text in corpus["text"].items():
        assert results[doc_id].families == ",".join(
            sorted(family_by_keyword[k] for k in family_by_keyword if k in text)
        )
