"""Test that the licence classifier generalises to notice wordings not seen in training."""

import random
import re
import textwrap

import numpy as np
import pytest

from gridwear.llm.licences import CLASSES, fit_licence_model
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    make_documents_df,
    random_prose,
)

# Synthetic notices and sentences, mapped to their expected licence families.
CASES = {
    "The code here is made available under the MIT license.": ["mit"],
    "This library is released under the Apache License (version 2.0).": ["apache"],
    "# Permission is hereby granted, free of charge, to any person obtaining\n"
    '# a copy of this software and associated documentation files (the "Software"), to\n'
    "# deal in the Software without restriction, including without limitation": ["mit"],
    "You may share it under the terms of the GNU General Public Licence, version 2.": [
        "gpl"
    ],
    "Our plugin is distributed under the GNU Lesser General Public License v2.1.": [
        "lgpl"
    ],
    "// SPDX-License-Identifier: AGPL-3.0-only": ["agpl"],
    "Photos are licensed under CC BY 2.0": ["cc-by"],
    "Content is available under CC BY-SA 4.0 unless noted.": ["cc-by-sa"],
    "These notes are licensed under CC BY-NC-SA 4.0.": ["cc-by-nc"],
    "Licensed under Creative Commons Attribution Non-Commercial.": ["cc-by-nc"],
    "Licensed under the Creative Commons Attribution-Share Alike 3.0 license.": [
        "cc-by-sa"
    ],
    "Released under Creative Commons Attribution-No Derivative Works 3.0.": [
        "cc-by-nd"
    ],
    "Not licensed under the MIT License.": ["unknown"],
    "This work is in the public domain.": ["public-domain"],
    "Dual licensed under the MIT License or the Apache License, Version 2.0.": [
        "apache",
        "mit",
    ],
    "© 2021 Example Ltd. ALL RIGHTS RESERVED.": ["all-rights-reserved"],
    "This font is licensed under the Quux Foundry License, version 1.1.": ["unknown"],
    "Released under the Frobnitz Public License.": ["unknown"],
    "My fishing license ran out in May, so I stayed at home.": [],
    "After two years at MIT, Alex moved to Apache Junction.": [],
    "The general was released from public duties.": [],
}


@pytest.fixture(scope="module")
def model(frame):
    rng = random.Random(1)
    return fit_licence_model(
        make_documents_df(frame, [random_prose(rng, 60) for _ in range(200)])
    )


def test_model_is_sparse_and_accurate_on_held_out_examples(model):
    assert model.held_out_accuracy > 0.97
    weights = [
        weight for class_weights in model.weights.values() for weight in class_weights
    ]
    assert weights.count(0) > len(weights) / 2


def test_detects_standalone_and_embedded_notices(frame, model):
    rng = random.Random(2)
    embedded_texts = [
        f"{random_prose(rng, 200)}. {text} {random_prose(rng, 200)}" for text in CASES
    ]
    actual = collect_by_doc_id(
        model.scan(make_documents_df(frame, [*CASES, *embedded_texts])), "licences"
    )
    assert dict(zip(CASES, actual)) == CASES
    assert dict(zip(CASES, actual[len(CASES) :])) == CASES


def test_detects_headers_with_any_line_width_and_comment_prefix(frame, model):
    gnu_template = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU {} Public License as published by the Free Software Foundation."
    )
    headers = {
        "gpl": gnu_template.format("General"),
        "lgpl": gnu_template.format("Lesser General"),
        "agpl": gnu_template.format("Affero General"),
        "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    }
    wrapped = [
        (family, textwrap.indent(textwrap.fill(header, width), prefix))
        for family, header in headers.items()
        for width in range(14, 90, 3)
        for prefix in ("", "# ", " * ", "// ", "-- ")
    ]
    actual = collect_by_doc_id(
        model.scan(make_documents_df(frame, [text for _, text in wrapped])), "licences"
    )
    assert actual == [[family] for family, _ in wrapped]


def test_ignores_licences_only_referenced_in_licence_text(frame, model):
    # Synthetic clauses written in the style of a licence.
    text = """Mozilla Public License Version 2.0

        "Other License" means the GNU General Public License or the GNU Affero General Public
        License.

        Each author grants you a non-exclusive license to use the material.

        Your rights under this License end if you break it.
        """
    restricted_text = text + "\nThe data is licensed under CC BY-NC 4.0."
    actual = collect_by_doc_id(
        model.scan(make_documents_df(frame, [text, restricted_text])), "licences"
    )
    assert actual == [["mpl"], ["cc-by-nc", "mpl"]]


def test_probabilities_match_reference_scorer(frame, model):
    texts = [
        text for text, families in CASES.items() if families and families != ["unknown"]
    ]
    tokenized = [
        re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
        for text in texts
    ]
    ngram_sets = [
        {*zip(words, [None] * len(words)), *zip(words, words[1:])}
        for words in tokenized
    ]
    hashed_df = frame("a string, b string", set().union(*ngram_sets)).selectExpr(
        "struct(a, b)", "if(b IS NULL, xxhash64(a), xxhash64(xxhash64(a), xxhash64(b)))"
    )
    weights = {
        tuple(ngram): model.weights.get(ngram_hash, 0)
        for ngram, ngram_hash in hashed_df.collect()
    }
    for ngrams, notices in zip(
        ngram_sets,
        collect_by_doc_id(model.scan(make_documents_df(frame, texts)), "notices"),
    ):
        exp_logits = np.exp(
            sum((weights[ngram] for ngram in ngrams), np.array(model.intercepts))
        )
        expected = [
            exp_logits[CLASSES.index(notice["family"])] / exp_logits.sum()
            for notice in notices
        ]
        assert notices and [
            notice["probability"] for notice in notices
        ] == pytest.approx(expected)


def test_detects_notice_in_last_paragraph_of_long_text(frame, model):
    text = "Nothing to see in this line.\n" * 30_000 + "Released under the BSD License."
    [notice] = model.scan(make_documents_df(frame, [text])).first().notices
    assert (notice.paragraph, notice.family, notice.template_share) == (
        30_000,
        "bsd",
        1,
    )
    assert notice.probability > 0.9


def test_handles_edge_case_rows(frame, model):
    rows = [(1, None, 0), (2, "", 0), (3, "\n\n", 0), *[(None, "License: MIT", 0)] * 2]
    result_df = model.scan(frame(f"{DOCUMENTS_SCHEMA}, licences int", rows))
    assert collect_by_doc_id(result_df, "licences") == [[], [], [], ["mit"], ["mit"]]


def test_fits_model_on_empty_corpus(frame):
    empty_df = make_documents_df(frame, [])
    model = fit_licence_model(empty_df)
    assert model.scan(empty_df).collect() == []
    assert (
        model.scan(make_documents_df(frame, ["All rights reserved."])).first().licences
    )
