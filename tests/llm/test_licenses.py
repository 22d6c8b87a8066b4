import random
import re

import pytest

from tastemesh.llm.license_notices import PHRASES
from tastemesh.llm.licenses import split_blocks, scan_licenses
from tests.llm.corpus import (
    to_multiset,
    documents,
    lower_ascii,
    make_document_rows,
    make_edge_case_rows,
)


def tokenise(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def test_blocks_split_at_sentence_ends_and_blank_lines_but_not_line_wraps():
    assert split_blocks(b"a\nb.\nc\n \nd!\r\n\r\ne") == [b"a\nb.", b"c", b"d!\r", b"e"]


@pytest.mark.parametrize("percent", [50, 70, 100])
def test_candidate_filters_have_no_false_negatives(spark, at_any_size, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(30)]

    def random_phrase(max_words):
        return " ".join(
            rng.choices(vocabulary, range(30, 0, -1), k=rng.randint(1, max_words))
        )

    templates = [(f"t{i}", random_phrase(12)) for i in range(25)]
    texts = ["\n\n".join(random_phrase(40) for _ in range(3)) for _ in range(40)]
    expected = [
        (
            doc_id,
            block,
            template_id,
            len(template_words & set(tokenise(content))) / len(template_words),
        )
        for doc_id, text in enumerate(texts)
        for block, content in enumerate(text.split("\n\n"))
        for template_id, template_words in enumerate(
            set(tokenise(template)) for _, template in templates
        )
        if 100 * len(template_words & set(tokenise(content)))
        >= percent * len(template_words)
    ]
    actual = scan_licenses(
        documents(spark, make_document_rows(texts)),
        [*templates, ("empty", "...")],
        percent / 100,
    ).collect()
    assert expected
    assert to_multiset(
        [
            (row.doc_id, m.block, m.template, m.containment)
            for row in actual
            for m in row.matches
        ]
    ) == to_multiset(expected)


def test_notices_get_their_most_specific_labels(spark):
    labels_by_text = {
        "Hello.\nLicensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
        "under the terms of the GNU Lesser General\n * Public License, version 3": [
            "lgpl-3.0"
        ],
        "Released under the MIT License. All rights reserved.": [
            "all-rights-reserved",
            "mit",
        ],
        "Redistribution and use in source and binary forms, with or without\nchange, are permitted provided that "
        "the following conditions are met:": ["bsd"],
        "All is well.\nYour rights.\nA reserved seat.": [],
    }
    actual = (
        scan_licenses(documents(spark, make_document_rows(labels_by_text)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in actual] == list(labels_by_text.values())
    assert [row.score for row in actual] == [1, 1, 1, 18 / 19, 0]


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_rows()
        + make_document_rows(
            ["CC-BY cc\n\nby_MIT  license", "xcc by écc by apache licenses", "cc cc by"]
        ),
        [],
    ],
    ids=["odd", "empty"],
)
def test_phrases_match_consecutive_words_at_any_position(spark, rows):
    expected = []
    for doc_id, text, *_ in rows:
        words = tokenise(text)
        matches = [
            (i, label)
            for i in range(len(words))
            for phrase, label in PHRASES.items()
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        expected.append((doc_id, len(words), matches))
    assert to_multiset(
        scan_licenses(documents(spark, rows)).select("doc_id", "n_words", "places")
    ) == to_multiset(expected)
