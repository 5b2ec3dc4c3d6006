"""Tests for licence detection, including a comparison of the pruned search with exhaustive template matching."""

import itertools
import random

from cartatlas.llm.licence_templates import TEMPLATES, TEXTS
from cartatlas.llm.licences import find_licences
from tests.llm.corpora import create_documents_df, edge_case_rows, random_words, text
from tests.support import assert_same_rows


def detect_licence_names(spark, rows, **kwargs):
    result = find_licences(create_documents_df(spark, rows), **kwargs).collect()
    return [(row.doc_id, [match.licence for match in row.licences]) for row in result]


def test_every_template_matches_its_own_licence(spark):
    result = find_licences(
        create_documents_df(spark, enumerate(body for _, body in TEMPLATES))
    ).collect()
    assert all(
        (TEMPLATES[row.doc_id][0], 1.0) in [match[:2] for match in row.licences]
        for row in result
    )


def test_detects_notices_regardless_of_position_and_formatting(spark):
    mit_text = max((body for licence, body in TEXTS if licence == "MIT"), key=len)
    rows = [
        (1, f"{text(1, 90_000)}\nRELEASED UNDER THE MIT LICENSE\n{text(2, 40)}"),
        (
            2,
            f"{text(3, 30)}. Licensed under CC BY-NC 4.0. All rights reserved. {text(4, 30)}",
        ),
        (
            3,
            "/* Copyright 2020 Nobody\n * "
            + mit_text.replace("\n", "\n * ").replace("free of charge", "for free")
            + " */",
        ),
        (3, "Licensed under the Apache\nLicense, Version 2.0."),
        (
            4,
            "This work is licensed under the Imaginary License. The MIT campus is in Cambridge.",
        ),
        *edge_case_rows(10),
    ]
    both_licences = ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]
    expected = [(1, ["MIT"]), (2, both_licences), (3, ["MIT"]), (3, ["Apache-2.0"])]
    assert_same_rows(
        detect_licence_names(spark, rows),
        expected + [(doc_id, []) for doc_id, _ in rows[4:-1]],
    )


def test_size_pruning_preserves_all_matches(spark):
    rng = random.Random(0)
    source_words = random_words(5, 60)
    passages = [
        source_words[start : start + rng.randint(2, 30)]
        for start in rng.choices(range(30), k=340)
    ]
    templates = [(f"licence{i:02}", words) for i, words in enumerate(passages[:20] * 2)]

    def find_best_match(words):
        doc_bigrams = set(itertools.pairwise(words))
        template_bigrams = (
            (name, set(itertools.pairwise(template_words)))
            for name, template_words in templates
        )
        name, dice = max(
            (
                (
                    name,
                    2 * len(doc_bigrams & bigrams) / (len(doc_bigrams) + len(bigrams)),
                )
                for name, bigrams in template_bigrams
            ),
            key=lambda match: match[1],
        )
        return [(name, dice, 0, len(words))] if dice >= 0.75 else []

    documents_df = create_documents_df(spark, enumerate(map(" ".join, passages)))
    result_df = find_licences(
        documents_df,
        [(name, " ".join(words)) for name, words in templates],
        min_dice=0.75,
    )
    assert_same_rows(result_df, enumerate(map(find_best_match, passages)))


def test_handles_empty_documents_or_templates(spark):
    assert detect_licence_names(spark, []) == []
    assert detect_licence_names(spark, [(1, None)]) == [(1, [])]
    assert detect_licence_names(spark, [(1, "All rights reserved.")], templates=()) == [
        (1, [])
    ]
