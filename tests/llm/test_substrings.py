"""Tests for substring deduplication, checked against a brute-force implementation."""

import random
import re

import pytest

from cartatlas.llm.substrings import remove_copied_passages
from tests.llm.corpora import create_documents_df, edge_case_rows, random_words, text
from tests.support import assert_same_rows


def brute_force(rows, window_size):
    tokenized_docs = [
        (doc_id, re.findall(r"[^ \t-\r]+", body or ""))
        for doc_id, body in rows
        if doc_id is not None
    ]
    first_doc_by_window = {}
    for doc_id, words in sorted(tokenized_docs):
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    " ".join(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def test_removes_full_windows_at_every_alignment_and_keeps_shorter_passages(spark):
    rows = []
    for i in range(31 * 31):
        passage = random_words(i, 49 if i % 7 == 0 else 50)
        for prefix_length in divmod(i, 31):
            padding = [f"own{len(rows)}"]
            rows.append(
                (
                    len(rows),
                    " ".join(padding * prefix_length + passage + padding * (i % 3)),
                )
            )
    result = remove_copied_passages(create_documents_df(spark, rows)).collect()
    assert {row.n_removed for row in result} == {0, 50}
    assert_same_rows(result, brute_force(rows, 50))


@pytest.mark.parametrize("window", [1, 12, 50])
def test_handles_overlapping_duplicates_and_edge_cases(spark, window):
    rng = random.Random(window)
    source_words = random_words(1, 600)
    passages = (
        source_words[start : start + rng.randint(30, 90)]
        for start in rng.choices(range(550), k=120)
    )
    rows = [
        (i - 20, rng.choice(" \n\t").join([*next(passages), *next(passages)]))
        for i in range(60)
    ]
    rows += (
        edge_case_rows(100)
        + edge_case_rows(2**62)
        + [(70, text(2, 80))] * 2
        + [(71, text(2, 80).upper())]
    )
    assert_same_rows(
        remove_copied_passages(create_documents_df(spark, rows), window),
        brute_force(rows, window),
    )


def test_handles_corpus_without_anchors(spark):
    rows = [(1, "ka  lo"), (2, None)]
    assert_same_rows(
        remove_copied_passages(create_documents_df(spark, rows)),
        [(1, 2, 0, "ka lo"), (2, 0, 0, "")],
    )


def test_handles_empty_input(spark):
    assert remove_copied_passages(create_documents_df(spark, [])).collect() == []
