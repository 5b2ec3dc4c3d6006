"""Tests for block-max WAND retrieval and benchmark contamination detection. All benchmark items are synthetic."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cartatlas.llm import arrays
from cartatlas.llm.decontamination import find_benchmark_items
from cartatlas.llm.wand import K1, B, BlockMaxIndex, inverse_document_frequency
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    random_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

BENCHMARK_ITEMS = [
    (number, text(number, 12 + number), text(100 + number, 6)) for number in range(30)
]
BENCHMARK_ITEMS += [
    (30, text(30, 200), text(130, 50)),
    (31, text(31, 20), None),
    (32, None, None),
    (33, "ka", "lo"),
    BENCHMARK_ITEMS[0],
]


def items(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "item_id bigint, question string, answer string")
    )


@pytest.mark.parametrize("threshold", [0.1, 0.5, 1.0])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 25)) % 200 for _ in range(70)]
    queries = [rng.zipf(1.3, 40) % 260 for _ in range(80)] + entries[::7]
    lengths = np.array(list(map(len, entries)))
    idf = inverse_document_frequency(
        pd.Series(Counter(word for entry in entries for word in set(entry))),
        len(entries),
    )
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = K1 * (1 - B + B * len(entry) / lengths.mean())
        weights = {
            word: idf[word] * tf * (K1 + 1) / (tf + length_norm)
            for word, tf in Counter(entry).items()
        }
        for query_id, words in enumerate(queries):
            if (
                score := sum(weights.get(word, 0) for word in set(words))
                / sum(weights.values())
            ) > threshold - 1e-9:
                expected[query_id, entry_id] = score
    index = BlockMaxIndex(np.concatenate(entries), lengths, idf, lengths.mean())
    terms = index.terms(np.concatenate(queries))
    query_ids = arrays.segment_ids(np.array(list(map(len, queries))))
    hits = list(
        zip(
            *index.retrieve(query_ids[terms >= 0], terms[terms >= 0], threshold),
            strict=True,
        )
    )
    assert len(hits) == len(expected)
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


def test_detects_only_injected_benchmark_items(spark):
    def make_document(doc_id, injected_text, prefix_length=70):
        return (
            doc_id,
            f"{text(1000 + doc_id, prefix_length)} {injected_text} {text(2000 + doc_id, 90)}",
        )

    edited_words = random_words(25, 37) + random_words(125, 6)
    edited_words[9], edited_words[20] = "other", "words"
    rows = [
        make_document(offset, " ".join(BENCHMARK_ITEMS[offset % 30][1:]), offset)
        for offset in range(140)
    ]
    expected = {offset: [offset % 30] for offset in range(140)} | {
        140: [25],
        141: [30],
        142: [31],
        143: [1, 2],
    }
    rows += [
        make_document(140, ", ".join(edited_words).replace("k", "K")),
        make_document(141, "\nAnswer: ".join(BENCHMARK_ITEMS[30][1:])),
    ]
    rows += [
        make_document(142, BENCHMARK_ITEMS[31][1]),
        make_document(143, " ".join(BENCHMARK_ITEMS[1][1:])),
        make_document(143, " ".join(BENCHMARK_ITEMS[2][1:])),
    ]
    clean_rows = [
        make_document(150, " ".join(sorted(edited_words))),
        make_document(151, BENCHMARK_ITEMS[0][1]),
        make_document(152, "ka lo"),
        *edge_case_rows(160),
    ]
    documents_df = create_documents_df(spark, rows + clean_rows)
    result = find_benchmark_items(
        documents_df, items(spark, [*BENCHMARK_ITEMS, (None, text(1150, 70), None)])
    ).collect()
    assert {
        row.doc_id: [match.item_id for match in row.matches]
        for row in result
        if row.matches
    } == expected
    assert len(result) == len(expected) + len(clean_rows) - 1
    assert [tuple(row.matches[0]) for row in result if row.doc_id == 142] == [
        (31, 1.0, 1.0, None)
    ]
    assert_same_rows(
        find_benchmark_items(
            documents_df, items(spark, BENCHMARK_ITEMS), index_words=500
        ),
        result,
    )


def test_handles_empty_inputs(spark):
    documents_df = create_documents_df(spark, [(1, ""), (2, None)])
    assert_same_rows(
        find_benchmark_items(documents_df, items(spark, [])), [(1, []), (2, [])]
    )
    assert_same_rows(
        find_benchmark_items(
            documents_df, items(spark, BENCHMARK_ITEMS[:1]), index_words=9
        ),
        [(1, []), (2, [])],
    )
    assert (
        find_benchmark_items(
            create_documents_df(spark, []), items(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
