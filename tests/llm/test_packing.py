"""Tests for tokenisation, packing pattern planning and the document-to-sequence round trip."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartatlas.llm.cutting_stock import solve_knapsack, plan_patterns
from cartatlas.llm.packing import assemble_sequences, pack
from cartatlas.llm.texts import Texts
from cartatlas.llm.tokens import (
    CachingEncoder,
    default_tokenizer_file,
    tokenize_and_chunk,
)
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


def sequence_lengths(chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


def test_caching_encoder_matches_full_text_encoding(tokenizer):
    rng = random.Random(0)
    fragments = [
        *"   \n\t\u00a0\u2003\x85",
        "a",
        "the",
        "'s",
        "'",
        "é",
        "😀",
        "7",
        "<|endoftext|>",
    ]
    strings = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)
    ]
    token_ids, offsets = CachingEncoder(tokenizer.to_str()).encode(
        Texts.from_arrow(np.arange(len(strings)), pa.array(strings))
    )
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(strings, add_special_tokens=False)
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_knapsack_returns_best_value_per_capacity():
    best_values, _ = solve_knapsack(np.array([0, 0, 3, 5, 0, 0, 0, 11.5]))
    assert best_values.tolist() == [0, 0, 3, 5, 6, 8, 10, 11.5]


def test_column_generation_finds_optimum_missed_by_greedy_packing():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(plan_patterns(histogram, 100, max_pricings=0).values()) == 1100
    assert sum(plan_patterns(histogram, 100).values()) == 900


@pytest.mark.parametrize("most", [3, 10**11])
def test_patterns_cover_histogram_exactly(most):
    rng = random.Random(most)
    histogram = {
        length: rng.randint(1, most) for length in rng.sample(range(1, 129), 90)
    }
    packed_counts = Counter()
    for pattern, repeats in plan_patterns(histogram, 128).items():
        assert sum(length * count for length, count in pattern) <= 128
        packed_counts.update({length: count * repeats for length, count in pattern})
    assert packed_counts == histogram


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [
        (doc_id, text(doc_id, doc_id % 70)) for doc_id in range(150)
    ] + edge_case_rows(200)
    packed_df = pack(tokenize_and_chunk(create_documents_df(spark, rows), 96), 96)
    chunks = packed_df.collect()
    sequences = sorted(assemble_sequences(packed_df, 96, pad_id=9).collect())
    lengths = sequence_lengths(chunks)
    assert lengths == [row.n_tokens for row in sequences]
    assert [len(row.ids) // 4 for row in sequences] == [
        n if n.bit_count() == 1 else 96 for n in lengths
    ]
    assert len(lengths) <= sum(lengths) / 96 + 3
    restored = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(restored[chunk.doc_id])
        token_ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        restored[chunk.doc_id] += token_ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    encodings = {
        doc_id: tokenizer.encode(body or "", add_special_tokens=False)
        for doc_id, body in rows[:-1]
    }
    assert restored == {
        doc_id: [*encoding.ids, 0] for doc_id, encoding in encodings.items()
    }
    assert all(chunk.doc_tokens == len(restored[chunk.doc_id]) for chunk in chunks)


def test_packs_duplicate_chunks_independently_of_partitioning(spark):
    rows = [(i % 40, 0, 3, -1) for i in range(100)] + [
        (None, None, 7, -1),
        (1, 5, None, -1),
        (1, 5, 0, -1),
    ]
    chunks_df = with_conflicting_columns(
        create_df(
            spark, rows, "doc_id bigint, start bigint, length bigint, offset bigint"
        )
    )
    packed_rows = pack(chunks_df, 10).collect()
    assert sorted(sequence_lengths(packed_rows)) == [9] * 33 + [10]
    assert_same_rows(pack(chunks_df.repartition(4), 10), packed_rows)
    with pytest.raises(ValueError, match="from 1 to 5"):
        pack(chunks_df, 5)


def test_handles_empty_input(spark):
    assert (
        assemble_sequences(
            pack(tokenize_and_chunk(create_documents_df(spark, [])))
        ).collect()
        == []
    )
