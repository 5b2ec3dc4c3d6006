"""Tests for array helpers, word splitting, difference covers and sharding."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartatlas.llm import arrays, census
from cartatlas.llm.covers import PERFECT_COVERS, DifferenceCover
from cartatlas.llm.shards import (
    SHARD_BYTES_CONF,
    Shards,
    scatter_records,
    scatter_texts,
    gather_records,
    gather_documents,
    make_records,
)
from cartatlas.llm.texts import Texts
from cartatlas.llm.words import extract_words_from_strings, spaced_words

fast_settings = settings(deadline=None, max_examples=60, database=None)
edge_case_strings = st.lists(st.text("ab\x00é😀 \t\n\u00a0", max_size=40), max_size=6)


def make_texts(strings: list[str]) -> Texts:
    return Texts.from_arrow(np.arange(len(strings)), pa.array(strings, pa.string()))


@fast_settings
@given(st.lists(st.tuples(st.integers(-5, 30), st.integers(0, 8))))
def test_spans_to_mask_marks_union_of_spans(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = [
        any(start <= pos < start + length for start, length in spans)
        for pos in range(25)
    ]
    assert arrays.spans_to_mask(starts, starts + lengths, 25).tolist() == expected


@fast_settings
@given(edge_case_strings)
def test_word_hashes_match_iff_words_are_equal(strings):
    expected = [re.findall(r"[^ \t-\r]+", string) for string in strings]
    words = spaced_words(make_texts(strings))
    flat_words = list(itertools.chain(*expected))
    assert words.join_per_text(np.arange(len(words))).to_pylist() == [
        " ".join(doc_words).encode() for doc_words in expected
    ]
    assert (
        len(set(zip(flat_words, words.hashes, strict=True)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


def test_word_extraction_ignores_case_and_punctuation():
    words = extract_words_from_strings(
        ["“Ça VA”—très\u00a0bien, no. 7!", "ça va très bien no 7"]
    )
    assert words.hashes[:6].tolist() == words.hashes[6:].tolist()


@pytest.mark.parametrize("period", PERFECT_COVERS)
def test_common_shift_maps_any_two_positions_into_cover(period):
    cover, (left, right) = DifferenceCover(period), np.indices(
        (2 * period, 2 * period)
    ).reshape(2, -1)
    shift = cover.shift(left, right)
    assert (
        cover.holds(left + shift) & cover.holds(right + shift) & (shift < period)
    ).all()
    members = np.flatnonzero(cover.holds(np.arange(3 * period)))
    assert cover.count_before(members).tolist() == list(range(len(members)))


@fast_settings
@given(edge_case_strings)
def test_texts_round_trip_through_scatter_and_gather(strings):
    texts = make_texts(strings)
    _, blocks = scatter_texts(texts, Shards(3, 0).of(texts.ids))
    gathered = gather_documents(pa.table({"block": pa.array(blocks, pa.binary())}))
    assert gathered.to_arrow().to_pylist() == [string.encode() for string in strings]


@pytest.mark.parametrize(
    ("count", "shard_count"), [(0, 3), (1000, 3), (1000, 60), (1000, 10**7)]
)
def test_records_are_routed_to_correct_shard_across_block_sizes(count, shard_count):
    dtype = np.dtype([("key", np.int64), ("weight", np.float32)])
    shards = Shards(shard_count, 0)
    records = make_records(dtype, key=np.arange(count), weight=np.arange(count) / 2)
    blocks = pa.table(
        list(scatter_records(records, shards.of(records["key"]))), ["shard", "block"]
    )
    assert np.sort(gather_records(blocks, dtype)).tolist() == records.tolist()
    for row in range(0, len(blocks), 20):
        assert set(shards.of(gather_records(blocks.slice(row, 1), dtype)["key"])) == {
            blocks["shard"][row].as_py()
        }


def test_hot_key_counts_use_same_space_as_rare_key_counts():
    (_, hot_blocks), (_, rare_blocks) = (
        census.emit_key_counts(Shards(4, 0), 0, np.full(count, 7, np.uint64))
        for count in (100_000, 1)
    )
    assert hot_blocks.nbytes == rare_blocks.nbytes


def test_shard_count_scales_with_input_size(spark, configure):
    configure({SHARD_BYTES_CONF: "1000"})
    assert [Shards.for_size(spark, size).count for size in (0, 100, 10**6)] == [
        1,
        3,
        1000,
    ]
