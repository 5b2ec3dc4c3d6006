"""Tests for suffix sorting and byte-level deduplication, checked against brute-force implementations."""

import random
import re

import numpy as np
import pytest

from cartatlas.llm.suffix_sort import SuffixSorter
from cartatlas.llm.suffixes import remove_repeated_bytes
from tests.llm.corpora import create_documents_df, edge_case_rows, text
from tests.support import assert_same_rows


def brute_force(rows, min_length):
    seen = set()
    for doc_id, data in sorted(
        (doc_id, (body or "").encode()) for doc_id, body in rows if doc_id is not None
    ):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (substring := data[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(substring)
        deduplicated = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ], deduplicated


@pytest.mark.parametrize("depth", [1, 2, 9, 30, 100, 250])
def test_concatenated_buckets_form_suffix_array(depth):
    rng = np.random.default_rng(depth)
    data = np.tile(rng.choice(np.array([0, 97, 255], np.uint8), 137), 30)
    data[rng.integers(len(data), size=25)] = 98
    starts = np.array([0, 2000])
    ends = np.array([1500, len(data) - depth + 1])
    buckets = list(SuffixSorter(data, starts, ends, depth, bucket_size=500).buckets())
    suffixes, is_group_start = map(np.concatenate, zip(*buckets, strict=True))
    prefixes = [data[pos : pos + depth].tobytes() for pos in suffixes]
    assert len(buckets) > 1
    assert sorted(suffixes) == [*range(1500), *range(2000, ends[1])]
    assert prefixes == sorted(prefixes)
    assert is_group_start.tolist() == [
        current != previous
        for current, previous in zip(prefixes, [None, *prefixes], strict=False)
    ]


@pytest.mark.parametrize("length", [7, 100])
def test_handles_overlapping_duplicates_and_edge_cases(spark, length):
    rng = random.Random(length)
    source_text = text(1, 900)
    passages = (
        source_text[start : start + rng.randint(80, 130)]
        for start in rng.choices(range(5000), k=160)
    )
    rows = [(i - 20, next(passages) + next(passages)) for i in range(80)]
    rows += (
        edge_case_rows(100)
        + [(2**62, text(9001, 20_000))]
        + [(70, text(2, 80))] * 2
        + [(71, "q" * 99), (72, "q" * 101)]
    )
    assert_same_rows(
        remove_repeated_bytes(create_documents_df(spark, rows), length),
        brute_force(rows, length),
    )


def test_handles_shared_boilerplate_with_varying_context(spark):
    rng = random.Random(0)
    boilerplate = text(3, 30)[:88]
    rows = [
        (doc_id, f"{rng.getrandbits(9):b}{boilerplate}{rng.getrandbits(9):b}")
        for doc_id in range(900)
    ]
    assert_same_rows(
        remove_repeated_bytes(create_documents_df(spark, rows)), brute_force(rows, 100)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    full_text = "".join(map(chr, range(20, 120)))
    rows = [(1, full_text[:50]), (1, full_text[50:]), (2, full_text), (3, None)]
    assert [
        row.removed
        for row in remove_repeated_bytes(create_documents_df(spark, rows)).collect()
    ] == [[]] * 4


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).collect() == []
