"""Tests for the queries on the sample tables, checked against brute-force implementations and ground-truth labels."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cartatlas.llm import inputs, queries
from cartatlas.llm.kneser_ney import KneserNeyModel
from cartatlas.llm.quality import evaluate_quality
from cartatlas.llm.secret_scan import PATTERN_KINDS
from cartatlas.llm.selection import filter_by_ids
from cartatlas.llm.tokens import default_tokenizer_file
from cartatlas.sources.tables import table_path
from tests.llm import (
    test_near_duplicates,
    test_neighbours,
    test_substrings,
    test_suffixes,
)
from tests.llm.test_packing import sequence_lengths
from tests.llm.test_secret_scan import find_pattern_spans
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def table(sample_dir):
    def read_rows(table_name, *columns):
        return [
            tuple(row.values())
            for row in pq.read_table(table_path(sample_dir, table_name))
            .select(columns)
            .to_pylist()
        ]

    return read_rows


@pytest.fixture(scope="module")
def texts(table):
    return table("documents", "doc_id", "text")


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_substring_dedup(spark, sample_dir, texts):
    expected = [
        (*fields, sha256(deduplicated.encode()))
        for *fields, deduplicated in test_substrings.brute_force(texts, 50)
    ]
    assert_same_rows(queries.substring_dedup(spark, sample_dir), expected)


def test_suffix_array_dedup(spark, sample_dir, texts):
    reference_rows = test_suffixes.brute_force(texts, 100)
    expected = [
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in reference_rows
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, sample_dir), expected)


def test_minhash_dedup(spark, sample_dir, texts):
    assert_same_rows(
        queries.minhash_dedup(spark, sample_dir),
        test_near_duplicates.brute_force(texts, 3, 85),
    )


def test_vector_search(spark, sample_dir, table):
    rows = table("embeddings", "vec_id", "embedding")
    expected = test_neighbours.brute_force(
        [row for row in rows if row[0] % 50 == 0], rows, 5
    )
    assert_same_rows(queries.vector_search(spark, sample_dir), expected)


def test_secret_scan(spark, sample_dir, texts):
    for row, (doc_id, body) in zip(
        sorted(queries.secret_scan(spark, sample_dir).collect()),
        sorted(texts),
        strict=True,
    ):
        spans = ["{}:{}:{}".format(*span) for span in find_pattern_spans(body)]
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in PATTERN_KINDS
        )
        assert row[:5] == (doc_id, *counts, sha256(",".join(spans).encode()))
        assert [
            span for span in row.spans.split(",") if span.startswith(PATTERN_KINDS)
        ] == spans


def test_sequence_packing(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    chunks = queries.sequence_packing(spark, sample_dir).collect()
    tokens_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(body, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, body in texts
    }
    assert all(
        zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        == chunk.ids_crc32
        for chunk in chunks
    )
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 1024
    assert (
        sum(map(len, tokens_by_doc.values()))
        == sum(lengths)
        > 0.98 * 1024 * len(lengths)
    )


def test_benchmark_decontamination(spark, sample_dir, table, texts):
    contaminated_ids = {
        doc_id
        for (item,) in table("benchmark", "text")
        for doc_id, body in texts
        if item.lower() in body.lower()
    }
    assert contaminated_ids
    result = queries.benchmark_decontamination(spark, sample_dir).collect()
    assert {row.doc_id for row in result if row.contaminated} == contaminated_ids


def test_licence_scan(spark, sample_dir, texts):
    ids_with_notice = {
        doc_id
        for doc_id, body in texts
        if "License" in body or "All rights reserved" in body
    }
    assert ids_with_notice
    assert {
        row.doc_id
        for row in queries.licence_scan(spark, sample_dir).collect()
        if row.licence
    } == ids_with_notice


def test_quality_classifier(spark, sample_dir, table):
    predictions = {
        row.doc_id: row.kept
        for row in queries.quality_classifier(spark, sample_dir).collect()
    }
    low_quality_preds, high_quality_preds = (
        [
            predictions[doc_id]
            for doc_id, label in table("labels", "doc_id", "quality")
            if label == target_label
        ]
        for target_label in (0, 1)
    )
    assert np.mean(high_quality_preds) > 0.95
    assert np.mean(low_quality_preds) < 0.2


def test_quality_classifier_generalises_to_held_out_documents(spark, larger_sample_dir):
    documents_df, labels_df = (
        inputs.read(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    # Split on the text hash so that all exact duplicates of a document fall in the same split.
    labels_df = labels_df.join(
        documents_df.selectExpr("doc_id", "crc32(text) % 2 = 0 AS is_held_out"),
        "doc_id",
    )
    model = KneserNeyModel.train(
        filter_by_ids(
            documents_df,
            labels_df.filter("NOT is_held_out AND quality = 1 AND toxic = 0"),
        )
    )
    result = (
        evaluate_quality(documents_df, model)
        .join(labels_df.filter("is_held_out"), "doc_id")
        .collect()
    )
    low_quality_preds, high_quality_preds = (
        [row.kept for row in result if row.quality == label] for label in (0, 1)
    )
    assert np.mean(high_quality_preds) > 0.95
    assert np.mean(low_quality_preds) < 0.2
