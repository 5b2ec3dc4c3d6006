"""Tests for the Hamming join and near-duplicate grouping, checked against all-pairs comparison."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartatlas.llm import minhash
from cartatlas.llm.components import connected_components
from cartatlas.llm.hamming import MultiIndex
from cartatlas.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from cartatlas.llm.shards import SHARD_BYTES_CONF
from cartatlas.workspace import materialize
from tests.llm.corpora import create_documents_df, edge_case_rows, random_words
from tests.support import assert_same_rows, create_df


def brute_force(rows, shingle_size, threshold_percent):
    def extract_shingles(body):
        words = re.findall(rb"\S+", (body or "").encode().lower())
        return {
            b" ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles_by_id = dict(
        sorted(
            (
                (doc_id, extract_shingles(body))
                for doc_id, body in rows
                if doc_id is not None
            ),
            key=lambda item: len(item[1]),
        )
    )
    groups = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles_by_id.items(), 2
    ):
        passes_size_filter = left and 100 * len(left) >= threshold_percent * len(right)
        if passes_size_filter and (100 + threshold_percent) * len(
            left & right
        ) >= threshold_percent * (len(left) + len(right)):
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
    return [
        (doc_id, len(shingles_by_id[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def test_signature_distances_match_distribution_assumed_by_radius():
    shingles = np.random.default_rng(0).integers(
        2**63, size=(400, 200), dtype=np.uint64
    )
    left_signatures, right_signatures = (
        minhash.compute_signatures(list(subset), 144, 8)
        for subset in (shingles[:, :185], shingles[:, 15:])
    )
    distances = (left_signatures != right_signatures).sum(axis=1)
    assert distances.mean() == pytest.approx(144 * 0.15, rel=0.05)
    assert distances.std() == pytest.approx((144 * 0.15 * 0.85) ** 0.5, rel=0.15)
    assert distances.max() <= minhash.compute_hamming_radius(0.85, 144, 8, 1e-4) == 39


@pytest.mark.parametrize("chunk_errors", [0, 2])
def test_hamming_join_returns_each_pair_within_radius_once(spark, chunk_errors):
    signatures = np.random.default_rng(0).choice(
        np.array([0, 0, 0, 0, 1, 255], np.uint8), (150, 20)
    )
    signatures_df = spark.createDataFrame(
        pa.table({"doc_id": range(150), "signature": list(map(bytes, signatures))})
    )
    index = MultiIndex(20, radius=6, chunk_errors=chunk_errors, tile_side=16)
    members_df = materialize(index.members(signatures_df, 150)).withColumn(
        "group", F.least("doc_id", F.lit(99))
    )
    _, pairs_df = index.close_pairs(members_df, signatures_df, 20)
    pairs = [
        sorted((row.doc_id, neighbour_id))
        for row in pairs_df.collect()
        for neighbour_id in row.partners
    ]
    pairs_within_radius = np.argwhere(
        np.triu((signatures[:, None] != signatures).sum(axis=2) <= 6, 1)
    ).tolist()
    assert len(pairs) > 100
    assert sorted(pairs) == [pair for pair in pairs_within_radius if pair[0] < 99]


def test_connected_components_with_multiple_contraction_rounds(spark, configure):
    configure({SHARD_BYTES_CONF: "1500"})
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, node) for node in range(1001, 1200)]
        + [(-1, -1)]
    )
    components_df = connected_components(
        create_df(spark, edges, "source bigint, target bigint")
    )
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(summary_df, [(0, 300, 301), (1000, 1199, 200), (-1, -1, 1)])


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_handles_transitive_chains_clusters_borderline_pairs_and_edge_cases(
    spark, width, percent
):
    rng = random.Random(width)
    source_words = random_words(1, 600)
    chain = [source_words[start : start + 120] for start in range(0, 400, 7)]
    cluster = [
        [word if rng.random() > 0.02 else f"x{n}" for word in random_words(2, 150)]
        for n in range(120)
    ]
    unique_words = [f"w{i}" for i in range(300)]
    starts_and_sizes = (0, 100), (0, percent), (150, 100), (150, percent - 1)
    borderline = [
        unique_words[start : start + size + width - 1]
        for start, size in starts_and_sizes
    ]
    bodies = [
        *map(" ".join, chain + cluster + cluster[:9] + borderline),
        "Ka  LO",
        "ka\nlo",
        "lo ka",
        "É",
        "é",
    ]
    rows = [
        *zip(rng.sample(range(-500, 500), len(bodies)), bodies, strict=True),
        *edge_case_rows(1000),
        *edge_case_rows(2**62),
    ]
    rows += [rows[0], (rows[1][0], "short")]
    result_df = group_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(width, percent / 100)
    )
    assert_same_rows(result_df, brute_force(rows, width, percent))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "ka"), (3, "lo"), (4, "ka")]])
def test_handles_empty_input_or_only_exact_duplicates(spark, rows):
    assert_same_rows(
        group_near_duplicates(create_documents_df(spark, rows)),
        brute_force(rows, 5, 80),
    )
