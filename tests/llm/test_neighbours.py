"""Tests for quantised nearest-neighbour search, checked against brute force."""

import math

import numpy as np
import pyarrow as pa

from cartatlas.llm.neighbours import QuantisedVectors, nearest_neighbours
from cartatlas.llm.shards import SHARD_BYTES_CONF
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows


def create_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def brute_force(queries, candidates, k):
    def filter_valid_vectors(rows):
        nonzero_rows = (
            (vec_id, v) for vec_id, v in rows if vec_id is not None and v and any(v)
        )
        return [
            (vec_id, v)
            for vec_id, v in nonzero_rows
            if np.isfinite(np.array(v, float)).all()
        ]

    candidates = filter_valid_vectors(candidates)
    for query_id, query in filter_valid_vectors(queries):
        eligible = (
            (vec_id, v)
            for vec_id, v in candidates
            if vec_id != query_id and len(v) == len(query)
        )
        ranked = sorted(
            (-float(np.dot(query, v)) / math.hypot(*query) / math.hypot(*v), vec_id)
            for vec_id, v in eligible
        )
        yield from (
            (query_id, rank, vec_id, -neg_cosine)
            for rank, (neg_cosine, vec_id) in enumerate(ranked[:k], 1)
        )


def test_cosine_bounds_are_valid_and_tight():
    rng = np.random.default_rng(0)
    vectors = rng.standard_t(2, (200, 64)) * 10.0 ** rng.integers(-200, 200, (200, 1))
    quantised = QuantisedVectors.of(np.arange(200), vectors)
    lower, upper = quantised.cosine_bounds(slice(None), quantised)
    rows, columns = np.indices((200, 200)).reshape(2, -1)
    exact = quantised.cosines(rows, quantised, columns).reshape(200, 200)
    assert ((lower <= exact) & (exact <= upper) & (upper - lower < 0.1)).all()


def test_multi_tile_search_handles_ties_near_ties_and_invalid_vectors(spark, configure):
    configure({SHARD_BYTES_CONF: "20000"})
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 16))
    vectors[100:200] = vectors[100]
    vectors[200:240] = vectors[200] + rng.normal(size=(40, 16)) * 1e-3
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [None, *[1.0] * 15],
        [math.nan] * 16,
        [math.inf] * 16,
        [1.0, 2.0],
        [2.0, 1.0],
        [3.0],
    ]
    rows = [
        *enumerate(vectors.tolist()),
        *enumerate(edge_cases, 300),
        (None, [1.0] * 16),
        (7, vectors[7].tolist()),
    ]
    queries = rows[:300:2] + rows[300:-1]
    result_df = nearest_neighbours(
        create_vectors_df(spark, queries * 2), create_vectors_df(spark, rows)
    )
    assert_same_rows(result_df, brute_force(queries, rows, 5))


def test_handles_empty_inputs(spark):
    vectors_df = create_vectors_df(spark, [(1, [1.0])])
    empty_df = create_vectors_df(spark, [])
    assert (
        nearest_neighbours(vectors_df, empty_df).collect()
        == nearest_neighbours(empty_df, vectors_df).collect()
        == []
    )
