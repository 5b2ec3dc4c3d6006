"""Exact k-nearest-neighbour search by cosine similarity, using a block matrix join on int8-quantised vectors.

Each tile pairs one query block with one candidate block. Within a tile, the int8 product estimates each cosine with a
guaranteed error bound, which prunes nearly all pairs. The remaining pairs are rescored in double precision, and the
per-tile top-k lists are combined with a heap merge. Pruning never drops a true neighbour, so recall is 1.
"""

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartatlas.llm import arrays
from cartatlas.llm.shards import Shards, get_shard_bytes
from cartatlas.llm.texts import Columns, list_array

_TOP_K_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MAX_CODE = 127
_ROUNDING_TOLERANCE = 1e-5
_BATCH_ELEMENTS = 1 << 20
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class QuantisedVectors:
    """Quantised vectors of equal dimension. `scales` times `codes` approximates each unit vector to within `errors`."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> Self:
        """Quantise the rows of a matrix, dropping zero and non-finite vectors."""
        max_abs = np.abs(values).max(axis=1)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        # Scaling by a power of two preserves the cosine exactly and avoids overflow or underflow when squaring.
        max_abs, exponents = np.frexp(max_abs[is_valid])
        values = np.ldexp(values[is_valid], -exponents[:, None])
        norms = np.sqrt((values * values).sum(axis=1))
        steps = max_abs / _MAX_CODE
        codes = np.rint(values / steps[:, None]).astype(np.int8)
        errors = np.linalg.norm(values - codes * steps[:, None], axis=1) / norms
        return cls(
            ids[is_valid],
            values,
            norms,
            codes,
            (steps / norms).astype(np.float32),
            errors.astype(np.float32),
        )

    def cosine_bounds(self, rows: slice, other: Self) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the cosine similarity between `rows` and every vector in `other`."""
        # NumPy matrix multiplication is only fast in floating point; float32 is exact for integer sums up to 2**24.
        exact_dtype = (
            np.float32 if self.codes.shape[1] * _MAX_CODE**2 < 2**24 else np.float64
        )
        estimates = self.codes[rows].astype(exact_dtype) @ other.codes.T.astype(
            exact_dtype
        )
        estimates *= self.scales[rows, None] * other.scales
        row_errors = self.errors[rows, None]
        error_bound = (1 + row_errors) * other.errors + (
            row_errors + _ROUNDING_TOLERANCE
        )
        return estimates - error_bound, estimates + error_bound

    def cosines(
        self, rows: np.ndarray, other: Self, other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity of row pairs in double precision. Identical vectors get identical scores."""
        batches = arrays.batch_slices(
            np.full(len(rows), self.values.shape[1]), _BATCH_ELEMENTS
        )
        dot_products = (
            (self.values[rows[batch]] * other.values[other_rows[batch]]).sum(axis=1)
            for batch in batches
        )
        return arrays.concat_or_empty(dot_products, np.float64) / (
            self.norms[rows] * other.norms[other_rows]
        )


def _quantise_block(block: pa.Table, dimension: int) -> QuantisedVectors:
    block = block.filter(
        pc.equal(pc.list_value_length(block["embedding"]), dimension)
    ).sort_by("vec_id")
    values = (
        pc.list_flatten(block["embedding"])
        .cast(pa.float64())
        .to_numpy()
        .reshape(-1, dimension)
    )
    return QuantisedVectors.of(block["vec_id"].to_numpy(), values)


def _top_k_in_tile(
    queries: QuantisedVectors, candidates: QuantisedVectors, k: int
) -> Iterator[Columns]:
    effective_k = min(k, len(candidates.ids))
    for batch in (
        arrays.batch_slices(
            np.full(len(queries.ids), len(candidates.ids)), _BATCH_ELEMENTS
        )
        if effective_k
        else ()
    ):
        lower, upper = queries.cosine_bounds(batch, candidates)
        is_self_match = queries.ids[batch, None] == candidates.ids
        lower[is_self_match] = -np.inf
        rows, columns = np.nonzero(
            (upper >= np.partition(lower, -effective_k, axis=1)[:, [-effective_k]])
            & ~is_self_match
        )
        rows += batch.start
        scores = queries.cosines(rows, candidates, columns)
        run_starts, counts = arrays.find_runs(rows)
        counts = np.minimum(counts, k)
        top_indices = np.lexsort((-scores, rows))[
            arrays.concat_ranges(run_starts, counts)
        ]
        top_k_lists = (
            list_array(counts, values)
            for values in (candidates.ids[columns[top_indices]], scores[top_indices])
        )
        yield queries.ids[rows[run_starts]], *top_k_lists


def _merge_top_k(tile_results: pa.Table, k: int) -> Columns:
    tile_results = tile_results.sort_by("query_id")
    rows = zip(
        *(tile_results[name].to_pylist() for name in ("query_id", "vec_ids", "scores")),
        strict=True,
    )
    merged = []
    for query_id, query_rows in itertools.groupby(rows, lambda row: row[0]):
        hits = (zip(ids, scores, strict=True) for _, ids, scores in query_rows)
        ranked_hits = heapq.merge(*hits, key=lambda hit: (-hit[1], hit[0]))
        merged += [
            (query_id, rank, *hit)
            for rank, hit in enumerate(itertools.islice(ranked_hits, k), 1)
        ]
    return list(zip(*merged, strict=True))


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the rows with an id and a non-empty embedding, their count, and their estimated in-memory bytes."""
    df = df.filter("vec_id IS NOT NULL AND size(embedding) > 0").selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    )
    row_count, element_count = df.agg(F.count("*"), F.sum(F.size("embedding"))).first()
    return df, row_count, 8 * (element_count or 0) + _ENTRY_BYTES * row_count


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` candidates per query by cosine similarity: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own id, and returns fewer than `k` rows
    if there are too few candidates. Ties are broken by the smaller id.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or contain a null or non-finite value.
    Any dimension is supported, but only vectors of equal dimension are compared. A duplicate candidate can match once
    per row, and queries with the same id share one result list. Other columns are ignored, and an empty input produces
    an empty result.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    spark = candidates.sparkSession
    (queries, query_count, query_bytes), (candidates, _, candidate_bytes) = (
        _prepare_vectors(queries),
        _prepare_vectors(candidates),
    )
    candidate_shards = Shards.for_size(spark, candidate_bytes)
    query_shards = Shards(
        max(1, math.ceil(query_bytes / get_shard_bytes(spark))), query_bytes
    )

    def replicate_to_tiles(
        df: DataFrame,
        shards: Shards,
        stride: int,
        other_shards: Shards,
        other_stride: int,
    ) -> DataFrame:
        first_tile = shards.column("vec_id") * stride
        tiles = F.sequence(
            first_tile,
            first_tile + (other_shards.count - 1) * other_stride,
            F.lit(other_stride),
        )
        return df.withColumn("shard", F.explode(tiles))

    def search_tile(
        _: int, query_block: pa.Table, candidate_block: pa.Table
    ) -> Iterator[Columns]:
        for dimension in pc.unique(
            pc.list_value_length(query_block["embedding"])
        ).to_pylist():
            yield from _top_k_in_tile(
                *(
                    _quantise_block(block, dimension)
                    for block in (query_block, candidate_block)
                ),
                k,
            )

    blocks = replicate_to_tiles(
        queries.distinct(), query_shards, candidate_shards.count, candidate_shards, 1
    ), replicate_to_tiles(
        candidates, candidate_shards, 1, query_shards, candidate_shards.count
    )
    tile_results = Shards(
        query_shards.count * candidate_shards.count,
        query_shards.count * candidate_bytes,
    ).run(search_tile, _TOP_K_SCHEMA, *blocks)
    merge_shards = Shards.for_size(
        spark, query_count * candidate_shards.count * k * _ENTRY_BYTES
    )
    return merge_shards.run(
        lambda _, table: [_merge_top_k(table, k)],
        _RESULT_SCHEMA,
        tile_results.select("*", merge_shards.column("query_id")),
    )
