"""A multi-index Hamming join (Norouzi, Punjani and Fleet, 2012) on signatures with one byte per symbol.

By the pigeonhole principle, two signatures that differ in at most r symbols and are split into more than r / (e + 1)
chunks differ in at most e symbols of some chunk. For every choice of e mismatched positions in a chunk, an index is
keyed on the chunk's remaining symbols, so every such pair shares a bucket in at least one index.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartatlas.llm import arrays, census
from cartatlas.llm.shards import BLOCKS_SCHEMA, Shards
from cartatlas.llm.texts import Columns, Texts, list_array
from cartatlas.workspace import materialize_with_metrics

CANDIDATES_SCHEMA = "shard int, doc_id long, partners array<long>"
TILE_SIZE = 1024

_BUCKET_MEMBERS_SCHEMA = "bucket long, doc_id long, company long"
_INDEX_BITS = 12
_KEY_BYTES = 32
_STEP_PAIRS = 1 << 13


def _to_signature_matrix(table: pa.Table) -> np.ndarray:
    column = table["signature"].combine_chunks()
    return Texts.from_arrow(np.arange(len(column)), column).data.reshape(
        len(column), -1
    )


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of booleans into 64-bit words, returning an array of shape (words, rows)."""
    packed = np.zeros((len(flags), -(-flags.shape[1] // 64) * 8), np.uint8)
    packed[:, : -(-flags.shape[1] // 8)] = np.packbits(flags, axis=1)
    return np.ascontiguousarray(packed.view(np.uint64).T)


class MultiIndex:
    """Hash indexes for finding all pairs of signatures of length `num_symbols` within Hamming distance `radius`."""

    def __init__(
        self,
        num_symbols: int,
        radius: int,
        chunk_errors: int = 1,
        tile_side: int = TILE_SIZE,
    ):
        self.radius, self.tile_side = radius, tile_side
        chunks = np.array_split(
            np.arange(num_symbols), radius // (chunk_errors + 1) + 1
        )
        if len(chunks[-1]) <= chunk_errors:
            raise ValueError("The radius is too large for signatures of this length.")
        self._indexes = [
            positions
            for chunk in chunks
            for positions in itertools.combinations(chunk, len(chunk) - chunk_errors)
        ]
        if len(self._indexes) > 1 << _INDEX_BITS:
            raise ValueError("This many errors per chunk would take too many indexes.")
        self._masks = _pack_bits(
            np.array(
                [
                    np.isin(np.arange(num_symbols), positions)
                    for positions in self._indexes
                ]
            )
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's bucket key in every index. The low bits of a key store the index number."""
        symbol_hashes = arrays.mix64(signatures + 256 * np.arange(signatures.shape[1]))
        starts = arrays.lengths_to_offsets(
            np.array([len(positions) for positions in self._indexes])
        )[:-1]
        sums = np.add.reduceat(
            symbol_hashes[:, np.concatenate(self._indexes)], starts, axis=1
        )
        return sums << _INDEX_BITS | np.arange(len(self._indexes), dtype=np.uint64)

    def _buckets_of(self, table: pa.Table) -> np.ndarray:
        return np.concatenate(
            [
                self.buckets(batch)
                for batch in np.array_split(
                    _to_signature_matrix(table), len(table) // 1024 + 1
                )
            ]
        )

    def members(self, signatures_df: DataFrame, row_count: int) -> DataFrame:
        """Return one row per member of each `bucket` that contains multiple documents.

        `signatures_df` has `row_count` rows of `doc_id` and `signature`. The output column `company` is a centrality
        measure: the number of other members, summed over all of the document's buckets.
        """
        shards = Shards.for_size(
            signatures_df.sparkSession, row_count * len(self._indexes) * _KEY_BYTES
        )
        signatures_df = signatures_df.select(
            "doc_id", "signature", shards.column("doc_id")
        )

        def emit_bucket_counts(shard: int, table: pa.Table) -> Iterator[Columns]:
            yield census.emit_key_counts(shards, shard, self._buckets_of(table).ravel())

        def emit_shared_buckets(
            _: int, table: pa.Table, totals: pa.Table
        ) -> Iterator[Columns]:
            buckets = self._buckets_of(table)
            collision_counts = (
                census.KeyTotals(totals).count(buckets.ravel()).reshape(buckets.shape)
                - 1
            )
            rows, indexes = np.nonzero(collision_counts)
            yield buckets[rows, indexes].view(np.int64), table["doc_id"].to_numpy()[
                rows
            ], collision_counts.sum(axis=1)[rows]

        return shards.run(
            emit_shared_buckets,
            _BUCKET_MEMBERS_SCHEMA,
            signatures_df,
            census.find_repeated_keys(
                shards, shards.run(emit_bucket_counts, BLOCKS_SCHEMA, signatures_df)
            ),
        )

    def close_pairs(
        self, members_df: DataFrame, signatures_df: DataFrame, row_bytes: float
    ) -> tuple[Shards, DataFrame]:
        """Find all unique pairs in `members_df` that are within the radius and have different `group` values.

        Returns the shards and a DataFrame with `CANDIDATES_SCHEMA`. In each bucket, members outside the largest group
        are compared with all members, in tiles of bounded size. A document gets one row in every shard where it is
        part of a pair; `row_bytes` is its estimated size there.
        """
        bucket_sizes_df = (
            members_df.groupBy("bucket", "group")
            .count()
            .groupBy("bucket")
            .agg(
                F.sum("count").alias("size"),
                F.max(F.struct("count", "group")).alias("largest"),
            )
            .filter("size > largest.count")
            .selectExpr(
                "bucket",
                "size",
                "largest.group AS largest",
                f"ceil((size - largest.count) / {self.tile_side}) AS down",
                f"ceil(size / {self.tile_side}) AS across",
            )
        )
        multi_group_buckets_df, metrics = materialize_with_metrics(
            bucket_sizes_df, tile_rows=F.expr("sum(size * down)")
        )
        shards = Shards.for_size(
            members_df.sparkSession, (metrics["tile_rows"] or 0) * row_bytes, scale=4
        )

        def assign_tiles(
            is_probe: bool, start: Column, step: Column, count: Column
        ) -> Column:
            tile_ids = F.sequence(start, start + (count - 1) * step, step)
            return F.transform(
                tile_ids,
                lambda tile_id: F.struct(
                    tile_id.alias("tile"), F.lit(is_probe).alias("asks")
                ),
            )

        grid_rows = F.col("down")
        grid_cols = F.col("across")
        doc_hash = F.xxhash64("doc_id")
        outside_largest = F.col("group") != F.col("largest")
        row_tiles = assign_tiles(
            True, F.pmod(doc_hash, grid_rows) * grid_cols, F.lit(1), grid_cols
        )
        column_tiles = assign_tiles(
            False, F.pmod(doc_hash, grid_cols), grid_cols, grid_rows
        )
        tiled_df = (
            members_df.join(multi_group_buckets_df, "bucket")
            .join(signatures_df.select("doc_id", "signature"), "doc_id")
            .select(
                "bucket",
                "doc_id",
                "group",
                "signature",
                outside_largest.alias("is_outsider"),
                F.inline(
                    F.when(
                        outside_largest, F.concat(row_tiles, column_tiles)
                    ).otherwise(column_tiles)
                ),
            )
        )
        return shards, shards.run(
            self._compare_tiles,
            CANDIDATES_SCHEMA,
            tiled_df.select("*", shards.column("bucket", "tile")),
        )

    def _is_first_meeting(
        self, mismatches: np.ndarray, indexes: np.ndarray
    ) -> np.ndarray:
        """Flag the pairs that share no bucket in an earlier index, given their bitmasks of mismatched symbols."""
        is_first = np.ones(len(indexes), bool)
        pending = np.arange(len(indexes))
        for index in range(len(self._indexes)):
            if not len(pending := pending[indexes[pending] > index]):
                break
            is_first[pending] = (mismatches[:, pending] & self._masks[:, [index]]).any(
                axis=0
            )
            pending = pending[is_first[pending]]
        return is_first

    def _compare_tiles(self, shard: int, table: pa.Table) -> Iterator[Columns]:
        table = table.sort_by(
            [(name, "ascending") for name in ("bucket", "tile", "asks")]
        )
        column_names = ("bucket", "tile", "asks", "doc_id", "group", "is_outsider")
        bucket, tile, is_probe, ids, group, outside_largest = (
            table[name].to_numpy() for name in column_names
        )
        signatures, (tile_starts, tile_sizes) = _to_signature_matrix(
            table
        ), arrays.find_runs(bucket, tile)
        probe_rows = np.flatnonzero(is_probe)
        probe_tiles = arrays.segment_ids(tile_sizes)[is_probe]
        starts = tile_starts[probe_tiles]
        counts = np.add.reduceat(~is_probe, tile_starts)[probe_tiles]
        pairs = [np.empty((2, 0), np.int64)]
        for batch in arrays.batch_slices(counts, _STEP_PAIRS):
            left = np.repeat(probe_rows[batch], counts[batch])
            right = arrays.concat_ranges(starts[batch], counts[batch])
            is_candidate = (group[left] != group[right]) & (
                ~outside_largest[right] | (ids[left] < ids[right])
            )
            left = left[is_candidate]
            right = right[is_candidate]
            mismatches = _pack_bits(
                signatures.take(left, axis=0) != signatures.take(right, axis=0)
            )
            matches = np.flatnonzero(
                np.bitwise_count(mismatches).sum(axis=0) <= self.radius
            )
            matches = matches[
                self._is_first_meeting(
                    mismatches[:, matches], bucket[left[matches]] % (1 << _INDEX_BITS)
                )
            ]
            pairs.append(ids[np.stack([left[matches], right[matches]])])
        left, right = np.concatenate(pairs, axis=1)
        doc_ids = arrays.distinct(np.concatenate([left, right]))
        order = np.argsort(left)
        candidate_counts = np.diff(
            np.searchsorted(left[order], doc_ids), append=len(left)
        )
        yield np.full(len(doc_ids), shard), doc_ids, list_array(
            candidate_counts, right[order]
        )
