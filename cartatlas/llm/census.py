"""Find duplicate keys in a sharded corpus.

Each shard emits a partial count per distinct key, the counts are summed by key, and the totals of duplicate keys are
sent back to the shards that contain them. A key is emitted at most once per shard, so hot keys do not cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cartatlas.llm.arrays import find_runs
from cartatlas.llm.shards import (
    BLOCKS_SCHEMA,
    Shards,
    scatter_records,
    gather_records,
    make_records,
)
from cartatlas.llm.texts import Columns

_TOTAL_DTYPE = np.dtype([("key", np.uint64), ("count", np.int64), ("first", np.int64)])
_PARTIAL_COUNT_DTYPE = np.dtype(
    [*_TOTAL_DTYPE.descr, ("check", np.uint64), ("shard", np.int32)]
)


def _group_by_key(
    keys: np.ndarray, check_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices that group equal (key, check hash) pairs, and the start and length of each group."""
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order], check_hashes[order])
    if (np.diff(keys[order[starts]]) == 0).any():
        order = np.lexsort((check_hashes, keys))
        starts, lengths = find_runs(keys[order], check_hashes[order])
    return order, starts, lengths


def emit_key_counts(
    shards: Shards,
    shard_id: int,
    keys: np.ndarray,
    doc_ids: np.ndarray | None = None,
    check_hashes: np.ndarray | None = None,
) -> Columns:
    """Count one shard's key occurrences and return the partial counts as blocks partitioned by key.

    `doc_ids` gives the document of each occurrence, and `check_hashes` extends the keys from 64 to 128 bits.
    """
    check_hashes = (
        np.zeros(len(keys), np.uint8) if check_hashes is None else check_hashes
    )
    order, starts, counts = _group_by_key(keys, check_hashes)
    min_doc_ids = 0 if doc_ids is None else np.minimum.reduceat(doc_ids[order], starts)
    unique_indices = order[starts]
    partial_counts = make_records(
        _PARTIAL_COUNT_DTYPE,
        key=keys[unique_indices],
        check=check_hashes[unique_indices],
        count=counts,
        first=min_doc_ids,
        shard=shard_id,
    )
    return scatter_records(partial_counts, shards.of(partial_counts["key"]))


def _reduce_key_counts(_: int, blocks: pa.Table) -> Iterator[Columns]:
    partial_counts = gather_records(blocks, _PARTIAL_COUNT_DTYPE)
    order, starts, lengths = _group_by_key(
        partial_counts["key"].copy(), partial_counts["check"].copy()
    )
    totals = np.repeat(np.add.reduceat(partial_counts["count"][order], starts), lengths)
    min_doc_ids = np.repeat(
        np.minimum.reduceat(partial_counts["first"][order], starts), lengths
    )
    is_duplicate = totals > 1
    duplicates = partial_counts.take(order[is_duplicate])
    yield scatter_records(
        make_records(
            _TOTAL_DTYPE,
            key=duplicates["key"],
            count=totals[is_duplicate],
            first=min_doc_ids[is_duplicate],
        ),
        duplicates["shard"],
    )


def find_repeated_keys(shards: Shards, partial_counts: DataFrame) -> DataFrame:
    """Sum the partial counts and return the totals of duplicate keys as blocks for `KeyTotals`."""
    return shards.run(_reduce_key_counts, BLOCKS_SCHEMA, partial_counts)


class KeyTotals:
    """Lookup of the corpus-wide count and minimum document ID for the keys of one shard."""

    def __init__(self, blocks: pa.Table):
        totals = gather_records(blocks, _TOTAL_DTYPE)
        totals = totals[~pd.Index(totals["key"]).duplicated()]
        self._keys = pd.Index(totals["key"].copy())
        # A missing key has index -1, which selects the defaults appended here.
        self._counts = np.append(totals["count"], 1)
        self._firsts = np.append(totals["first"], np.iinfo(np.int64).max)

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of each key in the whole corpus."""
        return self._counts[self._keys.get_indexer(keys)]

    def seen_before(self, keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return whether each key also occurs in a document with a lower ID than its entry in `doc_ids`."""
        return self._firsts[self._keys.get_indexer(keys)] < doc_ids
