"""Fixed-depth blockwise suffix sorting with a difference-cover sample (Kärkkäinen, 2007).

The suffixes at cover positions are ranked first. The rest are then sorted one lexicographic bucket at a time by
their leading bytes, with ties broken by the ranks of the two sample suffixes reached by a common shift. Only the
sample ranks and one bucket's sort keys are in memory at once; the full suffix array is never materialized.
"""

from collections.abc import Iterator

import numpy as np

from cartatlas.llm.arrays import spans_to_mask, uint64_windows
from cartatlas.llm.covers import DifferenceCover

BUCKET_SUFFIXES = 1 << 16

_COUNT_BATCH_SIZE = 1 << 20


def _refine_ties(
    suffixes: np.ndarray, is_group_start: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each group of tied suffixes by `keys` and split it where they differ. Modifies all three arrays in place."""
    splits = (keys[1:] != keys[:-1]) & ~is_group_start[1:]
    if not splits.any():
        return
    group_ids = np.cumsum(is_group_start)
    needs_sort = np.zeros(group_ids[-1] + 1, bool)
    needs_sort[group_ids[1:][splits]] = True
    rows = np.flatnonzero(needs_sort[group_ids])
    by_key = rows[np.argsort(keys[rows])]
    order = by_key[np.sort(group_ids[by_key] << 32 | np.arange(len(rows))) & 0xFFFFFFFF]
    suffixes[rows], keys[rows] = suffixes[order], keys[order]
    is_group_start[1:] |= keys[1:] != keys[:-1]


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.append(is_group_start[1:], True))


class SuffixSorter:
    """Sorts the suffixes starting in the given spans of `data` by their first `depth` bytes, which must exist."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        depth: int,
        bucket_size: int = BUCKET_SUFFIXES,
    ):
        self._limbs = uint64_windows(data)
        self._depth = depth
        self._bucket_size = bucket_size
        self._leads = data.astype(np.uint16) << 8
        if depth > 1:
            self._leads[:-1] |= data[1:]
        self._is_wanted = spans_to_mask(starts, ends, len(data))
        self._cover = cover = DifferenceCover(depth // 4)
        self._sample_depth = depth - cover.period + 1
        in_cover = np.tile(cover.is_member, len(data) // cover.period + 1)[: len(data)]
        self._ranks = self._rank_sample(
            in_cover & spans_to_mask(starts, ends + cover.period - 1, len(data))
        )

    def buckets(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array bucket by bucket, with a mask of the suffixes that differ from their predecessor."""
        for suffixes in self._unsorted_buckets(self._is_wanted):
            is_group_start = self._sort_by_bytes(suffixes, self._cover.period)
            self._sort_long_ties(suffixes, is_group_start)
            yield suffixes, is_group_start

    def _unsorted_buckets(self, mask: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the positions selected by `mask`, range-partitioned by their two-byte prefix."""
        batches = [
            slice(start, start + _COUNT_BATCH_SIZE)
            for start in range(0, len(mask) + 1, _COUNT_BATCH_SIZE)
        ]
        positions = np.concatenate(
            [
                (np.flatnonzero(mask[batch]) + batch.start).astype(np.uint32)
                for batch in batches
            ]
        )
        prefix_batches = [self._leads[batch][mask[batch]] for batch in batches]
        counts = sum(
            np.bincount(prefixes, minlength=1 << 16) for prefixes in prefix_batches
        )
        prefix_to_bucket = (np.cumsum(counts) - counts) // self._bucket_size
        prefix_to_bucket = prefix_to_bucket.astype(
            np.min_scalar_type(prefix_to_bucket[-1])
        )
        bucket_ids = np.concatenate(
            [prefix_to_bucket[prefixes] for prefixes in prefix_batches]
        )
        for bucket in np.unique(prefix_to_bucket[counts > 0]):
            yield positions[np.flatnonzero(bucket_ids == bucket)].astype(np.int64)

    def _bytes_at(self, suffixes: np.ndarray, offset: int, end: int) -> np.ndarray:
        """Pack up to eight bytes of each suffix, from `offset` to `end` (exclusive), into integer sort keys."""
        return self._limbs[offset:][suffixes].byteswap(inplace=True) >> 8 * max(
            offset + 8 - end, 0
        )

    def _sort_by_bytes(self, suffixes: np.ndarray, depth: int) -> np.ndarray:
        is_group_start = np.arange(len(suffixes)) == 0
        for offset in range(0, depth, 8):
            _refine_ties(
                suffixes, is_group_start, self._bytes_at(suffixes, offset, depth)
            )
        return is_group_start

    def _rank_sample(self, is_sample: np.ndarray) -> np.ndarray:
        ranks = np.zeros(self._cover.count_before(len(is_sample)), np.int32)
        rank_offset = 0
        for suffixes in self._unsorted_buckets(is_sample):
            is_group_start = self._sort_by_bytes(suffixes, self._sample_depth)
            ranks[self._cover.count_before(suffixes)] = rank_offset + np.cumsum(
                is_group_start
            )
            rank_offset += len(suffixes)
        return ranks

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs tied over one period by sample rank, then by remaining bytes. Returns -1, 0 or 1."""
        shift = self._cover.shift(left, right)
        left_rank, right_rank = (
            self._ranks[self._cover.count_before(side + shift)]
            for side in (left, right)
        )
        signs = np.sign(left_rank - right_rank)
        for offset in range(self._sample_depth, self._depth, 8):
            left_keys, right_keys = (
                self._bytes_at(side, offset, self._depth) for side in (left, right)
            )
            resolved = np.flatnonzero((left_keys != right_keys) & (signs == 0))
            signs[resolved] = np.where(
                left_keys[resolved] < right_keys[resolved], -1, 1
            )
        return signs

    def _sort_long_ties(self, suffixes: np.ndarray, is_group_start: np.ndarray) -> None:
        """Run three-way quicksort on all tied groups at once. Suffixes equal to their pivot need no further sorting."""
        rows = np.flatnonzero(_is_tied(is_group_start))
        while len(rows):
            tied_suffixes = suffixes[rows]
            start_mask = is_group_start[rows]
            group_starts = np.flatnonzero(start_mask)
            group_sizes = np.diff(group_starts, append=len(rows))
            pivots = np.repeat(
                tied_suffixes[group_starts + group_sizes // 2], group_sizes
            )
            non_pivots = np.flatnonzero(tied_suffixes != pivots)
            signs = np.zeros(len(rows), np.int32)
            signs[non_pivots] = self._compare(
                tied_suffixes[non_pivots], pivots[non_pivots]
            )
            _refine_ties(tied_suffixes, start_mask, signs)
            suffixes[rows], is_group_start[rows] = tied_suffixes, start_mask
            rows = rows[(signs != 0) & _is_tied(start_mask)]
