"""Exact substring deduplication with a sharded suffix array.

Suffixes that share their first `length` bytes must be sorted by the same task. They are therefore partitioned by
seed (minimizer): the short substring of those bytes with the lowest hash. Adjacent suffixes usually share a seed and
are shuffled as one text fragment; a fragment whose seed occurs only once in the corpus is not shuffled. Each shard
builds the suffix array of its fragments bucket by bucket (`suffix_sort`), which makes equal strings adjacent.
Hashes are only used for partitioning: duplicates are detected by comparing bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartatlas.llm import arrays, census
from cartatlas.llm.shards import (
    BLOCKS_SCHEMA,
    Shards,
    scatter_records,
    scatter_texts,
    gather_records,
    gather_documents,
    gather_texts,
    make_records,
)
from cartatlas.llm.suffix_sort import SuffixSorter
from cartatlas.llm.texts import Columns, Texts, list_array

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# A run of `count` consecutive suffixes in one document; `start` is a byte offset into the document's whole shard.
_RUN_DTYPE = np.dtype([("doc_id", np.int64), ("start", np.int64), ("count", np.int64)])

_SEED_BYTES = 32
_SLAB_BYTES = 1 << 16
_SINGLE_SUFFIXES = 1 << 16


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _deduplicate_fragments(
    fragments: Texts, keys: np.ndarray, is_duplicate: np.ndarray
) -> tuple[Texts, np.ndarray]:
    """Return each fragment's first occurrence and key, marking the suffixes of later ones in `is_duplicate`."""
    codes = fragments.to_arrow().dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    duplicates = fragments.ids[~is_first]
    is_duplicate[arrays.concat_ranges(duplicates["start"], duplicates["count"])] = True
    return fragments.take(np.flatnonzero(is_first)), keys[is_first]


def _find_marked_runs(
    is_marked: np.ndarray, texts: Texts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and length of each run of marked positions, split at text boundaries."""
    changes = np.flatnonzero(is_marked[1:] != is_marked[:-1]) + 1
    boundaries = arrays.distinct(np.concatenate([changes, texts.offsets]))
    marked = np.flatnonzero(is_marked[boundaries[:-1]])
    return (
        np.searchsorted(texts.offsets, boundaries[marked], "right") - 1,
        boundaries[marked],
        np.diff(boundaries)[marked],
    )


class _RepeatSearch:
    """The per-shard stages: count seeds, shuffle fragments, find duplicates and remove them from the documents."""

    def __init__(self, shards: Shards, length: int):
        self.shards, self.length = shards, length
        self.seed_bytes = min(_SEED_BYTES, (length + 1) // 2)
        self.crowd = max(shards.size // shards.count // (2 * length), 2)

    def _seeded_runs(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's runs of same-seed suffixes and their seed hashes, skipping suffixes that are too short."""
        last_starts = texts.offsets[1:] - self.length
        boundaries = arrays.distinct(np.concatenate([texts.offsets, last_starts + 1]))
        for offset in range(0, len(texts.data) - self.length + 1, _SLAB_BYTES):
            chunk = texts.data[offset : offset + _SLAB_BYTES + self.length - 1]
            prefixes = (
                arrays.uint64_windows(chunk)[: len(chunk) - self.seed_bytes + 1]
                & arrays.LOW_BYTE_MASKS[min(self.seed_bytes, 8)]
            )
            candidates = prefixes * arrays.GOLDEN_GAMMA >> 32 << 32 | np.arange(
                len(prefixes), dtype=np.uint64
            )
            seeds = _sliding_minimum(candidates, self.length - self.seed_bytes + 1)
            chunk_boundaries = (
                boundaries[
                    slice(*np.searchsorted(boundaries, [offset, offset + len(seeds)]))
                ]
                - offset
            )
            starts = arrays.distinct(
                np.concatenate([arrays.find_runs(seeds)[0], chunk_boundaries])
            )
            counts = np.diff(starts, append=len(seeds))
            rows = np.searchsorted(texts.offsets, offset + starts, "right") - 1
            is_valid = offset + starts <= last_starts[rows]
            runs = make_records(
                _RUN_DTYPE,
                doc_id=texts.ids[rows[is_valid]],
                start=offset + starts[is_valid],
                count=counts[is_valid],
            )
            seed_starts = (seeds[starts[is_valid]] & 0xFFFFFFFF).astype(np.int64)
            yield runs, arrays.hash_spans(
                chunk, seed_starts, np.full(len(seed_starts), self.seed_bytes)
            )

    def _fragments(self, texts: Texts, runs: np.ndarray) -> Texts:
        lengths = runs["count"] + self.length - 1
        return Texts(
            runs,
            arrays.lengths_to_offsets(lengths),
            texts.data[arrays.concat_ranges(runs["start"], lengths)],
        )

    def report_seeds(self, shard: int, documents: pa.Table) -> Iterator[Columns]:
        """Emit key counts for the shard's seed hashes."""
        seeds = arrays.concat_or_empty(
            (seeds for _, seeds in self._seeded_runs(gather_documents(documents))),
            np.uint64,
        )
        yield census.emit_key_counts(self.shards, shard, seeds)

    def deal_fragments(
        self, shard: int, documents: pa.Table, seed_totals: pa.Table
    ) -> Iterator[Columns]:
        """Route each fragment with a repeated seed to that seed's shard.

        Only the first occurrence of a fragment is sent; later ones are known duplicates and are emitted without their
        bytes. To avoid skew, the suffixes of a hot seed are partitioned individually by a hash of all `length` bytes.
        """
        texts = gather_documents(documents)
        totals = census.KeyTotals(seed_totals)
        is_duplicate = np.zeros(len(texts.data), bool)
        batches = []
        for runs, seeds in self._seeded_runs(texts):
            is_shared = totals.count(seeds) > 1
            batches.append(
                _deduplicate_fragments(
                    self._fragments(texts, runs[is_shared]),
                    seeds[is_shared],
                    is_duplicate,
                )
            )
        if not batches:
            return
        fragments, seeds = zip(*batches, strict=True)
        fragments, seeds = _deduplicate_fragments(
            Texts.concatenate(fragments), np.concatenate(seeds), is_duplicate
        )
        is_skewed = totals.count(seeds) > self.crowd
        yield scatter_texts(
            fragments.take(np.flatnonzero(~is_skewed)),
            self.shards.of(seeds[~is_skewed]),
        )
        yield from self._deal_singly(texts, fragments.ids[is_skewed], is_duplicate)
        rows, starts, counts = _find_marked_runs(is_duplicate, texts)
        duplicates = make_records(
            _RUN_DTYPE, doc_id=texts.ids[rows], start=starts, count=counts
        )
        yield scatter_texts(
            Texts(duplicates, np.zeros(len(duplicates) + 1, np.int64), texts.data[:0]),
            np.full(len(duplicates), shard),
        )

    def _deal_singly(
        self, texts: Texts, skewed_runs: np.ndarray, is_duplicate: np.ndarray
    ) -> Iterator[Columns]:
        for rows in arrays.batch_slices(skewed_runs["count"], _SINGLE_SUFFIXES):
            batch = skewed_runs[rows]
            starts = arrays.concat_ranges(batch["start"], batch["count"])
            runs = make_records(
                _RUN_DTYPE,
                doc_id=np.repeat(batch["doc_id"], batch["count"]),
                start=starts,
                count=1,
            )
            fragments = self._fragments(texts, runs)
            hashes = arrays.hash_spans(
                fragments.data, fragments.offsets[:-1], fragments.lengths
            )
            fragments, hashes = _deduplicate_fragments(fragments, hashes, is_duplicate)
            yield scatter_texts(fragments, self.shards.of(hashes))

    def find_repeats(self, _: int, blocks: pa.Table) -> Iterator[Columns]:
        """Sort a shard's suffixes and route every occurrence after the first back to its document's shard."""
        received = gather_texts(blocks, _RUN_DTYPE)
        known_duplicates = received.ids[received.lengths == 0]
        corpus_order = np.lexsort((received.ids["start"], received.ids["doc_id"]))
        fragments = received.take(corpus_order[received.lengths[corpus_order] > 0])
        offsets = fragments.offsets[:-1]
        is_duplicate = np.zeros(len(fragments.data), bool)
        sorter = SuffixSorter(
            fragments.data, offsets, offsets + fragments.ids["count"], self.length
        )
        for suffixes, is_group_start in sorter.buckets():
            is_duplicate[suffixes] = True
            is_duplicate[
                np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))
            ] = False
        rows, starts, counts = _find_marked_runs(is_duplicate, fragments)
        source_runs = fragments.ids[rows]
        new_duplicates = make_records(
            _RUN_DTYPE,
            doc_id=source_runs["doc_id"],
            start=source_runs["start"] + starts - offsets[rows],
            count=counts,
        )
        duplicates = np.concatenate([known_duplicates, new_duplicates])
        yield scatter_records(duplicates, self.shards.of(duplicates["doc_id"]))

    def cut(self, _: int, documents: pa.Table, blocks: pa.Table) -> Iterator[Columns]:
        """Remove the duplicate spans from the texts."""
        texts = gather_documents(documents)
        duplicates = gather_records(blocks, _RUN_DTYPE)
        # Shift each text by its row index so that spans from adjacent texts are not merged.
        shifted_offsets = texts.offsets + np.arange(len(texts) + 1)
        shifted_starts = (
            duplicates["start"]
            + np.searchsorted(texts.offsets, duplicates["start"], "right")
            - 1
        )
        starts, ends = arrays.merge_spans(
            shifted_starts, shifted_starts + duplicates["count"] + self.length - 1
        )
        span_offsets = np.searchsorted(starts, shifted_offsets)
        rows = arrays.segment_ids(np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [bound - shifted_offsets[rows] for bound in (starts, ends)],
            ["start", "end"],
        )
        retained_data = texts.data[
            ~arrays.spans_to_mask(starts - rows, ends - rows, len(texts.data))
        ]
        retained = Texts(
            texts.ids,
            texts.offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
            retained_data,
        )
        yield texts.ids, texts.lengths, list_array(
            np.diff(span_offsets), spans
        ), retained.to_arrow()


def remove_repeated_bytes(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove every substring of `length` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset. Substrings may overlap but never span documents, and are
    matched in the original input, not in the text left after removal. Returns one row per document: `doc_id`,
    `n_bytes`, the maximal `removed` spans (end exclusive) and the `kept` bytes, which may split a multi-byte character.

    Null text is treated as empty, and long texts are never truncated. Rows with the same id each get an output row
    and are ordered by text, so the second of two identical rows is a duplicate. Other columns and rows with a null id
    are ignored. Empty input returns an empty DataFrame.
    """
    if length < 1:
        raise ValueError("A repeat must be at least one byte long.")
    shards = Shards.for_texts(documents)
    search = _RepeatSearch(shards, length)
    corpus = shards.deal_documents(documents)
    seeds = census.find_repeated_keys(
        shards, shards.run(search.report_seeds, BLOCKS_SCHEMA, corpus)
    )
    fragments = shards.run(search.deal_fragments, BLOCKS_SCHEMA, corpus, seeds)
    return shards.run(
        search.cut,
        _RESULT_SCHEMA,
        corpus,
        shards.run(search.find_repeats, BLOCKS_SCHEMA, fragments),
    )
