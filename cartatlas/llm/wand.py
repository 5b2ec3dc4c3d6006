"""A BM25 inverted index with block-max WAND retrieval (Ding and Suel, 2011), vectorized across queries."""

import numpy as np
import pandas as pd

from cartatlas.llm import arrays

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

BLOCK_ENTRIES = 8
_BATCH_CURSORS = 1 << 18
_ROUNDING_TOLERANCE = 1e-9

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def inverse_document_frequency(doc_freq: np.ndarray, entry_count: int) -> np.ndarray:
    """Return the BM25 IDF of terms that occur in `doc_freq` out of `entry_count` entries."""
    return np.log1p((entry_count - doc_freq + 0.5) / (doc_freq + 0.5))


class BlockMaxIndex:
    """An inverted index built from the concatenated `words` of all entries and the entries' `lengths`.

    `idf` maps each word to its weight. Scores are normalized by the entry's score against itself, so one threshold
    works for both short and long entries. All posting lists are split into blocks at the same entry ids, so block
    maxima can be summed across terms. The upper bounds are tightest when entries of similar length are adjacent.
    """

    def __init__(
        self, words: np.ndarray, lengths: np.ndarray, idf: pd.Series, mean_length: float
    ):
        self._vocabulary = idf.index
        self._entry_count = len(lengths)
        occurrences = np.sort(
            self.terms(words) * len(lengths) + arrays.segment_ids(lengths)
        )
        run_starts, term_freq = arrays.find_runs(occurrences)
        self._postings = occurrences[run_starts]
        term_ids, self._entries = np.divmod(self._postings, len(lengths))
        length_norm = K1 * (1 - B + B * lengths[self._entries] / mean_length)
        weights = (
            idf.to_numpy()[term_ids] * term_freq * (K1 + 1) / (term_freq + length_norm)
        )
        self._weights = weights / np.bincount(self._entries, weights)[self._entries]

        self._block_starts, block_sizes = arrays.find_runs(
            term_ids, self._entries // BLOCK_ENTRIES
        )
        self._block_ends = self._block_starts + block_sizes
        self._block_ranges = self._entries[self._block_starts] // BLOCK_ENTRIES
        self._block_maxima = np.maximum.reduceat(self._weights, self._block_starts)
        self._first_blocks, self._block_counts = arrays.find_runs(
            term_ids[self._block_starts]
        )
        self._term_maxima = np.maximum.reduceat(self._block_maxima, self._first_blocks)
        self._range_count = -(-len(lengths) // BLOCK_ENTRIES)

    def terms(self, words: np.ndarray) -> np.ndarray:
        """Return the term id of each word, or -1 if it is out of vocabulary."""
        return self._vocabulary.get_indexer(words)

    def retrieve(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Hits:
        """Return all (query, entry, score) hits reaching `threshold`. Query ``query_ids[i]`` has ``term_ids[i]``."""
        packed_pairs = arrays.distinct(query_ids << 32 | term_ids)
        query_ids = packed_pairs >> 32
        term_ids = packed_pairs & 0xFFFFFFFF
        threshold = threshold - _ROUNDING_TOLERANCE
        is_candidate = (
            np.bincount(query_ids, self._term_maxima[term_ids]) >= threshold
        )[query_ids]
        query_ids = query_ids[is_candidate]
        term_ids = term_ids[is_candidate]
        query_starts, query_sizes = arrays.find_runs(query_ids)
        offsets = arrays.lengths_to_offsets(query_sizes)
        hits = [(query_ids[:0], query_ids[:0], np.empty(0))]
        query_costs = (
            np.add.reduceat(self._block_counts[term_ids], query_starts)
            + self._range_count
        )
        for batch in arrays.batch_slices(query_costs, _BATCH_CURSORS):
            batch_terms = term_ids[offsets[batch.start] : offsets[batch.stop]]
            searches, blocks = self._live_blocks(
                arrays.segment_ids(query_sizes[batch]), batch_terms, threshold
            )
            for search, entry, score in self._walk(searches, blocks, threshold):
                hits.append(
                    (
                        query_ids[query_starts[batch]][search // self._range_count],
                        entry,
                        score,
                    )
                )
        return tuple(map(np.concatenate, zip(*hits, strict=True)))

    def _live_blocks(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the searches, or (query, entry range) pairs, whose upper bound reaches `threshold`, and their blocks."""
        counts = self._block_counts[term_ids]
        blocks = arrays.concat_ranges(self._first_blocks[term_ids], counts)
        searches = (
            np.repeat(query_ids * self._range_count, counts)
            + self._block_ranges[blocks]
        )
        is_candidate = (np.bincount(searches, self._block_maxima[blocks]) >= threshold)[
            searches
        ]
        return searches[is_candidate], blocks[is_candidate]

    def _walk(
        self, searches: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> list[Hits]:
        """Advance a cursor through each block from pivot to pivot, collecting hits.

        A search's pivot is the first entry at which its cursors' cumulative block maxima reach the threshold. No
        earlier entry can qualify, so the cursors skip ahead and only the pivot is scored.
        """
        search_ids, searches = np.unique(searches, return_inverse=True)
        cursors, hits = self._block_starts[blocks], []
        while len(cursors):
            offsets = self._entries[cursors] % BLOCK_ENTRIES
            slots = searches * BLOCK_ENTRIES + offsets
            bounds = np.bincount(
                slots, self._block_maxima[blocks], len(search_ids) * BLOCK_ENTRIES
            )
            pivots = (bounds.reshape(-1, BLOCK_ENTRIES).cumsum(axis=1) < threshold).sum(
                axis=1
            )
            active = pivots[searches] < BLOCK_ENTRIES
            searches = searches[active]
            blocks = blocks[active]
            cursors = cursors[active]
            offsets = offsets[active]

            pivot_postings = self._postings[cursors] - offsets + pivots[searches]
            cursors = np.maximum(
                cursors, np.searchsorted(self._postings, pivot_postings)
            )
            at_pivot = self._postings.take(cursors, mode="clip") == pivot_postings
            scores = np.bincount(
                searches[at_pivot], self._weights[cursors[at_pivot]], len(search_ids)
            )
            matches = np.flatnonzero(scores >= threshold)
            hits.append(
                (
                    search_ids[matches],
                    search_ids[matches] % self._range_count * BLOCK_ENTRIES
                    + pivots[matches],
                    scores[matches],
                )
            )

            cursors += at_pivot
            active = cursors < self._block_ends[blocks]
            searches = searches[active]
            blocks = blocks[active]
            cursors = cursors[active]
        return hits
