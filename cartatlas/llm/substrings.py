"""Cross-document passage deduplication using difference-cover anchors.

An anchor is a short word n-gram that starts at a cover position of its document. Whenever two documents share a
window, a common shift aligns both copies to cover positions, so they share an anchor inside that window. Only
anchors are hashed across the whole corpus: a fifth of the positions for 50-word windows. Each shared anchor is
then extended to the windows around it, which are compared by 128-bit fingerprints. Occurrences are never compared
pairwise, so a passage with millions of copies costs no more per copy than one with two.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartatlas.llm import census
from cartatlas.llm.arrays import (
    MIX_MULTIPLIERS,
    spans_to_mask,
    hash_windows,
    concat_or_empty,
    mix64,
)
from cartatlas.llm.covers import DifferenceCover
from cartatlas.llm.shards import BLOCKS_SCHEMA, Shards, gather_texts
from cartatlas.llm.texts import Columns
from cartatlas.llm.words import Words, spaced_words

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"


def _iter_word_chunks(documents: pa.Table) -> Iterator[Words]:
    return map(spaced_words, gather_texts(documents).chunks())


class _AnchorSearch:
    """The three per-shard stages: hash anchors, fingerprint candidate windows and remove duplicates."""

    def __init__(self, shards: Shards, window: int):
        self.shards, self.window = shards, window
        self.cover = DifferenceCover(2 * window // 3)
        self.anchor_width = window - self.cover.period + 1

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        rows, starts = words.windows(self.anchor_width)
        starts = starts[self.cover.holds(starts - words.offsets[rows])]
        return starts, hash_windows(words.hashes, starts, self.anchor_width)

    def report_anchors(self, shard: int, documents: pa.Table) -> Iterator[Columns]:
        """Emit key counts for the shard's anchor hashes."""
        keys = concat_or_empty(
            (self._anchors(words)[1] for words in _iter_word_chunks(documents)),
            np.uint64,
        )
        yield census.emit_key_counts(self.shards, shard, keys)

    def _extended(
        self, words: Words, anchor_totals: census.KeyTotals
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and start position of every window that contains a shared anchor."""
        anchors, hashes = self._anchors(words)
        shared_anchors = anchors[anchor_totals.count(hashes) > 1]
        rows, starts = words.windows(self.window)
        is_anchored = spans_to_mask(
            shared_anchors - self.cover.period + 1, shared_anchors + 1, len(words)
        )[starts]
        return rows[is_anchored], starts[is_anchored]

    def report_windows(
        self, shard: int, documents: pa.Table, repeated_keys: pa.Table
    ) -> Iterator[Columns]:
        """Emit key counts for the fingerprints of windows that contain a shared anchor."""
        anchor_totals = census.KeyTotals(repeated_keys)
        keys = []
        doc_ids = []
        check_hashes = []
        for words in _iter_word_chunks(documents):
            rows, starts = self._extended(words, anchor_totals)
            keys.append(hash_windows(words.hashes, starts, self.window))
            doc_ids.append(words.texts.ids[rows])
            check_hashes.append(
                hash_windows(
                    mix64(words.hashes), starts, self.window, base=MIX_MULTIPLIERS[1]
                )
            )
        yield census.emit_key_counts(
            self.shards, shard, *map(np.concatenate, (keys, doc_ids, check_hashes))
        )

    def cut(
        self, _: int, documents: pa.Table, repeated_keys: pa.Table
    ) -> Iterator[Columns]:
        """Remove windows that also occur in an earlier document."""
        is_anchor = repeated_keys["of_anchors"].to_numpy()
        anchor_totals = census.KeyTotals(repeated_keys.filter(is_anchor))
        window_totals = census.KeyTotals(repeated_keys.filter(~is_anchor))
        for words in _iter_word_chunks(documents):
            rows, starts = self._extended(words, anchor_totals)
            duplicate_starts = starts[
                window_totals.seen_before(
                    hash_windows(words.hashes, starts, self.window),
                    words.texts.ids[rows],
                )
            ]
            retained = np.flatnonzero(
                ~spans_to_mask(
                    duplicate_starts, duplicate_starts + self.window, len(words)
                )
            )
            yield words.texts.ids, words.counts, words.counts - words.count_per_text(
                retained
            ), words.join_per_text(retained)


def remove_copied_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matches are found in the original input, not in the
    text left after removal. Returns one row per document: `doc_id`, `n_words`, `n_removed` and `text`, the
    remaining words joined by single spaces.

    Null or empty text has no words, and long texts are never truncated. Duplicates within one document are kept, as
    are duplicates between rows with the same id, each of which gets its own output row. Other columns and rows with a
    null id are ignored. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    shards = Shards.for_texts(documents)
    search = _AnchorSearch(shards, window)
    corpus = shards.deal_documents(documents)
    anchors = census.find_repeated_keys(
        shards, shards.run(search.report_anchors, BLOCKS_SCHEMA, corpus)
    )
    windows = census.find_repeated_keys(
        shards, shards.run(search.report_windows, BLOCKS_SCHEMA, corpus, anchors)
    )
    repeated_keys = anchors.selectExpr("*", "true AS of_anchors").union(
        windows.selectExpr("*", "false")
    )
    return shards.run(search.cut, _RESULT_SCHEMA, corpus, repeated_keys)
