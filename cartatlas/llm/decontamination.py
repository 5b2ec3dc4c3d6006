"""Benchmark decontamination: detect training documents that contain benchmark test items.

Items are indexed with BM25, and long items are split into multiple parts. Each document is split into overlapping
passages so that any word sequence up to the length of a part is fully contained in at least one passage. Each passage
is used as a query, and the retrieved candidates are verified by the exact n-gram overlap of their question and answer
with the passages. Matching ignores case and punctuation. The documents are not shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartatlas.llm import arrays
from cartatlas.llm.texts import Columns, Texts, list_array, map_batches, map_texts
from cartatlas.llm.wand import BlockMaxIndex, inverse_document_frequency
from cartatlas.llm.words import Words, extract_words
from cartatlas.workspace import materialize_with_metrics

PART_WORDS = 64
GRAM_WORDS = 3
INDEX_WORDS = 2_000_000

_ITEMS_SCHEMA = "item_id long, question_words int, parts array<array<long>>"
_MATCHES_SCHEMA = "doc_id long, matches array<struct<item_id: long, score: double, question: double, answer: double>>"


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for deciding that a document contains a benchmark item.

    A passage must reach `min_score` times the BM25 self-score of one of the item's parts. The overlap ratio must then
    reach `min_overlap` for both question and answer, or for just one if its overlap covers at least `telling_words`
    words. Items shorter than `min_item_words` words are skipped because they would match almost everywhere.
    """

    min_score: float = 0.4
    min_overlap: float = 0.6
    telling_words: int = 13
    min_item_words: int = 4


def _split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        ids = batch["item_id"].to_numpy()
        question, full_text = (
            extract_words(Texts.from_arrow(ids, batch[name]))
            for name in ("question", "whole")
        )
        part_counts = -(-full_text.counts // PART_WORDS)
        item_idx = arrays.segment_ids(part_counts)
        part_idx = arrays.concat_ranges(0, part_counts)
        lengths = (full_text.counts[item_idx] + part_idx) // part_counts[item_idx]
        yield ids, question.counts, list_array(
            part_counts, list_array(lengths, full_text.hashes.view(np.int64))
        )


def _count_overlapping_words(field: np.ndarray, passages: list[np.ndarray]) -> int:
    """Count the words of a question or answer that are covered by an n-gram shared with any passage."""
    width = min(GRAM_WORDS, len(field))
    field_ngrams, *passage_ngrams = (
        arrays.hash_windows(words, np.arange(len(words) - width + 1), width)
        for words in (field, *passages)
    )
    match_starts = np.flatnonzero(np.isin(field_ngrams, np.concatenate(passage_ngrams)))
    return int(np.minimum(np.diff(match_starts, append=len(field)), width).sum())


class _BenchmarkSearcher:
    """A BM25 index over one benchmark partition, with a mapping from index entries back to items."""

    def __init__(
        self,
        items: pa.Table,
        idf: pd.Series,
        mean_length: float,
        thresholds: MatchThresholds,
    ):
        parts = items["parts"].combine_chunks()
        part_counts, lengths = (
            array.value_lengths().to_numpy().astype(np.int64)
            for array in (parts, parts.flatten())
        )
        starts = arrays.lengths_to_offsets(lengths)
        self.evidence = thresholds
        self.item_ids = items["item_id"].to_numpy()
        self.question_words = items["question_words"].to_numpy()
        self.words = parts.flatten().flatten().to_numpy().view(np.uint64)
        self.item_offsets = starts[arrays.lengths_to_offsets(part_counts)]
        by_length = np.argsort(lengths, kind="stable")
        self.item_of_entry = arrays.segment_ids(part_counts)[by_length]
        entries = self.words[
            arrays.concat_ranges(starts[by_length], lengths[by_length])
        ]
        self.index = BlockMaxIndex(entries, lengths[by_length], idf, mean_length)

    def _retrieve(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return the text row, item index, score, and passage start and end word offsets for each hit."""
        passage_counts = np.maximum(-(-words.counts // PART_WORDS) - 1, 1)
        rows = arrays.segment_ids(passage_counts)
        starts = words.offsets[rows] + PART_WORDS * arrays.concat_ranges(
            0, passage_counts
        )
        ends = np.minimum(starts + 2 * PART_WORDS, words.offsets[rows + 1])
        terms = self.index.terms(words.hashes)
        known_idx = np.flatnonzero(terms >= 0)
        query_starts = np.searchsorted(known_idx, starts)
        query_sizes = np.searchsorted(known_idx, ends) - np.searchsorted(
            known_idx, starts
        )
        query_terms = terms[known_idx][arrays.concat_ranges(query_starts, query_sizes)]
        passages, entries, scores = self.index.retrieve(
            arrays.segment_ids(query_sizes), query_terms, self.evidence.min_score
        )
        return (
            rows[passages],
            self.item_of_entry[entries],
            scores,
            starts[passages],
            ends[passages],
        )

    def _verify(
        self, item_idx: int, passages: list[np.ndarray]
    ) -> dict[str, float] | None:
        """Return the question and answer overlap ratios, or None if they do not meet the thresholds."""
        words = self.words[
            self.item_offsets[item_idx] : self.item_offsets[item_idx + 1]
        ]
        fields = {
            "question": words[: self.question_words[item_idx]],
            "answer": words[self.question_words[item_idx] :],
        }
        overlap_counts = {
            name: _count_overlapping_words(field, passages)
            for name, field in fields.items()
            if len(field)
        }
        ratios = {
            name: count / len(fields[name]) for name, count in overlap_counts.items()
        }
        passing_counts = [
            overlap_counts[name]
            for name, ratio in ratios.items()
            if ratio >= self.evidence.min_overlap
        ]
        return (
            ratios
            if len(passing_counts) == len(ratios)
            or max(passing_counts, default=0) >= self.evidence.telling_words
            else None
        )

    def search(self, texts: Texts) -> Columns:
        """Return the id and verified matches of each text."""
        words = extract_words(texts)
        matches = [[] for _ in range(len(texts))]
        rows, items, scores, starts, ends = self._retrieve(words)
        order = np.lexsort((items, rows))
        for run_start, count in zip(
            *arrays.find_runs(rows[order], items[order]), strict=True
        ):
            hits = order[run_start : run_start + count]
            spans = zip(*arrays.merge_spans(starts[hits], ends[hits]), strict=True)
            row, item_idx = rows[hits[0]], items[hits[0]]
            if ratios := self._verify(
                item_idx, [words.hashes[start:end] for start, end in spans]
            ):
                matches[row].append(
                    {
                        "item_id": self.item_ids[item_idx],
                        "score": round(scores[hits].max(), 9),
                        **ratios,
                    }
                )
        return texts.ids, matches


def find_benchmark_items(
    documents_df: DataFrame,
    items_df: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    index_words: int = INDEX_WORDS,
) -> DataFrame:
    """Return each `doc_id` with its `matches` in `items_df` (`item_id`, `question`, `answer`), sorted by item id.

    Each match contains the `item_id`, the highest relative BM25 `score`, and the `question` and `answer` overlap
    ratios (null if the item lacks that field). Items are sized by word count and broadcast in partitions of about
    `index_words` words. Each partition takes one pass over the documents; partitioning does not affect the result.

    Null or empty texts have no matches. Texts and items are never truncated. Matches are merged across rows with the
    same id, and items are deduplicated. Other columns and rows with a null id are ignored. If there are no items, no
    document has any matches. An empty documents table produces an empty result.
    """
    question, answer = (
        F.make_valid_utf8(F.coalesce(name, F.lit("")))
        for name in ("question", "answer")
    )
    items_df = items_df.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("long"),
        question.alias("question"),
        F.concat_ws(" ", question, answer).alias("whole"),
    )
    word_count = F.size(F.flatten("parts"))
    items_df = map_batches(items_df.distinct(), _split_items, _ITEMS_SCHEMA).where(
        word_count >= max(thresholds.min_item_words, 1)
    )
    items_df, metrics = materialize_with_metrics(
        items_df, words=F.sum(word_count), parts=F.sum(F.size("parts"))
    )
    if not metrics["words"]:
        return map_texts(
            documents_df, lambda texts: (texts.ids, [[]] * len(texts)), _MATCHES_SCHEMA
        ).distinct()
    partition_key = F.pmod(
        F.xxhash64("item_id", "parts"), F.lit(math.ceil(metrics["words"] / index_words))
    )

    def search_partition(partition_id: int) -> DataFrame:
        in_partition = partition_key == partition_id
        terms_df = items_df.select(
            F.explode(
                F.flatten(F.transform("parts", lambda part: F.array_distinct(part)))
            ),
            in_partition,
        )
        term_counts_df = (
            terms_df.toDF("term", "wanted")
            .groupBy("term")
            .agg(F.count("*"), F.max("wanted").alias("wanted"))
        )
        terms, doc_freqs, _ = (
            column.to_numpy()
            for column in term_counts_df.where("wanted")
            .toArrow()
            .sort_by("term")
            .columns
        )
        idf = pd.Series(
            inverse_document_frequency(doc_freqs, metrics["parts"]),
            terms.view(np.uint64),
        )
        searcher = _BenchmarkSearcher(
            items_df.where(in_partition).toArrow(),
            idf,
            metrics["words"] / metrics["parts"],
            thresholds,
        )
        return map_texts(documents_df, searcher.search, _MATCHES_SCHEMA)

    matches_df = reduce(
        DataFrame.union,
        (
            search_partition(*row)
            for row in items_df.select(partition_key).distinct().collect()
        ),
    )
    merged_matches = F.sort_array(F.array_distinct(F.flatten(F.collect_set("matches"))))
    return matches_df.groupBy("doc_id").agg(merged_matches.alias("matches"))
