"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) stored in a Spark DataFrame.

The symbols are UTF-8 bytes, so the model needs no word segmentation or vocabulary cutoff, and nothing is pruned. Each
n-gram is encoded losslessly as an integer: a leading 1 followed by its bytes. Scoring is a sharded join in which each
document shard requests the weights of its distinct n-grams from the model shards. The model is never broadcast or
collected, and even the most frequent n-gram is requested only once per shard.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartatlas.llm import arrays
from cartatlas.llm.shards import (
    BLOCKS_SCHEMA,
    Shards,
    scatter_records,
    gather_records,
    gather_texts,
    make_records,
)
from cartatlas.llm.texts import Columns, Texts, map_texts
from cartatlas.llm.words import spaced_words
from cartatlas.workspace import materialize, materialize_with_metrics

# Sentinel bytes that never occur in UTF-8: BOUNDARY marks the start and end of a text, ECHO a consecutive repeated word.
BOUNDARY, ECHO = 0xFF, 0xFE
SYMBOLS = 256
MAX_ORDER = 7
REPEAT_SYMBOL_LENGTH = 0.1

# Discounts for counts of 1, 2 and 3+, used when there is too little training data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_REQUEST_DTYPE = np.dtype([("key", np.int64), ("shard", np.int32)])
_RESPONSE_DTYPE = np.dtype([("key", np.int64), ("weight", np.float32)])
_COUNT_BATCH_BYTES = 32 << 20
_SCORE_BATCH_BYTES = 2 << 20
_SHARD_SCALE = 3
_MODEL_BYTES_PER_GRAM = 32


def _encode_repeated_words(texts: Texts) -> Texts:
    """Replace each consecutive repeat of a word, including the preceding whitespace, with `ECHO`.

    A context of a few bytes is too short to detect a repeated word. A dedicated symbol lets the model learn how rare
    repetition really is.
    """
    words = spaced_words(texts)
    _, prev_idx = words.windows(2)
    prev_idx = prev_idx[words.hashes[prev_idx] == words.hashes[prev_idx + 1]]
    starts = words.ends[prev_idx]
    ends = words.ends[prev_idx + 1]
    data = texts.data.copy()
    data[starts] = ECHO
    removed_bytes = arrays.lengths_to_offsets(ends - starts - 1)[
        np.searchsorted(starts, texts.offsets)
    ]
    return Texts(
        texts.ids,
        texts.offsets - removed_bytes,
        data[~arrays.spans_to_mask(starts + 1, ends, len(data))],
    )


def _extract_ngrams(texts: Texts, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte of the texts and at each end-of-text boundary."""
    padded = np.insert(texts.data, np.repeat(texts.offsets, order), BOUNDARY)
    starts = texts.offsets[:-1] + order * np.arange(len(texts)) + 1
    windows = arrays.uint64_windows(padded)[
        arrays.spans_to_mask(starts, starts + texts.lengths + 1, len(padded) + 1)
    ]
    return (windows.byteswap(inplace=True) >> 8 * (8 - order) | SYMBOLS**order).view(
        np.int64
    )


def _suffix(ngrams: np.ndarray | Column, order: int) -> np.ndarray | Column:
    """Truncate each n-gram to its last `order` symbols."""
    return ngrams % SYMBOLS**order + SYMBOLS**order


def _context_key(ngrams: np.ndarray) -> np.ndarray:
    return -(ngrams >> 8)


def _count_ngrams(texts: Texts, order: int) -> Columns:
    ngrams, counts = [], []
    for chunk in texts.chunks(_SCORE_BATCH_BYTES):
        sorted_ngrams = np.sort(_extract_ngrams(_encode_repeated_words(chunk), order))
        starts, lengths = arrays.find_runs(sorted_ngrams)
        ngrams.append(sorted_ngrams[starts])
        counts.append(lengths)
    codes, unique_ngrams = pd.factorize(np.concatenate(ngrams), sort=True)
    return unique_ngrams, np.bincount(codes, np.concatenate(counts)).astype(np.int64)


def _compute_adjusted_counts(training_df: DataFrame, order: int) -> DataFrame:
    """Return each `gram` with its `order` and adjusted `count`.

    The highest order uses occurrence counts. Lower orders use continuation counts (distinct preceding symbols).
    """
    partial_counts_df = map_texts(
        training_df,
        lambda texts: _count_ngrams(texts, order),
        "gram long, count long",
        _COUNT_BATCH_BYTES,
    )
    top_order_df = materialize(
        partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count"))
    ).withColumn("order", F.lit(order))
    if order == 1:
        return top_order_df
    ngram = F.col("gram")
    extensions = [
        F.struct(
            F.lit(n).alias("order"),
            _suffix(ngram, n).alias("gram"),
            _suffix(ngram, n + 1).alias("longer"),
        )
        for n in range(1, order)
    ]
    lower_order_groups = top_order_df.select(F.inline(F.array(*extensions))).groupBy(
        "order", "gram"
    )
    return top_order_df.unionByName(
        lower_order_groups.agg(F.count_distinct("longer").alias("count"))
    )


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = tuple(
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class _ScoringJoin:
    """The request, response and scoring stages of the join between document shards and model shards."""

    model_shards: int
    order: int

    def shard_of(self, keys: np.ndarray | Column) -> np.ndarray | Column:
        """Hash each key to a model shard, using arithmetic that gives identical results in Spark and NumPy."""
        return (
            (keys + SYMBOLS**MAX_ORDER)
            % 1_000_000_007
            * 48_271
            % 2_147_483_647
            % self.model_shards
        )

    def ask(self, shard: int, documents: pa.Table) -> Iterator[Columns]:
        """Emit lookup requests for the shard's distinct n-grams and contexts of every order."""
        chunks = gather_texts(documents).chunks(_SCORE_BATCH_BYTES)
        ngrams = arrays.concat_or_empty(
            (arrays.distinct(_extract_ngrams(chunk, self.order)) for chunk in chunks),
            np.int64,
        )
        keys = []
        for order in range(self.order, 0, -1):
            ngrams = arrays.distinct(_suffix(ngrams, order))
            keys += [ngrams, arrays.distinct(_context_key(ngrams))]
        requests = make_records(_REQUEST_DTYPE, key=np.concatenate(keys), shard=shard)
        yield scatter_records(requests, self.shard_of(requests["key"]))

    def answer(self, _: int, blocks: pa.Table, weights: pa.Table) -> Iterator[Columns]:
        """Respond with the weights of the requested keys that exist in the model."""
        requests = gather_records(blocks, _REQUEST_DTYPE)
        rows = pd.Index(weights["key"].to_numpy()).get_indexer(requests["key"])
        matched = requests[rows >= 0]
        rows = rows[rows >= 0]
        yield scatter_records(
            make_records(
                _RESPONSE_DTYPE,
                key=matched["key"],
                weight=weights["weight"].to_numpy()[rows],
            ),
            matched["shard"],
        )

    def score(self, _: int, documents: pa.Table, blocks: pa.Table) -> Iterator[Columns]:
        """Interpolate from the uniform distribution up to the highest order and sum log probabilities per document."""
        responses = gather_records(blocks, _RESPONSE_DTYPE)
        keys = pd.Index(responses["key"].copy())
        # Missing keys get index -1: discounted probability 0 for unseen n-grams, backoff weight 1 for unseen contexts.
        discounted_probs = np.append(responses["weight"], 0.0)
        backoff_weights = np.append(responses["weight"], 1.0)
        for chunk in gather_texts(documents).chunks(_SCORE_BATCH_BYTES):
            codes, ngrams = pd.factorize(
                _extract_ngrams(chunk, self.order), size_hint=1 << 16
            )
            probability = 1 / SYMBOLS
            for order in range(1, self.order + 1):
                suffix = _suffix(ngrams, order)
                backoff = backoff_weights[keys.get_indexer(_context_key(suffix))]
                probability = (
                    discounted_probs[keys.get_indexer(suffix)] + backoff * probability
                )
            repeat_counts = np.diff(
                np.searchsorted(np.flatnonzero(chunk.data == ECHO), chunk.offsets)
            )
            log_likelihoods = np.add.reduceat(
                np.log(probability)[codes],
                arrays.lengths_to_offsets(chunk.lengths + 1)[:-1],
            )
            yield chunk.ids, chunk.lengths + 1 - (
                1 - REPEAT_SYMBOL_LENGTH
            ) * repeat_counts, log_likelihoods


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained language model with `gram_count` n-grams.

    `weights` has one (`key`, `weight`) row per n-gram with its discounted conditional probability, and one row per
    context with its backoff weight, stored under the negated context key.
    """

    weights: DataFrame
    order: int
    gram_count: int

    @classmethod
    def train(cls, training_df: DataFrame, order: int = 5) -> Self:
        """Train on all documents in `training_df`. Empty input produces a uniform distribution over symbols."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
        orders = range(1, order + 1)
        small_counts = range(1, 5)
        count_exprs = {
            f"{n}_{k}": F.expr(f"count_if(`order` = {n} AND count = {k})")
            for n in orders
            for k in small_counts
        }
        counts_df, metrics = materialize_with_metrics(
            _compute_adjusted_counts(training_df, order),
            grams=F.count("*"),
            **count_exprs,
        )
        discounts = [
            value
            for n in orders
            for value in estimate_discounts([metrics[f"{n}_{k}"] for k in small_counts])
        ]
        discount = F.lit(discounts)[
            F.expr("int(3 * (`order` - 1) + least(count, 3) - 1)")
        ]

        # A context has at most one row per symbol, so the window partitions stay small.
        context_window = Window.partitionBy("context")
        total = F.sum("count").over(context_window)
        estimates_df = counts_df.withColumn("context", F.shiftright("gram", 8)).select(
            F.struct(
                F.col("gram").alias("key"),
                ((F.col("count") - discount) / total).alias("weight"),
            ).alias("own"),
            F.when(
                F.col("gram") == F.min("gram").over(context_window),
                F.struct(
                    (-F.col("context")).alias("key"),
                    (F.sum(discount).over(context_window) / total).alias("weight"),
                ),
            ).alias("leftover"),
        )
        weights_df = estimates_df.select(
            F.inline(F.array_compact(F.array("own", "leftover")))
        )
        return cls(weights_df, order, metrics["grams"])

    def log_likelihoods(self, documents_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_symbols` and the text's `log_likelihood` (natural log) for each row.

        The end-of-text boundary counts as one symbol and a repeated word as `REPEAT_SYMBOL_LENGTH` symbols, so
        repetition lowers the likelihood while adding almost no length.
        """
        shards = Shards.for_texts(documents_df, _SHARD_SCALE)
        size_bytes = max(shards.size, self.gram_count * _MODEL_BYTES_PER_GRAM)
        model_shards = Shards.for_size(
            documents_df.sparkSession, size_bytes, _SHARD_SCALE
        )
        scoring_join = _ScoringJoin(model_shards.count, self.order)
        corpus_df = shards.deal_documents(documents_df, _encode_repeated_words)
        weights_df = self.weights.withColumn(
            "shard", scoring_join.shard_of(F.col("key")).cast("int")
        )
        responses_df = model_shards.run(
            scoring_join.answer,
            BLOCKS_SCHEMA,
            shards.run(scoring_join.ask, BLOCKS_SCHEMA, corpus_df),
            weights_df,
        )
        return shards.run(
            scoring_join.score,
            "doc_id long, n_symbols double, log_likelihood double",
            corpus_df,
            responses_df,
        )
