"""Tests for the Kneser-Ney model, checked against a recursive reference, and for perplexity-based quality filtering."""

import functools
import math
import re
import statistics
from collections import Counter, defaultdict

import pytest

from cartatlas.llm.kneser_ney import (
    ECHO,
    REPEAT_SYMBOL_LENGTH,
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
)
from cartatlas.llm.quality import evaluate_quality
from tests.llm.corpora import create_documents_df, edge_case_rows, random_words, text

TRUSTED_DOCUMENTS = [(number, text(number, 150)) for number in range(20)] + [
    (20, None),
    (21, "va va  va ka"),
]


def extract_ngrams(body, order):
    parts = re.split(rb"(\S+)", (body or "").encode())
    for i in reversed(range(3, len(parts), 2)):
        if parts[i] == parts[i - 2]:
            parts[i - 1 : i + 1] = b"", b"\xfe"
    symbols = b"\xff" * (order - 1) + b"".join(parts) + b"\xff"
    return [symbols[i : i + order] for i in range(len(symbols) - order + 1)]


def build_reference_model(texts, order):
    counts = {
        order: Counter(ngram for body in texts for ngram in extract_ngrams(body, order))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    discounts_by_order = {}
    counts_by_context = defaultdict(list)
    for n, ngram_counts in counts.items():
        discounts_by_order[n] = (
            0,
            *estimate_discounts(
                [list(ngram_counts.values()).count(k) for k in (1, 2, 3, 4)]
            ),
        )
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    @functools.cache
    def probability(ngram):
        if not ngram:
            return 1 / 256
        if not (context_counts := counts_by_context[ngram[:-1]]):
            return probability(ngram[1:])
        count = counts[len(ngram)][ngram]
        discounts = discounts_by_order[len(ngram)]
        backoff_mass = sum(discounts[min(frequency, 3)] for frequency in context_counts)
        return (
            count - discounts[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


def test_discount_estimation_and_fallback():
    assert estimate_discounts([100, 50, 30, 20]) == pytest.approx((0.5, 1.1, 5 / 3))
    assert (
        estimate_discounts([5, 0, 1, 1])
        == estimate_discounts([1, 1, 50, 1])
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 5, 7])
def test_log_likelihoods_match_reference_model(spark, order):
    probability = build_reference_model([body for _, body in TRUSTED_DOCUMENTS], order)
    assert sum(
        probability(b"n kalo"[: order - 1] + bytes([next_byte]))
        for next_byte in range(256)
    ) == pytest.approx(1)
    rows = [(0, text(0, 150)), (1, text(99, 200)), *edge_case_rows(2)]
    model = KneserNeyModel.train(create_documents_df(spark, TRUSTED_DOCUMENTS), order)
    scored_rows = sorted(
        model.log_likelihoods(create_documents_df(spark, rows)).collect()
    )
    for row, (doc_id, body) in zip(scored_rows, rows[:-1], strict=True):
        ngrams = extract_ngrams(body, order)
        expected = sum(math.log(probability(ngram)) for ngram in ngrams)
        length = sum(
            REPEAT_SYMBOL_LENGTH if ngram[-1] == ECHO else 1 for ngram in ngrams
        )
        assert tuple(row) == pytest.approx((doc_id, length, expected), rel=1e-5)


def test_rejects_corrupted_text_using_per_language_thresholds(spark):
    clean_rows = [(i, text(100 + i, 120), "aa") for i in range(15)]
    unknown_lang_rows = [(20 + i, text(i, 120)[::-1], None) for i in range(5)]
    # Synthetic, deliberately corrupted text.
    corrupted_texts = (
        " | ".join(random_words(1, 90)),
        "!! ".join(random_words(2, 90)).upper(),
        "kalo " * 90,
        "",
        None,
    )
    corrupted_rows = [(30 + i, body, "aa") for i, body in enumerate(corrupted_texts)]
    documents_df = create_documents_df(
        spark,
        [
            *clean_rows,
            clean_rows[0],
            *unknown_lang_rows,
            *corrupted_rows,
            (None, "ka", "aa"),
        ],
        ", lang string",
    )
    result = sorted(
        evaluate_quality(
            documents_df,
            KneserNeyModel.train(create_documents_df(spark, TRUSTED_DOCUMENTS[:20])),
        ).collect()
    )
    assert [(row.doc_id, row.kept) for row in result] == [
        (row[0], row[0] < 30) for row in clean_rows + unknown_lang_rows + corrupted_rows
    ]
    for lang in ("aa", None):
        lang_rows = [row for row in result if row.lang == lang and row.perplexity]
        assert lang_rows[0].threshold == pytest.approx(
            1.5 * statistics.median(row.perplexity for row in lang_rows), rel=2e-3
        )


def test_empty_training_set_keeps_all_documents_with_equal_perplexity(spark):
    model = KneserNeyModel.train(create_documents_df(spark, []))
    result = evaluate_quality(
        create_documents_df(
            spark, [(1, "ka lo", "aa"), (2, "mi", "aa")], ", lang string"
        ),
        model,
    ).collect()
    assert [(row.perplexity, row.kept) for row in result] == [
        (pytest.approx(256), True)
    ] * 2
    assert (
        evaluate_quality(
            create_documents_df(spark, [], ", lang string"), model
        ).collect()
        == []
    )
