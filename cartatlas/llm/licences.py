"""Licence detection using the Dice coefficient of word bigrams.

A notice may be one sentence of a long page or an entire file, so every sentence, line, paragraph and full text is
compared with the templates, ignoring case, punctuation and layout. A size filter prunes candidate templates: sets of
sizes a and b can only reach a coefficient t if b is between ``a * t / (2 - t)`` and ``a * (2 - t) / t``. The documents
are not shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cartatlas.llm import arrays
from cartatlas.llm.licence_templates import TEMPLATES
from cartatlas.llm.shards import make_records
from cartatlas.llm.texts import Columns, Texts, list_array, map_texts
from cartatlas.llm.words import Words, extract_words, extract_words_from_strings

_RESULT_SCHEMA = "doc_id long, licences array<struct<licence: string, dice: double, first_word: long, n_words: long>>"
_MATCH_DTYPE = np.dtype(
    [
        ("row", "i8"),
        ("licence", "i8"),
        ("dice", "f8"),
        ("first_word", "i8"),
        ("n_words", "i8"),
    ]
)
_ROUNDING_TOLERANCE = 1e-9
_BATCH_WORDS = 1 << 15


def _iter_segment_offsets(words: Words) -> Iterator[np.ndarray]:
    """Yield batches of word offsets for full texts, paragraphs, lines and sentences."""
    data = words.texts.data
    lines = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    paragraphs = lines[1:][lines[1:] == lines[:-1]]
    terminators = np.flatnonzero(
        (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    )
    sentences = np.searchsorted(
        words.starts, terminators[data.take(terminators + 1, mode="clip") <= ord(" ")]
    )
    for boundaries in ([], [paragraphs], [lines], [paragraphs, sentences]):
        offsets = arrays.distinct(np.concatenate([words.offsets, *boundaries]))
        yield from (
            offsets[batch.start : batch.stop + 1]
            for batch in arrays.batch_slices(np.diff(offsets), _BATCH_WORDS)
        )


def _build_bigram_sets(
    bigrams: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (segment, bigram code) pairs. ``bigrams[i]`` encodes words `i` and ``i + 1``."""
    counts = np.maximum(np.diff(offsets) - 1, 0)
    pairs = arrays.distinct(
        arrays.segment_ids(counts) << 32
        | bigrams[arrays.concat_ranges(offsets[:-1], counts)]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _factorize_bigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    return pd.factorize(words.hashes[:-1] * arrays.GOLDEN_GAMMA + words.hashes[1:])


def _select_best_matches(matches: np.ndarray, *keys: str) -> np.ndarray:
    """Return the match with the highest Dice coefficient per key, breaking ties by licence name, then position."""
    sort_keys = (
        matches["n_words"],
        matches["first_word"],
        matches["licence"],
        -matches["dice"],
    )
    matches = matches[np.lexsort((*sort_keys, *(matches[key] for key in keys)))]
    return matches[arrays.find_runs(*(matches[key] for key in keys))[0]]


class _TemplateIndex:
    """An inverted index from bigrams to templates, with template ids assigned in ascending order of size."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_dice: float):
        words = extract_words_from_strings([text for _, text in templates])
        codes, hashes = _factorize_bigrams(words)
        template_ids, bigram_ids = _build_bigram_sets(codes, words.offsets)
        sizes = np.bincount(template_ids, minlength=len(templates))
        by_size = np.argsort(sizes, kind="stable")
        self.names, licences = np.unique(
            np.array([name for name, _ in templates], str), return_inverse=True
        )
        self.min_dice = min_dice
        self.sizes = sizes[by_size]
        self.licences = licences[by_size]
        self.bigrams = pd.Index(hashes)
        self.postings = np.sort(bigram_ids << 32 | np.argsort(by_size)[template_ids])

    def _compare(
        self, segments: np.ndarray, bigrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the segment, template and Dice coefficient of every pair that reaches `min_dice`.

        Bigrams that do not occur in any template are passed as -1.
        """
        sizes = np.bincount(segments)
        ratio = self.min_dice / (2 - self.min_dice) - _ROUNDING_TOLERANCE
        segments, bigrams = segments[bigrams >= 0], bigrams[bigrams >= 0]
        posting_starts, posting_ends = (
            np.searchsorted(
                self.postings,
                bigrams << 32 | np.searchsorted(self.sizes, sizes[segments] * factor),
            )
            for factor in (ratio, 1 / ratio)
        )
        candidates = (
            self.postings[
                arrays.concat_ranges(posting_starts, posting_ends - posting_starts)
            ]
            & 0xFFFFFFFF
        )
        pairs = np.sort(
            np.repeat(segments, posting_ends - posting_starts) << 32 | candidates
        )
        starts, intersection_sizes = arrays.find_runs(pairs)
        segments, templates = pairs[starts] >> 32, pairs[starts] & 0xFFFFFFFF
        dice = 2 * intersection_sizes / (sizes[segments] + self.sizes[templates])
        is_match = dice >= self.min_dice
        return segments[is_match], templates[is_match], dice[is_match]

    def scan(self, texts: Texts) -> Columns:
        """Return the id and detected licences of each text."""
        words = extract_words(texts)
        match_batches = [np.empty(0, _MATCH_DTYPE)]
        codes, hashes = _factorize_bigrams(words)
        code_to_index = self.bigrams.get_indexer(hashes)
        for offsets in _iter_segment_offsets(words):
            segments, bigrams = _build_bigram_sets(codes, offsets)
            segments, templates, dice = self._compare(segments, code_to_index[bigrams])
            starts = offsets[segments]
            lengths = np.diff(offsets)[segments]
            matches = make_records(
                _MATCH_DTYPE,
                licence=self.licences[templates],
                dice=dice,
                first_word=starts,
                n_words=lengths,
            )
            matches["row"] = np.searchsorted(words.offsets, starts, "right") - 1
            match_batches.append(_select_best_matches(matches, "first_word"))
        matches = _select_best_matches(np.concatenate(match_batches), "licence", "row")
        matches = matches[np.lexsort((-matches["dice"], matches["row"]))]
        matches["first_word"] -= words.offsets[matches["row"]]
        fields = [
            self.names[matches["licence"]],
            *(matches[name] for name in _MATCH_DTYPE.names[2:]),
        ]
        values = pa.StructArray.from_arrays(fields, _MATCH_DTYPE.names[1:])
        return texts.ids, list_array(
            np.bincount(matches["row"], minlength=len(texts)), values
        )


def find_licences(
    documents_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id` and detected `licences`, sorted by descending Dice coefficient.

    `templates` contains (licence, text) pairs. Each text segment is matched to its most similar template if the
    coefficient reaches `min_dice`, with ties broken by licence name. Each licence is listed once, with its
    best-matching segment: `licence`, `dice`, `first_word` and `n_words`.

    Null or empty texts have no licences. Texts are never truncated. Rows with the same id each get their own result.
    Other columns and rows with a null id are ignored, and an empty input produces an empty result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("The least Dice coefficient must be above 0 and at most 1.")
    return map_texts(
        documents_df, _TemplateIndex(templates, min_dice).scan, _RESULT_SCHEMA
    )
