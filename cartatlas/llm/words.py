"""Tokenize batches of texts into words, each identified by a 64-bit hash."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartatlas.llm.arrays import hash_spans, segment_ids, concat_ranges
from cartatlas.llm.texts import Texts, list_array


@dataclass(frozen=True)
class Words:
    """The words of `texts` with their byte positions. Text `i` has words ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of `width` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return segment_ids(counts), concat_ranges(self.offsets[:-1], counts)

    def count_per_text(self, word_indices: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. `word_indices` must be in ascending order."""
        return np.diff(np.searchsorted(word_indices, self.offsets))

    def join_per_text(self, word_indices: np.ndarray) -> pa.Array:
        """Join each text's selected words with single spaces. `word_indices` must be in ascending order."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        words_and_gaps = Texts(boundaries[1:], boundaries, self.texts.data).to_arrow()
        word_lists = list_array(
            self.count_per_text(word_indices), words_and_gaps.take(2 * word_indices)
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))


def _words_from_mask(texts: Texts, in_word: np.ndarray) -> Words:
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = hash_spans(texts.data, starts, ends - starts)
    return Words(texts, starts, ends, hashes, np.searchsorted(starts, texts.offsets))


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between `first` and `last`, inclusive."""
    return (data >= ord(first)) & (data <= ord(last))


def spaced_words(texts: Texts) -> Words:
    """Split the texts on ASCII whitespace without normalizing them."""
    return _words_from_mask(
        texts, (texts.data != ord(" ")) & ~between(texts.data, "\t", "\r")
    )


def ascii_lower(texts: Texts) -> Texts:
    """Lowercase the ASCII letters A to Z in the texts."""
    return Texts(
        texts.ids,
        texts.offsets,
        texts.data + between(texts.data, "A", "Z") * np.uint8(32),
    )


def extract_words(texts: Texts) -> Words:
    """Extract lowercase alphanumeric tokens, ignoring case, punctuation and whitespace.

    All non-ASCII characters count as letters except U+0080 to U+00BF and U+2000 to U+207F, which contain the common
    typographic spaces, dashes and quotation marks.
    """
    texts = Texts.from_arrow(
        texts.ids, pc.utf8_lower(texts.to_arrow().view(pa.large_string()))
    )
    data = texts.data
    in_word = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    three_byte_starts = three_byte_starts[data[three_byte_starts + 1] <= 0x81]
    in_word[two_byte_starts[:, None] + np.arange(2)] = False
    in_word[three_byte_starts[:, None] + np.arange(3)] = False
    return _words_from_mask(texts, in_word)


def extract_words_from_strings(strings: list[str]) -> Words:
    """Apply `extract_words` to a list of Python strings."""
    return extract_words(
        Texts.from_arrow(np.arange(len(strings)), pa.array(strings, pa.large_string()))
    )
