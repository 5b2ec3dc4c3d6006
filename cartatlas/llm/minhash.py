"""Word shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

import itertools
import math

import numpy as np
import xxhash

from cartatlas.llm import arrays
from cartatlas.llm.texts import Texts
from cartatlas.llm.words import ascii_lower, spaced_words


def build_shingle_sets(texts: Texts, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` words as sorted 64-bit hashes.

    A text with fewer words produces a single shingle, or none if it has no words.
    """
    words = spaced_words(ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_size)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], counts)
    hashes = arrays.mix64(
        arrays.hash_windows(words.hashes, starts, np.repeat(widths, counts))
    )
    return [
        arrays.distinct(hashes[start:end])
        for start, end in itertools.pairwise(arrays.lengths_to_offsets(counts).tolist())
    ]


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit hash that identifies a shingle set."""
    return xxhash.xxh3_128_digest(shingles)


def compute_signatures(
    shingle_sets: list[np.ndarray], num_perm: int, num_bits: int
) -> np.ndarray:
    """Compute the b-bit MinHash signature of each shingle set.

    A signature has one byte for each of `num_perm` permutations, holding `num_bits` bits of the hashed minimum. Empty
    sets get an all-zero signature.
    """
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets], np.int64)
    starts = arrays.lengths_to_offsets(sizes)[:-1][sizes > 0]
    shingles = arrays.concat_or_empty(shingle_sets, np.uint64).astype(np.uint32)
    multipliers = arrays.mix64(np.arange(num_perm)).astype(np.uint32) | 1
    min_hashes = np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    signatures = np.zeros((len(shingle_sets), num_perm), np.uint8)
    signatures[sizes > 0] = arrays.mix64(min_hashes) >> 64 - num_bits
    return signatures


def compute_hamming_radius(
    similarity: float, num_perm: int, num_bits: int, miss_rate: float
) -> int:
    """Return the smallest Hamming radius with a false negative rate of at most `miss_rate` at Jaccard `similarity`."""
    mismatch_prob = (1 - similarity) * (1 - 0.5**num_bits)
    distance_probs = (
        math.comb(num_perm, n)
        * mismatch_prob**n
        * (1 - mismatch_prob) ** (num_perm - n)
        for n in range(num_perm)
    )
    return sum(
        cumulative_prob < 1 - miss_rate
        for cumulative_prob in itertools.accumulate(distance_probs)
    )
