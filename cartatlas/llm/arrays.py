"""NumPy building blocks for the work inside a task: ragged ranges, runs of equal values and hashing."""

from collections.abc import Iterable, Iterator

import numpy as np
import numpy.typing as npt

# The constants of the SplitMix64 generator: its increment and the multipliers of its two mixing steps.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces of these lengths, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_or_empty(parts: Iterable[np.ndarray], dtype: npt.DTypeLike) -> np.ndarray:
    """The parts as one array, also if there are none."""
    return np.concatenate([np.empty(0, dtype), *parts])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of rows that agree in all columns."""
    size = len(columns[0])
    is_start = np.zeros(size, bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=size)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in rising order. On integers this is several times faster than ``np.unique``."""
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]


def batch_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most `limit`, or else hold a single element."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as sorted spans that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[has_gap[:-1]], ends[has_gap[1:]]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each of `size` positions lies in one of the half-open spans."""
    borders = np.column_stack(merge_spans(starts, ends)).ravel().clip(0, size)
    return np.repeat(
        np.arange(len(borders) + 1) % 2 == 1, np.diff(borders, prepend=0, append=size)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers, one to one, into evenly spread unsigned 64-bit values."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as little-endian numbers; zeros follow the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all the bytes of each span."""
    limbs = uint64_windows(data)
    hashes = mix64(limbs[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes ^= lengths.astype(np.uint64) * GOLDEN_GAMMA
    longer = np.flatnonzero(lengths > 8)
    further = (lengths[longer] - 1) // 8
    span = np.repeat(longer, further)
    skipped = 8 * concat_ranges(1, further)
    parts = mix64(
        limbs[starts[span] + skipped]
        & LOW_BYTE_MASKS[np.minimum(lengths[span] - skipped, 8)]
    )
    hashes[longer] += np.add.reduceat(
        mix64(parts + skipped.view(np.uint64)), lengths_to_offsets(further)[:-1]
    )
    return hashes


def hash_windows(
    hashes: np.ndarray,
    starts: np.ndarray,
    width: np.ndarray | int,
    base: int = GOLDEN_GAMMA,
) -> np.ndarray:
    """A polynomial hash, to an odd `base`, of the `width` consecutive `hashes` from each start."""
    powers, inverses = (
        np.full(len(hashes), factor, np.uint64).cumprod()
        for factor in (base, pow(base, -1, 2**64))
    )
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=sums[1:])
    return (sums[starts + width] - sums[starts]) * inverses[starts]
