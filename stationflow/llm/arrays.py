"""Index arithmetic and 64-bit hashing on numpy arrays, for the work inside tasks."""

from __future__ import annotations

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several lists of these lengths begins when they are joined, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of lists of these lengths, its list and its index there."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - counts_to_offsets(counts)[owner]


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of every run of rows that agree in all columns."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The start and end of every run of true values in texts that lie back to back. No run crosses an offset."""
    joined = np.zeros(len(in_word) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[offsets] = False
    return (
        np.flatnonzero(in_word & ~joined[:-1]),
        np.flatnonzero(in_word & ~joined[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers, one to one, into 64 evenly spread bits."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each non-empty span of bytes."""
    lengths = ends - starts
    counts = (lengths + 7) // 8
    span, index = expand_counts(counts)
    spare_bits = 8 * np.maximum(8 * (index + 1) - lengths[span], 0)
    chunks = _uint64_windows(data)[starts[span] + 8 * index] << spare_bits.view(
        np.uint64
    )
    sums = np.add.reduceat(
        mix64(chunks ^ index.view(np.uint64) * _FIRST), counts_to_offsets(counts)[:-1]
    )
    return mix64(sums + lengths.view(np.uint64))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from every position that has as many left."""
    count = max(len(data) - width + 1, 0)
    chunks = _uint64_windows(data) << np.uint64(8 * max(8 - width, 0))
    hashes = np.full(count, _SECOND)
    for shift in [*range(0, width - 8, 8), max(width - 8, 0)]:
        hashes ^= chunks[shift : shift + count]
        hashes *= _FIRST
        hashes ^= hashes >> 32
    return hashes


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)
