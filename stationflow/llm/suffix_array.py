"""Enhanced suffix array construction and stack-based traversal of its longest common prefix (LCP) interval tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Sentinel for a suffix with no preceding byte, or an interval whose preceding bytes differ (left-diverse).
DIVERSE = -1


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the short suffixes ``data[start:end]`` and each one's LCP length with the next."""
    lengths = ends - starts
    width = int(lengths.max(initial=1))
    # Zero-pad each suffix and append its length, so that suffixes containing zero bytes still sort correctly.
    keys = sliding_window_view(
        np.concatenate([data, np.zeros(width + 4, np.uint8)]), width + 4
    )[starts]
    keys[np.arange(width + 4) >= lengths[:, None]] = 0
    keys[:, width:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(keys.view(f"S{width + 4}").ravel())

    keys, lengths = keys[order], lengths[order]
    mismatches = keys[1:] != keys[:-1]
    mismatches[:, width] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[:-1] = np.minimum.reduce([mismatches.argmax(axis=1), lengths[1:], lengths[:-1]])
    return order, lcp


def find_maximal_repeats(
    lcp: np.ndarray, preceding_bytes: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, count, length)`` for each LCP interval whose common prefix is a maximal repeat.

    ``preceding_bytes`` holds the byte before each suffix. An interval's prefix is always right-maximal,
    so it is a maximal repeat if it is also left-diverse. Each open interval tracks its preceding byte
    on the stack and propagates it to its parent when popped.
    """
    stack = [(0, 0, DIVERSE)]
    for i, (depth, byte) in enumerate(
        zip(np.where(lcp >= min_length, lcp, 0).tolist(), preceding_bytes.tolist())
    ):
        start = i
        while depth < stack[-1][0]:
            length, start, interval_byte = stack.pop()
            byte = byte if byte == interval_byte else DIVERSE
            if byte == DIVERSE:
                yield start, i + 1 - start, length
        if depth > stack[-1][0]:
            stack.append((depth, start, byte))
        elif byte != stack[-1][2]:
            stack[-1] = (depth, stack[-1][1], DIVERSE)
