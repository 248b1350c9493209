"""Per-task routines for building a sparse suffix array: anchor selection and bucket sorting."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wikisift.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_windows,
    mix64,
    lengths_to_offsets,
)

_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)
# Sized so that a batch of window hashes fits in the CPU cache.
_WINDOW_BATCH_SIZE = 15_000


class Anchors(NamedTuple):
    """Sorted anchor positions, each with the byte range covered by the windows that selected it."""

    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Anchors:
    """Find the anchor of every ``window``-byte substring of the texts at ``offsets`` in ``data``.

    A window's anchor is its minimizer: the substring of length ``anchor_bytes`` with the lowest
    prefix hash, taking the leftmost on ties. It depends only on the window's contents, so identical
    windows have their anchor at the same offset. See Schleimer, Wilkerson and Aiken, "Winnowing"
    (SIGMOD 2003).
    """
    if len(data) < window:
        return Anchors(*np.empty((3, 0), np.int64))
    blocks = sliding_uint64_windows(data)[: len(data) - anchor_bytes + 1]
    num_candidates = window - anchor_bytes + 1
    minimizers = np.empty(len(data) - window + 1, np.uint32)
    step = max(_WINDOW_BATCH_SIZE, window)
    for i in range(0, len(minimizers), step):
        minimizers[i : i + step] = i + _minimizer_positions(
            blocks[i : i + step + num_candidates - 1], num_candidates
        )

    last_starts = offsets[1:] - window
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(minimizers)] = minimizers[1:] != minimizers[:-1]
    is_boundary[offsets] = True
    is_boundary[np.maximum(last_starts + 1, offsets[:-1])] = True
    boundaries = np.flatnonzero(is_boundary)
    within_text = (
        boundaries[:-1]
        <= last_starts[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][within_text]
    ends = boundaries[1:][within_text] - 1 + window
    return Anchors(minimizers[starts].astype(np.int64), starts, ends)


def _minimizer_positions(blocks: np.ndarray, num_candidates: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window of ``num_candidates`` blocks."""
    minima = blocks * GOLDEN_GAMMA
    minima &= _HIGH_32_MASK
    minima |= np.arange(len(blocks), dtype=np.uint64)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint32)


def anchor_hashes(
    data: np.ndarray, positions: np.ndarray, anchor_bytes: int
) -> np.ndarray:
    blocks = sliding_uint64_windows(data)
    hashes = np.zeros(len(positions), np.uint64)
    for offset in [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]:
        hashes = mix64(hashes + blocks[positions + offset])
    return hashes.view(np.int64)


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of ``tokens`` lexicographically.

    See Bentley and Sedgewick, "Fast algorithms for sorting and searching strings" (1997). Each
    partition is split three ways around a pivot token, and only rows equal to the pivot advance to
    the next token. This vectorised version splits all unsorted partitions in each iteration.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(tokens))
    positions = np.arange(len(tokens))
    sizes = np.array([len(tokens)])
    depths = np.array([0])
    while (is_active := (sizes > 1) & (depths < tokens.shape[1])).any():
        positions = positions[np.repeat(is_active, sizes)]
        sizes = sizes[is_active]
        depths = depths[is_active]
        rows = order[positions]
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        values = tokens[rows, depths[partition_ids]]
        pivots = values[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][
            partition_ids
        ]
        sides = (values >= pivots).view(np.int8) + (values > pivots)

        partition_sides = np.tile(np.arange(3, dtype=np.int8), len(sizes))
        sizes = np.bincount(3 * partition_ids + sides, minlength=len(partition_sides))
        depths = np.repeat(depths, 3) + (partition_sides == 1)
        new_sides = np.repeat(partition_sides, sizes)
        for side in range(3):
            order[positions[new_sides == side]] = rows[sides == side]
    return order


class SortedStrings(NamedTuple):
    """String lengths, sort ranks and the longest common prefix (LCP) array.

    Equal strings share a ``rank``. ``common`` is indexed by rank and holds the LCP length of each
    string and its predecessor in sorted order.
    """

    lengths: np.ndarray
    rank: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes]) -> "SortedStrings":
        encoded = pa.array(strings, pa.large_binary()).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        codes = encoded.indices.to_numpy()
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
        width = lengths.max() // 8 + 1
        # Tokens are 8 bytes each. The last holds the length, to distinguish padding from zero bytes in the text.
        tokens = (
            np.array(distinct, f"S{8 * width + 8}").view(">u8").reshape(-1, width + 1)
        )
        tokens[:, -1] = lengths
        order = multikey_quicksort(tokens.astype(np.uint64))

        sorted_bytes = tokens[order].view(np.uint8)
        mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
        lcp = np.minimum(
            mismatches.argmax(axis=1),
            np.minimum(lengths[order[1:]], lengths[order[:-1]]),
        )
        rank = np.empty(len(distinct), np.int64)
        rank[order] = np.arange(len(distinct))
        return cls(lengths[codes], rank[codes], np.append(0, lcp))

    def groups(self, prefix_length: int, indices: np.ndarray) -> np.ndarray:
        """Return group ids for the strings at ``indices``, grouped by their first ``prefix_length`` bytes."""
        return np.cumsum(self.common < prefix_length)[self.rank[indices]]


def repeated_extents(
    suffixes: Sequence[bytes],
    left_contexts: Sequence[bytes],
    window: int,
    anchor_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far windows shared with another suffix extend before and after each suffix's start.

    ``left_contexts`` holds the bytes preceding each suffix, reversed. A window consists of part of
    the left context plus a prefix of the suffix, and two windows match if both parts match. Both
    extents are 0 for a suffix with no shared window.
    """
    forward = SortedStrings.of(suffixes)
    backward = SortedStrings.of(left_contexts)
    context_keys = forward.rank << 32 | backward.rank
    # Suffixes with equal ranks in both directions share all windows, so check only one representative.
    distinct = np.unique(context_keys, return_index=True)[1]
    candidates = distinct[_duplicate_mask(forward.groups(anchor_bytes, distinct))]

    before, after = np.zeros((2, len(suffixes)), np.int64)
    for left_len in range(window - anchor_bytes + 1):
        right_len = window - left_len
        eligible = candidates[
            (forward.lengths[candidates] >= right_len)
            & (backward.lengths[candidates] >= left_len)
        ]
        window_keys = forward.groups(right_len, eligible) << 32 | backward.groups(
            left_len, eligible
        )
        repeated = eligible[_duplicate_mask(window_keys)]
        before[repeated] = left_len
        after[repeated] = np.maximum(after[repeated], right_len)
    is_duplicate = _duplicate_mask(context_keys)
    return np.where(is_duplicate, backward.lengths, before), np.where(
        is_duplicate, forward.lengths, after
    )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
