"""Byte-pair encoding (BPE) merges using a priority queue of candidates, with seeded dropout.

Each word's queue holds the adjacent symbol pairs that can merge into a piece. The lowest-ranked
candidate is popped, with ties going to the leftmost. It is either dropped permanently or merged,
which enqueues the pairs formed with its new neighbours. See Provilkov, Emelianenko and Voita,
"BPE-Dropout" (ACL 2020). Dropout depends only on the position's key and the piece, so results
are deterministic regardless of batching or task retries.
"""

import heapq
from functools import cached_property

import numpy as np

from wikisift.llm.arrays import KeyIndex

TOMBSTONE = -1

# Words are padded up to these bucket lengths for vectorised merging; longer words are merged individually.
_WIDTHS = (2, 3, 4, 6, 8, 11, 16, 32, 64)
_COLUMN_BITS = 6
_PIECE_BITS = 24
_NO_CANDIDATE = 1 << 62
_HASH_MULTIPLIER = 0xD6E8FEB86659FD93
_UINT64_MASK = (1 << 64) - 1


class MergeTable:
    """Maps symbol pairs to their merged piece and rank. Lower ranks merge first."""

    def __init__(self, merges: list[tuple[int, int, int, int]]):
        """Build the table from ``(left, right, piece, rank)`` tuples."""
        self._merges = np.array(merges, np.int64).reshape(-1, 4)
        left_ids, right_ids, pieces, ranks = self._merges.T
        self._pairs = KeyIndex((left_ids << 32 | right_ids).view(np.uint64))
        # Pack each candidate into one integer that sorts by rank, then by position (filled in later).
        self._candidates = np.append(
            ranks << _COLUMN_BITS + _PIECE_BITS | pieces, _NO_CANDIDATE
        )

    def candidates(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self._candidates.take(
            self._pairs.find((left_ids << 32 | right_ids).view(np.uint64))
        )

    @cached_property
    def by_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (left, right): (piece, rank)
            for left, right, piece, rank in self._merges.tolist()
        }


def merge_words(
    symbols: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    table: MergeTable,
    dropout: float,
) -> None:
    """Apply BPE merges in place to the words delimited by ``offsets``.

    Each piece overwrites its first symbol, and its other positions are set to ``TOMBSTONE``.
    ``keys`` holds the dropout key for each position.
    """
    starts, lengths = offsets[:-1], np.diff(offsets)
    for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
        bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
        if len(bucket):
            positions = np.arange(width + 1)[:, None]
            in_bounds = positions < lengths[bucket]
            symbol_indices = (starts[bucket] + positions)[in_bounds]
            words = np.full(in_bounds.shape, TOMBSTONE)
            words[in_bounds] = symbols[symbol_indices]
            _merge_words_vectorised(words, starts[bucket], keys, table, dropout)
            symbols[symbol_indices] = words[in_bounds]
    for word_index in np.flatnonzero(lengths > _WIDTHS[-1]):
        span = slice(offsets[word_index], offsets[word_index + 1])
        symbols[span] = _merge_long_word(
            symbols[span].tolist(), keys[span].tolist(), table, dropout
        )


def is_skipped(key, piece, dropout: float):
    """Return whether dropout skips a candidate, based on a keyed hash. Accepts integers or uint64 arrays."""
    hashed = (key + piece * _HASH_MULTIPLIER) & _UINT64_MASK
    for _ in range(2):
        hashed = (hashed ^ hashed >> 32) * _HASH_MULTIPLIER & _UINT64_MASK
    return hashed >> 11 < int(dropout * 2**53)


def _merge_words_vectorised(
    words: np.ndarray,
    starts: np.ndarray,
    keys: np.ndarray,
    table: MergeTable,
    dropout: float,
) -> None:
    """Apply merges to a batch of words in lockstep. Row ``i`` of ``words`` holds symbol ``i`` of each word."""
    width, num_words = len(words) - 1, words.shape[1]
    symbols = words.reshape(-1)
    indices = np.arange(words.size)
    # The last row is padding. Negative indexing also makes it the sentinel before the first row.
    next_index = indices + num_words
    prev_index = indices - num_words
    position_bits = np.repeat(np.arange(width + 1) << _PIECE_BITS, num_words)
    queue = np.full(words.size, _NO_CANDIDATE)
    queue[:-num_words] = (
        table.candidates(symbols[:-num_words], symbols[num_words:])
        + position_bits[:-num_words]
    )

    while len(
        active := np.flatnonzero(
            (best := queue.reshape(words.shape).min(axis=0)) < _NO_CANDIDATE
        )
    ):
        best = best.take(active)
        positions = best >> _PIECE_BITS & (1 << _COLUMN_BITS) - 1
        pieces = best & (1 << _PIECE_BITS) - 1
        left = positions * num_words + active
        queue[left] = _NO_CANDIDATE
        skipped = is_skipped(
            keys.take(starts.take(active) + positions), pieces.view(np.uint64), dropout
        )
        accepted = np.flatnonzero(~skipped)
        left = left.take(accepted)
        pieces = pieces.take(accepted)

        right = next_index.take(left)
        predecessor = prev_index.take(left)
        successor = next_index.take(right)
        symbols[left], symbols[right], queue[right] = pieces, TOMBSTONE, _NO_CANDIDATE
        next_index[left], prev_index[successor] = successor, left
        queue[left] = table.candidates(
            pieces, symbols.take(successor)
        ) + position_bits.take(left)
        queue[predecessor] = table.candidates(
            symbols.take(predecessor), pieces
        ) + position_bits.take(predecessor)


def _merge_long_word(
    word: list[int], keys: list[int], table: MergeTable, dropout: float
) -> list[int]:
    """Apply merges to a single word of any length, using a heap as the priority queue."""
    symbols = [*word, TOMBSTONE]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(word)))
    queue: list[tuple[int, int, int, int]] = []

    def push_candidate(left: int, right: int) -> None:
        if merge := table.by_pair.get((symbols[left], symbols[right])):
            heapq.heappush(queue, (merge[1], left, merge[0], next_index[right]))

    for position in range(len(word)):
        push_candidate(position, position + 1)
    while queue:
        _, left, piece, successor = heapq.heappop(queue)
        right = next_index[left]
        is_current = symbols[left] != TOMBSTONE and next_index[right] == successor
        if is_current and not is_skipped(keys[left], piece, dropout):
            symbols[left], symbols[right] = piece, TOMBSTONE
            next_index[left], prev_index[successor] = successor, left
            push_candidate(prev_index[left], left)
            push_candidate(left, successor)
    return symbols[:-1]
