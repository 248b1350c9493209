"""NumPy utilities for vectorized processing of the texts in a chunk."""

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SPACE, _WORD, _SYMBOL = range(3)
_BYTE_CLASSES = np.array(
    [
        _WORD if byte > 127 or chr(byte).isalnum() else _SYMBOL if byte > 32 else _SPACE
        for byte in range(256)
    ],
    np.uint8,
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(length)`` for each segment length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray, start: int, end: int) -> np.ndarray:
    """Return the segment ID of each position in ``[start, end)``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, start, end)))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the byte offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position of ``data`` as a little-endian uint64."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def hash_words(texts: pa.Array, symbols: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words and each text's offsets into the hash array.

    A word is a run of ASCII letters, digits and non-ASCII characters. If ``symbols`` is set, runs of
    punctuation also count as words.
    """
    data, offsets = flatten_to_bytes(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = (
        byte_classes[boundaries[:-1]] != _SPACE
        if symbols
        else byte_classes[boundaries[:-1]] == _WORD
    )
    starts = boundaries[:-1][is_word]
    lengths = np.diff(boundaries)[is_word]

    num_blocks = (lengths + 7) >> 3
    block_offsets = 8 * positions_within_segments(num_blocks)
    values = sliding_uint64_windows(data)[np.repeat(starts, num_blocks) + block_offsets]
    values &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths, num_blocks) - block_offsets, 8)
    ]
    hashes = np.add.reduceat(
        mix64(values + block_offsets.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(num_blocks)[:-1],
    )
    return hashes, np.searchsorted(starts, offsets)


class KeyIndex:
    """A hash table for vectorized position lookups in an array of distinct unsigned 64-bit ``keys``."""

    def __init__(self, keys: np.ndarray):
        self.missing = len(keys)
        self._keys = np.append(keys, np.uint64(0))
        self._bits = (4 * len(keys) + 1).bit_length()
        home_slots = self._homes(keys)
        order = np.argsort(home_slots)
        ranks = np.arange(len(keys))
        # Linear probing: insert keys in home slot order, each into the next free slot.
        slots = np.maximum.accumulate(home_slots[order] - ranks) + ranks
        self._slots = np.full(
            slots.max(initial=1 << self._bits) + 2, self.missing, np.int32
        )
        self._slots[slots] = order

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_GAMMA >> 64 - self._bits).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position, or the ``missing`` sentinel (one past the last position) if absent."""
        slots = self._homes(keys)
        positions = self._slots.take(slots)
        pending = np.flatnonzero(
            (positions != self.missing) & (self._keys.take(positions) != keys)
        )
        while len(pending):
            slots[pending] += 1
            positions[pending] = candidates = self._slots[slots[pending]]
            pending = pending[
                (candidates != self.missing) & (self._keys[candidates] != keys[pending])
            ]
        return positions
