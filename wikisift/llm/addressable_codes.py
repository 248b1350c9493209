"""Directly addressable codes (DACs): a variable-length integer encoding with random access.

See Brisaboa, Ladra and Navarro, "DACs: bringing direct access to variable-length codes" (2013).
Level 0 stores the least significant byte of every value, level 1 the next byte of those that have
one, and so on. A continuation bitmap marks the values that extend to the next level, and the rank
of a value's bit is its position there. A rank directory limits each bitmap scan to one cache line.

Binary layout (little-endian, with each section padded to a multiple of eight bytes):

    uint64[4]    number of values in each level
    for each non-empty level:
        uint8[n]                 one byte per value
        if the next level is also non-empty:
        uint64[8 * blocks]       continuation bitmap, in blocks of 512 bits
        uint32[blocks]           number of set bits before each block
"""

from typing import NamedTuple

import numpy as np

from wikisift.llm.arrays import lengths_to_offsets

_LEVELS = 4
_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


def encode_numbers(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers as directly addressable codes."""
    level_sizes = np.zeros(_LEVELS, "<u8")
    sections = []
    for level in range(_LEVELS):
        level_sizes[level] = len(values)
        sections.append(values.astype(np.uint8))
        has_next_byte = values > 255
        if not has_next_byte.any():
            break
        bitmap = np.packbits(
            np.pad(has_next_byte, (0, -len(values) % _BLOCK_BITS)), bitorder="little"
        )
        block_popcounts = (
            np.bitwise_count(bitmap.view("<u8"))
            .reshape(-1, len(_WORD_STARTS))
            .sum(axis=1)
        )
        sections += [
            bitmap,
            lengths_to_offsets(block_popcounts.astype(np.int64))[:-1].astype("<u4"),
        ]
        values = values.compress(has_next_byte) >> 8
    return pack_aligned([level_sizes, *sections])


def pack_aligned(arrays: list[np.ndarray]) -> bytes:
    """Concatenate the arrays as bytes, padding each to a multiple of eight bytes."""
    return b"".join(array.tobytes() + bytes(-array.nbytes % 8) for array in arrays)


class AlignedReader:
    """Zero-copy reader for arrays serialized by ``pack_aligned``."""

    def __init__(self, buffer):
        self.rest = memoryview(buffer)

    def take(self, dtype: str, count: int) -> np.ndarray:
        array = np.frombuffer(self.rest, dtype, count)
        self.rest = self.rest[array.nbytes + -array.nbytes % 8 :]
        return array


class _Level(NamedTuple):
    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray

    def continues(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.bitmap.reshape(-1)[positions >> 6]
            >> (positions & 63).astype(np.uint64)
            & 1
        ) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position."""
        block_ids, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        preceding_bits = (
            self.bitmap[block_ids]
            & _LOW_BIT_MASKS[np.clip(bit_offsets[:, None] - _WORD_STARTS, 0, 64)]
        )
        return self.ranks[block_ids] + np.bitwise_count(preceding_bits).sum(
            axis=1, dtype=np.int64
        )


class AddressableCodes:
    """Random-access reader for DAC-encoded integers in a buffer, such as a memory-mapped file."""

    def __init__(self, buffer):
        reader = AlignedReader(buffer)
        level_sizes = reader.take("<u8", _LEVELS).tolist()
        self._levels = []
        for size, next_size in zip(level_sizes, [*level_sizes[1:], 0]):
            chunks = reader.take("u1", size)
            if not next_size:
                self._last_chunks = chunks
                break
            num_blocks = -(-size // _BLOCK_BITS)
            bitmap = reader.take("<u8", num_blocks * len(_WORD_STARTS)).reshape(
                num_blocks, -1
            )
            self._levels.append(_Level(chunks, bitmap, reader.take("<u4", num_blocks)))
        self._size = level_sizes[0]

    def __len__(self) -> int:
        return self._size

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode only the values at ``positions``."""
        positions = np.asarray(positions, np.int64)
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError("A position lies outside the codes")
        values = np.zeros(len(positions), np.uint32)
        pending = np.arange(len(positions))
        for depth, level in enumerate(self._levels):
            values[pending] |= level.chunks[positions].astype(np.uint32) << 8 * depth
            has_next_byte = level.continues(positions)
            pending = pending[has_next_byte]
            positions = level.rank(positions[has_next_byte])
        values[pending] |= self._last_chunks[positions].astype(np.uint32) << 8 * len(
            self._levels
        )
        return values

    def decode(self) -> np.ndarray:
        """Decode all values in order, without rank lookups."""
        values = self._last_chunks.astype(np.uint32)
        for level in reversed(self._levels):
            has_next_byte = np.unpackbits(
                level.bitmap.view(np.uint8), bitorder="little"
            ).view(bool)
            high_bits = np.zeros(len(level.chunks), np.uint32)
            high_bits[np.flatnonzero(has_next_byte)] = values << 8
            values = high_bits | level.chunks
        return values
