"""A Bloom filter over benchmark item windows, used to prefilter nearly all non-matching text.

It uses a few bytes per window, versus hundreds for a suffix automaton, and its size is capped. The
false positive rate rises as the filter fills up, but there are no false negatives.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    hash_words,
    mix64,
    offsets_to_segment_ids,
)
from wikisift.llm.batches import chunks, prepare_workers
from wikisift.llm.corpus import sanitized_text

CANDIDATE_SPANS_TYPE = "array<struct<start: bigint, end: bigint, hash: bigint>>"

_NUM_HASHES = 8
_BITS_PER_WINDOW = 32
_LOW_32_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class WindowFilter:
    """Bloom filter holding the window ``lengths`` in words and a bit array packed into uint64 ``cells``."""

    lengths: frozenset[int]
    cells: np.ndarray

    def screen(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's word count and the spans that may match a window (``CANDIDATE_SPANS_TYPE``)."""
        word_hashes, offsets = _normalised_words(texts)
        candidates = [np.empty((3, 0), np.int64)]
        for length, hashes, starts in _hash_windows(word_hashes, offsets, self.lengths):
            for probe in range(_NUM_HASHES):
                bit_indices = ((hashes & _LOW_32_MASK) + probe * (hashes >> 32 | 1)) % (
                    64 * len(self.cells)
                )
                is_set = (
                    self.cells[bit_indices >> 6] >> (bit_indices & 63) & 1
                ).astype(bool)
                hashes, starts = hashes[is_set], starts[is_set]
            candidates.append(
                np.stack([starts, starts + length, hashes.view(np.int64)])
            )
        spans = np.concatenate(candidates, axis=1)
        spans = spans.take(np.argsort(spans[0]), axis=1)
        span_offsets = np.searchsorted(spans[0], offsets)
        spans[:2] -= np.repeat(offsets[:-1], np.diff(span_offsets))
        return np.diff(offsets), to_list_array(
            span_offsets,
            pa.StructArray.from_arrays(list(spans), ["start", "end", "hash"]),
        )


def list_windows(items: DataFrame, window: int) -> DataFrame:
    """Return the distinct ``(length, hash, shard)`` of all windows in the ``(text, shard)`` rows.

    A window is an n-gram of ``window`` words, or the entire item if it is shorter.
    """
    prepare_workers(items.sparkSession)
    texts = items.select(sanitized_text(), F.col("shard").cast("bigint"))
    return texts.mapInArrow(
        partial(_emit_window_hashes, window), "length bigint, hash bigint, shard bigint"
    ).distinct()


def build_window_filter(windows: DataFrame, max_bytes: int = 64 << 20) -> WindowFilter:
    """Build a Bloom filter from the output of ``list_windows``, which is read twice.

    Bits are set on the executors, so ``max_bytes`` bounds the collected data for any benchmark size.
    """
    num_windows, lengths = windows.agg(F.count("*"), F.collect_set("length")).first()
    cells = np.zeros(
        max(1, min(num_windows * _BITS_PER_WINDOW // 64, max_bytes // 8)), np.uint64
    )

    start = F.col("hash").bitwiseAND(_LOW_32_MASK)
    stride = F.shiftrightunsigned("hash", 32).bitwiseOR(1)
    bit_indices = F.array(
        *((start + probe * stride) % (64 * len(cells)) for probe in range(_NUM_HASHES))
    )
    nonzero_cells = (
        windows.select(F.explode(bit_indices).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    cells[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    return WindowFilter(frozenset(lengths), cells)


def _emit_window_hashes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        word_hashes, offsets = _normalised_words(chunk["text"])
        lengths = np.minimum(np.diff(offsets), window)
        row_ids = offsets_to_segment_ids(offsets, 0, len(word_hashes))
        for length, hashes, starts in _hash_windows(
            word_hashes, offsets, set(lengths.tolist())
        ):
            is_window = lengths[row_ids[starts]] == length
            shards = chunk["shard"].take(row_ids[starts[is_window]])
            columns = [
                np.full(len(shards), length),
                hashes[is_window].view(np.int64),
                shards,
            ]
            yield pa.record_batch(columns, ["length", "hash", "shard"])


def _normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(pc.ascii_lower(texts), symbols=False)


def _hash_windows(
    word_hashes: np.ndarray, offsets: np.ndarray, lengths: Collection[int]
) -> Iterator[tuple]:
    """Yield ``(length, hashes, starts)`` for the n-grams of each length in ``lengths``."""
    row_ids = offsets_to_segment_ids(offsets, 0, len(word_hashes))
    remaining_words = offsets[1:].take(row_ids) - np.arange(len(word_hashes))
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for length in range(1, min(max(lengths, default=0), len(word_hashes)) + 1):
        hashes = hashes[:-1] * GOLDEN_GAMMA + word_hashes[length - 1 :]
        if length in lengths:
            starts = np.flatnonzero(remaining_words >= length)
            yield length, mix64(hashes[starts]), starts
