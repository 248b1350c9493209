"""Word vectors built with random indexing.

See Sahlgren, "An introduction to random indexing" (2005). Every word has a fixed, sparse index
vector of a few +1 and -1 entries, derived from its hash. Its word vector is the sum of the index
vectors of its neighbours throughout the corpus, so words with similar contexts get similar vectors.
Words are hashed into a fixed number of rows, which bounds the table size for any vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.llm.arrays import hash_words, offsets_to_segment_ids
from wikisift.llm.batches import chunks, prepare_workers
from wikisift.llm.corpus import sanitized_text

# An index vector has an entry for each of these 16-bit fields of the word's hash.
_HASH_FIELDS = (2, 3)
_WORDS_AT_ONCE = 4096


@dataclass(frozen=True)
class WordVectors:
    """Embedding table of unit vectors. Rows that no corpus word hashes to are zero."""

    table: np.ndarray

    @property
    def pooled_size(self) -> int:
        return self.table.shape[1] + 3

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into one feature row, all zeros if it has no words.

        The row holds the mean vector and three features that separate repetitive text from prose:
        the norm of the mean, its norm when repeats of a word count as zero, and the mean
        similarity of adjacent words.
        """
        hashes, offsets = hash_words(texts, symbols=True)
        row_indices = _hashes_to_row_indices(hashes, len(self.table))
        pooled = np.zeros((len(texts), self.pooled_size), np.float32)
        for features, (start, end) in zip(pooled, pairwise(offsets)):
            unique_rows, counts = np.unique(row_indices[start:end], return_counts=True)
            unique_vectors = self.table.take(unique_rows, axis=0)
            features[:-3] = counts.astype(np.float32) @ unique_vectors
            features[-3:-1] = np.linalg.norm(
                [features[:-3], unique_vectors.sum(axis=0)], axis=1
            )
            for offset in range(start, end, _WORDS_AT_ONCE):
                vectors = self.table.take(
                    row_indices[offset : min(offset + _WORDS_AT_ONCE + 1, end)], axis=0
                )
                features[-1] += np.vdot(vectors[1:], vectors[:-1])
            features /= max(end - start, 1)
        return pooled


def _hashes_to_row_indices(hashes: np.ndarray, num_rows: int) -> np.ndarray:
    return (hashes.astype(np.uint32) % num_rows).view(np.int32)


def learn_word_vectors(
    documents: DataFrame, num_rows: int = 1 << 15, dimensions: int = 64, window: int = 1
) -> WordVectors:
    """Learn word vectors by summing contexts of ``window`` words on each side over all documents.

    Case is preserved and runs of punctuation count as words, since both are strong quality signals.
    Each task pre-aggregates its own table, so the shuffled and collected tables are bounded by
    ``num_rows`` x ``dimensions`` integers for any corpus. The result is independent of partitioning.
    """
    dim_cols = [f"d{dimension}" for dimension in range(dimensions)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_rows, dimensions), np.int64)
        for chunk in chunks(batches):
            _accumulate_contexts(sums, *hash_words(chunk["text"], symbols=True), window)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *np.ascontiguousarray(sums[nonzero_rows].T)],
            ["row", *dim_cols],
        )

    prepare_workers(documents.sparkSession)
    schema = ", ".join(f"{name} bigint" for name in ("row", *dim_cols))
    partial_sums = documents.select(sanitized_text()).mapInArrow(sum_contexts, schema)
    totals = (
        partial_sums.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in dim_cols))
        .toArrow()
    )
    table = np.zeros((num_rows, dimensions))
    table[totals["row"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in dim_cols]
    )
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    return WordVectors(table.astype(np.float32))


def _accumulate_contexts(
    sums: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, window: int
) -> None:
    num_rows, dimensions = sums.shape
    flat_sums = sums.reshape(-1)
    row_starts = _hashes_to_row_indices(hashes, num_rows).astype(np.int64) * dimensions
    text_ids = offsets_to_segment_ids(offsets, 0, len(hashes))
    for field in _HASH_FIELDS:
        bits = (hashes >> 16 * field & 0xFFFF).view(np.int64)
        dim_indices = (bits >> 1) % dimensions
        signs = (bits & 1) * 2 - 1
        for gap in range(1, window + 1):
            same_text = text_ids[gap:] == text_ids[:-gap]
            np.add.at(
                flat_sums,
                row_starts[:-gap] + dim_indices[gap:],
                signs[gap:] * same_text,
            )
            np.add.at(
                flat_sums,
                row_starts[gap:] + dim_indices[:-gap],
                signs[:-gap] * same_text,
            )
