"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are bit-packed, with one bit per language in every cell, so ANDing an n-gram's cells gives a bitmask
of the languages that contain it. A language's hit rate over a text, corrected for its filter's
false positive rate, estimates the fraction of the text's n-grams that belong to that language.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikisift.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from wikisift.llm.batches import chunks, map_texts, prepare_workers
from wikisift.llm.corpus import materialize_with_stats, sanitized_text

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NUM_HASHES = 2
_WORD_SEPARATOR = ord(" ")
_POSITIONS_AT_ONCE = 1 << 19
_MAX_BUFFERED_NGRAMS = 1 << 21
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@cache
def _build_code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the case-folding and is-letter lookup tables, indexed by code point.

    Letters and marks fold to lowercase; everything else maps to the word separator.
    """
    folded = np.full(sys.maxunicode + 1, _WORD_SEPARATOR, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    # Only the first four Unicode planes contain letters.
    for character in filter(str.isprintable, map(chr, range(0x40000))):
        if character.isalpha() or unicodedata.category(character)[0] == "M":
            folded[ord(character)] = ord(character.lower()[0])
            is_letter[ord(character)] = character.isalpha()
    return folded, is_letter


def _normalised_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return case-folded code points, with words delimited by single separators, and per-text offsets."""
    padded = [f" {text} " for text in texts.to_pylist()]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    codes = _build_code_point_tables()[0].take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    keep_mask = codes != _WORD_SEPARATOR
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = True
    return codes[keep_mask], lengths_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )


def _hash_ngrams(
    codes: np.ndarray, offsets: np.ndarray, orders: Sequence[int]
) -> Iterator[tuple]:
    """Yield ``(hashes, text_ids, in_bounds)`` for each block of positions and each n-gram order.

    ``in_bounds`` is false for n-grams that run past the end of their text.
    """
    max_order = max(orders)
    for start in range(0, len(codes), _POSITIONS_AT_ONCE):
        size = min(_POSITIONS_AT_ONCE, len(codes) - start)
        char_hashes = mix64(
            np.pad(codes[start : start + size + max_order], (0, max_order)).astype(
                np.uint64
            )
        )
        text_ids = offsets_to_segment_ids(offsets, start, start + size)
        remaining_chars = offsets[1:].take(text_ids) - np.arange(start, start + size)
        hashes = np.zeros(size, np.uint64)
        for order in range(1, max_order + 1):
            hashes *= GOLDEN_GAMMA
            hashes += char_hashes[order - 1 : order - 1 + size]
            if order in orders:
                yield hashes, text_ids, remaining_chars >= order


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, where language ``i`` uses bit ``i % 8`` of the cells in row ``i // 8``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's predicted language and its n-gram hit rate, corrected for false positives."""
        codes, offsets = _normalised_code_points(texts)
        ngram_totals = sum(
            np.maximum(np.diff(offsets) - order + 1, 0) for order in self.orders
        )
        mask_counts = np.zeros((len(texts), len(self.cells), 256))
        for hashes, text_ids, in_bounds in _hash_ngrams(codes, offsets, self.orders):
            probes = [
                (hashes >> 32 * n & self.cells.shape[1] - 1).view(np.int64)
                for n in range(_NUM_HASHES)
            ]
            for row, cells in enumerate(self.cells):
                masks = (
                    np.bitwise_and.reduce([cells.take(probe) for probe in probes])
                    * in_bounds
                )
                mask_counts[:, row] += np.bincount(
                    256 * text_ids + masks, minlength=256 * len(texts)
                ).reshape(-1, 256)

        hits = (mask_counts @ _BITS_OF_BYTE).reshape(len(texts), -1)[
            :, : len(self.languages)
        ]
        hit_rates = hits / np.maximum(ngram_totals, 1)[:, None]
        corrected_rates = (hit_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )
        # Append an UNDETERMINED fallback, selected only if the text has no letters or there are no languages.
        has_letter = np.logical_or.reduceat(
            _build_code_point_tables()[1].take(codes), offsets[:-1]
        )
        best_indices = np.column_stack(
            [corrected_rates, np.where(has_letter, -np.inf, np.inf)]
        ).argmax(axis=1)
        scores = np.minimum(corrected_rates.max(axis=1, initial=0), 1) * has_letter
        return pa.array([*self.languages, UNDETERMINED]).take(best_indices), scores


def train_language_filters(
    documents: DataFrame,
    orders: Sequence[int] = (2, 3, 4),
    min_freq: float = 2e-6,
    min_ratio: float = 0.1,
    cell_bits: int = 20,
) -> LanguageFilters:
    """Train Bloom filters of ``2 ** cell_bits`` cells on all documents with a non-null ``lang``.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    ``min_freq`` and at least ``min_ratio`` times its frequency in any other. Without these
    thresholds, quotations in a large corpus would put every n-gram into every filter. Raises
    ``ValueError`` for more than ``MAX_LANGUAGES`` languages, which bounds the size of the filters.
    """
    orders = tuple(sorted(set(orders)))
    if not orders or orders[0] < 1 or not 1 <= cell_bits <= 32:
        raise ValueError(
            "Orders must be positive, and cell_bits must lie between 1 and 32"
        )
    prepare_workers(documents.sparkSession)
    labelled = documents.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitized_text()
    )
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, orders), "lang string, ngram bigint, count bigint"
    )
    counts, _ = materialize_with_stats(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    )

    totals = sorted(counts.groupBy("lang").agg(F.sum("count")).take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The documents have more than {MAX_LANGUAGES} languages")
    languages = tuple(language for language, _ in totals)
    lang_index = (
        F.array_position(
            F.lit(list(languages)).cast("array<string>"), F.col("lang")
        ).cast("int")
        - 1
    )
    freq = F.col("count") / F.get(
        F.lit([float(total) for _, total in totals]).cast("array<double>"), lang_index
    )
    threshold = F.greatest(
        F.lit(min_freq), min_ratio * F.max("share").over(Window.partitionBy("ngram"))
    )
    probes = [
        F.shiftrightunsigned("ngram", 32 * n).bitwiseAND((1 << cell_bits) - 1)
        for n in range(_NUM_HASHES)
    ]
    nonzero_cells = (
        counts.select("ngram", lang_index.alias("number"), freq.alias("share"))
        .filter(F.col("share") >= min_freq)
        .withColumn("least", threshold)
        .filter("share >= least")
        .select("number", F.explode(F.array(*probes)).alias("cell"))
        .groupBy(F.shiftright("number", 3).alias("row"), "cell")
        .agg(F.expr("CAST(bit_or(shiftleft(1, number % 8)) AS smallint) AS bits"))
        .toArrow()
    )
    cells = np.zeros((-(-len(languages) // 8), 1 << cell_bits), np.uint8)
    cells[nonzero_cells["row"].to_numpy(), nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy()
    )
    fill_ratios = np.array(
        [
            (cells[lang_index // 8] >> lang_index % 8 & 1).mean()
            for lang_index in range(len(languages))
        ]
    )
    return LanguageFilters(languages, orders, cells, fill_ratios**_NUM_HASHES)


def _count_ngrams(
    orders: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language, flushing early only if the buffer grows too large."""
    buffers: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
    num_buffered = 0
    for chunk in chunks(batch.sort_by("lang") for batch in batches):
        for language in chunk["lang"].unique().to_pylist():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            for hashes, _, in_bounds in _hash_ngrams(
                *_normalised_code_points(texts), orders
            ):
                buffers[language].append(
                    np.unique(hashes[in_bounds], return_counts=True)
                )
                num_buffered += len(buffers[language][-1][0])
        if num_buffered > _MAX_BUFFERED_NGRAMS:
            buffers.update(
                {
                    language: [_merge_counts(parts)]
                    for language, parts in buffers.items()
                }
            )
            num_buffered = sum(len(parts[0][0]) for parts in buffers.values())
            if num_buffered > _MAX_BUFFERED_NGRAMS // 2:
                yield from _counts_to_batches(buffers)
                buffers.clear()
                num_buffered = 0
    yield from _counts_to_batches(buffers)


def _merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*parts))
    encoded = pa.array(ngrams).dictionary_encode()
    return encoded.dictionary.to_numpy(), np.bincount(
        encoded.indices.to_numpy(), counts
    ).astype(np.int64)


def _counts_to_batches(buffers: dict[str, list]) -> Iterator[pa.RecordBatch]:
    for language, parts in buffers.items():
        ngrams, counts = _merge_counts(parts)
        columns = [pa.repeat(language, len(ngrams)), ngrams.view(np.int64), counts]
        yield pa.record_batch(columns, ["lang", "ngram", "count"])


def with_language(
    documents: DataFrame, filters: LanguageFilters, min_score: float = 0.25
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` from 0 to 1, and a ``rejected`` flag.

    Ties go to the language that sorts first. Null texts and texts without letters are labelled
    ``und`` with score 0 and rejected. Texts scoring below ``min_score`` are also rejected, but keep
    their prediction. If the filters contain no languages, every text is labelled ``und`` and only
    those without letters are rejected.

    Each row is scored independently on its full text, regardless of id, so duplicate rows get
    identical results and empty input gives empty output. Existing columns are preserved unless
    they share a name with an output column.
    """
    broadcast_filters = documents.sparkSession.sparkContext.broadcast(filters)
    predictions = map_texts(
        documents,
        lambda chunk: broadcast_filters.value.identify(chunk["text"]),
        "lang_pred string, score double",
    )
    is_low_score = F.col("score") < (min_score if filters.languages else 0)
    return predictions.withColumn(
        "rejected", is_low_score | ~sanitized_text().rlike(r"\p{L}")
    )
