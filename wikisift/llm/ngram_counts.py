"""Document frequencies of unigrams and bigrams in labelled texts, by fold and class."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikisift.llm.arrays import GOLDEN_GAMMA, to_list_array, hash_words, mix64
from wikisift.llm.batches import chunks, map_texts, prepare_workers
from wikisift.llm.corpus import materialize_with_stats, sanitized_text
from wikisift.operators.skew import fits_broadcast
from wikisift.sources.scratch import discard

FOLDS = 3
# Sentinel for the previous word that marks an n-gram as a unigram.
UNIGRAM_CONTEXT = np.uint64(1)
# Approximate size of one n-gram in a per-class model.
NGRAM_BYTES = 16
MAX_CLASS_MODEL_BYTES = 10 << 20
# A corpus's n-grams are larger than its text, so the shuffle is split into up to this many passes.
COUNT_PASSES = 3
# The n-grams from this many bytes of text are packed into one row per shard for the shuffle.
PACKED_BATCH_BYTES = 2 << 20

_SHARD_BYTES = 4 << 20
_FOLD_CLASS_CELLS = 2 * FOLDS
_SUM_COLUMNS = [
    *(f"texts_{cell}" for cell in range(_FOLD_CLASS_CELLS)),
    "continuations",
    "rare_followers",
]
# MinHash LSH collision probability is about 95% at a bigram Jaccard similarity of 0.8, and 0.06% at 0.2.
_BANDS, _BAND_HASHES = 10, 6


def words_in_context(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, previous word hash (0 if none) and word hash for each lowercased word."""
    words, offsets = hash_words(pc.utf8_lower(texts), symbols=False)
    previous = np.append(np.uint64(0), words)
    previous[offsets] = 0
    return np.repeat(np.arange(len(texts)), np.diff(offsets)), previous[:-1], words


def ngram_keys(previous: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(np.atleast_1d(previous)) + words


def column_as_uint64(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return table[name].to_numpy().view(np.uint64)


def counts_by_fold_and_class(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy().reshape(-1, FOLDS, 2)


def pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per ``shard``, collecting the values of each of the ``columns`` into a list."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = _run_starts(shards[order])
    list_columns = [
        to_list_array(np.append(starts, len(order)), values[order])
        for values in columns.values()
    ]
    return pa.record_batch(
        [shards[order[starts]].astype(np.int32), *list_columns], ["shard", *columns]
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def fold_of_text() -> Column:
    """Return the fold that a training example is assigned to, based on its ``text_hash``."""
    return F.pmod("text_hash", F.lit(FOLDS))


def deduplicate_examples(labelled: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return deduplicated ``(text, label, fold)`` rows and the input's ``rows`` and ``positives`` counts.

    The result is materialized. A text is a near-duplicate if it shares a MinHash band with a text
    of the same class that has a lower hash.
    """
    with_bands = map_texts(labelled, _lsh_bands, "bands array<bigint>")
    # Materialize the generated ids with the rows so that task retries cannot change them.
    with_ids = with_bands.withColumns(
        {"text_hash": F.xxhash64("text"), "number": F.monotonically_increasing_id()}
    )
    texts, input_stats = materialize_with_stats(
        with_ids, positives=F.count_if(F.col("label") == 1)
    )
    canonical_ids = (
        texts.select("label", "text_hash", "number", F.posexplode("bands"))
        .groupBy("label", "pos", "col")
        .agg(F.min(F.struct("text_hash", "number")).alias("first"))
        .groupBy("first.number")
        .count()
        .filter(F.col("count") == _BANDS)
    )
    if fits_broadcast(texts.sparkSession, input_stats["rows"], 0):
        canonical_ids = F.broadcast(canonical_ids)
    fold = fold_of_text().alias("fold")
    examples, _ = materialize_with_stats(
        texts.join(canonical_ids, "number", "left_semi").select("text", "label", fold)
    )
    discard(texts)
    return examples, input_stats


def _lsh_bands(chunk: pa.RecordBatch) -> list[pa.Array]:
    text_ids, previous, words = words_in_context(chunk["text"])
    hashes = mix64(ngram_keys(previous, words))
    starts = _run_starts(text_ids)
    bands = np.zeros((len(chunk), _BANDS), np.uint64)
    for band in range(_BANDS):
        for _ in range(_BAND_HASHES):
            hashes *= GOLDEN_GAMMA
            bands[text_ids[starts], band] += np.minimum.reduceat(hashes, starts)
    return [
        to_list_array(_BANDS * np.arange(len(chunk) + 1), bands.view(np.int64).ravel())
    ]


@dataclass(frozen=True)
class NgramCounts:
    """In-memory counts used to train both models. ``*_texts`` are document frequencies by n-gram, fold and class."""

    words: np.ndarray
    word_texts: np.ndarray
    # Per word: the number of distinct words that precede it, and the number that follow it in only one text.
    continuations: np.ndarray
    rare_followers: np.ndarray
    # Bigrams that occur in more than one text. A text's first word is scored as if it followed an unknown word.
    firsts: np.ndarray
    seconds: np.ndarray
    bigram_texts: np.ndarray


@dataclass(frozen=True)
class NgramTables:
    """The same counts as ``NgramCounts``, held in materialized DataFrames.

    ``words`` has columns ``(word, word_texts, continuations, rare_followers)`` and ``bigrams`` has
    ``(previous, word, texts)``.
    """

    words: DataFrame
    bigrams: DataFrame


def count_ngrams(
    examples: DataFrame, class_bytes: int = MAX_CLASS_MODEL_BYTES
) -> NgramCounts | NgramTables:
    """Count the unigrams and bigrams in ``(text, label, fold)`` rows. The input is scanned several times.

    The counts are collected to the driver if a per-class model would fit in ``class_bytes``;
    otherwise they are returned as DataFrames.
    """
    prepare_workers(examples.sparkSession)
    texts = examples.select(
        sanitized_text(),
        (2 * F.col("fold") + F.col("label")).cast("bigint").alias("cell"),
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    portions = min(
        COUNT_PASSES,
        math.ceil(
            total_bytes
            / _SHARD_BYTES
            / texts.sparkSession.sparkContext.defaultParallelism
        ),
    )
    shards = math.ceil(total_bytes / _SHARD_BYTES / portions)
    pass_results = []
    for portion in range(portions):
        partial_counts = texts.mapInArrow(
            partial(_emit_partial_ngram_counts, portion, portions, shards),
            "shard int, previous array<bigint>, word array<bigint>, tally array<int>",
        )
        schema = ", ".join(
            [
                "previous bigint, word bigint",
                *(f"{name} bigint" for name in _SUM_COLUMNS),
            ]
        )
        pass_results.append(
            materialize_with_stats(
                partial_counts.repartitionById(shards, "shard").mapInArrow(
                    _aggregate_shard_counts, schema
                )
            )[0]
        )

    counts = reduce(DataFrame.union, pass_results)
    doc_freqs = F.array(*_SUM_COLUMNS[:_FOLD_CLASS_CELLS])
    is_unigram = F.col("previous") == int(UNIGRAM_CONTEXT)
    words, word_stats = materialize_with_stats(
        counts.filter(is_unigram)
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .select(
            "word", doc_freqs.alias("word_texts"), *_SUM_COLUMNS[_FOLD_CLASS_CELLS:]
        )
    )
    bigrams, bigram_stats = materialize_with_stats(
        counts.filter(~is_unigram).select("previous", "word", doc_freqs.alias("texts"))
    )
    discard(*pass_results)
    if (word_stats["rows"] + bigram_stats["rows"]) * NGRAM_BYTES > class_bytes:
        return NgramTables(words, bigrams)

    word_table = words.toArrow().sort_by("word")
    bigram_table = bigrams.toArrow().sort_by(
        [("previous", "ascending"), ("word", "ascending")]
    )
    discard(words, bigrams)
    return NgramCounts(
        words=column_as_uint64(word_table, "word"),
        word_texts=counts_by_fold_and_class(word_table, "word_texts"),
        continuations=word_table["continuations"].to_numpy(),
        rare_followers=word_table["rare_followers"].to_numpy(),
        firsts=column_as_uint64(bigram_table, "previous"),
        seconds=column_as_uint64(bigram_table, "word"),
        bigram_texts=counts_by_fold_and_class(bigram_table, "texts"),
    )


def _emit_partial_ngram_counts(
    portion: int, portions: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the map-side n-gram counts for one pass, packed by shard.

    Each ``tally`` encodes a document count and its fold/class cell as ``count * _FOLD_CLASS_CELLS + cell``.
    """
    for batch in chunks(batches, PACKED_BATCH_BYTES):
        chunk_ngrams = [
            _distinct_ngrams(chunk, portion, portions) for chunk in chunks([batch])
        ]
        keys, previous, words, cells = map(np.concatenate, zip(*chunk_ngrams))
        group_keys = mix64(keys) + cells.view(np.uint64)
        order = np.argsort(group_keys)
        starts = _run_starts(group_keys[order])
        unique_indices = order[starts]
        counts = np.diff(starts, append=len(order))
        packed_counts = (counts * _FOLD_CLASS_CELLS + cells[unique_indices]).astype(
            np.int32
        )
        # Group unigrams and equal counts together, because runs of equal values compress well in the shuffle.
        compression_order = np.lexsort(
            (packed_counts, previous[unique_indices] == UNIGRAM_CONTEXT)
        )
        unique_indices = unique_indices[compression_order]
        packed_counts = packed_counts[compression_order]
        yield pack_by_shard(
            keys[unique_indices] // portions % shards,
            previous=previous[unique_indices].view(np.int64),
            word=words[unique_indices].view(np.int64),
            tally=packed_counts,
        )


def _distinct_ngrams(
    chunk: pa.RecordBatch, portion: int, portions: int
) -> tuple[np.ndarray, ...]:
    text_ids, previous, words = words_in_context(chunk["text"])
    text_ids = np.tile(text_ids, 2)
    previous = np.append(previous, np.full_like(words, UNIGRAM_CONTEXT))
    words = np.tile(words, 2)
    keys = ngram_keys(previous, words)
    pass_indices = np.flatnonzero(keys % portions == portion)
    dedup_keys = mix64(keys[pass_indices]) + text_ids[pass_indices].view(np.uint64)
    order = np.argsort(dedup_keys)
    unique_indices = pass_indices[order[_run_starts(dedup_keys[order])]]
    return (
        keys[unique_indices],
        previous[unique_indices],
        words[unique_indices],
        chunk["cell"].to_numpy()[text_ids[unique_indices]],
    )


def _aggregate_shard_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's final counts for bigrams in more than one text, then its partial counts for each word."""
    batches = list(batches)
    if not batches:
        return
    shard = pa.Table.from_batches(batches)
    previous, words, packed_counts = (
        pc.list_flatten(shard[name]).to_numpy()
        for name in ("previous", "word", "tally")
    )
    keys = ngram_keys(previous.view(np.uint64), words.view(np.uint64))
    order = np.argsort(keys)
    starts, (counts, cells) = _run_starts(keys[order]), np.divmod(
        packed_counts[order], _FOLD_CLASS_CELLS
    )
    doc_freqs = [
        np.add.reduceat(counts * (cells == cell), starts, dtype=np.uint32)
        for cell in range(_FOLD_CLASS_CELLS)
    ]
    previous, words = previous[order[starts]], words[order[starts]]

    is_unigram = previous == int(UNIGRAM_CONTEXT)
    is_singleton = sum(doc_freqs) == 1
    has_context = ~is_unigram & (previous != 0)
    column_names = ["previous", "word", *_SUM_COLUMNS]
    frequent_indices = np.flatnonzero(has_context & ~is_singleton)
    columns = [
        values[frequent_indices].astype(np.int64)
        for values in (previous, words, *doc_freqs)
    ]
    yield pa.record_batch(
        [*columns, *np.zeros((2, len(frequent_indices)), np.int64)], column_names
    )

    encoded = pa.array(
        np.append(words, previous[has_context & is_singleton])
    ).dictionary_encode()
    word_ids, context_ids = np.split(encoded.indices.to_numpy(), [len(words)])
    vocab_size = len(encoded.dictionary)
    sums = np.zeros((len(_SUM_COLUMNS), vocab_size), np.int64)
    sums[:_FOLD_CLASS_CELLS, word_ids[is_unigram]] = [
        values[is_unigram] for values in doc_freqs
    ]
    sums[_FOLD_CLASS_CELLS:] = np.bincount(
        word_ids[~is_unigram], minlength=vocab_size
    ), np.bincount(context_ids, minlength=vocab_size)
    yield pa.record_batch(
        [np.full(vocab_size, int(UNIGRAM_CONTEXT)), encoded.dictionary, *sums],
        column_names,
    )
