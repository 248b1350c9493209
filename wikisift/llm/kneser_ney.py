"""Two Kneser-Ney bigram models with shared counts, stored in memory or in tables.

A word's probability is ``backoff(previous) * unigram(word) + direct(previous, word)``, where ``direct``
is 0 for an unknown bigram. The log ratio of the two models is therefore a sum of one weight per word
and one per known bigram, so models of any size can be stored as a table of these weights.
"""

import math
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikisift.llm.arrays import KeyIndex, sigmoid
from wikisift.llm.batches import chunks, map_texts
from wikisift.llm.corpus import materialize_with_stats, temp_column_name, sanitized_text
from wikisift.llm.ngram_counts import (
    UNIGRAM_CONTEXT,
    FOLDS,
    PACKED_BATCH_BYTES,
    COUNT_PASSES,
    NgramCounts,
    NgramTables,
    counts_by_fold_and_class,
    fold_of_text,
    column_as_uint64,
    ngram_keys,
    pack_by_shard,
    words_in_context,
)
from wikisift.operators.skew import find_hot_keys, skew_join, shuffle_partitions
from wikisift.sources.scratch import discard

_DISCOUNT = 0.75
# The log-likelihood ratio, in nats, at which an n-gram's observed class fractions get half the weight.
_SMOOTHING_STRENGTH = 7.0
# A view of the counts uses the labels of all folds but one held-out fold. The last view uses every fold.
_VIEW_FOLD_MASKS = 1 - np.eye(FOLDS + 1, FOLDS)
_WEIGHT_COLUMNS = [f"weight_{view}" for view in range(len(_VIEW_FOLD_MASKS))]
_WEIGHT_DDL = ", ".join(
    ["key bigint, texts bigint", *(f"{name} float" for name in _WEIGHT_COLUMNS)]
)
# Count and summed document frequency of a context word's common bigrams: the total, then each view's toxic share.
_FOLLOWER_COLUMNS = [
    f"{name}_{index}"
    for name in ("bigrams", "texts")
    for index in range(len(_VIEW_FOLD_MASKS) + 1)
]
# Sentinel used as the next word at the end of a text.
_END_OF_TEXT = np.uint64(0)
_WEIGHTS_PER_SHARD = 1_000_000
_SHARD_KEYS_DDL = "shard int, key array<bigint>"
_LOOKUP_REQUEST_DDL = f"{_SHARD_KEYS_DDL}, text_hash array<bigint>, words array<bigint>"


class KneserNeyModels:
    """Interpolated bigram models. In every array, row 0 is the non-toxic model and row 1 the toxic one."""

    def __init__(self, counts: NgramCounts, held_out_fold: int | None = None):
        """Fit both models, excluding the labels of ``held_out_fold`` if given."""
        train_folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
        self._words = KeyIndex(counts.words)
        self._bigrams = KeyIndex(ngram_keys(counts.firsts, counts.seconds))
        context_indices = self._words.find(counts.firsts)
        word_indices = self._words.find(counts.seconds)

        word_doc_freqs = counts.word_texts[:, train_folds].sum(axis=1)
        toxic_prior = (word_doc_freqs[:, 1].sum() + 1) / (word_doc_freqs.sum() + 2)
        word_toxicity = _toxic_fraction(word_doc_freqs, toxic_prior)
        bigram_toxicity = _toxic_fraction(
            counts.bigram_texts[:, train_folds].sum(axis=1), word_toxicity[word_indices]
        )
        pooled_counts = counts.bigram_texts.sum(axis=(1, 2))

        # The last column of each array is reserved for the unknown word or bigram.
        vocab_size = len(counts.words) + 1
        self._unigram, self._backoff = np.ones((2, 2, vocab_size), np.float32)
        self._direct = np.zeros((2, len(context_indices) + 1), np.float32)
        if not len(counts.words):
            return
        for label in (0, 1):
            class_prior, word_fractions, bigram_fractions = (
                p if label else 1 - p
                for p in (toxic_prior, word_toxicity, bigram_toxicity)
            )
            discounted_mass = np.append(
                word_fractions * (counts.continuations - _DISCOUNT), 0
            )
            backoff_mass = _DISCOUNT * word_fractions.sum()
            self._unigram[label] = (discounted_mass + backoff_mass / vocab_size) / (
                discounted_mass.sum() + backoff_mass
            )

            rare_mass = np.append(class_prior * counts.rare_followers, 0)
            total_mass = rare_mass + np.bincount(
                context_indices, bigram_fractions * pooled_counts, vocab_size
            )
            backoff_mass = rare_mass + np.bincount(
                context_indices, bigram_fractions * _DISCOUNT, vocab_size
            )
            np.divide(
                backoff_mass, total_mass, out=self._backoff[label], where=total_mass > 0
            )
            self._direct[label, :-1] = (
                bigram_fractions
                * (pooled_counts - _DISCOUNT)
                / total_mass[context_indices]
            )

    def probabilities(self, previous: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each model's probability of the hashed ``words`` given ``previous``."""
        direct = self._direct.take(
            self._bigrams.find(ngram_keys(previous, words)), axis=1
        )
        backoff = self._backoff.take(self._words.find(previous), axis=1)
        return direct + backoff * self._unigram.take(self._words.find(words), axis=1)

    def log_ratios(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-word toxic/non-toxic log-likelihood ratio (0 if no words) and word count."""
        row_indices, previous, words = words_in_context(texts)
        non_toxic, toxic = self.probabilities(previous, words).astype(float)
        lengths = np.bincount(row_indices, minlength=len(texts))
        return (
            np.bincount(row_indices, np.log(toxic / non_toxic), len(texts))
            / np.maximum(lengths, 1),
            lengths,
        )

    def with_log_ratio(self, documents: DataFrame, word_count_col: str) -> DataFrame:
        """Add ``log_ratio`` and a word count column named by ``word_count_col``."""
        broadcast_models = documents.sparkSession.sparkContext.broadcast(self)
        output_ddl = f"log_ratio double, {word_count_col} bigint"
        return map_texts(
            documents,
            lambda chunk: broadcast_models.value.log_ratios(chunk["text"]),
            output_ddl,
        )


def _toxic_fraction(doc_freqs: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
    """Estimate n-gram toxic fractions from per-class document frequencies, smoothed towards ``prior``."""
    non_toxic, toxic = doc_freqs.T
    observed = np.clip(
        (toxic + 0.1 * prior) / (non_toxic + toxic + 0.1), 1e-6, 1 - 1e-6
    )
    log_likelihood_ratio = toxic * np.log(observed / prior) + non_toxic * np.log(
        (1 - observed) / (1 - prior)
    )
    return prior + sigmoid(log_likelihood_ratio - _SMOOTHING_STRENGTH) * (
        observed - prior
    )


class StoredModels:
    """Kneser-Ney models backed by a weight table that lives as long as the Spark application.

    At most ``max_broadcast_weights`` weights, those of the most frequent n-grams, are broadcast. All
    other n-grams are looked up in the sharded table, so the limit does not affect results.
    """

    def __init__(self, counts: NgramTables, max_broadcast_weights: int):
        self._view = FOLDS
        self._weights, self._unknown = _compute_ngram_weights(counts)
        freq_histogram = np.array(
            sorted(self._weights.groupBy("texts").count().collect(), reverse=True)
        )
        rare_bins = freq_histogram[
            np.cumsum(freq_histogram[:, 1]) > max_broadcast_weights
        ]
        is_frequent = F.col("texts") > int(rare_bins[:, 0].max(initial=0))
        self._frequent, self._rare = self._weights.filter(
            is_frequent
        ).toArrow(), self._weights.filter(~is_frequent)
        self._least_shards = math.ceil(rare_bins[:, 1].sum() / _WEIGHTS_PER_SHARD)
        # Maps (view, DataFrame) to its text hash join key and the ratios precomputed by ``look_ahead``.
        self._ready: dict[tuple[int, DataFrame], tuple[Column, list[DataFrame]]] = {}

    def without_fold(self, fold: int | None) -> "StoredModels":
        """Return the models with the labels of ``fold`` held out."""
        models = copy(self)
        models._view = FOLDS if fold is None else fold
        return models

    def look_ahead(self, documents: DataFrame, folds: list[DataFrame]) -> None:
        """Precompute ``with_log_ratio`` for ``documents``, and out-of-fold for each of the ``folds``.

        The folds reference ``documents`` by ``text_hash``, so an n-gram is shuffled once for both its weights.
        """
        texts, ratio_tables = _hashed_texts(documents), []
        for fold, examples in enumerate(folds):
            ratio_tables += self._ratios(
                [fold, FOLDS], [texts.filter(fold_of_text() == fold)]
            )
            self._ready[fold, examples] = F.col("text_hash"), [ratio_tables[fold]]
        self._ready[FOLDS, documents] = F.xxhash64(sanitized_text()), ratio_tables

    def with_log_ratio(self, documents: DataFrame, word_count_col: str) -> DataFrame:
        """Add ``log_ratio`` and a word count column named by ``word_count_col``. Reads the input several times."""
        text_hash, ratio_tables = self._ready.get(
            (self._view, documents), (F.xxhash64(sanitized_text()), None)
        )
        if ratio_tables is None:
            # A single fold is small enough to score in one pass.
            texts = _hashed_texts(documents)
            num_passes = COUNT_PASSES if self._view == FOLDS else 1
            pass_id = F.pmod("text_hash", F.lit(num_passes))
            ratio_tables = self._ratios(
                [self._view], [texts.filter(pass_id == i) for i in range(num_passes)]
            )

        join_key = temp_column_name()
        ratio_col = temp_column_name()
        ratios = reduce(DataFrame.union, ratio_tables).select(
            "text_hash", f"ratio_{self._view}", "words"
        )
        scored = skew_join(
            documents.withColumn(join_key, text_hash),
            ratios.toDF(join_key, ratio_col, word_count_col),
            join_key,
        )
        return scored.withColumn("log_ratio", F.col(ratio_col)).drop(
            join_key, ratio_col
        )

    def _ratios(
        self, views: list[int], text_splits: list[DataFrame]
    ) -> list[DataFrame]:
        """Materialize a table of ``text_hash``, per-view ratios and ``words`` for each split of hashed texts."""
        spark = self._weights.sparkSession
        weight_cols = _view_column_names("weight", views)
        score_cols = _view_column_names("evidence", views)
        frequent_weights = [
            np.append(self._frequent[name].to_numpy(), np.float32(0))
            for name in weight_cols
        ]
        broadcast_weights = spark.sparkContext.broadcast(
            (
                KeyIndex(column_as_uint64(self._frequent, "key")),
                frequent_weights,
                self._unknown[views],
            )
        )
        shards = max(
            self._least_shards,
            shuffle_partitions(spark) // COUNT_PASSES,
            spark.sparkContext.defaultParallelism,
        )
        # A second weight column grows the table by a third; add shards to keep the task size constant.
        shards += math.ceil(self._least_shards * (len(views) - 1) / 3)
        rare_weights = self._rare.select("key", *weight_cols).mapInArrow(
            partial(_shard_weights, shards),
            ", ".join(
                [_SHARD_KEYS_DDL, *(f"{name} array<float>" for name in weight_cols)]
            ),
        )
        schema = ", ".join(
            [_LOOKUP_REQUEST_DDL, *(f"{name} array<double>" for name in score_cols)]
        )
        per_word_ratios = [
            F.sum(name) / F.greatest(F.sum("words"), F.lit(1)) for name in score_cols
        ]
        ratio_tables = []
        for texts in text_splits:
            ratios = (
                texts.mapInArrow(
                    partial(_score_frequent_ngrams, broadcast_weights, shards, views),
                    schema,
                )
                .unionByName(rare_weights, allowMissingColumns=True)
                .repartitionById(shards, "shard")
                .sortWithinPartitions(F.isnull(weight_cols[0]))
                .mapInArrow(
                    partial(_score_rare_ngrams, views),
                    ", ".join(
                        [
                            "text_hash bigint, words bigint",
                            *(f"{name} double" for name in score_cols),
                        ]
                    ),
                )
                .groupBy("text_hash")
                .agg(*per_word_ratios, F.max("words"))
            )
            ratio_tables.append(
                materialize_with_stats(
                    ratios.toDF(
                        "text_hash", *_view_column_names("ratio", views), "words"
                    )
                )[0]
            )
        broadcast_weights.unpersist()
        return ratio_tables


def _hashed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(sanitized_text()).withColumn(
        "text_hash", F.xxhash64("text")
    )


def _view_column_names(prefix: str, views: list[int]) -> list[str]:
    return [f"{prefix}_{view}" for view in views]


@dataclass(frozen=True)
class _UnigramTotals:
    """Toxic prior per view (``overall``); discounted (``kept``) and backoff (``freed``) mass per class and view."""

    overall: np.ndarray
    kept: np.ndarray
    freed: np.ndarray
    vocabulary: int

    def unigrams(self, discounted_mass: np.ndarray | float) -> np.ndarray:
        return (discounted_mass + self.freed / self.vocabulary) / (
            self.kept + self.freed
        )


def _compute_ngram_weights(counts: NgramTables) -> tuple[DataFrame, np.ndarray]:
    """Return a table of n-gram keys, document frequencies and per-view weights, plus the unknown-word weights."""
    count_sums = (F.sum(F.col("word_texts")[i]) for i in range(2 * FOLDS))
    num_known_words, *doc_freqs = counts.words.agg(F.count("*"), *count_sums).first()
    non_toxic, toxic = (_VIEW_FOLD_MASKS @ np.reshape(doc_freqs, (FOLDS, 2))).T
    toxic_prior = ((toxic + 1) / (non_toxic + toxic + 2))[:, None]
    masses = counts.words.mapInArrow(
        partial(_unigram_masses, toxic_prior), "place bigint, mass double"
    )
    masses = np.array(sorted(masses.groupBy("place").sum("mass").collect()))[:, 1]
    totals = _UnigramTotals(
        toxic_prior, *masses.reshape(2, 2, -1, 1), num_known_words + 1
    )

    # Much of the vocabulary occurs in only one text. These singletons are in no common bigram, so they skip the join.
    is_common = sum(F.col("word_texts")[i] for i in range(2 * FOLDS)) > 1
    common_words = counts.words.filter(is_common)
    singletons = counts.words.filter(~is_common)
    bigrams, _ = materialize_with_stats(
        skew_join(counts.bigrams, common_words.drop("rare_followers"), "word", "inner")
    )
    schema = ", ".join(
        ["word bigint", *(f"{name} double" for name in _FOLLOWER_COLUMNS)]
    )
    follower_counts = (
        bigrams.mapInArrow(partial(_follower_counts, toxic_prior), schema)
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in _FOLLOWER_COLUMNS))
    )
    words, _ = materialize_with_stats(
        common_words.join(follower_counts, "word", "left")
        .unionByName(singletons, allowMissingColumns=True)
        .fillna(0)
    )
    contexts = words.filter(F.col(_FOLLOWER_COLUMNS[0]) > 0).select(
        F.col("word").alias("previous"), "rare_followers", *_FOLLOWER_COLUMNS
    )
    bigrams_with_context = skew_join(
        bigrams,
        contexts,
        "previous",
        "inner",
        find_hot_keys(counts.bigrams, "previous"),
    )
    weights, _ = materialize_with_stats(
        words.mapInArrow(partial(_word_weights, totals), _WEIGHT_DDL).union(
            bigrams_with_context.mapInArrow(
                partial(_bigram_weights, totals), _WEIGHT_DDL
            )
        )
    )
    discard(bigrams, words)
    return weights, _log_ratio(totals.unigrams(0)).ravel()


def _class_fractions(toxic_fraction: np.ndarray) -> np.ndarray:
    return np.stack([1 - toxic_fraction, toxic_fraction])


def _log_ratio(by_class: np.ndarray) -> np.ndarray:
    return np.log(by_class[1] / by_class[0])


def _toxic_fractions_by_view(
    batch: pa.RecordBatch, counts_col: str, prior: np.ndarray
) -> np.ndarray:
    """Return each n-gram's toxic fraction per view, from the document frequencies in ``counts_col``."""
    return _toxic_fraction(
        _VIEW_FOLD_MASKS @ counts_by_fold_and_class(batch, counts_col), prior
    )


def _pooled_counts(batch: pa.RecordBatch, counts_col: str) -> np.ndarray:
    return counts_by_fold_and_class(batch, counts_col).sum(axis=(1, 2))


def _discounted_mass(batch: pa.RecordBatch, word_toxicity: np.ndarray) -> np.ndarray:
    return _class_fractions(word_toxicity) * (
        batch["continuations"].to_numpy() - _DISCOUNT
    )


def _unigram_masses(
    overall: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_toxicity = _toxic_fractions_by_view(batch, "word_texts", overall)
        masses = np.sum(
            [
                _discounted_mass(batch, word_toxicity),
                _DISCOUNT * _class_fractions(word_toxicity),
            ],
            axis=-1,
        ).ravel()
        yield pa.record_batch([np.arange(len(masses)), masses], ["place", "mass"])


def _follower_counts(
    overall: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fractions = np.vstack(
            [
                np.ones(len(batch)),
                _toxic_fractions_by_view(
                    batch,
                    "texts",
                    _toxic_fractions_by_view(batch, "word_texts", overall),
                ),
            ]
        )
        yield pa.record_batch(
            [
                batch["previous"],
                *fractions,
                *fractions * _pooled_counts(batch, "texts"),
            ],
            ["word", *_FOLLOWER_COLUMNS],
        )


def _context_masses(
    batch: pa.RecordBatch, overall: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context word's backoff mass and total mass, per class and view."""
    follower_counts = np.reshape(
        [batch[name].to_numpy() for name in _FOLLOWER_COLUMNS], (2, -1, len(batch))
    )
    bigram_counts, doc_freqs = np.stack(
        [follower_counts[:, :1] - follower_counts[:, 1:], follower_counts[:, 1:]],
        axis=1,
    )
    rare_mass = _class_fractions(overall) * batch["rare_followers"].to_numpy()
    return rare_mass + _DISCOUNT * bigram_counts, rare_mass + doc_freqs


def _build_weight_batch(
    keys: np.ndarray, doc_freqs: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [keys.view(np.int64), doc_freqs, *weights.astype(np.float32)],
        ["key", "texts", *_WEIGHT_COLUMNS],
    )


def _word_weights(
    totals: _UnigramTotals, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each word's weight relative to an unknown word, plus its backoff, which an end-of-text entry cancels."""
    for batch in batches:
        unigrams = totals.unigrams(
            _discounted_mass(
                batch, _toxic_fractions_by_view(batch, "word_texts", totals.overall)
            )
        )
        backoff_mass, total_mass = _context_masses(batch, totals.overall)
        backoff = _log_ratio(
            np.divide(
                backoff_mass,
                total_mass,
                out=np.ones_like(backoff_mass),
                where=total_mass > 0,
            )
        )
        words = column_as_uint64(batch, "word")
        doc_freqs = _pooled_counts(batch, "word_texts")
        yield _build_weight_batch(
            ngram_keys(UNIGRAM_CONTEXT, words),
            doc_freqs,
            _log_ratio(unigrams / totals.unigrams(0)) + backoff,
        )
        yield _build_weight_batch(
            ngram_keys(words, _END_OF_TEXT), np.ones_like(doc_freqs), -backoff
        ).filter(backoff.any(axis=0))


def _bigram_weights(
    totals: _UnigramTotals, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_toxicity = _toxic_fractions_by_view(batch, "word_texts", totals.overall)
        pooled_counts = _pooled_counts(batch, "texts")
        direct = _class_fractions(
            _toxic_fractions_by_view(batch, "texts", word_toxicity)
        ) * (pooled_counts - _DISCOUNT)
        backoff_term = _context_masses(batch, totals.overall)[0] * totals.unigrams(
            _discounted_mass(batch, word_toxicity)
        )
        keys = ngram_keys(
            column_as_uint64(batch, "previous"), column_as_uint64(batch, "word")
        )
        yield _build_weight_batch(
            keys, pooled_counts, _log_ratio(1 + direct / backoff_term)
        )


def _shard_weights(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pack_by_shard(
            column_as_uint64(batch, "key") % shards,
            **{name: batch[name].to_numpy() for name in batch.schema.names},
        )


def _score_frequent_ngrams(
    frequent: Broadcast,
    shards: int,
    views: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial scores from the broadcast weights and lookup requests for all other n-grams, packed by shard."""
    (index, weights, unknown_weights), score_cols = frequent.value, _view_column_names(
        "evidence", views
    )

    def score_chunk(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        row_indices, previous, words = words_in_context(chunk["text"])
        lengths = np.bincount(row_indices, minlength=len(chunk))
        last_indices = np.cumsum(lengths)[lengths > 0] - 1
        keys = np.concatenate(
            [
                ngram_keys(UNIGRAM_CONTEXT, words),
                ngram_keys(previous, words),
                ngram_keys(words[last_indices], _END_OF_TEXT),
            ]
        )
        row_indices, positions = np.concatenate(
            [row_indices, row_indices, row_indices[last_indices]]
        ), index.find(keys)
        scores = [
            np.bincount(row_indices, view_weights[positions], len(chunk))
            + baseline * lengths
            for view_weights, baseline in zip(weights, unknown_weights)
        ]
        miss_indices = np.flatnonzero(positions == index.missing)
        return (
            lengths,
            keys[miss_indices],
            chunk["text_hash"].to_numpy()[row_indices[miss_indices]],
            *scores,
        )

    element_types = dict.fromkeys(
        ["key", "text_hash", "words"], pa.int64()
    ) | dict.fromkeys(score_cols, pa.float64())
    schema = pa.schema(
        {"shard": pa.int32()}
        | {name: pa.list_(dtype) for name, dtype in element_types.items()}
    )
    for batch in chunks(batches, PACKED_BATCH_BYTES):
        lengths, keys, request_text_hashes, *scores = map(
            np.concatenate, zip(*map(score_chunk, chunks([batch])))
        )
        text_hashes = batch["text_hash"].to_numpy()
        for packed in (
            pack_by_shard(
                (text_hashes >> 8) % shards,
                text_hash=text_hashes,
                words=lengths,
                **dict(zip(score_cols, scores)),
            ),
            pack_by_shard(
                keys % shards, key=keys.view(np.int64), text_hash=request_text_hashes
            ),
        ):
            columns = dict(zip(packed.schema.names, packed.columns))
            yield pa.record_batch(
                [
                    columns.get(field.name, pa.nulls(len(packed), field.type))
                    for field in schema
                ],
                schema,
            )


def _score_rare_ngrams(
    views: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial text scores from one shard's packed rows. The shard's weight rows must come first."""

    def flatten_column(batch: pa.RecordBatch, name: str) -> np.ndarray:
        return pc.list_flatten(batch[name]).to_numpy()

    output_cols = ["text_hash", "words", *_view_column_names("evidence", views)]
    weight_cols = _view_column_names("weight", views)
    keys, weights, index = [], [], None
    for batch in batches:
        if index is None:
            packed_weights = batch[weight_cols[0]]
            keys.append(flatten_column(batch.filter(packed_weights.is_valid()), "key"))
            weights.append([flatten_column(batch, name) for name in weight_cols])
            if not packed_weights.null_count:
                continue
            index, weights = KeyIndex(np.concatenate(keys).view(np.uint64)), list(
                map(np.concatenate, zip(*weights))
            )
        frequent_scores = batch.filter(batch["words"].is_valid())
        yield pa.record_batch(
            [flatten_column(frequent_scores, name) for name in output_cols], output_cols
        )

        lookup_requests = batch.select(["key", "text_hash"]).drop_null()
        positions = index.find(flatten_column(lookup_requests, "key").view(np.uint64))
        hit_indices = np.flatnonzero(positions != index.missing)
        text_hashes = pa.array(
            flatten_column(lookup_requests, "text_hash")[hit_indices]
        ).dictionary_encode()
        scores = [
            np.bincount(
                text_hashes.indices.to_numpy(), view_weights[positions[hit_indices]]
            ).astype(float)
            for view_weights in weights
        ]
        yield pa.record_batch(
            [
                text_hashes.dictionary,
                np.zeros(len(text_hashes.dictionary), np.int64),
                *scores,
            ],
            output_cols,
        )
