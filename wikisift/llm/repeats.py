"""Exact substring deduplication with a distributed sparse suffix array.

As in Lee et al., "Deduplicating training data makes language models better" (2022), the goal is to
remove every window of ``min_bytes`` bytes that occurs more than once.

1. Identical windows contain an anchor at the same offset, so only suffixes that start at anchors
   need sorting, each with its left context. A suffix is truncated at the end of its last window,
   and is skipped if its anchor is unique in the corpus, since it cannot match. Suffixes in a chunk
   with identical bytes and left context are known duplicates, so only one representative is sorted.
2. Sampled splitters range-partition the suffixes by their leading bytes. A hash breaks ties between
   identical suffixes, which spreads a heavily duplicated passage over many buckets to avoid skew.
3. Each bucket is sorted with multikey quicksort, and duplicates are found from common prefixes.
4. A window can have a duplicate in another bucket only if its part of the suffix is a prefix of the
   splitter between them. To compare these windows across boundaries, they are repartitioned by left
   context. The few that match a splitter a second time are repartitioned by the anchor alone.

Hashes are only used to prune candidates. Every removal is verified by comparing the actual bytes.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import Enum
from functools import partial, reduce
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikisift.llm.anchor_filter import build_anchor_filter, may_be_repeated
from wikisift.llm.arrays import flatten_to_bytes
from wikisift.llm.batches import chunks, map_texts, prepare_workers
from wikisift.llm.corpus import (
    row_key,
    materialize_with_stats,
    temp_column_name,
    sanitized_text,
)
from wikisift.llm.spans import SPANS_TYPE, merged, span_lists, split_around_spans
from wikisift.llm.suffix_sort import (
    Anchors,
    anchor_hashes,
    find_anchors,
    repeated_extents,
)
from wikisift.operators.skew import (
    HotKeys,
    find_hot_keys,
    skew_join,
    shuffle_partitions,
)
from wikisift.sources.scratch import discard

_SAMPLES_PER_BUCKET = 32
# Cap the batch size, because every byte is an anchor in a long run of one character.
_SUFFIX_BATCH_SIZE = 20_000
_CHUNK_BYTES = 1 << 20
_KEY_COLUMNS = ["id", "text_hash"]
# A suffix and its document key. If ``settled`` is true, all its windows are known duplicates, and
# it is sorted only so that other suffixes can match against it.
_SUFFIX_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "text_hash": pa.int64(),
        "position": pa.int32(),
        "settled": pa.bool_(),
        "suffix": pa.binary(),
        "before": pa.binary(),
    }
)
# Each row contains a suffix that still needs sorting, a duplicate span, or both.
_ROW_DDL = "id bigint, text_hash bigint, position int, settled boolean, suffix binary, before binary, start int, end int"

# A suffix and its left context (the preceding bytes).
_SuffixContext = tuple[bytes, bytes]


@dataclass(frozen=True)
class _MatchLengths:
    window: int
    anchor: int


class _PartitionOrder(Enum):
    """The suffix partition key for each pass, in execution order."""

    SUFFIX = 1
    BEFORE = 2
    ANCHOR = 3

    def key(self, lengths: _MatchLengths) -> Column:
        anchor = F.substring("suffix", 1, lengths.anchor)
        if self is _PartitionOrder.ANCHOR:
            return anchor
        key_prefix = (
            F.col("suffix")
            if self is _PartitionOrder.SUFFIX
            else F.concat(anchor, "before")
        )
        return F.concat(
            F.rpad(key_prefix, lengths.window, F.lit(b"\0")), F.unhex(F.hex("tie"))
        )


def with_repeats_removed(
    documents: DataFrame, min_bytes: int = 200, bucket_rows: int = 60_000
) -> DataFrame:
    """Add a copy of each text with all duplicate substrings of ``min_bytes`` bytes removed.

    Every occurrence is removed, within or across documents, including overlapping ones. A match
    never spans a document boundary. Duplicate rows match each other, so their entire text is
    removed unless it is shorter than ``min_bytes``.

    - ``n_bytes`` and ``n_removed``: the UTF-8 length of the text and the number of bytes removed.
    - ``removed_spans``: the maximal byte ranges removed.
    - ``kept``: the remaining bytes, which may include partial characters.
    - ``clean_text``: the remaining complete characters, or the original text (even if null) when
      nothing is removed.

    A null text has zero bytes. Rows with null or duplicate ids are treated as separate documents.
    Empty input returns an empty DataFrame. Input columns are preserved unless they share a name
    with an output column.
    Each task sorts about ``bucket_rows`` suffixes; this setting does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more")
    prepare_workers(documents.sparkSession)
    lengths = _MatchLengths(window=min_bytes, anchor=max(8, min_bytes // 3))
    texts_df = documents.select(row_key().alias("key"), sanitized_text()).select(
        "key.*", "text"
    )
    # Check ids first: a key can only be hot if its id is, and ids can be scanned without the text.
    hot_keys = find_hot_keys(texts_df, "id") and find_hot_keys(texts_df, _KEY_COLUMNS)
    spans_df = _repeated_spans(
        _candidate_suffixes(texts_df, lengths, hot_keys), lengths, bucket_rows
    )

    join_keys = {temp_column_name(): row_key()[field] for field in _KEY_COLUMNS}
    spans_col = temp_column_name()
    text_col = temp_column_name()
    joined_df = skew_join(
        documents.withColumns(join_keys),
        spans_df.toDF(*join_keys, spans_col),
        list(join_keys),
        hot=hot_keys,
    )
    # Only send texts that have spans to remove to the Python workers.
    masked_df = joined_df.withColumns(
        {
            "n_bytes": F.octet_length(sanitized_text()).cast("bigint"),
            text_col: F.col("text"),
            "text": F.when(F.col(spans_col).isNotNull(), F.col("text")),
        }
    )
    output_ddl = (
        f"n_removed bigint, removed_spans {SPANS_TYPE}, kept binary, clean_text string"
    )
    cleaned_df = map_texts(
        masked_df, _remove_chunk_spans, output_ddl, spans=F.col(spans_col)
    ).withColumn("text", F.col(text_col))
    fallback_columns = {
        "kept": F.coalesce("kept", sanitized_text().cast("binary")),
        "clean_text": F.coalesce("clean_text", "text"),
    }
    return cleaned_df.withColumns(fallback_columns).drop(
        *join_keys, spans_col, text_col
    )


def _remove_chunk_spans(chunk: pa.RecordBatch) -> zip:
    def remove_spans(text: bytes, spans: list) -> tuple:
        if not spans:
            return 0, [], None, None
        merged_spans = merged(spans)
        segments = split_around_spans(text, merged_spans)
        remaining_bytes = b"".join(segments)
        clean_text = "".join(segment.decode(errors="ignore") for segment in segments)
        return (
            len(text) - len(remaining_bytes),
            merged_spans,
            remaining_bytes,
            clean_text,
        )

    return zip(
        *map(
            remove_spans,
            chunk["text"].cast(pa.binary()).to_pylist(),
            span_lists(chunk["spans"]),
        )
    )


def _candidate_suffixes(
    texts_df: DataFrame, lengths: _MatchLengths, hot_keys: HotKeys
) -> DataFrame:
    """Return the suffixes at all repeated anchors, possibly with a few false positives.

    Broadcasting a filter of repeated anchors avoids shuffling the texts. If there are too many
    anchors for a filter, fall back to joining each text to the positions of its unique anchors.
    """
    hashes_df = texts_df.select("text").mapInArrow(
        partial(_emit_anchor_hashes, lengths), "anchor bigint"
    )
    if anchor_filter := build_anchor_filter(hashes_df):
        return texts_df.mapInArrow(
            partial(_extract_suffixes, lengths, anchor_filter), _ROW_DDL
        )

    anchors_df = texts_df.mapInArrow(
        partial(_emit_anchors, lengths),
        "id bigint, text_hash bigint, position int, anchor bigint",
    )
    # Selecting the unique anchors avoids a skewed join back to high-frequency anchors.
    unique_anchors_df = (
        anchors_df.groupBy("anchor")
        .agg(
            F.count("*").alias("count"),
            *(F.min(name).alias(name) for name in (*_KEY_COLUMNS, "position")),
        )
        .filter("count = 1")
        .groupBy(*_KEY_COLUMNS)
        .agg(F.collect_list("position").alias("unique"))
    )
    return skew_join(
        texts_df, unique_anchors_df, _KEY_COLUMNS, hot=hot_keys
    ).mapInArrow(partial(_extract_suffixes, lengths, None), _ROW_DDL)


def _emit_anchor_hashes(
    lengths: _MatchLengths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield anchor hashes, emitting each hash at most twice per chunk."""
    for chunk in chunks(batches, _CHUNK_BYTES):
        data, offsets = flatten_to_bytes(chunk["text"])
        positions = find_anchors(
            data, offsets, lengths.window, lengths.anchor
        ).positions
        hashes = np.sort(anchor_hashes(data, positions, lengths.anchor))
        yield pa.record_batch(
            [np.append(hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]])], ["anchor"]
        )


def _emit_anchors(
    lengths: _MatchLengths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, _CHUNK_BYTES):
        data, offsets = flatten_to_bytes(chunk["text"])
        positions = find_anchors(
            data, offsets, lengths.window, lengths.anchor
        ).positions
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        yield (
            chunk.select(_KEY_COLUMNS)
            .take(doc_indices)
            .append_column(
                "position", pa.array(positions - offsets[doc_indices], pa.int32())
            )
            .append_column(
                "anchor", pa.array(anchor_hashes(data, positions, lengths.anchor))
            )
        )


def _extract_suffixes(
    lengths: _MatchLengths,
    repeated: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, _CHUNK_BYTES):
        data, offsets = flatten_to_bytes(chunk["text"])
        anchors = find_anchors(data, offsets, lengths.window, lengths.anchor)
        if repeated:
            is_candidate = may_be_repeated(
                repeated.value, anchor_hashes(data, anchors.positions, lengths.anchor)
            )
        else:
            counts = chunk["unique"].value_lengths().fill_null(0).to_numpy()
            is_unique = np.zeros(len(data), bool)
            is_unique[
                chunk["unique"].flatten().to_numpy() + np.repeat(offsets[:-1], counts)
            ] = True
            is_candidate = ~is_unique[anchors.positions]
        text = data.tobytes()
        candidates = np.array(anchors)[:, is_candidate]
        for start in range(0, candidates.shape[1], _SUFFIX_BATCH_SIZE):
            yield _build_suffix_batch(
                chunk,
                text,
                offsets,
                Anchors(*candidates[:, start : start + _SUFFIX_BATCH_SIZE]),
            )


def _build_suffix_batch(
    chunk: pa.RecordBatch, text: bytes, offsets: np.ndarray, anchors: Anchors
) -> pa.RecordBatch:
    """Build a batch with one suffix per distinct excerpt, followed by the spans of duplicate excerpts."""
    doc_indices = np.searchsorted(offsets, anchors.positions, "right") - 1
    # Identical excerpts consist of identical windows, so their anchors are at the same offset.
    excerpts = [
        text[start:end]
        for start, end in zip(anchors.starts.tolist(), anchors.ends.tolist())
    ]
    excerpt_ids = (
        pa.array(excerpts, pa.large_binary()).dictionary_encode().indices.to_numpy()
    )
    _, first_indices, counts = np.unique(
        excerpt_ids, return_index=True, return_counts=True
    )
    extents = np.array(anchors)[:, first_indices].T.tolist()
    suffixes = [text[pos:end] for pos, _, end in extents]
    left_contexts = [text[start:pos][::-1] for pos, start, _ in extents]

    positions, starts, ends = (np.array(anchors) - offsets[doc_indices]).astype(
        np.int32
    )
    dup_indices = np.flatnonzero(counts[excerpt_ids] > 1)
    is_gap = np.ones(len(dup_indices) + 1, bool)
    is_gap[1:-1] = (starts[dup_indices[1:]] > ends[dup_indices[:-1]]) | (
        np.diff(doc_indices[dup_indices]) > 0
    )
    span_start_indices = dup_indices[is_gap[:-1]]
    span_end_indices = dup_indices[is_gap[1:]]

    rows = np.append(first_indices, span_start_indices)
    null_padding = [None] * len(span_start_indices)
    keys = chunk.select(_KEY_COLUMNS).take(doc_indices[rows]).columns
    columns = [
        *keys,
        positions[rows],
        counts[excerpt_ids[rows]] > 1,
        suffixes + null_padding,
        left_contexts + null_padding,
    ]
    result = pa.record_batch(columns, _SUFFIX_SCHEMA)
    for name, bound in {
        "start": starts[span_start_indices],
        "end": ends[span_end_indices],
    }.items():
        result = result.append_column(
            name,
            pa.concat_arrays(
                [pa.nulls(len(first_indices), pa.int32()), pa.array(bound)]
            ),
        )
    return result


def _repeated_spans(
    candidates_df: DataFrame, lengths: _MatchLengths, bucket_rows: int
) -> DataFrame:
    """Return the byte ranges covering duplicate windows, for each document key that has any."""
    # Materialize the tiebreaker with the rows so that task retries route them to the same partitions.
    tiebreaker = F.when(
        F.col("suffix").isNotNull(),
        F.hash(*_KEY_COLUMNS, "position", F.monotonically_increasing_id()),
    )
    pass_df, stats = materialize_with_stats(
        candidates_df.withColumn("tie", tiebreaker), suffixes=F.count("tie")
    )
    pass_dfs = [pass_df]
    for order in _PartitionOrder:
        if not stats["suffixes"]:
            break
        n_buckets = max(
            shuffle_partitions(pass_df.sparkSession),
            math.ceil(stats["suffixes"] / bucket_rows),
        )
        keyed_df = pass_df.filter("tie IS NOT NULL").withColumn(
            "key", order.key(lengths)
        )
        splitters = _sample_splitters(keyed_df, stats["suffixes"], n_buckets)
        matches_df = _repartition_by_range(keyed_df, splitters).mapInArrow(
            partial(_find_bucket_repeats, lengths, order, splitters), _ROW_DDL
        )
        pass_df, stats = materialize_with_stats(
            matches_df.withColumn("tie", tiebreaker), suffixes=F.count("tie")
        )
        pass_dfs.append(pass_df)
    spans_df = reduce(DataFrame.union, pass_dfs).filter("start IS NOT NULL")
    doc_spans_df, _ = materialize_with_stats(
        spans_df.groupBy(*_KEY_COLUMNS).agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
    )
    discard(*pass_dfs)
    return doc_spans_df


def _sample_splitters(keyed_df: DataFrame, n_rows: int, n_buckets: int) -> Broadcast:
    """Sample and broadcast boundaries for about ``n_buckets`` equal ranges: one short key per sort task."""
    stride = max(1, n_rows // (n_buckets * _SAMPLES_PER_BUCKET))
    sample_df, stats = materialize_with_stats(
        keyed_df.filter(F.pmod(F.xxhash64("tie"), F.lit(stride)) == 0)
        .select("key")
        .distinct()
    )
    step = max(_SAMPLES_PER_BUCKET, stats["rows"] // n_buckets)
    indexed_df = sample_df.orderBy("key").withColumn(
        "place", F.monotonically_increasing_id() % step
    )
    splitters = sorted(
        {
            bytes(row.key)
            for row in indexed_df.filter(F.col("place") == step - 1).collect()
        }
    )
    return keyed_df.sparkSession.sparkContext.broadcast(splitters)


def _repartition_by_range(keyed_df: DataFrame, splitters: Broadcast) -> DataFrame:
    @F.arrow_udf("int")
    def assign_buckets(keys: pa.Array) -> pa.Array:
        return pa.array(
            map(partial(bisect_right, splitters.value), keys.to_pylist()), pa.int32()
        )

    bucketed_df = keyed_df.select(
        *_SUFFIX_SCHEMA.names, assign_buckets("key").alias("bucket")
    )
    return bucketed_df.repartitionById(len(splitters.value) + 1, "bucket")


def _find_bucket_repeats(
    lengths: _MatchLengths,
    order: _PartitionOrder,
    splitters: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each suffix's duplicate span and any part of it that may match in another bucket."""
    batches = list(batches)
    if not batches:
        return
    bucket = pa.Table.from_batches(batches)
    suffixes, left_contexts = (
        bucket[name].to_numpy().tolist() for name in ("suffix", "before")
    )
    left_extents, right_extents = repeated_extents(
        suffixes, left_contexts, lengths.window, lengths.anchor
    )
    positions = bucket["position"].to_numpy()
    right_extents[bucket["settled"].to_numpy()] = 0

    bucket_id = bucket["bucket"][0].as_py()
    boundaries = (
        []
        if order is _PartitionOrder.ANCHOR
        else splitters.value[max(bucket_id - 1, 0) : bucket_id + 1]
    )
    pending_suffixes = [None] * len(bucket)
    pending_left_contexts = [None] * len(bucket)
    for context, row_index in _cross_boundary_contexts(
        zip(suffixes, left_contexts), boundaries, order, lengths
    ).items():
        pending_suffixes[row_index], pending_left_contexts[row_index] = context

    result = pa.table(
        [*bucket.columns[:4], pending_suffixes, pending_left_contexts],
        schema=_SUFFIX_SCHEMA,
    )
    for name, bound in {
        "start": positions - left_extents,
        "end": positions + right_extents,
    }.items():
        result = result.append_column(
            name, pa.array(bound, pa.int32(), mask=right_extents == 0)
        )
    yield from result.filter(
        (right_extents > 0) | result["suffix"].is_valid().to_numpy()
    ).to_batches()


def _cross_boundary_contexts(
    contexts: Iterable[_SuffixContext],
    boundaries: list[bytes],
    order: _PartitionOrder,
    lengths: _MatchLengths,
) -> dict[_SuffixContext, int]:
    """Trim contexts to the windows that may occur in other buckets, and map each to its row index.

    Identical trimmed contexts are deduplicated, since this pass has already matched them to each other.
    """
    row_by_context = {}
    boundary_anchors = tuple(boundary[: lengths.anchor] for boundary in boundaries)
    for row_index, (suffix, left_context) in enumerate(contexts):
        if suffix.startswith(boundary_anchors):
            key_prefix = (
                suffix
                if order is _PartitionOrder.SUFFIX
                else suffix[: lengths.anchor] + left_context
            )
            shared_prefix = max(
                (commonprefix([key_prefix, boundary]) for boundary in boundaries),
                key=len,
            )
            trimmed = (
                (shared_prefix, left_context)
                if order is _PartitionOrder.SUFFIX
                else (suffix, shared_prefix[lengths.anchor :])
            )
            if sum(map(len, trimmed)) >= lengths.window:
                row_by_context[trimmed] = row_index
    return row_by_context
