"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

See Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (WWW 2007). When the 64
bits are split into ``d + 3`` blocks, two fingerprints within Hamming distance ``d`` match on at
least three blocks. Fingerprints are therefore bucketed by every combination of three blocks, and
the distance is verified within each bucket. Oversized buckets are split recursively on their
remaining bits using the same principle, which bounds the bucket size without losing any matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wikisift.llm.batches import map_texts, prepare_workers
from wikisift.llm.corpus import row_key, materialize_with_stats, temp_column_name
from wikisift.operators.components import connected_components, local_component_labels
from wikisift.operators.skew import skew_join, repartition_small_scan
from wikisift.sources.scratch import discard

_SEED = 42
_SHARED_BLOCKS = 3
_MAX_BUFFERED_EDGES = 1 << 20
_BUCKET_COLUMNS = ["mask", "shared"]


def with_fingerprint(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a ``fingerprint`` column holding the 64-bit SimHash of the text as a bigint.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, so ties resolve to 0. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprints(chunk: pa.RecordBatch) -> list[list[int]]:
        return [
            [
                _fingerprint(text, shingle_words)
                for text in chunk["text"].cast(pa.binary()).to_pylist()
            ]
        ]

    return map_texts(documents, compute_fingerprints, "fingerprint bigint")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits; null and
    blank texts follow the same rule. ``component_id`` is the minimum id in the connected component,
    or null if all of its ids are null. Identical rows count as duplicates, but a shared id alone
    does not connect rows. Empty input returns an empty result. Only ``doc_id`` and ``text`` are
    read. ``bucket_rows`` limits the work per task and does not affect the result.
    """
    groups = _assign_duplicate_groups(
        documents, shingle_words, max_distance, bucket_rows
    )
    return groups.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Deduplicate by keeping the row with the minimum id in each ``near_duplicate_groups`` group.

    Null ids sort last, ties are broken by text hash, and identical rows collapse to one. Null and
    blank texts all belong to one group. Input columns are preserved regardless of their names.
    """
    # Flattening the key into top-level columns lets the window and inner join share one shuffle of the texts.
    key_cols = {temp_column_name(): row_key()[field] for field in ("id", "text_hash")}
    row_num_col = temp_column_name()
    groups = _assign_duplicate_groups(
        documents, shingle_words, max_distance, bucket_rows
    )
    canonical_keys = (
        groups.filter("key = leader.key").select("key.*").toDF(*key_cols).distinct()
    )
    return (
        documents.withColumns(key_cols)
        .withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(*key_cols).orderBy("doc_id")),
        )
        .filter(F.col(row_num_col) == 1)
        .join(canonical_keys, list(key_cols))
        .drop(*key_cols, row_num_col)
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each row's id, key and fingerprint, plus the id and key of its canonical row (``leader``)."""
    keyed = repartition_small_scan(documents.select("doc_id", "text")).withColumn(
        "key", row_key()
    )
    fingerprints, _ = materialize_with_stats(
        with_fingerprint(keyed, shingle_words).drop("text")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key")
    # Exact duplicates share a fingerprint, so each set of duplicates is searched only once.
    distinct, _ = materialize_with_stats(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )

    edges = near_duplicate_edges(
        distinct.select("fingerprint"), max_distance, bucket_rows
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    members, _ = materialize_with_stats(
        distinct.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    discard(distinct, edges)
    canonical_rows, _ = materialize_with_stats(
        members.groupBy("component").agg(F.min("leader").alias("leader"))
    )
    return skew_join(
        fingerprints,
        skew_join(members.drop("leader"), canonical_rows, "component"),
        "fingerprint",
    )


def near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, bucket_rows: int = 4096
) -> DataFrame:
    """Return ``(source, target)`` edges connecting near-duplicates among distinct fingerprints.

    Each bucket emits a spanning forest rather than all matching pairs, which preserves connectivity.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must lie between 0 and 16")
    # A bucket with fewer free bits than blocks cannot be split, but has at most 2**max_distance rows.
    bucket_rows = max(bucket_rows, 1 << max_distance)
    prepare_workers(fingerprints.sparkSession)

    @F.arrow_udf("array<bigint>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        masks = masks.dictionary_encode()
        child_masks = [
            _block_masks(mask, max_distance, 1) for mask in masks.dictionary.to_pylist()
        ]
        return pa.array(child_masks, pa.list_(pa.int64())).take(masks.indices)

    masks = F.lit(_block_masks(0, max_distance, _SHARED_BLOCKS)).cast("array<bigint>")
    pending = fingerprints
    finalized = None
    scratch_tables = []
    while pending is not None:
        bucketed = pending.select("fingerprint", F.explode(masks).alias("mask"))
        bucketed = bucketed.withColumn("shared", F.expr("fingerprint & mask"))
        pending = None
        oversized, stats = materialize_with_stats(
            bucketed.groupBy(*_BUCKET_COLUMNS)
            .count()
            .filter(F.col("count") > bucket_rows)
        )
        scratch_tables.append(oversized)
        if stats["rows"]:
            flagged, _ = materialize_with_stats(
                skew_join(bucketed, oversized, _BUCKET_COLUMNS)
            )
            scratch_tables.append(flagged)
            bucketed = flagged.filter("count IS NULL").drop("count")
            pending, masks = flagged.filter("count IS NOT NULL"), refine_masks("mask")
        finalized = bucketed if finalized is None else finalized.unionByName(bucketed)

    buckets = finalized.repartition(*_BUCKET_COLUMNS).sortWithinPartitions(
        *_BUCKET_COLUMNS
    )
    forests = buckets.mapInArrow(
        partial(_emit_bucket_edges, max_distance), "source bigint, target bigint"
    )
    edges, _ = materialize_with_stats(forests.distinct())
    discard(*scratch_tables)
    return edges


def _block_masks(base_mask: int, max_distance: int, shared_blocks: int) -> list[int]:
    """Extend ``base_mask`` so that any near-duplicate pair matching on it matches on some extension."""
    free_bits = [1 << bit for bit in range(64) if not base_mask >> bit & 1]
    num_blocks = max_distance + shared_blocks
    blocks = [sum(free_bits[i::num_blocks]) for i in range(num_blocks)]
    masks = [
        base_mask % (1 << 64) | sum(selected)
        for selected in combinations(blocks, shared_blocks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _emit_bucket_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for a sorted partition, buffering each batch's last bucket as it may be incomplete."""
    carryover = np.empty((0, 3), np.int64)
    for batch in batches:
        batch_rows = np.column_stack(
            [batch[name].to_numpy() for name in (*_BUCKET_COLUMNS, "fingerprint")]
        )
        rows = np.concatenate([carryover, batch_rows])
        in_last_bucket = (rows[:, :2] == rows[-1, :2]).all(axis=1)
        carryover = rows[in_last_bucket]
        yield _spanning_forest(rows[~in_last_bucket], max_distance)
    yield _spanning_forest(carryover, max_distance)


def _spanning_forest(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    hashes = rows[:, 2].copy()
    has_next_in_bucket = np.append((rows[1:, :2] == rows[:-1, :2]).all(axis=1), False)
    nodes = np.arange(len(rows))
    sources = [nodes]
    targets = [nodes]
    num_buffered = 0
    left = np.flatnonzero(has_next_in_bucket)
    offset = 1
    while len(left):
        matches = left[
            np.bitwise_count((hashes[left] ^ hashes[left + offset]).view(np.uint64))
            <= max_distance
        ]
        sources.append(matches)
        targets.append(matches + offset)
        num_buffered += len(matches)
        if num_buffered > _MAX_BUFFERED_EDGES:
            roots = local_component_labels(
                len(rows), np.concatenate(sources), np.concatenate(targets)
            )
            sources = [nodes]
            targets = [roots]
            num_buffered = 0
        left = left[has_next_in_bucket[left + offset]]
        offset = offset + 1
    roots = local_component_labels(
        len(rows), np.concatenate(sources), np.concatenate(targets)
    )
    endpoints = np.stack([hashes, hashes[roots]])[:, roots != nodes]
    return pa.record_batch(
        [endpoints.min(axis=0), endpoints.max(axis=0)], ["source", "target"]
    )
