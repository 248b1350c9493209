"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a suffix automaton, which scans the documents without a shuffle. Both
use the same normalisation: words are runs of ASCII letters, digits and non-ASCII characters, with
A-Z lowercased.

A benchmark too large for one automaton is split into shards, whose automata are built on the
executors. Window hashes identify which document excerpts may match in which shard, and only those
excerpts are shuffled there. Hashes are only a prefilter: every hit is verified by an automaton.
"""

import math
import re
from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wikisift.llm.batches import map_texts
from wikisift.llm.corpus import materialize_with_stats, temp_column_name, sanitized_text
from wikisift.llm.spans import SPANS_TYPE, Span, merged, span_lists, split_around_spans
from wikisift.llm.suffix_automaton import SuffixAutomaton
from wikisift.llm.window_filter import (
    CANDIDATE_SPANS_TYPE,
    build_window_filter,
    list_windows,
)
from wikisift.operators.skew import fits_broadcast, skew_join
from wikisift.sources.scratch import discard

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = re.compile(_WORD_PATTERN.encode())
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
_HITS_DDL = f"hit_spans {SPANS_TYPE}, longest_match bigint, item_ids array<string>"
_OUTPUT_DDL = f"n_words bigint, n_hit bigint, {_HITS_DDL}, clean_text string"
_SHARD_EXCERPTS_TYPE = (
    "array<struct<shard: bigint, starts: array<bigint>, excerpts: binary>>"
)
# A shard receiving more bytes than this is salted by ``lane``; each salt gets its own copy of the automaton.
_LANE_BYTES = 16 << 20
_SHARD_EXCERPT_BYTES = 128


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_hit_percent: int = 5,
    automaton_words: int = 150_000,
) -> DataFrame:
    """Add columns describing each document's overlap with the ``(item_id, text)`` rows of ``benchmark``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. A
    document word is a hit if it falls within an occurrence of a window.

    - ``n_words``, ``n_hit``, ``hit_spans``: the word count, hit count and runs of hits as word offsets.
    - ``longest_match``: the length of the longest single-item match containing one of its windows, or 0.
    - ``item_ids``: the distinct ids of matching items, sorted as strings. Items with a null id
      produce hits but are not listed, and items without words have no windows.
    - ``contaminated``: there are hits, and they cover at least ``max_hit_percent`` of the words.
    - ``clean_text``: the text with hit spans removed; unchanged, even if null, when there are no hits.

    Null text has no words, and an empty benchmark produces no hits.
    Each row is evaluated independently and in full, regardless of id, so duplicates get identical
    results and empty input gives empty output. Input columns are overwritten only on a name collision.

    The benchmark is broadcast only if its measured word count is at most ``automaton_words``. A
    larger one is split into shards of about that size, and the documents are then read twice,
    regardless of the shard count. Both strategies give the same result.
    """
    if window < 1 or automaton_words < 1:
        raise ValueError("A window and an automaton need at least one word")
    items = (
        benchmark.select(F.col("item_id").cast("string"), sanitized_text())
        .withColumn("words", F.regexp_count("text", F.lit(_WORD_PATTERN)))
        .where("words > 0")
    )
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text"))
    num_items, num_words, num_bytes = items.agg(
        F.count("*"), F.zeroifnull(F.sum("words")), F.sum(item_bytes)
    ).first()
    if num_words <= automaton_words and fits_broadcast(
        items.sparkSession, num_items, num_bytes
    ):
        scanned = _scan_with_broadcast(
            documents, _build_automaton(items.toArrow(), window)
        )
    else:
        shard = F.pmod(
            F.xxhash64("item_id", "text"), F.lit(math.ceil(num_words / automaton_words))
        )
        scanned = _scan_by_shard(
            documents, items.select("item_id", "text", shard.alias("shard")), window
        )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= max_hit_percent * F.col("n_words")
    )
    return scanned.withColumns(
        {
            "contaminated": is_contaminated,
            "clean_text": F.coalesce("clean_text", "text"),
        }
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _text_bytes(rows: pa.Table | pa.RecordBatch) -> list[bytes]:
    return rows["text"].cast(pa.binary()).to_pylist()


def _build_automaton(items: pa.Table, window: int) -> SuffixAutomaton:
    return SuffixAutomaton(
        zip(items["item_id"].to_pylist(), map(_words, _text_bytes(items))), window
    )


def _find_hits(
    automaton: SuffixAutomaton, excerpts: Iterable[tuple[int, list[bytes]]]
) -> tuple:
    """Return the ``_HITS_DDL`` values for one document's excerpts, given as ``(word offset, words)`` pairs."""
    spans, longest_match, item_ids = [], 0, set()
    for offset, words in excerpts:
        for start, end, match_length, matched_ids in automaton.occurrences(words):
            spans.append((offset + start, offset + end))
            longest_match = max(
                longest_match,
                match_length if match_length >= automaton.window else end - start,
            )
            item_ids |= matched_ids
    return merged(spans), longest_match, sorted(item_ids - {None})


def _remove_word_spans(text: bytes, spans: list[Span]) -> tuple[int, bytes | None]:
    """Return the word count of the sorted ``spans`` and the text without them, or ``(0, None)`` if empty."""
    if not spans:
        return 0, None
    byte_spans = [word.span() for word in _WORD.finditer(text)]
    segments = split_around_spans(
        text, [(byte_spans[start][0], byte_spans[end - 1][1]) for start, end in spans]
    )
    return sum(end - start for start, end in spans), b"".join(segments)


def _scan_with_broadcast(documents: DataFrame, automaton: SuffixAutomaton) -> DataFrame:
    broadcast_automaton = documents.sparkSession.sparkContext.broadcast(automaton)

    def scan_text(text: bytes) -> tuple:
        words = _words(text)
        spans, longest_match, item_ids = _find_hits(
            broadcast_automaton.value, [(0, words)]
        )
        n_hit, clean_text = _remove_word_spans(text, spans)
        return len(words), n_hit, spans, longest_match, item_ids, clean_text

    return map_texts(
        documents, lambda chunk: zip(*map(scan_text, _text_bytes(chunk))), _OUTPUT_DDL
    )


def _scan_by_shard(documents: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Add hits against the ``(item_id, text, shard)`` rows. Only candidate documents are materialized."""
    items, _ = materialize_with_stats(items.distinct())
    windows, _ = materialize_with_stats(list_windows(items, window))
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(
        build_window_filter(windows)
    )
    spans_col = temp_column_name()
    row_id_col = temp_column_name()
    hits_col = temp_column_name()
    screened = map_texts(
        documents,
        lambda chunk: broadcast_filter.value.screen(chunk["text"]),
        f"n_words bigint, {spans_col} {CANDIDATE_SPANS_TYPE}",
    ).withColumns(
        {
            "n_hit": F.lit(0).cast("bigint"),
            "hit_spans": F.array().cast(SPANS_TYPE),
            "longest_match": F.lit(0).cast("bigint"),
            "item_ids": F.array().cast("array<string>"),
            "clean_text": F.lit(None).cast("string"),
        }
    )
    # Materialize the generated row ids so that task retries cannot change them.
    candidates, _ = materialize_with_stats(
        screened.where(F.size(spans_col) > 0).withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    shard_excerpts, _ = materialize_with_stats(
        _excerpts_by_shard(
            candidates.select(row_id_col, "text", spans_col).toDF(
                "number", "text", "runs"
            ),
            windows,
        )
    )
    hits = _match_shard_excerpts(shard_excerpts, items, window).toDF(
        row_id_col, hits_col
    )
    annotated = (
        candidates.drop(spans_col).join(hits, row_id_col, "left").drop(row_id_col)
    )
    annotated = annotated.withColumns(
        {
            name: F.coalesce(F.col(hits_col)[name], name)
            for name in ("longest_match", "item_ids")
        }
    )

    def remove_hit_spans(chunk: pa.RecordBatch) -> list:
        spans = list(map(merged, span_lists(chunk["spans"])))
        return [spans, *zip(*map(_remove_word_spans, _text_bytes(chunk), spans))]

    output_ddl = f"hit_spans {SPANS_TYPE}, n_hit bigint, clean_text string"
    scanned, _ = materialize_with_stats(
        map_texts(
            annotated, remove_hit_spans, output_ddl, spans=F.col(hits_col).hit_spans
        ).drop(hits_col)
    )
    discard(items, windows, candidates, shard_excerpts)
    return screened.where(F.size(spans_col) == 0).drop(spans_col).unionByName(scanned)


def _excerpts_by_shard(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """For each candidate and shard, return the newline-delimited excerpts matching its window hashes."""
    candidate_spans = candidates.select("number", F.inline("runs"))
    routes = (
        skew_join(candidate_spans, windows.select("hash", "shard"), "hash", "inner")
        .groupBy("number", "shard")
        .agg(F.collect_list(F.array("start", "end")).alias("spans"))
        .groupBy("number")
        .agg(F.collect_list(F.struct("shard", "spans")).alias("routes"))
    )

    def pack_excerpts(text: bytes, routes: list[dict]) -> list[tuple]:
        words, shard_excerpts = _words(text), []
        for route in routes:
            spans = merged(route["spans"])
            excerpts = b"\n".join(b" ".join(words[start:end]) for start, end in spans)
            shard_excerpts.append(
                (route["shard"], [start for start, _ in spans], excerpts)
            )
        return shard_excerpts

    def pack_chunk(chunk: pa.RecordBatch) -> list:
        return [
            list(map(pack_excerpts, _text_bytes(chunk), chunk["routes"].to_pylist()))
        ]

    routed = candidates.drop("runs").join(routes, "number")
    packed = map_texts(
        routed, pack_chunk, f"parcels {_SHARD_EXCERPTS_TYPE}", routes=F.col("routes")
    )
    return packed.select("number", F.inline("parcels"))


def _match_shard_excerpts(
    shard_excerpts: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Return each candidate's row id and a ``_HITS_DDL`` struct aggregated across shards. Spans may overlap."""
    result_schema = StructType.fromDDL(f"number bigint, {_HITS_DDL}")
    arrow_schema = to_arrow_schema(result_schema)

    def scan_group(excerpt_group: pa.Table, shard_items: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard_items, window)
        hits = [
            _find_hits(automaton, zip(starts, map(bytes.split, excerpts.split(b"\n"))))
            for starts, excerpts in zip(
                excerpt_group["starts"].to_pylist(),
                excerpt_group["excerpts"].to_pylist(),
            )
        ]
        return pa.table([excerpt_group["number"], *zip(*hits)], schema=arrow_schema)

    shard_bytes = F.sum(F.octet_length("excerpts") + _SHARD_EXCERPT_BYTES)
    salt_counts = shard_excerpts.groupBy("shard").agg(
        F.ceil(shard_bytes / _LANE_BYTES).alias("lanes")
    )
    salted_excerpts = skew_join(shard_excerpts, salt_counts, "shard").withColumn(
        "lane", F.pmod(F.xxhash64("number"), "lanes")
    )
    replicated_items = items.join(salt_counts, "shard").withColumn(
        "lane", F.explode(F.expr("sequence(0L, lanes - 1)"))
    )
    salted_excerpts, replicated_items = (
        df.drop("lanes").groupBy("shard", "lane")
        for df in (salted_excerpts, replicated_items)
    )
    hits = salted_excerpts.cogroup(replicated_items).applyInArrow(
        scan_group, result_schema
    )
    return hits.groupBy("number").agg(
        F.struct(
            F.flatten(F.collect_list("hit_spans")).alias("hit_spans"),
            F.max("longest_match").alias("longest_match"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
