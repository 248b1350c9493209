"""Utilities for text spans, represented as zero-based, half-open ranges."""

from collections.abc import Iterable
from itertools import islice

import pyarrow as pa

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

Span = tuple[int, int]


def span_lists(column: pa.ListArray) -> list[list[Span]]:
    """Return the list of spans for each row, using an empty list for nulls."""
    spans = zip(*(bounds.to_numpy().tolist() for bounds in column.flatten().flatten()))
    return [
        list(islice(spans, count or 0)) for count in column.value_lengths().to_pylist()
    ]


def merged(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged_spans: list[Span] = []
    for start, end in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = merged_spans[-1][0], max(end, merged_spans[-1][1])
        else:
            merged_spans.append((start, end))
    return merged_spans


def split_around_spans(text: bytes, spans: list[Span]) -> list[bytes]:
    """Return the slices of ``text`` before, between and after sorted, non-overlapping spans."""
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), len(text)]
    return [text[start:end] for start, end in zip(starts, ends)]
