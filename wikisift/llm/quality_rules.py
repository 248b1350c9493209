"""Rule-based quality checks using word statistics and compression ratio bands.

Prose compresses at a fairly stable ratio for a given length. Text that compresses much better is
repetitive, while text that barely compresses is encoded data or noise. Fixed-size chunks are also
checked, to catch documents that contain such sections but have a normal overall ratio.
"""

from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from zstandard import ZstdCompressor

from wikisift.llm.batches import map_texts

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_OUTPUT_DDL = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, compression_ratio double, odd_chunk_share double, reason string
"""


class CompressionBand(NamedTuple):
    """Allowed compression ratio range (compressed / original size) for texts of at least ``min_bytes``."""

    min_bytes: int
    low: float
    high: float


# For zstandard at level 3. The lower bounds allow for scripts with 2 or 3 bytes per character.
DEFAULT_BANDS = (
    CompressionBand(0, 0.35, 1.20),
    CompressionBand(256, 0.28, 1.00),
    CompressionBand(512, 0.23, 0.85),
    CompressionBand(1024, 0.20, 0.74),
    CompressionBand(4096, 0.16, 0.70),
    CompressionBand(16384, 0.13, 0.66),
    CompressionBand(131072, 0.10, 0.62),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. A value equal to a threshold passes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[CompressionBand, ...] = DEFAULT_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    level: int = 3

    def __post_init__(self):
        min_sizes = [band.min_bytes for band in self.bands]
        if min_sizes[:1] != [0] or min_sizes != sorted(set(min_sizes)):
            raise ValueError("Bands must start at 0 bytes and ascend")
        if self.chunk_bytes < 1:
            raise ValueError("chunk_bytes must be positive")

    def outside_band(self, n_bytes: int, ratio: float) -> str | None:
        """Return the rejection reason if ``ratio`` is outside the band for ``n_bytes``, otherwise None."""
        band = self.bands[
            bisect_right(self.bands, n_bytes, key=lambda band: band.min_bytes) - 1
        ]
        return (
            "repetitive"
            if ratio < band.low
            else "incompressible" if ratio > band.high else None
        )


def with_quality_verdict(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add word statistics and quality rule results. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a trigram that repeats within the text.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``compression_ratio``: the ratio for the full text, or null if it is empty.
    - ``odd_chunk_share``: the fraction of chunks outside their compression band. The last chunk
      overlaps the previous one as needed to reach the full chunk size.
    - ``kept``: whether the text passes every rule.
    - ``reason``: the first failed rule, if any: ``too_short``, ``repeated_words``, ``repetitive``,
      ``incompressible`` or ``odd_chunks``. Null and empty texts are ``too_short``.

    Each row is evaluated independently on its full text, regardless of id, so duplicate rows get
    identical results. Empty input returns an empty DataFrame. Input columns are preserved unless
    they share a name with an output column.
    """

    def evaluate_chunk(chunk: pa.RecordBatch) -> zip:
        compressor = ZstdCompressor(level=rules.level, write_content_size=False)
        return zip(
            *(
                _evaluate_rules(text, rules, compressor)
                for text in chunk["text"].to_pylist()
            )
        )

    return map_texts(documents, evaluate_chunk, _OUTPUT_DDL)


def _evaluate_rules(
    text: str, rules: QualityRules, compressor: ZstdCompressor
) -> tuple:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_repeat_words = _count_repeated_words(words)
    ratio = len(compressor.compress(data)) / len(data) if data else None
    outlier_share = _outlier_chunk_share(data, rules, compressor)

    too_short = len(words) < rules.min_words
    base_failed = too_short or 100 * n_repeat_words > rules.max_repeat_percent * len(
        words
    )
    if base_failed:
        reason = "too_short" if too_short else "repeated_words"
    else:
        reason = rules.outside_band(len(data), ratio) if data else None
    if reason is None and outlier_share > rules.max_odd_chunk_share:
        reason = "odd_chunks"

    word_chars = len(text) - _count_bytes(data, _WHITE_SPACE)
    counts = (
        len(words),
        word_chars,
        _count_bytes(data, _SYMBOLS),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *counts, base_failed, reason is None, ratio, outlier_share, reason


def _count_bytes(data: bytes, byte_values: bytes) -> int:
    return len(data) - len(data.translate(None, byte_values))


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [
        start for start, count in enumerate(map(counts.get, trigrams)) if count > 1
    ]
    return len({start + offset for start in starts for offset in range(3)})


def _outlier_chunk_share(
    data: bytes, rules: QualityRules, compressor: ZstdCompressor
) -> float:
    chunk_size = rules.chunk_bytes
    if len(data) <= chunk_size:
        return 0.0
    starts = [*range(0, len(data) - chunk_size, chunk_size), len(data) - chunk_size]
    ratios = (
        len(compressor.compress(data[start : start + chunk_size])) / chunk_size
        for start in starts
    )
    return sum(
        rules.outside_band(chunk_size, ratio) is not None for ratio in ratios
    ) / len(starts)
