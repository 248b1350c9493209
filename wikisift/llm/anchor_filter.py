"""A blocked Bloom filter of the anchors that occur more than once in a corpus.

All bits for an anchor are stored in one 64-bit cell. A higher load raises the false positive rate
for unique anchors, but there are no false negatives.
"""

from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.llm.corpus import materialize_with_stats
from wikisift.operators.skew import fits_broadcast
from wikisift.sources.scratch import discard

# Load factors to try in order. The highest gives a false positive rate of about one in six.
_ANCHORS_PER_CELL = (4, 8, 16)
# The six hash bits at each of these offsets select one bit in the cell.
_PROBE_SHIFTS = (40, 46, 52, 58)


def build_anchor_filter(hashes: DataFrame) -> Broadcast | None:
    """Broadcast a Bloom filter of duplicate ``anchor`` values, or return None if it is too large.

    Most values are unique, so map-side aggregation is skipped. Callers should limit repeats of hot keys.
    """
    spark = hashes.sparkSession
    anchor_counts = hashes.repartition("anchor").groupBy("anchor").count()
    duplicates, stats = materialize_with_stats(
        anchor_counts.filter("count > 1").select("anchor")
    )
    candidate_sizes = (
        stats["rows"] // load_factor + 1 for load_factor in _ANCHORS_PER_CELL
    )
    cells = np.zeros(
        next(
            (size for size in candidate_sizes if fits_broadcast(spark, 0, 8 * size)), 0
        ),
        np.int64,
    )
    if len(cells):
        cell_index = F.pmod("anchor", F.lit(len(cells))).cast("int").alias("cell")
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(anchor, {shift}) & 63))"
                for shift in _PROBE_SHIFTS
            )
        )
        cell_masks = (
            duplicates.groupBy(cell_index).agg(F.bit_or(mask).alias("bits")).toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    discard(duplicates)
    return spark.sparkContext.broadcast(cells) if len(cells) else None


def may_be_repeated(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    masks = reduce(
        np.bitwise_or, (1 << (hashes >> shift & 63) for shift in _PROBE_SHIFTS)
    )
    return cells[hashes % len(cells)] & masks == masks
