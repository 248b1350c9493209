"""Find items with a large share of their group's weight, without shuffling the long tail.

The first pass sums weights into a fixed number of hashed counters per group. A counter is an upper
bound on its items' weights, so the second pass aggregates only items in the few heavy counters
(Fang et al., "Computing iceberg queries efficiently", VLDB 1998).
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikisift.operators.skew import fits_broadcast
from wikisift.sources.scratch import materialize_with_metrics

# At most one in this many counters is heavy, so a similar fraction of light items passes the filter.
_COUNTERS_PER_HEAVY_HITTER = 64


def heavy_hitters(df: DataFrame, share: float) -> DataFrame:
    """Return ``(group, item, weight, total)`` for items with at least ``share`` of the group total.

    The result is exact. ``df`` must have three non-null columns, in order: a string group, an
    item and a positive weight.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    counter_id = F.pmod(
        F.xxhash64("item"), F.lit(math.ceil(_COUNTERS_PER_HEAVY_HITTER / share))
    )
    df = df.toDF("group", "item", "weight").withColumn("counter", counter_id)
    weight_sum = F.sum("weight").alias("weight")
    is_heavy = F.col("weight") / F.col("total") >= share

    heavy_counters, metrics = materialize_with_metrics(
        df.groupBy("group", "counter")
        .agg(weight_sum)
        .withColumn("total", F.sum("weight").over(Window.partitionBy("group")))
        .filter(is_heavy)
        .drop("weight"),
        rows=F.count("*"),
        bytes=F.sum(F.octet_length("group")),
    )
    if fits_broadcast(df.sparkSession, metrics["rows"], metrics["bytes"]):
        heavy_counters = F.broadcast(heavy_counters)
    else:
        # Pre-aggregate so that a heavy item cannot skew the shuffle join.
        df = df.groupBy("group", "counter", "item").agg(weight_sum)
    candidates = (
        df.join(heavy_counters, ["group", "counter"])
        .groupBy("group", "item", "total")
        .agg(weight_sum)
    )
    return candidates.filter(is_heavy).select("group", "item", "weight", "total")
