"""Point-in-time lookups that avoid a per-key cross join.

Timestamps are bigints, such as epoch microseconds, between ``-OPEN_INTERVAL_END`` and
``OPEN_INTERVAL_END``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikisift.operators.skew import skew_join
from wikisift.sources.scratch import materialize

OPEN_INTERVAL_END = 1 << 60
_LEVELS_EXPR = "explode(sequence(0, 61)) AS level"


def max_over_covering_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the maximum ``value`` of the intervals covering each ``(key, moment)``, or null if none.

    ``intervals`` has ``(key, start, end, value)``, with ``end`` exclusive. As in a segment tree,
    each interval is split into aligned segments with power-of-two lengths, and a point falls in one
    segment of each length.
    """
    segments = (
        intervals.selectExpr("*", _LEVELS_EXPR)
        .selectExpr(
            "*",
            "-shiftright(-start, level) AS first",
            "shiftright(end, level) AS after",
        )
        .filter("first < after")
        .selectExpr(
            "*",
            "stack(2, IF(first % 2 != 0, first, NULL), IF(after % 2 != 0, after - 1, NULL)) AS cell",
        )
        .dropna(subset="cell")
        .groupBy("key", "level", "cell")
        .agg(F.max("value").alias("value"))
    )
    probes = points.selectExpr("key", "moment", _LEVELS_EXPR).selectExpr(
        "*", "shiftright(moment, level) AS cell"
    )
    joined_df = skew_join(materialize(probes), segments, ["key", "level", "cell"])
    return joined_df.groupBy("key", "moment").agg(F.max("value").alias("value"))


def as_of_join(df: DataFrame, changes: DataFrame, bucket_width: int) -> DataFrame:
    """Add to each row the ``value`` of the latest change to its ``key`` at or before its ``moment``.

    ``changes`` has one row per key and moment, with a nullable value. Each key's rows are sorted only
    within time buckets, and one extra row per bucket forward-fills the value from earlier buckets.
    """
    change_events = changes.select(
        "key", "moment", F.struct("moment", "value").alias("change")
    )
    events = df.unionByName(change_events, allowMissingColumns=True)
    events = materialize(
        events.withColumn(
            "slot", F.expr(f"(moment + {OPEN_INTERVAL_END}) DIV {bucket_width}")
        )
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_changes = events.groupBy("key", "slot").agg(
        F.max(F.max("change")).over(preceding_window).alias("change")
    )
    cumulative_window = Window.partitionBy("key", "slot").orderBy(
        F.asc_nulls_first("moment")
    )
    return (
        events.unionByName(
            prior_changes.dropna(subset="change"), allowMissingColumns=True
        )
        .withColumn("value", F.max("change").over(cumulative_window)["value"])
        .filter("change IS NULL")
        .select(*df.columns, "value")
    )
