"""Co-occurrence counts for item pairs that appear in at least two baskets.

Baskets are never self-joined, so an item that appears in a third of them costs no more than any
other. Identical baskets are deduplicated and weighted. The longest baskets are not exploded into
pairs: a per-item bitmask records which of them contain the item, and their contribution is added
to the counts afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.operators.skew import find_hot_keys, skew_join, shuffle_partitions
from wikisift.sources.scratch import materialize, materialize_with_metrics

_MASK_BITS = 63


def cooccurrence_counts(baskets: DataFrame, block_size: int = 256) -> DataFrame:
    """Return ``(a, b, shared, a_total, b_total)``, a < b, for each pair in two or more baskets.

    ``baskets`` has an array column ``items`` without nulls or duplicates. The totals count all
    baskets that contain an item. A basket with more than ``block_size`` items is treated as long.
    """
    weighted = (
        baskets.groupBy(F.sort_array("items").alias("items"))
        .agg(F.count("*").alias("weight"))
        .withColumns(
            {"basket": F.monotonically_increasing_id(), "size": F.size("items")}
        )
    )
    weighted, metrics = materialize_with_metrics(
        weighted, long=F.count_if(F.col("size") > block_size)
    )
    long_baskets = weighted.filter(F.col("size") > block_size)
    # Every pair in a duplicated basket is in the output, so masking it would save nothing.
    mask_candidates = (
        long_baskets.filter("weight = 1")
        .orderBy(F.desc("size"), "basket")
        .select("basket")
    )
    masked_ids = (
        [row.basket for row in mask_candidates.take(_MASK_BITS)]
        if metrics["long"]
        else []
    )
    mask_position = F.array_position(
        F.lit(masked_ids).cast("array<bigint>"), F.col("basket")
    ).cast("int")
    weighted = weighted.withColumn("place", mask_position).withColumn(
        "bit", F.expr("IF(place > 0, shiftleft(1L, place - 1), 0L)")
    )

    item_stats = (
        weighted.select(F.explode("items").alias("item"), "weight", "bit")
        .groupBy("item")
        .agg(F.sum("weight").alias("total"), F.bit_or("bit").alias("mask"))
        .filter("total > 1")
    )
    tiles = weighted.filter(F.col("size") <= block_size).selectExpr(
        "items AS firsts", "items AS seconds", "weight"
    )
    if metrics["long"]:
        item_stats = materialize(item_stats)
        unmasked = weighted.filter((F.col("size") > block_size) & (F.col("bit") == 0))
        baskets_to_tile = unmasked.select("items", "weight").union(
            _masked_overlaps(item_stats)
        )
        tiles = tiles.union(_tile_baskets(baskets_to_tile, block_size))

    pair_counts = materialize(
        tiles.select(F.explode("firsts").alias("a"), "seconds", "weight")
        .select("a", F.explode("seconds").alias("b"), "weight")
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("shared"))
        .filter(F.col("shared") + len(masked_ids) > 1)
    )
    pairs = pair_counts
    for side in ("a", "b"):
        side_stats = item_stats.toDF(side, f"{side}_total", f"{side}_mask")
        pairs = skew_join(
            pairs, side_stats, side, "inner", find_hot_keys(pair_counts, side)
        )
    return pairs.selectExpr(
        "a", "b", "shared + bit_count(a_mask & b_mask) AS shared", "a_total", "b_total"
    ).filter("shared > 1")


def _masked_overlaps(item_stats: DataFrame) -> DataFrame:
    """Return each masked basket's overlap with longer masked baskets as a zero-weight basket.

    These generate the candidate pairs that occur only in masked baskets.
    """
    return (
        item_stats.withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.lit(_MASK_BITS - 1)))
        )
        .filter("getbit(mask, place) = 1 AND mask & (shiftleft(1L, place) - 1) != 0")
        .groupBy("place")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .selectExpr("items", "0L AS weight")
    )


def _tile_baskets(baskets: DataFrame, block_size: int) -> DataFrame:
    """Split long baskets into ``block_size`` x ``block_size`` tiles, spread over all partitions."""

    def explode_block_starts(start):
        return F.explode(F.sequence(start, F.size("items"), F.lit(block_size)))

    return (
        baskets.withColumn("row", explode_block_starts(F.lit(1)))
        .withColumn("column", explode_block_starts(F.col("row")))
        .select(
            F.slice("items", "row", block_size).alias("firsts"),
            F.slice("items", "column", block_size).alias("seconds"),
            "weight",
        )
        .repartition(shuffle_partitions(baskets.sparkSession), "firsts", "seconds")
    )
