"""Bloom filter join for wide rows with few matches, avoiding a shuffle of the unmatched rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.sources.scratch import materialize, materialize_with_metrics

# Maximum filter size in 64-bit words, regardless of table size. As the filter saturates, more
# false positives go through the join.
_MAX_FILTER_WORDS = 1 << 22


def bloom_filter_left_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, bypassing the join for keys that a Bloom filter rules out.

    The trade-off is that ``df`` is read twice, so pass a scan or a materialized table.
    """
    lookup_df, metrics = materialize_with_metrics(lookup_df, rows=F.count("*"))
    word_index = F.pmod(
        F.xxhash64(key), F.lit(min(metrics["rows"] + 1, _MAX_FILTER_WORDS))
    )
    key_mask = F.expr(
        f"shiftleft(1L, hash(1, `{key}`) & 63) | shiftleft(1L, hash(2, `{key}`) & 63)"
    )
    bloom_filter = materialize(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(key_mask).alias("_bits")
        )
    )

    probed_df = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    joined_df = probed_df.filter(might_match).join(lookup_df, key, "left")
    return (
        probed_df.filter(~might_match)
        .unionByName(joined_df, allowMissingColumns=True)
        .drop("_word", "_bits")
    )
