"""Skew-aware joins that keep tasks balanced when one key holds a large share of the rows."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config: the row count above which a key is salted across multiple tasks.
HOT_KEY_ROWS = "spark.wikisift.hotKeyRows"
# Session config: the maximum measured size, in bytes, of a broadcast table.
BROADCAST_BYTES = "spark.wikisift.broadcastBytes"

_DEFAULTS = {HOT_KEY_ROWS: 100_000, BROADCAST_BYTES: 32 << 20}

# Any key outside the top 1,000 holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 200
_TYPICAL_ROW_BYTES = 40
# Salts hash to arbitrary tasks, so use several per task to balance the load.
_SALTS_PER_TASK = 8
_EXACT_TYPES = ("string", "int", "bigint", "date", "timestamp_ntz")

# Maps each hot key's hash to its number of salt buckets.
HotKeys = dict[int, int]


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in ``select`` and SQL."""
    return f"`{name.replace('`', '``')}`"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether all of ``df`` is within the hot key threshold, estimated from its file sizes."""
    return (
        _estimate_size_bytes(df)
        <= _get_int_conf(df.sparkSession, HOT_KEY_ROWS) * _TYPICAL_ROW_BYTES
    )


def fits_broadcast(
    spark: SparkSession, row_count: int, content_bytes: int | None
) -> bool:
    """Return whether a table with the measured row and byte counts fits the broadcast threshold."""
    return row_count * _TYPICAL_ROW_BYTES + (content_bytes or 0) <= _get_int_conf(
        spark, BROADCAST_BYTES
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few megabytes across all cores before expensive per-row work.

    Spark would otherwise process it in one or two tasks, unless it spans many files.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or not 1 << 20 < _estimate_size_bytes(df) < cores << 20:
        return df
    return df.repartition(cores) if 2 * len(df.inputFiles()) < cores else df


def find_hot_keys(df: DataFrame, keys: str | Sequence[str]) -> HotKeys:
    """Find the keys with too many rows for one task, most frequent first.

    Counts are estimated from a sample of the key columns. The estimate affects only partitioning,
    never results. Sampling reads ``df``, so pass a scan or a materialized table.
    """
    if is_small(df):
        return {}
    threshold = _get_int_conf(df.sparkSession, HOT_KEY_ROWS)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample = df.select(F.xxhash64(*_as_list(keys)).alias("hash")).sample(
        fraction, seed=1
    )
    hot_key_counts = (
        sample.groupBy("hash").count().filter(F.col("count") > threshold * fraction)
    )
    num_partitions = shuffle_partitions(df.sparkSession)
    return {
        key_hash: _SALTS_PER_TASK
        * min(num_partitions, math.ceil(count / fraction / threshold))
        for key_hash, count in hot_key_counts.orderBy(F.desc("count"), "hash").take(
            _MAX_HOT_KEYS
        )
    }


def is_hot(keys: str | Sequence[str], hot: HotKeys) -> Column:
    """Return a predicate matching rows whose key is in ``hot``, which must not be empty."""
    columns = ", ".join(map(quoted, _as_list(keys)))
    return F.expr(
        f"xxhash64({columns}) IN ({', '.join(f'{key_hash}L' for key_hash in hot)})"
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with few rows per key.

    Rows with a hot key are salted, and only the matching rows of ``lookup_df`` are replicated for
    each salt. ``hot`` defaults to ``find_hot_keys(df, keys)``; pass it explicitly when ``df`` is
    expensive to compute and a cheaper table has the same skew.
    """
    keys = _as_list(keys)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be a {how} join")
    if any(dict(df.dtypes)[key] != dict(lookup_df.dtypes)[key] for key in keys):
        raise TypeError(
            f"Both sides must have the same types for {keys}, to hash them alike"
        )
    hot = find_hot_keys(df, keys) if hot is None else hot
    if hot:
        salt_counts = F.expr(
            f"map({', '.join(f'{key_hash}L, {count}' for key_hash, count in hot.items())})"
        )
        num_salts = F.when(is_hot(keys, hot), salt_counts[F.xxhash64(*keys)]).otherwise(
            1
        )
        # Salts must be deterministic across task retries, so avoid random or rounded inputs.
        # Including the partition ID spreads even identical rows.
        hash_cols = [
            quoted(name)
            for name, dtype in df.dtypes
            if dtype in _EXACT_TYPES and name not in keys
        ]
        salt_col = f"_salt_{uuid.uuid4().hex}"
        salted_df = df.withColumn(
            salt_col, F.pmod(F.hash(F.spark_partition_id(), *hash_cols), num_salts)
        )
        replicated_df = lookup_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined_df = salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)
    else:
        joined_df = df.join(lookup_df, keys, how)
    return joined_df.select(*map(quoted, dict.fromkeys(df.columns + joined_df.columns)))


def broadcast_or_skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join on a string ``key``, broadcasting ``lookup_df`` if it fits and salting hot keys otherwise.

    ``lookup_df`` should be a materialized, typically small table with a few numeric value columns.
    Broadcasting it avoids both hot key detection and a shuffle of ``df``.
    """
    size_stats = lookup_df.agg(F.count("*"), F.sum(F.octet_length(key))).first()
    if fits_broadcast(df.sparkSession, *size_stats):
        return skew_join(df, F.broadcast(lookup_df), key, how, hot={})
    return skew_join(df, lookup_df, key, how)


def filter_by_key_presence(
    df: DataFrame, large_df: DataFrame, key: str, present: bool = True
) -> DataFrame:
    """Semi join ``df`` to ``large_df`` on a string ``key``, or anti join if ``present`` is false.

    Spark cannot broadcast the left side of a semi join, so it would shuffle all of ``large_df``. If
    the keys of ``df`` are small enough, they are broadcast to filter ``large_df`` instead. ``df`` is
    read several times, so pass a materialized or cached table.
    """
    how = "left_semi" if present else "left_anti"
    size_stats = df.agg(F.count(key), F.sum(F.octet_length(key))).first()
    if not fits_broadcast(df.sparkSession, *size_stats):
        return skew_join(df, large_df.select(key).distinct(), key, how)
    matched_keys = large_df.select(key).join(
        F.broadcast(df.select(key).distinct()), key, "left_semi"
    )
    return df.join(F.broadcast(matched_keys.distinct()), key, how).select(df.columns)
