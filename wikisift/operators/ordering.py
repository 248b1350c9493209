"""Skew-tolerant row numbers, lag and lead within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikisift.operators.skew import HotKeys, is_hot, shuffle_partitions
from wikisift.sources.scratch import materialize


def with_position_and_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the values of its adjacent rows.

    ``previous`` and ``following`` are structs of the adjacent rows' ``value_cols``, null at group
    boundaries. Keys must not be null, and ``order`` must have no ties within a group.

    ``hot_keys`` is the result of ``find_hot_keys`` on the first key column. Those groups are
    range-partitioned into similarly sized slices, numbered per slice, then corrected across
    slice boundaries.
    """
    if not hot_keys:
        return _with_window_columns(df, keys, order, value_cols)

    in_hot_group = is_hot(keys[0], hot_keys)
    num_slices = shuffle_partitions(df.sparkSession)
    hot_df = df.filter(in_hot_group).repartitionByRange(num_slices, *keys, *order)
    # Range bounds come from a random sample, so materialize to give both readers the same slices.
    sliced_df = materialize(hot_df.withColumn("_slice", F.spark_partition_id()))
    cold_df = df.filter(~in_hot_group).withColumn("_slice", F.lit(-1))

    slice_keys = [*keys, "_slice"]
    # Only a slice's first and last groups can span slices, so each has at most two boundary rows.
    boundaries = F.broadcast(_slice_boundaries(sliced_df, keys, order, value_cols))
    corrected_cols = {
        "position": F.col("position") + F.coalesce("_rows_before", F.lit(0)),
        "previous": F.coalesce("previous", "_row_before"),
        "following": F.coalesce("following", "_row_after"),
    }
    return (
        _with_window_columns(
            cold_df.unionByName(sliced_df), slice_keys, order, value_cols
        )
        .join(boundaries, slice_keys, "left")
        .select(
            *df.columns, *(value.alias(name) for name, value in corrected_cols.items())
        )
    )


def _with_window_columns(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "previous": F.lag(F.struct(*value_cols)).over(window),
            "following": F.lead(F.struct(*value_cols)).over(window),
        }
    )


def _slice_boundaries(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    slice_stats = sliced_df.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_rows"),
        F.min_by(F.struct(*value_cols), F.struct(*order)).alias("_first"),
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_last"),
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    return slice_stats.select(
        *keys,
        "_slice",
        (F.sum("_rows").over(window) - F.col("_rows")).alias("_rows_before"),
        F.lag("_last").over(window).alias("_row_before"),
        F.lead("_first").over(window).alias("_row_after"),
    ).filter("_row_before IS NOT NULL OR _row_after IS NOT NULL")
