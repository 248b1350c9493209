"""Subtotals with exact distinct counts, without replicating every row per grouping set."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.sources.scratch import materialize

# Capping the number of dimension combinations limits each key to 65,535 distinct bitmasks.
_MASK_BITS = 16


def subtotals(
    df: DataFrame,
    keys: Sequence[str],
    dimensions: Mapping[str, str],
    measure_col: str,
    item_col: str,
) -> DataFrame:
    """Cube ``dimensions`` per ``keys``, returning the measure ``total`` and distinct ``items`` count.

    ``dimensions`` maps each string column to the label for its subtotal rows. Columns must not
    contain nulls. If there are few dimension combinations, each item is reduced to a bitmask of the
    combinations it occurs in, and each subtotal counts the masks that overlap its own.
    """
    group_cols = [*keys, *dimensions]
    total = F.sum(measure_col).alias("total")
    base_totals = materialize(
        df.groupBy(group_cols).agg(F.sum(measure_col).alias(measure_col))
    )
    combinations = base_totals.select(*dimensions).distinct().take(_MASK_BITS + 1)
    if len(combinations) > _MASK_BITS:
        item_totals = df.groupBy(*group_cols, item_col).agg(
            F.sum(measure_col).alias(measure_col)
        )
        distinct_count = F.count_distinct(item_col).alias("items")
        return (
            _expand_grouping_sets(item_totals, dimensions)
            .groupBy(group_cols)
            .agg(total, distinct_count)
        )

    combination_bit = F.when(F.lit(False), F.lit(0).cast("bigint"))
    for bit_index, combination in enumerate(combinations):
        conditions = [F.col(name) == combination[name] for name in dimensions]
        combination_bit = combination_bit.when(
            reduce(and_, conditions), F.expr(f"shiftleft(1L, {bit_index})")
        )
    mask_counts = (
        df.groupBy(*keys, item_col)
        .agg(F.bit_or(combination_bit).alias("_occurs"))
        .groupBy(*keys, "_occurs")
        .agg(F.count("*").alias("_items"))
    )
    return (
        _expand_grouping_sets(
            base_totals.withColumn("_bit", combination_bit), dimensions
        )
        .groupBy(group_cols)
        .agg(total, F.bit_or("_bit").alias("_covers"))
        .join(mask_counts, list(keys))
        .filter("_occurs & _covers != 0")
        .groupBy(*group_cols, "total")
        .agg(F.sum("_items").alias("items"))
    )


def _expand_grouping_sets(df: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    for name, subtotal_label in dimensions.items():
        df = df.withColumn(name, F.explode(F.array(name, F.lit(subtotal_label))))
    return df
