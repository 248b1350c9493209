"""Top-k rows and percentiles per group, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, with nulls sorting lowest.

    This uses an aggregation, so each task reduces its data to one row per key before the shuffle.
    """
    values = F.struct(*(name for name in rows.columns if name not in keys))
    latest_rows = rows.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order)).alias("_best")
    )
    return latest_rows.select(*keys, "_best.*")


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group, or overall if ``keys`` is empty, with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle; for groups it does so up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    if not keys:
        rows = rows.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def _cumulative_histogram(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each value's frequency ``_rows``, cumulative frequency ``_through`` and group ``_total``.

    Only the histogram is sorted. Counts that sum to N have at most sqrt(2N) + 1 distinct values,
    regardless of the group's size.
    """
    group_window = Window.partitionBy(*keys)
    histogram = rows.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    return histogram.withColumns(
        {
            "_through": F.sum("_rows").over(group_window.orderBy(value_col)),
            "_total": F.sum("_rows").over(group_window),
        }
    )


def median_of_counts(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``median`` of a count column for each group."""
    histogram = _cumulative_histogram(rows, keys, value_col)
    middle_values = histogram.filter(
        "2 * _through >= _total AND 2 * (_through - _rows) <= _total"
    )
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def percentiles_of_counts(
    rows: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's size as ``rows`` and its nearest-rank percentiles as ``p50`` and so on."""
    aggregates = [
        F.expr(f"min(IF(100 * _through >= {p} * _total, {value_col}, NULL)) AS p{p}")
        for p in percentiles
    ]
    return (
        _cumulative_histogram(rows, keys, value_col)
        .groupBy(*keys)
        .agg(F.max("_total").alias("rows"), *aggregates)
    )
