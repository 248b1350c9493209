"""Tuning for iterative algorithms that join the same table many times in one query."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikisift.operators.skew import fits_broadcast
from wikisift.session import unless_set
from wikisift.sources.scratch import discard, materialize_with_metrics


@contextmanager
def joined_often(rows: DataFrame, row_bytes: Column) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the context, with a broadcast hint if small enough.

    ``row_bytes`` is an expression for the size of each row in bytes.
    """
    rows, metrics = materialize_with_metrics(
        rows, rows=F.count("*"), bytes=F.sum(row_bytes)
    )
    can_broadcast = fits_broadcast(rows.sparkSession, metrics["rows"], metrics["bytes"])
    # Let identical stages share one generated class instead of each paying for JIT warm-up.
    with unless_set(rows.sparkSession, {"spark.sql.codegen.useIdInClassName": "false"}):
        yield F.broadcast(rows) if can_broadcast else rows
    discard(rows)
