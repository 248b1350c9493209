"""Corpus table reader and DataFrame helpers shared by the operators."""

import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikisift.session import unless_set
from wikisift.sources.filesystem import escape_glob
from wikisift.sources.scratch import materialize_with_metrics


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``: ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def row_key() -> Column:
    """Return a non-null composite key shared only by rows with the same id and text."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64(doc_id.isNull(), "text").alias("text_hash"),
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the id string's CRC-32 modulo ``num_folds`` equals ``fold``. A null id is in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive ``struct`` into columns so that downstream filters do not re-evaluate it."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def materialize_with_stats(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``df`` to the shared scratch directory and clean up its upstream shuffle files.

    Returns the materialized DataFrame and a dict of its row count (``rows``) and the given aggregates.
    """
    with unless_set(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize_with_metrics(df, rows=F.count("*"), **metrics)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return ``(text, label)`` rows for at most ``max_ids`` document ids labelled 0 or 1.

    Ids are sampled in hash order. Ids with conflicting labels are excluded.
    """
    consistent_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("least"), F.max(label_col).alias("label"))
        .filter("least = label")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", F.col("label").cast("int"))
    )
    sampled_labels = F.broadcast(
        consistent_labels.orderBy(F.xxhash64("doc_id")).limit(max_ids)
    )
    return (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select(sanitized_text(), "label")
    )
