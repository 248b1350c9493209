"""Batch and streaming readers for the Parquet input tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wikisift.functions.times import epoch_micros, from_micros
from wikisift.schemas import TABLE_SCHEMAS
from wikisift.sources.filesystem import escape_glob

# Maximum files per micro-batch, which bounds the batch size when a stream has a backlog.
FILES_PER_BATCH = 10_000


def read_parquet_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory using the declared schema for ``table_name``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(escape_glob(path))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return read_parquet_table(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, this needs no Python worker."""
    rows_array = F.array(*(F.struct(*(F.lit(value) for value in row)) for row in rows))
    df = spark.range(1, numPartitions=1).select(
        F.inline(rows_array.cast(f"array<struct<{schema}>>"))
    )
    return df if rows else df.limit(0)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that discovers new files in a directory recursively."""
    return spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema for ``table_name``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(str(folder))
    )


def is_after_batch(df: DataFrame, column: str, batch_id: str) -> Column:
    """Check whether ``column`` exceeds the upper bound of a batch from ``split_into_batches``."""
    to_value = from_micros if dict(df.dtypes)[column] == "timestamp_ntz" else F.lit
    return F.col(column) > to_value(int(batch_id.partition("..")[2]))


def split_into_batches(
    df: DataFrame, column: str, num_batches: int
) -> dict[str, DataFrame]:
    """Split ``df`` into equal-width backfill ranges of a numeric or ``timestamp_ntz`` column.

    Batches are returned in order and keyed by range. The range filters are pushed down to the scan.
    """
    is_timestamp = dict(df.dtypes)[column] == "timestamp_ntz"
    to_number, to_value = (
        (epoch_micros, from_micros) if is_timestamp else (F.lit, F.lit)
    )
    min_value, max_value = df.agg(
        to_number(F.min(column)), to_number(F.max(column))
    ).first()
    if min_value is None:
        return {}
    width = (max_value - min_value) // num_batches + 1
    ranges = [
        (start, min(start + width - 1, max_value))
        for start in range(min_value, max_value + 1, width)
    ]
    return {
        f"{start}..{end}": df.filter(
            F.col(column).between(to_value(start), to_value(end))
        )
        for start, end in ranges
    }
