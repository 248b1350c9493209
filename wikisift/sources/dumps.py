"""Readers that load XML dump files as raw page records.

Spark's XML reader assigns each file to a single task. Reading the files as text delimited by
``</page>`` makes them splittable (at block boundaries for bzip2), so an oversized chunk is
spread across many tasks and a malformed record cannot corrupt adjacent records.

A ``dump_path`` is a directory of chunks, a single file, or a glob of files with any extension.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikisift.session import unless_set
from wikisift.sources import filesystem
from wikisift.sources.tables import FILES_PER_BATCH, create_file_stream_reader

# Matches the chunk files in a directory, such as pages.xml.bz2 and pages1.xml-p1p41242.bz2.
CHUNK_GLOB = "*.xml*.bz2"

_OPEN, _CLOSE = "<page", "</page>"
_PAGE_END_REPLACEMENTS = (r"(?s)</page(\s+)>.*", "</page$1>"), (
    r"(?s)\A(<page(?:\s[^<>]*)?/>).*",
    "$1",
)


class MissingDumpError(FileNotFoundError):
    """Raised when no dump files are found at the given path."""


def locate_dump(spark: SparkSession, dump_path: str) -> tuple[str, dict[str, str]]:
    """Return the path and Spark reader options for loading the dump files.

    Raises ``MissingDumpError`` if no files match, unless the path is an empty directory.
    """
    if not filesystem.exists(spark, dump_path):
        if not filesystem.glob_has_matches(spark, dump_path):
            raise MissingDumpError(
                f"No dump folder at {dump_path}, and no file matches that pattern."
            )
        return str(dump_path), {}
    path = filesystem.escape_glob(dump_path)
    if not filesystem.is_folder(spark, dump_path):
        return path, {}
    has_chunks = filesystem.glob_has_matches(spark, f"{path}/{CHUNK_GLOB}")
    if not has_chunks and filesystem.glob_has_matches(spark, f"{path}/*"):
        raise MissingDumpError(
            f"No file in {dump_path} is named like {CHUNK_GLOB}; give a glob for other names."
        )
    return path, {"pathGlobFilter": CHUNK_GLOB}


def _split_page_records(raw_df: DataFrame) -> DataFrame:
    # An input row has multiple opening tags if records before its last one were truncated. Those
    # are emitted without a closing tag, so the parser rejects them downstream.
    chunk = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    fragments = F.split(F.concat("value", F.lit(_CLOSE)), rf"{_OPEN}(?=[\s>/])")
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    xml = F.concat(F.lit(_OPEN), "content")
    for pattern, replacement in _PAGE_END_REPLACEMENTS:
        xml = F.regexp_replace(xml, pattern, replacement)
    return (
        raw_df.withColumns({"chunk": chunk, "split": file_split})
        .select("*", F.posexplode(fragments).alias("index", "content"))
        .filter(F.col("index") > 0)
        .withColumn("xml", xml)
        .drop("value", "index", "content")
    )


def _scan(spark: SparkSession, dump_path: str) -> DataFrame:
    path, options = locate_dump(spark, dump_path)
    return _split_page_records(spark.read.text(path, lineSep=_CLOSE, **options)).select(
        "chunk", "split", "xml"
    )


def use_small_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Temporarily use small file splits, since each compressed MB of a dump takes seconds to process."""
    settings = {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.files.maxPartitionBytes": "32m",
        "spark.sql.files.minPartitionNum": str(
            4 * spark.sparkContext.defaultParallelism
        ),
    }
    return unless_set(spark, settings)


def list_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """List the file name of each ``chunk`` in a directory without opening any files."""
    path, options = locate_dump(spark, folder)
    files = spark.read.format("binaryFile").options(**options).load(path)
    return files.select(F.substring_index("path", "/", -1).alias("chunk"))


def read_dump(spark: SparkSession, dump_path: str) -> DataFrame:
    """Read one ``(chunk, xml)`` row per ``<page>`` element, allowing attributes and whitespace in tags."""
    return _scan(spark, dump_path).drop("split")


def read_chunks(spark: SparkSession, folder: str, chunks: Sequence[str]) -> DataFrame:
    """Like ``read_dump``, but read only the named files in ``folder``."""
    paths = [filesystem.escape_glob(f"{folder}/{chunk}") for chunk in chunks]
    return _split_page_records(spark.read.text(paths, lineSep=_CLOSE)).drop("split")


def read_partitioned_dumps(
    spark: SparkSession, folder: str, partition_col: str
) -> DataFrame:
    """Like ``read_dump``, but read ``<partition_col>=<value>`` subdirectories and add the partition column."""
    reader = spark.read.schema(f"value string, {partition_col} string")
    raw_df = reader.text(
        filesystem.escape_glob(folder), lineSep=_CLOSE, pathGlobFilter=CHUNK_GLOB
    )
    return _split_page_records(raw_df).drop("split")


def read_dump_with_ids(spark: SparkSession, dump_path: str) -> DataFrame:
    """Read ``(record_id, chunk, xml)`` rows, with sequential IDs from 1 by chunk name and file position.

    Records are not sorted, shuffled or persisted. The first pass only counts the records in each
    file split. In the second, each task numbers its records, offset by the total of all earlier
    splits. Both passes need identical splits, so call this function and consume its result in the
    same ``use_small_file_splits`` block.
    """
    records = _scan(spark, dump_path).selectExpr(
        "chunk", "split.*", "xml", "monotonically_increasing_id() AS number"
    )
    join_keys = ["file_path", "file_block_start"]
    # Safe to collect: one row per split is no more than the driver already holds to plan the scan.
    split_stats = sorted(
        records.groupBy("chunk", *join_keys)
        .agg(F.count("*"), F.max("number"))
        .collect()
    )
    cumulative_counts = accumulate(count for *_, count, _ in split_stats)
    offsets = {key: [split[key] for split in split_stats] for key in join_keys}
    offsets["shift"] = [
        total - max_id for total, (*_, max_id) in zip(cumulative_counts, split_stats)
    ]
    offset_table = pa.table(
        offsets, pa.schema(zip(offsets, [pa.string(), pa.int64(), pa.int64()]))
    )
    joined_df = records.join(
        F.broadcast(spark.createDataFrame(offset_table)), join_keys
    )
    return joined_df.selectExpr("number + shift AS record_id", "chunk", "xml")


def stream_dump(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream page records from chunk files as they arrive in ``folder``."""
    if not filesystem.exists(spark, folder):
        raise MissingDumpError(f"No dump folder at {folder}.")
    # Downloaded chunks often keep the server's modification time, so effectively disable the age limit.
    reader = create_file_stream_reader(spark, files_per_batch).option(
        "maxFileAge", "36500d"
    )
    return _split_page_records(
        reader.text(str(folder), lineSep=_CLOSE, pathGlobFilter=CHUNK_GLOB)
    ).drop("split")
