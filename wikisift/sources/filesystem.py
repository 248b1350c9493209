"""File utilities for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Files left by a completed or interrupted write: part files, markers and their checksums.
_OUTPUT_FILE_PATTERN = re.compile(r"\.?(part-\d{5}|_)")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def glob_has_matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob matches any path, ignoring hidden ones that Spark's readers skip."""
    fs, hadoop_path = _resolve(spark, pattern)
    return any(
        status.getPath().getName()[0] not in "._"
        for status in fs.globStatus(hadoop_path) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _list_all_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, excluding hidden ones that Spark's readers skip."""
    return [name for name in _list_all_names(spark, folder) if name[0] not in "._"]


def create_overwrite_writer(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Create a writer that overwrites a previous run's output in ``folder``.

    Raises ``FileExistsError`` if it contains anything else, so a mistyped path cannot cause data loss.
    """
    for name in _list_all_names(rows.sparkSession, folder):
        is_partition = partition_by is not None and name.startswith(f"{partition_by}=")
        if not (is_partition or _OUTPUT_FILE_PATTERN.match(name)):
            raise FileExistsError(
                f"Will not replace {folder}: {name} is not earlier output."
            )
    writer = rows.write.mode("overwrite")
    return writer.partitionBy(partition_by) if partition_by else writer


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file; fails if it exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory; fails if ``target`` exists."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, text.encode())
    rename(spark, temp_path, f"{folder}/{name}")


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    fs, hadoop_path = _resolve(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def remove_managed_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories this application created and named."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)
