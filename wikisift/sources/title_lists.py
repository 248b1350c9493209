"""Read and write title lists: UTF-8 text with one title per line and no header."""

from pyspark.sql import DataFrame, SparkSession

from wikisift.sources.filesystem import escape_glob, create_overwrite_writer


def read_title_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``title`` per line from a file or directory, including empty lines."""
    return spark.read.text(escape_glob(path)).toDF("title")


def write_title_list(titles: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with the non-null titles, written in parallel with no guaranteed order."""
    create_overwrite_writer(titles.select("title").dropna(), folder).text(str(folder))
