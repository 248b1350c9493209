"""Read and write labeller output: ``||``-delimited CSV with a header and title and category columns."""

from pyspark.sql import DataFrame, SparkSession

from wikisift.sources.filesystem import escape_glob, create_overwrite_writer

_CSV_OPTIONS = {"header": True, "sep": "||"}
_LOSSLESS_OPTIONS = {
    "quoteAll": True,
    "escape": '"',
    # If unset, this defaults to the NUL character, which the reader then drops from the data.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _get_csv_options(lossless: bool) -> dict:
    return _CSV_OPTIONS | _LOSSLESS_OPTIONS if lossless else _CSV_OPTIONS


def write_topic_csv(df: DataFrame, folder: str, lossless: bool = False) -> None:
    """Overwrite ``folder`` with the titles and categories in ``df``.

    By default, whitespace is trimmed and a title's trailing ``|`` is confused with the delimiter.
    With ``lossless``, every field is quoted so that any line of a title list round-trips unchanged.
    """
    writer = create_overwrite_writer(df.select("title", "category"), folder)
    writer.options(**_get_csv_options(lossless)).csv(str(folder))


def read_topic_csv(
    spark: SparkSession, folder: str, lossless: bool = False
) -> DataFrame:
    """Read the output of ``write_topic_csv``. ``lossless`` must match the value used to write it."""
    reader = spark.read.schema("title string, category string")
    return reader.options(**_get_csv_options(lossless)).csv(escape_glob(folder))
