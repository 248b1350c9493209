"""Streaming jobs for new titles from incoming dump chunks and newly created pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wikisift.analytics.pages import page_titles, filter_non_empty_titles
from wikisift.sources.dumps import use_small_file_splits
from wikisift.sources.stored_tables import AppendTable
from wikisift.streaming import runner
from wikisift.topics.labelling import label_rows
from wikisift.topics.models import TopicModel


class DumpTitles(runner.StreamJob):
    """Deduplicates titles from incoming dump records and appends new ones to a table."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = AppendTable(spark, f"{folder}/titles", "title string")

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        titles = runner.deduplicate_skewed_stream(
            filter_non_empty_titles(page_titles(records)), "title"
        )
        append_batch = runner.make_idempotent_handler(self._table, self._table.append)
        with use_small_file_splits(records.sparkSession):
            return runner.start(titles, self._folder, append_batch, every)


class NewPageTopics(runner.StreamJob):
    """Assigns a topic to each newly created page when its first edit arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        schema = "revid bigint, page_id bigint, title string, category string"
        self._table = AppendTable(spark, f"{folder}/pages", schema)

    def start(
        self, revisions: DataFrame, model: TopicModel, every: str | None = None
    ) -> StreamingQuery:
        def label_batch(batch_id: str, batch_df: DataFrame) -> None:
            with runner.cached(batch_df):
                self._table.append(batch_id, label_rows(batch_df, model))

        new_pages = revisions.filter("parentid IS NULL").select(
            "revid", "page_id", "title"
        )
        return runner.start(
            new_pages.dropDuplicates(["revid"]), self._folder, label_batch, every
        )
