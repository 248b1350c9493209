"""Streaming jobs that process responses from a running crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wikisift.analytics.responses import RESPONSE_EXTRACTORS, pivot_title_responses
from wikisift.functions.responses import category_list, is_usable
from wikisift.sources.stored_tables import UpsertTable
from wikisift.streaming import runner


class TitleInsights(runner.StreamJob):
    """Maintains one row per title with its latest view, category and edit counts.

    A response updates only the column for its kind, and only if it is the latest of that kind.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        schema = "title string, views bigint, category_count int, edits bigint"
        self._table = UpsertTable(spark, f"{folder}/insights", schema, ["title"])

    def start(self, responses: DataFrame, every: str | None = None) -> StreamingQuery:
        extractor_overrides = {
            "categories": ("category_count", lambda: F.array_size(category_list()))
        }
        updates = pivot_title_responses(
            responses, answers=RESPONSE_EXTRACTORS | extractor_overrides
        )
        upsert_batch = runner.make_idempotent_handler(self._table, self._table.upsert)
        return runner.start(updates, self._folder, upsert_batch, every, "update")


class FetchHealthMonitor(runner.StreamJob):
    """Counts crawl failures per kind in sliding windows and sets ``alert`` during an outage."""

    _SCHEMA = """
        kind string, window_start timestamp_ntz, attempts bigint, failed bigint, throttled bigint,
        bad_bodies bigint, alert boolean"""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = UpsertTable(
            spark, f"{folder}/windows", self._SCHEMA, ["kind", "window_start"]
        )

    def start(
        self,
        responses: DataFrame,
        every: str | None = None,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
        min_attempts: int = 5,
    ) -> StreamingQuery:
        """Start the query, flagging windows with at least ``min_attempts`` where half or more failed."""
        is_http_ok = F.col("status").eqNullSafe(200)
        updates = (
            responses.withColumn("usable", is_usable())
            .groupBy("kind", F.window("fetched_at", window_duration, slide_duration))
            .agg(
                F.count("*").alias("attempts"),
                F.count_if(~is_http_ok).alias("failed"),
                F.count_if(F.col("status") == 429).alias("throttled"),
                F.count_if(is_http_ok & ~F.col("usable")).alias("bad_bodies"),
            )
            .withColumn("window_start", F.col("window.start"))
            .withColumn(
                "alert",
                (F.col("attempts") >= min_attempts) & F.expr("2 * failed >= attempts"),
            )
        )
        upsert_batch = runner.make_idempotent_handler(self._table, self._table.upsert)
        return runner.start(updates, self._folder, upsert_batch, every, "update")
