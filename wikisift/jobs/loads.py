"""Incrementally loaded tables: the page snapshot and daily view counts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikisift.analytics.pages import pages
from wikisift.analytics.traffic import sum_views
from wikisift.functions.pages import parse_timestamp
from wikisift.operators.ranking import latest
from wikisift.schemas import TABLE_SCHEMAS
from wikisift.sources.stored_tables import AggregatingTable, DailyOverwriteTable
from wikisift.sources.tables import is_after_batch, split_into_batches


class PageSnapshot:
    """The latest title and revision of each page, merged from dumps and the edit log.

    Upserts keep the latest record, so they are idempotent and order-independent and need no batch IDs.
    """

    # Only dump rows have a record_id, which gives them precedence over edit log rows on ties.
    _SCHEMA = (
        "page_id bigint, title string, revid bigint, ts timestamp_ntz, record_id bigint"
    )

    def __init__(self, spark: SparkSession, table_dir: str):
        deduplicate = partial(
            latest, keys=["page_id"], order=["ts", "revid", "record_id"]
        )
        self._table = AggregatingTable(spark, table_dir, self._SCHEMA, deduplicate)

    def read(self) -> DataFrame:
        source = "IF(record_id IS NULL, 'log', 'dump') AS source"
        return self._table.read().selectExpr("page_id", "title", "revid", "ts", source)

    def merge_dump(self, records: DataFrame) -> None:
        """Upsert the pages of a dump, skipping those without a valid ID."""
        updates = (
            pages(records, "id", "title", "revision_id", "timestamp")
            .filter("id IS NOT NULL")
            .withColumnsRenamed({"id": "page_id", "revision_id": "revid"})
            .withColumn("ts", parse_timestamp("timestamp"))
        )
        self._table.upsert(None, updates)

    def merge_edits(self, revisions: DataFrame) -> None:
        """Upsert an edit log batch, inserting new pages and updating the titles of moved pages."""
        self._table.upsert(None, revisions.withColumn("record_id", F.lit(None)))


class DailyViews:
    """The fact table of views per project, access, agent, title and day, built from raw counts."""

    _SCHEMA = "project string, access string, agent string, title string, dt date, views bigint"

    def __init__(self, spark: SparkSession, table_dir: str):
        self.facts = DailyOverwriteTable(spark, f"{table_dir}/facts", self._SCHEMA)
        quarantine_schema = f"{TABLE_SCHEMAS['pageviews']}, reason string"
        self._rejected = DailyOverwriteTable(
            spark, f"{table_dir}/quarantine", quarantine_schema
        )

    def quarantine(self, days: list[date] | None = None) -> DataFrame:
        """Return the rows rejected for a missing title or invalid count, with the rejection reason."""
        self._rejected.rewind(self.facts.details.get("quarantine_version", 0))
        return self._rejected.read(days)

    def load(self, batch_id: str, pageviews: DataFrame) -> None:
        """Load a batch of raw counts, rewriting only the affected date partitions, regardless of age.

        Raw counts have no unique key, so the load relies on ``batch_id`` for idempotency.
        """
        if batch_id not in self.facts:
            self._write(batch_id, pageviews, add=True)

    def catch_up(self, pageviews: DataFrame, batches: int = 1) -> None:
        """Incrementally load the rows appended to the source table since the last call.

        Rows past the ``received_at`` high-water mark are loaded in ``batches``. Late-arriving rows
        are detected when a day has more raw rows than were loaded, and that partition is rebuilt.
        Do not mix this method with direct ``load`` calls on the same fact table.
        """
        if last_batch_id := self.facts.details.get("last_batch"):
            is_new = is_after_batch(pageviews, "received_at", last_batch_id)
            history = pageviews.filter(~is_new)
            loaded_counts = self.facts.details["raw_rows"]
            if stale_days := [
                day
                for day, n in _count_rows_by_day(history).items()
                if n > loaded_counts.get(str(day), 0)
            ]:
                self._write(
                    None, history.filter(F.col("dt").isin(stale_days)), add=False
                )
            pageviews = pageviews.filter(is_new)
        for batch_id, batch in split_into_batches(
            pageviews, "received_at", batches
        ).items():
            self.load(batch_id, batch)

    def _write(self, batch_id: str | None, pageviews: DataFrame, add: bool) -> None:
        """Merge raw rows into their date partitions if ``add`` is set; otherwise overwrite those partitions."""
        rejection_reason = (
            F.when(F.coalesce("title", F.lit("")) == "", "no_title")
            .when(F.col("views").isNull(), "no_views")
            .when(F.col("views") < 0, "negative_views")
        )
        validated = pageviews.withColumn("reason", rejection_reason).select(
            self._rejected.columns
        )
        batch_counts = _count_rows_by_day(pageviews)
        raw_counts = dict(self.facts.details.get("raw_rows", {}))
        for day, row_count in batch_counts.items():
            raw_counts[str(day)] = row_count + (
                raw_counts.get(str(day), 0) if add else 0
            )
        merge_days = list(batch_counts) if add else []

        self._rejected.replace_days(
            None,
            validated.filter("reason IS NOT NULL").union(self.quarantine(merge_days)),
        )
        view_counts = (
            validated.filter("reason IS NULL")
            .select(self.facts.columns)
            .union(self.facts.read(merge_days))
        )
        self.facts.replace_days(
            batch_id,
            sum_views(view_counts, *self.facts.columns[:-1]),
            last_batch=batch_id or self.facts.details["last_batch"],
            raw_rows=raw_counts,
            quarantine_version=self._rejected.version,
        )


def _count_rows_by_day(pageviews: DataFrame) -> dict[date, int]:
    return dict(pageviews.groupBy("dt").count().collect())
