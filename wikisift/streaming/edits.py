"""Streaming jobs for an edit feed with duplicate and late-arriving events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wikisift.analytics.edits import EDIT_ORDER
from wikisift.functions.times import explode_date_range, time_bucket_index
from wikisift.operators.skew import skew_join
from wikisift.sources.stored_tables import (
    AppendTable,
    UpsertTable,
    collect_distinct_dates,
)
from wikisift.streaming import runner


class PageEditCounts(runner.StreamJob):
    """Maintains each page's edit count and its title as of the latest edit."""

    _SCHEMA = "page_id bigint, title string, edits bigint, last_revid bigint, last_ts timestamp_ntz"

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = UpsertTable(spark, f"{folder}/pages", self._SCHEMA, ["page_id"])

    def start(self, revisions: DataFrame, every: str | None = None) -> StreamingQuery:
        updates = (
            revisions.select("revid", "page_id", "title", "ts")
            .dropDuplicates(["revid"])
            .groupBy("page_id")
            .agg(
                F.count("*").alias("edits"),
                F.max(F.struct(*EDIT_ORDER, "title")).alias("last"),
            )
            .selectExpr(
                "*", "last.title", "last.revid AS last_revid", "last.ts AS last_ts"
            )
        )
        upsert_batch = runner.make_idempotent_handler(self._table, self._table.upsert)
        return runner.start(updates, self._folder, upsert_batch, every, "update")


class EditSessions(runner.StreamJob):
    """Sessionizes each contributor's edits, allowing at most ``gap`` between consecutive edits.

    An arbitrarily late edit can extend a session or merge two, which rules out Spark's session
    windows and their watermark. Instead, edits are grouped into time buckets of width ``gap``. A
    contributor's edits in one bucket always share a session, so even a high-volume bot adds only
    one row per bucket to the merge. Edits are partitioned by day, and a session is stored under
    each day it spans. Each batch recomputes only the affected sessions and reads only their days.
    """

    _EDITS = (
        "contributor_id bigint, revid bigint, page_id bigint, ts timestamp_ntz, dt date"
    )
    _SESSIONS = """
        contributor_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz,
        edits bigint, pages bigint, dt date"""
    _KEYS = ["contributor_id", "start_ts"]

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        self._folder, self._gap = folder, gap
        self._edits = AppendTable(spark, f"{folder}/edits", self._EDITS, by_day=True)
        self._table = UpsertTable(
            spark,
            f"{folder}/sessions",
            self._SESSIONS,
            [*self._KEYS, "dt"],
            by_day=True,
        )

    def start(self, revisions: DataFrame, every: str | None = None) -> StreamingQuery:
        edits = revisions.selectExpr(
            "contributor.id AS contributor_id", "revid", "page_id", "ts"
        )
        edits = edits.filter("contributor_id IS NOT NULL").withColumn(
            "dt", F.col("ts").cast("date")
        )
        return runner.start(edits, self._folder, self._add, every)

    def read(self) -> DataFrame:
        return self._table.read().filter("dt = CAST(start_ts AS date)").drop("dt")

    def _add(self, batch_id: str, edits: DataFrame) -> None:
        if batch_id in self._table:
            return
        self._edits.append(batch_id, edits)
        with runner.cached(self._merged_spans(edits)) as spans:
            affected = (
                spans.groupBy("contributor_id", F.col("session").alias("start_ts"))
                .agg(F.max("end_ts").alias("end_ts"), F.bool_or("new").alias("touched"))
                .filter("touched")
            )
            superseded = spans.filter("NOT new AND start_ts != session").select(
                "*", _session_days()
            )
            self._table.upsert(
                batch_id,
                self._counted(affected).select("*", _session_days()),
                deleted=superseded,
            )

    def _merged_spans(self, edits: DataFrame) -> DataFrame:
        """Return new time buckets and nearby stored sessions, each with its merged session's start."""
        ts, gap = F.col("ts"), F.lit(self._gap)
        new_spans = (
            edits.groupBy("contributor_id", time_bucket_index(ts, self._gap))
            .agg(F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"))
            .selectExpr(*self._KEYS, "end_ts", "true AS new")
        )
        lookup_keys = edits.select(
            "contributor_id", explode_date_range(ts - gap, ts + gap)
        ).distinct()
        stored_spans = (
            self._table.read(collect_distinct_dates(lookup_keys))
            .join(lookup_keys, ["contributor_id", "dt"], "left_semi")
            .selectExpr(*self._KEYS, "end_ts", "false AS new")
            .distinct()
        )
        contributor_window = Window.partitionBy("contributor_id").orderBy(
            "start_ts", "new"
        )
        prev_max_end = F.max("end_ts").over(
            contributor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_session = F.col("start_ts") - prev_max_end <= gap
        return (
            new_spans.union(stored_spans)
            .withColumn(
                "session", F.when(continues_session, None).otherwise(F.col("start_ts"))
            )
            .withColumn("session", F.max("session").over(contributor_window))
        )

    def _counted(self, sessions: DataFrame) -> DataFrame:
        edits = self._edits.read(
            collect_distinct_dates(sessions.select(_session_days()))
        )
        edits = edits.withColumn("slot", time_bucket_index(F.col("ts"), self._gap))
        bucket_bounds = (
            time_bucket_index(F.col(column), self._gap)
            for column in ("start_ts", "end_ts")
        )
        session_buckets = sessions.withColumn(
            "slot", F.explode(F.sequence(*bucket_bounds))
        )
        return (
            skew_join(edits, session_buckets, ["contributor_id", "slot"], "inner")
            .groupBy(*self._KEYS, "end_ts")
            .agg(
                F.count_distinct("revid").alias("edits"),
                F.count_distinct("page_id").alias("pages"),
            )
        )


def _session_days() -> Column:
    return explode_date_range(F.col("start_ts"), F.col("end_ts"))
