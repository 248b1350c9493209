"""Join the edit and pageview streams to count a page's views immediately after each edit.

A stream-stream join would pair every edit of a hot page with every view count in that hour in a
single task, and its watermark would make the result depend on how the streams interleave. Instead,
both streams are written to one event table, and per-edit totals come from a running sum of views.
"""

from copy import copy
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wikisift.analytics.traffic import filter_valid_pageviews, filter_to_scope
from wikisift.functions.times import (
    explode_date_range,
    epoch_micros,
    to_microseconds,
    time_bucket_index,
)
from wikisift.operators.skew import skew_join
from wikisift.settings import ViewScope
from wikisift.sources.stored_tables import (
    DailyAppendTable,
    UpsertTable,
    collect_distinct_dates,
)
from wikisift.streaming import runner
from wikisift.streaming.traffic import ALLOWED_LATENESS, is_late


class EditExposure(runner.StreamJob):
    """Maintains, for each edit, its title's view counts over the ``period`` starting at the edit."""

    # Events with a revid are edits; the rest are view counts aggregated by title and timestamp.
    _EVENTS = (
        "revid bigint, title string, ts timestamp_ntz, matches bigint, views bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, period: timedelta = timedelta(hours=1)
    ):
        self._folder, self._period = folder, period
        self._events = DailyAppendTable(
            spark, f"{folder}/events", f"{self._EVENTS}, dt date"
        )
        self._table = UpsertTable(spark, f"{folder}/edits", self._EVENTS, ["revid"])

    def start(
        self,
        revisions: DataFrame,
        pageviews: DataFrame,
        every: str | None = None,
        scope: ViewScope = ViewScope(),
        allowed_lateness: timedelta = ALLOWED_LATENESS,
    ) -> StreamingQuery:
        """Start the query, dropping rows from either stream that exceed ``allowed_lateness``."""
        is_on_time = ~is_late(allowed_lateness)
        edits = revisions.filter(is_on_time).select("revid", "title", "ts")
        counts = (
            filter_valid_pageviews(filter_to_scope(pageviews, scope))
            .filter(is_on_time)
            .select("title", "ts", "views")
        )
        events = edits.unionByName(counts, allowMissingColumns=True)
        return runner.start(events, self._folder, self._add, every)

    def _add(self, batch_id: str, batch_df: DataFrame) -> None:
        if batch_id in self._table:
            return
        ts, period = F.col("ts"), F.lit(self._period)
        events = batch_df.groupBy(
            "revid", "title", "ts", ts.cast("date").alias("dt")
        ).agg(F.count("views").alias("matches"), F.sum("views").alias("views"))
        snapshot = copy(self._events)
        events = self._events.append_and_read(batch_id, events)

        bucket = time_bucket_index(ts, self._period)
        edits = (
            _edits(events)
            .unionByName(self._touched_edits(snapshot, events))
            .distinct()
            .withColumn("slot", bucket)
        )
        with runner.cached(edits):
            counts = self._events.read(
                collect_distinct_dates(
                    edits.select(explode_date_range(ts, ts + period))
                )
            )
            counts = counts.filter("revid IS NULL").withColumn("slot", bucket)
            lookup_keys = edits.selectExpr(
                "title", "explode(array(slot, slot + 1)) AS slot"
            ).distinct()
            counts = skew_join(counts, lookup_keys, ["title", "slot"], "left_semi")
            self._table.upsert(
                batch_id,
                _sum_views_after_edits(edits, counts, to_microseconds(self._period)),
            )

    def _touched_edits(
        self, snapshot: DailyAppendTable, events: DataFrame
    ) -> DataFrame:
        """Return edits in the pre-batch ``snapshot`` whose totals the new ``events`` may change."""
        ts = F.col("ts")
        day = F.col("dt")
        period = F.lit(self._period)
        # This depends only on the date, so partitions with no stored day in their lookback are pruned.
        lookback_dates = F.sequence(
            (day.cast("timestamp_ntz") - period).cast("date"), day
        )
        overlapping_events = events.filter(F.exists(lookback_dates, snapshot.has_day))
        lookup_keys = overlapping_events.select(
            "title", explode_date_range(ts - period, ts)
        ).distinct()
        return skew_join(
            _edits(snapshot.read(collect_distinct_dates(lookup_keys))),
            lookup_keys,
            ["title", "dt"],
            "left_semi",
        )


def _edits(events: DataFrame) -> DataFrame:
    return events.filter("revid IS NOT NULL AND title IS NOT NULL")


def _sum_views_after_edits(
    edits: DataFrame, counts: DataFrame, period_micros: int
) -> DataFrame:
    # A view count at time t applies to edits in (t - period, t]. In the previous time bucket it is
    # added at t - period; in its own bucket it is included from the start and subtracted after t.
    ts_micros = epoch_micros(F.col("ts"))
    deltas = counts.withColumn("moment", ts_micros).selectExpr(
        "title",
        f"""stack(3,
            slot - 1, moment - {period_micros}, matches, views,
            slot, moment - {period_micros}, matches, views,
            slot, moment, -matches, -views
        ) AS (slot, moment, matches, views)""",
    )
    edits_first = F.col("revid").asc_nulls_last()
    cumulative_window = Window.partitionBy("title", "slot").orderBy(
        "moment", edits_first
    )
    return (
        edits.withColumn("moment", ts_micros)
        .unionByName(deltas, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ("matches", "views")}
        )
        .filter("revid IS NOT NULL AND matches > 0")
    )
