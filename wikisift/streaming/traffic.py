"""Streaming jobs that aggregate incoming pageview counts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wikisift.analytics.pages import get_distinct_titles
from wikisift.analytics.traffic import (
    filter_valid_pageviews,
    filter_to_scope,
    views_desc_order,
)
from wikisift.functions.times import floor_timestamp
from wikisift.operators.ranking import top_k
from wikisift.operators.skew import filter_by_key_presence
from wikisift.schemas import TABLE_SCHEMAS
from wikisift.settings import LARGE_PROJECT, ViewScope
from wikisift.sources.stored_tables import (
    AppendTable,
    AggregatingTable,
    UpsertTable,
    collect_distinct_dates,
)
from wikisift.streaming import runner

ALLOWED_LATENESS = timedelta(hours=2)


def is_late(allowed_lateness: timedelta) -> Column:
    """Check whether a row is late using its own timestamps, independently of batch boundaries."""
    return F.col("received_at") - F.col("ts") > F.lit(allowed_lateness)


class HourlyViews(runner.StreamJob):
    """Aggregates views by hour. Late rows are summed separately and stored in ``late_rows``."""

    _KEYS = ["project", "access", "hour_start"]
    _SCHEMA = """
        project string, access string, hour_start timestamp_ntz,
        views bigint, late_views bigint, late_rows bigint"""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = AggregatingTable(
            spark, f"{folder}/hours", self._SCHEMA, self._totals
        )
        self.late_rows = AppendTable(
            spark, f"{folder}/late", TABLE_SCHEMAS["pageviews"]
        )

    def start(
        self,
        pageviews: DataFrame,
        every: str | None = None,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
    ) -> StreamingQuery:
        valid_pageviews = filter_valid_pageviews(pageviews).withColumn(
            "late", is_late(allowed_lateness)
        )
        return runner.start(valid_pageviews, self._folder, self._add, every)

    def _add(self, batch_id: str, batch_df: DataFrame) -> None:
        self.late_rows.append(batch_id, batch_df.filter("late"))
        hour_start = floor_timestamp(F.col("ts"), timedelta(hours=1))
        counts = batch_df.withColumn("hour_start", hour_start).selectExpr(
            *self._KEYS,
            "IF(late, 0, views) AS views",
            "IF(late, views, 0) AS late_views",
            "IF(late, 1, 0) AS late_rows",
        )
        self._table.upsert(batch_id, counts)

    def _totals(self, counts: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in counts.columns if name not in self._KEYS
        ]
        return counts.groupBy(self._KEYS).agg(*sum_exprs)


class LiveTopTitles(runner.StreamJob):
    """Maintains each day's top ``k`` titles by views, limited to titles that exist in a dump.

    All totals are stored, partitioned by day, so a title that re-enters the top k has its full
    count. Each batch reads and re-ranks only the affected days, once. A title is looked up in the
    dump when it first has enough views for a day's top k, so most batches never read the dump.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        self._folder, self._k = folder, k
        self._titles = AppendTable(spark, f"{folder}/dump_titles", "title string")
        totals_schema = "dt date, title string, views bigint, in_dump boolean"
        self._totals = AggregatingTable(
            spark,
            f"{folder}/totals",
            totals_schema,
            _aggregate_daily_views,
            by_day=True,
        )
        rankings_schema = "dt date, rank int, title string, views bigint"
        self._table = UpsertTable(
            spark, f"{folder}/lists", rankings_schema, ["dt", "rank"]
        )

    def start(
        self,
        pageviews: DataFrame,
        titles: DataFrame,
        every: str | None = None,
        scope: ViewScope = ViewScope(LARGE_PROJECT),
    ) -> StreamingQuery:
        """Start the query. The dump's ``titles`` are stored on the first run and reused on restart."""
        self._titles.append("dump", get_distinct_titles(titles))
        counts = filter_valid_pageviews(filter_to_scope(pageviews, scope)).select(
            "dt", "title", "views"
        )
        return runner.start(counts, self._folder, self._add, every)

    def _add(self, batch_id: str, counts: DataFrame) -> None:
        with runner.cached(
            _aggregate_daily_views(
                counts.withColumn("in_dump", F.lit(None).cast("boolean"))
            )
        ) as deltas:
            stored_totals = self._totals.read(collect_distinct_dates(deltas))
            if batch_id in self._totals:
                self._table.upsert(batch_id, self._ranked(stored_totals))
                return
            # Counts with a null date are stored but excluded from the rankings.
            with runner.kept_on_disk(
                _aggregate_daily_views(
                    stored_totals.union(deltas.filter("dt IS NOT NULL"))
                )
            ) as totals:
                candidates = self._contenders(totals)
                with runner.kept_on_disk(self._verdicts(candidates)) as matched:
                    lookup_results = candidates.union(matched).withColumn(
                        "views", F.lit(0)
                    )
                    self._totals.upsert(batch_id, deltas.union(lookup_results))
                    self._table.upsert(batch_id, self._ranked(totals.union(matched)))

    def _ranked(self, totals: DataFrame) -> DataFrame:
        return top_k(totals.filter("in_dump"), ["dt"], views_desc_order(), self._k)

    def _contenders(self, totals: DataFrame) -> DataFrame:
        """Return totals for titles not yet looked up that have enough views for their day's top k."""
        day = F.unix_date("dt")
        # Collects at most one row per day in the batch.
        cutoff_rows = (
            self._ranked(totals)
            .filter(F.col("rank") == self._k)
            .select(day, "views")
            .collect()
        )
        cutoff_by_day = F.create_map(
            *(F.lit(value) for row in cutoff_rows for value in row)
        )
        min_views = cutoff_by_day.cast("map<int, bigint>")[day]
        candidates = totals.filter("in_dump IS NULL").filter(
            min_views.isNull() | (F.col("views") >= min_views)
        )
        return candidates.withColumn("in_dump", F.lit(False))

    def _verdicts(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that exist in the dump, with ``in_dump`` set to true."""
        if candidates.isEmpty():
            return candidates.limit(0)
        return filter_by_key_presence(
            candidates, self._titles.read(), "title"
        ).withColumn("in_dump", F.lit(True))


def _aggregate_daily_views(counts: DataFrame) -> DataFrame:
    agg_exprs = F.sum("views").alias("views"), F.bool_or("in_dump").alias("in_dump")
    return counts.groupBy("dt", "title").agg(*agg_exprs)
