"""Backfills that replay a table's history in batches through its incremental load job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikisift.functions.times import start_of_day
from wikisift.jobs.crawl import ResponseStore
from wikisift.jobs.loads import DailyViews, PageSnapshot
from wikisift.settings import DUMP_DAY
from wikisift.sources.scratch import new_scratch_path
from wikisift.sources.tables import split_into_batches, read_table, read_tables

BATCHES = 3


def page_snapshot_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the dump and subsequent edits into a page snapshot table."""
    records, revisions = read_tables(spark, data_dir, "dump_records", "revisions")
    snapshot = PageSnapshot(spark, output_dir or new_scratch_path(spark))
    snapshot.merge_dump(records)
    revisions_since_dump = revisions.filter(F.col("ts") >= start_of_day(DUMP_DAY))
    for batch in split_into_batches(
        revisions_since_dump, "received_at", BATCHES
    ).values():
        snapshot.merge_edits(batch)
    return snapshot.read()


def response_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all fetch attempts into a store that keeps the best response per request."""
    responses = read_table(spark, data_dir, "title_responses")
    response_store = ResponseStore(spark, output_dir or new_scratch_path(spark))
    for batch in split_into_batches(responses, "response_id", BATCHES).values():
        response_store.merge(batch)
    return response_store.read()


def pageview_daily_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily fact table by loading raw pageview counts in arrival order."""
    daily_views = DailyViews(spark, output_dir or new_scratch_path(spark))
    daily_views.catch_up(read_table(spark, data_dir, "pageviews"), BATCHES)
    return daily_views.facts.read()
