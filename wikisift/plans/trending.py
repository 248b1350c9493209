"""Queries over the stored daily top-article lists."""

from pyspark.sql import DataFrame, SparkSession

from wikisift.analytics import trending
from wikisift.analytics.pages import page_titles
from wikisift.analytics.responses import explode_top_lists
from wikisift.settings import LARGE_PROJECT
from wikisift.sources.tables import read_table, read_tables


def flatten_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all top lists into one table of ranked articles."""
    return explode_top_lists(read_table(spark, data_dir, "top_responses"))


def trending_in_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-list entries whose article exists in the dump."""
    responses, records = read_tables(spark, data_dir, "top_responses", "dump_records")
    return trending.filter_entries_in_dump(
        explode_top_lists(responses), page_titles(records)
    )


def trending_missing_from_dump(
    spark: SparkSession, data_dir: str, project: str = LARGE_PROJECT
) -> DataFrame:
    """Return articles trending on ``project`` that have no page in the dump."""
    responses, records = read_tables(spark, data_dir, "top_responses", "dump_records")
    entries = explode_top_lists(
        trending.filter_by_project_and_access(responses, project)
    )
    return trending.find_missing_from_dump(entries, page_titles(records))


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each article's streaks of consecutive days on a top list."""
    return trending.find_streaks(flatten_top_articles(spark, data_dir))


def trending_rank_changes(
    spark: SparkSession, data_dir: str, project: str = LARGE_PROJECT
) -> DataFrame:
    """Compute day-over-day rank changes on the project's top list, including entries and exits."""
    responses = trending.filter_by_project_and_access(
        read_table(spark, data_dir, "top_responses"), project
    )
    return trending.compute_rank_changes(explode_top_lists(responses))
