"""Queries over the title categories returned by the API."""

from pyspark.sql import DataFrame, SparkSession

from wikisift.analytics import categories
from wikisift.analytics.estimates import estimate_category_editors
from wikisift.analytics.responses import pivot_title_responses
from wikisift.functions.rendering import format_list
from wikisift.learning.suggestions import evaluate_suggestions
from wikisift.settings import REPORT_SCOPE, ViewScope
from wikisift.sources.tables import read_table


def _read_title_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.get_title_categories(
        read_table(spark, data_dir, "title_responses")
    )


def category_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a title-to-category table that distinguishes "no categories" from "unknown"."""
    return categories.build_category_rows(
        read_table(spark, data_dir, "title_responses")
    )


def category_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories of each requested title as a single string."""
    responses = pivot_title_responses(
        read_table(spark, data_dir, "title_responses"), ["categories"]
    )
    return responses.select("title", format_list("categories").alias("categories"))


def category_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate title, view and edit counts by category."""
    return categories.aggregate_category_traffic(
        read_table(spark, data_dir, "title_responses")
    )


def category_top_pages(
    spark: SparkSession, data_dir: str, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Return the three most viewed titles in each category."""
    return categories.get_top_pages(
        _read_title_categories(spark, data_dir),
        read_table(spark, data_dir, "pageviews"),
        scope,
    )


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find related or redundant categories by counting their shared titles."""
    return categories.count_cooccurrences(_read_title_categories(spark, data_dir))


def category_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's depth from the root, or null if it is unreachable."""
    return categories.compute_depths(_read_title_categories(spark, data_dir))


def category_tree_views(
    spark: SparkSession, data_dir: str, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Roll up title counts and December views through the category hierarchy."""
    return categories.aggregate_subtree_views(
        _read_title_categories(spark, data_dir),
        read_table(spark, data_dir, "pageviews"),
        scope,
    )


def approx_category_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct editors of each category's pages."""
    return estimate_category_editors(
        _read_title_categories(spark, data_dir),
        read_table(spark, data_dir, "revisions"),
    )


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five categories per well-categorized title, evaluated against a held-out category."""
    return evaluate_suggestions(_read_title_categories(spark, data_dir))
