"""Queries that label titles with the word-vector model and report on or evaluate those labels."""

from pyspark.sql import DataFrame, SparkSession

from wikisift.analytics import trending
from wikisift.analytics.categories import get_title_categories
from wikisift.analytics.pages import (
    get_distinct_titles,
    page_titles,
    filter_non_empty_titles,
)
from wikisift.analytics.responses import explode_top_lists
from wikisift.functions.rendering import format_label
from wikisift.jobs.labelling import (
    categorize,
    load_categorized,
    refresh_topics,
    get_topic_table,
)
from wikisift.settings import LARGE_PROJECT, REPORT_SCOPE, ViewScope
from wikisift.sources.scratch import new_scratch_path
from wikisift.sources.tables import read_table, read_tables
from wikisift.sources.topic_csv import read_topic_csv
from wikisift.topics import labelling, quality, reports
from wikisift.topics.models import read_vector_model


def _read_listed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_titles(read_table(spark, data_dir, "title_lines"))


def zero_shot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each listed title against every candidate topic."""
    model = read_vector_model(spark, data_dir)
    return labelling.compute_label_scores(_read_listed_titles(spark, data_dir), model)


def top_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed title's highest-scoring topic and its unrounded score."""
    return labelling.with_topic(
        _read_listed_titles(spark, data_dir), read_vector_model(spark, data_dir)
    )


def label_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each listed title's topic and score as a single string, such as ``art (0.62)``."""
    category = format_label("topic", "score").alias("category")
    return top_label(spark, data_dir).select("title", category)


def classification_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title list lines left uncategorized because the model cannot score them."""
    lines = filter_non_empty_titles(read_table(spark, data_dir, "title_lines"))
    labelled_lines = labelling.label_rows(lines, read_vector_model(spark, data_dir))
    return labelled_lines.filter("score IS NULL").select("line_no", "title", "category")


def categorized_csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the categorized titles as plain CSV and read them back."""
    output_path = output_dir or new_scratch_path(spark)
    lines = read_table(spark, data_dir, "title_lines")
    categorize(lines, output_path, read_vector_model(spark, data_dir))
    return read_topic_csv(spark, output_path)


def categorized_csv_lossless(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the categorized titles as lossless CSV and read them back."""
    output_path = output_dir or new_scratch_path(spark)
    lines = read_table(spark, data_dir, "title_lines")
    categorize(lines, output_path, read_vector_model(spark, data_dir), lossless=True)
    return load_categorized(spark, output_path, lossless=True)


def topic_table_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate the topic table from the title list, then refresh it with the dump's titles."""
    lines, records = read_tables(spark, data_dir, "title_lines", "dump_records")
    model = read_vector_model(spark, data_dir)
    table = get_topic_table(spark, output_dir or new_scratch_path(spark))
    refresh_topics(table, lines, model)
    return refresh_topics(table, page_titles(records), model)


def category_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent topic among each category's members."""
    title_categories = get_title_categories(
        read_table(spark, data_dir, "title_responses")
    )
    return reports.map_categories_to_topics(
        title_categories, read_vector_model(spark, data_dir)
    )


def topic_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's views and traffic share per project and day."""
    pageviews = read_table(spark, data_dir, "pageviews")
    return reports.daily_topic_views(pageviews, read_vector_model(spark, data_dir))


def trending_topics(
    spark: SparkSession, data_dir: str, project: str = LARGE_PROJECT
) -> DataFrame:
    """Aggregate the trending articles that exist in the dump by day and topic."""
    responses, records = read_tables(spark, data_dir, "top_responses", "dump_records")
    entries = trending.filter_entries_in_dump(
        explode_top_lists(trending.filter_by_project_and_access(responses, project)),
        page_titles(records),
    )
    return reports.trending_topics(entries, read_vector_model(spark, data_dir))


def topic_engagement(
    spark: SparkSession, data_dir: str, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Compute typical views and edits per title, and their correlation, for each topic."""
    pageviews, revisions = read_tables(spark, data_dir, "pageviews", "revisions")
    model = read_vector_model(spark, data_dir)
    return reports.engagement_by_topic(
        _read_listed_titles(spark, data_dir), pageviews, revisions, model, scope
    )


def topic_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each topic against human reviews."""
    reviews = read_table(spark, data_dir, "topic_reviews")
    return quality.precision_recall_by_label(
        reviews, read_vector_model(spark, data_dir)
    )


def topic_review_queue(
    spark: SparkSession, data_dir: str, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Return the 100 most viewed unreviewed titles with a low-confidence topic."""
    reviews, pageviews = read_tables(spark, data_dir, "topic_reviews", "pageviews")
    model = read_vector_model(spark, data_dir)
    return quality.build_review_queue(
        _read_listed_titles(spark, data_dir), reviews, pageviews, model, scope=scope
    )


def topic_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 20 titles per topic for manual review."""
    model = read_vector_model(spark, data_dir)
    return quality.sample_titles_by_topic(_read_listed_titles(spark, data_dir), model)
