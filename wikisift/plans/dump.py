"""Queries over a stored dump and its title list."""

from pyspark.sql import DataFrame, SparkSession

from wikisift.analytics import links, pages, search
from wikisift.analytics.reports import build_top_list_report
from wikisift.analytics.validation import find_dump_gaps
from wikisift.functions.rendering import format_list
from wikisift.jobs.dumps import validate_dump
from wikisift.settings import REPORT_SCOPE, TopListKey, ViewScope
from wikisift.sources.scratch import new_scratch_path
from wikisift.sources.tables import read_table, read_tables
from wikisift.sources.title_lists import read_title_list, write_title_list


def page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's ID, title and revision timestamp."""
    return pages.extract_page_summary(read_table(spark, data_dir, "dump_records"))


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's title, including duplicates and nulls."""
    return pages.page_titles(read_table(spark, data_dir, "dump_records"))


def title_text_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the title list of a stored dump, and return its lines."""
    output_path = output_dir or new_scratch_path(spark)
    write_title_list(page_titles(spark, data_dir), output_path)
    return read_title_list(spark, output_path)


def nonempty_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty lines of the title list, including whitespace-only lines."""
    return pages.filter_non_empty_titles(read_table(spark, data_dir, "title_lines"))


def first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the summaries of the first ten pages in the dump."""
    return pages.preview_pages(read_table(spark, data_dir, "dump_records"))


def dump_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine records that would break or distort title jobs, and return their validation errors."""
    records = read_table(spark, data_dir, "dump_records")
    return validate_dump(records, output_dir or new_scratch_path(spark))


def namespace_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page counts, redirect counts and text size by namespace and content model."""
    return pages.profile_namespaces(read_table(spark, data_dir, "dump_records"))


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that differ only in case, spacing or underscores."""
    return pages.find_title_collisions(page_titles(spark, data_dir))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links from page text and flag those whose target does not exist."""
    return links.page_links(read_table(spark, data_dir, "dump_records"))


def wanted_pages(
    spark: SparkSession, data_dir: str, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Find missing link targets, with their linking pages and December views."""
    return links.find_wanted_pages(
        *read_tables(spark, data_dir, "dump_records", "pageviews"), scope
    )


def orphan_pages(
    spark: SparkSession, data_dir: str, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Find pages that no other page links to, with their December views."""
    return links.find_orphan_pages(
        *read_tables(spark, data_dir, "dump_records", "pageviews"), scope
    )


def dump_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dump against the edit log to find missing or stale pages."""
    return find_dump_gaps(*read_tables(spark, data_dir, "dump_records", "revisions"))


def dump_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the categories report from page text, without any API requests."""
    title_categories = links.extract_categories_from_links(
        read_table(spark, data_dir, "dump_records")
    )
    return title_categories.withColumn("categories", format_list("categories"))


def dump_text_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_list: TopListKey = TopListKey(),
) -> DataFrame:
    """Index the dump's text and return the ten most relevant pages for each top-list article."""
    records, responses = read_tables(spark, data_dir, "dump_records", "top_responses")
    index_dir = output_dir or new_scratch_path(spark)
    search.write_search_index(records, index_dir)
    articles = build_top_list_report(responses, top_list).rows.selectExpr(
        "title AS text"
    )
    return search.search_pages(articles, index_dir).withColumnRenamed("text", "article")


def link_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each page in the link graph."""
    return links.compute_page_ranks(
        links.build_link_graph(read_table(spark, data_dir, "dump_records"))
    )


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the link graph."""
    return links.find_connected_components(
        links.build_link_graph(read_table(spark, data_dir, "dump_records"))
    )


def redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target, flagging cycles and broken redirects."""
    return links.resolve_redirects(read_table(spark, data_dir, "dump_records"))


def redirect_folded_views(
    spark: SparkSession, data_dir: str, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Sum each page's December views, including views of its redirects."""
    return links.aggregate_redirect_views(
        *read_tables(spark, data_dir, "dump_records", "pageviews"), scope
    )
