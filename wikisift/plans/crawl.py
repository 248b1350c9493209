"""Queries that plan an API crawl and report on the stored responses."""

from pyspark.sql import DataFrame, SparkSession

from wikisift.analytics import reports, requests
from wikisift.jobs.crawl import write_backlog
from wikisift.settings import REPORT_SCOPE, ViewScope
from wikisift.sources.scratch import new_scratch_path
from wikisift.sources.tables import read_table, read_tables


def _build_requests(
    spark: SparkSession, data_dir: str, kind: str, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    titles = read_table(spark, data_dir, "title_lines")
    return requests.with_urls(
        requests.build_request_keys(titles, [kind]), scope=scope
    ).drop("kind")


def _read_titles_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines, responses = read_tables(spark, data_dir, "title_lines", "title_responses")
    return lines.select("title"), responses


def title_requests(
    spark: SparkSession, data_dir: str, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Build a URL for each listed title and request type."""
    return requests.with_urls(
        requests.build_request_keys(read_table(spark, data_dir, "title_lines")),
        scope=scope,
    )


def pageview_requests(
    spark: SparkSession, data_dir: str, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Build the request URL for each listed title's December views."""
    return _build_requests(spark, data_dir, "pageviews", scope)


def category_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request URL for each listed title's categories."""
    return _build_requests(spark, data_dir, "categories")


def revision_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request URL for each listed title's revisions."""
    return _build_requests(spark, data_dir, "revisions")


def top_article_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one top-list request per project, access method and day with traffic."""
    return requests.plan_top_list_backfill(
        *read_tables(spark, data_dir, "pageviews", "top_responses")
    )


def fetch_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pending requests of an interrupted crawl."""
    return write_backlog(
        *_read_titles_and_responses(spark, data_dir),
        output_dir or new_scratch_path(spark)
    )


def pageviews_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed title's December views as reported by the API, or null if unknown."""
    return reports.build_pageviews_report(
        *_read_titles_and_responses(spark, data_dir)
    ).rows


def categories_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed title's categories as reported by the API, formatted as a single string."""
    return reports.build_categories_report(
        *_read_titles_and_responses(spark, data_dir)
    ).rows


def edits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed title's edit count as reported by the API, or null if unknown."""
    return reports.build_edits_report(*_read_titles_and_responses(spark, data_dir)).rows


def title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line of the title list with view, category and edit counts in a single pass."""
    report = reports.look_up_titles(
        *read_tables(spark, data_dir, "title_lines", "title_responses")
    )
    return report.rows.selectExpr(
        "line_no", "title", "views", "array_size(categories) AS category_count", "edits"
    )


def failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed titles that are missing a report value, with the failure reason."""
    return reports.look_up_titles(*_read_titles_and_responses(spark, data_dir)).failures
