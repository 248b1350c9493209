"""Queries over the raw pageview counts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wikisift.analytics import estimates, traffic
from wikisift.analytics.pages import get_dump_titles, extract_page_summary
from wikisift.learning.forecast import backtest
from wikisift.operators.fingerprints import write_fingerprints
from wikisift.settings import LARGE_PROJECT, READER_SCOPE, REPORT_SCOPE, ViewScope
from wikisift.sources.scratch import materialize, new_scratch_path, store
from wikisift.sources.tables import read_table, read_tables

_MOBILE_SCOPE = replace(REPORT_SCOPE, access="mobile-web")
_HISTORY_SCOPE = replace(READER_SCOPE, end=REPORT_SCOPE.end)


def pageview_slice(
    spark: SparkSession, data_dir: str, scope: ViewScope = _MOBILE_SCOPE
) -> DataFrame:
    """Return the raw pageviews in ``scope`` (default: home project, mobile web, December)."""
    scoped_df = traffic.filter_to_scope(read_table(spark, data_dir, "pageviews"), scope)
    return scoped_df.select("project", "access", "agent", "title", "dt", "views")


def pageview_totals(
    spark: SparkSession, data_dir: str, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Sum raw pageviews per listed title (default: December) without calling the web service."""
    return traffic.with_views(
        *read_tables(spark, data_dir, "title_lines", "pageviews"), scope
    )


def view_count_audit(
    spark: SparkSession, data_dir: str, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Reconcile the web service's totals with the raw pageview counts (default: December)."""
    return traffic.audit_view_totals(
        *read_tables(spark, data_dir, "title_responses", "pageviews"), scope
    )


def top_articles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most viewed titles per project and day."""
    return traffic.get_top_titles_by_day(read_table(spark, data_dir, "pageviews"))


def monthly_pageviews(
    spark: SparkSession, data_dir: str, scope: ViewScope = ViewScope()
) -> DataFrame:
    """Return monthly views per title, with the month-over-month change."""
    return traffic.aggregate_monthly_views(
        read_table(spark, data_dir, "pageviews"), scope
    )


def pageview_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by access method and agent, with all-access and all-agents totals."""
    return traffic.build_daily_rollup(read_table(spark, data_dir, "pageviews"))


def detect_pageview_spikes(
    spark: SparkSession, data_dir: str, scope: ViewScope = READER_SCOPE
) -> DataFrame:
    """Find days when a title's views spiked relative to the preceding week."""
    return traffic.detect_spikes(read_table(spark, data_dir, "pageviews"), scope)


def forecast_pageviews(
    spark: SparkSession, data_dir: str, scope: ViewScope = _HISTORY_SCOPE
) -> DataFrame:
    """Return forecast and actual views per title for the week after ``scope.end``."""
    return backtest(read_table(spark, data_dir, "pageviews"), scope.end, scope)


def monthly_trending_report(
    spark: SparkSession, data_dir: str, scope: ViewScope = ViewScope(LARGE_PROJECT)
) -> DataFrame:
    """Return each month's 100 most viewed titles that exist in the dump (default: large project)."""
    pageviews, records = read_tables(spark, data_dir, "pageviews", "dump_records")
    return traffic.get_monthly_top_in_dump(pageviews, get_dump_titles(records), scope)


def stale_popular_pages(
    spark: SparkSession, data_dir: str, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Return the 100 most viewed pages with no edits in the year before the dump date."""
    records, pageviews = read_tables(spark, data_dir, "dump_records", "pageviews")
    return traffic.stale_popular_pages(
        extract_page_summary(records), pageviews, scope=scope
    )


def missing_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match viewed titles missing from the dump to page titles one edit away."""
    pageviews, records = read_tables(spark, data_dir, "pageviews", "dump_records")
    return traffic.fuzzy_match_missing_titles(pageviews, get_dump_titles(records))


def approx_distinct_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per project and day, then estimate distinct titles per day and trailing week."""
    sketches = estimates.build_daily_title_sketches(
        read_table(spark, data_dir, "pageviews")
    )
    return estimates.estimate_distinct_titles_by_day(
        store(sketches, output_dir or new_scratch_path(spark))
    )


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: titles with at least 0.5% of a project's traffic."""
    return estimates.find_heavy_hitter_titles(read_table(spark, data_dir, "pageviews"))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of monthly views per title."""
    return estimates.compute_view_quantiles(read_table(spark, data_dir, "pageviews"))


def approx_dump_membership(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write fingerprints of the dump's titles, then test viewed titles for membership."""
    records, pageviews = read_tables(spark, data_dir, "dump_records", "pageviews")
    fingerprint_dir = output_dir or new_scratch_path(spark)
    write_fingerprints(materialize(get_dump_titles(records)), "title", fingerprint_dir)
    return estimates.screen_viewed_titles(pageviews, fingerprint_dir)
