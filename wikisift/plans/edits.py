"""Queries over the edit log."""

from pyspark.sql import DataFrame, SparkSession

from wikisift.analytics import edits, moves
from wikisift.settings import REPORT_SCOPE, ViewScope
from wikisift.sources.tables import read_table, read_tables


def edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listed title's edits from the edit log, which is not subject to the API's cap."""
    return edits.with_edit_counts(
        *read_tables(spark, data_dir, "title_lines", "revisions")
    )


def edit_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the API's edit counts against the edit log."""
    return edits.audit_edit_counts(
        *read_tables(spark, data_dir, "title_responses", "revisions")
    )


def views_around_edits(
    spark: SparkSession, data_dir: str, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Sum a title's views in the weeks before and after each of its December edit dates."""
    return edits.sum_views_around_edits(
        *read_tables(spark, data_dir, "revisions", "pageviews"), scope
    )


def views_across_moves(
    spark: SparkSession, data_dir: str, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Sum each page's December views across moves, matching on its title at the time of the view."""
    return moves.sum_views_across_moves(
        *read_tables(spark, data_dir, "pageviews", "revisions"), scope
    )


def page_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's title history with validity intervals."""
    return edits.build_title_history(read_table(spark, data_dir, "revisions"))


def monthly_edit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits, edited and new pages, and active and new editors per month."""
    return edits.aggregate_monthly_activity(read_table(spark, data_dir, "revisions"))


def contributor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate edits, pages edited, and bytes added and removed per registered contributor."""
    return edits.aggregate_contributor_activity(
        read_table(spark, data_dir, "revisions")
    )


def revert_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits that revert a page to the content of an earlier revision."""
    return edits.find_reverts(read_table(spark, data_dir, "revisions"))


def revision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous revision chains and gaps in the edit log."""
    return edits.find_revision_chains(read_table(spark, data_dir, "revisions"))
