"""Analyses of the edit log.

The log has at-least-once delivery, so edits are deduplicated by ``revid``; duplicate rows are
identical. A page's edits are ordered by timestamp, then by ``revid``.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikisift.analytics.responses import get_latest_values
from wikisift.analytics.traffic import filter_to_scope, sum_views, sum_views_in_window
from wikisift.functions.responses import parse_revision_listing
from wikisift.functions.times import start_of_day, start_of_month, seconds_between
from wikisift.operators.chains import resolve_chains
from wikisift.operators.ordering import with_position_and_neighbours
from wikisift.operators.skew import find_hot_keys, skew_join
from wikisift.settings import REPORT_SCOPE, ViewScope
from wikisift.sources.scratch import materialize

EDIT_ORDER = ("ts", "revid")


def deduplicate_edits(revisions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per edit, with ``revid`` and the given columns or SQL expressions."""
    return revisions.selectExpr("revid", *columns).distinct()


def with_edit_counts(
    df: DataFrame, revisions: DataFrame, repeats: bool = True
) -> DataFrame:
    """Add an ``edits`` column with the all-time edit count for each row's title, 0 if none.

    Pass ``repeats=False`` if titles are unique, to skip hot key detection.
    """
    counts = (
        deduplicate_edits(revisions, "title")
        .groupBy("title")
        .agg(F.count("*").alias("edits"))
    )
    return skew_join(df, counts, "title", hot=None if repeats else {}).fillna(
        0, "edits"
    )


def aggregate_monthly_activity(revisions: DataFrame) -> DataFrame:
    """Count edits, edited and new pages, and active and new editors per month."""
    revisions_with_month = revisions.withColumn("month", start_of_month("ts"))
    edits = deduplicate_edits(
        revisions_with_month,
        "month",
        "page_id",
        "parentid IS NULL AS creates",
        "contributor.id IS NULL AS unnamed",
    )
    page_stats = (
        edits.groupBy("month", "page_id")
        .agg(
            F.count("*").alias("edits"),
            F.bool_or("creates").alias("new"),
            F.count_if("unnamed").alias("unnamed"),
        )
        .groupBy("month")
        .agg(
            F.sum("edits").alias("edits"),
            F.count("*").alias("pages"),
            F.count_if("new").alias("new_pages"),
            F.sum("unnamed").alias("unnamed_edits"),
        )
    )
    editor_stats = (
        revisions_with_month.selectExpr("month", "contributor.id AS editor")
        .filter("editor IS NOT NULL")
        .distinct()
        .withColumn(
            "new", F.col("month") == F.min("month").over(Window.partitionBy("editor"))
        )
        .groupBy("month")
        .agg(F.count("*").alias("editors"), F.count_if("new").alias("new_editors"))
    )
    monthly_stats = page_stats.join(editor_stats, "month", "left").fillna(
        0, ["editors", "new_editors"]
    )
    return monthly_stats.select(
        "month",
        "edits",
        "pages",
        "new_pages",
        "editors",
        "new_editors",
        "unnamed_edits",
    ).withColumn("total_edits", F.sum("edits").over(Window.orderBy("month")))


def aggregate_contributor_activity(revisions: DataFrame) -> DataFrame:
    """Aggregate edits, pages, and bytes added and removed per registered contributor.

    An edit's size delta is relative to its parent revision, and is 0 if either size is unknown.
    """
    edits = deduplicate_edits(
        revisions.filter("contributor.id IS NOT NULL"),
        "contributor.id AS contributor_id",
        "contributor.username",
        "page_id",
        "ts",
        "text_bytes",
        "parentid",
    )
    parents = deduplicate_edits(revisions, "text_bytes").toDF(
        "parentid", "parent_bytes"
    )
    previous_size = F.when(F.col("parentid").isNull(), 0).otherwise(
        F.col("parent_bytes")
    )
    size_delta = F.col("text_bytes") - previous_size
    per_page = (
        skew_join(edits, parents, "parentid", hot=find_hot_keys(revisions, "parentid"))
        .groupBy("contributor_id", "page_id")
        .agg(
            F.count("*").alias("edits"),
            F.min("ts").alias("first_ts"),
            F.max(F.struct(*EDIT_ORDER, "username")).alias("last"),
            F.sum(F.greatest(size_delta, F.lit(0))).alias("added"),
            F.sum(F.greatest(-size_delta, F.lit(0))).alias("removed"),
        )
    )
    return per_page.groupBy("contributor_id").agg(
        F.max("last")["username"].alias("username"),
        F.sum("edits").alias("edits"),
        F.count("*").alias("pages"),
        F.min("first_ts").alias("first_ts"),
        F.max("last")["ts"].alias("last_ts"),
        F.sum("added").alias("bytes_added"),
        F.sum("removed").alias("bytes_removed"),
    )


def build_title_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of page titles, so lookups by title work across page moves.

    Returns one row per run of consecutive edits under the same title. ``valid_to`` is exclusive,
    and null for the current version.
    """
    hot_pages = find_hot_keys(revisions, "page_id")
    edits = deduplicate_edits(revisions, "page_id", "title", "ts")
    # Run lengths are computed from boundary rows: each run's first edit and each page's last edit.
    boundaries = (
        with_position_and_neighbours(
            edits, ["page_id"], EDIT_ORDER, ["title"], hot_pages
        )
        .withColumn("starts", F.expr("NOT title <=> previous.title"))
        .filter("starts OR following IS NULL")
        .selectExpr("page_id", "title", "ts", "starts", "position AS edit")
    )
    return (
        with_position_and_neighbours(
            boundaries, ["page_id"], ["edit"], ["ts", "edit", "starts"], hot_pages
        )
        .filter("starts")
        .selectExpr(
            "page_id",
            "int(position) AS version",
            "title",
            "ts AS valid_from",
            "IF(following.starts, following.ts, NULL) AS valid_to",
            "coalesce(following.edit, edit) - edit + IF(following.starts, 0, 1) AS edits",
        )
    )


def find_reverts(revisions: DataFrame) -> DataFrame:
    """Find edits that only restore a page's earlier content, inflating its edit count.

    ``undone`` counts the edits since the most recent revision with the same checksum, and
    ``seconds_live`` is the time from the first of those edits to the revert.
    """
    hot_pages = find_hot_keys(revisions, "page_id")
    edits = deduplicate_edits(revisions, "page_id", "ts", "sha1")
    versions = (
        with_position_and_neighbours(edits, ["page_id"], EDIT_ORDER, ["ts"], hot_pages)
        .filter("sha1 IS NOT NULL")
        .selectExpr(*edits.columns, "position AS edit", "following.ts AS replaced_at")
    )
    lag_columns = ["revid", "edit", "replaced_at"]
    return (
        with_position_and_neighbours(
            versions, ["page_id", "sha1"], ["edit"], lag_columns, hot_pages
        )
        .select(
            "revid",
            "page_id",
            F.col("previous.revid").alias("restored_revid"),
            F.expr("edit - previous.edit - 1").alias("undone"),
            seconds_between(F.col("previous.replaced_at"), F.col("ts")).alias(
                "seconds_live"
            ),
        )
        .filter("undone > 0")
    )


def find_revision_chains(revisions: DataFrame) -> DataFrame:
    """Find contiguous chains of revisions, each identified by its root revision.

    A chain is ``complete`` if its root created the page; otherwise the root's parent is missing
    from the log.
    """
    edits = deduplicate_edits(revisions, "parentid", "page_id")
    parent_lookup = deduplicate_edits(revisions, "true").toDF("parentid", "linked")
    edits = materialize(
        skew_join(
            edits, parent_lookup, "parentid", hot=find_hot_keys(revisions, "parentid")
        )
    )
    descendants = (
        resolve_chains(
            edits.filter("linked").selectExpr("revid AS node", "parentid AS target")
        )
        .groupBy(F.col("end").alias("revid"))
        .agg(F.count("*").alias("later"), F.max("hops").alias("depth"))
    )
    return (
        edits.filter("linked IS NULL")
        .join(descendants, "revid", "left")
        .selectExpr(
            "revid AS root_revid",
            "page_id",
            "coalesce(later, 0) + 1 AS edits",
            "coalesce(depth, 0) AS depth",
            "parentid IS NULL AS complete",
        )
    )


def audit_edit_counts(responses: DataFrame, revisions: DataFrame) -> DataFrame:
    """Reconcile the service's edit counts against the log as of each count's fetch time.

    ``capped`` flags counts truncated by the service's list limit.
    """
    listings = get_latest_values(
        responses, "revisions", listing=parse_revision_listing()
    )
    reported_counts = listings.selectExpr(
        "title", "fetched_at", "listing.count AS reported", "listing.capped"
    )
    reported_counts = materialize(reported_counts.filter("reported IS NOT NULL"))
    edits = deduplicate_edits(revisions, "title", "ts")
    logged_counts = (
        skew_join(
            edits, reported_counts, "title", "inner", find_hot_keys(revisions, "title")
        )
        .filter("ts < fetched_at")
        .groupBy("title")
        .agg(F.count("*").alias("logged"))
    )
    verdict = F.expr(
        "CASE WHEN reported < logged THEN 'under' WHEN reported > logged THEN 'over' ELSE 'equal' END"
    )
    return (
        reported_counts.join(logged_counts, "title", "left")
        .fillna(0, "logged")
        .select("title", "reported", "logged", "capped", verdict.alias("verdict"))
    )


def sum_views_around_edits(
    revisions: DataFrame,
    pageviews: DataFrame,
    scope: ViewScope = REPORT_SCOPE,
    days: int = 7,
) -> DataFrame:
    """Sum each title's views before, on and after each of its edit dates within ``scope``."""
    margin = timedelta(days=days)
    if scope.start:
        revisions = revisions.filter(F.col("ts") >= start_of_day(scope.start))
        scope = replace(scope, start=scope.start - margin)
    if scope.end:
        revisions = revisions.filter(
            F.col("ts") < start_of_day(scope.end + timedelta(days=1))
        )
        scope = replace(scope, end=scope.end + margin)

    daily_edits = (
        deduplicate_edits(revisions, "title", "date(ts) AS dt")
        .groupBy("title", "dt")
        .agg(F.count("*").alias("edits"))
    )
    daily_views = sum_views(filter_to_scope(pageviews, scope), "title", "dt")
    return (
        daily_edits.unionByName(daily_views, allowMissingColumns=True)
        .select(
            "title",
            "dt",
            "edits",
            sum_views_in_window(-days, -1).alias("views_before"),
            sum_views_in_window(0, 0).alias("views_on_day"),
            sum_views_in_window(1, days).alias("views_after"),
        )
        .filter("edits IS NOT NULL")
    )
