"""Point-in-time attribution of views, which are keyed by title, to the page that had that title."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.analytics.edits import EDIT_ORDER, deduplicate_edits
from wikisift.analytics.traffic import filter_to_scope, sum_views
from wikisift.functions.times import epoch_micros, to_microseconds
from wikisift.operators.ordering import with_position_and_neighbours
from wikisift.operators.skew import find_hot_keys, skew_join
from wikisift.operators.timelines import (
    OPEN_INTERVAL_END,
    as_of_join,
    max_over_covering_intervals,
)
from wikisift.settings import REPORT_SCOPE, ViewScope
from wikisift.sources.scratch import materialize


def sum_views_across_moves(
    pageviews: DataFrame, revisions: DataFrame, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Return each page's current ``title``, total ``views``, and ``moved_views`` under other titles.

    At any time, a page's title is that of its latest edit. If several pages share a title, views go
    to the most recently edited one. Unattributed views are summed in one row with a null ``page_id``.
    """
    edits = deduplicate_edits(revisions, "page_id", "title", "ts")
    edits = with_position_and_neighbours(
        edits, ["page_id"], EDIT_ORDER, ["ts"], find_hot_keys(revisions, "page_id")
    )
    intervals = edits.select(
        F.col("title").alias("key"),
        epoch_micros(F.col("ts")).alias("start"),
        F.coalesce(epoch_micros(F.col("following.ts")), F.lit(OPEN_INTERVAL_END)).alias(
            "end"
        ),
        F.struct(*EDIT_ORDER, "page_id").alias("value"),
    )
    intervals = materialize(intervals.filter("start < end"))

    event_time = epoch_micros(F.col("ts")).alias("moment")
    views = sum_views(
        filter_to_scope(pageviews, scope), F.col("title").alias("key"), event_time
    )
    attributed_views = as_of_join(
        views,
        _build_title_ownership_history(intervals),
        to_microseconds(timedelta(days=1)),
    )
    views_by_page_title = attributed_views.groupBy("value.page_id", "key").agg(
        F.sum("views").alias("views")
    )
    current_titles = intervals.filter(F.col("end") == OPEN_INTERVAL_END).selectExpr(
        "value.page_id", "key AS title"
    )
    moved_views = F.when(F.col("key") != F.col("title"), F.col("views")).otherwise(0)
    return (
        skew_join(materialize(views_by_page_title), current_titles, "page_id")
        .groupBy("page_id", "title")
        .agg(F.sum("views").alias("views"), F.sum(moved_views).alias("moved_views"))
    )


def _build_title_ownership_history(intervals: DataFrame) -> DataFrame:
    """Return the timestamps at which a title's owner may change, with the edit in effect from then."""
    edit_events = intervals.groupBy("key", F.col("start").alias("moment")).agg(
        F.max("value").alias("value")
    )
    # When a page is moved, its old title falls back to another page that still has it, if any.
    end_events = (
        intervals.filter(F.col("end") < OPEN_INTERVAL_END)
        .selectExpr("key", "end AS moment")
        .distinct()
    )
    move_events = materialize(
        end_events.join(edit_events, ["key", "moment"], "left_anti")
    )
    candidate_intervals = skew_join(
        intervals, move_events.select("key").distinct(), "key", "left_semi"
    )
    return edit_events.unionByName(
        max_over_covering_intervals(move_events, candidate_intervals)
    )
