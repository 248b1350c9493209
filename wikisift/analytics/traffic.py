"""Analyses of raw pageview counts.

``pageviews`` has no unique key and its counts are additive. Views are aggregated before any join
or ranking to avoid skew: even a title with a third of the traffic reduces to one row per day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikisift.analytics.pages import filter_non_empty_titles
from wikisift.analytics.responses import pivot_title_responses
from wikisift.functions.pages import parse_timestamp
from wikisift.functions.times import start_of_day, start_of_month
from wikisift.operators.near_matches import one_edit_matches
from wikisift.operators.ranking import top_k
from wikisift.operators.skew import skew_join
from wikisift.operators.subtotals import subtotals
from wikisift.settings import (
    ALL_ACCESS,
    ALL_AGENTS,
    DUMP_DAY,
    LARGE_PROJECT,
    READER_SCOPE,
    REPORT_SCOPE,
    ViewScope,
)
from wikisift.sources.scratch import materialize


def views_desc_order() -> list[Column]:
    return [F.desc("views"), F.asc("title")]


def filter_to_scope(pageviews: DataFrame, scope: ViewScope) -> DataFrame:
    """Filter by project, access method, agent and date range; all predicates are pushed down."""
    condition = F.col("project") == scope.project
    if scope.access != ALL_ACCESS:
        condition &= F.col("access") == scope.access
    if scope.agent != ALL_AGENTS:
        condition &= F.col("agent") == scope.agent
    if scope.start:
        condition &= F.col("dt") >= scope.start
    if scope.end:
        condition &= F.col("dt") <= scope.end
    return pageviews.filter(condition)


def filter_valid_pageviews(pageviews: DataFrame) -> DataFrame:
    """Keep rows with non-null ``title`` and ``views``."""
    return pageviews.filter("title IS NOT NULL AND views IS NOT NULL")


def sum_views(pageviews: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``views`` over valid rows, grouped by ``keys``."""
    return (
        filter_valid_pageviews(pageviews)
        .groupBy(*keys)
        .agg(F.sum("views").alias("views"))
    )


def sum_views_by_title(pageviews: DataFrame) -> DataFrame:
    """Sum ``views`` per non-empty title, defaulting to 0 if all its counts are null."""
    total_views = F.coalesce(F.sum("views"), F.lit(0))
    return (
        filter_non_empty_titles(pageviews)
        .groupBy("title")
        .agg(total_views.alias("views"))
    )


def with_views(
    df: DataFrame,
    pageviews: DataFrame,
    scope: ViewScope = REPORT_SCOPE,
    repeats: bool = True,
) -> DataFrame:
    """Add each title's total ``views`` within ``scope``, defaulting to 0.

    Pass ``repeats=False`` if titles are unique in ``df``, to skip hot key detection.
    """
    totals = sum_views(filter_to_scope(pageviews, scope), "title")
    return skew_join(df, totals, "title", hot=None if repeats else {}).fillna(
        0, "views"
    )


def audit_view_totals(
    responses: DataFrame, pageviews: DataFrame, scope: ViewScope = REPORT_SCOPE
) -> DataFrame:
    """Reconcile the view totals ``reported`` by the API with those ``counted`` in ``scope``."""
    reported = pivot_title_responses(responses, ["pageviews"]).selectExpr(
        "title", "views AS reported"
    )
    return with_views(reported.dropna(), pageviews, scope, repeats=False).selectExpr(
        "title", "reported", "views AS counted", "reported - views AS difference"
    )


def get_top_titles_by_day(pageviews: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most viewed titles per project and day."""
    daily = sum_views(pageviews, "project", "dt", "title")
    ranked = top_k(daily, ["project", "dt"], views_desc_order(), k)
    return ranked.select("project", "dt", "rank", "title", "views")


def aggregate_monthly_views(
    pageviews: DataFrame, scope: ViewScope = ViewScope()
) -> DataFrame:
    """Aggregate views by title and calendar month, with month-over-month ``growth``."""
    monthly = sum_views(
        filter_to_scope(pageviews, scope), "title", start_of_month("dt").alias("month")
    )
    window = Window.partitionBy("title").orderBy("month")
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    previous_views = F.when(is_consecutive, F.lag("views").over(window)).otherwise(0)
    growth = F.try_divide(F.col("views") - F.col("previous_views"), "previous_views")
    return monthly.withColumn("previous_views", previous_views).withColumn(
        "growth", growth
    )


def build_daily_rollup(pageviews: DataFrame) -> DataFrame:
    """Aggregate daily views and exact distinct title counts by access method and agent, with subtotals."""
    subtotal_labels = {"access": ALL_ACCESS, "agent": ALL_AGENTS}
    totals = subtotals(
        filter_valid_pageviews(pageviews),
        ["project", "dt"],
        subtotal_labels,
        "views",
        "title",
    )
    return totals.withColumnsRenamed({"total": "views", "items": "titles"})


def sum_views_in_window(start_offset: int, end_offset: int) -> Column:
    """Sum a title's views over an inclusive range of day offsets from the row's ``dt``, 0 if none."""
    window = (
        Window.partitionBy("title")
        .orderBy(F.unix_date("dt"))
        .rangeBetween(start_offset, end_offset)
    )
    return F.coalesce(F.sum("views").over(window), F.lit(0))


def detect_spikes(
    pageviews: DataFrame,
    scope: ViewScope = READER_SCOPE,
    min_views: int = 50,
    min_ratio: int = 5,
) -> DataFrame:
    """Find days when a title's views were at least ``min_ratio`` times its prior 7-day average.

    The table's first seven days are excluded because they lack a full lookback window.
    """
    first_eligible_dt = pageviews.agg(F.date_add(F.min("dt"), 7)).scalar()
    daily = sum_views(filter_to_scope(pageviews, scope), "title", "dt")
    views, prior_week_views = (
        F.col(name).cast("decimal(20)") for name in ("views", "previous_week")
    )
    return (
        daily.withColumn("previous_week", sum_views_in_window(-7, -1))
        .filter(
            (F.col("dt") >= first_eligible_dt)
            & (views >= min_views)
            & (7 * views >= min_ratio * prior_week_views)
        )
        .withColumn("ratio", F.try_divide(7.0 * F.col("views"), "previous_week"))
    )


def get_monthly_top_in_dump(
    pageviews: DataFrame,
    titles: DataFrame,
    scope: ViewScope = ViewScope(LARGE_PROJECT),
    k: int = 100,
) -> DataFrame:
    """Return each month's ``k`` most viewed of the distinct ``titles``, with their rank among all titles.

    The overall rank avoids sorting a whole month: each title is bucketed under the nearest top-k
    title ranked at or below it, and a running sum of the bucket sizes gives the rank.
    """
    monthly = sum_views(
        filter_to_scope(pageviews, scope), start_of_month("dt").alias("month"), "title"
    )
    monthly = materialize(monthly)
    top_titles = top_k(
        monthly.join(titles, "title", "left_semi"), ["month"], views_desc_order(), k
    )

    sort_key = F.struct((-F.col("views")).alias("behind"), "title")
    boundaries = top_titles.groupBy("month").agg(
        F.sort_array(F.collect_list(sort_key)).alias("winners")
    )
    bucket_index = F.size(F.filter("winners", lambda boundary: boundary < sort_key))
    bucket_counts = (
        skew_join(monthly, boundaries, "month", "inner")
        .filter(sort_key <= F.element_at("winners", -1))
        .withColumn("rank", bucket_index + 1)
        .groupBy(
            "month", "rank", F.element_at("winners", F.col("rank")).alias("winner")
        )
        .count()
    )
    overall_rank = F.sum("count").over(Window.partitionBy("month").orderBy("rank"))
    views = -F.col("winner.behind")
    return bucket_counts.select(
        "month",
        "rank",
        overall_rank.alias("overall_rank"),
        "winner.title",
        views.alias("views"),
    )


def stale_popular_pages(
    page_summary: DataFrame,
    pageviews: DataFrame,
    edited_before: date = DUMP_DAY.replace(year=DUMP_DAY.year - 1),
    scope: ViewScope = REPORT_SCOPE,
    k: int = 100,
) -> DataFrame:
    """Return the ``k`` most viewed titles in ``page_summary`` whose last edit predates ``edited_before``."""
    stale_pages = (
        filter_non_empty_titles(page_summary)
        .groupBy("title")
        .agg(F.max(parse_timestamp("timestamp")).alias("last_edit"))
        .filter(F.col("last_edit") < start_of_day(edited_before))
    )
    viewed_pages = with_views(stale_pages, pageviews, scope, repeats=False).filter(
        "views > 0"
    )
    return top_k(viewed_pages, [], views_desc_order(), k).select(
        "rank", "title", "last_edit", "views"
    )


def fuzzy_match_missing_titles(pageviews: DataFrame, titles: DataFrame) -> DataFrame:
    """Find viewed titles missing from the distinct ``titles`` that have a match at edit distance 1.

    ``candidates`` is the number of matches, and ``suggestion`` is the first in code point order.
    """
    known_titles = titles.withColumn("known", F.lit(True))
    all_titles = (
        sum_views_by_title(pageviews)
        .join(known_titles, "title", "full")
        .fillna(False, "known")
    )
    all_titles = materialize(all_titles.withColumnRenamed("title", "text"))
    return (
        one_edit_matches(all_titles)
        .join(all_titles.filter("NOT known"), "text")
        .selectExpr(
            "text AS title",
            "first_match AS suggestion",
            "matches AS candidates",
            "views",
        )
    )
