"""Approximate aggregations using compact, mergeable sketches with documented error bounds."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikisift.analytics.categories import explode_categories
from wikisift.analytics.traffic import sum_views, sum_views_by_title
from wikisift.functions.times import start_of_month
from wikisift.operators.fingerprints import with_membership
from wikisift.operators.heavy_hitters import heavy_hitters
from wikisift.operators.ranking import percentiles_of_counts

# 2**14 registers: 8 KB per sketch at most, and a standard error of 0.8%.
_SKETCH_BITS = 14


def _filter_viewed_rows(pageviews: DataFrame) -> DataFrame:
    return pageviews.filter("title IS NOT NULL AND views > 0")


def _estimate_cardinality(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order. Union the sketch with itself so
    # the estimate depends only on its contents.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def build_daily_title_sketches(pageviews: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of viewed titles per project and day, to be stored for reuse."""
    # Hash titles first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("title"), _SKETCH_BITS)
    return (
        _filter_viewed_rows(pageviews)
        .groupBy("project", "dt")
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_titles_between(
    sketches: DataFrame, start: date, end: date
) -> DataFrame:
    """Estimate the number of distinct ``titles`` viewed per project from ``start`` to ``end``."""
    sketches_in_range = sketches.filter(F.col("dt").between(start, end))
    return sketches_in_range.groupBy("project").agg(
        _estimate_cardinality(F.hll_union_agg("sketch")).alias("titles")
    )


def estimate_distinct_titles_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct titles viewed per day and over a trailing 7-day window."""
    daily_estimate = F.when(F.col("age") == 0, _estimate_cardinality(F.col("sketch")))
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("project", F.date_add("dt", "age").alias("dt"))
        .agg(
            F.max(daily_estimate).alias("day_titles"),
            _estimate_cardinality(F.hll_union_agg("sketch")).alias("week_titles"),
        )
        .dropna(subset="day_titles")
    )


def estimate_category_editors(
    title_categories: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return each category's exact count of ``titles`` and approximate count of distinct editors."""
    sketches = (
        revisions.filter("contributor.id IS NOT NULL")
        .groupBy("title")
        .agg(F.hll_sketch_agg("contributor.id", _SKETCH_BITS).alias("sketch"))
    )
    return (
        explode_categories(title_categories.join(sketches, "title", "left"))
        .groupBy("category")
        .agg(
            F.count("*").alias("titles"),
            _estimate_cardinality(F.hll_union_agg("sketch")).alias("editors"),
        )
    )


def find_heavy_hitter_titles(
    pageviews: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find the titles with at least ``min_share`` of their project's views.

    The sketch is only used to select candidates; ``views`` and ``project_views`` are exact.
    """
    counts = _filter_viewed_rows(pageviews).select("project", "title", "views")
    return heavy_hitters(counts, min_share).toDF(
        "project", "title", "views", "project_views"
    )


def compute_view_quantiles(pageviews: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of monthly views per title.

    Percentiles come from a histogram of the totals, so each is exact and is an observed value.
    """
    monthly_views = sum_views(
        pageviews, "project", start_of_month("dt").alias("month"), "title"
    )
    percentiles = percentiles_of_counts(
        monthly_views, ["project", "month"], "views", (50, 90, 99)
    )
    return percentiles.withColumnRenamed("rows", "titles")


def screen_viewed_titles(pageviews: DataFrame, fingerprint_dir: str) -> DataFrame:
    """Sum views per title and flag titles that may be in a dump, based on its stored fingerprints."""
    return with_membership(
        sum_views_by_title(pageviews), "title", fingerprint_dir, "maybe_in_dump"
    )
