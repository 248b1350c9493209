"""Analyses of the daily top lists; ``entries`` comes from ``responses.explode_top_lists``.

The API encodes spaces in titles as underscores. When entries are joined to dump titles, the join
key is normalized to spaces on both sides.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikisift.analytics.pages import filter_non_empty_titles
from wikisift.functions.titles import underscores_to_spaces
from wikisift.operators.skew import filter_by_key_presence
from wikisift.settings import ALL_ACCESS, LARGE_PROJECT
from wikisift.sources.scratch import materialize


def filter_by_project_and_access(
    df: DataFrame, project: str = LARGE_PROJECT, access: str = ALL_ACCESS
) -> DataFrame:
    """Filter top-list responses or entries to one project and access method."""
    return df.filter((F.col("project") == project) & (F.col("access") == access))


def _normalize_title_underscores(titles: DataFrame) -> DataFrame:
    return filter_non_empty_titles(titles).select(
        underscores_to_spaces("title").alias("title")
    )


def _get_best_ranks(entries: DataFrame, *keys: str) -> DataFrame:
    valid_entries = entries.dropna(subset="article")
    return valid_entries.groupBy(*keys, "dt", "article").agg(
        F.min("rank").alias("rank")
    )


def filter_entries_in_dump(entries: DataFrame, titles: DataFrame) -> DataFrame:
    """Keep entries whose article is in ``titles``, preserving their original rank."""
    normalized = entries.withColumn(
        "article", underscores_to_spaces("article")
    ).withColumnRenamed("article", "title")
    return filter_by_key_presence(
        materialize(normalized), _normalize_title_underscores(titles), "title"
    )


def find_missing_from_dump(entries: DataFrame, titles: DataFrame) -> DataFrame:
    """Find trending articles missing from ``titles``, as candidates for new pages."""
    daily = (
        entries.dropna(subset="article")
        .groupBy(underscores_to_spaces("article").alias("title"), "dt")
        .agg(F.min("rank").alias("rank"), F.sum("views").alias("views"))
    )
    article_stats = daily.groupBy("title").agg(
        F.count("*").alias("days"),
        F.min("rank").alias("best_rank"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("views"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    return filter_by_key_presence(
        materialize(article_stats),
        _normalize_title_underscores(titles),
        "title",
        present=False,
    )


def find_streaks(entries: DataFrame) -> DataFrame:
    """Find each article's streaks of consecutive days on a top list."""
    key_cols = ["project", "access", "article"]
    # Gaps and islands: the date minus the row number is constant within a streak.
    row_num = F.row_number().over(Window.partitionBy(key_cols).orderBy("dt"))
    return (
        _get_best_ranks(entries, "project", "access")
        .withColumn("run", F.date_sub("dt", row_num))
        .groupBy(*key_cols, "run")
        .agg(
            F.min("dt").alias("start_dt"),
            F.max("dt").alias("end_dt"),
            F.count("*").cast("int").alias("days"),
            F.min("rank").alias("best_rank"),
        )
        .drop("run")
    )


def compute_rank_changes(entries: DataFrame) -> DataFrame:
    """Classify day-over-day rank changes for the entries of a single project and access method.

    A day is excluded unless both it and the previous day have a top list.
    """
    ranks = materialize(_get_best_ranks(entries))
    # Emit each rank twice: for its own day, and as the next day's previous rank.
    stacked = ranks.selectExpr(
        "article",
        "stack(2, dt, rank, NULL, dt + 1, NULL, rank) AS (dt, rank, previous_rank)",
    )
    rank_aggs = [
        F.min(col_name).alias(col_name) for col_name in ("rank", "previous_rank")
    ]
    # Safe to broadcast: at most one row per calendar day.
    comparable_days = F.broadcast(
        stacked.groupBy("dt").agg(*rank_aggs).dropna().select("dt")
    )
    rank = F.col("rank")
    previous_rank = F.col("previous_rank")
    change_type = (
        F.when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    rank_pairs = (
        stacked.join(comparable_days, "dt", "left_semi")
        .groupBy("dt", "article")
        .agg(*rank_aggs)
    )
    return rank_pairs.withColumn("move", change_type)
