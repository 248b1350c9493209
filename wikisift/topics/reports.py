"""Per-topic reports on content, pageviews and edits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikisift.analytics.categories import explode_categories
from wikisift.analytics.edits import with_edit_counts
from wikisift.analytics.traffic import filter_valid_pageviews, sum_views, with_views
from wikisift.operators.ranking import median_of_counts
from wikisift.settings import REPORT_SCOPE, ViewScope
from wikisift.sources.scratch import materialize
from wikisift.topics.labelling import label_rows, with_topic
from wikisift.topics.models import TopicModel


def topic_distribution(labelled: DataFrame) -> DataFrame:
    """Compute each topic's row count, share of all labelled rows and mean score."""
    topic_stats = labelled.groupBy("topic").agg(
        F.count("*").alias("titles"), F.avg("score").alias("mean_score")
    )
    share = F.col("titles") / F.sum("titles").over(Window.partitionBy())
    return topic_stats.select("topic", "titles", share.alias("share"), "mean_score")


def map_categories_to_topics(category_lists: DataFrame, model: TopicModel) -> DataFrame:
    """Map each category to the most common topic among its scored titles, with that topic's share."""
    category_topic_counts = (
        explode_categories(with_topic(category_lists, model))
        .groupBy("category", "topic")
        .agg(F.count("*").alias("titles"), F.count("score").alias("scored"))
    )
    label_position = F.array_position(
        F.lit(list(model.labels)).cast("array<string>"), F.col("topic")
    )
    top_topic = F.max_by(
        F.when(F.col("scored") > 0, F.col("topic")), F.struct("scored", -label_position)
    )
    return category_topic_counts.groupBy("category").agg(
        F.sum("titles").alias("titles"),
        F.sum("scored").alias("scored"),
        top_topic.alias("topic"),
        F.try_divide(F.max("scored"), F.sum("scored")).alias("purity"),
    )


def daily_topic_views(pageviews: DataFrame, model: TopicModel) -> DataFrame:
    """Compute each topic's views, title count and share of views per project and day."""
    title_topics = with_topic(
        filter_valid_pageviews(pageviews).select("title").distinct(), model
    )
    # Materialize the topics so that Spark knows their size and can broadcast them if small enough.
    title_topics = materialize(title_topics.select("title", "topic"))
    daily_total = F.sum("views").over(Window.partitionBy("project", "dt"))
    return (
        sum_views(pageviews, "project", "dt", "title")
        .join(title_topics, "title")
        .groupBy("project", "dt", "topic")
        .agg(F.sum("views").alias("views"), F.count("*").alias("titles"))
        .withColumn("share", F.try_divide("views", daily_total))
    )


def trending_topics(entries: DataFrame, model: TopicModel) -> DataFrame:
    """Aggregate ``trending.filter_entries_in_dump`` output by day and topic, with the top-ranked title."""
    return (
        label_rows(materialize(entries), model)
        .groupBy("dt", "topic")
        .agg(
            F.count("*").alias("entries"),
            F.coalesce(F.sum("views"), F.lit(0)).alias("views"),
            F.min("rank").alias("best_rank"),
            F.min_by("title", "rank").alias("top_title"),
        )
    )


def engagement_by_topic(
    titles: DataFrame,
    pageviews: DataFrame,
    revisions: DataFrame,
    model: TopicModel,
    scope: ViewScope = REPORT_SCOPE,
) -> DataFrame:
    """Compute median views, median edits and view-edit correlation per topic for distinct ``titles``."""
    title_topics = with_topic(titles, model)
    metrics = with_edit_counts(
        with_views(title_topics, pageviews, scope, repeats=False),
        revisions,
        repeats=False,
    )
    metrics = materialize(metrics.select("topic", "views", "edits"))

    stddev_product = F.stddev_pop("views") * F.stddev_pop("edits")
    result = metrics.groupBy("topic").agg(
        F.count("*").alias("titles"),
        F.round(F.try_divide(F.covar_pop("views", "edits"), stddev_product), 6).alias(
            "correlation"
        ),
    )
    for metric in ("views", "edits"):
        medians = median_of_counts(metrics, ["topic"], metric).toDF(
            "topic", f"median_{metric}"
        )
        result = result.join(medians, "topic")
    return result.select(
        "topic", "titles", "median_views", "median_edits", "correlation"
    )
