"""Evaluate topic predictions against human reviews and select titles to review next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.analytics.traffic import views_desc_order, with_views
from wikisift.operators.ranking import latest, top_k
from wikisift.settings import REPORT_SCOPE, ViewScope
from wikisift.sources.scratch import materialize
from wikisift.sources.tables import create_literal_df
from wikisift.topics.labelling import with_runner_up, with_topic
from wikisift.topics.models import TopicModel


def filter_labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews that have a label, excluding those the reviewer skipped."""
    return reviews.filter("label IS NOT NULL")


def precision_recall_by_label(reviews: DataFrame, model: TopicModel) -> DataFrame:
    """Compute per-label precision and recall, using each title's latest labelled review as ground truth."""
    ground_truth = latest(
        filter_labelled_reviews(reviews), ["title"], ["reviewed_at", "review_id"]
    )
    predictions = with_topic(ground_truth.select("title", "label"), model)
    # Each title counts once for its true label and once for its predicted one.
    indicators = predictions.selectExpr("""stack(2,
            label, 1, 0, 0,
            IF(score IS NULL, NULL, topic), 0, 1, int(topic = label)
        ) AS (label, reviewed, predicted, correct)""")
    counts = indicators.groupBy("label").agg(
        *(F.sum(name).alias(name) for name in indicators.columns[1:])
    )
    labels = create_literal_df(
        reviews.sparkSession, [[label] for label in model.labels], "label string"
    )
    return (
        labels.join(counts, "label", "left")
        .fillna(0)
        .withColumn("precision", F.try_divide("correct", "predicted"))
        .withColumn("recall", F.try_divide("correct", "reviewed"))
    )


def build_review_queue(
    titles: DataFrame,
    reviews: DataFrame,
    pageviews: DataFrame,
    model: TopicModel,
    max_margin: float = 0.1,
    scope: ViewScope = REPORT_SCOPE,
    k: int = 100,
) -> DataFrame:
    """Return the ``k`` most viewed unreviewed titles with a prediction margin below ``max_margin``.

    ``titles`` must have one row per title.
    """
    unreviewed = titles.join(
        filter_labelled_reviews(reviews).select("title").distinct(),
        "title",
        "left_anti",
    )
    low_margin_titles = with_runner_up(unreviewed, model).filter(
        F.col("margin") < max_margin
    )
    titles_with_views = with_views(low_margin_titles, pageviews, scope, repeats=False)
    return top_k(titles_with_views, [], views_desc_order(), k).select(
        "rank", "title", "topic", "runner_up", "margin", "views"
    )


def sample_titles_by_topic(
    titles: DataFrame, model: TopicModel, per_topic: int = 20, seed: int = 0
) -> DataFrame:
    """Return a stratified random sample of distinct ``titles``, up to ``per_topic`` for each topic.

    ``weight`` is the number of titles each sampled title represents. Titles are ranked by a seeded
    hash, so the sample does not depend on row order or partitioning.
    """
    title_topics = materialize(with_topic(titles, model).select("title", "topic"))
    sample = top_k(
        title_topics, ["topic"], [F.xxhash64(F.lit(seed), "title"), "title"], per_topic
    )
    weight = F.greatest(F.count("*") / per_topic, F.lit(1.0))
    weights = title_topics.groupBy("topic").agg(weight.alias("weight"))
    return sample.join(weights, "topic").select("title", "topic", "weight")
