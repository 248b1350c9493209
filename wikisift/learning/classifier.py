"""Topic classifiers that use only title tokens as features.

These are multinomial naive Bayes models. Training is a single aggregation that produces a table
of token weights, so vocabulary size is unbounded and the result is independent of row order.
"""

import json
import logging
import math
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.functions.times import start_of_day
from wikisift.sources import filesystem
from wikisift.sources.scratch import materialize
from wikisift.topics.labelling import with_topic
from wikisift.topics.models import (
    TokenModel,
    TopicModel,
    collect_labels,
    tokenize_title,
)
from wikisift.topics.quality import filter_labelled_reviews

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """The number of held-out reviews and the model's accuracy on them."""

    reviews: int
    accuracy: float | None


def fit(examples: DataFrame, smoothing: float = 1.0) -> TokenModel:
    """Train on ``(title, label)`` rows, including duplicates and rows with conflicting labels.

    Each token gets ``smoothing`` pseudocounts, split according to the label distribution of all tokens.
    """
    examples = materialize(
        examples.groupBy("title", "label").agg(F.count("*").alias("weight"))
    )
    token_counts = (
        examples.withColumn("token", F.explode(tokenize_title(folds_case=True)))
        .groupBy("token", "label")
        .agg(F.sum("weight").alias("count"))
    )
    token_counts = materialize(token_counts)
    combined_counts = examples.select("label", "weight", F.lit(0).alias("count")).union(
        token_counts.select("label", F.lit(0), "count")
    )
    label_stats = collect_labels(
        combined_counts.groupBy("label")
        .agg(F.sum("weight").alias("examples"), (F.sum("count") + 1).alias("words"))
        .orderBy("label")
    )

    # log P(token | label), up to an additive term shared by all labels.
    total_tokens = sum(row.words for row in label_stats)
    logits = [
        F.log1p(
            F.coalesce(F.col("counts")[row.label], F.lit(0))
            * (total_tokens / row.words / smoothing)
        )
        for row in label_stats
    ]
    weights = (
        token_counts.groupBy("token")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("label", "count"))).alias(
                "counts"
            )
        )
        .select("token", F.array(*logits).cast("array<double>").alias("logits"))
    )
    bias = [math.log(row.examples) for row in label_stats]
    return TokenModel(
        [row.label for row in label_stats], weights, bias, folds_case=True
    )


def predict(titles: DataFrame, model: TokenModel) -> DataFrame:
    """Add ``topic`` and ``confidence`` to distinct ``titles``; both are null if the training set was empty."""
    return (
        with_topic(titles, model)
        .withColumn("topic", F.when(F.col("score").isNotNull(), F.col("topic")))
        .withColumnRenamed("score", "confidence")
    )


def train_on_reviews(
    reviews: DataFrame, cutoff_date: date, model_dir: str
) -> tuple[TokenModel, Evaluation]:
    """Train on the reviews made before ``cutoff_date`` and save the model.

    The model is evaluated on later reviews of titles absent from the training set. The metrics are
    logged, saved alongside the model as ``_evaluation.json``, and returned.
    """
    is_train = F.col("reviewed_at") < start_of_day(cutoff_date)
    train = filter_labelled_reviews(reviews).filter(is_train)
    test = filter_labelled_reviews(reviews).filter(~is_train)
    model = fit(train).save(model_dir)

    holdout = (
        test.groupBy("title", "label")
        .count()
        .join(train.select("title").distinct(), "title", "left_anti")
    )
    predictions = holdout.join(
        predict(holdout.select("title").distinct(), model), "title"
    )
    correct_count = F.when(F.col("topic") == F.col("label"), F.col("count")).otherwise(
        0
    )
    num_reviews, accuracy = predictions.agg(
        F.sum("count"), F.sum(correct_count) / F.sum("count")
    ).first()
    evaluation = Evaluation(num_reviews or 0, accuracy)
    report = json.dumps(evaluation._asdict())
    filesystem.publish_text(reviews.sparkSession, model_dir, "_evaluation.json", report)
    log.info("Accuracy on %d later reviews of unseen titles: %s", *evaluation)
    return model, evaluation


def distil(titles: DataFrame, teacher: TopicModel, model_dir: str) -> TokenModel:
    """Train and save a lightweight student model on the teacher's predictions for distinct ``titles``."""
    pseudo_labels = with_topic(titles, teacher).filter("score IS NOT NULL")
    return fit(pseudo_labels.withColumnRenamed("topic", "label")).save(model_dir)
