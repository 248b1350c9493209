"""Queries that fit models to titles or to human reviews of their topics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wikisift.analytics.pages import get_distinct_titles, get_dump_titles
from wikisift.learning import classifier, similarity
from wikisift.learning.calibration import calibrate
from wikisift.sources.scratch import new_scratch_path
from wikisift.sources.tables import create_literal_df, read_table, read_tables
from wikisift.topics.models import read_vector_model

# Reviews on or after this date are held out as the classifier's test set.
FIRST_TEST_DAY = date(2024, 12, 26)


def title_topic_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier on human reviews, then label all listed and reviewed titles."""
    reviews, lines = read_tables(spark, data_dir, "topic_reviews", "title_lines")
    model_dir = output_dir or new_scratch_path(spark)
    model, _ = classifier.train_on_reviews(reviews, FIRST_TEST_DAY, model_dir)
    titles = get_distinct_titles(lines.select("title").union(reviews.select("title")))
    return classifier.predict(titles, model)


def topic_model_distillation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a student model on the title list's zero-shot topics, then label the whole dump."""
    lines, records = read_tables(spark, data_dir, "title_lines", "dump_records")
    listed_titles = get_distinct_titles(lines)
    teacher = read_vector_model(spark, data_dir)
    student = classifier.distil(
        listed_titles, teacher, output_dir or new_scratch_path(spark)
    )
    return (
        classifier.predict(get_dump_titles(records), student)
        .join(listed_titles.selectExpr("title", "true AS listed"), "title", "left")
        .selectExpr("title", "listed IS NOT NULL AS listed", "topic AS predicted")
    )


def topic_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaling factor on human reviews to turn zero-shot scores into calibrated probabilities."""
    reviews = read_table(spark, data_dir, "topic_reviews")
    calibration = calibrate(reviews, read_vector_model(spark, data_dir))
    schema = "reviews bigint, factor double, loss_before double, loss_after double"
    return create_literal_df(spark, [calibration], schema)


def title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the listed titles into 26 semantic clusters using unsupervised clustering."""
    lines, vectors = read_tables(spark, data_dir, "title_lines", "token_vectors")
    return similarity.cluster_titles(get_distinct_titles(lines), vectors)


def related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed title's five nearest neighbours as "see also" suggestions."""
    lines, vectors = read_tables(spark, data_dir, "title_lines", "token_vectors")
    return similarity.find_similar_titles(get_distinct_titles(lines), vectors)
