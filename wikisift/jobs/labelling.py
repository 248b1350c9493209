"""Jobs that classify titles by topic and persist the results."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikisift.analytics.pages import get_distinct_titles, filter_non_empty_titles
from wikisift.functions.rendering import parse_label_score, parse_label_topic
from wikisift.jobs.dumps import export_titles
from wikisift.sources import filesystem
from wikisift.sources.scratch import materialize, materialize_with_metrics
from wikisift.sources.stored_tables import UpsertTable
from wikisift.sources.title_lists import read_title_list
from wikisift.sources.topic_csv import read_topic_csv, write_topic_csv
from wikisift.topics.labelling import label_rows, with_topic
from wikisift.topics.models import TopicModel
from wikisift.topics.reports import topic_distribution


def categorize(
    titles: DataFrame, output_dir: str, model: TopicModel, lossless: bool = False
) -> DataFrame:
    """Overwrite ``output_dir`` with a CSV of every non-empty title and its category.

    Returns the labelled rows with topic and unrounded score. They are materialized before the CSV is
    written, so a model failure leaves existing output intact and reusing them does not rerun inference.
    """
    labelled = materialize(
        label_rows(filter_non_empty_titles(titles.select("title")), model)
    )
    write_topic_csv(labelled, output_dir, lossless)
    return labelled


def categorize_title_list(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    model: TopicModel,
    lossless: bool = False,
) -> DataFrame:
    """Run ``categorize`` on the titles in a text file or directory, one title per line."""
    return categorize(read_title_list(spark, input_path), output_dir, model, lossless)


def load_categorized(
    spark: SparkSession, input_dir: str, lossless: bool = False
) -> DataFrame:
    """Read a CSV written by ``categorize`` as typed rows of title, topic and two-decimal score."""
    return read_topic_csv(spark, input_dir, lossless).select(
        "title",
        parse_label_topic("category").alias("topic"),
        parse_label_score("category").alias("score"),
    )


def categorize_dump(
    spark: SparkSession,
    dump_dir: str,
    output_dir: str,
    model: TopicModel,
    resume: bool = False,
) -> DataFrame:
    """Export a dump's ``titles``, write labels to ``categorized``, and return the topic distribution.

    With ``resume``, a title list completed by a previous run is reused instead of reading the dump.
    """
    titles_dir = f"{output_dir}/titles"
    if not (resume and filesystem.exists(spark, f"{titles_dir}/_SUCCESS")):
        export_titles(spark, dump_dir, titles_dir)
    return topic_distribution(
        categorize_title_list(spark, titles_dir, f"{output_dir}/categorized", model)
    )


def get_topic_table(spark: SparkSession, table_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, table_dir, "title string, topic string, score double", ["title"]
    )


def refresh_topics(
    table: UpsertTable,
    titles: DataFrame,
    model: TopicModel,
    titles_per_commit: int = 20_000_000,
) -> DataFrame:
    """Sync a table from ``get_topic_table`` to contain exactly ``titles``, scoring only new ones.

    New titles are committed in batches, so an interrupted run keeps its progress and the next run
    scores the rest. Returns every title with its ``change``: kept, added or removed.
    """
    source_titles = get_distinct_titles(titles).withColumn("wanted", F.lit(True))
    change_type = F.expr(
        "CASE WHEN wanted IS NULL THEN 'removed' WHEN topic IS NULL THEN 'added' ELSE 'kept' END"
    )
    is_added = F.col("change") == "added"
    is_removed = F.col("change") == "removed"
    diff, metrics = materialize_with_metrics(
        source_titles.join(table.read(), "title", "full").select(
            "title", change_type.alias("change"), "topic", "score"
        ),
        added=F.count_if(is_added),
        removed=F.count_if(is_removed),
    )

    run_id = uuid.uuid4().hex
    added_titles = diff.filter(is_added).select("title", "change")
    num_batches = math.ceil(metrics["added"] / titles_per_commit)
    for batch_index in range(num_batches):
        batch = added_titles.filter(
            F.pmod(F.xxhash64("title"), F.lit(num_batches)) == batch_index
        )
        table.upsert(f"{run_id}-add-{batch_index}", with_topic(batch, model))
    if metrics["removed"]:
        table.upsert(f"{run_id}-remove", diff.limit(0), deleted=diff.filter(is_removed))
    return diff.filter(~is_added).unionByName(added_titles.join(table.read(), "title"))
