"""Split a dump into one smaller dump per topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikisift.analytics.pages import parse_records
from wikisift.operators.skew import skew_join
from wikisift.settings import UNCATEGORIZED
from wikisift.sources import filesystem
from wikisift.sources.dumps import (
    use_small_file_splits,
    read_dump,
    read_partitioned_dumps,
)
from wikisift.sources.scratch import discard, materialize, store
from wikisift.topics.labelling import with_topic
from wikisift.topics.models import TopicModel

_HEAD, _TAIL = "<pages>\n", "\n</pages>"
# Approximate number of files per bucket of a topic. One task assigns each bucket's records to files.
_FILES_PER_BUCKET = 16


def split_dump_by_topic(
    spark: SparkSession,
    dump_path: str,
    output_dir: str,
    model: TopicModel,
    max_file_bytes: int = 64 << 20,
) -> DataFrame:
    """Overwrite ``topics/topic=<label>`` in ``output_dir`` with chunks of that topic's pages.

    Records are copied unchanged. Each file is at most ``max_file_bytes`` before compression, unless
    it holds a single oversized record. Malformed records are written to ``quarantine``. Returns
    ``(topic, title, xml)`` as read back from the new chunks.
    """
    with use_small_file_splits(spark):
        records = _with_titles(read_dump(spark, dump_path)).withColumn(
            "number", F.monotonically_increasing_id()
        )
        records = materialize(records.withColumn("bytes", F.octet_length("xml") + 1))
    pages = records.filter("well_formed")
    topics = with_topic(pages.select("title").dropna().distinct(), model)
    record_sizes = skew_join(
        pages.select("number", "title", "bytes"), topics, "title"
    ).fillna(UNCATEGORIZED, "topic")
    max_bytes = max(max_file_bytes - len(_HEAD + _TAIL), 1)
    file_assignments = _assign_files(
        materialize(record_sizes.select("number", "topic", "bytes")), max_bytes
    )

    content = F.concat(
        F.lit(_HEAD), F.array_join(F.collect_list("xml"), "\n"), F.lit(_TAIL)
    )
    chunks = (
        pages.join(file_assignments, "number")
        .groupBy("topic", "lane", "file")
        .agg(content.alias("value"))
    )
    topics_dir = f"{output_dir}/topics"
    writer = filesystem.create_overwrite_writer(
        chunks.select("topic", "value"), topics_dir, partition_by="topic"
    )
    writer.options(compression="bzip2", maxRecordsPerFile=1).text(topics_dir)
    for partition in filesystem.list_visible_names(spark, topics_dir):
        _rename_part_files(spark, f"{topics_dir}/{partition}")
    store(
        records.filter("NOT well_formed").select("chunk", "xml"),
        f"{output_dir}/quarantine",
    )
    discard(records)
    return _with_titles(read_partitioned_dumps(spark, topics_dir, "topic")).select(
        "topic", "title", "xml"
    )


def _rename_part_files(spark: SparkSession, directory: str) -> None:
    """Rename ``.txt`` part files to ``.xml``, since Spark's text writer has no file extension option."""
    for name in filesystem.list_visible_names(spark, directory):
        filesystem.rename(
            spark, f"{directory}/{name}", f"{directory}/{name.replace('.txt', '.xml')}"
        )


def _with_titles(records: DataFrame) -> DataFrame:
    return parse_records(
        records.withColumn("raw", F.col("xml")), "title"
    ).withColumnRenamed("raw", "xml")


def _assign_files(record_sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Assign each record a hash bucket (``lane``) and a ``file`` in it, packing up to ``max_bytes`` per file."""
    num_buckets = F.ceil(F.sum("bytes") / (max_bytes * _FILES_PER_BUCKET)).alias(
        "lanes"
    )
    # Safe to broadcast: the aggregate has one row per model label.
    record_sizes = record_sizes.join(
        F.broadcast(record_sizes.groupBy("topic").agg(num_buckets)), "topic"
    )
    # A file holds the records that start in its first 75%. Records over 25% of the limit get their own file.
    is_large = F.col("bytes") > max_bytes // 4
    bucket_window = Window.partitionBy("topic", "lane").orderBy("number")
    offset = F.sum(F.when(~is_large, F.col("bytes"))).over(bucket_window) - F.col(
        "bytes"
    )
    file_id = F.when(is_large, -1 - F.col("number")).otherwise(
        F.floor(offset / (max_bytes - max_bytes // 4))
    )
    return record_sizes.withColumn(
        "lane", F.pmod(F.xxhash64("number"), "lanes")
    ).withColumn("file", file_id)
