"""Jobs that export a dump to a title list or to tables.

A ``dump`` is a directory of chunks, a file or a glob. If it matches no files, jobs raise
``MissingDumpError`` before modifying any output.
"""

import logging
from itertools import batched, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wikisift.analytics.pages import (
    SUMMARY_FIELDS,
    extract_page_summary,
    parse_records,
    parse_with_schema,
)
from wikisift.analytics.validation import (
    CHECKED_FIELDS,
    check_record_fields,
    find_duplicate_records,
)
from wikisift.functions.pages import parse_timestamp
from wikisift.operators.screening import bloom_filter_left_join
from wikisift.operators.skew import repartition_small_scan
from wikisift.schemas import PAGE_HISTORY_SCHEMA
from wikisift.sources.dumps import (
    use_small_file_splits,
    list_chunks,
    locate_dump,
    read_chunks,
    read_dump,
    read_dump_with_ids,
)
from wikisift.sources.filesystem import escape_glob, create_overwrite_writer
from wikisift.sources.scratch import materialize, store
from wikisift.sources.stored_tables import AppendTable
from wikisift.sources.title_lists import read_title_list, write_title_list

log = logging.getLogger(__name__)

_PAGE_COLUMNS = ("id", "title", "revision")


def read_pages(
    spark: SparkSession,
    dump: str,
    schema: StructType | str = PAGE_HISTORY_SCHEMA,
    mode: str = "PERMISSIVE",
    split_files: bool = True,
) -> DataFrame:
    """Read the dump's pages with the given ``schema``; see ``parse_with_schema``.

    Files are splittable only if no page tag appears in a comment or CDATA section. If ``split_files``
    is false, Spark's built-in XML reader reads each file whole and applies its own casting rules.
    """
    if split_files:
        return parse_with_schema(read_dump(spark, dump), schema, mode)
    path, options = locate_dump(spark, dump)
    reader = spark.read.options(**options)
    return reader.xml(
        path, rowTag="page", schema=schema, mode=mode, ignoreSurroundingSpaces=False
    )


def preview_dump(spark: SparkSession, dump: str, n: int = 10) -> DataFrame:
    """Read ``n`` page summaries directly from the dump files, stopping the scan once they are found."""
    return extract_page_summary(read_dump(spark, dump)).limit(n)


def export_titles(spark: SparkSession, dump: str, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with every page title, one per line, and return the written titles."""
    with use_small_file_splits(spark):
        write_title_list(extract_page_summary(read_dump(spark, dump)), output_dir)
    return read_title_list(spark, output_dir)


def export_pages(spark: SparkSession, dump: str, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with a Parquet table of ``id``, ``title`` and the nested ``revision``.

    A malformed record produces a row of nulls, so that row and record counts can be reconciled.
    """
    pages = parse_records(read_dump(spark, dump), *_PAGE_COLUMNS).select(*_PAGE_COLUMNS)
    with use_small_file_splits(spark):
        return store(pages, output_dir)


def export_records(spark: SparkSession, dump: str, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with the ``dump_records`` table: every raw record, numbered in order."""
    with use_small_file_splits(spark):
        return store(read_dump_with_ids(spark, dump), output_dir)


def export_edit_log(
    spark: SparkSession,
    dump: str,
    output_dir: str,
    schema: StructType | str = PAGE_HISTORY_SCHEMA,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Overwrite ``output_dir`` with one row per page revision, numbered by ``pos``.

    The columns are the fields of ``schema``, renamed to match the edit log. The timestamp is parsed
    into ``ts`` (null if invalid), and the text is replaced by its byte length, ``text_bytes``.
    """
    pages = read_pages(spark, dump, schema, mode).withColumnRenamed("id", "page_id")
    if "revision" not in pages.columns or not isinstance(
        pages.schema["revision"].dataType, ArrayType
    ):
        raise ValueError(
            "To keep every revision, the schema must declare revision as an array"
        )
    edits = (
        pages.select("*", F.posexplode("revision").alias("pos", "edit"))
        .select(
            *(name for name in pages.columns if name != "revision"),
            F.expr("pos + 1 AS pos"),
            "edit.*",
        )
        .withColumnRenamed("id", "revid")
    )
    column_exprs = {
        "timestamp": parse_timestamp("timestamp").alias("ts"),
        "contributor": "contributor.*",
        "text": F.octet_length("text").cast("bigint").alias("text_bytes"),
    }
    edits = edits.select(*(column_exprs.get(name, name) for name in edits.columns))
    with use_small_file_splits(spark):
        return store(edits.withColumnRenamed("id", "contributor_id"), output_dir)


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Flatten the nested fields of the ``export_pages`` table into top-level columns."""
    return pages.selectExpr(
        "id",
        "title",
        "revision.id AS revision_id",
        "revision.parentid",
        "revision.timestamp",
        "revision.comment",
        "revision.contributor.username",
        "revision.contributor.id AS contributor_id",
        "revision.model",
        "revision.format",
        "revision.text",
        "revision.sha1",
    )


def validate_dump(records: DataFrame, output_dir: str) -> DataFrame:
    """Write numbered records to ``verdict=clean`` or ``verdict=quarantine``; return validation errors.

    Clean records are stored as parsed pages. Quarantined records keep their raw ``xml`` and all
    their ``problems``, so they can be fixed and reprocessed. Both partitions come from a single
    write, so every record lands in exactly one. Records are validated map-side; only those with a
    potentially duplicate id or title go through a join.
    """
    flagged = bloom_filter_left_join(
        repartition_small_scan(records), find_duplicate_records(records), "record_id"
    )
    problems = F.sort_array(
        F.concat(check_record_fields(), F.coalesce("repeats", F.array()))
    )
    parsed = parse_records(flagged.withColumn("raw", F.col("xml")), *CHECKED_FIELDS)
    is_clean = F.size("problems") == 0
    output = parsed.withColumn("problems", problems).select(
        "record_id",
        "chunk",
        F.when(~is_clean, F.col("problems")).alias("problems"),
        F.when(~is_clean, F.col("raw")).alias("xml"),
        *(F.when(is_clean, F.col(name)).alias(name) for name in _PAGE_COLUMNS),
        F.when(is_clean, "clean").otherwise("quarantine").alias("verdict"),
    )
    create_overwrite_writer(output, output_dir, partition_by="verdict").parquet(
        str(output_dir)
    )
    stored = records.sparkSession.read.schema(output.schema).parquet(
        escape_glob(output_dir)
    )
    return stored.filter("verdict = 'quarantine'").selectExpr(
        "record_id", "explode(problems) AS problem", "chunk"
    )


class DumpLoad:
    """An incremental, resumable load of dump chunks into a page summary table.

    Chunks are marked as finished in the same commit that publishes their rows, so no chunk is lost,
    duplicated or reread.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self._spark = spark
        schema = "id bigint, title string, timestamp string, chunk string, well_formed boolean"
        self._table = AppendTable(spark, table_dir, schema)
        self._finished = AppendTable(spark, f"{table_dir}/finished", "chunk string")

    def run(
        self, dump_dir: str, chunks_per_commit: int = 256, max_chunks: int | None = None
    ) -> int:
        """Load the pending chunks in ``dump_dir``, up to ``max_chunks``, and return the number loaded."""
        self._finished.rewind(self._table.details.get("finished_version", 0))
        pending = materialize(
            list_chunks(self._spark, dump_dir).join(
                self._finished.read(), "chunk", "left_anti"
            )
        )
        chunk_names = (row.chunk for row in pending.orderBy("chunk").toLocalIterator())
        num_loaded = 0
        for chunks in batched(islice(chunk_names, max_chunks), chunks_per_commit):
            self._finished.append(
                None, pending.filter(F.col("chunk").between(chunks[0], chunks[-1]))
            )
            records = parse_records(
                read_chunks(self._spark, dump_dir, chunks), *SUMMARY_FIELDS
            )
            with use_small_file_splits(self._spark):
                self._table.append(
                    None, records, finished_version=self._finished.version
                )
            log.info("Loaded %s to %s", chunks[0], chunks[-1])
            num_loaded += len(chunks)
        return num_loaded

    def pages(self) -> DataFrame:
        return self._table.read().filter("well_formed").drop("well_formed")

    def chunk_summary(self) -> DataFrame:
        """Return the page counts, rejected record count and id range for each loaded chunk."""
        return (
            self._table.read()
            .groupBy("chunk")
            .agg(
                F.count_if("well_formed").alias("pages"),
                F.count_if(F.col("title") != "").alias("titled"),
                F.count_if(~F.col("well_formed")).alias("rejected"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
            )
        )
