"""Parse a dump's raw records into pages and titles.

``records`` is any DataFrame with an ``xml`` column, read from dump files or a stored table. A page
is a well-formed record. Its text is entity-decoded and never trimmed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wikisift.functions.pages import (
    PAGE_FIELDS,
    is_well_formed,
    parse_as_strings,
    parse_page,
    cast_fields,
)
from wikisift.functions.titles import normalize_title
from wikisift.operators.skew import repartition_small_scan
from wikisift.sources.scratch import materialize_with_metrics

SUMMARY_FIELDS = ("id", "title", "timestamp")
PARSE_MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")


def parse_records(records: DataFrame, *fields: str) -> DataFrame:
    """Replace ``xml`` with ``well_formed`` and the named ``PAGE_FIELDS``, null if malformed."""
    passthrough_columns = [name for name in records.columns if name != "xml"]
    page = F.col("_page")
    well_formed = is_well_formed(page)
    field_columns = [
        F.when(well_formed, PAGE_FIELDS[name].value(page)).alias(name)
        for name in fields
    ]
    # Filters are not pushed through a generator, so each record is parsed exactly once.
    parsed = repartition_small_scan(records).withColumn(
        "_page", F.explode(F.array(parse_page("xml", fields)))
    )
    return parsed.select(
        *passthrough_columns, well_formed.alias("well_formed"), *field_columns
    )


def parse_with_schema(
    records: DataFrame, schema: StructType | str, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Parse records using ``schema``, in which XML attributes are prefixed with an underscore.

    Declare an element as an array to keep all its occurrences; otherwise only the last is kept. As
    with Spark's readers, ``mode`` controls whether a malformed record yields a row of nulls, is
    dropped, or fails the job.
    """
    if (mode := mode.upper()) not in PARSE_MODES:
        raise ValueError(f"mode must be one of {PARSE_MODES}")
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    page = F.col("_page")
    parsed = repartition_small_scan(records).withColumn(
        "_page", F.explode(F.array(parse_as_strings("xml", schema)))
    )
    if mode == "DROPMALFORMED":
        parsed = parsed.filter(is_well_formed(page))
    if mode == "FAILFAST":
        error_message = F.concat(F.lit("Malformed record: "), F.left("xml", F.lit(200)))
        parsed = parsed.filter(
            F.when(is_well_formed(page), True).otherwise(F.raise_error(error_message))
        )
    return parsed.select(F.when(is_well_formed(page), page).alias("_page")).select(
        cast_fields(page, schema)
    )


def pages(records: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields for pages in all namespaces, including redirects and duplicates."""
    return parse_records(records, *fields).filter("well_formed").drop("well_formed")


def extract_page_summary(records: DataFrame) -> DataFrame:
    """Return each page's id, title and unparsed revision timestamp."""
    return pages(records.select("xml"), *SUMMARY_FIELDS)


def page_titles(records: DataFrame) -> DataFrame:
    """Return each page's title, or null if it has none."""
    return pages(records.select("xml"), "title")


def filter_non_empty_titles(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty title. Whitespace-only titles are kept."""
    return df.filter(F.col("title") != "")


def get_distinct_titles(df: DataFrame) -> DataFrame:
    return filter_non_empty_titles(df.select("title")).distinct()


def get_dump_titles(records: DataFrame) -> DataFrame:
    """Return the distinct non-empty titles of the dump's pages."""
    return get_distinct_titles(page_titles(records))


def preview_pages(records: DataFrame, n: int = 10) -> DataFrame:
    """Return the summary fields of the ``n`` pages with the lowest ``record_id``.

    Falls back to parsing the whole dump only if nearly all of its leading records are malformed.
    """

    def get_first_pages(candidates: DataFrame) -> DataFrame:
        summary = pages(candidates.select("record_id", "xml"), *SUMMARY_FIELDS)
        return summary.orderBy("record_id").limit(n)

    lowest_ids = records.select("record_id").orderBy("record_id").limit(10 * n)
    max_record_id = lowest_ids.agg(F.max("record_id")).first()[0]
    leading_records = records.filter(F.col("record_id") <= F.lit(max_record_id))
    preview, metrics = materialize_with_metrics(
        get_first_pages(leading_records), pages=F.count("*")
    )
    return preview if metrics["pages"] == n else get_first_pages(records)


def profile_namespaces(records: DataFrame) -> DataFrame:
    """Count pages, redirects and UTF-8 text bytes per namespace and content model."""
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return (
        pages(records, "ns", "model", "is_redirect", "text")
        .groupBy("ns", "model")
        .agg(
            F.count("*").alias("pages"),
            F.count_if("is_redirect").alias("redirects"),
            F.count_if(text_bytes == 0).alias("empty_pages"),
            F.sum(text_bytes).alias("text_bytes"),
            F.max(text_bytes).alias("max_text_bytes"),
        )
    )


def find_title_collisions(titles: DataFrame) -> DataFrame:
    """Find groups of titles that differ only in case, spacing or underscores.

    These would collide when matching on normalized titles. ``titles`` has one row per page.
    """
    title_counts = (
        filter_non_empty_titles(titles)
        .groupBy("title")
        .agg(F.count("*").alias("pages"))
    )
    return (
        title_counts.groupBy(normalize_title("title").alias("normal_title"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("pages").alias("pages"),
            F.min("title").alias("first_title"),
            F.max("title").alias("last_title"),
        )
        .filter("spellings > 1")
    )
