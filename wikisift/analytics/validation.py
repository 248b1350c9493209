"""Data quality checks for a dump: invalid or duplicate records, and missing or outdated pages."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikisift.analytics.edits import EDIT_ORDER
from wikisift.analytics.pages import pages, filter_non_empty_titles
from wikisift.functions.pages import parse_timestamp
from wikisift.functions.times import start_of_day
from wikisift.operators.ranking import latest
from wikisift.operators.skew import skew_join
from wikisift.settings import DUMP_DAY
from wikisift.sources.scratch import materialize

CHECKED_FIELDS = ("id", "title", "revision", "revision_count")


def check_record_fields() -> Column:
    """Return an array of the row-level checks a record fails, given its parsed ``CHECKED_FIELDS``."""
    revision_count = F.col("revision_count")
    checks = {
        "bad_id": F.col("id").isNull(),
        "no_title": F.coalesce("title", F.lit("")) == "",
        "no_revision": revision_count == 0,
        "several_revisions": revision_count > 1,
        "bad_timestamp": (revision_count > 0)
        & parse_timestamp("revision.timestamp").isNull(),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return F.when(F.col("well_formed"), failed_checks).otherwise(
        F.array(F.lit("malformed"))
    )


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Return ``(record_id, repeats)`` for pages whose id or title also occurs at a lower ``record_id``."""
    page_keys = materialize(pages(records.select("record_id", "xml"), "id", "title"))
    duplicates = _find_duplicates_by_key(page_keys.dropna(subset="id"), "id").union(
        _find_duplicates_by_key(filter_non_empty_titles(page_keys), "title")
    )
    return duplicates.groupBy("record_id").agg(
        F.collect_list("problem").alias("repeats")
    )


def find_dump_gaps(
    records: DataFrame, revisions: DataFrame, dump_date: date = DUMP_DAY
) -> DataFrame:
    """Reconcile a dump against the edit log before ``dump_date``, e.g. to detect a missing chunk.

    Returns one row per logged page that is ``missing`` from the dump or ``outdated``, meaning none
    of its records has a valid timestamp at or after its last edit.
    """
    prior_revisions = revisions.filter(F.col("ts") < start_of_day(dump_date)).select(
        "page_id", "title", *EDIT_ORDER
    )
    dump_pages = (
        pages(records, "id", "timestamp")
        .groupBy(F.col("id").alias("page_id"))
        .agg(
            F.max(parse_timestamp("timestamp")).alias("dumped_ts"),
            F.lit("outdated").alias("gap"),
        )
    )
    return (
        latest(prior_revisions, ["page_id"], EDIT_ORDER)
        .join(dump_pages, "page_id", "left")
        .filter("dumped_ts IS NULL OR dumped_ts < ts")
        .selectExpr(
            "page_id",
            "title",
            "coalesce(gap, 'missing') AS gap",
            "ts AS logged_ts",
            "dumped_ts",
        )
    )


def _find_duplicates_by_key(df: DataFrame, key: str) -> DataFrame:
    duplicate_keys = (
        df.groupBy(key)
        .agg(F.min("record_id").alias("original"), F.count("*").alias("records"))
        .filter("records > 1")
    )
    return (
        skew_join(df.select("record_id", key), duplicate_keys, key, "inner")
        .filter("record_id > original")
        .select("record_id", F.lit(f"repeated_{key}").alias("problem"))
    )
