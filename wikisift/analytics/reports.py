"""The four title reports: pageviews, categories, edits and trending.

A failed lookup never aborts a report. It yields a null value, is counted in the log, and is
listed with its reason in the report's ``failures``.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.analytics.responses import (
    RESPONSE_EXTRACTORS,
    RESPONSE_KINDS,
    RECENCY_ORDER,
    pivot_title_responses,
    explode_top_lists,
)
from wikisift.functions.rendering import format_list
from wikisift.functions.responses import failure_reason, top_list
from wikisift.functions.titles import underscores_to_spaces
from wikisift.operators.skew import filter_by_key_presence, skew_join
from wikisift.settings import TopListKey
from wikisift.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

NEVER_FETCHED = "never fetched"


class Report(NamedTuple):
    """A report's ``rows``, and its failed lookups as ``(kind, title, reason)``."""

    rows: DataFrame
    failures: DataFrame


def look_up_titles(
    titles: DataFrame, responses: DataFrame, kinds: Sequence[str] = RESPONSE_KINDS
) -> Report:
    """Left-join response values of the given kinds on ``title``, keeping each input row exactly once."""
    column_by_kind = {kind: RESPONSE_EXTRACTORS[kind][0] for kind in kinds}
    is_missing = {
        kind: F.col(col_name).isNull() for kind, col_name in column_by_kind.items()
    }
    enriched, metrics = materialize_with_metrics(
        skew_join(titles, pivot_title_responses(responses, kinds), "title"),
        rows=F.count("*"),
        **{kind: F.count_if(is_missing[kind]) for kind in kinds},
    )
    for kind in kinds:
        if metrics[kind]:
            log.warning(
                "%s lookup failed for %d of %d rows",
                kind,
                metrics[kind],
                metrics["rows"],
            )

    failure_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.when(
                is_missing[kind],
                F.coalesce(f"{col_name}_failure", F.lit(NEVER_FETCHED)),
            ).alias("reason"),
        )
        for kind, col_name in column_by_kind.items()
    ]
    failures = (
        enriched.select("title", F.inline(F.array(*failure_structs)))
        .dropna()
        .distinct()
    )
    return Report(
        enriched.select(*titles.columns, *column_by_kind.values()),
        failures.select("kind", "title", "reason"),
    )


def build_pageviews_report(titles: DataFrame, responses: DataFrame) -> Report:
    """Report ``views`` per title: null if unknown, 0 if the API recorded none."""
    return look_up_titles(titles, responses, ["pageviews"])


def build_categories_report(titles: DataFrame, responses: DataFrame) -> Report:
    """Report ``categories`` per title as a string: ``['A', 'B']``, ``[]``, or ``None`` if unknown."""
    rows, failures = look_up_titles(titles, responses, ["categories"])
    return Report(rows.withColumn("categories", format_list("categories")), failures)


def build_edits_report(titles: DataFrame, responses: DataFrame) -> Report:
    """Report ``edits`` per title, null if unknown. This is a lower bound, as the API caps its results."""
    return look_up_titles(titles, responses, ["revisions"])


def build_top_list_report(top_responses: DataFrame, key: TopListKey) -> Report:
    """Report one day's top list as ``(rank, title, views)``; empty if the fetch failed."""
    attempts = top_responses.filter(
        (F.col("project") == key.project)
        & (F.col("access") == key.access)
        & (F.col("dt") == key.day)
    )
    entries = explode_top_lists(attempts).select(
        "rank", F.col("article").alias("title"), "views"
    )
    entries, metrics = materialize_with_metrics(entries, entries=F.count("*"))

    latest_reason = F.max_by(
        F.when(top_list().isNull(), failure_reason()), F.struct(*RECENCY_ORDER)
    )
    failures = attempts.agg(
        F.lit("top").alias("kind"),
        F.lit(f"{key.project}/{key.access}/{key.day}").alias("title"),
        F.when(F.count("*") == 0, NEVER_FETCHED)
        .otherwise(latest_reason)
        .alias("reason"),
    ).dropna()
    if not metrics["entries"] and (failure := failures.first()):
        log.warning("No top list for %s: %s", failure.title, failure.reason)
    return Report(entries, failures)


def build_trending_report(
    top_responses: DataFrame,
    titles: DataFrame,
    key: TopListKey = TopListKey(),
    exact: bool = True,
) -> Report:
    """Report the entries in one day's top list that match ``titles``, ordered by rank.

    The API encodes spaces as underscores; unless ``exact``, both sides are normalized to spaces.
    """
    entries, failures = build_top_list_report(top_responses, key)
    if not exact:
        entries, titles = (
            df.withColumn("title", underscores_to_spaces("title"))
            for df in (entries, titles)
        )
    return Report(
        filter_by_key_presence(entries, titles, "title").orderBy("rank"), failures
    )
