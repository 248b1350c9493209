"""The main job, which builds the four insight reports from dump files or a set of titles."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikisift.analytics.pages import SUMMARY_FIELDS, extract_page_summary, page_titles
from wikisift.analytics.reports import Report, look_up_titles, build_trending_report
from wikisift.analytics.responses import RESPONSE_EXTRACTORS, RESPONSE_KINDS
from wikisift.functions.rendering import format_list
from wikisift.functions.titles import underscores_to_spaces
from wikisift.jobs.crawl import (
    count_attempts_by_title,
    crawl_titles,
    crawl_top_lists,
    build_top_list_keys,
)
from wikisift.operators.skew import skew_join, broadcast_or_skew_join
from wikisift.session import run_concurrently
from wikisift.settings import REPORT_SCOPE, Endpoints, TopListKey, ViewScope
from wikisift.sources.dumps import use_small_file_splits, read_dump
from wikisift.sources.scratch import materialize, store
from wikisift.sources.service import FetchPolicy, Transport
from wikisift.sources.title_lists import write_title_list

INSIGHT_KINDS = (*RESPONSE_KINDS, "trending")


def find_trending_in_dump_files(
    spark: SparkSession,
    dump_dir: str,
    top_responses: DataFrame,
    key: TopListKey = TopListKey(),
    exact: bool = True,
) -> Report:
    """Report which of one day's most viewed articles exist in the dump, ordered by rank."""
    trending, failures = build_trending_report(
        top_responses, page_titles(read_dump(spark, dump_dir)), key, exact
    )
    with use_small_file_splits(spark):
        return Report(materialize(trending).orderBy("rank"), failures)


def write_dump_insights(
    spark: SparkSession,
    dump_dir: str,
    output_dir: str,
    title_responses: DataFrame | None = None,
    top_responses: DataFrame | None = None,
    insights: Collection[str] = INSIGHT_KINDS,
    top_list: TopListKey = TopListKey(),
    exact: bool = True,
) -> DataFrame:
    """Parse a dump once and write its title list and the selected ``insights``.

    ``output_dir`` will contain ``titles``, a Parquet report named after each insight, failed lookups
    under ``failures``, and ``summary``. The summary, which is also returned, is the page summary with
    one extra column per insight. Responses are required only for the selected insights. If ``exact``
    is false, underscores are treated as spaces when joining trending articles to titles.
    """
    kinds = [kind for kind in RESPONSE_KINDS if kind in insights]
    if unknown := set(insights) - set(INSIGHT_KINDS):
        raise ValueError(
            f"Unknown insights {sorted(unknown)}; choose from {INSIGHT_KINDS}"
        )
    if kinds and title_responses is None:
        raise ValueError(f"The insights {kinds} need title_responses")
    if "trending" in insights and top_responses is None:
        raise ValueError("The trending insight needs top_responses")

    with use_small_file_splits(spark):
        summary = materialize(extract_page_summary(read_dump(spark, dump_dir)))
    outputs: dict[str, DataFrame] = {}
    enriched = summary
    if kinds:
        lookup_results, outputs["failures/titles"] = look_up_titles(
            summary, title_responses, kinds
        )
        outputs |= {kind: _build_title_report(lookup_results, kind) for kind in kinds}
        enriched = lookup_results.select(
            *SUMMARY_FIELDS, *map(_build_summary_column, kinds)
        )
    if "trending" in insights:
        trending, outputs["failures/trending"] = build_trending_report(
            top_responses, summary, top_list, exact
        )
        outputs["trending"] = materialize(trending)
        enriched = _with_trending(enriched, outputs["trending"], exact).drop(
            "trending_views"
        )

    stored_summary, *_ = run_concurrently(
        spark,
        partial(store, enriched, f"{output_dir}/summary"),
        partial(write_title_list, summary, f"{output_dir}/titles"),
        *(partial(store, df, f"{output_dir}/{name}") for name, df in outputs.items()),
    )
    return stored_summary


def crawl_and_report(
    titles: DataFrame,
    output_dir: str,
    transport: Transport,
    policy: FetchPolicy,
    scope: ViewScope = REPORT_SCOPE,
    top_list: TopListKey = TopListKey(),
    endpoints: Endpoints = Endpoints(),
    exact: bool = True,
) -> DataFrame:
    """Fetch API responses for ``titles`` and one day's top list, then write all four reports.

    ``output_dir`` will contain the ``title_responses`` and ``top_responses`` logs, plus the reports
    and ``failures`` described in ``write_dump_insights``. A rerun sends only pending requests.
    Returns ``summary``: every row of ``titles`` with its views, categories, edits, request
    ``attempts``, and its best ``trending_rank`` with that entry's ``trending_views``.
    """
    spark = titles.sparkSession
    log_dir = f"{output_dir}/title_responses"
    title_responses = crawl_titles(
        titles, log_dir, transport, policy, endpoints=endpoints, scope=scope
    )
    top_list_keys = build_top_list_keys(
        spark, top_list.project, top_list.access, top_list.day, top_list.day
    )
    top_responses = crawl_top_lists(
        top_list_keys, f"{output_dir}/top_responses", transport, policy, endpoints
    )

    lookup_results, title_failures = look_up_titles(titles, title_responses)
    trending, trending_failures = build_trending_report(
        top_responses, titles, top_list, exact
    )
    outputs = {
        kind: _build_title_report(lookup_results, kind) for kind in RESPONSE_KINDS
    } | {
        "trending": materialize(trending),
        "failures/titles": title_failures,
        "failures/trending": trending_failures,
    }
    with_attempts = skew_join(
        lookup_results, count_attempts_by_title(spark, log_dir), "title"
    ).fillna(0, "attempts")
    outputs["summary"] = _with_trending(with_attempts, outputs["trending"], exact)
    write_tasks = (
        partial(store, df, f"{output_dir}/{name}") for name, df in outputs.items()
    )
    return run_concurrently(spark, *write_tasks)[-1]


def _with_trending(df: DataFrame, trending: DataFrame, exact: bool) -> DataFrame:
    best_ranks = trending.groupBy(F.col("title").alias("_article")).agg(
        F.min("rank").alias("trending_rank"),
        F.min_by("views", "rank").alias("trending_views"),
    )
    with_join_key = df.withColumn(
        "_article", F.col("title") if exact else underscores_to_spaces("title")
    )
    return broadcast_or_skew_join(with_join_key, best_ranks, "_article").drop(
        "_article"
    )


def _build_title_report(lookup_results: DataFrame, kind: str) -> DataFrame:
    column_name = RESPONSE_EXTRACTORS[kind][0]
    value = (
        format_list(column_name).alias(column_name)
        if kind == "categories"
        else F.col(column_name)
    )
    return lookup_results.dropna(subset="title").select("title", value)


def _build_summary_column(kind: str) -> Column:
    column_name = RESPONSE_EXTRACTORS[kind][0]
    return (
        F.array_size(column_name).alias("category_count")
        if kind == "categories"
        else F.col(column_name)
    )
