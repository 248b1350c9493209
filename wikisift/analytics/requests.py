"""Crawl planning: build request keys and URLs, and find pending requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.analytics.pages import get_distinct_titles
from wikisift.analytics.responses import RESPONSE_KINDS, RECENCY_ORDER
from wikisift.functions import urls
from wikisift.functions.responses import is_successful
from wikisift.operators.skew import repartition_small_scan
from wikisift.settings import ALL_ACCESS, REPORT_SCOPE, Endpoints, ViewScope


def build_request_keys(
    titles: DataFrame, kinds: Sequence[str] = RESPONSE_KINDS
) -> DataFrame:
    """Return one ``(kind, title)`` row per kind and distinct non-empty title."""
    return get_distinct_titles(titles).select(
        F.explode(F.lit(list(kinds))).alias("kind"), "title"
    )


def with_urls(
    requests: DataFrame,
    endpoints: Endpoints = Endpoints(),
    scope: ViewScope = REPORT_SCOPE,
) -> DataFrame:
    """Add each request's ``url``. Titles are percent-encoded, so distinct titles get distinct URLs."""
    kind = F.col("kind")
    url = (
        F.when(kind == "pageviews", urls.build_pageviews_url("title", endpoints, scope))
        .when(kind == "categories", urls.build_categories_url("title", endpoints))
        .when(kind == "revisions", urls.build_revisions_url("title", endpoints))
    )
    return requests.withColumn("url", url)


def plan_top_list_backfill(
    pageviews: DataFrame, top_responses: DataFrame, endpoints: Endpoints = Endpoints()
) -> DataFrame:
    """Plan a backfill: one top-list request per project, access method and day with traffic.

    ``fetched`` is true if the request has ever received an HTTP 200 response.
    """
    key_cols = ["project", "access", "dt"]
    required_keys = (
        pageviews.select(key_cols)
        .distinct()
        .withColumn("access", F.explode(F.array("access", F.lit(ALL_ACCESS))))
        .selectExpr(*key_cols, "true AS wanted", "false AS fetched")
    )
    fetched_keys = top_responses.filter("status = 200").selectExpr(
        *key_cols, "false", "true"
    )
    return (
        required_keys.union(fetched_keys)
        .groupBy(key_cols)
        .agg(F.bool_or("wanted").alias("wanted"), F.bool_or("fetched").alias("fetched"))
        .filter("wanted")
        .select(
            *key_cols,
            urls.build_top_list_url(*key_cols, endpoints).alias("url"),
            "fetched",
        )
    )


def get_pending_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``requests`` that still need to be sent, with a ``reason`` and attempt history.

    ``requests`` holds the distinct join keys for ``responses``. A request is complete once any
    response succeeded, or if its latest response is a non-retryable error: a 4xx status other
    than 429.
    """
    key_cols = requests.columns
    history = (
        repartition_small_scan(responses)
        .select(*key_cols, *RECENCY_ORDER, "status", is_successful().alias("good"))
        .groupBy(key_cols)
        .agg(
            F.count("good").alias("attempts"),
            F.bool_or("good").alias("answered"),
            F.max(F.struct(*RECENCY_ORDER, "status")).alias("last"),
        )
    )
    last_status = F.col("last.status")
    is_complete = F.col("answered") | (
        last_status.between(400, 499) & (last_status != 429)
    )
    reason = (
        F.when(F.col("attempts").isNull(), "never_sent")
        .when(last_status == 200, "bad_body")
        .otherwise("retry")
    )
    return (
        requests.join(history, key_cols, "left")
        .filter(~is_complete.eqNullSafe(True))
        .select(
            *key_cols,
            reason.alias("reason"),
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.col("last.fetched_at").alias("last_fetched_at"),
        )
    )
