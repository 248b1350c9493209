"""Extract per-title values and daily top lists from stored API responses.

The latest response to a request is always used, even if only an earlier one succeeded.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikisift.functions import responses as body
from wikisift.operators.ranking import latest
from wikisift.operators.skew import repartition_small_scan

RECENCY_ORDER = ("fetched_at", "response_id")

# Maps each title request kind to its output column name and extractor function.
ResponseExtractors = Mapping[str, tuple[str, Callable[[], Column]]]
RESPONSE_EXTRACTORS = {
    "pageviews": ("views", body.view_total),
    "categories": ("categories", body.category_list),
    "revisions": ("edits", body.revision_count),
}
RESPONSE_KINDS = tuple(RESPONSE_EXTRACTORS)


def get_latest_values(responses: DataFrame, kind: str, **exprs: Column) -> DataFrame:
    """Return ``fetched_at`` and the given expressions for each title's latest response of ``kind``.

    The expressions are evaluated before deduplication to avoid shuffling response bodies.
    """
    value_cols = [expr.alias(name) for name, expr in exprs.items()]
    projected = (
        repartition_small_scan(responses)
        .filter(F.col("kind") == kind)
        .select("title", *RECENCY_ORDER, *value_cols)
    )
    return latest(projected, ["title"], RECENCY_ORDER).drop("response_id")


def pivot_title_responses(
    responses: DataFrame,
    kinds: Sequence[str] = RESPONSE_KINDS,
    answers: ResponseExtractors = RESPONSE_EXTRACTORS,
) -> DataFrame:
    """Pivot to one row per title with the latest value of each kind, in one pass; supports streaming.

    The default columns are ``views``, ``categories`` and ``edits``, null where unknown. Each has
    a matching ``<column>_failure`` column with the reason the latest response yielded no value.
    """
    if set(kinds) != set(RESPONSE_KINDS):
        responses = responses.filter(F.col("kind").isin(*kinds))
    extracted_cols = {"reason": body.failure_reason()}
    agg_exprs = []
    select_exprs = []
    for kind in kinds:
        col_name, extractor = answers[kind]
        recency_expr = f"IF(kind = '{kind}', struct({', '.join(RECENCY_ORDER)}), NULL)"
        extracted_cols[col_name] = F.when(F.col("kind") == kind, extractor())
        agg_exprs.append(
            F.expr(f"max_by(struct({col_name}, reason), {recency_expr}) AS {kind}")
        )
        failure_expr = (
            f"IF({kind}.{col_name} IS NULL, {kind}.reason, NULL) AS {col_name}_failure"
        )
        select_exprs += [f"{kind}.{col_name}", failure_expr]
    by_title = (
        repartition_small_scan(responses)
        .withColumns(extracted_cols)
        .groupBy("title")
        .agg(*agg_exprs)
    )
    return by_title.selectExpr("title", *select_exprs)


def explode_top_lists(top_responses: DataFrame) -> DataFrame:
    """Explode each daily top list into one row per entry, with a 1-based ``rank``.

    A day whose latest response is unusable produces no rows.
    """
    key_cols = ["project", "access", "dt"]
    latest_responses = latest(
        top_responses.select(*key_cols, *RECENCY_ORDER, "status", "body"),
        key_cols,
        RECENCY_ORDER,
    )
    entries = latest_responses.select(
        *key_cols, F.posexplode(body.top_list()).alias("index", "entry")
    )
    return entries.selectExpr(
        *key_cols, "index + 1 AS rank", "entry.article", "entry.views"
    )
