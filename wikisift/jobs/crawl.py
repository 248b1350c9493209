"""Jobs that fetch and persist API responses for titles and daily top lists.

Responses are appended to a Parquet log before they are read, so reports never trigger requests.
A crawl sends only the requests still pending according to its log, so rerunning it resumes it.
Requests are keyed by kind and title, so each project or period needs a separate log.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikisift.analytics.requests import (
    get_pending_requests,
    build_request_keys,
    with_urls,
)
from wikisift.analytics.responses import RESPONSE_KINDS, RECENCY_ORDER
from wikisift.functions.responses import is_successful
from wikisift.functions.urls import build_top_list_url
from wikisift.schemas import TABLE_SCHEMAS
from wikisift.settings import REPORT_SCOPE, Endpoints, ViewScope
from wikisift.sources import filesystem
from wikisift.sources.scratch import materialize_with_metrics, store
from wikisift.sources.service import (
    FETCH_RESULT_SCHEMA,
    FetchPolicy,
    Transport,
    fetch,
    request_sort_key,
)
from wikisift.sources.stored_tables import AppendTable, AggregatingTable
from wikisift.sources.tables import create_literal_df, read_parquet_table

# An interrupted crawl loses at most one batch of requests.
REQUESTS_PER_BATCH = 1_000_000


def read_log(
    spark: SparkSession, log_dir: str, table: str = "title_responses"
) -> DataFrame:
    """Read a ``title_responses`` or ``top_responses`` log, which is empty before the first crawl."""
    if not filesystem.exists(spark, log_dir):
        return create_literal_df(spark, [], TABLE_SCHEMAS[table])
    return read_parquet_table(spark, log_dir, table)


def count_attempts_by_title(spark: SparkSession, log_dir: str) -> DataFrame:
    """Sum the logged request ``attempts`` for each title, including retries."""
    schema = "title string, attempts int"
    if not filesystem.exists(spark, log_dir):
        return create_literal_df(spark, [], schema)
    response_log = spark.read.schema(schema).parquet(filesystem.escape_glob(log_dir))
    return response_log.groupBy("title").agg(
        F.sum("attempts").cast("int").alias("attempts")
    )


def fetch_and_store(
    requests: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    transport: Transport,
    policy: FetchPolicy,
) -> DataFrame:
    """Send ``requests`` once and overwrite ``output_dir`` with their ``keys`` and fetch results."""
    return store(
        fetch(requests, transport, policy).select(*keys, *FETCH_RESULT_SCHEMA.names),
        output_dir,
    )


def write_backlog(
    titles: DataFrame, responses: DataFrame, output_dir: str
) -> DataFrame:
    """Write the pending requests for ``titles`` as input for the next run."""
    return store(
        get_pending_requests(build_request_keys(titles), responses), output_dir
    )


def crawl_titles(
    titles: DataFrame,
    log_dir: str,
    transport: Transport,
    policy: FetchPolicy,
    kinds: Sequence[str] = RESPONSE_KINDS,
    endpoints: Endpoints = Endpoints(),
    scope: ViewScope = REPORT_SCOPE,
    portion_size: int = REQUESTS_PER_BATCH,
) -> DataFrame:
    """Send the pending view, category and revision requests for ``titles`` and return the log."""
    response_log = read_log(titles.sparkSession, log_dir)
    pending = get_pending_requests(
        build_request_keys(titles, kinds), response_log
    ).select("kind", "title")
    requests = with_urls(pending, endpoints, scope)
    return _crawl(requests, log_dir, "title_responses", transport, policy, portion_size)


def build_top_list_keys(
    spark: SparkSession, project: str, access: str, start: date, end: date
) -> DataFrame:
    """Build a ``(project, access, dt)`` key for each day from ``start`` to ``end``, inclusive."""
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range((end - start).days + 1).select(
        F.lit(project).alias("project"), F.lit(access).alias("access"), day.alias("dt")
    )


def crawl_top_lists(
    days: DataFrame,
    log_dir: str,
    transport: Transport,
    policy: FetchPolicy,
    endpoints: Endpoints = Endpoints(),
) -> DataFrame:
    """Fetch pending top lists for the ``(project, access, dt)`` keys in ``days`` and return the log."""
    keys = ["project", "access", "dt"]
    response_log = read_log(days.sparkSession, log_dir, "top_responses")
    pending = get_pending_requests(days.select(keys).distinct(), response_log)
    requests = pending.select(*keys, build_top_list_url(*keys, endpoints).alias("url"))
    return _crawl(
        requests, log_dir, "top_responses", transport, policy, REQUESTS_PER_BATCH
    )


def _crawl(
    requests: DataFrame,
    log_dir: str,
    table: str,
    transport: Transport,
    policy: FetchPolicy,
    portion_size: int,
) -> DataFrame:
    spark = requests.sparkSession
    requests, metrics = materialize_with_metrics(requests, due=F.count("*"))
    num_batches = math.ceil(metrics["due"] / portion_size)
    for batch_index in range(num_batches):
        response_log = read_log(spark, log_dir, table)
        next_id = (response_log.agg(F.max("response_id")).first()[0] or 0) + 1
        batch = requests.filter(
            F.shiftright(request_sort_key() * num_batches, 32) == batch_index
        )
        responses = fetch(batch, transport, policy).withColumn(
            "response_id", F.monotonically_increasing_id() + next_id
        )
        responses.select(*response_log.columns, "attempts").write.mode(
            "append"
        ).parquet(log_dir)
    return read_log(spark, log_dir, table)


class ResponseStore:
    """Stores the latest successful response per request, falling back to the latest failed one.

    A separate ledger table tracks processed response ids. This makes merges idempotent: each
    response is counted once, regardless of how attempts are batched or how often they are replayed.
    """

    _SCHEMA = """
        kind string, title string, response_id bigint, fetched_at timestamp_ntz, status int,
        body string, good boolean, attempts bigint"""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._best = AggregatingTable(
            spark, f"{store_dir}/best", self._SCHEMA, _select_best_responses
        )
        self._ledger = AppendTable(spark, f"{store_dir}/ledger", "response_id bigint")

    def read(self) -> DataFrame:
        return self._best.read()

    def merge(self, responses: DataFrame) -> None:
        """Upsert a batch of responses. A failed response never replaces a successful one."""
        min_id, max_id = responses.agg(
            F.min("response_id"), F.max("response_id")
        ).first()
        if min_id is None:
            return
        self._ledger.rewind(self._best.details.get("ledger_version", 0))
        # Batches usually have disjoint id ranges, in which case this filter prunes the entire ledger.
        processed_ids = self._ledger.read().filter(
            F.col("response_id").between(min_id, max_id)
        )
        new_responses = responses.join(processed_ids, "response_id", "left_anti")
        self._ledger.append(None, new_responses)
        candidates = new_responses.withColumns(
            {"good": is_successful(), "attempts": F.lit(1)}
        )
        self._best.upsert(None, candidates, ledger_version=self._ledger.version)


def _select_best_responses(offers: DataFrame) -> DataFrame:
    best_response = F.max(F.struct("good", *RECENCY_ORDER, "status", "body"))
    return (
        offers.groupBy("kind", "title")
        .agg(best_response.alias("best"), F.sum("attempts").alias("attempts"))
        .select("kind", "title", "best.*", "attempts")
    )
