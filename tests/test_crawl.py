"""Tests for fetching and crawling, using offline stub transports. All responses are synthetic."""

import io
import json
import time
from datetime import date
from types import SimpleNamespace

import pytest
import requests

from tests.support import assert_rows_equal
from wikisift.analytics.reports import build_pageviews_report
from wikisift.jobs import crawl
from wikisift.jobs.insights import crawl_and_report
from wikisift.settings import TopListKey, ViewScope
from wikisift.sources import service
from wikisift.sources.service import FetchPolicy, HttpTransport, Response, fetch

USER_AGENT = "wikisift-tests (nobody@example.org)"
NO_DELAY_POLICY = FetchPolicy(
    USER_AGENT, backoff=0, requests_per_second=None, connections=2
)


def create_urls_df(spark, values):
    return spark.createDataFrame([[str(value)] for value in values], "url string")


def test_retries_only_transient_failures(spark):
    def scripted_transport(request):
        step = request.url.split()[request.attempt - 1]
        if step == "timeout":
            raise TimeoutError("too slow")
        return Response(int(step), request.headers["User-Agent"])

    expected = [
        ("200", 1, 200, USER_AGENT, None),
        ("404", 1, 404, None, "HTTP 404"),
        ("429 timeout 200", 3, 200, USER_AGENT, None),
        ("500 403", 2, 403, None, "HTTP 403"),
        ("500 502 503 200", 3, 503, None, "HTTP 503"),
        ("500 500 timeout", 3, None, None, "TimeoutError: too slow"),
    ]
    results_df = fetch(
        create_urls_df(spark, [row[0] for row in expected]),
        scripted_transport,
        NO_DELAY_POLICY,
    )
    assert_rows_equal(results_df.drop("fetched_at"), expected)


def test_rate_limit_is_enforced_across_tasks(spark):
    policy = FetchPolicy(USER_AGENT, requests_per_second=40, connections=4)
    results_df = fetch(
        create_urls_df(spark, range(80)),
        lambda _: Response(200, str(time.time())),
        policy,
    )
    request_times = sorted(float(row.body) for row in results_df.collect())
    peak_rate = max(
        sum(start <= timestamp < start + 1 for timestamp in request_times)
        for start in request_times
    )
    assert peak_rate <= policy.requests_per_second + policy.connections


def test_respects_retry_after_delay(spark):
    request_times = []

    def throttling_transport(request):
        request_times.append(time.monotonic())
        return (
            Response(429, None, 0.5)
            if request.attempt == 1
            else Response(200, str(request_times[1] - request_times[0]))
        )

    assert (
        float(
            fetch(create_urls_df(spark, ["a"]), throttling_transport, NO_DELAY_POLICY)
            .collect()[0]
            .body
        )
        >= 0.5
    )


@pytest.mark.parametrize(
    "header, pause",
    [("900", 900), ("Thu, 01 Jan 1970 02:00:00 GMT", 7200), ("soon", 60)],
)
def test_max_wait_caps_backoff_but_not_retry_after(monkeypatch, header, pause):
    delays = []
    fake_clock = SimpleNamespace(
        time=lambda: sum(delays), monotonic=lambda: sum(delays), sleep=delays.append
    )
    monkeypatch.setattr(service, "time", fake_clock)

    def fake_get(*_, **__):
        return SimpleNamespace(
            status_code=200 if delays else 429,
            headers={"Retry-After": header},
            content=b"{}",
        )

    policy = FetchPolicy(USER_AGENT, backoff=100, max_wait=60, requests_per_second=None)
    client = service._RateLimitedClient(
        HttpTransport(lambda: SimpleNamespace(get=fake_get)), policy
    )
    assert client.outcome({"url": "a"})[:2] == (2, 200)
    assert delays == [pause]


def test_crawl_and_report_writes_all_four_reports(spark, folder):
    bodies = {
        "de.pedia/all-access/all-agents/A%20b/monthly/20230101/20230131": {
            "items": [{"views": 3}, {"views": 4}]
        },
        "categories&titles=A+b&": {
            "query": {"pages": {"1": {"categories": [{"title": "Category:C"}]}}}
        },
        "revisions&titles=A+b&": {"query": {"pages": {"1": {"revisions": [{}, {}]}}}},
        "top/fr.pedia/all-access/2023/01/05": {
            "items": [{"articles": [{}, {"article": "A_b", "views": 9}]}]
        },
    }

    def respond_by_url(request):
        matches = [body for url_part, body in bodies.items() if url_part in request.url]
        return (
            Response(503 if request.attempt == 1 else 200, json.dumps(matches[0]))
            if matches
            else Response(404)
        )

    titles_df = spark.createDataFrame(
        [["A b"], ["A b"], ["Gone"], [""]], "title string"
    )
    scope = ViewScope("de.pedia", start=date(2023, 1, 1), end=date(2023, 1, 31))
    top_list_key = TopListKey("fr.pedia", day=date(2023, 1, 5))
    expected = [("A b", 7, ["Category:C"], 2, 6, 2, 9)] * 2
    expected += [
        (title, None, None, None, attempts, None, None)
        for title, attempts in [("Gone", 3), ("", 0)]
    ]
    for transport in (respond_by_url, lambda _: Response(500)):
        assert_rows_equal(
            crawl_and_report(
                titles_df,
                folder,
                transport,
                NO_DELAY_POLICY,
                scope,
                top_list_key,
                exact=False,
            ),
            expected,
        )

    expected_by_report = {
        "pageviews": ("A b", 7),
        "categories": ("A b", "['Category:C']"),
        "revisions": ("A b", 2),
    }
    expected_by_report |= {
        "trending": (2, "A b", 9),
        "failures/titles": ("revisions", "Gone", "HTTP 404"),
    }
    for name, row in expected_by_report.items():
        assert row in spark.read.parquet(f"{folder}/{name}").collect()


def test_http_transport_forwards_user_agent_timeout_and_url(spark):
    class EchoAdapter(requests.adapters.HTTPAdapter):
        def send(self, request, timeout=None, **_):
            response = requests.Response()
            response.status_code = 200
            response.raw = io.BytesIO(
                f"é {request.headers['User-Agent']} {timeout} {request.url}".encode()
            )
            return response

    def create_offline_session():
        session = requests.Session()
        session.mount("https://", EchoAdapter())
        return session

    url = "https://metrics.example/AC%2FDC%20%C3%A9%3F%2B"
    (result,) = fetch(
        create_urls_df(spark, [url]),
        HttpTransport(create_offline_session),
        NO_DELAY_POLICY,
    ).collect()
    assert result.body == f"é {USER_AGENT} 10.0 {url}"


def test_stored_responses_are_not_fetched_again(spark, folder):
    def respond_with_timestamp(_):
        return Response(200, str(time.time_ns()))

    stored_df = crawl.fetch_and_store(
        create_urls_df(spark, range(5)),
        ["url"],
        folder,
        respond_with_timestamp,
        NO_DELAY_POLICY,
    )
    assert_rows_equal(stored_df.select("body"), stored_df.select("body"))


def test_resumed_crawl_fetches_only_pending_requests(spark, folder):
    def make_transport(views, unavailable_title=None):
        body = f'{{"items":[{{"views":{views}}}]}}'
        return lambda request: Response(
            {unavailable_title: 503, "Gone": 404}.get(request.row["title"], 200), body
        )

    titles_df = spark.createDataFrame(
        [["A"], ["A"], ["B"], ["Gone"], [""]], "title string"
    )
    crawl.crawl_titles(
        titles_df,
        folder,
        make_transport(1, unavailable_title="B"),
        NO_DELAY_POLICY,
        portion_size=5,
    )
    crawl.crawl_titles(titles_df, folder, make_transport(2), NO_DELAY_POLICY)
    responses_df = crawl.crawl_titles(
        titles_df, folder, make_transport(3), NO_DELAY_POLICY
    )

    assert (
        responses_df.select("response_id").distinct().count()
        == responses_df.count()
        == 9 + 3
    )
    expected = [("A", 1), ("A", 1), ("B", 2), ("Gone", None), ("", None)]
    assert_rows_equal(build_pageviews_report(titles_df, responses_df).rows, expected)


def test_top_lists_are_crawled_incrementally_by_day(spark, folder):
    def echo_url(request):
        return Response(200, f'{{"url":"{request.url}"}}')

    for end_date in (date(2024, 12, 31), date(2025, 1, 1)):
        keys_df = crawl.build_top_list_keys(
            spark, "en.pedia", "desktop", date(2024, 12, 31), end_date
        )
        responses_df = crawl.crawl_top_lists(keys_df, folder, echo_url, NO_DELAY_POLICY)
    base_url = "https://metrics.example/pageviews/top/en.pedia/desktop"
    requested_urls_df = responses_df.selectExpr("get_json_object(body, '$.url')")
    assert_rows_equal(
        requested_urls_df, [[f"{base_url}/2024/12/31"], [f"{base_url}/2025/01/01"]]
    )


@pytest.mark.parametrize(
    "bad", [{"user_agent": " "}, {"max_attempts": 0}, {"requests_per_second": 0}]
)
def test_fetch_policy_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        FetchPolicy(**{"user_agent": USER_AGENT} | bad)
