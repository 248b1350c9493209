"""Tests for JSON response parsing and the reports built on it. Malformed bodies are synthetic."""

import json
import logging
import random
from datetime import date, datetime

import pytest

from tests.support import assert_rows_equal, table
from wikisift.analytics import reports
from wikisift.functions import responses
from wikisift.settings import TopListKey

NOON = datetime(2025, 1, 2, 12)


def pages(*entries):
    return json.dumps(
        {"query": {"pages": {str(9 - n): entry for n, entry in enumerate(entries)}}}
    )


def make_categories_payload(*titles):
    return {"categories": [{"title": title} for title in titles]}


CASES = {
    responses.view_total: {
        '{"items":[{"views":120},{"views":30}]}': 150,
        '{"items":[]}': 0,
        "{}": None,
        '{"items":[{"views":1},{}]}': None,
        '{"items":[{"views":"1"}]}': None,
        '{"items":[{"views":1.0}]}': None,
        '{"items":[{"views":true}]}': None,
        '{"items":{"views":1}}': None,
        '{"items":[{"views":9223372036854775807},{"views":1}]}': None,
    },
    responses.revision_count: {
        pages({"revisions": [{"revid": 1}, {}]}, {"revisions": [{}]}): 2,
        pages({"missing": ""}, {"revisions": [{}]}): 0,
        pages({"revisions": {"revid": 1}}): 0,
        pages({"revisions": [None, 1, "x"]}, 5): 3,
        pages({"ns": 0, "revisions": [{}]}).replace('"ns": 0', '"ns": 0, "ns": 0'): 1,
        pages(): None,
        '{"error":{"code":"x"}}': None,
    },
    responses.category_list: {
        pages(
            make_categories_payload("A"), make_categories_payload("C", "B", "C"), {}
        ): ["C", "B", "C"],
        pages(make_categories_payload("A"), make_categories_payload()): [],
        pages(
            make_categories_payload("A"), {"categories": None}, {"categories": "B"}, 7
        ): ["A"],
        pages(make_categories_payload("A", None, 5, ["B"], "")): ["A", ""],
        '{"error":{"code":"x"}}': [],
        '{"query":[]}': [],
        '{"query":{"pages":{"1":{"ns":0,"ns":0,"categories":[{"title":"A","title":"B"}]}}}}': [
            "B"
        ],
    },
}


@pytest.mark.parametrize("value", CASES, ids=lambda extractor: extractor.__name__)
def test_extractors_distinguish_null_from_empty(spark, value):
    valid = next(iter(CASES[value]))
    unusable = [
        None,
        "",
        "<html>",
        valid[:-1],
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        "null",
    ]
    unusable += [valid + '],"x":[1', '{}],"documents":[' + valid]
    cases = [(200, body, expected) for body, expected in CASES[value].items()]
    cases += [(200, body, None) for body in unusable] + [
        (None, valid, None),
        (404, valid, None),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "status int, body string")
    assert_rows_equal(df.select("*", value()), cases)


def test_body_is_usable_only_if_valid_json_object(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = random.Random(2)
    valid = pages(
        make_categories_payload("A\n", "B") | {"n": [1.5, -2, None, True]},
        {"revisions": [{"revid": 10}]},
    )
    bodies = set()
    for _ in range(5000):
        start = rng.randrange(len(valid) + 1)
        noise = "".join(rng.choices("{}[]\",:\\'0ex \n", k=rng.randint(0, 2)))
        bodies.add(valid[:start] + noise + valid[start + rng.randint(0, 2) :])
    df = spark.createDataFrame(
        [(200, body) for body in bodies], "status int, body string"
    )
    actual_df = df.select(
        "body", responses.is_usable(), responses.category_list().isNotNull()
    )
    assert_rows_equal(
        actual_df,
        [(body, is_json_object(body), is_json_object(body)) for body in bodies],
    )


def test_report_preserves_all_rows_and_lists_failures(spark, caplog):
    def make_attempt(response_id, title, status, body=None, **overrides):
        base_fields = {
            "response_id": response_id,
            "kind": "pageviews",
            "title": title,
            "fetched_at": NOON,
        }
        return base_fields | {"status": status, "body": body} | overrides

    valid_body = '{"items":[{"views":7}]}'
    attempts = [
        make_attempt(1, "Refreshed", 200, valid_body),
        make_attempt(2, "Refreshed", 503),
        make_attempt(3, "Read", 200, valid_body),
        make_attempt(4, "Read", 500, fetched_at=datetime(2025, 1, 1)),
        make_attempt(5, "Unread", 200, '{"items":[]}'),
        make_attempt(6, "Slow", None, error="timeout"),
        make_attempt(7, "Cut", 200, valid_body[:9]),
    ]
    expected_views = {"Read": 7, "Unread": 0}
    titles = list(
        enumerate(["Read", "Read", "read", "Refreshed", "Unread", "Slow", "Cut", None])
    )
    titles_df = spark.createDataFrame(titles, "line int, title string")
    with caplog.at_level(logging.WARNING):
        report = reports.build_pageviews_report(
            titles_df, table(spark, "title_responses", attempts)
        )

    assert_rows_equal(
        report.rows,
        [(line, title, expected_views.get(title)) for line, title in titles],
    )
    reasons = {
        "read": "never fetched",
        "Refreshed": "HTTP 503",
        "Slow": "timeout",
        "Cut": "unusable body",
    }
    assert_rows_equal(
        report.failures, [("pageviews", *failure) for failure in reasons.items()]
    )
    assert "failed for 5 of 8 rows" in caplog.text


def test_trending_report_preserves_order_and_duplicates_and_handles_failed_fetch(
    spark, any_size, caplog
):
    articles = [
        ("April", 90),
        ("New_York", 80),
        ("april", 70),
        (None, 65),
        ("April", None),
        ("A_b", 1),
    ]
    body = json.dumps(
        {"items": [{"articles": [{"article": a, "views": v} for a, v in articles]}]}
    )
    body = body.replace('"views": 90', '"views": 90, "views": 90')
    base_fields = {
        "project": "en.pedia",
        "access": "all-access",
        "fetched_at": NOON,
        "body": body,
    }
    attempts = [
        base_fields | {"response_id": 1, "dt": date(2024, 12, 1), "status": 200},
        base_fields | {"response_id": 2, "dt": date(2024, 12, 2), "status": 500},
    ]
    responses_df = table(spark, "top_responses", attempts)
    titles_df = spark.createDataFrame(
        [["April"], ["April"], ["New York"], [None], ["A_b"]], "title string"
    )

    rows, failures = reports.build_trending_report(responses_df, titles_df)
    assert rows.collect() == [(1, "April", 90), (5, "April", None), (6, "A_b", 1)]
    assert failures.isEmpty()
    normalized_rows = reports.build_trending_report(
        responses_df, titles_df, exact=False
    ).rows.collect()
    assert normalized_rows == [
        (1, "April", 90),
        (2, "New York", 80),
        (5, "April", None),
        (6, "A b", 1),
    ]
    for day, reason in {2: "HTTP 500", 3: "never fetched"}.items():
        rows, failures = reports.build_trending_report(
            responses_df, titles_df, TopListKey(day=date(2024, 12, day))
        )
        assert rows.isEmpty()
        assert failures.first().reason == reason
        assert reason in caplog.text
