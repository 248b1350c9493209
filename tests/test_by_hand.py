"""Test the built-in queries on small tables against hand-computed results."""

import json
from datetime import date, datetime

import pytest

from tests.support import assert_rows_equal, page, table
from wikisift.plans import dump, edits, loads, topics, traffic, trending
from wikisift.settings import ViewScope


@pytest.fixture
def wiki(spark, tmp_path):
    """Provide a function that writes the given standard tables as Parquet and returns their directory."""

    def write_tables(**tables):
        for name, rows in tables.items():
            table(spark, name, rows).coalesce(1).write.parquet(
                f"{tmp_path}/{name}.parquet", "overwrite"
            )
        return str(tmp_path)

    return write_tables


def december_date(day):
    return date(2024, 12, day)


def noon_timestamp(day, month=12):
    return datetime(2024, month, day, 12)


def view(title, ts, views, **overrides):
    row = {
        "project": "simple.pedia",
        "access": "desktop",
        "agent": "user",
        "title": title,
        "views": views,
    }
    return row | {"dt": ts.date(), "ts": ts, "received_at": ts} | overrides


def edit(revid, ts, page_id=1, title="A", **overrides):
    return {
        "revid": revid,
        "page_id": page_id,
        "title": title,
        "ts": ts,
        "received_at": ts,
    } | overrides


def make_dump_records(*xml_records):
    return [
        {"record_id": record_id, "chunk": "a", "xml": record}
        for record_id, record in enumerate(xml_records)
    ]


def make_top_list_responses(articles_by_day):
    return [
        {
            "response_id": day,
            "project": "en.pedia",
            "access": "all-access",
            "dt": december_date(day),
            "status": 200,
        }
        | {
            "fetched_at": noon_timestamp(day),
            "body": json.dumps(
                {"items": [{"articles": [{"article": a} for a in articles]}]}
            ),
        }
        for day, articles in articles_by_day.items()
    ]


EDIT_HISTORY = [
    edit(1, noon_timestamp(5, 10), contributor=("Old name", 7), text_bytes=100),
    edit(2, noon_timestamp(6, 10), parentid=1, text_bytes=130),
    edit(3, noon_timestamp(1), parentid=2, contributor=("New name", 7), text_bytes=90),
    edit(3, noon_timestamp(1), parentid=2, contributor=("New name", 7), text_bytes=90),
    edit(
        5,
        noon_timestamp(2),
        page_id=2,
        parentid=4,
        contributor=("Other", 8),
        text_bytes=50,
    ),
]


def test_contributor_activity(spark, wiki):
    expected = [
        (7, "New name", 2, 1, noon_timestamp(5, 10), noon_timestamp(1), 100, 40),
        (8, "Other", 1, 1, noon_timestamp(2), noon_timestamp(2), 0, 0),
    ]
    assert_rows_equal(
        edits.contributor_activity(spark, wiki(revisions=EDIT_HISTORY)), expected
    )


def test_monthly_edit_activity(spark, wiki):
    expected = [
        (date(2024, 10, 1), 2, 1, 1, 1, 1, 1, 2),
        (december_date(1), 2, 2, 0, 2, 1, 0, 4),
    ]
    assert_rows_equal(
        edits.monthly_edit_activity(spark, wiki(revisions=EDIT_HISTORY)), expected
    )


def test_views_around_edits(spark, wiki):
    views_by_ts = {
        noon_timestamp(23, 11): 1,
        noon_timestamp(24, 11): 2,
        noon_timestamp(1): 4,
        noon_timestamp(2): 8,
        noon_timestamp(9): 16,
        noon_timestamp(10): 32,
    }
    data_dir = wiki(
        revisions=EDIT_HISTORY,
        pageviews=[view("A", *item) for item in views_by_ts.items()],
    )
    expected = [
        ("A", december_date(1), 1, 2, 4, 8),
        ("A", december_date(2), 1, 4, 8, 16),
    ]
    assert_rows_equal(edits.views_around_edits(spark, data_dir), expected)


def test_views_follow_page_move_and_fall_back_to_previous_page_with_title(
    spark, wiki, any_size
):
    revisions = [
        edit(1, noon_timestamp(2)),
        edit(2, noon_timestamp(4), page_id=2),
        edit(3, noon_timestamp(6), page_id=2, title="B"),
    ]
    pageviews = [
        view("A", noon_timestamp(day), 10**n) for n, day in enumerate([1, 2, 4, 6])
    ] + [view("B", noon_timestamp(9), 5)]
    data_dir = wiki(revisions=revisions, pageviews=pageviews)
    expected = [(None, None, 1, 0), (1, "A", 1010, 0), (2, "B", 105, 100)]
    assert_rows_equal(edits.views_across_moves(spark, data_dir), expected)


def test_pageview_spikes(spark, wiki):
    pageviews = [
        view("A", noon_timestamp(1), 70),
        view("A", noon_timestamp(8), 50),
        view("B", noon_timestamp(7), 71),
        view("B", noon_timestamp(8), 50),
    ]
    pageviews += [
        view("C", noon_timestamp(9), 49),
        view("D", noon_timestamp(9), 60),
        view("E", noon_timestamp(9), 999, agent="spider"),
    ]
    expected = [
        ("A", december_date(8), 50, 70, 5.0),
        ("D", december_date(9), 60, 0, None),
    ]
    assert_rows_equal(
        traffic.detect_pageview_spikes(spark, wiki(pageviews=pageviews)), expected
    )


def test_monthly_trending_report_for_selected_project(spark, wiki):
    pageviews = [
        view(title, noon_timestamp(1), views)
        for title, views in zip("XBAYCC", [9, 5, 5, 4, 1, 2])
    ]
    data_dir = wiki(
        pageviews=pageviews, dump_records=make_dump_records(*map(page, "AABC"))
    )
    expected = [
        (december_date(1), *row)
        for row in [(1, 2, "A", 5), (2, 3, "B", 5), (3, 5, "C", 3)]
    ]
    assert_rows_equal(
        traffic.monthly_trending_report(spark, data_dir, ViewScope("simple.pedia")),
        expected,
    )


def test_quantiles_return_observed_totals_without_precision_loss(spark, wiki):
    large_count = 2**53 + 1
    data_dir = wiki(
        pageviews=[
            view("A", noon_timestamp(1), 3),
            view("B", noon_timestamp(1), large_count),
        ]
    )
    assert_rows_equal(
        traffic.approx_view_quantiles(spark, data_dir),
        [("simple.pedia", december_date(1), 2, 3, large_count, large_count)],
    )


def test_streaks_and_rank_changes(spark, wiki):
    data_dir = wiki(
        top_responses=make_top_list_responses({1: "ABCD", 2: "BACEB", 4: "A"})
    )
    streaks = [
        ("A", 1, 2, 1),
        ("A", 4, 4, 1),
        ("B", 1, 2, 1),
        ("C", 1, 2, 3),
        ("D", 1, 1, 4),
        ("E", 2, 2, 4),
    ]
    expected = [
        (title, december_date(start), december_date(end), end - start + 1, best_rank)
        for title, start, end, best_rank in streaks
    ]
    assert_rows_equal(
        trending.trending_streaks(spark, data_dir).drop("project", "access"), expected
    )
    rank_changes = [("A", 2, 1, "down"), ("B", 1, 2, "up"), ("C", 3, 3, "same")]
    rank_changes += [("D", None, 4, "left"), ("E", 4, None, "entered")]
    assert_rows_equal(
        trending.trending_rank_changes(spark, data_dir),
        [(december_date(2), *change) for change in rank_changes],
    )


def test_topic_engagement(spark, wiki):
    data_dir = wiki(
        title_lines=[
            {"title": title}
            for title in ("Paint 1", "Paint 2", "Paint 3", "Paint 3", "Other")
        ],
        token_vectors=[{"token": "paint", "vector": [1.0]}],
        topic_labels=[
            {"label": "law", "pos": 1, "vector": [0.0]},
            {"label": "art", "pos": 2, "vector": [1.0]},
        ],
        pageviews=[
            view("Paint 2", noon_timestamp(1), 10),
            view("Paint 3", noon_timestamp(1), 20),
        ],
        revisions=[
            edit(n, noon_timestamp(1), title=f"Paint {number}")
            for n, number in enumerate([2, 2, 3])
        ],
    )
    expected = [("art", 3, 10.0, 1.0, 0.5), ("uncategorized", 1, 0.0, 0.0, None)]
    assert_rows_equal(topics.topic_engagement(spark, data_dir), expected)


def test_wanted_pages_orphan_pages_and_wikitext_categories(spark, wiki):
    texts = {
        "A": "[[B]] [[Gone]] [[Gone|twice]] [[A]]",
        "B": "[[Gone]] [[Category:Y_z]] [[Category:X|key]]",
    }
    pages = make_dump_records(
        *(page(title, text=text) for title, text in texts.items()), page("Category:X")
    )
    data_dir = wiki(
        dump_records=pages,
        pageviews=[view("Gone", noon_timestamp(1), 4), view("A", noon_timestamp(1), 6)],
    )
    assert_rows_equal(
        dump.wanted_pages(spark, data_dir), [("Gone", 2, 4), ("Category:Y z", 1, 0)]
    )
    assert_rows_equal(dump.orphan_pages(spark, data_dir), [("A", 6)])
    expected_categories = [
        ("A", "[]"),
        ("B", "['Category:Y z', 'Category:X']"),
        ("Category:X", "[]"),
    ]
    assert_rows_equal(dump.dump_categories(spark, data_dir), expected_categories)


def test_dump_completeness(spark, wiki):
    dump_records = make_dump_records(
        *(page("A", page_id, timestamp="2024-11-10T12:00:00Z") for page_id in (1, 2))
    )
    revisions = [
        edit(1, noon_timestamp(10, 11)),
        edit(2, noon_timestamp(5)),
        edit(3, noon_timestamp(11, 11), 2, "B"),
        edit(4, noon_timestamp(1, 11), 3, "C"),
    ]
    expected = [
        (2, "B", "outdated", noon_timestamp(11, 11), noon_timestamp(10, 11)),
        (3, "C", "missing", noon_timestamp(1, 11), None),
    ]
    assert_rows_equal(
        dump.dump_completeness(
            spark, wiki(dump_records=dump_records, revisions=revisions)
        ),
        expected,
    )


def test_view_count_audit(spark, wiki):
    base_response = {
        "kind": "pageviews",
        "fetched_at": noon_timestamp(31),
        "body": '{"items":[{"views":7}]}',
    }
    statuses = enumerate(zip("ABC", [200, 200, 500]))
    responses = [
        base_response | {"response_id": n, "title": title, "status": status}
        for n, (title, status) in statuses
    ]
    data_dir = wiki(
        title_responses=responses,
        pageviews=[
            view("A", noon_timestamp(1), 9),
            view("A", noon_timestamp(1, 11), 50),
        ],
    )
    assert_rows_equal(
        traffic.view_count_audit(spark, data_dir), [("A", 7, 9, -2), ("B", 7, 0, 7)]
    )


def test_incremental_load_includes_late_rows_with_earlier_received_at(
    spark, wiki, folder
):
    def load_total_views(*arrivals):
        rows = [
            view("A", noon_timestamp(1), views, received_at=noon_timestamp(day))
            for day, views in arrivals
        ]
        return (
            loads.pageview_daily_load(spark, wiki(pageviews=rows), folder).first().views
        )

    assert load_total_views((2, 1)) == 1
    assert load_total_views((2, 1), (2, 10), (3, 100)) == 111
    assert load_total_views((2, 1), (2, 10), (3, 100), (1, 1000), (1, None)) == 1111


def test_second_dump_upserts_pages_into_existing_snapshot(spark, wiki, folder):
    loads.page_snapshot_upsert(
        spark, wiki(dump_records=make_dump_records(page("A", 1)), revisions=[]), folder
    )
    second_dump = make_dump_records(
        page("Moved", 1, timestamp="2024-12-30T00:00:00Z"), page("B", 2)
    )
    snapshot_df = loads.page_snapshot_upsert(
        spark, wiki(dump_records=second_dump), folder
    )
    assert_rows_equal(snapshot_df.select("page_id", "title"), [(1, "Moved"), (2, "B")])
