"""Tests that compare the approximate queries with exact counts."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tests.support import assert_rows_equal, run_sql
from wikisift.analytics import estimates
from wikisift.plans import categories, traffic
from wikisift.plans.sql import load_equivalent_sql

REFERENCE_SQL = load_equivalent_sql()
VIEWED_ROWS_SQL = "(SELECT * FROM pageviews WHERE title IS NOT NULL AND views > 0)"


@pytest.fixture(params=["small_wiki", "odd_wiki"])
def wiki(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, num_key_columns):
    return {tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in rows}


def test_approx_distinct_titles_per_day_and_week(spark, wiki):
    _, exact_rows = run_sql(
        wiki,
        f"""SELECT d.project, d.dt, count(DISTINCT title) FILTER (v.dt = d.dt), count(DISTINCT title)
            FROM (SELECT DISTINCT project, dt FROM {VIEWED_ROWS_SQL}) d
            JOIN {VIEWED_ROWS_SQL} v ON v.project = d.project AND v.dt BETWEEN d.dt - 6 AND d.dt GROUP BY ALL""",
    )
    actual = index_by_key(traffic.approx_distinct_titles(spark, wiki).collect(), 2)
    assert actual == {
        key: pytest.approx(n, rel=0.05, abs=2)
        for key, n in index_by_key(exact_rows, 2).items()
    }


def test_large_sketches_are_accurate_and_ignore_duplicates_and_row_order(spark):
    views_df = spark.range(300_000, numPartitions=1).selectExpr(
        "'p' AS project",
        "DATE '2024-12-01' + int(log(3, id + 1)) AS dt",
        "string(id) AS title",
        "1 AS views",
    )
    sketches_df = estimates.build_daily_title_sketches(views_df)
    duplicate_sketches_df = estimates.build_daily_title_sketches(
        views_df.union(views_df).repartition(5)
    )
    assert_rows_equal(
        estimates.estimate_distinct_titles_by_day(duplicate_sketches_df),
        estimates.estimate_distinct_titles_by_day(sketches_df),
    )
    monthly_df = estimates.estimate_distinct_titles_between(
        sketches_df, date(2024, 12, 1), date(2024, 12, 31)
    )
    assert monthly_df.first().titles == pytest.approx(300_000, rel=0.03)


def test_approx_editors_per_category(spark, wiki):
    _, exact_rows = run_sql(
        wiki,
        f"""SELECT category, count(DISTINCT title), count(DISTINCT contributor.id)
            FROM ({REFERENCE_SQL["category_lists"]}) LEFT JOIN revisions USING (title)
            WHERE state = 'listed' GROUP BY category""",
    )
    actual = index_by_key(categories.approx_category_editors(spark, wiki).collect(), 1)
    assert actual == {
        (name,): (title_count, pytest.approx(editor_count, rel=0.05))
        for name, title_count, editor_count in exact_rows
    }


def test_approx_top_titles_finds_heavy_hitters(spark, wiki):
    _, exact_rows = run_sql(
        wiki,
        f"""SELECT project, title, sum(views), sum(sum(views)) OVER (PARTITION BY project)
            FROM {VIEWED_ROWS_SQL} GROUP BY project, title""",
    )
    actual = index_by_key(traffic.approx_top_titles(spark, wiki).collect(), 2)
    for key, (views, total) in index_by_key(exact_rows, 2).items():
        if key in actual:
            assert views >= 0.004 * total
            assert actual.pop(key) == (pytest.approx(views, abs=0.001 * total), total)
        else:
            assert views < 0.005 * total
    assert not actual


@pytest.mark.parametrize("wiki", ["medium_wiki", "odd_wiki"], indirect=True)
def test_approx_view_quantiles_are_within_rank_error(spark, wiki):
    _, exact_rows = run_sql(
        wiki,
        """SELECT project, month, list(total ORDER BY total)
           FROM (SELECT project, date_trunc('month', dt)::DATE AS month, title, sum(views) AS total
                 FROM pageviews WHERE title IS NOT NULL AND views IS NOT NULL GROUP BY ALL) GROUP BY ALL""",
    )
    actual = index_by_key(traffic.approx_view_quantiles(spark, wiki).collect(), 2)
    assert len(actual) == len(exact_rows)
    for project, month, view_totals in exact_rows:
        title_count, *quantiles = actual[project, month]
        assert title_count == len(view_totals)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in view_totals
            assert bisect_left(view_totals, value) / title_count <= probability + 0.002
            assert bisect_right(view_totals, value) / title_count >= probability - 0.002


def test_approx_dump_membership_matches_exact_result(spark, wiki):
    _, exact_rows = run_sql(
        wiki,
        f"""SELECT title, coalesce(sum(views), 0), (title IN ({REFERENCE_SQL["page_titles"]})) IS TRUE
            FROM pageviews WHERE title <> '' GROUP BY title""",
    )
    assert_rows_equal(traffic.approx_dump_membership(spark, wiki), exact_rows)
