"""Tests comparing catalog queries with their DuckDB SQL and checking their physical plans."""

import re

import pytest

from tests.support import assert_matches_sql, get_physical_plan, settings
from wikisift.plans.catalog import all_queries
from wikisift.plans.sql import load_equivalent_sql

QUERIES = all_queries()
REFERENCE_SQL = load_equivalent_sql()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_sql(spark, tiny_wiki, name):
    assert_matches_sql(QUERIES[name](spark, tiny_wiki), tiny_wiki, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_large_input_path_matches_sql_on_edge_cases(spark, odd_wiki, as_if_large, name):
    assert_matches_sql(QUERIES[name](spark, odd_wiki), odd_wiki, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_runs_on_empty_tables(spark, empty_wiki, name):
    expected_counts = {
        "category_depths": 1,
        "topic_accuracy": 4,
        "topic_score_calibration": 1,
    }
    assert len(QUERIES[name](spark, empty_wiki).collect()) == expected_counts.get(
        name, 0
    )


@pytest.fixture
def plan_of(spark, tiny_wiki):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, tiny_wiki))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("pageview_totals")
    assert "EqualTo(project,simple.pedia), GreaterThanOrEqual(dt,2024-12-01)" in plan
    assert (
        "ReadSchema: struct<project:string,title:string,dt:date,views:bigint>" in plan
    )


def test_records_are_parsed_once_with_pruned_schema(plan_of):
    plan = plan_of("stale_popular_pages")
    assert plan.count("from_xml") == 1
    assert "StructField(text," not in plan


def test_response_bodies_are_parsed_once_before_shuffle(plan_of):
    plan = plan_of("category_lists")
    assert plan.count("from_json") == 1
    assert plan.index("Exchange") < plan.index("from_json")


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit.*100, Partial", plan_of("top_articles_by_day"))


def test_labelling_shuffles_titles_once_without_python_udfs(plan_of):
    plan = plan_of("top_label")
    assert plan.count("Exchange hashpartitioning(title") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
