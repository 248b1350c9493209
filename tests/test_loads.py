"""Tests for stored tables and the jobs that merge batches into them."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from tests.support import assert_matches_sql, assert_rows_equal, stop_at_commit
from wikisift.jobs.crawl import ResponseStore
from wikisift.jobs.loads import DailyViews, PageSnapshot
from wikisift.plans.sql import load_equivalent_sql
from wikisift.sources import filesystem
from wikisift.sources.scratch import discard, materialize, get_shared_folder
from wikisift.sources.stored_tables import (
    AppendTable,
    AggregatingTable,
    DailyAppendTable,
    UpsertTable,
)
from wikisift.sources.tables import split_into_batches, read_table, read_tables

REFERENCE_SQL = load_equivalent_sql()


def test_scratch_tables_are_written_to_shared_folder(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_discard_deletes_only_scratch_tables(spark, odd_wiki):
    source_df = read_table(spark, odd_wiki, "title_lines")
    scratch_df = materialize(source_df)
    files = [
        Path(df.inputFiles()[0].removeprefix("file:")) for df in (source_df, scratch_df)
    ]
    discard(source_df, scratch_df)
    assert [file.exists() for file in files] == [True, False]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_upsert_table_upserts_deletes_and_compacts(spark, folder):
    def open_table():
        return UpsertTable(spark, folder, "key int, value string", ["key"], fan_in=2)

    steps = [
        ({1: "a", 2: "b"}, []),
        ({2: None}, [1, 9]),
        ({1: "c"}, []),
        ({3: "d"}, [2]),
        ({}, [3]),
    ]
    expected = {}
    assert open_table().read().isEmpty()
    for step, (upserts, deletes) in enumerate(steps):
        upserts_df = spark.createDataFrame(upserts.items(), "key int, value string")
        deletes_df = spark.createDataFrame([[key] for key in deletes], "key int")
        open_table().upsert(f"step-{step}", upserts_df, deletes_df)
        open_table().upsert("step-0", upserts_df.selectExpr("7 AS key", "value"))
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert_rows_equal(open_table().read(), expected.items())
    assert len(open_table().unused_folders()) == 5


def test_aggregating_table_sums_across_compactions(spark, folder):
    def sum_by_id(df):
        return df.groupBy("id").sum("n").toDF("id", "n")

    for size in (1, 2, 3, 3, 4, 1):
        table = AggregatingTable(
            spark, folder, "id bigint, n bigint", sum_by_id, fan_in=3
        )
        table.upsert(f"size-{size}", spark.range(size).selectExpr("id", "1 AS n"))
    assert_rows_equal(table.read(), [(0, 4), (1, 3), (2, 2), (3, 1)])
    assert len(table.unused_folders()) == 3


def test_append_and_read_returns_only_batch_rows_after_compaction_or_replay(
    spark, folder
):
    table = DailyAppendTable(spark, folder, "id bigint, dt date", fan_in=2)
    for batch_id in (0, 1, 1):
        batch_df = spark.range(batch_id, batch_id + 1).selectExpr(
            "DATE '2024-03-10' AS dt", "id"
        )
        assert_rows_equal(
            table.append_and_read(f"batch-{batch_id}", batch_df),
            [(batch_id, date(2024, 3, 10))],
        )
    assert table.read().count() == 2


def test_reopened_table_reads_one_commit_and_few_folders_and_tracks_all_batches(
    spark, folder
):
    table = AppendTable(spark, folder, "id bigint", fan_in=3)
    for batch_id in range(11):
        table.append(
            f"batch/{batch_id}", spark.range(batch_id, batch_id + 1, numPartitions=1)
        )
    with patch.object(
        filesystem, "read_text", wraps=filesystem.read_text
    ) as read_text_spy:
        reopened = AppendTable(spark, folder, "id bigint", fan_in=3)
        assert [f"batch/{batch_id}" in reopened for batch_id in range(12)] == [
            True
        ] * 11 + [False]
    assert read_text_spy.call_count == 1
    assert_rows_equal(reopened.read(), spark.range(11))
    assert len({Path(file).parent for file in reopened.read().inputFiles()}) == 3


def test_date_partitions_are_compacted_independently(spark, folder):
    table = AppendTable(spark, folder, "n int, dt date", by_day=True, fan_in=2)
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    table.append(
        "both", spark.createDataFrame([(1, first_day), (2, second_day)], table.schema)
    )
    first_day_files = table.read([first_day]).inputFiles()
    table.append("second", spark.createDataFrame([(3, second_day)], table.schema))
    assert table.read([first_day]).inputFiles() == first_day_files
    assert len(table.read([second_day]).inputFiles()) == 1
    assert_rows_equal(table.read(), [(1, first_day), (2, second_day), (3, second_day)])


def test_concurrent_writer_is_rejected(spark, folder):
    first_writer, second_writer = (
        UpsertTable(spark, folder, "id bigint", ["id"]) for _ in range(2)
    )
    first_writer.upsert("one", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.upsert("other", spark.range(2))


def test_page_snapshot_handles_out_of_order_replayed_and_interrupted_batches(
    spark, odd_wiki, folder
):
    records_df, revisions_df = read_tables(spark, odd_wiki, "dump_records", "revisions")
    early_df, late_df = split_into_batches(
        revisions_df.filter("ts >= '2024-12-01'"), "received_at", 2
    ).values()
    PageSnapshot(spark, folder).merge_edits(late_df)
    rows_before = PageSnapshot(spark, folder).read().collect()
    with stop_at_commit(1):
        PageSnapshot(spark, folder).merge_dump(records_df)

    snapshot = PageSnapshot(spark, folder)
    assert_rows_equal(snapshot.read(), rows_before)
    snapshot.merge_dump(records_df)
    snapshot.merge_edits(early_df)
    snapshot.merge_edits(early_df)
    assert_matches_sql(snapshot.read(), odd_wiki, REFERENCE_SQL["page_snapshot_upsert"])


def test_response_store_deduplicates_attempts_across_overlapping_batches(
    spark, odd_wiki, folder
):
    responses_df = read_table(spark, odd_wiki, "title_responses")
    ResponseStore(spark, folder).merge(responses_df.filter("response_id >= 300"))
    with stop_at_commit(2):
        ResponseStore(spark, folder).merge(responses_df.filter("response_id < 200"))
    for batch_df in (
        responses_df.filter("response_id < 400"),
        responses_df.limit(0),
        responses_df,
    ):
        ResponseStore(spark, folder).merge(batch_df)
    assert_matches_sql(
        ResponseStore(spark, folder).read(),
        odd_wiki,
        REFERENCE_SQL["response_store_upsert"],
    )


def test_daily_views_load_updates_only_affected_partitions(spark, odd_wiki, folder):
    pageviews_df = read_table(spark, odd_wiki, "pageviews")
    is_late = "dt = '2024-12-01' AND access = 'desktop'"
    job = DailyViews(spark, folder)
    job.load("on time", pageviews_df.filter(f"NOT ({is_late})"))
    files_before = set(job.facts.read().inputFiles())
    for _ in range(2):
        job.load("late", pageviews_df.filter(is_late))

    changed_files = files_before ^ set(job.facts.read().inputFiles())
    assert {Path(file).parent.name for file in changed_files} == {"dt=2024-12-01"}
    assert job.facts.read([date(1999, 1, 1)]).isEmpty()
    assert_matches_sql(job.facts.read(), odd_wiki, REFERENCE_SQL["pageview_daily_load"])


def test_daily_views_resume_after_failure_with_different_batch_boundaries(
    spark, odd_wiki, folder
):
    pageviews_df = read_table(spark, odd_wiki, "pageviews")
    with stop_at_commit(4):
        DailyViews(spark, folder).catch_up(pageviews_df, batches=2)
    for num_batches in (3, 1):
        job = DailyViews(spark, folder)
        job.catch_up(pageviews_df, num_batches)
    assert_matches_sql(job.facts.read(), odd_wiki, REFERENCE_SQL["pageview_daily_load"])
    rejected_df = pageviews_df.filter("(title != '' AND views >= 0) IS NOT TRUE")
    assert_rows_equal(job.quarantine().drop("reason"), rejected_df)
