"""Tests for streaming jobs on handwritten input, restarting for every batch and once mid-batch."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import (
    assert_rows_equal,
    page,
    parquet_writes,
    settings,
    stop_at_commit,
    table,
    write_chunk,
)
from wikisift.sources.dumps import stream_dump
from wikisift.sources.tables import stream_table
from wikisift.streaming.crawl import FetchHealthMonitor, TitleInsights
from wikisift.streaming.edits import EditSessions, PageEditCounts
from wikisift.streaming.exposure import EditExposure
from wikisift.streaming.titles import DumpTitles, NewPageTopics
from wikisift.streaming.traffic import HourlyViews, LiveTopTitles
from wikisift.topics.models import TokenModel

DAY = date(2024, 3, 10)


@pytest.fixture(autouse=True)
def few_partitions_and_a_skipped_hour(spark):
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with settings(spark, conf):
        yield


def at(minutes):
    return datetime(2024, 3, 10) + timedelta(minutes=minutes)


def edit(revid, minute, page_id=1, title="A", user=1, parentid=None, delay=0):
    return "revisions", {
        "revid": revid,
        "parentid": parentid,
        "page_id": page_id,
        "title": title,
        "ts": at(minute),
        "contributor": (None, user),
        "received_at": at(minute + delay),
    }


def view(minute, views, title="A", project="simple.pedia", delay=0):
    time_fields = {
        "dt": at(minute).date(),
        "ts": at(minute),
        "received_at": at(minute + delay),
    }
    return (
        "pageviews",
        {"project": project, "access": "desktop", "title": title, "views": views}
        | time_fields,
    )


def response(response_id, minute, status, body=None, kind="pageviews", title="A"):
    base_fields = {
        "response_id": response_id,
        "kind": kind,
        "title": title,
        "fetched_at": at(minute),
    }
    return "title_responses", base_fields | {"status": status, "body": body}


@pytest.fixture
def feed(spark, tmp_path, folder):
    """Return a function that runs a job batch by batch, failing the second batch once at commit `stop_at`."""

    def run(job_factory, table_names, batches, *args, stop_at=1):
        def process_available():
            streams = [
                stream_table(spark, f"{tmp_path}/{name}", name) for name in table_names
            ]
            job_factory(spark, folder).start(*streams, *args).awaitTermination()

        for batch_id, batch in enumerate(batches):
            for name in table_names:
                batch_df = table(
                    spark, name, [row for target, row in batch if target == name]
                )
                batch_df.repartition(2).write.mode("append").parquet(
                    f"{tmp_path}/{name}"
                )
            if batch_id == 1:
                with stop_at_commit(stop_at):
                    process_available()
            process_available()
        return job_factory(spark, folder)

    return run


def test_dump_titles_are_written_once_when_committed_batch_is_replayed(
    spark, tmp_path, folder
):
    def process_available():
        DumpTitles(spark, folder).start(
            stream_dump(spark, dump_dir, files_per_batch=1)
        ).awaitTermination()

    # The record with an unescaped ampersand is intentionally malformed.
    dump_dir = write_chunk(
        tmp_path / "dump", "a", [page("A"), page("A"), page(""), page("&")]
    )
    process_available()
    for commit_file in Path(folder, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    write_chunk(dump_dir, "b", [page("A"), page("a")])
    write_chunk(dump_dir, "c", [page("a"), page(" A")])
    process_available()
    assert_rows_equal(DumpTitles(spark, folder).read(), [["A"], ["a"], [" A"]])


def test_new_pages_are_labelled_once(spark, feed):
    weights_df = spark.createDataFrame(
        [("a", [0.0, 0.0])], "token string, logits array<double>"
    )
    batches = [
        [edit(1, 0), edit(1, 0), edit(2, 1, parentid=1)],
        [edit(1, 0), edit(3, -9000, 2, "7")],
    ]
    job = feed(
        NewPageTopics, ["revisions"], batches, TokenModel(["art", "law"], weights_df)
    )
    assert_rows_equal(
        job.read(), [(1, 1, "A", "art (0.50)"), (3, 2, "7", "uncategorized")]
    )


def test_response_updates_only_the_column_for_its_kind(feed):
    batches = [
        [
            response(1, 5, 200, '{"items":[{"views":7}]}'),
            response(2, 5, 200, "{}", "categories", "B"),
        ],
        [response(3, 1, 500), response(4, 9, 200, "{}", "categories")],
        [
            response(5, 5, None, kind="categories", title="B"),
            response(6, 0, 200, "{}", "other", "C"),
        ],
    ]
    expected = [("A", 7, 0, None), ("B", None, None, None), ("C", None, None, None)]
    assert_rows_equal(
        feed(TitleInsights, ["title_responses"], batches).read(), expected
    )


def test_late_failures_trigger_alert(feed):
    batches = [
        [
            response(1, 150, 200, "{}"),
            response(2, 164, 200, "[]"),
            response(3, 165, 200, "{}"),
        ],
        [response(4, 150, None), response(5, 151, 429), response(6, 152, 503)],
    ]
    expected = [
        (105, 5, 3, 1, 1, True),
        *((start, 6, 3, 1, 1, True) for start in (120, 135, 150)),
        (165, 1, 0, 0, 0, False),
    ]
    job = feed(FetchHealthMonitor, ["title_responses"], batches)
    assert_rows_equal(
        job.read(), [("pageviews", at(start), *metrics) for start, *metrics in expected]
    )


def test_hourly_views_store_late_rows_separately(feed):
    batches = [
        [
            view(120, 1),
            view(120, 1),
            view(179, 10, delay=120),
            view(180, None),
            view(180, 5, None),
        ],
        [view(130, 100, delay=121), view(240, 0, delay=9000)],
        [],
    ]
    job = feed(HourlyViews, ["pageviews"], batches, stop_at=2)
    assert_rows_equal(
        job.read().drop("project", "access"),
        [(at(120), 12, 100, 1), (at(240), 0, 0, 1)],
    )
    assert_rows_equal(job.late_rows.read().select("views"), [[100], [0]])


def test_title_reenters_top_k_with_cumulative_views(spark, feed):
    def make_views(**counts):
        return [view(0, count, title, "en.pedia") for title, count in counts.items()]

    titles_df = spark.createDataFrame([["A"], ["A"], ["B"], ["C"]], "title string")
    batches = [
        make_views(A=3, B=4, Unwritten=99),
        make_views(C=5) + [view(0, 99, "B")],
        make_views(A=2),
    ]
    job = feed(
        lambda *args: LiveTopTitles(*args, k=2),
        ["pageviews"],
        batches,
        titles_df,
        stop_at=2,
    )
    assert_rows_equal(job.read(), [(DAY, 1, "A", 5), (DAY, 2, "C", 5)])


def test_top_titles_are_ranked_without_rereading_new_totals(spark, feed):
    titles_df = spark.createDataFrame([["A"]], "title string")
    with parquet_writes() as written_dfs:
        job = feed(
            LiveTopTitles, ["pageviews"], [[view(0, 3, "A", "en.pedia")]], titles_df
        )
    (ranked_df,) = (df for df in written_dfs if "rank" in df.columns)
    assert not any("/totals/" in file for file in ranked_df.inputFiles())
    assert_rows_equal(job.read(), [(DAY, 1, "A", 3)])


def test_top_titles_skip_nulls_and_sum_duplicate_and_negative_counts(spark, feed):
    def make_views(*counts):
        return [view(0, count, title, "en.pedia") for title, count in counts]

    titles_df = spark.createDataFrame(
        [["A"], ["B"], ["C"], [""], [None]], "title string"
    )
    null_date_view = "pageviews", view(0, 99, "A", "en.pedia")[1] | {"dt": None}
    batches = [
        [
            *make_views(
                ("A", 4), ("A", 4), ("B", 5), ("B", None), (None, 99), ("", 99)
            ),
            null_date_view,
        ],
        [*make_views(("C", 2)), null_date_view],
        [],
        make_views(("B", -4)),
    ]
    job = feed(
        lambda *args: LiveTopTitles(*args, k=2), ["pageviews"], batches, titles_df
    )
    assert_rows_equal(job.read(), [(DAY, 1, "A", 8), (DAY, 2, "C", 2)])


def test_edit_counts_include_late_edits_and_ignore_duplicates(feed):
    batches = [
        [edit(5, 0), edit(3, 150, title="Moved")],
        [edit(9, -90_000, title="Old"), edit(5, 0)],
    ]
    assert_rows_equal(
        feed(PageEditCounts, ["revisions"], batches).read(),
        [(1, "Moved", 3, 3, at(150))],
    )


def test_running_stream_is_readable_between_batches_and_across_compaction(
    spark, tmp_path, folder
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = PageEditCounts(spark, folder)
    query = job.start(
        stream_table(spark, str(input_dir), "revisions"), every="100 milliseconds"
    )
    try:
        for revid in range(1, 10):
            table(spark, "revisions", [edit(revid, revid)[1]]).coalesce(
                1
            ).write.parquet(str(input_dir), "append")
            # Wait twice: the first call may return based on a directory listing started before the file existed.
            for _ in range(2):
                query.processAllAvailable()
            assert_rows_equal(job.read(), [(1, "A", revid, revid, at(revid))])
    finally:
        query.stop()


def test_late_edits_extend_and_merge_sessions(feed):
    batches = [
        [
            edit(1, 100),
            edit(2, 160),
            edit(3, 190.5),
            edit(4, 100, user=None),
            edit(5, 130, user=2),
        ],
        [edit(6, 130, page_id=2), edit(1, 100)],
        [edit(7, 70, page_id=2)],
    ]
    expected = [
        (1, at(70), at(160), 4, 2),
        (1, at(190.5), at(190.5), 1, 1),
        (2, at(130), at(130), 1, 1),
    ]
    assert_rows_equal(
        feed(EditSessions, ["revisions"], batches, stop_at=2).read(), expected
    )


def test_multi_day_session_counts_all_edits(feed):
    bot_edits = [edit(n, 30 * n, page_id=n % 7) for n in range(150)]
    job = feed(
        EditSessions, ["revisions"], [bot_edits[:10], bot_edits[11:], bot_edits[5:20]]
    )
    assert_rows_equal(job.read(), [(1, at(0), at(30 * 149), 150, 7)])
    assert all("/sessions/" in file for file in job.read().inputFiles())


@contextmanager
def unreadable(folder, pattern):
    """Temporarily corrupt the matching Parquet files so that reading any of them fails the job."""
    original_contents = {
        file: file.read_bytes() for file in Path(folder).glob(f"{pattern}/*.parquet")
    }
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"not Parquet")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_edit_sessions_prune_unrelated_date_partitions(feed, folder):
    week = 7 * 24 * 60
    feed(EditSessions, ["revisions"], [[edit(1, 600), edit(2, week + 600)]])
    with unreadable(folder, f"**/dt={DAY}"):
        job = feed(EditSessions, ["revisions"], [[edit(3, week + 610), edit(4, -week)]])
    expected = [(at(600), 1), (at(week + 600), 2), (at(-week), 1)]
    assert_rows_equal(job.read().select("start_ts", "edits"), expected)


def test_top_titles_prune_date_partitions_and_read_dump_only_when_needed(
    spark, feed, folder
):
    def process_views(*counts):
        batch = [
            view(minute, views, title, "en.pedia") for minute, title, views in counts
        ]
        return feed(
            lambda *args: LiveTopTitles(*args, k=1), ["pageviews"], [batch], titles_df
        )

    titles_df = spark.createDataFrame([["A"], ["B"]], "title string")
    next_day = 24 * 60
    process_views((0, "A", 1), (next_day, "A", 5), (next_day, "Unwritten", 9))
    with unreadable(folder, f"**/dt={DAY}"):
        with unreadable(folder, "dump_titles/**"):
            process_views(
                (next_day, "A", 1), (next_day, "B", 4), (next_day, "Unwritten", 9)
            )
        job = process_views((next_day, "B", 4))
    assert_rows_equal(job.read(), [(DAY, 1, "A", 1), (at(next_day).date(), 1, "B", 8)])


def test_edits_join_views_regardless_of_arrival_order(feed):
    batches = [
        [
            edit(1, 150),
            view(149, 1),
            view(150, 2),
            view(9000, 1),
            edit(4, 150, delay=121),
        ],
        [
            view(209, 4),
            view(209, 4),
            view(210, 16),
            view(160, 32, delay=121),
            view(160, 64, "B"),
        ],
        [edit(2, 180), edit(1, 150), edit(3, 500)],
    ]
    job = feed(EditExposure, ["revisions", "pageviews"], batches, stop_at=2)
    assert_rows_equal(job.read(), [(1, "A", at(150), 3, 10), (2, "A", at(180), 3, 24)])


def test_edit_exposure_reads_each_batch_once(spark, tmp_path, folder):
    rows = [edit(1, 150), view(150, 2), view(160, 3)]
    streams = []
    for name in ("revisions", "pageviews"):
        table(
            spark, name, [row for target, row in rows if target == name]
        ).write.parquet(f"{tmp_path}/{name}")
        streams.append(stream_table(spark, f"{tmp_path}/{name}", name))
    job = EditExposure(spark, folder)
    query = job.start(*streams)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(rows)
    assert_rows_equal(job.read(), [(1, "A", at(150), 2, 5)])


def test_edits_join_views_across_midnight_with_nulls_and_duplicates(feed):
    midnight = 24 * 60
    null_ts_edit = "revisions", edit(3, 0)[1] | {"ts": None}
    batches = [
        [
            edit(1, midnight - 10),
            edit(1, midnight - 10),
            edit(2, midnight - 10, title=None),
            null_ts_edit,
        ],
        [],
        [
            view(midnight + 5, 2),
            view(midnight + 5, 2),
            view(midnight + 5, None),
            view(midnight + 5, 8, None),
        ],
        [edit(4, 3 * midnight, title=""), view(3 * midnight, 0, "")],
    ]
    job = feed(EditExposure, ["revisions", "pageviews"], batches)
    assert_rows_equal(
        job.read(), [(1, "A", at(midnight - 10), 2, 4), (4, "", at(3 * midnight), 1, 0)]
    )
