"""End-to-end tests for the command-line interface."""

from unittest.mock import patch

from tests.support import assert_rows_equal, page, write_chunk
from wikisift import cli
from wikisift.jobs.labelling import load_categorized
from wikisift.sources.service import Response
from wikisift.streaming.titles import DumpTitles


def test_pipeline_from_dump_to_titles_topics_and_reports(spark, tiny_wiki, tmp_path):
    def run_cli(command):
        assert cli.main(command.format(d=tmp_path).split(), spark) == 0

    def fake_transport(_):
        return Response(200, '{"items":[{"views":3}]}')

    write_chunk(tmp_path / "dump", "a", [page("1984")])
    run_cli("titles {d}/dump {d}/titles")
    run_cli(f"categorize {{d}}/titles {{d}}/csv --vectors {tiny_wiki}")
    with patch.object(cli, "HttpTransport", lambda: fake_transport):
        run_cli("crawl {d}/titles {d}/log --kinds pageviews --user-agent tests")
        run_cli("report {d}/titles {d}/reports --user-agent tests")
    run_cli("preview {d}/dump/*.bz2")
    run_cli("edit-log {d}/dump/*.bz2 {d}/edits --mode FAILFAST")
    run_cli(f"split {{d}}/dump {{d}}/split --vectors {tiny_wiki}")
    run_cli("insights {d}/dump {d}/insights --title-responses {d}/log --only pageviews")
    run_cli("stream dump-titles {d}/dump {d}/stream")

    assert_rows_equal(
        load_categorized(spark, f"{tmp_path}/csv"), [("1984", "uncategorized", None)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/insights/pageviews"), [("1984", 3)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/reports/pageviews"), [("1984", 3)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/edits").select("title", "pos"), [("1984", 1)]
    )
    assert len(list(tmp_path.glob("split/topics/topic=uncategorized/*.xml.bz2"))) == 1
    assert_rows_equal(DumpTitles(spark, f"{tmp_path}/stream").read(), [["1984"]])


def test_missing_dump_exits_with_error_message(spark, tmp_path, folder, capsys):
    assert cli.main(["titles", f"{tmp_path}/chunks", folder], spark) == 1
    assert "No dump folder" in capsys.readouterr().err


def test_query_prints_or_writes_results(spark, tiny_wiki, tmp_path, folder, capsys):
    cli.main(["query", "first_n", tiny_wiki], spark)
    assert "Front Page" in capsys.readouterr().out
    storage_dir = f"{tmp_path}/kept"
    cli.main(
        [
            "query",
            "fetch_backlog",
            tiny_wiki,
            "--output",
            folder,
            "--keep-in",
            storage_dir,
        ],
        spark,
    )
    assert_rows_equal(spark.read.parquet(folder), spark.read.parquet(storage_dir))


def test_query_filters_by_project_and_date_range(spark, tiny_wiki, folder):
    options = [
        "--project",
        "en.pedia",
        "--start",
        "2024-11-03",
        "--end",
        "2024-11-04",
        "--output",
        folder,
    ]
    cli.main(["query", "pageview_slice", tiny_wiki, *options], spark)
    result_df = (
        spark.read.parquet(folder)
        .selectExpr("project", "access", "day(dt)", "month(dt)")
        .distinct()
    )
    assert_rows_equal(
        result_df, [("en.pedia", "mobile-web", day, 11) for day in (3, 4)]
    )
