"""Tests for the jobs that read dump files. The malformed records are synthetic."""

import bz2
import random
import re
from datetime import datetime
from itertools import pairwise
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    page,
    parquet_writes,
    settings,
    collect_shuffle_stats,
    sorted_rows,
    stop_at_commit,
    write_chunk,
)
from wikisift.analytics.pages import extract_page_summary
from wikisift.jobs import dumps, insights
from wikisift.jobs.topic_dumps import split_dump_by_topic
from wikisift.sources.dumps import MissingDumpError, read_dump
from wikisift.sources.tables import read_table, read_tables
from wikisift.topics.models import TokenModel

FULL_PAGE = """<page>
  <title>AT&amp;T</title><ns>0</ns><id>1</id><redirect title="Phone" />
  <revision><id>12</id><timestamp>2024-12-01T00:00:00Z</timestamp></revision>
  <revision>
    <id>11</id><parentid>x</parentid><timestamp>2024-11-30T08:15:00Z</timestamp>
    <contributor><username>Ada</username><id>7</id></contributor><minor />
    <comment deleted="deleted" /><model>wikitext</model><format>text/x-wiki</format>
    <text bytes="17" xml:space="preserve"> A &lt;/page&gt; month </text><sha1>abc</sha1>
  </revision>
</page>"""


@pytest.fixture
def dump(tmp_path):
    dump_dir = tmp_path / "dump [1]"
    write_chunk(
        dump_dir, "a", ["<siteinfo>Demo</siteinfo>", FULL_PAGE, page("Bad & worse")]
    )
    write_chunk(
        dump_dir,
        "b 100%+[x]",
        ["<page><title>Cut off", page(" Padded ", "x"), page("", 3)],
    )
    write_chunk(
        dump_dir,
        "c",
        ["<page><id>4</id></page>", page("Front Page", 5), page("Front Page", 6)],
    )
    (dump_dir / "notes.txt").write_text(page("Not in a chunk"))
    return str(dump_dir)


def test_export_titles_lists_every_page_and_overwrites_output(spark, dump, folder):
    for _ in range(2):
        titles_df = dumps.export_titles(spark, dump, folder)
        assert_rows_equal(
            titles_df, [["AT&T"], [" Padded "], [""], ["Front Page"], ["Front Page"]]
        )


def test_missing_dump_raises_and_preserves_existing_output(spark, dump, folder):
    titles_df = dumps.export_titles(spark, dump, folder)
    with pytest.raises(MissingDumpError, match="elsewhere"):
        dumps.export_titles(spark, f"{dump}/elsewhere", folder)
    assert titles_df.count() == 5


def test_dump_path_accepts_directory_file_or_glob_with_any_suffix(
    spark, tmp_path, folder
):
    def export_sorted_titles(dump_path):
        return sorted(
            row.title
            for row in dumps.export_titles(
                spark, f"{tmp_path}/{dump_path}", folder
            ).collect()
        )

    for name in ("packed", "plain"):
        (tmp_path / name).mkdir()
    (tmp_path / "packed" / "articles1.xml-p1p41242.bz2").write_bytes(
        bz2.compress(page("Ranged").encode())
    )
    for name in "ab":
        (tmp_path / "plain" / f"{name}.export").write_text(page(name))
    assert (
        export_sorted_titles("packed")
        == export_sorted_titles("packed/*.bz2")
        == ["Ranged"]
    )
    assert export_sorted_titles("plain/a.export") == ["a"]
    assert export_sorted_titles("pl*/?.export") == ["a", "b"]
    for unmatched_path in ("plain", "plain/*.bz2"):
        with pytest.raises(MissingDumpError):
            export_sorted_titles(unmatched_path)
    assert spark.read.text(folder).count() == 2


def test_page_tags_allow_attributes_and_whitespace_and_names_match_exactly(
    spark, tmp_path
):
    records = [
        '<page lang="en"><title>A</title><pages>3</pages></page>',
        "<page\n><title>B</title></page >",
        '<page note="empty"/>',
        "<page><title>C</title><Title>D</Title><id>1</id><ID>2</ID></page>",
        "<page><title><![CDATA[<B>]]></title><Revision><timestamp>x</timestamp></Revision></page>",
    ]
    dump_path = write_chunk(tmp_path, "a", records)
    assert_rows_equal(read_dump(spark, dump_path).select("xml"), zip(records))
    expected = [(None, "A"), (None, "B"), (None, None), (1, "C"), (None, "<B>")]
    assert_rows_equal(
        dumps.preview_dump(spark, dump_path), [(*row, None) for row in expected]
    )
    assert dumps.preview_dump(spark, dump_path, 2).count() == 2


def test_attribute_names_and_mixed_case_tags_are_case_sensitive(spark, tmp_path):
    records = [
        """<page><redirect title="A > B" Title='C' TITLE="D"/><PageRank>1</PageRank><Pagerank>2</Pagerank></page>""",
        """<page><redirect Title="It's E"/><note Lang="X" lang="Y">Z="Z"></note><!-- <A B="C"> --></page>""",
        f"<page>{'<other>Text</other>' * 100_000}<PageRank>3</PageRank></page>",
    ]
    schema = "redirect struct<_title: string>, PageRank int, note struct<_VALUE: string, _Lang: string>"
    pages_df = dumps.read_pages(spark, write_chunk(tmp_path, "a", records), schema)
    expected = [
        ("A > B", 1, None, None),
        (None, None, 'Z="Z">', "X"),
        (None, 3, None, None),
    ]
    assert_rows_equal(
        pages_df.select("redirect._title", "PageRank", "note.*"), expected
    )


def test_read_pages_uses_custom_schema_and_parse_mode(spark, tmp_path):
    dump_path = write_chunk(
        tmp_path,
        "a",
        [FULL_PAGE, page("B", extra="<Rank>1.5</Rank><rank>2</rank>"), page("&")],
    )
    schema = "title string, Rank double, redirect struct<_title: string>, revision array<struct<id: bigint>>"
    expected = [("AT&T", None, ("Phone",), [(12,), (11,)]), ("B", 1.5, None, [(10,)])]
    assert_rows_equal(
        dumps.read_pages(spark, dump_path, schema), [*expected, (None,) * 4]
    )
    assert_rows_equal(
        dumps.read_pages(spark, dump_path, schema, "DROPMALFORMED"), expected
    )
    with pytest.raises(Exception, match="Malformed record"):
        dumps.read_pages(spark, dump_path, schema, "FAILFAST").count()


def test_whole_file_read_handles_page_tags_in_cdata(spark, tmp_path):
    dump_path = write_chunk(
        tmp_path, "a", [page("<![CDATA[<page></page>]]>"), page("B")]
    )
    assert_rows_equal(
        dumps.read_pages(spark, dump_path, "title string", split_files=False),
        [["<page></page>"], ["B"]],
    )


def test_edit_log_keeps_every_revision(spark, tmp_path, folder):
    dump_path = write_chunk(
        tmp_path / "dump", "a", [FULL_PAGE, page("&"), "<page><id>4</id></page>"]
    )
    first_rev = (1, 12, None, datetime(2024, 12, 1), *[None] * 6)
    second_rev = (
        2,
        11,
        None,
        datetime(2024, 11, 30, 8, 15),
        "Ada",
        7,
        None,
        "",
        "abc",
        17,
    )
    assert_rows_equal(
        dumps.export_edit_log(spark, f"{dump_path}/*", folder),
        [(1, 0, "AT&T", *r) for r in (first_rev, second_rev)],
    )
    projected_df = dumps.export_edit_log(
        spark, dump_path, folder, "id bigint, revision array<struct<model: string>>"
    )
    assert projected_df.columns == ["page_id", "pos", "model"]


def test_export_records_writes_xml_once_without_shuffle(
    spark, dump, folder, as_if_large
):
    with parquet_writes() as written_dfs:
        assert_rows_equal(
            dumps.export_records(spark, dump, folder).select("record_id"),
            spark.range(1, 9),
        )
    assert len(written_dfs) == 1
    assert collect_shuffle_stats(written_dfs[0]) == []


def test_validation_shuffles_xml_only_for_duplicate_candidates(
    spark, small_wiki, folder, as_if_large
):
    records_df = read_table(spark, small_wiki, "dump_records")
    with parquet_writes() as written_dfs:
        problems_df = dumps.validate_dump(records_df, folder)
    duplicate_count = (
        problems_df.filter("problem LIKE 'repeated%'")
        .select("record_id")
        .distinct()
        .count()
    )
    shuffled_count = sum(
        sum(sizes)
        for df in written_dfs
        for columns, sizes in collect_shuffle_stats(df)
        if "xml" in columns
    )
    assert (
        0
        < duplicate_count
        <= shuffled_count
        <= duplicate_count + records_df.count() / 100
    )


def test_split_by_topic_writes_well_formed_files_of_bounded_size(
    spark, tmp_path, folder
):
    weights_df = spark.createDataFrame(
        [("paint", [1.0, 0.0])], "token string, logits array<double>"
    )
    pages = {
        ("fine/art", f"Paint {n}"): page(f"Paint {n}", text="é\r\n" * n)
        for n in range(30)
    }
    pages |= {
        ("uncategorized", "Huge"): page("Huge", text="x" * 3000),
        ("uncategorized", None): "<page></page>",
    }
    dump_path = write_chunk(tmp_path / "dump", "a", [*pages.values(), page("&")])
    for _ in range(2):
        result_df = split_dump_by_topic(
            spark, dump_path, folder, TokenModel(["fine/art", "law"], weights_df), 2000
        )
    assert_rows_equal(result_df, [(*key, xml) for key, xml in pages.items()])
    assert_rows_equal(
        spark.read.parquet(f"{folder}/quarantine").select("xml"), [[page("&")]]
    )
    contents = [
        bz2.decompress(file.read_bytes())
        for file in Path(folder).glob("topics/*/*.xml.bz2")
    ]
    assert 4 < len(contents) < 10
    assert all(
        len(ElementTree.fromstring(content)) == 1 or len(content) <= 2000
        for content in contents
    )


def test_export_refuses_to_overwrite_non_output_paths(spark, dump):
    for wrong_path in (dump, f"{dump}/notes.txt", str(Path(dump).parent)):
        with pytest.raises(FileExistsError):
            dumps.export_titles(spark, dump, wrong_path)
    assert len(list(Path(dump).iterdir())) == 4


def test_page_table_has_one_row_per_record_with_last_revision(spark, dump, folder):
    rows = sorted_rows(dumps.flatten_pages(dumps.export_pages(spark, dump, folder)))
    assert rows[0] == (
        1,
        "AT&T",
        11,
        None,
        "2024-11-30T08:15:00Z",
        "",
        "Ada",
        7,
        "wikitext",
        "text/x-wiki",
        " A </page> month ",
        "abc",
    )
    assert len(rows) == 8
    assert rows.count((None,) * 12) == 2


@pytest.mark.parametrize("streams", [1, 37])
def test_large_file_is_split_across_partitions(spark, tmp_path, streams):
    rng = random.Random(1)
    records = [page(f"P{n}", n, f"{rng.randbytes(150).hex()}\n") for n in range(20_000)]
    content = "\n".join(["<pages>", *records, "</pages>"]).encode()
    stream_size = len(content) // streams + 1
    bz2_streams = (
        bz2.compress(content[start : start + stream_size], 1)
        for start in range(0, len(content), stream_size)
    )
    (tmp_path / "all.xml.bz2").write_bytes(b"".join(bz2_streams))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        summary_df = extract_page_summary(read_dump(spark, str(tmp_path)))
        page_ids, partition_ids = zip(
            *summary_df.select("id", F.spark_partition_id()).collect()
        )
        exported_df = dumps.export_records(spark, str(tmp_path), f"{tmp_path}/records")
    assert_rows_equal(
        exported_df,
        [(record_id, "all.xml.bz2", xml) for record_id, xml in enumerate(records, 1)],
    )
    assert sorted(page_ids) == list(range(20_000))
    assert len(set(partition_ids)) > 20


def test_handles_input_split_boundaries_inside_closing_tags(spark, tmp_path):
    content = "\n".join(page(f"P{n}", n) for n in range(12)).encode()
    tag_starts = [match.start() for match in re.finditer(b"</page>", content)]
    boundaries = [
        0,
        *(tag_start + offset for offset, tag_start in enumerate(tag_starts[:10], -1)),
        len(content),
    ]
    (tmp_path / "all.xml.bz2").write_bytes(
        b"".join(bz2.compress(content[a:b]) for a, b in pairwise(boundaries))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "7"}):
        assert_rows_equal(
            extract_page_summary(read_dump(spark, str(tmp_path))).select("id"),
            spark.range(12),
        )


def test_validation_routes_each_record_to_exactly_one_output(spark, odd_wiki, folder):
    records_df = read_table(spark, odd_wiki, "dump_records")
    for _ in range(2):
        problems_df = dumps.validate_dump(records_df, folder)
    clean_df, quarantine_df = (
        spark.read.parquet(f"{folder}/verdict={name}")
        for name in ("clean", "quarantine")
    )
    assert_rows_equal(
        clean_df.select("record_id").union(quarantine_df.select("record_id")),
        records_df.select("record_id"),
    )
    assert_rows_equal(
        quarantine_df.select(records_df.columns),
        records_df.join(problems_df, "record_id", "left_semi"),
    )
    assert_rows_equal(
        quarantine_df.select("record_id", F.explode("problems"), "chunk"), problems_df
    )
    assert clean_df.filter("title IS NULL OR revision.timestamp IS NULL").isEmpty()


def test_interrupted_load_resumes_without_rereading_committed_chunks(
    spark, dump, folder
):
    with stop_at_commit(4):
        dumps.DumpLoad(spark, folder).run(dump, chunks_per_commit=1)
    write_chunk(dump, "a", [page("Would show if this chunk were read again")])

    loader = dumps.DumpLoad(spark, folder)
    assert [row.title for row in loader.pages().collect()] == ["AT&T"]
    assert loader.run(dump) == 2
    assert dumps.DumpLoad(spark, folder).run(dump) == 0
    expected = [
        ("a", 1, 1, 1, 1, 1),
        ("b 100%+[x]", 2, 1, 1, 3, 3),
        ("c", 3, 2, 0, 4, 6),
    ]
    assert_rows_equal(
        loader.chunk_summary(),
        [(f"{name}.xml.bz2", *stats) for name, *stats in expected],
    )


@pytest.mark.parametrize(
    "chosen, added",
    [
        (insights.INSIGHT_KINDS, ["views", "category_count", "edits", "trending_rank"]),
        (["categories"], ["category_count"]),
        ([], []),
    ],
)
def test_writes_only_selected_insights(spark, tiny_wiki, dump, folder, chosen, added):
    response_dfs = read_tables(spark, tiny_wiki, "title_responses", "top_responses")
    summary_df = insights.write_dump_insights(
        spark, dump, folder, *response_dfs, insights=chosen
    )
    assert summary_df.columns == ["id", "title", "timestamp", *added]
    assert summary_df.count() == 6
    outputs = {path.name for path in Path(folder).iterdir()}
    assert outputs == {"titles", "summary", *chosen, *(["failures"] if chosen else [])}
    if chosen:
        assert ("AT&T", "None") in sorted_rows(
            spark.read.parquet(f"{folder}/categories")
        )
        failures = sorted_rows(spark.read.parquet(f"{folder}/failures/titles"))
        assert ("categories", "AT&T", "never fetched") in failures


def test_insights_error_names_missing_response_table(spark, dump, folder):
    with pytest.raises(ValueError, match="top_responses"):
        insights.write_dump_insights(spark, dump, folder, insights=["trending"])
